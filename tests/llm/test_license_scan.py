"""Licence scans against a plain search. All texts are made up for these tests."""

from __future__ import annotations

import random
import re

import pytest

from sensorframe.llm import license_scan


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        ("MIT", (1.0, {"mit"})),
        ("GPL-3.0-or-later OR MIT", (1.0, {"gpl", "mit"})),
        ("GPL-2.0-only AND MIT", (0.5, {"gpl", "mit"})),
        ("GPL-2.0-only WITH Classpath-exception-2.0", (0.75, {"gpl"})),
        ("MIT AND (AGPL-3.0-only OR LGPL-2.1+)", (0.75, {"mit", "agpl", "lgpl"})),
        ("MIT AND AGPL-3.0-only OR Apache-2.0", (1.0, {"mit", "agpl", "apache"})),  # and binds tighter
        ("(MIT) */ more text", (1.0, {"mit"})),
        ("My-Own-1.0 or something", (0.0, {"unknown"})),
        ("CC-BY-SA-4.0", (0.5, {"cc-by-sa"})),
        ("(MIT OR", None),
        ("AND MIT", None),
        ("", None),
    ],
)
def test_expressions(expression, expected):
    assert license_scan.evaluate(expression) == expected


def test_scan_equals_a_plain_search(spark):
    rng = random.Random(5)
    parts = ["MIT", "License", "cc", "by", "GNU", "General", "Public", "Apache", "x", "É9", "licença"]
    texts = [None, "", "  \n", "mit license mit license", "CC-BY. cc by", "MITLicense", "a\x00mit\nlicense"]
    texts += ["".join(rng.choice(parts) + rng.choice([" ", "-", "\n", ", ", ""]) for _ in range(rng.randrange(60))) for _ in range(200)]
    texts.append("word " * 300_000 + "Apache License")
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "id int, text string, licenses string")).collect()
    assert len(got) == len(texts)
    for r in got:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in texts[r.id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [
            (i, label) for phrase, label in license_scan.BASE.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts = [i for i, _ in places]
        f = r.licenses
        assert (f.n_words, f.n_base, f.first_word, f.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert f.base_labels == ",".join(sorted({label for _, label in places}))


def test_tags_and_notices_count_together(spark):
    text = "// SPDX-License-Identifier: GPL-2.0-only OR BSD-3-Clause\nAll rights reserved.\nLicense-Expression: (MIT"
    found = license_scan.scan_licenses(spark.createDataFrame([(text,)], "text string")).first().licenses
    assert (found.labels, found.base_labels, found.score) == ("bsd,gpl,reserved,unknown", "", 0.0)
    free = license_scan.scan_licenses(spark.createDataFrame([("SPDX-License-Identifier: MIT",)], "text string")).first().licenses
    assert (free.labels, free.score, free.n_base) == ("mit", 1.0, 0)
    assert license_scan.scan_licenses(spark.createDataFrame([], "text string")).count() == 0
