"""Languages of many scripts, with few or only long labelled documents. All texts are made up."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from sensorframe.llm import language_id


def test_every_label_and_letter_counts(spark):
    rng = random.Random(11)

    def text(letters, n):
        return " ".join("".join(rng.choices(letters, k=4)) for _ in range(n))

    scripts = {f"script{k}": [chr(0x4E00 + 300 * k + i) for i in range(300)] for k in range(4)}
    few = {f"z{k:03}": rng.sample("abcdefghijklmnopqrstuvwxyz", 5) for k in range(210)}
    rows = [(lang, text(letters, 2000)) for lang, letters in scripts.items()]  # only long documents
    rows += [(lang, text(letters, 100)) for lang, letters in few.items() for _ in range(1 + (lang < "z200"))]
    samples = language_id.learn(spark.createDataFrame(rows, "lang string, text string"))
    assert set(samples) == {*scripts, *few}
    asked = [*scripts, "z000", "z205", "z209"]
    texts = spark.createDataFrame([(lang, text((scripts | few)[lang], 40)) for lang in asked], "lang string, text string")
    found = texts.select("lang", language_id.identify(F.col("text"), samples).lang.alias("found")).collect()
    assert [r.found for r in found] == [r.lang for r in found]


def test_prices_equal_letter_by_letter_parsing():
    rng = random.Random(12)

    def text(letters, n):
        vocabulary = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(80)]
        return " ".join(rng.choices(vocabulary, k=n))

    samples = {"a": text("abcdefgh", 900), "b": text("efghijkl", 700), "c": text("aeiou", 500)}
    texts = ["", "abc", "xyz", *(text(letters, n) for letters in ("abcdefgh", "ghijklmnop", "aeiouxyz") for n in (5, 90, 2000))]

    def price(text, sample):
        """Bits of the longest phrases of ``text`` that ``sample`` has, looked up one letter at a time."""
        phrase, bits = "", math.log2(len(sample) + 2)
        total = bits
        for letter in text:
            if phrase + letter in sample:
                phrase += letter
                continue
            known = letter in sample
            total += bits if known else max(math.log2(len(s) + 2) for s in samples.values())
            phrase = letter if known else ""
        return total if text else 0

    parser = language_id._parser(samples)
    found = language_id._bits([language_id._symbols(t, parser.symbols) for t in texts], parser)
    expected = np.array([[price(t, s) for s in samples.values()] for t in texts])
    # Rows of long texts may start within a phrase, which moves a few phrases at most.
    assert np.allclose(found, expected, rtol=1e-3)
