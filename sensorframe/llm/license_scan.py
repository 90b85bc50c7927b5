"""Licences named in texts: notice phrases and licence expressions behind identifier tags.

Aho-Corasick automata find both in one pass each. Notices are phrases of whole words, whatever
stands between the words. A tag such as ``SPDX-License-Identifier:`` is followed by an expression
with ``and``, ``or``, ``with`` and parentheses; a shunting-yard parser evaluates it to how freely
the text may be used.
"""

from __future__ import annotations

import re

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm import tables

#: Phrases that every scan counts, and their labels.
BASE = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Further notices.
NOTICES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "all rights reserved": "reserved",
}
#: Tags in front of a licence expression.
TAGS = ("spdx-license-identifier:", "license-expression:")
#: How freely a text may be used: 1 with attribution at most, less with further duties, 0 not at all.
FREEDOM = {
    "cc0": 1.0, "unlicense": 1.0, "mit": 1.0, "isc": 1.0, "bsd": 1.0, "bsl": 1.0, "apache": 1.0, "cc-by": 1.0,
    "mpl": 0.75, "epl": 0.75, "lgpl": 0.75, "cc-by-sa": 0.5, "gpl": 0.5, "agpl": 0.25,
    "cc-by-nd": 0.25, "cc-by-nc": 0.0, "reserved": 0.0, "unknown": 0.0,
}
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
#: Lower-cases A-Z and turns everything but digits, letters and bytes of longer characters into spaces.
TO_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
FOUND = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def _automaton(patterns: dict[str, object]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for pattern, value in patterns.items():
        automaton.add_word(pattern, (pattern, value))
    automaton.make_automaton()
    return automaton


def license_label(name: str) -> str:
    """Label of a licence identifier: the longest known one that it is or begins with, else ``unknown``."""
    name = name.lower()
    known = [k for k in FREEDOM if name == k or name.startswith((f"{k}-", f"{k}+"))]
    return max(known, key=len, default="unknown")


def evaluate(expression: str) -> tuple[float, set[str]] | None:
    """Freedom and labels of the licence expression at the start of a text.

    ``or`` leaves the choice, so the freest side counts; with ``and`` the strictest one does; an
    exception (``with``) lifts half of the duties. Reading stops where the expression can't go on.
    None if there is none or it isn't complete.
    """
    values: list[float] = []
    operators: list[str] = []
    labels: set[str] = set()

    def apply() -> None:
        right, left = values.pop(), values.pop()
        values.append({"or": max(left, right), "and": min(left, right), "with": (1 + left) / 2 if left else 0.0}[operators.pop()])

    operand = True  # whether a licence, not an operator, comes next
    for token in re.findall(r"[()]|[A-Za-z0-9.+:-]+|[^\s]", expression):
        word = token.lower()
        if operand and token == "(":
            operators.append(token)
        elif operand and word not in PRECEDENCE and word[0].isalnum():
            if operators and operators[-1] == "with":
                values.append(0.0)  # an exception's name
            else:
                labels.add(label := license_label(token))
                values.append(FREEDOM[label])
            operand = False
        elif not operand and word in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[word]:
                apply()
            operators.append(word)
            operand = True
        elif not operand and token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        else:
            break
    if operand or "(" in operators:
        return None
    while operators:
        apply()
    return values[0], labels


def scan(texts: pd.Series) -> pd.DataFrame:
    """Figures of each text, as :func:`scan_licenses` returns them."""
    phrases = _automaton({f" {p} ": label for p, label in (NOTICES | BASE).items()})
    tags = _automaton({t: None for t in TAGS})
    rows = []
    for text in texts:
        data = (text or "").encode()
        words = data.translate(TO_WORDS).split(b" ")
        words = [w for w in words if w]
        line = " " + b" ".join(words).decode("latin-1") + " "
        base, starts, labels, freedom = set(), [], set(), []
        at = word = 0
        for end, (pattern, label) in phrases.iter(line):
            labels.add(label)
            freedom.append(FREEDOM[label])
            if pattern[1:-1] in BASE:
                base.add(label)
                start = end - len(pattern) + 1
                if start >= at:
                    word += line.count(" ", at, start)
                else:
                    word -= line.count(" ", start, at)
                at = start
                starts.append(word)
        if b":" in data:
            low = data.lower().decode("latin-1")
            for end, _ in tags.iter(low):
                stop = low.find("\n", end)
                found = evaluate(data[end + 1 : stop if stop >= 0 else len(data)].decode(errors="replace"))
                value, named = found or (0.0, {"unknown"})
                freedom.append(value)
                labels |= named
        rows.append(
            (
                len(words), len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), min(freedom, default=0.0),
            )
        )
    found = pd.DataFrame(rows, columns=[c.split()[0] for c in FOUND.split(", ")])
    return found.astype({"first_word": "Int64", "last_word": "Int64"})


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a column ``licenses`` of these figures for every row.

    ``n_words``; ``n_base``, the places where a phrase of ``BASE`` stands, with their ``first_word``
    and ``last_word`` (counted from 0, null if none); ``base_labels`` and ``labels``, sorted and joined
    by commas; ``score``, how freely the text may be used: the strictest finding counts, and without
    any it is 0. A tag without a complete expression gives the label ``unknown``. Null texts are
    empty. A column of the same name is replaced.
    """
    return docs.withColumn("licenses", F.pandas_udf(scan, FOUND)(F.col(text)))


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(tables.read(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses.*")
