"""Corpus steps that keep, cut or repeat whole rows, on tables with odd rows and columns. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

from sensorframe.llm import mixing, piece_dropout, simhash, suffix_dedup, tables

SCHEMA = "doc_id long, text string, lang string, source string, row_key long, row string, file string, _metadata string"


def _text(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(7, 9))) for _ in range(n))


def test_columns_with_clashing_names_and_null_ids_survive(spark):
    rng = random.Random(21)
    passage = _text(rng, 60)
    texts = [f"{_text(rng, 40)} {passage}", f"{passage} {_text(rng, 40)}", _text(rng, 80), _text(rng, 80), None, ""]
    rows = [(None if i % 2 else i, t, None, "a", 100 - i, f"r{i}", "f", None) for i, t in enumerate(texts)]
    made = spark.createDataFrame([*rows, rows[2]], SCHEMA)
    for docs, in_files in ((made, False), (tables.stored(made, "docs"), True)):
        one = simhash.keep_one(docs, in_files)
        assert one.columns == docs.columns
        # Null and blank texts are copies of each other, and so is the repeated row.
        assert sorted(r.row_key for r in one.collect()) in ([96, 97, 98, 99, 100], [95, 97, 98, 99, 100])
        cut = suffix_dedup.without_repeats(docs, in_files)
        found = Counter(r.row_key for r in cut.collect())
        assert cut.columns == docs.columns and set(found) == set(range(95, 101))
        assert sum(passage in (r.text or "") for r in cut.collect()) == 1
        mixed = mixing.mixed(docs, in_files)
        assert mixed.columns == docs.columns
        assert {r.row_key for r in mixed.collect()} == {97, 98, 99, 100}


def test_copies_of_a_document_are_cut_differently(spark):
    text = _text(random.Random(22), 300)
    rows = [(7, text, k) for k in (1, 2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, copy long")
    first, second = piece_dropout.encode_documents(df, dropout=0.3, key="copy").collect()
    assert first.doc_id == second.doc_id == 7 and first.decodes and second.decodes and first.pieces != second.pieces


def test_a_prefix_in_many_ranges_is_settled_between_them(spark):
    rng = random.Random(23)
    hot = _text(rng, 52)
    texts = [f"{_text(rng, 45)} {hot} {_text(rng, 45)}" for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = {r.doc_id: r for r in suffix_dedup.repeated_passages(docs).collect()}
    assert set(found) == set(range(1, 300))
    for i, r in found.items():
        assert r.earlier == [i - 1] and [tuple(s) for s in r.spans] == [(45, 97)]
