"""The whole preparation of a small corpus with odd rows. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row_key string, extra int"


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer")
def test_odd_rows_pass_all_stages(spark, tmp_path):
    rng = random.Random(31)

    def text(n):
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(4, 9))) for _ in range(n))

    passage, copied = text(60), text(90)
    clean = [text(80) for _ in range(12)]
    sharing = [f"{text(40)} {passage}", f"{passage} {text(40)}"]
    texts = [*clean, *sharing, copied, copied, None, "", "too short", "Home » News » Weather\n" * 20]
    rows = [(None if i % 5 == 0 else i, t, None, (None, "a", "b")[i % 3], 0, "k", i) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[1]], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))

    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.tables.stored(stage(spark, docs, str(tmp_path)), name)
        kept[name] = [r.text for r in docs.collect()]
        assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert sorted(kept["quality_rules"]) == sorted([*clean, *sharing, copied, copied, clean[1]])
    assert sorted(kept["near_duplicates"]) == sorted([*clean, *sharing, copied])
    assert sum(passage in t for t in kept["repeated_passages"]) == 1
    assert set(clean) | {copied} <= set(kept["repeated_passages"])
    assert set(kept["source_mix"]) <= set(kept["repeated_passages"])

    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(pieces) == len(kept["source_mix"]) and all(r.decodes and r.n_pieces for r in pieces)
