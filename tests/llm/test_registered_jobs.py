"""Corpus jobs over folders of tables: empty ones, and few labels. All texts are made up."""

from __future__ import annotations

import random
import zlib

import pytest

from sensorframe.llm import language_id, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _folder(tmp_path, spark, docs, labels):
    spark.createDataFrame(docs, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_empty_tables(spark, tmp_path):
    folder = _folder(tmp_path, spark, [], [])
    assert language_id.predicted_languages(spark, folder).count() == 0
    assert toxicity.toxicity_scores(spark, folder).count() == 0


def test_unlabelled_documents_have_no_language(spark, tmp_path):
    folder = _folder(tmp_path, spark, [(1, "some words", None, "a", 10), (2, None, None, None, None)], [])
    found = language_id.predicted_languages(spark, folder).collect()
    assert sorted((r.doc_id, r.lang_pred, r.score) for r in found) == [(1, "und", 0.0), (2, "und", 0.0)]


@pytest.mark.parametrize("toxic", [4, 9])
def test_few_toxic_labels_are_enough(spark, tmp_path, toxic):
    rng = random.Random(toxic)

    def text(bad):
        words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(40)]
        return " ".join(words + ["you", "idiot", "idiot"] * (3 * bad))

    bad = [i for i in range(200) if zlib.crc32(str(i).encode()) % 5][:toxic]
    docs = [(i, text(i in bad or i >= 200), None, "a", 1) for i in range(210)]
    folder = _folder(tmp_path, spark, docs, [(i, 0, int(i in bad)) for i in range(200)])
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(spark, folder).collect()}
    assert len(scores) == 210
    assert min(scores[i] for i in range(200, 210)) > max(scores[i] for i in range(200) if i not in bad)
