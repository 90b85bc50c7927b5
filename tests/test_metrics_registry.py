"""Metrics and registry operators on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from sensorframe.operators import metrics as met
from sensorframe.operators import registry as reg


def _predictions(spark):
    labels = [0, 0, 0, 0, 1, 1, 1, 2, 2, 2]
    preds = [0, 0, 0, 1, 1, 1, 0, 0, 1, 1]
    return spark.createDataFrame(
        [("test", i % 3, y, p) for i, (y, p) in enumerate(zip(labels, preds))],
        "split string, subject int, label int, prediction int",
    )


def test_weighted_figures_worked_example(spark):
    p = _predictions(spark)
    assert met.accuracy(p).collect()[0].accuracy == pytest.approx(0.5)
    assert met.weighted_precision(p).collect()[0].precision == pytest.approx(0.36)
    assert met.weighted_recall(p).collect()[0].recall == pytest.approx(0.5)
    assert met.weighted_f1(p).collect()[0].f1 == pytest.approx(0.416667, abs=1e-6)
    per_subject = met.subject_metrics(p).collect()
    assert sum(r.correct for r in per_subject) / sum(r.n for r in per_subject) == pytest.approx(0.5)


def test_cross_entropy_of_uniform_logits_and_bad_label(spark):
    df = spark.createDataFrame([("train", 0, [0.0, 0.0, 0.0]), ("train", 2, [0.0, 0.0, 0.0])], "split string, label int, logits array<double>")
    assert met.cross_entropy(df).collect()[0].loss == pytest.approx(math.log(3))
    bad = spark.createDataFrame([("train", 3, [0.0, 0.0, 0.0])], "split string, label int, logits array<double>")
    with pytest.raises(Exception):
        met.cross_entropy(bad).collect()


T0 = dt.datetime(2026, 3, 1)


def _run(run_id, accuracy, failed=(), threshold="0.3", env="Staging", minute=0):
    at = T0 + dt.timedelta(minutes=minute)
    rows = [(run_id, env, "param", "accuracy_thresold", threshold, None, at)]
    if accuracy is not None:
        rows.append((run_id, env, "metric", "accuracy", None, accuracy, at))
    for name in reg.CHECK_NAMES:
        rows.append((run_id, env, "check", name, "Failed" if name in failed else "Passed", None, at))
    return rows


def _log(spark, rows):
    return spark.createDataFrame(rows, reg.RUN_LOG)


def test_gate_examples(spark):
    rows = _run("a", 0.3) + _run("b", 0.9, failed=("test_model_input",)) + _run("c", None)
    rows += _run("a", 0.3)  # a row logged twice counts once
    got = {r.run_id: r.passed for r in reg.gate_runs(_log(spark, rows)).collect()}
    assert got == {"a": True, "b": False, "c": False}


def _versions(spark, rows):
    return spark.createDataFrame(
        [(n, v, s, r, f"models:/{n}/{v}", q, T0) for n, v, s, r, q in rows], reg_schema()
    )


def reg_schema():
    from sensorframe.schemas import MODEL_VERSIONS

    return MODEL_VERSIONS


def test_promotion_archives_previous_holder(spark):
    m = reg.DEFAULT_MODEL
    versions = _versions(spark, [(m, 1, "Production", "r1", 1), (m, 2, "Staging", "r2", 2), (m, 3, "None", "r3", 3)])
    got = [(r.version, r.stage, r.seq) for r in reg.promote_models(versions, "Staging").orderBy("seq").collect()]
    assert got == [(2, "Archived", 4), (3, "Staging", 5)]
    done = _versions(spark, [(m, 1, "Staging", "r1", 1)])
    assert reg.promote_models(done, "Staging").count() == 0
    assert reg.promote_models(versions, "Development").count() == 0


def test_register_and_release_are_idempotent(spark):
    m = reg.DEFAULT_MODEL
    log = _log(spark, _run("x", 0.8, env="Staging", minute=1) + _run("y", 0.7, env="Staging", minute=2) + _run("z", 0.1, minute=3))
    versions = _versions(spark, [(m, 1, "Staging", "old", 1)])
    events = reg.release_runs(log, versions, m).orderBy("seq").collect()
    assert [(e.version, e.stage, e.run_id) for e in events] == [
        (2, "None", "x"), (1, "Archived", "old"), (2, "Staging", "x"),
        (3, "None", "y"), (2, "Archived", "x"), (3, "Staging", "y"),
    ]
    appended = versions.unionByName(
        spark.createDataFrame([(e.name, e.version, e.stage, e.run_id, "s", e.seq, T0) for e in events], reg_schema())
    )
    assert reg.release_runs(log, appended, m).count() == 0
    assert reg.register_models(reg.gate_runs(log), appended, m).count() == 0
