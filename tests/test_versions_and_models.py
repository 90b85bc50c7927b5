"""Stored dataset versions, registered models, cross-validation and drift on small rows made up here."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from sensorframe.operators import registry as reg
from sensorframe.operators import signal as sig
from sensorframe.schemas import CHANNELS, DATASET, ROW_KEY, RUN_LOG, SAMPLES
from sensorframe.sources import snapshots

T = dt.datetime(2026, 3, 1)
CLASSES = ("rest", "squat", "step")


def _row(subject, label, record, seed=0, window=6, copy=0, nan=False):
    values = (np.random.default_rng([subject, label, record, seed]).normal(size=(4, window)) + 2 * label).tolist()
    if nan:
        values[3][1] = float("nan")
    return (subject, CLASSES[label], label, record, 0, copy, *values)


def _rows(spark, rows):
    return spark.createDataFrame(rows, DATASET)


def _keys(df):
    return {(r.subject, r.record, r.change) for r in df.collect()}


def test_versions_share_unchanged_subjects_and_differences_are_listed(spark, tmp_path):
    root = str(tmp_path / "store")
    first = [_row(0, 0, 1), _row(0, 1, 1, nan=True), _row(1, 0, 1), _row(1, 0, 2), _row(2, 0, 1)]
    assert snapshots.write_snapshot(_rows(spark, first), root, 6, 3, CLASSES) == 0
    before = sorted(map(str, snapshots.read_snapshot(spark, root, 0).collect()))
    carried = snapshots.read_subject_counts(spark, root, 0).where("subject != 1")
    second = [_row(1, 0, 1, seed=9), _row(1, 0, 3)]
    assert snapshots.write_snapshot(_rows(spark, second), root, 6, 3, CLASSES, carried=carried) == 1
    # Only the changed subject has files of its own, and the old version is as it was.
    assert [f.name for f in (tmp_path / "store/data/v=1").glob("subject=*")] == ["subject=1"]
    assert sorted(map(str, snapshots.read_snapshot(spark, root, 0).collect())) == before
    now = snapshots.read_snapshot(spark, root)
    assert sorted((r.subject, r.record) for r in now.collect()) == [(0, 1), (0, 1), (1, 1), (1, 3), (2, 1)]
    assert snapshots.read_manifest(spark, root).where("version = 1").first().n_rows == 5
    named = snapshots.register_table(spark, "shared_versions", root)
    assert sorted(map(str, named.collect())) == sorted(map(str, now.collect()))
    assert _keys(snapshots.compare_snapshots(spark, root, 0)) == {(1, 1, "changed"), (1, 2, "removed"), (1, 3, "added")}
    assert _keys(snapshots.compare_snapshots(spark, root, 1, 0)) == {(1, 1, "changed"), (1, 2, "added"), (1, 3, "removed")}
    # The same rows in folders of their own, NaN included, don't differ.
    snapshots.write_snapshot(_rows(spark, first), root, 6, 3, CLASSES)
    assert _keys(snapshots.compare_snapshots(spark, root, 0, 2)) == _keys(snapshots.compare_snapshots(spark, root, 1, 1)) == set()
    with pytest.raises(ValueError):
        snapshots.compare_snapshots(spark, root, 0, 7)


def test_training_history_numbers_both_series(spark):
    later, nan = T + dt.timedelta(1), float("nan")
    logged = [("a", "loss", 1.1, T), ("a", "loss", 0.9, later), ("a", "val_loss", 1.2, later), ("a", "loss", 1.1, T)]
    logged += [("b", "loss", v, T) for v in (nan, 2.0, None)] + [("c", "accuracy", 1.0, T)]
    rows = [(r, "Development", "metric", k, None, v, t) for r, k, v, t in logged]
    rows += [("a", "Development", "param", "data_version", v, None, t) for v, t in (("3", T), ("4", later), ("5", later))]
    found = {(r.run_id, r.epoch): (r.data_version, str(r.loss), r.val_loss) for r in reg.training_history(spark.createDataFrame(rows, RUN_LOG)).collect()}
    assert found == {
        ("a", 1): ("5", "1.1", 1.2), ("a", 2): ("5", "0.9", None),
        ("b", 1): (None, "None", None), ("b", 2): (None, "2.0", None), ("b", 3): (None, "nan", None),
    }


def test_drift_and_residue(spark):
    def samples(values, record):
        return [(0, "rest", 0, record, i, v, 300.0 * v, 1.0, float("nan")) for i, v in enumerate(values)]

    df = spark.createDataFrame(samples([1.0, 2.0, 3.0, 4.0], 1) + samples([3.0, 4.0, 5.0, 6.0], 2), SAMPLES).withColumn("new", F.col("record") == 2)
    found = {r.channel: (r.old_samples, r.new_samples, r.distance) for r in sig.signal_drift(df).collect()}
    assert found == {"acc_x": (4, 4, 0.5), "acc_y": (4, 4, 0.5), "acc_z": (4, 4, 0.0), "ppg": (0, 0, None)}
    clean = sig.clean_windows(_rows(spark, [(0, "rest", 0, 1, k, 0, [1.0] * 5, [1.0] * 5, [1.0] * 5, p) for k, p in enumerate(([8.0, 0.0, float("nan"), float("nan"), 4.0], [1.0] * 5))]))
    residue = {r.channel: (r.windows, r.nan_windows, r.nan_samples, r.skipped_windows) for r in sig.cleaning_residue(clean).collect()}
    assert residue == {"ppg": (2, 1, 3, 1), **{c: (2, 0, 0, 1) for c in ("acc_x", "acc_y", "acc_z")}}
    assert set(ROW_KEY) <= set(clean.columns)
