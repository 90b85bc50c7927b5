"""Physical plans: the window pipeline stays in the JVM and reads prune what they can."""

from __future__ import annotations

from pyspark.sql import functions as F

from sensorframe.operators import dataset as ds
from sensorframe.plans import jobs
from sensorframe.sources import snapshots
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_pipeline_runs_without_python_or_single_partitions(spark):
    d = data_dir("sf0.01")
    plan = _plan(jobs.normalize_windows(spark, d))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "SinglePartition"):
        assert marker not in plan, marker
    assert "BroadcastHashJoin" in plan


def test_split_reads_prune_subject_folders_and_columns(spark):
    d = data_dir("sf0.01")
    store, version = jobs.preprocess(spark, d, table_name=None)
    rows = snapshots.read_snapshot(spark, store, version)
    chosen = ds.select_subjects(rows, [5, 6]).select("subject", "label", "window_idx")
    plan = _plan(chosen)
    assert "PartitionFilters: [subject" in plan and "IN (5,6)]" in plan
    assert "ReadSchema: struct<label:int,window_idx:int>" in plan
    assert chosen.filter(~F.col("subject").isin(5, 6)).count() == 0


def test_samples_are_scanned_and_shuffled_once(spark):
    d = data_dir("sf0.01")
    plan = _plan(jobs.samples(spark, d)).split("== Initial Plan ==")[-1]
    assert plan.count("acc_x:double") == 1 and plan.count("ppg:double") == 1
    assert sum("Exchange hashpartitioning" in line for line in plan.splitlines()) == 1
    for counted in (jobs.window_counts(spark, d), jobs.recording_census(spark, d), jobs.assign_splits(spark, d)):
        assert "acc_samples" not in _plan(counted)  # lengths are known without the signal


def test_windows_are_cut_without_a_shuffle_of_their_own(spark):
    plan = _plan(jobs.sliding_windows(spark, data_dir("sf0.01"))).split("== Initial Plan ==")[-1]
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert moved and not any("window_idx" in line for line in moved)
