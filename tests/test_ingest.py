"""Ingest on a small listing built here, with every kind of defect."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from sensorframe.operators import ingest as ing
from sensorframe.schemas import ACC_SAMPLES, PPG_SAMPLES, SENSOR_FILES
from sensorframe.streaming import ingest_stream

T = dt.datetime(2026, 3, 1)
ROOT = "/data/wristlab/raw"


def _files(spark):
    names = [
        (1, "S1/rest1_acc.mat", 3), (2, "S1/rest1_ppg.mat", 3),        # accepted
        (3, "S1/squat1_acc.mat", 2),                                     # orphan
        (4, "S2/step1_acc.mat", 2), (5, "S2/step1_ppg.mat", 2),          # no ppg rows
        (6, "S2/rest2_acc.mat", 3), (7, "S2/rest2_ppg.mat", 3),          # gap in acc rows
        (8, "S3/rest1_acc.mat", 2), (9, "S3/rest1_ppg.mat", 3),          # lengths differ
        (10, "S1/Rest3_ACC.mat", 2), (11, "S1/rest1_acc (1).mat", 3),    # not recording files
        (12, "S1/notes.txt", None), (13, "index.csv", None),
    ]
    rows = [(i, f"{ROOT}/{p}", 10, T, None, "ACC" if n else None, n, 4, False) for i, p, n in names]
    return spark.createDataFrame(rows, SENSOR_FILES)


def _acc(spark):
    rows = []
    for fid, n in [(1, 3), (3, 2), (4, 2), (8, 2), (10, 2), (11, 3)]:
        rows += [(fid, r, r * 0.01, float(r), None if r == 2 else 1.0, 2.0, T) for r in range(n)]
    rows += [(1, 0, 0.0, 0.0, 1.0, 2.0, T)]  # a repeated landed row
    rows += [(6, r, 0.0, 1.0, 1.0, 1.0, T) for r in (0, 2)]
    return spark.createDataFrame(rows, ACC_SAMPLES)


def _ppg(spark):
    rows = [(fid, r, r * 0.01, float(100 + r), None, T) for fid, n in [(2, 3), (7, 3), (9, 3)] for r in range(n)]
    return spark.createDataFrame(rows, PPG_SAMPLES)


def test_reasons_and_accepted_samples(spark):
    rec = ing.recording_files(_files(spark))
    assert sorted(r.file_id for r in rec.collect()) == list(range(1, 10))
    samples, rejects = ing.ingest(rec, _acc(spark), _ppg(spark))
    reasons = {(r.subject, r.activity, r.record): (r.reason, r.acc_rows, r.ppg_rows) for r in rejects.collect()}
    assert reasons == {
        (0, "squat", 1): ("orphan", 2, 0),
        (1, "step", 1): ("no_rows", 2, 0),
        (1, "rest", 2): ("row_gap", 2, 3),
        (2, "rest", 1): ("length_mismatch", 2, 3),
    }
    got = sorted(samples.collect(), key=lambda r: r.idx)
    assert [(r.subject, r.activity, r.label, r.record, r.idx) for r in got] == [(0, "rest", 0, 1, i) for i in range(3)]
    assert math.isnan(got[2].acc_y) and got[1].ppg == 101.0


def test_pairing_and_quality_report(spark):
    rec = ing.recording_files(_files(spark))
    status = {(r.subject, r.activity, r.record): r.status for r in ing.pair_recordings(rec).collect()}
    assert status[(0, "squat", 1)] == "acc_only" and status[(0, "rest", 1)] == "paired"
    samples, _ = ing.ingest(rec, _acc(spark), _ppg(spark))
    report = ing.signal_quality_report(samples, ing.recording_status(rec, _acc(spark), _ppg(spark))).collect()
    assert len(report) == 1
    r = report[0]
    assert (r.samples, r.acc_nan, r.ppg_nan, r.ppg_zero, r.acc_spikes, r.repeated_rows) == (3, 1, 0, 0, 0, 1)


def test_landed_samples_are_stored_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(ingest_stream, "TOGETHER", 1000)
    # One large file, read by one task.
    rows = spark.range(20_000, numPartitions=1).selectExpr("CAST(id % 3 AS INT) AS bucket", "id % 3 AS file_id", "id AS row_no")
    parts = ingest_stream.by_bucket(rows).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in parts) == 20_000
    assert max(r["count"] for r in parts) < 3000
