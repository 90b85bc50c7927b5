"""Erasing a subject, stretches of equal values, timelines and write-once folders, on small rows made up here."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F
from sensorframe.operators.stretches import stretches
from sensorframe.schemas import CHANNELS, RUN_LOG
from sensorframe.session import write_once

T = dt.datetime(2026, 3, 1)
CLASSES = ("rest", "squat", "step")


def test_stretches_equal_a_plain_loop_whatever_the_block(spark):
    draw = random.Random(3)
    values = {k: [draw.choice("aab" if k else "a") if draw.random() > 0.2 else None for _ in range(40)] for k in range(4)}
    values[2] = ["a"] * 40
    expected = set()
    for k, series in values.items():
        for value, run in groupby(enumerate(series), key=lambda e: e[1]):
            at = [i for i, _ in run]
            expected.add((k, at[0], at[-1], value, at[-1] == 39))
    df = spark.createDataFrame([(k, i, v) for k, series in values.items() for i, v in enumerate(series)], "k int, i int, v string")
    for block in (1, 2, 7, 100):
        assert {tuple(r) for r in stretches(df, ["k"], "i", "v", block).collect()} == expected


def test_finished_folders_are_never_written_again(spark, tmp_path):
    path = tmp_path / "table" / "epoch=1"
    write_once(spark.range(3).withColumn("b", F.col("id") % 2), str(path), "b")
    write_once(spark.range(9).withColumn("b", F.lit(0)), str(path), "b")
    assert spark.read.parquet(str(tmp_path / "table")).count() == 3
    assert [f.name for f in (tmp_path / "table").iterdir()] == ["epoch=1"]
