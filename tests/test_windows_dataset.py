"""Windowing, balancing, splits, order and layout on small rows built here."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorframe.operators import dataset as ds
from sensorframe.operators import windows as win
from sensorframe.schemas import CHANNELS


def _samples(spark, lengths, label=0):
    rows = []
    for rec, n in enumerate(lengths, start=1):
        for i in range(n):
            rows.append((0, "rest", label, rec, i, float(i), float(-i), float(2 * i), float(i % 7)))
    return spark.createDataFrame(
        rows,
        "subject int, activity string, label int, record int, idx long, "
        "acc_x double, acc_y double, acc_z double, ppg double",
    )


def test_window_count_examples(spark):
    counts = _samples(spark, [1199, 1200, 1799, 1800, 3000])
    got = {r.record: r.windows for r in win.window_counts(counts, 1200, 600).collect()}
    assert [got[i] for i in range(1, 6)] == [0, 1, 1, 2, 4]


def test_window_counts_equal_the_windows_that_fit(spark):
    lengths = list(range(1, 30))
    samples = _samples(spark, lengths)
    for width, overlap in ((1, 0), (4, 2), (5, -3), (7, 6)):
        got = {r.record: r.windows for r in win.window_counts(samples, width, overlap).collect()}
        for record, n in enumerate(lengths, 1):
            fitting = [s for s in range(0, n, width - overlap) if s + width <= n]
            assert got[record] == len(fitting), (n, width, overlap)


def test_sliding_windows_cut_by_sample_count(spark):
    samples = _samples(spark, [8])
    got = win.sliding_windows(samples, 2, -1).orderBy("window_idx").collect()
    assert [r.window_idx for r in got] == [0, 1, 2]
    assert [r.acc_x for r in got] == [[0.0, 1.0], [3.0, 4.0], [6.0, 7.0]]
    full = win.sliding_windows(_samples(spark, [10]), 4, 2).orderBy("window_idx").collect()
    assert [r.acc_x[0] for r in full] == [0.0, 2.0, 4.0, 6.0]
    assert all(len(r[c]) == 4 for r in full for c in CHANNELS)


def test_overlap_not_below_window_is_an_error(spark):
    with pytest.raises(ValueError):
        win.sliding_windows(_samples(spark, [10]), 4, 4)


def _counts(spark, rows):
    return spark.createDataFrame(rows, "subject int, label int, windows long")


def test_class_balance_multipliers(spark):
    got = ds.class_balance(_counts(spark, [(0, 0, 10), (0, 1, 3), (0, 2, 4), (1, 0, 3), (1, 1, 5), (1, 2, 1)]))
    by = {(r.subject, r.label): r for r in got.collect()}
    assert [by[(0, c)].multiplier for c in range(3)] == [1, 3, 2]
    assert all(by[(0, c)].majority_ok for c in range(3))
    assert not any(by[(1, c)].majority_ok for c in range(3))


def test_oversampling_rejects_a_minority_rest_class(spark):
    balance = ds.class_balance(_counts(spark, [(1, 0, 3), (1, 1, 5)]))
    with pytest.raises(ValueError):
        ds.multipliers(balance, [1])


def _window_rows(spark, per_label):
    rows = []
    for label, n in per_label.items():
        for k in range(n):
            rows.append((0, "a", label, 1, k, [1.0], [1.0], [1.0], [1.0]))
    return spark.createDataFrame(
        rows,
        "subject int, activity string, label int, record int, window_idx int, "
        "acc_x array<double>, acc_y array<double>, acc_z array<double>, ppg array<double>",
    )


def test_oversample_counts_and_canonical_order(spark):
    windows = _window_rows(spark, {0: 4, 1: 2, 2: 2})
    factors = ds.multipliers(ds.class_balance(ds.count_windows(windows)), [0])
    over = ds.oversample(windows, factors)
    assert {r.label: r["count"] for r in over.groupBy("label").count().collect()} == {0: 4, 1: 4, 2: 4}
    order = ds.canonical_order(over).orderBy("row_pos").collect()
    assert [r.label for r in order] == [0, 0, 0, 0, 1, 1, 2, 2, 1, 1, 2, 2]
    assert [r.row_pos for r in order] == list(range(12))


def test_assign_splits_defaults_and_unlisted_subjects(spark):
    rows = spark.createDataFrame([(s, 0, 1, 0, 0) for s in range(9)], "subject int, label int, record int, window_idx int, copy int")
    got = {r.subject: r.split for r in ds.assign_splits(rows).collect()}
    assert [s for s, v in got.items() if v == "train"] == [0, 1, 2, 3, 7, 8]
    got = {r.subject: r.split for r in ds.assign_splits(rows.filter("subject < 7"), (0, 1), (2,), (5,)).collect()}
    assert sorted(s for s, v in got.items() if v == "train") == [0, 1, 3, 4, 6]
    with pytest.raises(ValueError):
        ds.assign_splits(rows, (0, 1), (1,), (5,))


def test_select_subjects_keeps_list_order_and_repeats(spark):
    rows = spark.createDataFrame([(s, k) for s in range(3) for k in range(2)], "subject int, window_idx int")
    got = ds.select_subjects(rows, [2, 0, 2]).groupBy("list_pos", "subject").count().collect()
    assert sorted((r.list_pos, r.subject, r["count"]) for r in got) == [(0, 2, 2), (1, 0, 2), (2, 2, 2)]
    assert ds.select_subjects(rows, []).count() == 0


def test_attach_subjects_skips_empty_subjects(spark):
    counts = spark.createDataFrame([(0, 3), (1, 0), (2, 2)], "subject int, count long")
    rows = spark.createDataFrame([(i,) for i in range(5)], "row_pos long")
    got = {r.row_pos: r.subject for r in ds.attach_subjects(rows, counts, bucket=2).collect()}
    assert got == {0: 0, 1: 0, 2: 0, 3: 2, 4: 2}
    with pytest.raises(Exception):
        ds.attach_subjects(spark.createDataFrame([(5,)], "row_pos long"), counts).collect()


def test_wide_round_trip_takes_steps_in_numeric_order(spark):
    w = 12
    row = (0, 2, 1, 3, 0, [float(i) for i in range(w)], [float(-i) for i in range(w)], [0.5] * w, [float("nan")] * w)
    rows = spark.createDataFrame(
        [row],
        "subject int, label int, record int, window_idx int, copy int, "
        "acc_x array<double>, acc_y array<double>, acc_z array<double>, ppg array<double>",
    )
    back = ds.from_wide(ds.to_wide(rows, w)).collect()[0]
    assert back.label == 2 and back.acc_x == row[5] and back.acc_y == row[6]
    assert all(v != v for v in back.ppg)


def test_wide_round_trip_of_full_length_windows(spark):
    w = 1200
    values = F.transform(F.sequence(F.lit(1), F.lit(w)), lambda i: (i * (F.col("id") + 1)).cast("double"))
    keys = [F.lit(0).alias(c) for c in ("subject", "label", "record", "copy")]
    rows = spark.range(3).select(*keys, F.col("id").cast("int").alias("window_idx"), *[values.alias(c) for c in CHANNELS])
    back = {r.window_idx: r for r in ds.from_wide(ds.to_wide(rows, w)).collect()}
    assert sorted(back) == [0, 1, 2]
    for k, r in back.items():
        assert all(r[c] == [float(i * (k + 1)) for i in range(1, w + 1)] for c in CHANNELS)


def test_check_dataset_counts_violations(spark):
    rows = spark.createDataFrame(
        [(0, [1.0, 2.0], [1.0, 2.0], [1.0, 2.0], [1.0, float("nan")]), (None, [1.0], [1.0, 2.0], [1.0, 2.0], [1.0, 2.0])],
        "label int, acc_x array<double>, acc_y array<double>, acc_z array<double>, ppg array<double>",
    )
    got = {r.check_name: (r.violations, r.passed) for r in ds.check_dataset(rows, 2).collect()}
    assert got == {"input_shape": (1, False), "output_shape": (1, False), "nan_windows": (1, True)}


def test_dataset_profile_of_empty_rows(spark):
    rows = _window_rows(spark, {}).withColumn("copy", F.lit(0))
    got = ds.dataset_profile(rows).collect()[0]
    assert (got.n_rows, got.num_classes, got.window_min, got.window_max) == (0, 0, None, None)


def test_neighbours_across_block_edges_match_lag_and_lead(spark):
    from pyspark.sql import Window

    from sensorframe.operators.ingest import with_neighbours

    rows = spark.createDataFrame(
        [(r, i, float(i * i % 17)) for r in range(3) for i in range(11)], "rec int, idx long, v double"
    )
    got = {
        (r.rec, r.idx): (r.prev_v, r.next_v)
        for r in with_neighbours(rows, ["rec"], ["v"], block=4).collect()
    }
    w = Window.partitionBy("rec").orderBy("idx")
    want = {
        (r.rec, r.idx): (r.p, r.n)
        for r in rows.select("rec", "idx", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n")).collect()
    }
    assert got == want


def test_windows_cut_by_blocks_equal_those_cut_from_whole_recordings(spark):
    samples = _samples(spark, [200, 131])
    for window, overlap in ((4, 2), (7, 5), (3, -1)):
        blocks = F.explode(win.window_blocks(F.col("idx"), window, overlap)).alias("block")
        whole = win.sliding_windows(samples, window, overlap)
        cut = win.sliding_windows(samples.select("*", blocks), window, overlap).select(*whole.columns)
        assert sorted(map(str, cut.collect())) == sorted(map(str, whole.collect())) and whole.count() > 2 * 32
