"""Per-window repairs and normalisation: worked cases and closed forms."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorframe.functions import arrays as A
from tests.expected_windows import without_nan, without_spikes, without_zeros

NAN = float("nan")


def _apply(spark, fn, rows):
    df = spark.createDataFrame([([float(v) for v in r],) for r in rows], "x array<double>")
    return [r.y for r in df.select(fn(F.col("x")).alias("y")).collect()]


def _same(a, b):
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert (math.isnan(x) and math.isnan(y)) or x == pytest.approx(y, abs=1e-12), (a, b)


CASES = {
    "repair_nan": (
        A.repair_nan,
        [
            ([2, NAN, 6, 8], [2, 4, 6, 8]),
            ([2, NAN, NAN, 8], [2, NAN, NAN, 8]),
            ([NAN, 4, 6, 10], [7, 4, 6, 10]),
            ([2, 4, 6, NAN], [2, 4, 6, 6]),
        ],
    ),
    "repair_zeros": (
        A.repair_zeros,
        [
            ([8, 0, 0, 4], [8, 4, 4, 4]),
            ([16, 0, 0, 0, 8], [16, 8, 4, 6, 8]),
            ([0, 4, 6, 10], [7, 4, 6, 10]),
            ([2, 4, 6, 0], [2, 4, 6, 6]),
        ],
    ),
    "despike": (
        A.despike,
        [
            ([0, 9000, 10], [0, 5, 10]),
            ([0, 5000, 0], [0, 5000, 0]),
            ([0, 9000, 0, 9000, 0], [0, 0, 0, 0, 0]),
            ([0, 9000, 9000, 0], [0, 9000, 9000, 0]),
            ([0, 6000, 20000], [0, 10000, 20000]),
            ([9000, 0, 0, 9000], [9000, 0, 0, 9000]),
            ([0, 9000, NAN, NAN, 0], [0, 9000, NAN, NAN, 0]),
        ],
    ),
    "center": (A.center, [([1, 2, 3, 6], [-2, -1, 0, 3]), ([1, NAN, NAN, 6], [NAN] * 4)]),
    "standardize": (
        A.standardize,
        [
            ([2, 4, 4, 4, 5, 5, 7, 9], [-1.5, -0.5, -0.5, -0.5, 0, 0, 1, 2]),
            ([5, 5, 5, 5], [0, 0, 0, 0]),
            ([1, NAN, NAN, 3], [-1, NAN, NAN, 1]),
        ],
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_worked_cases(spark, name):
    fn, cases = CASES[name]
    got = _apply(spark, fn, [c[0] for c in cases])
    for (inp, want), have in zip(cases, got):
        _same(have, [float(v) for v in want])


def _random_windows(seed, n, width):
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n):
        w = rng.integers(-3000, 3000, width).astype(float)
        w[rng.random(width) < 0.08] = NAN
        w[rng.random(width) < 0.1] = 0.0
        spikes = rng.random(width) < 0.1
        w[spikes] = rng.choice([-1, 1], spikes.sum()) * rng.integers(6000, 14000, spikes.sum())
        out.append(w.tolist())
    return out


@pytest.mark.parametrize(
    "fn,expected", [(A.repair_nan, without_nan), (A.repair_zeros, without_zeros), (A.despike, without_spikes)]
)
def test_repairs_match_expected_windows(spark, fn, expected):
    windows = _random_windows(7, 60, 40)
    got = _apply(spark, fn, windows)
    for w, have in zip(windows, got):
        _same(have, expected(w))


def test_long_runs_of_zeros_halve(spark):
    window = [1024.0] + [0.0] * 1199
    _same(_apply(spark, A.repair_zeros, [window])[0], without_zeros(window))
    _same(_apply(spark, A.repair_zeros, [[0.0] * 1200])[0], [0.0] * 1200)


def test_clean_input_is_left_alone(spark):
    windows = [[float(v) for v in range(1, 41)], [100.0] * 40]
    for fn in (A.repair_nan, A.repair_zeros, A.despike):
        for w, have in zip(windows, _apply(spark, fn, windows)):
            _same(have, w)


def test_normalised_windows_have_zero_mean_and_unit_deviation(spark):
    rng = np.random.default_rng(3)
    windows = [rng.integers(0, 5000, 50).astype(float).tolist() for _ in range(20)]
    for have in _apply(spark, A.standardize, windows):
        v = np.asarray(have)
        assert abs(v.mean()) < 1e-9 and abs(v.std() - 1.0) < 1e-9
    for have in _apply(spark, A.center, windows):
        assert abs(sum(have)) < 1e-6


def test_argmax_and_log_sum_exp(spark):
    df = spark.createDataFrame([([1.0, 3.0, 3.0],), ([0.0, 0.0, 0.0],), ([1000.0, 0.0, 1000.0],)], "x array<double>")
    rows = df.select(A.argmax_first(F.col("x")).alias("p"), A.log_sum_exp(F.col("x")).alias("l")).collect()
    assert [r.p for r in rows] == [1, 0, 0]
    assert rows[1].l == pytest.approx(math.log(3))
    assert rows[2].l == pytest.approx(1000.0 + math.log(2))


def test_deviation_is_worked_out_once_for_a_window(spark):
    rows = spark.createDataFrame([([1.0, 2.0, 4.0],)], "p array<double>")
    plan = rows.select(A.standardize(F.col("p")).alias("z"))._jdf.queryExecution().analyzed().toString()
    assert plan.upper().count("SQRT(") == 1
