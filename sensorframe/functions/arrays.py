"""Column expressions over one window's ``ARRAY<DOUBLE>`` channels.

All of them are Spark higher-order functions evaluated on the executors; no
Python runs per row. The three repairs follow the same left-to-right,
write-in-place rule, so a repair can depend on a value repaired just before
it. Two of them are sequential; they fold only over candidate positions
(zeros, or samples far from their right neighbour), which keeps the cost
linear in the window length for realistic data, and a cheap vectorised guard
skips windows that have no candidate at all.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NAN = float("nan")


def _isnan(v: Column) -> Column:
    return F.isnan(v)


def repair_nan(x: Column) -> Column:
    """A NaN becomes the mean of its two neighbours; runs of NaN stay NaN.

    The pass runs left to right and writes in place, but a value can only be
    repaired when both neighbours are numbers, so the left neighbour seen by
    any NaN still holds its original value and the pass is stateless. The left
    neighbour of position 0 is the window's last value; a NaN in the last
    position takes its left neighbour's value.
    """
    n = F.size(x)

    def fix(v: Column, i: Column) -> Column:
        left = F.get(x, F.when(i == 0, n - 1).otherwise(i - 1))
        wrapped = (left + F.get(x, i + 1)) / 2.0
        last = F.coalesce(F.get(x, i - 1), v)
        return F.when(_isnan(v), F.when(i == n - 1, last).otherwise(wrapped)).otherwise(v)

    return F.when(F.array_contains(x, F.lit(NAN)), F.transform(x, fix)).otherwise(x)


def repair_zeros(p: Column) -> Column:
    """Exact zeros become the mean of the current left value and the right value.

    Zero positions are found first, then replaced left to right; the left
    value may be one just repaired, so ``[16, 0, 0, 0, 8]`` becomes
    ``[16, 8, 4, 6, 8]``. The left of position 0 is the window's last value and
    a zero in the last position takes its left neighbour's current value.
    """
    n = F.size(p)
    zeros = F.filter(F.sequence(F.lit(0), n - 1), lambda i: F.get(p, i) == 0.0)
    start = F.struct(
        F.lit(-1).alias("i"),
        F.lit(0.0).alias("v"),
        F.array().cast("array<double>").alias("out"),
    )

    def step(acc: Column, i: Column) -> Column:
        left = (
            F.when(i == 0, F.get(p, n - 1))
            .when(acc["i"] == i - 1, acc["v"])
            .otherwise(F.get(p, i - 1))
        )
        value = F.when(n == 1, F.get(p, i)).when(i == n - 1, left).otherwise(
            (left + F.get(p, i + 1)) / 2.0
        )
        # Everything since the last zero is taken over as it is.
        between = F.slice(p, acc["i"] + 2, i - acc["i"] - 1)
        return F.struct(
            i.alias("i"),
            value.alias("v"),
            F.concat(acc["out"], between, F.array(value)).alias("out"),
        )

    def finish(acc: Column) -> Column:
        return F.concat(acc["out"], F.slice(p, acc["i"] + 2, n))

    return F.when(
        F.array_contains(p, F.lit(0.0)), F.aggregate(zeros, start, step, finish)
    ).otherwise(p)


SPIKE_THRESHOLD = 5000.0


def _bound(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once. Inside a lambda it would be worked out for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def despike(x: Column, threshold: float = SPIKE_THRESHOLD) -> Column:
    """Interior samples far from both neighbours become the neighbours' mean.

    Positions ``1 .. n-2`` are visited left to right: a sample is replaced when
    it differs by more than ``threshold`` from the current left value and from
    the right value; comparisons with NaN are false. A replacement can only
    happen where the sample is far from its (not yet visited) right
    neighbour, so only those candidates are folded over.
    """
    n = F.size(x)
    t = F.lit(float(threshold))

    def far(a: Column, b: Column) -> Column:
        # Hardly any pair is far apart, so the NaN tests come last.
        return (F.abs(a - b) > t) & ~_isnan(a) & ~_isnan(b)

    cands = F.filter(F.sequence(F.lit(1), F.greatest(n - 2, F.lit(1))), lambda i: far(F.get(x, i), F.get(x, i + 1)))
    start = F.struct(
        F.lit(-2).alias("i"),
        F.lit(0.0).alias("v"),
        F.lit(0).alias("done"),
        F.array().cast("array<double>").alias("out"),
    )

    def step(acc: Column, i: Column) -> Column:
        left = F.when(acc["i"] == i - 1, acc["v"]).otherwise(F.get(x, i - 1))
        cur = F.get(x, i)
        hit = far(cur, left)
        value = F.when(hit, (left + F.get(x, i + 1)) / 2.0).otherwise(cur)
        # Everything since the last replacement is taken over as it is.
        between = F.slice(x, acc["done"] + 1, i - acc["done"])
        return F.struct(
            i.alias("i"),
            value.alias("v"),
            F.when(hit, i + 1).otherwise(acc["done"]).alias("done"),
            F.when(hit, F.concat(acc["out"], between, F.array(value))).otherwise(acc["out"]).alias("out"),
        )

    def finish(acc: Column) -> Column:
        return F.when(acc["done"] == 0, x).otherwise(F.concat(acc["out"], F.slice(x, acc["done"] + 1, n)))

    # NaN sorts above every number, so a window holding NaN always takes the
    # slow path; otherwise a value range within the threshold has no spike.
    maybe = (n >= 3) & ((F.array_max(x) - F.array_min(x)) > t)
    return F.when(maybe, F.aggregate(cands, start, step, finish)).otherwise(x)


def _sum(x: Column, of=lambda v: v) -> Column:
    return F.aggregate(x, F.lit(0.0), lambda a, v: a + of(v))


def center(x: Column) -> Column:
    """Subtract the window's own mean; one NaN makes the whole axis NaN."""
    n = F.size(x)
    return F.when(n > 0, _bound(_sum(x) / n, lambda m: F.transform(x, lambda v: v - m))).otherwise(x)


def standardize(p: Column) -> Column:
    """Z-score over the non-NaN values with the population deviation.

    NaN positions stay NaN, a constant window maps to zeros and an all-NaN
    window is returned as it is. The variance carries the usual rounding
    correction of the two-pass algorithm.
    """

    def scale(known: Column) -> Column:
        c = F.size(known).cast("double")

        def by_mean(m: Column) -> Column:
            def deviation(dev: Column) -> Column:
                d = _sum(dev)
                return F.sqrt(F.greatest((_sum(dev, lambda v: v * v) - d * d / c) / c, F.lit(0.0)))

            def apply(sd: Column) -> Column:
                constant = F.transform(p, lambda v: F.when(_isnan(v), v).otherwise(F.lit(0.0)))
                return F.when(sd == 0.0, constant).otherwise(F.transform(p, lambda v: (v - m) / sd))

            return _bound(_bound(F.transform(known, lambda v: v - m), deviation), apply)

        return F.when(F.size(known) == 0, p).otherwise(_bound(_sum(known) / c, by_mean))

    return _bound(F.when(has_nan(p), F.filter(p, lambda v: ~_isnan(v))).otherwise(p), scale)


def has_nan(x: Column) -> Column:
    return F.array_contains(x, F.lit(NAN))


def argmax_first(scores: Column) -> Column:
    """0-based position of the largest score; the first one wins on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def log_sum_exp(scores: Column) -> Column:
    """``ln(sum(exp(s)))`` shifted by the maximum so large scores do not overflow."""
    m = F.array_max(scores)
    return m + F.log(F.aggregate(scores, F.lit(0.0), lambda a, v: a + F.exp(v - m)))


def share_positive(x: Column) -> Column:
    """Share of the values that are greater than 0; NaN is not."""
    return F.size(F.filter(x, lambda v: ~_isnan(v) & (v > 0.0))) / F.size(x)
