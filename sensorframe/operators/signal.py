"""Per-window repairs and normalisation as DataFrame operators.

Each operator maps every window row to one row, touching only its arrays, so
all of them run in the stage that assembled the windows: no shuffle, no
Python. Cleaning runs after windowing and on each window's own values, so a
sample shared by two overlapping windows may be repaired differently in each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions import arrays
from sensorframe.schemas import ACC_CHANNELS, CHANNELS


def _map_arrays(df: DataFrame, channels: Sequence[str], fn) -> DataFrame:
    return df.withColumns({c: fn(df[c]) for c in channels})


def repair_nan(windows: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Isolated NaN values become the mean of their two neighbours."""
    return _map_arrays(windows, channels, arrays.repair_nan)


def repair_zeros(windows: DataFrame, channels: Sequence[str] = ("ppg",)) -> DataFrame:
    """Pulse dropouts (exact zeros) are repaired left to right."""
    return _map_arrays(windows, channels, arrays.repair_zeros)


def despike(
    windows: DataFrame,
    channels: Sequence[str] = ACC_CHANNELS,
    threshold: float = arrays.SPIKE_THRESHOLD,
) -> DataFrame:
    """Accelerometer spikes far from both neighbours are replaced left to right."""
    return _map_arrays(windows, channels, lambda c: arrays.despike(c, threshold))


def clean_windows(windows: DataFrame) -> DataFrame:
    """NaN repair on all channels, then pulse zeros, then accelerometer spikes."""
    return windows.transform(repair_nan).transform(repair_zeros).transform(despike)


def center(windows: DataFrame, channels: Sequence[str] = ACC_CHANNELS) -> DataFrame:
    """Subtract each window's own mean from each accelerometer axis."""
    return _map_arrays(windows, channels, arrays.center)


def standardize(windows: DataFrame, channels: Sequence[str] = ("ppg",)) -> DataFrame:
    """Z-score the pulse signal within each window."""
    return _map_arrays(windows, channels, arrays.standardize)


def normalize_windows(windows: DataFrame) -> DataFrame:
    """Centre the accelerometer axes and z-score the pulse signal, per window."""
    return windows.transform(center).transform(standardize)


def cleaning_residue(cleaned: DataFrame) -> DataFrame:
    """Per subject and channel: windows, those with NaN in it, its NaN samples, and windows with any NaN.

    Overlapping windows count a sample each. Subjects without windows give no rows.
    """
    counts = cleaned.select("subject", *[F.size(F.filter(c, F.isnan)).alias(c) for c in CHANNELS])
    skipped = F.count_if(F.greatest(*CHANNELS) > 0)
    per_channel = [
        F.struct(F.lit(c).alias("channel"), F.count_if(F.col(c) > 0).alias("nan_windows"), F.sum(c).alias("nan_samples")) for c in CHANNELS
    ]
    found = counts.groupBy("subject").agg(
        F.count("*").alias("windows"), skipped.alias("skipped_windows"), F.array(*per_channel).alias("channels")
    )
    return found.select("subject", "windows", "skipped_windows", F.explode("channels").alias("c")).select(
        "subject", "c.channel", "windows", "c.nan_windows", "c.nan_samples", "skipped_windows"
    )


def signal_drift(samples: DataFrame, width: float = 256.0) -> DataFrame:
    """Largest distance between the distributions of old and new values, per activity and channel.

    ``samples`` has a boolean column ``new``. Equal values are counted before anything is ordered, and running sums are taken
    over ranges of ``width`` first, then inside each range, so no task orders all values of a channel.
    NaN counts as no value. ``distance`` is NULL unless both sides have values.
    """
    values = F.explode(F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("value")) for c in CHANNELS])).alias("v")
    known = ~F.isnan("value")
    counts = (
        samples.select("activity", "new", values)
        .select("activity", "new", "v.*")
        .groupBy("activity", "channel", "value", F.rint(F.col("value") / width).alias("range"))
        .agg(F.count_if(known & ~F.col("new")).alias("old"), F.count_if(known & F.col("new")).alias("new"))
    )
    series = ["activity", "channel"]
    before = Window.partitionBy(*series).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*series)
    sides = ("old", "new")
    ranges = (
        counts.groupBy(*series, "range")
        .agg(*[F.sum(s).alias(s) for s in sides])
        .select(*series, "range", *[F.coalesce(F.sum(s).over(before), F.lit(0)).alias(f"{s}_before") for s in sides],
                *[F.sum(s).over(whole).alias(f"{s}_samples") for s in sides])
    )
    inside = Window.partitionBy(*series, "range").orderBy("value")
    joined = counts.select("*", *[F.sum(s).over(inside).alias(f"{s}_inside") for s in sides]).join(ranges, [*series, "range"])
    share = {s: F.try_divide(F.col(f"{s}_before") + F.col(f"{s}_inside"), F.col(f"{s}_samples")) for s in sides}
    return joined.groupBy(*series).agg(
        *[F.max(f"{s}_samples").alias(f"{s}_samples") for s in sides],
        F.max(F.abs(share["old"] - share["new"])).alias("distance"),
    )
