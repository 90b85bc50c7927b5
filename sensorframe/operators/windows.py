"""Cutting recordings into overlapping fixed-length windows.

Window ``k`` of a recording covers samples ``[kS, kS + W)`` with stride
``S = W - overlap``; a recording of ``n`` samples gives
``floor((n - W) / S) + 1`` windows when ``n >= W`` and none otherwise. Windows
never mix recordings and are never padded.

Each sample is sent to the (at most ``ceil(W / S)``) windows that contain it
and one ``groupBy`` on the window key assembles them, so no group is larger than ``W`` rows,
however long or skewed a recording is. Samples that were brought together by blocks of
windows (:func:`window_blocks`) aren't shuffled again for that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.schemas import CHANNELS, RECORDING_KEY

DEFAULT_WINDOW = 1200
DEFAULT_OVERLAP = 600


def stride(window: int, overlap: int) -> int:
    """The stride ``W - overlap``; an overlap of at least ``W`` never advances."""
    if window < 1:
        raise ValueError(f"window must be positive, got {window}")
    if overlap >= window:
        raise ValueError(f"overlap ({overlap}) must be smaller than window ({window})")
    return window - overlap


def _floor_div(a: Column, s: int) -> Column:
    return ((a - F.pmod(a, F.lit(s))) / s).cast("long")


def window_count_column(n: Column, window: int, overlap: int) -> Column:
    """``floor((n - W) / S) + 1`` full windows for ``n >= W``, else 0."""
    s = stride(window, overlap)
    return F.when(n >= window, _floor_div(n - window, s) + 1).otherwise(F.lit(0)).cast("long")


#: Neighbouring windows that are cut from the same samples by one task.
BLOCK = 32


def _containing(idx: Column, window: int, s: int) -> tuple[Column, Column]:
    """First and last window that sample ``idx`` can be in; none if the last comes before the first."""
    return F.greatest(F.lit(0).cast("long"), -_floor_div(window - 1 - idx, s)), _floor_div(idx, s)


def _listed(lo: Column, hi: Column, each: int = 1) -> Column:
    return F.when(lo <= hi, F.sequence(_floor_div(lo, each), _floor_div(hi, each))).otherwise(F.array().cast("array<long>"))


def window_blocks(idx: Column, window: int, overlap: int) -> Column:
    """The blocks of :data:`BLOCK` windows that need sample ``idx``: one for most samples, more at a block's edges."""
    return _listed(*_containing(idx, window, stride(window, overlap)), BLOCK)


def sliding_windows(
    samples: DataFrame,
    window: int = DEFAULT_WINDOW,
    overlap: int = DEFAULT_OVERLAP,
    key: tuple[str, ...] = (*RECORDING_KEY, "label"),
    channels: tuple[str, ...] = tuple(CHANNELS),
) -> DataFrame:
    """One row per full window: the key, ``window_idx`` and one array per channel.

    If ``samples`` have a column ``block``, they hold a row for each of their :func:`window_blocks`, and each block lies
    together in its ``place``.
    """
    lo, hi = _containing(F.col("idx"), window, stride(window, overlap))
    block = [c for c in ("block", "place") if c in samples.columns]
    if block:
        lo, hi = F.greatest(lo, F.col("block") * BLOCK), F.least(hi, F.col("block") * BLOCK + BLOCK - 1)
    member = samples.select(*key, *block, "idx", *channels, F.explode(_listed(lo, hi)).alias("window_idx"))
    grouped = member.groupBy(*key, *block, "window_idx").agg(
        F.sort_array(F.collect_list(F.struct("idx", *channels))).alias("s")
    )
    full = grouped.filter(F.size("s") == window)
    return full.select(
        *key,
        F.col("window_idx").cast("int").alias("window_idx"),
        *[F.transform("s", _field(c)).alias(c) for c in channels],
    )


def _field(name: str):
    return lambda e: e[name]


def window_counts(
    samples: DataFrame, window: int = DEFAULT_WINDOW, overlap: int = DEFAULT_OVERLAP
) -> DataFrame:
    """Full windows per recording, from its sample count alone."""
    lengths = samples.groupBy(*RECORDING_KEY).agg(
        F.first("label").alias("label"), F.count("*").alias("samples")
    )
    return length_windows(lengths, window, overlap)


def length_windows(
    lengths: DataFrame, window: int = DEFAULT_WINDOW, overlap: int = DEFAULT_OVERLAP
) -> DataFrame:
    """Full windows of recordings whose ``label`` and number of ``samples`` are known."""
    stride(window, overlap)
    return lengths.select(
        *RECORDING_KEY,
        F.col("label").cast("int").alias("label"),
        "samples",
        window_count_column(F.col("samples"), window, overlap).alias("windows"),
    )
