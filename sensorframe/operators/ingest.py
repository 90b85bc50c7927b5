"""Ingest: landed ACC and PPG rows to one deduplicated four-channel sample table.

The loader lands every matrix row of a recording file as a table row, with
repeated batches and late batches. Ingest

1. keys each landed row by the recording its file belongs to (a join with the
   small recording-file listing),
2. accepts a recording only when both files hold exactly the rows their
   headers promise, from counts that need no shuffle of the samples; every other recording goes to a quarantine table with the
   first reason that applies, and
3. drops repeated rows of accepted recordings and fuses their two sensors in a single shuffle: a
   ``groupBy(recording, idx)`` over the union of both sensors' rows.

Sensors are aligned by row position, never by time stamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.schemas import ACC_CHANNELS, RECORDING_KEY
from sensorframe.session import stored
from sensorframe.sources.listing import (
    DEFAULT_CLASSES,
    encode_labels_column,
    select_recording_files,
)

NAN = float("nan")


def nan_if_null(c: str | Column) -> Column:
    """NULL samples become NaN, so that NaN is the only missing marker."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("double"), F.lit(NAN))


def recording_files(files: DataFrame, classes: Sequence[str] = DEFAULT_CLASSES) -> DataFrame:
    """Well-named recording files with the matrix shape their header gives."""
    return select_recording_files(files, classes, extra_columns=("n_rows", "n_cols"))


def pair_recordings(rec_files: DataFrame) -> DataFrame:
    """One row per recording with its ACC and PPG file ids and a pairing status."""
    paired = rec_files.groupBy(*RECORDING_KEY).agg(
        F.min(F.when(F.col("sensor") == "acc", F.col("file_id"))).alias("acc_file_id"),
        F.min(F.when(F.col("sensor") == "ppg", F.col("file_id"))).alias("ppg_file_id"),
    )
    status = (
        F.when(F.col("acc_file_id").isNotNull() & F.col("ppg_file_id").isNotNull(), "paired")
        .when(F.col("acc_file_id").isNotNull(), "acc_only")
        .otherwise("ppg_only")
    )
    return paired.select(*RECORDING_KEY, "acc_file_id", "ppg_file_id", status.alias("status"))


def encode_labels(rec_files: DataFrame, classes: Sequence[str] = DEFAULT_CLASSES) -> DataFrame:
    """Every recording with its label, the position of its activity in ``classes``."""
    return (
        rec_files.select(*RECORDING_KEY)
        .distinct()
        .withColumn("label", encode_labels_column(classes))
    )


def _keyed_files(rec_files: DataFrame) -> DataFrame:
    return rec_files.select("file_id", *RECORDING_KEY, "sensor", "n_cols")


def read_recordings(rec_files: DataFrame, acc: DataFrame, ppg: DataFrame) -> DataFrame:
    """Each recording file's matrix as one row per distinct landed row position.

    ``cols`` is the matrix row in column order: ``[t, acc_x, acc_y, acc_z]`` for
    ACC, ``[t, ppg]`` or ``[t, ppg, ppg_aux]`` for PPG by the file's width.
    """
    files = _keyed_files(rec_files)
    acc_rows = acc.join(files.filter(F.col("sensor") == "acc"), "file_id").select(
        "file_id",
        *RECORDING_KEY,
        "sensor",
        F.col("row_no").alias("idx"),
        F.array(nan_if_null("t"), *[nan_if_null(c) for c in ACC_CHANNELS]).alias("cols"),
    )
    ppg_cols = F.when(
        F.col("n_cols") == 3,
        F.array(nan_if_null("t"), nan_if_null("ppg"), nan_if_null("ppg_aux")),
    ).otherwise(F.array(nan_if_null("t"), nan_if_null("ppg")))
    ppg_rows = ppg.join(files.filter(F.col("sensor") == "ppg"), "file_id").select(
        "file_id", *RECORDING_KEY, "sensor", F.col("row_no").alias("idx"), ppg_cols.alias("cols")
    )
    return (
        acc_rows.unionByName(ppg_rows)
        .dropDuplicates(["file_id", "idx"])
        .select(*RECORDING_KEY, "sensor", "idx", "cols")
    )


def select_channels(readings: DataFrame) -> DataFrame:
    """Long form of the four signal channels; time and PPG's third column are dropped."""
    acc = readings.filter(F.col("sensor") == "acc").select(
        *RECORDING_KEY,
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("channel"), F.get(F.col("cols"), i).alias("value"))
                    for i, name in enumerate(ACC_CHANNELS, start=1)
                ]
            )
        ).alias("c"),
        "idx",
    )
    acc = acc.select(*RECORDING_KEY, "c.channel", "idx", "c.value")
    ppg = readings.filter(F.col("sensor") == "ppg").select(
        *RECORDING_KEY,
        F.lit("ppg").alias("channel"),
        "idx",
        F.get(F.col("cols"), 1).alias("value"),
    )
    return acc.unionByName(ppg)


#: Samples of a subject that one task brings together, about 900 windows.
TOGETHER = 1 << 19


def fused_rows(
    rec_files: DataFrame, acc: DataFrame, ppg: DataFrame, blocks: Column | None = None
) -> DataFrame:
    """Deduplicate and align both sensors by ``(recording, idx)`` in one shuffle.

    Returns ``subject, activity, record, idx, acc_x, acc_y, acc_z, ppg, has_acc,
    has_ppg`` for every position landed in either sensor. Repeated landed rows
    are identical copies, so ``max`` picks their common value and keeps NaN.

    ``blocks`` lists the parts of a recording that need position ``idx``. Each gets a row of its own, with the part's
    number in ``block``, and a part's rows lie together, so that grouping within it needs no further shuffle. So do a
    subject's parts, in ``places`` (a column of ``rec_files``) groups.
    """
    rows = _landed_rows(rec_files, acc, ppg)
    part = []
    if blocks is not None:
        part = ["block", "place"]
        rows = rows.withColumn("block", F.explode(blocks))
        place = F.pmod(F.xxhash64("activity", "record", "block"), F.col("places"))
        rows = rows.withColumn("place", place).drop("places").repartition("subject", "place")
    return rows.groupBy(*RECORDING_KEY, *part, "idx").agg(
        *[F.max(c).alias(c) for c in (*ACC_CHANNELS, "ppg")],
        F.max("is_acc").alias("has_acc"),
        F.max("is_ppg").alias("has_ppg"),
    )


def _landed_rows(rec_files: DataFrame, acc: DataFrame, ppg: DataFrame) -> DataFrame:
    """Landed rows of both sensors, keyed by recording and ``idx``, with NULL for the other sensor's channels.
    """
    carried = [*RECORDING_KEY, *(c for c in rec_files.columns if c == "places")]
    files = rec_files.select("file_id", "sensor", *carried)
    null = F.lit(None).cast("double")
    acc_rows = acc.join(files.filter(F.col("sensor") == "acc"), "file_id").select(
        *carried,
        F.col("row_no").alias("idx"),
        *[nan_if_null(c).alias(c) for c in ACC_CHANNELS],
        null.alias("ppg"),
        F.lit(True).alias("is_acc"),
        F.lit(False).alias("is_ppg"),
    )
    ppg_rows = ppg.join(files.filter(F.col("sensor") == "ppg"), "file_id").select(
        *carried,
        F.col("row_no").alias("idx"),
        *[null.alias(c) for c in ACC_CHANNELS],
        nan_if_null("ppg").alias("ppg"),
        F.lit(False).alias("is_acc"),
        F.lit(True).alias("is_ppg"),
    )
    return acc_rows.unionByName(ppg_rows)


def fuse_sensors(rec_files: DataFrame, acc: DataFrame, ppg: DataFrame) -> DataFrame:
    """Four-channel rows of paired recordings; ``matched`` is false where one sensor lacks the idx."""
    paired = pair_recordings(rec_files).filter(F.col("status") == "paired").select(*RECORDING_KEY)
    return fused_rows(rec_files, acc, ppg).join(paired, RECORDING_KEY).select(
        *RECORDING_KEY,
        "idx",
        *ACC_CHANNELS,
        "ppg",
        (F.col("has_acc") & F.col("has_ppg")).alias("matched"),
    )


def _landed_positions(sensor: str, rows: DataFrame) -> DataFrame:
    """Row positions landed per file, as one bitmap for each 32,768 positions."""
    return rows.groupBy("file_id", F.bitmap_bucket_number("row_no").alias("bucket")).agg(
        F.lit(sensor).alias("sensor"),
        F.bitmap_construct_agg(F.bitmap_bit_position("row_no")).alias("bits"),
        F.min("row_no").alias("lo"),
        F.max("row_no").alias("hi"),
        F.count("*").alias("landed"),
    )


def recording_status(rec_files: DataFrame, acc: DataFrame, ppg: DataFrame) -> DataFrame:
    """Per recording with a file: distinct landed rows per sensor and the reject reason.

    ``reason`` is NULL for an accepted recording; ``landed`` counts its rows of both sensors with
    repeats. Only file ids and row positions are read. Tasks turn them into bitmaps, so the exact distinct
    counts need no shuffle of the samples and a very long recording costs no more than many short ones.
    """
    landed = _landed_positions("acc", acc).unionByName(_landed_positions("ppg", ppg))
    buckets = (
        landed.join(rec_files.select("file_id", "sensor", *RECORDING_KEY), ["file_id", "sensor"])
        .groupBy(*RECORDING_KEY, "sensor", "bucket")
        .agg(
            F.bitmap_count(F.bitmap_or_agg("bits")).alias("rows"),
            F.min("lo").alias("lo"),
            F.max("hi").alias("hi"),
            F.sum("landed").alias("landed"),
        )
    )
    of = {s: F.col("sensor") == s for s in ("acc", "ppg")}
    stats = buckets.groupBy(*RECORDING_KEY).agg(
        F.sum("landed").alias("landed"),
        *[F.sum(F.when(of[s], F.col("rows"))).alias(f"{s}_rows") for s in of],
        *[F.min(F.when(of[s], F.col("lo"))).alias(f"{s}_min") for s in of],
        *[F.max(F.when(of[s], F.col("hi"))).alias(f"{s}_max") for s in of],
    )
    shapes = rec_files.groupBy(*RECORDING_KEY).agg(
        *[F.min(F.when(of[s], F.col("file_id"))).alias(f"{s}_file_id") for s in of],
        *[F.min(F.when(of[s], F.col("n_rows"))).alias(f"{s}_n") for s in of],
    )
    both = shapes.join(stats, RECORDING_KEY, "left")
    acc_rows = F.coalesce(F.col("acc_rows"), F.lit(0))
    ppg_rows = F.coalesce(F.col("ppg_rows"), F.lit(0))

    def exact(rows: Column, sensor: str) -> Column:
        n = F.col(f"{sensor}_n")
        whole = (rows == n) & (F.col(f"{sensor}_min") == 0) & (F.col(f"{sensor}_max") == n - 1)
        return F.coalesce(whole, F.lit(False))

    reason = (
        F.when(F.col("acc_file_id").isNull() | F.col("ppg_file_id").isNull(), "orphan")
        .when((acc_rows == 0) | (ppg_rows == 0), "no_rows")
        .when(~exact(acc_rows, "acc") | ~exact(ppg_rows, "ppg"), "row_gap")
        .when(F.col("acc_n") != F.col("ppg_n"), "length_mismatch")
    )
    return both.select(
        *RECORDING_KEY,
        reason.alias("reason"),
        acc_rows.cast("long").alias("acc_rows"),
        ppg_rows.cast("long").alias("ppg_rows"),
        F.coalesce("landed", F.lit(0)).cast("long").alias("landed"),
    )


def accepted_lengths(status: DataFrame, classes: Sequence[str] = DEFAULT_CLASSES) -> DataFrame:
    """Accepted recordings with their label and number of samples."""
    return status.filter(F.col("reason").isNull()).select(
        *RECORDING_KEY, encode_labels_column(classes).alias("label"), F.col("acc_rows").alias("samples")
    )


def accepted_samples(
    status: DataFrame,
    rec_files: DataFrame,
    acc: DataFrame,
    ppg: DataFrame,
    classes: Sequence[str] = DEFAULT_CLASSES,
    blocks: Column | None = None,
) -> DataFrame:
    """One row per accepted recording and idx (and block, see :func:`fused_rows`); the samples are shuffled once."""
    accepted = status.filter(F.col("reason").isNull()).select(*RECORDING_KEY)
    files = rec_files.join(accepted, RECORDING_KEY, "left_semi")
    if blocks is not None:
        places = F.ceil(F.sum("acc_rows") / TOGETHER).alias("places")
        files = files.join(status.filter(F.col("reason").isNull()).groupBy("subject").agg(places), "subject")
    return fused_rows(files, acc, ppg, blocks).select(
        "subject",
        "activity",
        encode_labels_column(classes).alias("label"),
        "record",
        "idx",
        *ACC_CHANNELS,
        "ppg",
        *([] if blocks is None else ["block", "place"]),
    )


def rejected_recordings(status: DataFrame) -> DataFrame:
    """One row per recording that has a recording file and isn't accepted."""
    return status.filter(F.col("reason").isNotNull()).select(*RECORDING_KEY, "reason", "acc_rows", "ppg_rows")


def ingest(
    rec_files: DataFrame,
    acc: DataFrame,
    ppg: DataFrame,
    classes: Sequence[str] = DEFAULT_CLASSES,
) -> tuple[DataFrame, DataFrame]:
    """The accepted samples and the rejected recordings.

    What is accepted is decided first, from small counts that are stored once.
    """
    status = stored(recording_status(rec_files, acc, ppg), "recordings")
    return accepted_samples(status, rec_files, acc, ppg, classes), rejected_recordings(status)


# Summaries over the samples table -------------------------------------------


def recording_census(lengths: DataFrame) -> DataFrame:
    """Recordings, samples and recording length range per subject and activity."""
    return (
        lengths.groupBy("subject", "activity")
        .agg(
            F.first("label").alias("label"),
            F.count("*").alias("records"),
            F.sum("samples").alias("samples"),
            F.min("samples").alias("min_length"),
            F.max("samples").alias("max_length"),
        )
        .select(
            "subject",
            "activity",
            F.col("label").cast("int"),
            "records",
            F.col("samples").cast("long"),
            "min_length",
            "max_length",
        )
    )


#: Samples per block when neighbours are looked up inside a recording. Blocks
#: bound the size of one window-function partition however long a recording is.
NEIGHBOUR_BLOCK = 1 << 16


def with_neighbours(
    df: DataFrame, key: Sequence[str], columns: Sequence[str], block: int = NEIGHBOUR_BLOCK
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>``: the values at ``idx - 1`` and ``idx + 1``.

    Rows are ordered by ``idx`` inside blocks of ``block`` positions, so no
    task ever holds more than one block of one series. The rows at a block's edges are
    sent to the neighbouring block too, which needs them only as neighbours.
    """
    own = F.floor(F.col("idx") / block)
    pos = F.pmod(F.col("idx"), F.lit(block))
    blocks = F.when(pos == 0, F.array(own, own - 1)).when(pos == block - 1, F.array(own, own + 1)).otherwise(F.array(own))
    w = Window.partitionBy(*key, "_block").orderBy("idx")
    return (
        df.select("*", F.explode(blocks).alias("_block"))
        .select(
            "*",
            *[F.lag(c).over(w).alias(f"prev_{c}") for c in columns],
            *[F.lead(c).over(w).alias(f"next_{c}") for c in columns],
        )
        .filter(F.col("_block") == own)
        .drop("_block")
    )


SPIKE_THRESHOLD = 5000.0


def _spike(value: Column, prev: Column, nxt: Column, threshold: float) -> Column:
    # NumPy compares NaN as false; Spark orders NaN above every number, so the
    # NaN tests are explicit.
    ok = ~(F.isnan(value) | F.isnan(prev) | F.isnan(nxt))
    return F.coalesce(
        ok & (F.abs(value - prev) > threshold) & (F.abs(value - nxt) > threshold), F.lit(False)
    )


def signal_quality_report(samples: DataFrame, status: DataFrame, threshold: float = SPIKE_THRESHOLD) -> DataFrame:
    """Defects per accepted recording, counted on the whole recording.

    ``acc_spikes`` counts (idx, axis) pairs whose value differs from both
    neighbours by more than ``threshold``; ``repeated_rows`` counts landed rows
    beyond the first per file and row position, from :func:`recording_status`.
    """
    near = with_neighbours(samples, RECORDING_KEY, ACC_CHANNELS)
    spikes = sum(
        _spike(F.col(c), F.col(f"prev_{c}"), F.col(f"next_{c}"), threshold).cast("long")
        for c in ACC_CHANNELS
    )
    defects = near.groupBy(*RECORDING_KEY).agg(
        F.count("*").alias("samples"),
        F.count_if(F.isnan("acc_x") | F.isnan("acc_y") | F.isnan("acc_z")).alias("acc_nan"),
        F.count_if(F.isnan("ppg")).alias("ppg_nan"),
        F.count_if(F.col("ppg") == 0.0).alias("ppg_zero"),
        F.sum(spikes).alias("acc_spikes"),
    )
    # An accepted recording holds exactly ``samples`` distinct rows in each of
    # its two files, so every landed row beyond those is a repeat.
    return defects.join(status.select(*RECORDING_KEY, "landed"), RECORDING_KEY).select(
        *RECORDING_KEY,
        "samples",
        "acc_nan",
        "ppg_nan",
        "ppg_zero",
        F.coalesce(F.col("acc_spikes"), F.lit(0)).cast("long").alias("acc_spikes"),
        (F.col("landed") - 2 * F.col("samples")).cast("long").alias("repeated_rows"),
    )
