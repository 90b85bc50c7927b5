"""Dataset-level operators: class balance, oversampling, splits, order and layout.

Rows are identified by explicit keys (``subject, label, record, window_idx,
copy``) rather than by their position, so every operator here is a filter,
a projection, an aggregate or a join with a small, size-checked side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorframe.functions.arrays import has_nan
from sensorframe.schemas import CHANNELS, DATASET_COLUMNS, ROW_KEY
from sensorframe.session import shared_dir

DEFAULT_TRAIN = (0, 1, 2, 3)
DEFAULT_VALIDATION = (4,)
DEFAULT_TEST = (5, 6)


# Class balance and oversampling ----------------------------------------------


def class_balance(window_counts: DataFrame) -> DataFrame:
    """Per subject and label: windows, whether label 0 is the largest, and the multiplier.

    ``window_counts`` holds ``subject, label, windows`` rows at any grain (for
    example one per recording); they are summed per subject and label. Counts
    can come from recording lengths, so the windows need not be built first.
    """
    per_class = (
        window_counts.groupBy("subject", "label")
        .agg(F.sum("windows").cast("long").alias("windows"))
        .filter(F.col("windows") > 0)
    )
    subj = Window.partitionBy("subject")
    n0 = F.coalesce(F.max(F.when(F.col("label") == 0, F.col("windows"))).over(subj), F.lit(0))
    return per_class.select(
        F.col("subject").cast("int"),
        F.col("label").cast("int"),
        "windows",
        (F.max("windows").over(subj) <= n0).alias("majority_ok"),
        F.when(F.col("label") == 0, F.lit(1))
        .otherwise((n0 - F.pmod(n0, F.col("windows"))) / F.col("windows"))
        .cast("long")
        .alias("multiplier"),
    )


def count_windows(windows: DataFrame) -> DataFrame:
    """``subject, label, windows`` counted from built windows."""
    return windows.groupBy("subject", "label").agg(F.count("*").alias("windows"))


def multipliers(balance: DataFrame, subjects: Sequence[int]) -> DataFrame:
    """The oversampling multiplier of every (subject, label) of the listed subjects.

    Raises ``ValueError`` when a listed subject has a class larger than its
    class 0, before any window is built or stored.
    """
    listed = [int(s) for s in subjects]
    # One row per listed subject and class: a summary bounded by the parameters,
    # collected once so the check and the join do not recount the windows.
    chosen = balance.filter(F.col("subject").isin(listed)).collect()
    bad = sorted({r.subject for r in chosen if not r.majority_ok})
    if bad:
        raise ValueError(f"class 0 is not the largest class of subject(s) {bad}")
    return balance.sparkSession.createDataFrame(
        [(r.subject, r.label, r.multiplier) for r in chosen],
        "subject int, label int, multiplier long",
    )


def oversample(windows: DataFrame, factors: DataFrame) -> DataFrame:
    """Repeat each window of a listed subject ``multiplier`` times as ``copy`` 0..m-1.

    ``factors`` is the small ``subject, label, multiplier`` table of
    :func:`multipliers`; windows of other subjects appear once with copy 0.
    """
    joined = windows.join(factors, ["subject", "label"], "left")
    m = F.coalesce(F.col("multiplier"), F.lit(1)).cast("int")
    return joined.select(
        *[c for c in windows.columns],
        F.explode(F.sequence(F.lit(0), m - 1)).alias("copy"),
    ).select(*[c for c in DATASET_COLUMNS if c in windows.columns or c == "copy"])


def balance_summary(balance: DataFrame, activities: DataFrame, subjects: Sequence[int]) -> DataFrame:
    """Windows per subject and activity before and after oversampling.

    ``activities`` maps ``subject, label`` to the activity name.
    """
    listed = [int(s) for s in subjects]
    multipliers(balance, listed)
    m = F.when(F.col("subject").isin(listed), F.col("multiplier")).otherwise(F.lit(1)).cast("long")
    return balance.join(activities, ["subject", "label"]).select(
        "subject",
        "activity",
        "label",
        F.col("windows").alias("before"),
        m.alias("multiplier"),
        (F.col("windows") * m).alias("after"),
    )


def subject_index(subjects: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Windows per subject before and after oversampling, 0 for subjects without any.

    ``subjects`` lists every subject with a recording file; ``before`` and
    ``after`` hold ``subject, windows`` counts at any grain.
    """
    b = before.groupBy("subject").agg(F.sum("windows").alias("before"))
    a = after.groupBy("subject").agg(F.sum("windows").alias("after"))
    return (
        subjects.select(F.col("subject").cast("int")).distinct()
        .join(b, "subject", "left")
        .join(a, "subject", "left")
        .select(
            "subject",
            F.coalesce("before", F.lit(0)).cast("long").alias("before"),
            F.coalesce("after", F.lit(0)).cast("long").alias("after"),
        )
    )


# Subject selection and splits -------------------------------------------------


def select_subjects(rows: DataFrame, subjects: Sequence[int]) -> DataFrame:
    """Rows of ``subjects[p]`` for every list position ``p``, tagged ``list_pos = p``.

    A repeated id repeats its rows under another position. The subject filter
    reaches the scan (and prunes subject partitions); positions come from a
    per-row ``explode`` of the matching list positions, so no join is needed.
    """
    ids = [int(s) for s in subjects]
    if not ids:
        return rows.limit(0).select(F.lit(0).alias("list_pos"), *rows.columns)
    ordered = F.array(*[F.lit(s) for s in ids])
    positions = F.filter(
        F.sequence(F.lit(0), F.lit(len(ids) - 1)), lambda p: F.get(ordered, p) == F.col("subject")
    )
    return (
        rows.filter(F.col("subject").isin(sorted(set(ids))))
        .select(F.explode(positions).alias("list_pos"), *rows.columns)
        .withColumn("list_pos", F.col("list_pos").cast("int"))
    )


def _check_disjoint(*lists: Sequence[int]) -> None:
    seen: set[int] = set()
    for ids in lists:
        for s in ids:
            if int(s) in seen:
                raise ValueError(f"subject {s} is listed more than once across the splits")
            seen.add(int(s))


def split_column(
    train: Sequence[int] = DEFAULT_TRAIN,
    validation: Sequence[int] = DEFAULT_VALIDATION,
    test: Sequence[int] = DEFAULT_TEST,
) -> Column:
    """``train``/``validation``/``test`` by subject; unlisted subjects are train."""
    _check_disjoint(train, validation, test)
    s = F.col("subject")
    col = F.lit("train")
    if test:
        col = F.when(s.isin([int(x) for x in test]), "test").otherwise(col)
    if validation:
        col = F.when(s.isin([int(x) for x in validation]), "validation").otherwise(col)
    return col


def assign_splits(
    rows: DataFrame,
    train: Sequence[int] = DEFAULT_TRAIN,
    validation: Sequence[int] = DEFAULT_VALIDATION,
    test: Sequence[int] = DEFAULT_TEST,
) -> DataFrame:
    """Every row with its split; a projection, so no shuffle."""
    return rows.withColumn("split", split_column(train, validation, test))


def training_splits(
    rows: DataFrame,
    train: Sequence[int] = DEFAULT_TRAIN,
    validation: Sequence[int] = DEFAULT_VALIDATION,
    test: Sequence[int] = DEFAULT_TEST,
) -> DataFrame:
    """Rows tagged by split, with the oversampled copies of test rows dropped."""
    tagged = assign_splits(rows, train, validation, test)
    return tagged.filter((F.col("split") != "test") | (F.col("copy") == 0))


def concat_windows(*frames: DataFrame) -> DataFrame:
    """Append window sets by column name, keeping duplicates."""
    if not frames:
        raise ValueError("nothing to concatenate")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Profiles and counts ----------------------------------------------------------


def dataset_profile(rows: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Rows, distinct labels, channel count and the array length range."""
    shortest = F.least(*[F.size(c) for c in channels])
    longest = F.greatest(*[F.size(c) for c in channels])
    return rows.agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("label").alias("num_classes"),
        F.lit(len(channels)).alias("channels"),
        F.min(shortest).cast("int").alias("window_min"),
        F.max(longest).cast("int").alias("window_max"),
    )


def split_class_counts(rows: DataFrame) -> DataFrame:
    """Windows, copies and distinct subjects per split and label."""
    return rows.groupBy("split", "label").agg(
        F.count("*").alias("windows"),
        F.count_if(F.col("copy") > 0).alias("copies"),
        F.count_distinct("subject").alias("subjects"),
    )


# Canonical order ----------------------------------------------------------------


def order_key(prefix: str | None = None) -> list[Column]:
    """Sort key of the stored order: subject, originals first, label, copy, record, window."""
    c = (lambda n: F.col(f"{prefix}.{n}")) if prefix else F.col
    return [c("subject"), c("copy") > 0, c("label"), c("copy"), c("record"), c("window_idx")]


def canonical_order(rows: DataFrame) -> DataFrame:
    """Keys and ``row_pos``, the 0-based rank in the stored order.

    Only the five key columns are sorted. A range-partitioned sort spreads
    even a dominant subject over many tasks; ``monotonically_increasing_id``
    numbers rows inside each sorted partition, and a prefix sum over the
    per-partition counts (one row per partition) turns those into global
    ranks. The sorted keys are checkpointed so that both passes see the same
    partitions.
    """
    keys = rows.select(*ROW_KEY)
    sort_cols = order_key()
    spark = rows.sparkSession
    shared_dir(spark)
    ordered = (
        keys.orderBy(*sort_cols)
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftrightunsigned(F.col("_id"), 33)
    local = F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = ordered.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    ).select("_part", F.coalesce("_off", F.lit(0)).alias("_off"))
    # One row per sorted partition, so broadcasting the offsets is always safe.
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .select(*ROW_KEY, (F.col("_off") + local).alias("row_pos"))
    )


def rank_in_order(rows: DataFrame, examples: DataFrame) -> DataFrame:
    """``row_pos`` of a few example rows: how many rows sort before each.

    One aggregate over the key columns with one conditional count per example
    row, instead of numbering the whole table.
    """
    ex = examples.select(*ROW_KEY).collect()
    key = F.struct(*[k.alias(f"k{i}") for i, k in enumerate(order_key())])
    counts = []
    for j, r in enumerate(ex):
        probe = F.struct(
            *[
                v.alias(f"k{i}")
                for i, v in enumerate(
                    [
                        F.lit(r.subject),
                        F.lit(r.copy > 0),
                        F.lit(r.label),
                        F.lit(r.copy),
                        F.lit(r.record),
                        F.lit(r.window_idx),
                    ]
                )
            ]
        )
        counts.append(F.count_if(key < probe).alias(f"c{j}"))
    if not ex:
        return examples.sparkSession.createDataFrame([], "subject int, label int, record int, window_idx int, copy int, row_pos long")
    got = rows.select(*ROW_KEY).agg(*counts).collect()[0]
    data = [(r.subject, r.label, r.record, r.window_idx, r.copy, int(got[f"c{j}"])) for j, r in enumerate(ex)]
    return examples.sparkSession.createDataFrame(
        data, "subject int, label int, record int, window_idx int, copy int, row_pos long"
    )


def ranked(examples: DataFrame) -> DataFrame:
    """A few example rows with their ``rank`` (1 first) by ``row_pos``."""
    rank = F.row_number().over(Window.orderBy("row_pos")).cast("int")
    return examples.select(rank.alias("rank"), "row_pos", *ROW_KEY, *CHANNELS)


def take_examples(rows: DataFrame, all_rows: DataFrame, split: str = "test", n: int = 3) -> DataFrame:
    """The first ``n`` rows of ``split`` in stored order, ranked 1..n, with their ``row_pos``.

    ``rows`` carries a ``split`` column; ``all_rows`` is the whole stored
    dataset that ``row_pos`` counts over. The first rows come from a top-k
    (each task keeps ``n`` rows), never a full sort.
    """
    chosen = rows.filter(F.col("split") == split).orderBy(*order_key()).limit(n)
    chosen = chosen.select(*ROW_KEY, *CHANNELS)
    positions = rank_in_order(all_rows, chosen)
    return ranked(chosen.join(F.broadcast(positions), ROW_KEY))


def attach_subjects(rows: DataFrame, counts: DataFrame, bucket: int = 1 << 16) -> DataFrame:
    """Recover ``subject`` from ``row_pos`` and per-subject row counts.

    Subject ``s`` owns positions ``[start_s, start_s + count_s)`` with starts
    from a running sum in subject order (one row per subject). The range join
    is an equi-join on ``row_pos / bucket``: each subject's range is listed
    once per bucket it touches, so the small side stays small and no row meets
    more than a few candidate ranges. A position outside every range raises.
    """
    w = Window.orderBy("subject").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counts.filter(F.col("count") > 0).select(
        F.col("subject").cast("int"),
        F.coalesce(F.sum("count").over(w), F.lit(0)).cast("long").alias("start"),
        F.col("count").cast("long"),
    ).withColumn("end", F.col("start") + F.col("count"))
    first_b = (F.col("start") / bucket).cast("long")
    last_b = ((F.col("end") - 1) / bucket).cast("long")
    buckets = ranges.select(
        "subject", "start", "end", F.explode(F.sequence(first_b, last_b)).alias("_b")
    )
    tagged = rows.withColumn(
        "_b", F.when(F.col("row_pos") >= 0, (F.col("row_pos") / bucket).cast("long"))
    )
    joined = tagged.join(
        buckets,
        (tagged["_b"] == buckets["_b"])
        & (tagged["row_pos"] >= buckets["start"])
        & (tagged["row_pos"] < buckets["end"]),
        "left",
    )
    subject = F.when(
        buckets["subject"].isNull(),
        F.raise_error(F.concat(F.lit("row_pos outside every subject range: "), F.col("row_pos").cast("string"))),
    ).otherwise(buckets["subject"])
    return joined.select("row_pos", subject.cast("int").alias("subject"))


# Wide layout --------------------------------------------------------------------


def to_wide(rows: DataFrame, window: int, keys: Sequence[str] = ("subject", "record", "window_idx", "copy")) -> DataFrame:
    """One column per time step ``"0"`` .. ``"W-1"``, each ``[acc_x, acc_y, acc_z, ppg]``, plus ``target``.

    This layout is for import and export only: its ``W + 1`` columns are far
    beyond what whole-stage code generation handles well. The steps are put together once for each row,
    so every column is a short expression.
    """
    steps = F.transform(F.sequence(F.lit(0), F.lit(window - 1)), lambda i: F.array(*[F.get(F.col(c), i) for c in CHANNELS]))
    return rows.select(*keys, steps.alias("_steps"), F.col("label").cast("double").alias("target")).selectExpr(
        *keys, *[f"get(_steps, {i}) AS `{i}`" for i in range(window)], "target"
    )


def from_wide(wide: DataFrame, keys: Sequence[str] = ("subject", "record", "window_idx", "copy")) -> DataFrame:
    """Rebuild the four arrays from step columns taken in numeric name order.

    Each step column is named once, inside a function over arrays: Spark evaluates that as it is. As an expression of
    its own, an array of so many columns would become more code than Spark's driver can compile.
    """
    names = sorted((c for c in wide.columns if c.isdigit()), key=int)
    steps = F.expr(f"array({', '.join(f'`{c}`' for c in names)})")
    channels = F.array(*[F.lit(i) for i in range(len(CHANNELS))])
    return wide.select(
        *keys,
        F.col("target").cast("int").alias("label"),
        F.transform(channels, lambda i: F.transform(steps, lambda step: F.get(step, i))).alias("_channels"),
    ).select(
        "subject",
        "label",
        "record",
        "window_idx",
        "copy",
        *[F.get("_channels", i).alias(c) for i, c in enumerate(CHANNELS)],
    )


# Checks -------------------------------------------------------------------------


def check_dataset(rows: DataFrame, window: int, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Three checks: array shape, one label per row, and NaN windows as a warning."""
    bad_shape = F.lit(False)
    nan_any = F.lit(False)
    for c in channels:
        bad_shape = bad_shape | F.col(c).isNull() | (F.size(c) != window)
        nan_any = nan_any | F.coalesce(has_nan(F.col(c)), F.lit(False))
    agg = rows.agg(
        F.count_if(bad_shape).alias("input_shape"),
        F.count_if(F.col("label").isNull()).alias("output_shape"),
        F.count_if(nan_any).alias("nan_windows"),
    )
    return agg.select(
        F.explode(
            F.array(
                F.struct(F.lit("input_shape").alias("check_name"), F.lit("error").alias("severity"), F.col("input_shape").alias("violations")),
                F.struct(F.lit("output_shape").alias("check_name"), F.lit("error").alias("severity"), F.col("output_shape").alias("violations")),
                F.struct(F.lit("nan_windows").alias("check_name"), F.lit("warning").alias("severity"), F.col("nan_windows").alias("violations")),
            )
        ).alias("c")
    ).select(
        "c.check_name",
        "c.severity",
        F.coalesce(F.col("c.violations"), F.lit(0)).cast("long").alias("violations"),
        ((F.col("c.severity") == "warning") | (F.coalesce(F.col("c.violations"), F.lit(0)) == 0)).alias("passed"),
    )
