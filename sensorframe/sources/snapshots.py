"""Versioned window-dataset snapshots in a plain Parquet folder.

Layout below a store ``root``::

    root/data/v=<version>/subject=<s>/part-*.parquet    the window rows
    root/subjects/v=<version>/part-*.parquet           windows per subject, and which version's folder has them
    root/_manifest/v=<version>/part-*.parquet          one manifest row

A version's data and subject counts are written first and its manifest row
last, so a reader that resolves versions through the manifest never sees a
partial version; earlier versions' folders are never touched again. A version can share the folders of
subjects that didn't change with an earlier one. The
convention assumes one writer at a time.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.errors import AnalysisException

from sensorframe.schemas import CHANNELS, DATASET, DATASET_COLUMNS, ROW_KEY

MANIFEST = StructType(
    [
        StructField("version", LongType()),
        StructField("created_at", TimestampNTZType()),
        StructField("path", StringType()),
        StructField("n_rows", LongType()),
        StructField("window_length", IntegerType()),
        StructField("overlap", IntegerType()),
        StructField("classes", ArrayType(StringType())),
    ]
)

SUBJECT_COUNTS = StructType(
    [
        StructField("subject", IntegerType()),
        StructField("n_windows", LongType()),
        StructField("stored_in", LongType()),
    ]
)


#: Normalised values hardly repeat, so a dictionary of them only costs room.
COMPACT = {"compression": "zstd", "parquet.enable.dictionary": "false"}


def _manifest_dir(root: str) -> str:
    return f"{root.rstrip('/')}/_manifest"


def data_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/data/v={int(version)}"


def subjects_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/subjects/v={int(version)}"


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """All committed versions of the store (empty for a new store)."""
    try:
        return spark.read.schema(MANIFEST).parquet(_manifest_dir(root)).select(*MANIFEST.names)
    except AnalysisException:
        return spark.createDataFrame([], MANIFEST)


def write_snapshot(
    rows: DataFrame,
    root: str,
    window: int,
    overlap: int,
    classes: Sequence[str],
    max_records_per_file: int = 2000,
    carried: DataFrame | None = None,
    by_subject: bool = False,
) -> int:
    """Store ``rows`` as the next version and return its number.

    ``carried`` holds subjects (as :func:`read_subject_counts` gives them) whose rows the new version shares with
    the one that stored them; nothing of theirs is read or written.

    Rows are written partitioned by ``subject`` (so split reads prune whole
    folders), then the per-subject counts, then the manifest row. Rows are
    brought together by subject first, and a large subject is spread over
    several tasks, so the number of files follows the data. ``by_subject`` says that they already
    are, like the rows of a stored version, and saves that shuffle. Files hold
    at most ``max_records_per_file`` windows (about 80 MB at W = 1200).
    """
    spark = rows.sparkSession
    manifest = read_manifest(spark, root)
    last = manifest.agg(F.max("version").alias("v"), F.max("created_at").alias("t")).collect()[0]
    version = 0 if last.v is None else int(last.v) + 1
    path = data_path(root, version)
    rows = rows.select(*DATASET_COLUMNS)
    (
        (rows if by_subject else rows.hint("rebalance", F.col("subject")))
        .write.mode("errorifexists")
        .options(**COMPACT)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("subject")
        .parquet(path)
    )
    stored = read_version_path(spark, path)
    counts = stored.groupBy("subject").agg(F.count("*").alias("n_windows"))
    counts = counts.select(F.col("subject").cast("int"), "n_windows", F.lit(version).cast("long").alias("stored_in"))
    if carried is not None:
        counts = counts.unionByName(carried.select(*SUBJECT_COUNTS.names))
    counts.write.mode("errorifexists").parquet(subjects_path(root, version))
    n_rows = spark.read.schema(SUBJECT_COUNTS).parquet(subjects_path(root, version)).agg(
        F.coalesce(F.sum("n_windows"), F.lit(0))
    ).collect()[0][0]
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    if last.t is not None and now < last.t:
        now = last.t
    entry = spark.createDataFrame(
        [(version, now, path, int(n_rows), int(window), int(overlap), list(classes))], MANIFEST
    )
    entry.coalesce(1).write.mode("errorifexists").parquet(f"{_manifest_dir(root)}/v={version}")
    return version


def resolve_version(spark: SparkSession, root: str, version: int | str = "latest") -> DataFrame:
    """The manifest row of ``version`` (a number or ``"latest"``) as a one-row DataFrame.

    An unknown version raises ``ValueError``; it is never replaced by another.
    """
    manifest = read_manifest(spark, root)
    if str(version) == "latest":
        top = manifest.agg(F.max("version")).collect()[0][0]
        if top is None:
            raise ValueError(f"the store {root} holds no version")
        number = int(top)
    else:
        number = int(version)
    row = manifest.filter(F.col("version") == number)
    if row.limit(1).count() == 0:
        raise ValueError(f"version {version} is not stored in {root}")
    return row


def snapshot_history(spark: SparkSession, root: str, version: int | str = "latest") -> DataFrame:
    """Stored versions newest first, ``resolved`` on the one ``version`` names."""
    chosen = int(resolve_version(spark, root, version).collect()[0].version)
    return (
        read_manifest(spark, root)
        .select(
            "version",
            "created_at",
            "n_rows",
            "window_length",
            "overlap",
            (F.col("version") == chosen).alias("resolved"),
        )
        .orderBy(F.desc("version"))
    )


def read_version_path(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DATASET).parquet(path).select(*DATASET_COLUMNS)


def _read_subjects(spark: SparkSession, root: str, subjects: list) -> DataFrame:
    """Rows of the given subjects (with ``stored_in``), from their folders alone."""
    if not subjects:
        return spark.createDataFrame([], DATASET)
    folders = sorted(f"{data_path(root, r.stored_in)}/subject={r.subject}" for r in subjects)
    base = f"{root.rstrip('/')}/data"
    return spark.read.schema(DATASET).option("basePath", base).parquet(*folders).select(*DATASET_COLUMNS)


def read_snapshot(spark: SparkSession, root: str, version: int | str = "latest") -> DataFrame:
    """The window rows exactly as stored at ``version``."""
    entry = resolve_version(spark, root, version).collect()[0]
    counts = read_subject_counts(spark, root, int(entry.version))
    if counts.where(F.col("stored_in") != entry.version).isEmpty():
        return read_version_path(spark, entry.path)
    # One short row per subject, whose folders Spark's driver lists anyway.
    return _read_subjects(spark, root, counts.collect())


def compare_snapshots(
    spark: SparkSession, root: str, before: int | str, after: int | str = "latest"
) -> DataFrame:
    """Windows that differ between two versions: ``added``, ``removed`` or ``changed`` from ``before`` to ``after``.

    Subjects whose folder both versions share aren't read. Arrays are compared by a 64-bit hash for each channel, in which
    NaN equals NaN, so only keys and hashes are shuffled.
    """
    sides = []
    for version in (before, after):
        number = int(resolve_version(spark, root, version).collect()[0].version)
        sides.append({(r.subject, r.stored_in): r for r in read_subject_counts(spark, root, number).collect()})
    old, new = (
        _read_subjects(spark, root, [r for k, r in own.items() if k not in other]).select(
            *ROW_KEY, F.col("activity").alias(f"activity_{side}"), F.array(*[F.xxhash64(F.size(c), c) for c in CHANNELS]).alias(side)
        )
        for own, other, side in ((*sides, "old"), (*sides[::-1], "new"))
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.col("old") != F.col("new"), "changed")
    return (
        old.join(new, ROW_KEY, "full")
        .select("subject", F.coalesce("activity_new", "activity_old").alias("activity"), *ROW_KEY[1:], change.alias("change"))
        .where("change IS NOT NULL")
    )


def copy_store(spark: SparkSession, root: str, target: str, keep: Column, max_records_per_file: int = 2000) -> DataFrame:
    """Copy every version of a store to the new store ``target``, with the subjects for which ``keep`` holds alone.

    Version numbers, times and folders shared between versions stay as they are; row counts follow the rows. The
    manifest is written last, so an unfinished copy holds no version. Rows already lie by version and subject, so none
    is shuffled. Returns ``version``, ``removed`` and ``remaining``.
    """
    manifest = read_manifest(spark, root)
    numbers = [r.version for r in manifest.select("version").collect()]
    committed, target = F.col("v").isin(numbers), target.rstrip("/")
    by_version = StructField("v", LongType())
    rows = spark.read.schema(StructType([*DATASET.fields, by_version])).parquet(f"{root.rstrip('/')}/data")
    (
        rows.where(committed & keep)
        .write.mode("errorifexists")
        .options(**COMPACT)
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy("v", "subject")
        .parquet(f"{target}/data")
    )
    subjects = spark.read.schema(StructType([*SUBJECT_COUNTS.fields, by_version])).parquet(f"{root.rstrip('/')}/subjects")
    subjects = subjects.where(committed)
    subjects.where(keep).write.mode("errorifexists").partitionBy("v").parquet(f"{target}/subjects")
    # A version without rows, or without rows of its own, still needs its folders.
    left = subjects.where(keep).select("v", "stored_in").distinct().collect()
    for number in set(numbers) - {r.stored_in for r in left}:
        spark.createDataFrame([], DATASET).write.partitionBy("subject").parquet(data_path(target, number))
    for number in set(numbers) - {r.v for r in left}:
        spark.createDataFrame([], SUBJECT_COUNTS).write.parquet(subjects_path(target, number))
    windows = F.col("n_windows")
    sums = subjects.groupBy(F.col("v").alias("version")).agg(
        F.sum(F.when(keep, 0).otherwise(windows)).alias("removed"), F.sum(F.when(keep, windows).otherwise(0)).alias("remaining")
    )
    counted = manifest.join(sums, "version", "left").fillna(0, ["removed", "remaining"])
    path = F.concat(F.lit(f"{target}/data/v="), F.col("version").cast("string"))
    counted.withColumns({"path": path, "n_rows": F.col("remaining"), "v": F.col("version")}).select(*MANIFEST.names, "v").write.mode(
        "errorifexists"
    ).partitionBy("v").parquet(_manifest_dir(target))
    return counted.select("version", "removed", "remaining")


def read_subject_counts(spark: SparkSession, root: str, version: int | str = "latest") -> DataFrame:
    entry = resolve_version(spark, root, version).collect()[0]
    return spark.read.schema(SUBJECT_COUNTS).parquet(subjects_path(root, int(entry.version)))


def register_table(
    spark: SparkSession, name: str, root: str, version: int | str = "latest"
) -> DataFrame:
    """Point catalog table ``name`` at a stored version and return the rows read by name.

    Creates the table when absent and re-points it otherwise; repeating the
    call with the same arguments changes nothing.
    """
    entry = resolve_version(spark, root, version).collect()[0]
    location = entry.path
    columns = ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in DATASET.fields if f.name != "subject"
    )
    if spark.catalog.tableExists(name):
        about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if about.get("Type") != "EXTERNAL":
            raise ValueError(f"{name} exists and does not point at a stored version")
        # Partitions of the version it points at would stay in the catalog. Dropping an external
        # table forgets them and leaves all files in place.
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} ({columns}, subject INT) USING PARQUET "
        f"PARTITIONED BY (subject) LOCATION '{location}'"
    )
    spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    counts = read_subject_counts(spark, root, int(entry.version))
    shared = counts.where(F.col("stored_in") != entry.version).collect()
    if shared:
        places = " ".join(f"PARTITION (subject={r.subject}) LOCATION '{data_path(root, r.stored_in)}/subject={r.subject}'" for r in shared)
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {places}")
    spark.catalog.refreshTable(name)
    return spark.table(name).select(*DATASET_COLUMNS)
