"""Jobs over a folder of landed tables.

Every job takes ``(spark, tables_dir, ...)``: ``tables_dir`` holds
``sensor_files``, ``acc_samples``, ``ppg_samples``, ``run_log`` and
``model_versions`` as Parquet. Read-only jobs return a lazy DataFrame; jobs
that store something write below ``out_dir`` (a fresh folder in the
session's shared folder when not given) and return what they stored, read
back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators import dataset as ds
from sensorframe.operators import ingest as ing
from sensorframe.operators import signal as sig
from sensorframe.operators import windows as win
from sensorframe.schemas import DATASET_COLUMNS, RECORDING_KEY, REJECTS, SAMPLES
from sensorframe.session import fresh_dir, stored
from sensorframe.sources import listing, matrix_files, snapshots, tables

DEFAULT_CLASSES = listing.DEFAULT_CLASSES
W = win.DEFAULT_WINDOW
OVERLAP = win.DEFAULT_OVERLAP
TRAIN = ds.DEFAULT_TRAIN
VALIDATION = ds.DEFAULT_VALIDATION
TEST = ds.DEFAULT_TEST

#: Where the loader lands the raw recording tree.
RAW_ROOT = "/data/wristlab/raw"

#: Where matrix files are uploaded that no loader has read.
INBOX_ROOT = "/data/wristlab/inbox"

#: Name under which the stored dataset is registered in the catalog.
DATASET_TABLE = "ppg_acc_dataset"


# Listing and ingest --------------------------------------------------------------


def list_files(spark: SparkSession, tables_dir: str, root: str = RAW_ROOT) -> DataFrame:
    return listing.list_files(tables.sensor_files(spark, tables_dir), root)


def select_recording_files(
    spark: SparkSession,
    tables_dir: str,
    classes: Sequence[str] = DEFAULT_CLASSES,
    subjects: Sequence[int] | None = None,
) -> DataFrame:
    return listing.select_recording_files(tables.sensor_files(spark, tables_dir), classes, subjects)


def _rec_files(spark: SparkSession, tables_dir: str, classes: Sequence[str] = DEFAULT_CLASSES) -> DataFrame:
    return ing.recording_files(tables.sensor_files(spark, tables_dir), classes)


def pair_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.pair_recordings(_rec_files(spark, tables_dir))


def encode_labels(
    spark: SparkSession, tables_dir: str, classes: Sequence[str] = DEFAULT_CLASSES
) -> DataFrame:
    return ing.encode_labels(_rec_files(spark, tables_dir, classes), classes).select(
        *RECORDING_KEY, "label"
    )


def read_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.read_recordings(
        _rec_files(spark, tables_dir),
        tables.acc_samples(spark, tables_dir),
        tables.ppg_samples(spark, tables_dir),
    )


def select_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.select_channels(read_recordings(spark, tables_dir))


def fuse_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.fuse_sensors(
        _rec_files(spark, tables_dir),
        tables.acc_samples(spark, tables_dir),
        tables.ppg_samples(spark, tables_dir),
    )


def ingest_frames(
    spark: SparkSession, tables_dir: str, classes: Sequence[str] = DEFAULT_CLASSES
) -> tuple[DataFrame, DataFrame]:
    """Accepted samples and rejects of the landed tables."""
    status = recording_status(spark, tables_dir, classes)
    return _samples_of(spark, tables_dir, status, classes), ing.rejected_recordings(status)


def recording_status(
    spark: SparkSession, tables_dir: str, classes: Sequence[str] = DEFAULT_CLASSES
) -> DataFrame:
    """What the ingest decides about every recording, stored once: one small row each."""
    status = ing.recording_status(
        _rec_files(spark, tables_dir, classes),
        tables.acc_samples(spark, tables_dir),
        tables.ppg_samples(spark, tables_dir),
    )
    return stored(status, "recordings")


def _samples_of(
    spark: SparkSession, tables_dir: str, status: DataFrame, classes: Sequence[str] = DEFAULT_CLASSES, blocks: Column | None = None
) -> DataFrame:
    return ing.accepted_samples(
        status,
        _rec_files(spark, tables_dir, classes),
        tables.acc_samples(spark, tables_dir),
        tables.ppg_samples(spark, tables_dir),
        classes,
        blocks,
    )


def samples(spark: SparkSession, tables_dir: str, classes: Sequence[str] = DEFAULT_CLASSES) -> DataFrame:
    return ingest_frames(spark, tables_dir, classes)[0]


def lengths(spark: SparkSession, tables_dir: str, classes: Sequence[str] = DEFAULT_CLASSES) -> DataFrame:
    """Accepted recordings with label and number of samples; no signal is read."""
    return ing.accepted_lengths(recording_status(spark, tables_dir, classes), classes)


def run_ingest(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    classes: Sequence[str] = DEFAULT_CLASSES,
) -> str:
    """Write ``samples`` and, next to it, ``rejects``; return the folder."""
    out_dir = out_dir or fresh_dir(spark, "ingest")
    s, r = ingest_frames(spark, tables_dir, classes)
    s.write.mode("errorifexists").parquet(f"{out_dir}/samples/load=batch")
    r.write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    return out_dir


def read_samples(spark: SparkSession, out_dir: str) -> DataFrame:
    """The samples table, to which every kind of ingest appends a folder of its own."""
    return spark.read.schema(SAMPLES).parquet(f"{out_dir}/samples").select(*SAMPLES.names)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(REJECTS).parquet(f"{out_dir}/rejects")


def ingest_recordings(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    classes: Sequence[str] = DEFAULT_CLASSES,
) -> DataFrame:
    """Run the ingest job and return the stored samples table."""
    return read_samples(spark, run_ingest(spark, tables_dir, out_dir, classes))


def ingest_rejects(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    classes: Sequence[str] = DEFAULT_CLASSES,
) -> DataFrame:
    """Run the ingest job and return its quarantine table."""
    return read_rejects(spark, run_ingest(spark, tables_dir, out_dir, classes))


def run_matrix_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None, root: str = INBOX_ROOT) -> str:
    """Decode uploaded matrix files; write ``samples`` and, next to it, ``rejects``; return the folder."""
    out_dir = out_dir or fresh_dir(spark, "matrix-ingest")
    s, r = matrix_files.ingest_matrix_files(tables.matrix_files(spark, tables_dir), root)
    s.write.mode("errorifexists").parquet(f"{out_dir}/samples/load=files")
    r.write.mode("errorifexists").parquet(f"{out_dir}/rejects")
    return out_dir


def ingest_matrix_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the matrix file ingest and return the stored samples table."""
    return read_samples(spark, run_matrix_ingest(spark, tables_dir, out_dir))


def matrix_file_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the matrix file ingest and return the files it refused."""
    return spark.read.schema("file_id long, path string, reason string").parquet(f"{run_matrix_ingest(spark, tables_dir, out_dir)}/rejects")


def recording_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ing.recording_census(lengths(spark, tables_dir))


def window_counts(
    spark: SparkSession, tables_dir: str, window: int = W, overlap: int = OVERLAP
) -> DataFrame:
    counts = win.length_windows(lengths(spark, tables_dir), window, overlap)
    return counts.select(*RECORDING_KEY, "samples", "windows")


def signal_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    status = recording_status(spark, tables_dir)
    return ing.signal_quality_report(_samples_of(spark, tables_dir, status), status)


# Windows and their repair ---------------------------------------------------------


def _windows_from(s: DataFrame, window: int, overlap: int) -> DataFrame:
    return win.sliding_windows(s, window, overlap).select(
        "subject", "activity", "label", "record", "window_idx", "acc_x", "acc_y", "acc_z", "ppg"
    )


def sliding_windows(
    spark: SparkSession, tables_dir: str, window: int = W, overlap: int = OVERLAP
) -> DataFrame:
    status = recording_status(spark, tables_dir)
    s = _samples_of(spark, tables_dir, status, blocks=win.window_blocks(F.col("idx"), window, overlap))
    return _windows_from(s, window, overlap)


def repair_nan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.repair_nan(sliding_windows(spark, tables_dir))


def repair_zeros(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.repair_zeros(sliding_windows(spark, tables_dir))


def despike(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.despike(sliding_windows(spark, tables_dir))


def clean_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.clean_windows(sliding_windows(spark, tables_dir))


def cleaning_residue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cleaning leaves missing, so what training will skip."""
    return sig.cleaning_residue(clean_windows(spark, tables_dir))


#: Recordings uploaded later are compared with those before.
DRIFT_SINCE = dt.datetime(2026, 10, 20)


def signal_drift(spark: SparkSession, tables_dir: str, since: dt.datetime = DRIFT_SINCE) -> DataFrame:
    """Whether recordings with a file uploaded after ``since`` still look like the older ones."""
    files = tables.sensor_files(spark, tables_dir)
    uploaded = listing.select_recording_files(files, DEFAULT_CLASSES, extra_columns=("modified_at",))
    recordings = uploaded.groupBy(*RECORDING_KEY).agg((F.max("modified_at") > F.lit(since)).alias("new"))
    return sig.signal_drift(samples(spark, tables_dir).join(stored(recordings, "uploads"), RECORDING_KEY))


def center(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.center(clean_windows(spark, tables_dir))


def standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.standardize(clean_windows(spark, tables_dir))


def normalize_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sig.normalize_windows(clean_windows(spark, tables_dir))


# Balance and the training-ready dataset -----------------------------------------


def _balance(counts: DataFrame) -> DataFrame:
    return ds.class_balance(counts.select("subject", "label", "windows"))


def class_balance(
    spark: SparkSession, tables_dir: str, window: int = W, overlap: int = OVERLAP
) -> DataFrame:
    return _balance(win.length_windows(lengths(spark, tables_dir), window, overlap))


def build_dataset(
    s: DataFrame,
    window: int = W,
    overlap: int = OVERLAP,
    train: Sequence[int] = TRAIN,
    validation: Sequence[int] = VALIDATION,
    known: DataFrame | None = None,
) -> DataFrame:
    """Windows of ``s``, cleaned, normalised and oversampled for train and validation subjects.

    Class counts come from recording lengths (``known``, else counted from ``s``), so the window plan runs once;
    the majority check fails before any window is built.
    """
    counts = win.window_counts(s, window, overlap) if known is None else win.length_windows(known, window, overlap)
    factors = ds.multipliers(_balance(counts), [*train, *validation])
    built = sig.normalize_windows(sig.clean_windows(_windows_from(s, window, overlap)))
    return ds.oversample(built, factors).select(*DATASET_COLUMNS)


def oversample(
    spark: SparkSession,
    tables_dir: str,
    train: Sequence[int] = TRAIN,
    validation: Sequence[int] = VALIDATION,
) -> DataFrame:
    return dataset_rows(spark, tables_dir, train=train, validation=validation)


def dataset_keys(
    s: DataFrame,
    window: int = W,
    overlap: int = OVERLAP,
    train: Sequence[int] = TRAIN,
    validation: Sequence[int] = VALIDATION,
) -> DataFrame:
    """Keys of the rows that :func:`build_dataset` makes of samples ``s``, without building them."""
    return _keys_of(win.window_counts(s, window, overlap), train, validation)


def _keys_of(
    counts: DataFrame, train: Sequence[int] = TRAIN, validation: Sequence[int] = VALIDATION
) -> DataFrame:
    """Keys of the dataset's rows from the windows per recording.

    Accepted recordings hold every position ``0..n-1``, so recording ``r``
    yields windows ``0..windows_r - 1`` and each is stored ``multiplier`` times.
    Queries that need only keys therefore never assemble a window.
    """
    factors = ds.multipliers(_balance(counts), [*train, *validation])
    m = F.coalesce(F.col("multiplier"), F.lit(1)).cast("int")
    return (
        counts.filter(F.col("windows") > 0)
        .join(factors, ["subject", "label"], "left")
        .select(
            "subject",
            "label",
            "record",
            F.explode(F.sequence(F.lit(0), F.col("windows").cast("int") - 1)).alias("window_idx"),
            m.alias("_m"),
        )
        .select(
            "subject", "label", "record", "window_idx",
            F.explode(F.sequence(F.lit(0), F.col("_m") - 1)).alias("copy"),
        )
    )


def stored_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of the rows that ``preprocess_dataset`` stores; no signal is read."""
    return _keys_of(win.length_windows(lengths(spark, tables_dir)))


def dataset_rows(spark: SparkSession, tables_dir: str, window: int = W, overlap: int = OVERLAP, **params) -> DataFrame:
    """The rows ``preprocess_dataset`` stores, as a plan over the landed tables."""
    classes = params.pop("classes", DEFAULT_CLASSES)
    status = recording_status(spark, tables_dir, classes)
    known = ing.accepted_lengths(status, classes)
    s = _samples_of(spark, tables_dir, status, classes, win.window_blocks(F.col("idx"), window, overlap))
    return build_dataset(s, window, overlap, known=known, **params)


def balance_summary(
    spark: SparkSession,
    tables_dir: str,
    window: int = W,
    overlap: int = OVERLAP,
    train: Sequence[int] = TRAIN,
    validation: Sequence[int] = VALIDATION,
) -> DataFrame:
    counts = win.length_windows(lengths(spark, tables_dir), window, overlap)
    activities = counts.select("subject", "label", "activity").distinct()
    return ds.balance_summary(_balance(counts), activities, [*train, *validation])


def subject_index(
    spark: SparkSession,
    tables_dir: str,
    window: int = W,
    overlap: int = OVERLAP,
    train: Sequence[int] = TRAIN,
    validation: Sequence[int] = VALIDATION,
) -> DataFrame:
    """Windows per subject with a recording file, before and after oversampling."""
    balance = class_balance(spark, tables_dir, window, overlap)
    factors = ds.multipliers(balance, [*train, *validation])
    after = (
        balance.select("subject", "label", "windows")
        .join(factors, ["subject", "label"], "left")
        .select("subject", (F.col("windows") * F.coalesce("multiplier", F.lit(1))).alias("windows"))
    )
    return ds.subject_index(_rec_files(spark, tables_dir), balance, after)


def preprocess(
    spark: SparkSession,
    tables_dir: str,
    store: str | None = None,
    window: int = W,
    overlap: int = OVERLAP,
    classes: Sequence[str] = DEFAULT_CLASSES,
    train: Sequence[int] = TRAIN,
    validation: Sequence[int] = VALIDATION,
    table_name: str | None = DATASET_TABLE,
) -> tuple[str, int]:
    """Ingest, build and store the window dataset as a new snapshot version.

    The parameters and the class counts are checked before anything is built or stored.
    Returns ``(store, version)``.
    """
    win.stride(window, overlap)
    rows = dataset_rows(
        spark, tables_dir, window, overlap, classes=classes, train=train, validation=validation
    )
    store = store or fresh_dir(spark, "dataset")
    version = snapshots.write_snapshot(rows, store, window, overlap, classes, by_subject=True)
    if table_name:
        snapshots.register_table(spark, table_name, store, version)
    return store, version


def preprocess_dataset(spark: SparkSession, tables_dir: str, store: str | None = None, **params) -> DataFrame:
    """Run :func:`preprocess` and return the rows of the new version."""
    store, version = preprocess(spark, tables_dir, store, **params)
    return snapshots.read_snapshot(spark, store, version)


# Reading the stored dataset ---------------------------------------------------------


def load_training_splits(
    spark: SparkSession,
    store: str,
    version: int | str = "latest",
    train: Sequence[int] = TRAIN,
    validation: Sequence[int] = VALIDATION,
    test: Sequence[int] = TEST,
) -> DataFrame:
    """One pinned version, tagged by split, without oversampled copies in test."""
    ds.split_column(train, validation, test)
    rows = snapshots.read_snapshot(spark, store, version)
    return ds.training_splits(rows, train, validation, test)


def select_subjects(spark: SparkSession, tables_dir: str, subjects: Sequence[int] = TEST) -> DataFrame:
    return ds.select_subjects(dataset_rows(spark, tables_dir), subjects)


def assign_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.assign_splits(stored_keys(spark, tables_dir)).select(
        "subject", "label", "record", "window_idx", "copy", "split"
    )


def concat_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = dataset_rows(spark, tables_dir)
    a = ds.select_subjects(rows, (0, 1)).drop("list_pos")
    b = ds.select_subjects(rows, (1, 2)).drop("list_pos")
    return ds.concat_windows(a, b)


def dataset_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.dataset_profile(dataset_rows(spark, tables_dir))


def split_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.split_class_counts(ds.training_splits(stored_keys(spark, tables_dir)))


def canonical_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ds.canonical_order(stored_keys(spark, tables_dir))


def take_examples(
    spark: SparkSession, tables_dir: str, split: str = "test", n: int = 3
) -> DataFrame:
    """The first ``n`` stored rows of ``split``, ranked, with their position in the whole dataset.

    Rows are chosen by their keys; windows are built for the chosen recordings only.
    """
    status = recording_status(spark, tables_dir)
    s = _samples_of(spark, tables_dir, status)
    keys = _keys_of(win.length_windows(ing.accepted_lengths(status)))
    first = ds.training_splits(keys).filter(F.col("split") == split).orderBy(*ds.order_key()).limit(n)
    chosen = ds.rank_in_order(keys, first)
    # At most n rows, so every executor can hold them.
    recording = ["subject", "label", "record"]
    own = s.join(F.broadcast(chosen.select(*recording).distinct()), recording, "left_semi")
    built = sig.normalize_windows(sig.clean_windows(_windows_from(own, W, OVERLAP)))
    return ds.ranked(built.join(F.broadcast(chosen), [*recording, "window_idx"]))


def check_dataset(spark: SparkSession, tables_dir: str, window: int = W) -> DataFrame:
    return ds.check_dataset(dataset_rows(spark, tables_dir), window)
