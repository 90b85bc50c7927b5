"""Incremental update of the stored window dataset after late or new input.

Windows, cleaning, normalisation and oversampling are all per subject, so a
subject whose input did not change keeps exactly the rows it had. A subject
is affected when one of its recording files was listed after the cutoff, or
when rows of one of its files landed after it. Only affected subjects are
rebuilt from the whole input and stored as the next version, which shares the other
subjects' files with the version before.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.operators import ingest as ing
from sensorframe.operators import windows as win
from sensorframe.plans import jobs
from sensorframe.session import stored
from sensorframe.sources import snapshots, tables


def _inputs(spark: SparkSession, tables_dir: str, cutoff: dt.datetime | None):
    files = tables.sensor_files(spark, tables_dir)
    acc = tables.acc_samples(spark, tables_dir)
    ppg = tables.ppg_samples(spark, tables_dir)
    if cutoff is not None:
        files = files.filter(F.col("modified_at") <= F.lit(cutoff))
        acc = acc.filter(F.col("loaded_at") <= F.lit(cutoff))
        ppg = ppg.filter(F.col("loaded_at") <= F.lit(cutoff))
    return files, acc, ppg


def rows_as_of(
    spark: SparkSession,
    tables_dir: str,
    cutoff: dt.datetime | None,
    window: int = jobs.W,
    overlap: int = jobs.OVERLAP,
    classes: Sequence[str] = jobs.DEFAULT_CLASSES,
    train: Sequence[int] = jobs.TRAIN,
    validation: Sequence[int] = jobs.VALIDATION,
    subjects: DataFrame | None = None,
) -> DataFrame:
    """Dataset rows of the input as it stood at ``cutoff`` (all input when None), of ``subjects`` only if given."""
    files, acc, ppg = _inputs(spark, tables_dir, cutoff)
    rec = ing.recording_files(files, classes)
    if subjects is not None:
        rec = rec.join(subjects, "subject", "left_semi")
    status = stored(ing.recording_status(rec, acc, ppg), "recordings")
    samples = ing.accepted_samples(status, rec, acc, ppg, classes, win.window_blocks(F.col("idx"), window, overlap))
    return jobs.build_dataset(samples, window, overlap, train, validation, ing.accepted_lengths(status, classes))


def build_version_at(
    spark: SparkSession,
    tables_dir: str,
    store: str,
    cutoff: dt.datetime,
    window: int = jobs.W,
    overlap: int = jobs.OVERLAP,
    classes: Sequence[str] = jobs.DEFAULT_CLASSES,
) -> int:
    """Store the dataset of the input as it stood at ``cutoff`` as a new version."""
    rows = rows_as_of(spark, tables_dir, cutoff, window, overlap, classes)
    return snapshots.write_snapshot(rows, store, window, overlap, classes, by_subject=True)


def affected_subjects(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime, classes: Sequence[str] = jobs.DEFAULT_CLASSES
) -> DataFrame:
    """Each ``subject`` with a recording file listed, or rows landed, after ``cutoff``."""
    files = tables.sensor_files(spark, tables_dir)
    rec = ing.recording_files(files, classes).join(files.select("file_id", "modified_at"), "file_id")
    late = F.col("loaded_at") > F.lit(cutoff)
    landed = tables.acc_samples(spark, tables_dir).filter(late).select("file_id")
    landed = landed.unionByName(tables.ppg_samples(spark, tables_dir).filter(late).select("file_id")).distinct()
    listed = rec.filter(F.col("modified_at") > F.lit(cutoff)).select("subject")
    return listed.unionByName(rec.join(landed, "file_id", "left_semi").select("subject")).distinct()


def upsert_recording_windows(
    spark: SparkSession,
    tables_dir: str,
    store: str,
    cutoff: dt.datetime,
    train: Sequence[int] = jobs.TRAIN,
    validation: Sequence[int] = jobs.VALIDATION,
) -> int:
    """Write the next version: affected subjects rebuilt, all others shared with the version before.

    A store without a version gets its first one, of all subjects, with the default windows.
    """
    latest = snapshots.read_manifest(spark, store).orderBy(F.desc("version")).first()
    if latest is None:
        return jobs.preprocess(spark, tables_dir, store, train=train, validation=validation, table_name=None)[1]
    window, overlap, classes = int(latest.window_length), int(latest.overlap), list(latest.classes)
    affected = stored(affected_subjects(spark, tables_dir, cutoff, classes), "affected")
    carried = snapshots.read_subject_counts(spark, store, int(latest.version)).join(affected, "subject", "left_anti")
    rows = rows_as_of(spark, tables_dir, None, window, overlap, classes, train, validation, affected)
    return snapshots.write_snapshot(rows, store, window, overlap, classes, carried=carried, by_subject=True)
