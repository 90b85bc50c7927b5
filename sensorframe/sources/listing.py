"""The raw recording tree as a table: listing and recording-file selection.

A recording file is named ``<activity><record>_<acc|ppg>.mat`` inside a
subject folder ``S<n>``; folder ``S<n>`` holds subject ``n - 1``. The names
are parsed whole, so stray files, copies such as ``rest2_acc (1).mat`` and
names in another case never count as recordings.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Activities in label order: rest is 0, squat 1, step 2.
DEFAULT_CLASSES = ("rest", "squat", "step")

SENSORS = ("acc", "ppg")


def _last_segment(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def _parent_segment(path: Column) -> Column:
    return F.substring_index(F.substring_index(path, "/", -2), "/", 1)


def list_files(files: DataFrame, root: str) -> DataFrame:
    """Every entry below ``root``, with the folder right below it and the file name.

    Paths are compared byte for byte; nothing is filtered by name or type.
    """
    prefix = root.rstrip("/") + "/"
    rel = F.substring(F.col("path"), len(prefix) + 1, 1 << 30)
    return files.filter(F.col("path").startswith(prefix)).select(
        "path",
        F.when(F.instr(rel, "/") > 0, F.substring_index(rel, "/", 1)).alias("folder"),
        _last_segment(F.col("path")).alias("file_name"),
        "size_bytes",
        "modified_at",
    )


def recording_name_pattern(classes: Sequence[str]) -> str:
    """Anchored Java regex for ``<activity><record>_<sensor>.mat``."""
    alternatives = "|".join(re.escape(c) for c in classes)
    return rf"^({alternatives})([1-9][0-9]*)_(acc|ppg)\.mat\z"


def select_recording_files(
    files: DataFrame,
    classes: Sequence[str] = DEFAULT_CLASSES,
    subjects: Sequence[int] | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Recording files of the wanted classes and subjects, keyed by what their names say.

    Returns ``file_id, subject, activity, record, sensor, path`` plus any
    ``extra_columns`` of the listing (for example ``n_rows``).
    """
    if not classes:
        raise ValueError("classes must not be empty")
    name = _last_segment(F.col("path"))
    folder = _parent_segment(F.col("path"))
    pattern = recording_name_pattern(classes)
    folder_pattern = r"^S([1-9][0-9]*)\z"
    keyed = files.filter(name.rlike(pattern) & folder.rlike(folder_pattern)).select(
        "file_id",
        (F.regexp_extract(folder, folder_pattern, 1).try_cast("int") - 1).alias("subject"),
        F.regexp_extract(name, pattern, 1).alias("activity"),
        F.regexp_extract(name, pattern, 2).try_cast("int").alias("record"),
        F.regexp_extract(name, pattern, 3).alias("sensor"),
        "path",
        *extra_columns,
    )
    # Folder or record numbers too large for an int do not name a recording.
    keyed = keyed.filter(F.col("subject").isNotNull() & F.col("record").isNotNull())
    if subjects is not None:
        keyed = keyed.filter(F.col("subject").isin([int(s) for s in subjects]))
    return keyed


def encode_labels_column(classes: Sequence[str], activity: Column | None = None) -> Column:
    """0-based position of ``activity`` in ``classes``; the list order decides."""
    activity = F.col("activity") if activity is None else activity
    return (F.array_position(F.array(*[F.lit(c) for c in classes]), activity) - 1).cast("int")
