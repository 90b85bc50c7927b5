"""Declared schemas of the landed tables and of the tables the jobs write.

Every reader passes one of these to ``spark.read.schema(...)`` so that a
scan never infers types, and every job returns columns in the order given
here.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Landed tables -------------------------------------------------------------

SENSOR_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("header", StringType()),
        StructField("variable", StringType()),
        StructField("n_rows", LongType()),
        StructField("n_cols", IntegerType()),
        StructField("compressed", BooleanType()),
    ]
)

ACC_SAMPLES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("row_no", LongType()),
        StructField("t", DoubleType()),
        StructField("acc_x", DoubleType()),
        StructField("acc_y", DoubleType()),
        StructField("acc_z", DoubleType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

PPG_SAMPLES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("row_no", LongType()),
        StructField("t", DoubleType()),
        StructField("ppg", DoubleType()),
        StructField("ppg_aux", DoubleType()),
        StructField("loaded_at", TimestampNTZType()),
    ]
)

RUN_LOG = StructType(
    [
        StructField("run_id", StringType()),
        StructField("environment", StringType()),
        StructField("kind", StringType()),
        StructField("key", StringType()),
        StructField("text", StringType()),
        StructField("number", DoubleType()),
        StructField("logged_at", TimestampNTZType()),
    ]
)

MODEL_VERSIONS = StructType(
    [
        StructField("name", StringType()),
        StructField("version", LongType()),
        StructField("stage", StringType()),
        StructField("run_id", StringType()),
        StructField("source", StringType()),
        StructField("seq", LongType()),
        StructField("changed_at", TimestampNTZType()),
    ]
)

MATRIX_FILES = StructType(
    [
        StructField("file_id", LongType()),
        StructField("path", StringType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("size_bytes", LongType()),
        StructField("content", BinaryType()),
    ]
)

LANDED = {
    "sensor_files": SENSOR_FILES,
    "acc_samples": ACC_SAMPLES,
    "ppg_samples": PPG_SAMPLES,
    "run_log": RUN_LOG,
    "model_versions": MODEL_VERSIONS,
    "matrix_files": MATRIX_FILES,
}

# Tables the jobs produce ----------------------------------------------------

#: Key of one recording: subject, activity and record number.
RECORDING_KEY = ["subject", "activity", "record"]

#: The four signal channels, in the order the model consumes them.
CHANNELS = ["acc_x", "acc_y", "acc_z", "ppg"]
ACC_CHANNELS = ["acc_x", "acc_y", "acc_z"]

SAMPLES = StructType(
    [
        StructField("subject", IntegerType()),
        StructField("activity", StringType()),
        StructField("label", IntegerType()),
        StructField("record", IntegerType()),
        StructField("idx", LongType()),
        StructField("acc_x", DoubleType()),
        StructField("acc_y", DoubleType()),
        StructField("acc_z", DoubleType()),
        StructField("ppg", DoubleType()),
    ]
)

REJECTS = StructType(
    [
        StructField("subject", IntegerType()),
        StructField("activity", StringType()),
        StructField("record", IntegerType()),
        StructField("reason", StringType()),
        StructField("acc_rows", LongType()),
        StructField("ppg_rows", LongType()),
    ]
)

_SERIES = ArrayType(DoubleType(), containsNull=False)

WINDOWS = StructType(
    [
        StructField("subject", IntegerType()),
        StructField("activity", StringType()),
        StructField("label", IntegerType()),
        StructField("record", IntegerType()),
        StructField("window_idx", IntegerType()),
        StructField("acc_x", _SERIES),
        StructField("acc_y", _SERIES),
        StructField("acc_z", _SERIES),
        StructField("ppg", _SERIES),
    ]
)

DATASET = StructType(
    [
        StructField("subject", IntegerType()),
        StructField("activity", StringType()),
        StructField("label", IntegerType()),
        StructField("record", IntegerType()),
        StructField("window_idx", IntegerType()),
        StructField("copy", IntegerType()),
        StructField("acc_x", _SERIES),
        StructField("acc_y", _SERIES),
        StructField("acc_z", _SERIES),
        StructField("ppg", _SERIES),
    ]
)

#: Key of one stored window row (a window and its oversampling copy).
ROW_KEY = ["subject", "label", "record", "window_idx", "copy"]

DATASET_COLUMNS = [f.name for f in DATASET.fields]
WINDOW_COLUMNS = [f.name for f in WINDOWS.fields]

REGISTRY_EVENT_COLUMNS = ["name", "version", "stage", "run_id", "seq"]
