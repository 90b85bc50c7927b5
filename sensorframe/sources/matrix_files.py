"""Recordings read from the matrix files themselves (MAT-files of Level 5), as they were uploaded.

Each file is decoded by the task that reads it, into one row of arrays. Which recordings can be used is decided from
the decoded files' shapes; their samples then follow from joining a recording's two files.
"""

from __future__ import annotations

import struct
import sys
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.schemas import RECORDING_KEY, SAMPLES
from sensorframe.session import stored
from sensorframe.sources.listing import DEFAULT_CLASSES, encode_labels_column

# The decoder travels with the tasks that run it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Element types of the format and how NumPy calls them.
NUMBERS = {1: "i1", 2: "u1", 3: "i2", 4: "u2", 5: "i4", 6: "u4", 7: "f4", 9: "f8", 12: "i8", 13: "u8"}
MATRIX, COMPRESSED = 14, 15
#: Array classes that hold plain numbers, and the flags that make an array complex or logical.
NUMERIC_CLASSES = range(6, 16)
COMPLEX, LOGICAL = 0x0800, 0x0200
#: Variable of each sensor and the numbers of columns it may have.
SENSORS = {"acc": ("ACC", (4,)), "ppg": ("PPG", (2, 3))}


class Damaged(ValueError):
    """The content isn't a complete, undamaged file of the format."""


def _elements(data: bytes, order: str, top: bool = False) -> Iterator[tuple[int, bytes]]:
    """Type and data of each element. All but compressed ones are padded to 8 bytes."""
    at = 0
    while at < len(data):
        if at + 8 > len(data):
            raise Damaged("cut off in a tag")
        kind, size = struct.unpack_from(f"{order}II", data, at)
        if kind >> 16:  # the short form: size, type and up to four bytes in one tag
            kind, size, start, end = kind & 0xFFFF, kind >> 16, at + 4, at + 8
            if size > 4:
                raise Damaged("a short element of more than four bytes")
        else:
            start = at + 8
            end = start + size + (0 if kind == COMPRESSED else -size % 8)
        # The last element of the file may lack its padding.
        if start + size > len(data) or (end > len(data) and not top):
            raise Damaged("cut off in an element")
        yield kind, data[start : start + size]
        at = end


def _matrix(data: bytes, order: str) -> tuple[str, np.ndarray | None]:
    """Name and values of a variable; no values unless it is a full, real, numeric, two-dimensional matrix."""
    parts = list(_elements(data, order))
    if len(parts) < 3 or parts[0][0] != 6 or len(parts[0][1]) != 8 or parts[1][0] != 5:
        raise Damaged("a variable without its head")
    flags = struct.unpack(f"{order}II", parts[0][1])[0]
    shape = np.frombuffer(parts[1][1], f"{order}i4")
    name = parts[2][1].decode("latin-1")
    if flags & 0xFF not in NUMERIC_CLASSES:
        return name, None
    count = int(np.prod(shape.astype(np.int64)))
    numbers = parts[3:] or [(9, b"")]
    if any(kind not in NUMBERS or len(d) != count * np.dtype(NUMBERS[kind]).itemsize for kind, d in numbers):
        raise Damaged("a matrix whose size and values differ")
    if flags & (COMPLEX | LOGICAL) or len(shape) != 2:
        return name, None
    kind, values = numbers[0]
    return name, np.frombuffer(values, order + NUMBERS[kind]).reshape(shape, order="F").astype(np.float64)


def variables(content: bytes) -> dict[str, np.ndarray | None]:
    """The file's variables by name (see :func:`_matrix`); :class:`Damaged` if it can't be read as a whole."""
    order = {b"IM": "<", b"MI": ">"}.get(content[126:128])
    if order is None or struct.unpack_from(f"{order}H", content, 124)[0] != 0x0100:
        raise Damaged("not a file of Level 5")
    found = {}
    for kind, data in _elements(content[128:], order, top=True):
        if kind == COMPRESSED:
            inflate = zlib.decompressobj()
            try:
                data = inflate.decompress(data)
            except zlib.error as error:
                raise Damaged(str(error)) from error
            inner = list(_elements(data, order, top=True))
            if not inflate.eof or inflate.unused_data or len(inner) != 1:
                raise Damaged("an incomplete compressed variable")
            kind, data = inner[0]
        if kind != MATRIX:
            raise Damaged(f"an element of type {kind} in place of a variable")
        name, values = _matrix(data, order)
        found[name] = values
    return found


DECODED = "file_id long, reason string, n_rows long, signal array<array<double>>"


def _decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reason to refuse a file, or its number of rows and its signal columns."""
    for batch in batches:
        for file_id, sensor, content in zip(*(batch[c] for c in ("file_id", "sensor", "content"))):
            name, widths = SENSORS[sensor.as_py()]
            reason, matrix = None, None
            try:
                matrix = variables(content.as_py() or b"").get(name)
                if matrix is None:
                    reason = "no_matrix"
                elif matrix.shape[1] not in widths:
                    reason = "columns"
            except Damaged:
                reason = "unreadable"
            signal = None if reason else [matrix[:, c] for c in range(1, 4 if name == "ACC" else 2)]
            yield pa.record_batch(
                [
                    pa.array([file_id.as_py()], pa.int64()),
                    pa.array([reason], pa.string()),
                    pa.array([None if reason else len(matrix)], pa.int64()),
                    pa.array([signal], pa.list_(pa.list_(pa.float64()))),
                ],
                names=["file_id", "reason", "n_rows", "signal"],
            )


def newest_recording_files(uploads: DataFrame, root: str, classes: Sequence[str] = DEFAULT_CLASSES) -> DataFrame:
    """The newest upload of every path below ``root`` that names a recording: its key, sensor, ``file_id`` and ``path``."""
    number = "([1-9][0-9]*)"
    pattern = rf"^\Q{root.rstrip('/')}\E/S{number}/({'|'.join(classes)}){number}_(acc|ppg)\.mat\z"
    part = [F.regexp_extract("path", pattern, i) for i in range(1, 5)]
    newest = uploads.where(F.col("path").rlike(pattern)).groupBy("path").agg(F.max(F.struct("modified_at", "file_id")).alias("last"))
    return newest.select(
        (part[0].cast("int") - 1).alias("subject"), part[1].alias("activity"), part[2].cast("int").alias("record"),
        part[3].alias("sensor"), F.col("last.file_id").alias("file_id"), "path",
    )


def ingest_matrix_files(uploads: DataFrame, root: str, classes: Sequence[str] = DEFAULT_CLASSES) -> tuple[DataFrame, DataFrame]:
    """Samples of all recordings whose two files can be read and are equally long, and the refused files.

    ``uploads`` has ``file_id``, ``path``, ``modified_at`` and ``content``. Refused are, with the first reason that applies:
    ``unreadable`` (not a complete, undamaged file of Level 5), ``no_matrix`` (no full, real, numeric matrix of the sensor's name), ``columns``,
    ``no_partner`` (the other file is missing or refused) and ``length_mismatch``.
    """
    files = stored(newest_recording_files(uploads, root, classes), "uploads")
    content = uploads.select("file_id", "content").join(files.select("file_id", "sensor"), "file_id")
    decoded = stored(content.mapInArrow(_decode, DECODED), "decoded")
    shapes = files.join(decoded.select("file_id", "reason", "n_rows"), "file_id")
    partner = shapes.where("reason IS NULL").select(
        *RECORDING_KEY, F.when(F.col("sensor") == "acc", "ppg").otherwise("acc").alias("sensor"), F.col("n_rows").alias("other_rows")
    )
    judged = shapes.join(partner, [*RECORDING_KEY, "sensor"], "left").withColumn(
        "reason",
        F.coalesce("reason", F.when(F.col("other_rows").isNull(), "no_partner").when(F.col("other_rows") != F.col("n_rows"), "length_mismatch")),
    )
    judged = stored(judged, "judged")
    used = judged.where("reason IS NULL").join(decoded.select("file_id", "signal"), "file_id")
    acc, ppg = (used.where(F.col("sensor") == s).select(*RECORDING_KEY, F.col("signal").alias(s)) for s in ("acc", "ppg"))
    rows = acc.join(ppg, RECORDING_KEY).select(
        *RECORDING_KEY, F.posexplode(F.arrays_zip(*[F.get("acc", F.lit(i)).alias(c) for i, c in enumerate("xyz")], F.get("ppg", F.lit(0)).alias("p")))
    )
    samples = rows.select(
        "subject", "activity", encode_labels_column(classes).alias("label"), "record", F.col("pos").cast("long").alias("idx"),
        F.col("col.x").alias("acc_x"), F.col("col.y").alias("acc_y"), F.col("col.z").alias("acc_z"), F.col("col.p").alias("ppg"),
    )
    return samples.select(*SAMPLES.names), judged.where("reason IS NOT NULL").select("file_id", "path", "reason")
