"""Continuous ingest: recordings are emitted once, as soon as they are complete.

The listing and both sample tables arrive as Parquet files in three landing
folders, in any order and batch size. One Structured Streaming query reads
all three (as one union of tagged rows) and, for every micro-batch:

1. stores the batch's raw sample rows under ``state/raw/epoch=<id>``, partitioned by
   a bucket of ``file_id`` so later lookups read only the buckets they need, and its listing rows under ``state/files``;
2. finds the recordings the batch touched (its files, or files of its rows)
   that were not emitted before, from the listing and the keys under ``state/done`` alone;
3. runs the batch ingest rule on those recordings over the raw rows landed so
   far, and appends the newly accepted recordings' samples to the samples table that the batch ingest writes too.

Every write gives the epoch a folder of its own that appears when complete and is written once, so a micro-batch
replayed after a failure or restart only adds what is still missing: no loss, no duplicates.
The query's checkpoint records which landed files were consumed. When the input ends, :meth:`IngestStream.finish`
reports the recordings that are still incomplete.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType, DoubleType, IntegerType

from sensorframe.operators import ingest as ing
from sensorframe.schemas import ACC_SAMPLES, PPG_SAMPLES, RECORDING_KEY, REJECTS, SAMPLES, SENSOR_FILES
from sensorframe.session import read_if_exists, stored, write_once
from sensorframe.sources.listing import DEFAULT_CLASSES

BUCKETS = 64
#: Sample rows that one task sorts by bucket and stores.
TOGETHER = 1 << 19

RAW = StructType(
    [
        StructField("tbl", StringType()),
        StructField("file_id", LongType()),
        StructField("row_no", LongType()),
        StructField("path", StringType()),
        StructField("variable", StringType()),
        StructField("n_rows", LongType()),
        StructField("n_cols", IntegerType()),
        StructField("t", DoubleType()),
        StructField("a", DoubleType()),
        StructField("b", DoubleType()),
        StructField("c", DoubleType()),
        StructField("at", TimestampNTZType()),
    ]
)


def _tagged(spark: SparkSession, landing: str) -> DataFrame:
    null_l, null_d, null_s = F.lit(None).cast("long"), F.lit(None).cast("double"), F.lit(None).cast("string")
    files = spark.readStream.schema(SENSOR_FILES).parquet(f"{landing}/sensor_files").select(
        F.lit("files").alias("tbl"), "file_id", null_l.alias("row_no"), "path", "variable", "n_rows",
        "n_cols", null_d.alias("t"), null_d.alias("a"), null_d.alias("b"), null_d.alias("c"),
        F.col("modified_at").alias("at"),
    )
    acc = spark.readStream.schema(ACC_SAMPLES).parquet(f"{landing}/acc_samples").select(
        F.lit("acc").alias("tbl"), "file_id", "row_no", null_s.alias("path"), null_s.alias("variable"),
        null_l.alias("n_rows"), F.lit(None).cast("int").alias("n_cols"), "t",
        F.col("acc_x").alias("a"), F.col("acc_y").alias("b"), F.col("acc_z").alias("c"),
        F.col("loaded_at").alias("at"),
    )
    ppg = spark.readStream.schema(PPG_SAMPLES).parquet(f"{landing}/ppg_samples").select(
        F.lit("ppg").alias("tbl"), "file_id", "row_no", null_s.alias("path"), null_s.alias("variable"),
        null_l.alias("n_rows"), F.lit(None).cast("int").alias("n_cols"), "t",
        F.col("ppg").alias("a"), F.col("ppg_aux").alias("b"), null_d.alias("c"),
        F.col("loaded_at").alias("at"),
    )
    return files.unionByName(acc).unionByName(ppg)


def _split(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    files = raw.filter(F.col("tbl") == "files").select(
        "file_id", "path", F.lit(None).cast("long").alias("size_bytes"), F.col("at").alias("modified_at"),
        F.lit(None).cast("string").alias("header"), "variable", "n_rows", "n_cols",
        F.lit(None).cast("boolean").alias("compressed"),
    ).dropDuplicates(["file_id"])
    acc = raw.filter(F.col("tbl") == "acc").select(
        "file_id", "row_no", "t", F.col("a").alias("acc_x"), F.col("b").alias("acc_y"),
        F.col("c").alias("acc_z"), F.col("at").alias("loaded_at"),
    )
    ppg = raw.filter(F.col("tbl") == "ppg").select(
        "file_id", "row_no", "t", F.col("a").alias("ppg"), F.col("b").alias("ppg_aux"),
        F.col("at").alias("loaded_at"),
    )
    return files, acc, ppg


def _bucket(col: str = "file_id") -> F.Column:
    return F.pmod(F.xxhash64(F.col(col)), F.lit(BUCKETS)).cast("int")


def by_bucket(rows: DataFrame) -> DataFrame:
    """``rows`` by bucket, in parts of about :data:`TOGETHER` rows, however large the landed files are."""
    return rows.repartitionByRange(rows.count() // TOGETHER + 1, "bucket", "file_id", "row_no")


RAW_STORED = StructType([*RAW.fields, StructField("bucket", IntegerType()), StructField("epoch", LongType())])
FILES_STORED = StructType([*RAW.fields, StructField("epoch", LongType())])
DONE = "subject int, activity string, record int, epoch long"


class IngestStream:
    """State folder and samples table of one continuous ingest, and its micro-batch logic.

    ``out`` is a folder like the batch ingest's: it gets ``samples`` and, at the end, ``rejects``.
    """

    def __init__(self, spark: SparkSession, landing: str, state: str, out: str,
                 classes: Sequence[str] = DEFAULT_CLASSES) -> None:
        self.spark, self.landing, self.state, self.out = spark, landing, state, out
        self.classes = list(classes)

    def _landed(self, epoch: int | None = None) -> tuple[DataFrame, DataFrame]:
        """Listing and sample rows, up to ``epoch`` if given."""
        files = read_if_exists(self.spark, f"{self.state}/files", FILES_STORED)
        raw = read_if_exists(self.spark, f"{self.state}/raw", RAW_STORED)
        return (files, raw) if epoch is None else (files.filter(F.col("epoch") <= epoch), raw.filter(F.col("epoch") <= epoch))

    def process(self, batch: DataFrame, epoch: int) -> None:
        spark = self.spark
        listed = F.col("tbl") == "files"
        write_once(batch.filter(listed), f"{self.state}/files/epoch={epoch}")
        write_once(by_bucket(batch.filter(~listed).withColumn("bucket", _bucket())), f"{self.state}/raw/epoch={epoch}", "bucket")
        listing, raw = self._landed(epoch)
        new = F.col("epoch") == epoch
        touched = listing.filter(new).select("file_id").unionByName(raw.filter(new).select("file_id")).distinct()
        rec = ing.recording_files(_split(listing)[0], self.classes)
        keys = rec.join(touched, "file_id", "left_semi").select(*RECORDING_KEY).distinct()
        done = read_if_exists(spark, f"{self.state}/done", DONE).filter(F.col("epoch") < epoch)
        todo = stored(rec.join(keys.join(done, RECORDING_KEY, "left_anti"), RECORDING_KEY, "left_semi"), "todo")
        buckets = [r.b for r in todo.select(_bucket().alias("b")).distinct().collect()]  # at most BUCKETS
        if not buckets:
            return
        rows = raw.filter(F.col("bucket").isin(buckets)).join(todo.select("file_id"), "file_id", "left_semi")
        _, acc, ppg = _split(rows.select(*RAW.names))
        status = stored(ing.recording_status(todo, acc, ppg), "recordings")
        samples = ing.accepted_samples(status, todo, acc, ppg, self.classes)
        write_once(samples, f"{self.out}/samples/load=epoch-{epoch}")
        self.accepted(spark.read.schema(SAMPLES).parquet(f"{self.out}/samples/load=epoch-{epoch}"), epoch)
        accepted = status.filter(F.col("reason").isNull()).select(*RECORDING_KEY)
        write_once(accepted, f"{self.state}/done/epoch={epoch}")

    def accepted(self, samples: DataFrame, epoch: int) -> None:
        """Called with the stored samples of the recordings that an epoch accepted; again if the epoch is replayed."""

    def start(self, checkpoint: str, available_now: bool = True):
        stream = _tagged(self.spark, self.landing)
        writer = stream.writeStream.foreachBatch(lambda df, epoch: self.process(df, epoch)).option(
            "checkpointLocation", checkpoint
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start()

    def samples(self) -> DataFrame:
        """Everything emitted so far, in the samples table's columns."""
        return read_if_exists(self.spark, f"{self.out}/samples", SAMPLES).select(*SAMPLES.names)

    def finish(self) -> DataFrame:
        """Report recordings that have a file and were never accepted, with the reason. The input ends once, so the report is written once."""
        listing, raw = self._landed()
        rec = ing.recording_files(_split(listing)[0], self.classes)
        done = read_if_exists(self.spark, f"{self.state}/done", DONE)
        rec = rec.join(done, RECORDING_KEY, "left_anti")
        _, acc, ppg = _split(raw.select(*RAW.names))
        rejects = ing.rejected_recordings(ing.recording_status(rec, acc, ppg))
        write_once(rejects, f"{self.out}/rejects")
        return self.spark.read.schema(REJECTS).parquet(f"{self.out}/rejects")
