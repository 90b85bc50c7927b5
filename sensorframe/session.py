"""Session-level helpers: shared working folders and tables that may not exist yet."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    It is the folder named by ``spark.checkpoint.dir`` (or set through
    ``SparkContext.setCheckpointDir``). Only a local-mode session without one
    gets a fresh temporary folder; on a cluster a missing setting is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorframe-", dir="/tmp"))
    return sc.getCheckpointDir()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared folder, for one run of a job."""
    return f"{shared_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, with its real size known to Spark."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_once(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` as Parquet folder ``path``, unless an earlier attempt has finished it.

    Rows go to a hidden folder beside ``path`` that takes its name when complete, so readers never see a part
    of them and nothing is overwritten. The hidden folder of an attempt that was cut off stays, unread. The
    file system must rename folders at once, and only one writer may be at work.
    """
    spark = df.sparkSession
    parent, _, name = path.rstrip("/").rpartition("/")
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    target, attempt = as_path(path), f"{parent}/.{name}-{uuid.uuid4().hex[:12]}"
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(target):
        return
    df.write.partitionBy(*partition_by).parquet(attempt)
    if not files.rename(as_path(attempt), target):
        raise OSError(f"{attempt} could not be renamed to {path}")


def read_if_exists(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Rows of a table folder, none if it does not exist yet. Any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
