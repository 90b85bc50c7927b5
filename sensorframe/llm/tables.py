"""Reading corpus tables and storing intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.session import fresh_dir

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    It cuts the lineage: later jobs read the files, also after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """Every row of ``docs`` as ``row``, with a number ``row_key`` of its own.

    The number says where the row is stored, so it stays the same whenever the row is read, and tells
    apart rows whose ids are null or repeated. ``in_files`` says that ``docs`` is a table just as it is read from
    Parquet files; any other one is stored first.
    """
    rows = docs if in_files else stored(docs, "rows")
    about = rows.metadataColumn("_metadata")
    placed = rows.select(F.struct("*").alias("row"), about["file_path"].alias("file"), about["row_index"].alias("place"))
    numbered = F.row_number().over(Window.orderBy("file")).cast("long")
    files = stored(placed.select("file").distinct().select("file", numbered.alias("number")), "files")
    # One short row for each file, whose names Spark's driver lists anyway.
    return placed.join(F.broadcast(files), "file").select("row", (F.shiftleft("number", 40) + F.col("place")).alias("row_key"))
