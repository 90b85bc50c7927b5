"""Readers for the landed tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorframe import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(schemas.LANDED[name]).parquet(table_path(tables_dir, name))


def sensor_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sensor_files")


def acc_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "acc_samples")


def ppg_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ppg_samples")


def run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_log")


def model_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_versions")


def matrix_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "matrix_files")
