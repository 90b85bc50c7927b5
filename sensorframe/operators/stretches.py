"""Joining neighbouring windows with the same value into stretches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4096


def _joined(runs: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Runs ``first`` to ``last`` that follow on each other with equal ``value`` (NULL equals NULL), as one."""
    order = Window.partitionBy(*keys).orderBy("first")
    before = F.lag(F.struct("last", value)).over(order)
    follows = (before["last"] + 1).eqNullSafe(F.col("first")) & before[value].eqNullSafe(F.col(value))
    return (
        runs.withColumn("_starts", (~follows).cast("long"))
        .withColumn("_run", F.sum("_starts").over(order))
        .groupBy(*keys, "_run")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.first(value).alias(value))
        .drop("_run")
    )


def stretches(rows: DataFrame, keys: Sequence[str], position: str, value: str, block: int = BLOCK) -> DataFrame:
    """Longest runs of consecutive ``position`` with equal ``value`` for each of ``keys``.

    Gives ``first`` and ``last`` position, ``value`` and ``final``, true on a key's last run. Positions must be
    unique for a key. They are joined inside blocks first. Only the runs at a block's edges, two at most, then meet in one
    task for each key, so a key with very many rows is spread over many tasks.
    """
    at = F.col(position).cast("long")
    single = rows.select(*keys, at.alias("first"), at.alias("last"), value, F.floor(at / block).alias("_block"))
    inner = [*keys, "_block"]
    whole = Window.partitionBy(*inner)
    edge = (F.col("first") == F.min("first").over(whole)) | (F.col("last") == F.max("last").over(whole))
    parts = _joined(single, inner, value).withColumn("_edge", edge)
    columns = [*keys, "first", "last", value]
    outer = _joined(parts.where("_edge").select(*columns), keys, value)
    final = F.lead("first").over(Window.partitionBy(*keys).orderBy("first")).isNull()
    inside = parts.where("NOT _edge").select(*columns, F.lit(False).alias("final"))
    return outer.select(*columns, final.alias("final")).unionByName(inside)
