"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.tables import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every neighbour of ``u``, and ``u`` itself, to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).where("u != v").distinct()


def _larger_first(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of ``u`` to the smallest node around ``u``."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        both.join(smallest, "u")
        .where("v > u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest node) for every node with a link.

    ``links`` has two integer columns ``u`` and ``v``. Large-star and small-star steps alternate
    until nothing moves; a node with very many links is only ever aggregated or joined, never
    collected. Nodes without a link don't appear. An empty table gives an empty result.
    """
    now = stored(_larger_first(links.where("u != v")).distinct(), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state
        now = stored(_to_smallest(_larger_first(_large_star(now))), "links")
