"""Mixing sources to target weights by fitting each source's word budget as a subset sum."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.llm import tables

#: Weights of the sources in code point order, repeating; a null source comes last.
WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: How often a document may be taken at most.
REPEATS = 2
#: Words that dynamic programming fits exactly; what exceeds them is taken in proportion before.
EXACT_WORDS = 1 << 16
#: Hash slices in which the documents of one source and length are put in seeded order.
SLICES = 1024


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per ``source``: its number ``place``, ``source_size`` and word ``target``.

    Sources share the mix by weight. A target stops at ``REPEATS`` times its source's size and the
    others share the excess, so all open targets are one level times their weight.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = total.select("*", (F.row_number().over(order) - 1).alias("place")).withColumn(
        "weight", F.get(F.array(*map(F.lit, WEIGHTS)), F.col("place") % len(WEIGHTS))
    )
    everything = Window.partitionBy(F.lit(0))
    full = REPEATS * F.col("source_size")
    # In order of the level at which a source is full, the first ones are full at the end.
    earlier = Window.orderBy(full / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    budget = SHARE * F.sum("source_size").over(everything)
    left = budget - F.coalesce(F.sum(full).over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = weighted.select("*", (left / open_weight).alias("level"), (full / F.col("weight")).alias("full_at"))
    final = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    target = F.least(full.cast("double"), F.coalesce(final, F.col("full_at")) * F.col("weight"))
    return levels.select("source", "place", "source_size", target.alias("target"))


def _fit(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come closest below ``budget``.

    Documents are first taken in proportion to their numbers, then one more of a length at a time
    until few words are left. A bounded knapsack fits the rest.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.minimum(counts, (counts * (budget / total)).astype(np.int64))
    left = budget - int((lengths * taken).sum())
    for k in np.argsort(-lengths, kind="stable"):
        if left <= EXACT_WORDS:
            break
        if taken[k] < counts[k] and lengths[k] <= left:
            taken[k] += 1
            left -= int(lengths[k])
    # reached: bit s is set if the documents so far can make up s words; last: what made s first.
    reached, within = 1, (1 << (left + 1)) - 1
    last: dict[int, tuple[int, int]] = {}
    for k in np.argsort(lengths, kind="stable"):
        spare, lot = int(min(counts[k] - taken[k], left // lengths[k])), 1
        while spare > 0 and not reached >> left & 1:
            n = min(lot, spare)
            new = (reached << n * int(lengths[k])) & within & ~reached
            reached |= new
            while new:
                bit = new & -new
                last[bit.bit_length() - 1] = (int(k), n)
                new ^= bit
            spare, lot = spare - n, 2 * lot
    at = reached.bit_length() - 1
    while at:
        k, n = last[at]
        taken[k] += n
        at -= n * int(lengths[k])
    return taken


def _fit_source(rows: pd.DataFrame) -> pd.DataFrame:
    """Numbers of documents to take of each length of one source, beside whole repeats."""
    rows = rows.sort_values("size", ignore_index=True)
    total, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
    whole = int(target // total)
    extra = _fit(rows["size"].to_numpy(), rows["n"].to_numpy(), round(target - whole * total))
    return pd.DataFrame({"place": rows["place"], "size": rows["size"], "n": rows["n"], "whole": whole, "extra": extra})


def mix(docs: DataFrame, seed: int = 0, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words, repeats counted) of every row.

    Which documents of a length are taken follows from a hash of their id and ``seed``, so reruns
    agree. Documents without words have size 0 and are never taken; a source with only such
    documents has target 0. Repeated rows count as separate documents.
    """
    return _mix(docs.withColumn("row_key", F.lit(0)), seed, doc_id, text, source).drop("row_key")


def _mix(docs: DataFrame, seed: int = 0, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The same with the ``row_key`` of every row."""
    sizes = tables.stored(
        docs.select(
            "row_key",
            F.col(doc_id).alias("doc_id"),
            F.col(source).alias("source"),
            F.coalesce(F.regexp_count(text, F.lit(r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D]")), F.lit(0)).cast("long").alias("size"),
        ),
        "sizes",
    )
    targets = tables.stored(source_targets(sizes), "targets")
    placed = sizes.join(targets, sizes.source.eqNullSafe(targets.source)).select(
        "row_key", "doc_id", "place", "size", F.xxhash64(F.lit(seed), "doc_id").alias("h")
    )
    placed = placed.withColumn("slice", F.pmod("h", F.lit(SLICES)))
    lengths = placed.where("size > 0").groupBy("place", "size").agg(F.count("*").alias("n")).join(targets.drop("source"), "place")
    plan = lengths.groupBy("place").applyInPandas(_fit_source, "place int, size long, n long, whole int, extra long")
    # Documents of one length are ranked inside hash slices; earlier slices are counted, not sorted.
    inside = Window.partitionBy("place", "size", "slice").orderBy("h", "doc_id", "row_key")
    before = Window.partitionBy("place", "size").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (
        placed.groupBy("place", "size", "slice")
        .agg(F.count("*").alias("c"))
        .select("place", "size", "slice", F.coalesce(F.sum("c").over(before), F.lit(0)).alias("offset"))
        .join(plan, ["place", "size"], "left")
    )
    ranked = placed.select("*", F.row_number().over(inside).alias("rank"))
    times = F.col("whole") + (F.col("offset") + F.col("rank") <= F.col("extra")).cast("int")
    return (
        ranked.join(slices, ["place", "size", "slice"])
        .join(targets, "place")
        .select("row_key", "doc_id", "size", "source_size", "target", F.coalesce(F.col("size") * times, F.lit(0)).alias("taken"))
    )


def mixed(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """The documents of the mix, each as often as it is taken. For ``in_files`` see :func:`tables.keyed`."""
    rows = tables.keyed(docs, in_files)
    taken = _mix(rows.select("row_key", "row.doc_id", "row.text", "row.source")).where("taken > 0")
    times = taken.select("row_key", (F.col("taken") / F.col("size")).cast("int").alias("times"))
    return rows.join(times, "row_key").select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    return mix(tables.read(spark, tables_dir, "documents"))
