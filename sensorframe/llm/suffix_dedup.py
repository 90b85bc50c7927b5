"""Passages that occur more than once in a corpus, found through a sparse suffix array over words.

Only suffixes at minimiser positions are retained: in every ``PASSAGE`` words, the position whose
next ``PREFIX`` words hash lowest. Equal passages select equal positions, whatever surrounds them.
The suffixes are sorted by the hash of that prefix, then by their place in the corpus, so suffixes that
begin alike are neighbours. Each one is compared with those before it and extended to the left and the
right over all passages that contain it. The order is dealt out by ranges, so a frequent prefix is spread over
many tasks; what a range can't tell about its first and last prefix is settled between ranges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorframe.llm import tables

#: Words of the shortest passage that counts as repeated.
PASSAGE = 50
#: Words by which suffixes are sorted.
PREFIX = 16
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15 | 1, -1, 1 << 64))
SUFFIXES = "doc_id long, at int, start int, prefix long, passages array<long>"


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair, from running polynomial sums."""
    power = np.multiply.accumulate(np.full(len(values) + 1, BASE))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * power[1:], dtype=np.uint64)])
    back = np.multiply.accumulate(np.full(len(values) + 1, INVERSE))
    return _mixed((sums[ends] - sums[starts]) * back[starts])


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, made by pieces of about 1 MB."""
    data, at, found = text.encode(), 0, []
    while at < len(data):
        end = min(at + (1 << 20), len(data))
        while end < len(data) and data[end] not in b" \t\n\x0b\f\r":
            end += 1
        octets = np.frombuffer(data, np.uint8, end - at, at)
        inside = np.concatenate([[False], (octets != 32) & ((octets < 9) | (octets > 13)), [False]])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        values = _mixed(octets.astype(np.uint64) + np.uint64(1))
        found.append(_span_hashes(values, edges[::2], edges[1::2]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def _suffixes(text: str | None) -> tuple[np.ndarray, ...] | None:
    """Retained suffixes of a text: position, first passage that selects it, prefix, and passages."""
    words = word_hashes(text or "")
    n = len(words) - PASSAGE + 1
    if n < 1:
        return None
    at = np.arange(len(words) - PREFIX + 1)
    prefixes = _span_hashes(words, at, at + PREFIX)
    width = PASSAGE - PREFIX + 1
    chosen = np.lib.stride_tricks.sliding_window_view(prefixes, width).argmin(axis=1) + np.arange(n)
    first = np.flatnonzero(np.concatenate([[True], chosen[1:] != chosen[:-1]]))
    passages = _span_hashes(words, np.arange(n), np.arange(n) + PASSAGE).view(np.int64)
    return chosen[first], first, prefixes[chosen[first]].view(np.int64), passages


def _retain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, size = [], 0
        for doc_id, text in zip(batch[0], batch[1]):
            if (found := _suffixes(text.as_py())) is not None:
                kept.append((doc_id.as_py(), *found))
                size += len(found[3])
            if size > 1 << 20:
                yield _batch(kept)
                kept, size = [], 0
        if kept:
            yield _batch(kept)


def _batch(kept: list[tuple]) -> pa.RecordBatch:
    ids, at, first, prefix, passages = zip(*kept)
    sizes = np.array([len(p) for p in passages])
    offsets = np.concatenate([f + s for f, s in zip(first, np.cumsum(sizes) - sizes)] + [[sizes.sum()]])
    return pa.record_batch(
        {
            "doc_id": pa.array(ids, pa.int64()).take(pa.array(np.repeat(np.arange(len(ids)), [len(a) for a in at]))),
            "at": pa.array(np.concatenate(at).astype(np.int32)),
            "start": pa.array(np.concatenate(first).astype(np.int32)),
            "prefix": pa.array(np.concatenate(prefix)),
            "passages": pa.ListArray.from_arrays(offsets.astype(np.int32), pa.array(np.concatenate(passages))),
        }
    )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated passages of a range of sorted suffixes.

    A row with a null ``hash`` gives the ``starts`` of a suffix's passages that the range has before,
    and the documents (``earlier``) that had them last. Other rows stand for passages of the range's first and last
    prefix: ``open`` at their first place in the range, else at their last one.
    """
    found: list[tuple] = []
    edge: int | None = None
    prefix: int | None = None
    last: dict[int, tuple] = {}
    first: dict[int, tuple] = {}

    def settle() -> None:
        """Hand on the passages of a prefix that other ranges may have too."""
        found.extend((*place, [start], None, h, True) for h, (place, start) in first.items())
        found.extend((*place, None, None, h, False) for h, place in last.items() if place != first[h][0])

    def batch() -> pa.RecordBatch:
        columns = list(zip(*found)) or [[]] * 6
        found.clear()
        kinds = (pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.int64(), pa.bool_())
        return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "at", "starts", "earlier", "hash", "open"])

    for b in batches:
        if not b.num_rows:
            continue
        prefixes = b["prefix"].to_numpy()
        same = np.concatenate([[True], prefixes[1:] == prefixes[:-1], [True]])
        rows = np.flatnonzero(same[1:] | same[:-1])  # the others are alone with their prefix
        docs, places, starts = (b[c].to_pylist() for c in ("doc_id", "at", "start"))
        lists = b["passages"]
        hashes, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        for i, p in zip(rows.tolist(), prefixes[rows].tolist()):
            if p != prefix:
                if edge is None:
                    edge = p
                elif prefix == edge:
                    settle()
                prefix, last, first = p, {}, {}
            here, repeated, earlier = (docs[i], places[i]), [], set()
            for start, h in enumerate(hashes[ends[i] : ends[i + 1]].tolist(), starts[i]):
                if h in last:
                    repeated.append(start)
                    earlier.add(last[h][0])
                else:
                    first[h] = here, start
                last[h] = here
            if repeated:
                found.append((*here, repeated, list(earlier), None, None))
        if len(found) > 10_000:
            yield batch()
    settle()
    yield batch()


def _spans(starts: pd.Series) -> pd.Series:
    """Word ranges covered by passages that begin at ``starts``."""
    found = []
    for s in starts:
        s = np.unique(s)
        cut = np.flatnonzero(np.diff(s) > PASSAGE) + 1
        lows = s[np.concatenate([[0], cut])]
        highs = s[np.concatenate([cut - 1, [len(s) - 1]])] + PASSAGE
        found.append([{"first": int(a), "end": int(b)} for a, b in zip(lows, highs)])
    return pd.Series(found)


def repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents that repeat ``PASSAGE`` or more words in a row from an earlier place of the corpus.

    Columns: ``doc_id``; ``spans``, the repeated word ranges (``first`` up to, not including,
    ``end``, counted from 0); ``earlier``, the documents that have those passages at the place before. Places are
    ordered by ``doc_id`` and position, and the first occurrence of a passage is not a repeat. Null
    and short texts have none. Rows with the same ``doc_id`` count as one document, those without one too.
    """
    named = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    order = ["prefix", "doc_id", "at"]
    suffixes = named.mapInArrow(_retain, SUFFIXES).repartitionByRange(*order).sortWithinPartitions(*order)
    compared = suffixes.mapInArrow(_compare, "doc_id long, at int, starts array<int>, earlier array<long>, hash long, open boolean")
    compared = tables.stored(compared, "compared")
    before = Window.partitionBy("hash").orderBy("doc_id", "at")
    between = (
        compared.where("hash IS NOT NULL")
        .select("*", F.lag("at").over(before).isNotNull().alias("repeats"), F.lag("doc_id").over(before).alias("other"))
        .where("open AND repeats")
    )
    spans = F.pandas_udf(_spans, "array<struct<first: int, end: int>>")
    return (
        compared.where("hash IS NULL")
        .select("doc_id", "starts", "earlier")
        .unionByName(between.select("doc_id", "starts", F.array("other").alias("earlier")))
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("starts")).alias("starts"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("earlier")))).alias("earlier"))
        .select("doc_id", spans("starts").alias("spans"), "earlier")
    )


def _cut(text: pd.Series, spans: pd.Series) -> pd.Series:
    """Texts without the words of their spans; what remains keeps its own white space."""
    import re

    def cut(t: str, ranges: np.ndarray | None) -> str:
        if ranges is None or t is None:
            return t
        words = [m.span() for m in re.finditer(r"[^\x20\x09-\x0D]+", t)]
        kept, at = [], 0
        for r in ranges:
            kept.append(t[at : words[r["first"]][0]])
            at = words[r["end"]][0] if r["end"] < len(words) else len(t)
        return "".join([*kept, t[at:]])

    return pd.Series([cut(t, s) for t, s in zip(text, spans)])


def without_repeats(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """``docs`` with repeated passages cut from every text but the first that has them.

    Documents of which no word remains are dropped; texts without a repeat stay as they are. Every
    row counts as a document, also with a null or repeated ``doc_id``. For ``in_files`` see :func:`tables.keyed`.
    """
    rows = tables.keyed(docs, in_files)
    spans = repeated_passages(rows.select("row_key", "row.text"), "row_key").select(F.col("doc_id").alias("row_key"), "spans")
    cut = F.pandas_udf(_cut, "string")
    joined = rows.join(spans, "row_key", "left")
    shortened = joined.where("spans IS NOT NULL").select("row", cut("row.text", "spans").alias("text"))
    same = joined.where("spans IS NULL").select("row", F.col("row.text").alias("text"))
    return (
        shortened.where(F.col("text").rlike(tables.WORD))
        .unionByName(same)
        .select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
    )


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of every document, with the documents where they come first."""
    return repeated_passages(tables.read(spark, tables_dir, "documents"))
