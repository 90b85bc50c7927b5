"""Near-duplicate documents by 64-bit SimHash, found through Golay-code fuzzy hashing.

Two fingerprints are linked when at most ``MAX_BITS`` bits differ. A fingerprint is cut into three
segments. With two errors in all, some segment is exact while the next one has at most one error,
so fingerprints meet on (exact segment, codeword near the next segment). The perfect Golay code
puts every 23-bit word within three bits of exactly one codeword; the codewords nearest to the
words one bit away give the several keys that make a single error harmless.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from sensorframe.llm import tables
from sensorframe.llm.components import connected_components

MAX_BITS = 2
SHINGLE = 3
SEED = 42
#: (shift, width) of the three segments; each fits in a 23-bit word.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101
#: Fingerprints that may share a key before they are compared through common neighbours instead.
CROWD = 16
#: A fingerprint that more than one in so many rows have gets its group without a shuffle. There are fewer than this.
OFTEN = 1000


def _fingerprint(text: str | None) -> int:
    """Majority bits of the hashes of a text's word shingles, as a signed 64-bit number."""
    data = (text or "").encode().lower()
    digest = xxhash.xxh64_intdigest
    ones, n, rest, at = np.zeros(64, np.int64), 0, [], 0
    while at < len(data):  # by pieces of about 1 MB that end between words
        end = min(at + (1 << 20), len(data))
        while end < len(data) and data[end] not in b" \t\n\x0b\f\r":
            end += 1
        words = rest + data[at:end].split()
        hashes = [digest(b" ".join(s), SEED) for s in zip(*(words[k:] for k in range(SHINGLE)))]
        if hashes:
            octets = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
            n += len(hashes)
        rest, at = words[-(SHINGLE - 1) :], end
    if not n and rest:
        value = digest(b" ".join(rest), SEED)
    else:
        value = int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0]) if n else 0
    return value - (1 << 64) if value >> 63 else value


@F.pandas_udf(LongType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """SimHash of each text; zero for a text without words."""
    return texts.map(_fingerprint).astype("int64")


def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 12 information bits, and the error of each remainder."""
    remainder = np.zeros(1 << 12, np.int64)
    for m in range(1 << 12):
        r = m << 11
        for bit in range(22, 10, -1):
            if r >> bit & 1:
                r ^= GENERATOR << (bit - 11)
        remainder[m] = r
    error = np.zeros(1 << 11, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            word = sum(1 << b for b in bits)
            error[remainder[word >> 11] ^ (word & 0x7FF)] = word
    return remainder, error


def _codewords(words: np.ndarray, code: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Index of the codeword nearest to each 23-bit word."""
    remainder, error = code
    return (words ^ error[remainder[words >> 11] ^ (words & 0x7FF)]) >> 11


def _keys(prints: np.ndarray, code: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Keys on which fingerprints within ``MAX_BITS`` bits meet.

    Words one bit apart differ in parity. The even one takes the codewords of all its neighbours,
    the odd one only its own, which is among them.
    """
    around = np.array([0, *(1 << b for b in range(23))])
    rows = []
    parts = [prints >> shift & ((1 << width) - 1) for shift, width in SEGMENTS]
    for i, exact in enumerate(parts):
        near = parts[(i + 1) % 3]
        found = _codewords(near[:, None] ^ around, code)
        odd = np.bitwise_count(near) & 1 == 1
        found[odd] = found[odd, :1]
        rows.append((i << 34 | exact << 12)[:, None] | found)
    return [np.unique(r) for r in np.concatenate(rows, axis=1)]


def _links(prints: DataFrame) -> DataFrame:
    """Links ``u``, ``v`` that connect all fingerprints within ``MAX_BITS`` bits of each other.

    ``prints`` has distinct ``fingerprint`` values with an ``id``.
    """
    code = _golay()

    @F.pandas_udf("array<long>")
    def keys_of(values: pd.Series) -> pd.Series:
        return pd.Series(_keys(values.to_numpy(), code))

    keys = prints.select("id", "fingerprint", F.explode(keys_of("fingerprint")).alias("key"))
    shared = keys.groupBy("key").count().where("count > 1")
    few = keys.join(shared.where(F.col("count") <= CROWD), "key", "left_semi")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= MAX_BITS
    pairs = (
        few.alias("a")
        .join(few.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")) & near)
        .select(F.col("a.id").alias("u"), F.col("b.id").alias("v"))
    )
    # A crowded key isn't expanded into pairs. Two fingerprints are within two bits of each other
    # exactly if some word is within one bit of both, and at most 65 are within one bit of a word.
    crowded = keys.join(shared.where(F.col("count") > CROWD), "key", "left_semi").select("id", "fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(64)])
    around = crowded.select("id", F.explode(F.transform(flips, lambda f: f.bitwiseXOR(F.col("fingerprint")))).alias("w"))
    stars = (
        around.groupBy("w")
        .agg(F.collect_list("id").alias("ids"))
        .where(F.size("ids") > 1)
        .select(F.array_min("ids").alias("u"), F.explode("ids").alias("v"))
        .where("u != v")
    )
    return pairs.unionByName(stars)


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    A component is what links reach; its id is its smallest ``doc_id``. Equal fingerprints are
    compared once, whatever the number of copies. Null and blank texts have fingerprint zero and are
    linked like any other; repeated rows come back as often as they came.
    """
    printed = tables.stored(
        docs.select(F.col(doc_id).alias("doc_id"), fingerprint(F.col(text)).alias("fingerprint")), "fingerprints"
    )
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("id"), F.count("*").alias("n"))
    roots = connected_components(_links(distinct))
    labelled = tables.stored(
        distinct.join(roots, distinct.id == roots.node, "left").select(
            "fingerprint", F.coalesce("component", "id").alias("component_id"), "n"
        ),
        "groups",
    )
    often = F.broadcast(labelled.where(F.col("n") * OFTEN > printed.count()))
    seldom = printed.join(often, "fingerprint", "left_anti").join(labelled, "fingerprint")
    return printed.join(often, "fingerprint").unionByName(seldom).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, in_files: bool = False) -> DataFrame:
    """One row of each near-duplicate group: the one that is stored first.

    Rows are grouped by their texts alone, also those with a null or repeated ``doc_id``. For ``in_files``
    see :func:`tables.keyed`.
    """
    rows = tables.keyed(docs, in_files)
    kept = near_duplicates(rows.select("row_key", "row.text"), "row_key").where("doc_id = component_id")
    return rows.join(kept.select(F.col("doc_id").alias("row_key")), "row_key", "left_semi").select("row.*")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicates(tables.read(spark, tables_dir, "documents"))
