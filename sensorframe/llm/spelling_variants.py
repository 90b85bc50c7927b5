"""Spelling variants of the words of a corpus, found through an index of variable-length grams.

Words are near if they differ by one inserted, deleted or replaced letter. Every letter of a word
starts a gram of two letters, and a longer one where that gram is frequent; the dictionary holds only the frequent
grams that are to be extended. One edit affects just the few grams that cover its place. All
others are common to both words, so for every place the lists of the unaffected grams are merged
by one key made of them all. What meets there is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorframe.llm import tables

#: Shortest words and fewest occurrences that count.
LETTERS, OCCURRENCES = 7, 2
#: Shortest and longest grams.
SHORTEST, LONGEST = 2, 4
#: A gram is extended if more than one in so many words has it. This also bounds the dictionary.
RARE = 1000
#: How much more frequent a near word must be to count as the form of a word.
TIMES = 10
#: Words that a task counts before it hands them on.
HELD = 1 << 18
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word`` and its occurrences ``n`` over all texts, for words long and frequent enough.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, of which A-Z are lower-cased. Null texts have none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word = re.compile("[A-Za-zÀ-ÿ]{%d,}" % LETTERS)
        counts: Counter[str] = Counter()

        def batch() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for texts in batches:
            for t in texts[0]:
                counts.update(word.findall((t.as_py() or "").translate(LOWER)))
                if len(counts) > HELD:
                    yield batch()
                    counts.clear()
        yield batch()

    counted = docs.select(text).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= OCCURRENCES)


def _frequent_grams(words: DataFrame) -> frozenset[str]:
    """Grams that are to be extended: at most ``RARE`` times the grams of an average word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def batch() -> pa.RecordBatch:
            return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["gram", "n"])

        for b in batches:
            for w in b[0].to_pylist():
                w = f"^{w}$"
                counts.update({w[p : p + k] for k in range(SHORTEST, LONGEST) for p in range(len(w) - k + 1)})
                counts[""] += 1
                if len(counts) > HELD:
                    yield batch()
                    counts.clear()
        yield batch()

    grams = words.select("word").mapInArrow(run, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    grams = tables.stored(grams, "grams")
    total = grams.where("gram = ''").agg(F.sum("n")).first()[0] or 0
    return frozenset(r.gram for r in grams.where((F.col("n") * RARE > total) & (F.col("gram") != "")).collect())


def grams(word: str, frequent: frozenset[str]) -> list[tuple[int, int]]:
    """First letter and end of every gram of ``word``, which has its edges marked."""
    found = []
    for p in range(len(word) - SHORTEST + 1):
        end = p + SHORTEST
        while end - p < LONGEST and end < len(word) and word[p:end] in frequent:
            end += 1
        found.append((p, end))
    return found


def _keys(word: str, frequent: frozenset[str]) -> tuple[list[int], list[int]]:
    """Keys of the grams that stay whole when a letter is changed or taken out, and when one is put in.

    A gram is read no further than its own last letter, so an edit elsewhere leaves it as it is.
    """
    word = f"^{word}$"
    cut = grams(word, frequent)
    digest = xxhash.xxh64_intdigest
    right = [""] * (len(word) + 2)
    for p, end in reversed(cut):
        right[p] = f"{word[p:end]} {right[p + 1]}"
    changed, added = [], []
    for i in range(1, len(word)):
        left = " ".join([word[p:end] for p, end in cut[:i] if end <= i])
        added.append(digest(f"{i} {left}|{right[i]}") - (1 << 63))
        if i < len(word) - 1:
            changed.append(digest(f"{i} {left}|{right[i + 1]}") - (1 << 63))
    return changed, added


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``other`` of distinct ``words`` that differ by exactly one letter, each in both orders."""
    frequent = _frequent_grams(words)

    @F.pandas_udf("struct<changed: array<long>, added: array<long>>")
    def keys_of(values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_keys(w, frequent) for w in values], columns=["changed", "added"])

    keyed = tables.stored(words.select("word", keys_of("word").alias("keys")), "gram_keys")
    changed = keyed.select("word", F.explode("keys.changed").alias("key"))
    added = keyed.select("word", F.explode("keys.added").alias("key"))
    other = changed.select(F.col("word").alias("other"), "key")
    one_edit = F.levenshtein("word", "other", 1) == 1
    replaced = changed.join(other, ["key"]).where((F.col("word") < F.col("other")) & one_edit)
    inserted = added.join(other, ["key"]).where((F.length("other") == F.length("word") + 1) & one_edit)
    pairs = replaced.unionByName(inserted).select("word", "other").distinct()
    return tables.stored(pairs.unionByName(pairs.select(F.col("other").alias("word"), F.col("word").alias("other"))), "near_words")


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and its last form. Each form is more frequent than the one before, so no chain is a circle."""
    now = tables.stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = tables.stored(moved, "roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        now = moved.select("word", "root")


def group_variants(words: DataFrame) -> DataFrame:
    """Every row of ``words`` (distinct ``word``, ``n``) with its form, root and near words.

    ``form`` is the near word of largest ``n`` if that is at least ``TIMES`` the word's own (on ties the first in
    code point order), and ``form_n`` its number; else they are null. ``root`` is the last form that forms
    lead to, the word itself if it has none. ``n_near`` counts the near words.
    """
    numbers = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = near_words(words).join(numbers, "other")
    # The largest number first, then the smallest word.
    best = F.min(F.struct((-F.col("other_n")).alias("minus"), F.col("other").alias("form")))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    follows = -F.col("best.minus") >= TIMES * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(follows, F.col("best.form")).alias("form"), F.when(follows, -F.col("best.minus")).alias("form_n"),
    )
    found = tables.stored(found, "forms")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words of all texts with their forms (see :func:`count_words` and :func:`group_variants`)."""
    return group_variants(tables.stored(count_words(docs, text), "words"))
