"""Language identification by cross-parsing entropy.

A text is cut into the longest phrases that occur in a sample of each language; the language that
explains it with the fewest phrases wins. Suffix automata of the samples give the phrases in one
pass over the text.
"""

from __future__ import annotations

import sys
import unicodedata
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm import tables

#: Letters and spaces of labelled text learned per language.
SAMPLE = 16_000
#: Characters of a document taken into a sample at most; a longer one gives an excerpt.
EXCERPT = 4_000
#: Texts are parsed side by side, in rows of this many letters.
ROW = 512
#: Letters parsed before a row, to find where the row's first phrase starts. Longest phrases from two
#: different starts soon end at the same letter, and are equal from there on.
LEAD = 64
SPACE = 0
#: Letters parsed at a time, which bounds a task's memory.
SIDE_BY_SIDE = 1 << 22


def _symbol_table(samples: dict[str, str]) -> tuple[np.ndarray, int]:
    """Symbol of every code point, and the number of symbols.

    Every letter of the samples has its own symbol, and the last one stands for letters that no
    sample has. Everything that isn't a letter is ``SPACE``.
    """
    letters = sorted({c for text in samples.values() for c in set(text.lower()) if unicodedata.category(c)[0] == "L"})
    kinds = np.array([unicodedata.category(chr(c))[0] == "L" for c in range(sys.maxunicode + 1)])
    symbols = np.where(kinds, len(letters) + 1, SPACE).astype(np.int32)
    symbols[[ord(c) for c in letters]] = np.arange(len(letters)) + 1
    return symbols, len(letters) + 2


def _symbols(text: str | None, table: np.ndarray) -> np.ndarray:
    """Letters of a text as symbols, with one ``SPACE`` for anything between them."""
    symbols = table[np.frombuffer((text or "").lower().encode("utf-32-le"), np.uint32)]
    return symbols[(symbols != SPACE) | (np.concatenate([[SPACE + 1], symbols[:-1]]) != SPACE)[: len(symbols)]]


def _automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of a text's suffix automaton; 0 is the start and stands for a missing transition."""
    steps: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        steps.append({})
        link.append(0)
        length.append(length[last] + 1)
        new, p = len(steps) - 1, last
        while p >= 0 and c not in steps[p]:
            steps[p][c] = new
            p = link[p]
        if p >= 0:
            q = steps[p][c]
            if length[q] > length[p] + 1:
                steps.append(dict(steps[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                copy = len(steps) - 1
                while p >= 0 and steps[p].get(c) == q:
                    steps[p][c] = copy
                    p = link[p]
                link[q] = copy
                q = copy
            link[new] = q
        last = new
    return steps


class Parser(NamedTuple):
    """Suffix automata of all languages.

    The transition of state ``s`` with symbol ``c`` stands at ``base[s] + c`` if ``owner`` is ``s``
    there. Otherwise the phrase ends, and ``restart[c]`` and ``price[c]`` give for each language
    where the next one stands after this letter, and its bits.
    """

    symbols: np.ndarray
    base: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    starts: np.ndarray
    restart: np.ndarray
    price: np.ndarray


def _packed(state: np.ndarray, symbol: np.ndarray, target: np.ndarray, n_symbols: int) -> tuple[np.ndarray, ...]:
    """``base``, ``owner`` and ``target`` of a parser. ``state`` is sorted and has no gaps up to its end.

    States are tried at random places, those with the most transitions first, until each one fits.
    """
    degree = np.bincount(state)
    room = 2 * len(state) + 1
    base = np.zeros(len(degree), np.int32)
    owner, to = np.full(room + n_symbols, -1, np.int32), np.zeros(room + n_symbols, np.int32)
    draw = np.random.default_rng(0)
    level = np.frexp(degree)[1][state]
    for k in range(level.max(), 0, -1):
        left = np.flatnonzero(level == k)
        while len(left):
            base[np.unique(state[left])] = draw.integers(0, room, len(np.unique(state[left])))
            at = base[state[left]] + symbol[left]
            free = owner[at] < 0
            owner[at[free]] = state[left[free]]
            fits = np.ones(len(degree), bool)
            fits[state[left[owner[at] != state[left]]]] = False
            placed = fits[state[left]]
            to[at[placed]] = target[left[placed]]
            failed = at[~placed & (owner[at] == state[left])]
            owner[failed] = -1
            left = left[~placed]
    return base, owner, to


def _parser(samples: dict[str, str]) -> Parser:
    symbols, n_symbols = _symbol_table(samples)
    moves, starts, cost = [], [0], []
    restart = np.zeros((n_symbols, len(samples)), np.int32)
    for k, text in enumerate(samples.values()):
        learned, start = _symbols(text, symbols)[:SAMPLE], starts[-1]
        steps = _automaton(learned.tolist())
        # A state without a transition gets one that no text can take, to the start.
        rows = [(s, c, to) for s, step in enumerate(steps) for c, to in (step or {n_symbols - 1: 0}).items()]
        moves.append(np.array(rows, np.int64) + (start, 0, start))
        restart[:, k] = start
        restart[list(steps[0]), k] = np.array(list(steps[0].values()), np.int64) + start
        starts.append(start + len(steps))
        cost.append(np.log2(len(learned) + 2))
    first = np.array(starts[:-1])
    # A letter that a language doesn't have costs as much as a phrase of the largest sample.
    price = np.where(restart == first, max(cost), np.array(cost)).astype(np.float32)
    return Parser(symbols, *_packed(*np.concatenate(moves).T, n_symbols), first, restart, price)


def _bits(texts: list[np.ndarray], parser: Parser) -> np.ndarray:
    """Bits of each text in each language, parsing all rows of all texts side by side."""
    found = np.zeros((len(texts), len(parser.starts)))
    spans = [(i, min(ROW, len(t) - k), min(LEAD, k)) for i, t in enumerate(texts) for k in range(0, len(t), ROW)]
    if not spans:
        return found
    owner, size, lead = np.array(spans).T
    letters, first = np.concatenate(texts), np.cumsum(size) - size - lead
    size = size + lead
    order = np.argsort(-size, kind="stable")
    owner, size, first, lead = owner[order], size[order], first[order], lead[order]
    state = np.repeat(parser.starts[None, :].astype(np.int32), len(size), 0)
    # The last phrase of a text ends with it, and is counted in the text's first row.
    bits = np.where(lead[:, None] == 0, parser.price[SPACE], np.float32(0))
    for k in range(size[0]):
        n = np.searchsorted(-size, -k)  # rows with more than k letters come first
        letter = letters[first[:n] + k]
        at = parser.base[state[:n]] + letter[:, None]
        over = parser.owner[at] != state[:n]
        bits[:n] += (over & (k >= lead[:n, None]) if k < LEAD else over) * parser.price[letter]
        state[:n] = np.where(over, parser.restart[letter], parser.target[at])
    np.add.at(found, owner, bits)
    return found


def learn(labelled: DataFrame, text: str = "text", lang: str = "lang", seed: int = 0) -> dict[str, str]:
    """A sample of about ``SAMPLE`` letters for each language of ``labelled``.

    Documents are drawn by a hash of their text, so no task sees more of a language than its sample
    needs; every language has at least one. Null languages and texts are left out.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang IS NOT NULL AND length(text) > 0")
    rows = rows.withColumn("hash", F.xxhash64(F.lit(seed), "text"))
    place = F.pmod("hash", F.greatest(F.length("text") - EXCERPT, F.lit(0)) + 1).cast("int") + 1
    rows = rows.select("lang", F.substring("text", place, F.lit(EXCERPT)).alias("text"), (F.pmod("hash", F.lit(1_000_003)) / 1_000_003).alias("draw"))
    sizes = rows.groupBy("lang").agg(F.sum(F.length("text")).alias("chars"), F.min("draw").alias("least"))
    # Three times the letters needed are drawn on average, so that a draw is rarely too small.
    drawn = rows.join(F.broadcast(sizes), "lang").where(F.col("draw") <= F.greatest(3 * SAMPLE / F.col("chars"), "least")).select("lang", "text")
    samples: dict[str, str] = {}
    for r in drawn.distinct().orderBy("lang", F.xxhash64("text"), "text").toLocalIterator():
        if len(samples.get(r.lang, "")) < 2 * SAMPLE:
            samples[r.lang] = samples.get(r.lang, "") + " " + r.text
    return dict(sorted(samples.items()))


def identify(text: Column, samples: dict[str, str]) -> Column:
    """Struct of ``lang`` and ``score`` for a text column.

    ``score`` runs from 0 (a tie of the two best languages) to 1. Null texts and texts without a
    letter are ``und`` with score 0, and so are all texts without ``samples``. Ties go to the first language by name.
    """
    if not samples:
        return F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    spark = SparkSession.getActiveSession()
    # A plain tuple, as workers may lack this package and unpickle broadcasts without it.
    shared = spark.sparkContext.broadcast(tuple(_parser(samples)))

    langs = np.array(list(samples), object)

    @F.pandas_udf("struct<lang: string, score: double>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        parser = Parser(*shared.value)
        bits, some, part, size = [], [], [], 0
        for i, text in enumerate(texts):
            part.append(_symbols(text, parser.symbols))
            some.append(bool((part[-1] != SPACE).any()))
            size += len(part[-1])
            if size > SIDE_BY_SIDE or i == len(texts) - 1:
                bits.append(_bits(part, parser))
                part, size = [], 0
        ranked = np.concatenate(bits) if bits else np.zeros((0, len(langs)))
        best = np.argmin(ranked, axis=1)
        lowest = np.sort(np.column_stack([ranked, np.full(len(ranked), np.inf)]), axis=1)
        score = np.where(some, 1 - lowest[:, 0] / np.maximum(lowest[:, 1], 1), 0.0)
        return pd.DataFrame({"lang": np.where(some, langs[best], "und"), "score": score})

    return predict(text)


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    samples = learn(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), samples).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")
    )
