"""Context-triggered piecewise hashing: signatures of texts that survive local edits.

A rolling hash of the last few bytes ends a chunk wherever it hits a multiple of the block size, so
an edit changes the chunks around it and no others. Each chunk gives one letter. Signatures are
compared by edit distance where their block sizes agree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Bytes that decide on a boundary.
ROLLING = 7
#: Texts are cut into this many chunks at most on average, and into half as many at least.
LETTERS = 64
#: Letters of a signature at most. A repetitive text with more chunks is cut at a larger block size.
MOST_LETTERS = 2 * LETTERS
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
#: Blocks after which a chunk ends without a boundary.
LONGEST = 6
PIECE = 1 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


def _boundaries(octets: np.ndarray, block: int) -> np.ndarray:
    """Ends of the chunks of ``octets``; the last chunk ends with the text."""
    if block == 1:
        return np.arange(1, len(octets) + 1)
    ends = []
    for at in range(0, len(octets), PIECE):
        piece = octets[max(0, at - ROLLING + 1) : at + PIECE].astype(np.uint64)
        rolled = np.zeros(max(0, len(piece) - ROLLING + 1), np.uint64)
        for k in range(ROLLING):
            rolled = rolled * np.uint64(0x100000001B3) + piece[k : k + len(rolled)]
        rolled = _mixed(rolled)
        # Zero, the hash of a run of NUL characters, would be a boundary at every block size.
        hits = np.flatnonzero(rolled & np.uint64(block - 1) == 0)
        ends.append(hits[rolled[hits] != 0] + max(at, ROLLING - 1) + 1)
    found = np.concatenate(ends)
    # A text that repeats itself may never hit a boundary; chunks of LONGEST blocks end anyway.
    marks = np.concatenate([[0], found[found < len(octets)], [len(octets)]])
    longest = LONGEST * block
    cuts = (np.diff(marks) - 1) // longest
    step = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts) + 1
    forced = np.repeat(marks[:-1], cuts) + step * longest
    return np.append(np.sort(np.concatenate([marks[1:-1], forced])), len(octets))


def _letters(octets: np.ndarray, ends: np.ndarray) -> str:
    """One letter for the content of each chunk."""
    starts = np.concatenate([[0], ends[:-1]])
    sums = np.zeros(len(ends), np.uint64)
    # Each byte counts by its distance from the start of its chunk.
    for at in range(0, len(octets), PIECE):
        piece = octets[at : at + PIECE].astype(np.uint64)
        place = np.arange(at, at + len(piece))
        chunk = np.searchsorted(ends, place, side="right")
        weight = _mixed((place - starts[chunk] + 1).astype(np.uint64) * MULTIPLIER)
        first = np.flatnonzero(np.diff(chunk, prepend=-1))
        sums[chunk[first]] += np.add.reduceat((piece + np.uint64(1)) * weight, first)
    return ALPHABET[(_mixed(sums) >> np.uint64(26) & np.uint64(63)).astype(np.int64)].tobytes().decode()


def _signature(text: str | None) -> str:
    octets = np.frombuffer((text or "").encode(), np.uint8)
    if not len(octets):
        return "1::"
    block = 1
    while block * LETTERS < len(octets):
        block *= 2
    ends = _boundaries(octets, block)
    while len(ends) > MOST_LETTERS:
        block *= 2
        ends = _boundaries(octets, block)
    return f"{block}:{_letters(octets, ends)}:{_letters(octets, _boundaries(octets, 2 * block))}"


@F.pandas_udf(StringType())
def fingerprint(texts: pd.Series) -> pd.Series:
    """``block size:signature:signature at twice the block size``; null counts as empty text."""
    return texts.map(_signature)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1, by edit distance of signatures of one block size.

    Fingerprints whose block sizes differ by more than a factor of two have likeness 0, equal ones 1.
    """
    a, b = F.split(a, ":"), F.split(b, ":")
    size_a, size_b = a[0].cast("long"), b[0].cast("long")

    def near(x: Column, y: Column) -> Column:
        longest = F.greatest(F.length(x), F.length(y))
        return F.when(longest == 0, 1.0).otherwise(1 - F.levenshtein(x, y) / longest)

    return (
        F.when(size_a == size_b, F.greatest(near(a[1], b[1]), near(a[2], b[2])))
        .when(size_a == 2 * size_b, near(a[1], b[2]))
        .when(2 * size_a == size_b, near(a[2], b[1]))
        .otherwise(0.0)
    )
