"""SentencePiece encoding with seeded merge-dropout, and lossless decoding.

Pairs of neighbouring pieces wait in an agenda, best merge first. Each candidate that comes up is
skipped with probability ``dropout``, decided by a hash of the seed, the document, the word's place in
it and the merge step. So every occurrence of a word is cut on its own, one text gets different
segmentations under different seeds, and the same one whenever a job is rerun.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain, count

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.llm import tables

MODEL = "piece_bpe_32k.model"
DROPOUT = 0.1
#: Pieces of cut words that a task remembers, which bounds its memory.
REMEMBERED = 1 << 21
#: Stands for a space in the vocabulary.
SPACE = "▁"
#: Rank of a pair that makes no piece.
NONE = 1 << 31
#: Merges never cross the start of a word or a line feed, so these units are encoded one by one.
UNIT = re.compile(r" *[^ \n]+| +|\n")
MASK = (1 << 64) - 1
#: Longest unit that is cut side by side with others, and how many are. A unit of n characters takes at
#: most 3 (n - 1) merge steps, so the skipped steps of such a unit fit in 64 bits.
SIDE_BY_SIDE, ROWS = 22, 1 << 14
#: A merge step that no unit reaches.
NEVER = 1 << 40
#: Characters of text encoded at a time.
BATCH = 1 << 21


def read_vocabulary(path: str) -> list[tuple[str, float, int]]:
    """Text, score and byte value (-1 for ordinary pieces, -2 for control pieces) of every piece."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = []
    for i in range(model.vocab_size()):
        piece = model.id_to_piece(i)
        byte = int(piece[1:-1], 16) if model.is_byte(i) else -2 if model.is_control(i) or model.is_unknown(i) else -1
        found.append((piece, model.get_score(i), byte))
    return found


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ h >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ h >> np.uint64(32)


class Growing:
    """An array that grows at its end."""

    def __init__(self, dtype: type):
        self.data, self.size = np.zeros(1024, dtype), 0

    def extend(self, values: np.ndarray) -> None:
        end = self.size + len(values)
        if end > len(self.data):
            self.data = np.concatenate([self.data, np.zeros(end, self.data.dtype)])
        self.data[self.size : end] = values
        self.size = end


class Encoder:
    """Segments texts and remembers how a unit is cut when given merge steps are skipped.

    Which steps an occurrence skips is never remembered, only what follows from them. New units are cut side by side: a row per unit holds its pieces, another one the agenda with the
    rank of every pair of neighbours. Units longer than ``SIDE_BY_SIDE`` have an agenda of their own.
    """

    def __init__(self, vocabulary: list[tuple[str, float, int]], dropout: float, seed: int):
        ordinary = sorted((-score, i, piece) for i, (piece, score, byte) in enumerate(vocabulary) if byte == -1)
        self.rank = {piece: r for r, (_, _, piece) in enumerate(ordinary)}
        self.id_of_rank = np.array([i for _, i, _ in ordinary] + [0], np.int64)
        self.bytes = {byte: i for i, (_, _, byte) in enumerate(vocabulary) if byte >= 0}
        self.seed = seed
        #: Mean distance of skipped steps, as the scale of its logarithmic distribution.
        self.scale = 0.0 if dropout >= 1 else np.inf if dropout <= 0 else -1 / np.log1p(-dropout)
        # Pieces are named by their rank here, characters outside the vocabulary by negative numbers.
        self.codes = -np.arange(0x110000, dtype=np.int64) - 2
        for piece, r in self.rank.items():
            if len(piece) == 1 and piece != SPACE:
                self.codes[ord(piece)] = r
        self.codes[ord(" ")] = self.rank[SPACE]
        pairs = sorted(
            (self.rank[piece[:k]] << 32 | self.rank[piece[k:]], r)
            for piece, r in self.rank.items()
            for k in range(1, len(piece))
            if piece[:k] in self.rank and piece[k:] in self.rank
        )
        self.makes = dict(pairs)
        self.pairs, self.merged = np.array([*pairs, (1 << 62, NONE)], np.int64).T.copy()
        self._forget()

    def _forget(self) -> None:
        #: Number of every short unit seen, cut without a skipped step.
        self.numbers: dict[str, int] = {}
        #: Unit and skipped steps (as bits) of each number, and how many steps its merging takes.
        self.units: list[str] = []
        self.skipped, self.steps = Growing(np.uint64), Growing(np.int64)
        #: Where its piece ids stand in ``cuts``, and how many there are.
        self.first, self.size, self.cuts = Growing(np.int64), Growing(np.int64), Growing(np.int32)
        #: ``ways[branch + k]`` is the number of the same unit with step ``k`` skipped too; 0 if it isn't cut yet.
        self.branch, self.ways = Growing(np.int64), Growing(np.int32)

    def _candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the piece that each pair makes, ``NONE`` if it makes none."""
        pair = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], NONE)

    def _next_skip(self, keys: np.ndarray, steps: np.ndarray) -> np.ndarray:
        """The first skipped merge step from ``steps`` on, for occurrences with these keys.

        The hash gives the distance, distributed as if each step were skipped on its own.
        """
        h = _mixed(keys + steps.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        chance = ((h >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)
        return steps + np.minimum(-np.log(chance) * self.scale, NEVER).astype(np.int64)

    def _cut(self, pieces: np.ndarray, skips: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pieces of every row until its agenda is empty, and count the steps.

        Rows are padded with -1. Bit ``k`` of a row's ``skips`` says that its step ``k`` is skipped.
        """
        done = np.full(pieces.shape, -1, np.int64)
        rows, columns = np.arange(len(pieces)), np.arange(pieces.shape[1])
        end, steps = np.full((len(pieces), 1), NONE), np.zeros(len(pieces), np.int64)
        agenda = np.hstack([self._candidates(pieces[:, :-1], pieces[:, 1:]), end])
        for step in count():
            at = agenda.argmin(1)
            best = agenda[np.arange(len(rows)), at]
            if (over := best == NONE).any():
                done[rows[over]], steps[rows[over]] = pieces[over], step
                rows, pieces, agenda, skips, at, best = (x[~over] for x in (rows, pieces, agenda, skips, at, best))
            if not len(rows):
                return done, steps
            skipped = skips >> np.uint64(step) & np.uint64(1) == 1
            agenda[skipped, at[skipped]] = NONE
            some, at, best = np.flatnonzero(~skipped), at[~skipped], best[~skipped]
            # The merged piece takes the place of two; all that follows moves up.
            source = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
            moved, pairs = (np.take_along_axis(x[some], source, 1) for x in (pieces, agenda))
            moved[:, -1], pairs[:, -1] = -1, NONE
            each = np.arange(len(some))
            moved[each, at] = best
            pairs[each, at] = self._candidates(best, moved[each, np.minimum(at + 1, len(columns) - 1)])
            inner = at > 0
            pairs[each[inner], at[inner] - 1] = self._candidates(moved[each[inner], at[inner] - 1], best[inner])
            pieces[some], agenda[some] = moved, pairs

    def _cut_long(self, pieces: list[int], key: int) -> list[int]:
        """The same for one occurrence of a long unit, with a heap as agenda."""
        skips = self._next_skip(np.uint64(key), np.arange(3 * len(pieces))).tolist()
        step, skip = 0, skips[0]
        after, before = list(range(1, len(pieces) + 1)), list(range(-1, len(pieces) - 1))
        agenda: list[tuple[int, int, int, int]] = []

        def propose(i: int, j: int) -> None:
            a, b = pieces[i], pieces[j]
            if a >= 0 and b >= 0 and (m := self.makes.get(a << 32 | b)) is not None:
                heappush(agenda, (m, i, a, b))

        for i in range(len(pieces) - 1):
            propose(i, i + 1)
        while agenda:
            best, i, a, b = heappop(agenda)
            j = after[i]
            if pieces[i] != a or j >= len(pieces) or pieces[j] != b:
                continue
            step += 1
            if step > skip:
                skip = skips[step]
                continue
            pieces[i], pieces[j] = best, -1
            k = after[i] = after[j]
            if k < len(pieces):
                before[k] = i
                propose(i, k)
            if before[i] >= 0:
                propose(before[i], i)
        return pieces

    def _spell(self, pieces: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces of units that have ``sizes`` pieces each, and how many ids each unit has.

        Characters outside the vocabulary are spelled in bytes.
        """
        if not (outside := pieces < 0).any():
            return self.id_of_rank[pieces], sizes
        spelled = [[self.bytes[b] for b in chr(-p - 2).encode()] for p in pieces[outside].tolist()]
        width = np.ones(len(pieces), np.int64)
        width[outside] = [len(x) for x in spelled]
        ids = np.repeat(self.id_of_rank[np.maximum(pieces, 0)], width)
        ids[np.repeat(outside, width)] = list(chain.from_iterable(spelled))
        return ids, np.bincount(np.repeat(np.arange(len(sizes)), sizes), width, len(sizes)).astype(np.int64)

    def _remember(self, units: list[str], skips: np.ndarray, steps: np.ndarray, pieces: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Store cut units and return their numbers."""
        ids, counts = self._spell(pieces, sizes)
        numbers = np.arange(len(self.units), len(self.units) + len(units))
        self.units.extend(units)
        self.first.extend(self.cuts.size + np.cumsum(counts) - counts)
        self.branch.extend(self.ways.size + np.cumsum(steps) - steps)
        self.cuts.extend(ids)
        self.ways.extend(np.zeros(steps.sum(), np.int32))
        for column, values in ((self.size, counts), (self.steps, steps), (self.skipped, skips)):
            column.extend(values)
        return numbers

    def _letters(self, units: list[str]) -> np.ndarray:
        return self.codes[np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)]

    def _learn(self, units: list[str], skips: np.ndarray) -> np.ndarray:
        """Cut short units with the given steps skipped, and return their numbers."""
        lengths = np.array([len(unit) for unit in units], np.int64)
        order, numbers = np.argsort(lengths, kind="stable"), np.zeros(len(units), np.int64)
        for at in range(0, len(order), ROWS):
            part = order[at : at + ROWS]
            texts = [units[i] for i in part.tolist()]
            table = np.full((len(part), max(2, lengths[part[-1]])), -1, np.int64)
            table[np.arange(table.shape[1]) < lengths[part, None]] = self._letters(texts)
            table, steps = self._cut(table, skips[part])
            inside = table != -1
            numbers[part] = self._remember(texts, skips[part], steps, table[inside], inside.sum(1))
        return numbers

    def _learn_long(self, units: list[str], keys: list[int]) -> np.ndarray:
        """Cut single occurrences of long units and return their numbers."""
        rows = [np.array(self._cut_long(self._letters([unit]).tolist(), key)) for unit, key in zip(units, keys)]
        rows = [row[row != -1] for row in rows]
        none = np.zeros(len(rows), np.int64)
        return self._remember(units, none, none, np.concatenate(rows), np.array([len(row) for row in rows]))

    def encode(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """Piece ids of texts. A text's key, with the seed, decides which merges are skipped in it."""
        if self.cuts.size > REMEMBERED:
            self._forget()
        found = [UNIT.findall(" " + text) if text else [] for text in texts]
        n_units = np.array([len(f) for f in found], np.int64)
        units = list(chain.from_iterable(found))
        new = [unit for unit in set(units).difference(self.numbers) if len(unit) <= SIDE_BY_SIDE]
        self.numbers.update(zip(new, self._learn(new, np.zeros(len(new), np.uint64)).tolist()))
        place = np.arange(len(units)) - np.repeat(np.cumsum(n_units) - n_units, n_units)
        own = _mixed(np.array([key & MASK for key in keys], np.uint64) + _mixed(np.array([self.seed & MASK], np.uint64) + np.uint64(1)))
        spread = _mixed(np.repeat(own, n_units) + place.astype(np.uint64))
        asked = np.fromiter((self.numbers.get(unit, -1) for unit in units), np.int64, len(units))
        if len(long := np.flatnonzero(asked < 0)):
            asked[long] = self._learn_long([units[i] for i in long.tolist()], spread[long].tolist())
        # Occurrences move on to the cut with one more skipped step, until none of their skips is left.
        skip = self._next_skip(spread, np.zeros(len(units), np.int64))
        left = np.flatnonzero(skip < self.steps.data[asked])
        while len(left):
            way = self.branch.data[asked[left]] + skip[left]
            missing, at = np.unique(way, return_index=True)
            at = left[at[self.ways.data[missing] == 0]]
            if len(at):
                skips = self.skipped.data[asked[at]] | np.uint64(1) << skip[at].astype(np.uint64)
                cut = self._learn([self.units[n] for n in asked[at].tolist()], skips)
                self.ways.data[self.branch.data[asked[at]] + skip[at]] = cut
            asked[left] = self.ways.data[way]
            skip[left] = self._next_skip(spread[left], skip[left] + 1)
            left = left[skip[left] < self.steps.data[asked[left]]]
        size = self.size.data[asked]
        ends = np.concatenate([[0], np.cumsum(size)])
        pieces = self.cuts.data[np.arange(ends[-1]) + np.repeat(self.first.data[asked] - ends[:-1], size)]
        return np.split(pieces, ends[np.cumsum(n_units)[:-1]])


def piece_bytes(vocabulary: list[tuple[str, float, int]]) -> list[bytes]:
    """What each piece stands for; control pieces stand for nothing."""
    return [
        bytes([byte]) if byte >= 0 else b"" if byte == -2 else piece.replace(SPACE, " ").encode()
        for piece, _, byte in vocabulary
    ]


def decode(ids: np.ndarray, meaning: list[bytes]) -> str:
    """The text of piece ids, exactly as it was encoded."""
    return b"".join(map(meaning.__getitem__, ids.tolist())).decode()[1:]


def encode_documents(
    docs: DataFrame,
    model: str | None = None,
    dropout: float = DROPOUT,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    key: str | None = None,
) -> DataFrame:
    """``doc_id``, ``pieces`` (ids), their number ``n_pieces``, and whether they decode to the text.

    ``model`` is a SentencePiece BPE model with byte fallback; by default the one in the folder that
    the environment variable TOKENIZER_DIR names. Null and empty texts have no pieces. Which merges
    are skipped follows from ``key``, a column of numbers, by default ``doc_id``; rows with the same key and text
    are encoded alike.
    """
    vocabulary = read_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, meaning = Encoder(shared.value, dropout, seed), piece_bytes(shared.value)

        def batch(ids: list[int | None], keys: list[int], texts: list[str]) -> pa.RecordBatch:
            pieces = encoder.encode(texts, keys)
            sizes = np.array([len(p) for p in pieces])
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            return pa.record_batch(
                {
                    "doc_id": pa.array(ids, pa.int64()),
                    "pieces": pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(pieces))),
                    "n_pieces": pa.array(sizes.astype(np.int64)),
                    "decodes": pa.array([decode(p, meaning) == t for p, t in zip(pieces, texts)]),
                }
            )

        for source in batches:
            ids, keys, texts, size = [], [], [], 0
            for i, t, k in zip(source[0].to_pylist(), source[1], source[2].to_pylist()):
                ids.append(i)
                keys.append(k or 0)
                texts.append(t.as_py() or "")
                size += len(texts[-1])
                if size > BATCH:
                    yield batch(ids, keys, texts)
                    ids, keys, texts, size = [], [], [], 0
            if ids:
                yield batch(ids, keys, texts)

    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.col(key or doc_id).cast("long").alias("key")
    )
    return rows.mapInArrow(encode, "doc_id long, pieces array<int>, n_pieces long, decodes boolean")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of every document under merge-dropout."""
    return encode_documents(tables.read(spark, tables_dir, "documents"))
