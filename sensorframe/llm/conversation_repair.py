"""Repair of conversations whose messages are missing, empty, repeated, cut off or wrongly attributed.

A repaired conversation may open with a system message and then alternates between user and
assistant, or it has no messages at all. Every message is deleted (``D``), kept (``K``) or gets the
role that its place asks for (``R``), and messages can be inserted (``I``). The cheapest edits are found by
iterative-deepening A*: a depth-first search in the order D, I, K, R under increasing cost bounds,
which remembers the states that failed and within what bound.

A conversation is read twice from the sorted rows of one task, first as one small number per
message, from which the edits follow, then as its texts. So its texts are never held together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Cost of an edit; an undeleted message that is cut off adds ``CUT_OFF``.
COSTS = {"D": 2, "I": 5, "K": 0, "R": 1}
CUT_OFF = 5
FAULTS = (None, "blank", "duplicate", "truncated")
ROLES = "sua"
#: Messages that one search covers; longer conversations are solved from their last part to the first.
PART = 16
WHITE = " \t\n\x0b\f\r"

# A place in the repaired conversation: what came last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Cost and edits that end a conversation at each place.
ENDS = ((0, ""), (2 * COSTS["I"], "II"), (COSTS["I"], "I"), (0, ""))


def _next(place: int) -> int:
    """The place after the message that belongs there."""
    return ASSISTANT if place == USER else USER


def _moves(code: int, place: int) -> Iterator[tuple[str, int, int, int]]:
    """Edits in ASCII order for message ``code``: edit, its cost, messages consumed, next place."""
    role, fault = divmod(code, 4)
    yield "D", COSTS["D"], 1, place
    yield "I", COSTS["I"], 0, _next(place)
    if fault in (0, 3):
        extra = CUT_OFF if fault else 0
        if place == START and role == 0:
            yield "K", COSTS["K"] + extra, 1, SYSTEM
        elif role == _next(place) - 1:
            yield "K", COSTS["K"] + extra, 1, _next(place)
        yield "R", COSTS["R"] + extra, 1, _next(place)


@lru_cache(1 << 16)
def _search(codes: str, place: int, ends: tuple[int, ...]) -> tuple[int, str, int]:
    """Cheapest edits of ``codes`` from ``place`` on, given the ``ends``' costs: cost, edits, last place."""
    rows = [int(c, 16) for c in codes]
    # Every faulty message costs at least its deletion.
    least = [min(ends)]
    for code in reversed(rows):
        least.append(least[-1] + (COSTS["D"] if code % 4 else 0))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def descend(i: int, at: int, left: int) -> tuple[str, int] | None:
        if i == len(rows):
            return ("", at) if ends[at] <= left else None
        if least[i] > left or failed.get((i, at), -1) >= left:
            return None
        for edit, cost, used, to in _moves(rows[i], at):
            if cost <= left and (found := descend(i + used, to, left - cost)):
                return edit + found[0], found[1]
        failed[i, at] = left
        return None

    bound = least[0]
    while not (found := descend(0, place, bound)):
        bound += 1
    return bound, *found


def cheapest_edits(codes: str) -> str:
    """The cheapest edits of a conversation, the first in ASCII order on ties.

    ``codes`` has one hexadecimal digit per message: four times its role (0 system, 1 user,
    2 assistant, 3 other) plus its fault (the position in ``FAULTS``).
    """
    parts = [codes[i : i + PART] for i in range(0, len(codes), PART)]
    costs, solved = tuple(c for c, _ in ENDS), []
    for k in range(len(parts) - 1, -1, -1):
        # Only differences between the ends matter, so equal parts are searched once.
        low = min(costs)
        found = [_search(parts[k], p, tuple(c - low for c in costs)) for p in (range(4) if k else [START])]
        solved.append(found)
        costs = tuple(f[0] + low for f in found)
    edits, place = [], START
    for found in reversed(solved):
        _, part, place = found[place]
        edits.append(part)
    return "".join(edits) + ENDS[place][1]


def _coded(rows: DataFrame) -> DataFrame:
    """Rows of :func:`_edited`: every message's code, then its role and text, in order."""
    present = F.col("role").isNotNull() | F.col("text").isNotNull()
    rows = rows.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), present.alias("present"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    ).repartition("conv_id")
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    said = F.row_number().over(Window.partitionBy("conv_id", "present", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    placed = F.row_number().over(Window.partitionBy("conv_id", "present").orderBy(*order))
    ending = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(ending == "", 1).when(said > 1, 2).when(~ending.isin(".", "!", "?"), 3).otherwise(0)
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    coded = rows.select("*", placed.alias("place"), (4 * role + fault).alias("code"))
    none = F.lit(None).cast("string")
    first = F.struct(F.lit(0).alias("pass"), F.when(F.col("present"), F.col("code")).alias("code"), none.alias("role"), none.alias("text"))
    second = F.struct(F.lit(1).alias("pass"), F.col("code").alias("code"), F.col("role").alias("role"), F.col("text").alias("text"))
    passes = F.when(F.col("present"), F.array(first, second)).otherwise(F.array(first))
    return (
        coded.select("conv_id", "place", "turn", F.explode(passes).alias("p"))
        .select("conv_id", "turn", "p.*", "place")
        .sortWithinPartitions("conv_id", "pass", "place")
    )


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Edits in order: conversation, edit, turn, fault, initial of the old role, role, text.

    A conversation without edits gives one row without an edit.
    """

    def rows() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "pass", "code", "role", "text")))

    for conv_id, both in groupby(rows(), lambda r: r[0]):
        codes, edits, at, place = [], "", 0, START
        for _, turn, second, code, role, text in both:
            if not second:
                if code is not None:
                    codes.append("%x" % code)
                continue
            edits = edits or cheapest_edits("".join(codes))
            while edits[at] == "I":
                place = _next(place)
                yield conv_id, "I", None, None, None, ("user", "assistant")[place - USER], ""
                at += 1
            edit = edits[at]
            at += 1
            if edit == "K":
                place = SYSTEM if code < 4 else _next(place)
            elif edit == "R":
                place = _next(place)
            given = ("user", "assistant")[place - USER] if edit == "R" else role
            yield conv_id, edit, turn, FAULTS[code % 4], role[:1], given, text
        for _ in edits[at:]:
            place = _next(place)
            yield conv_id, "I", None, None, None, ("user", "assistant")[place - USER], ""
        if not codes:
            yield conv_id, None, None, None, None, None, None


def _batches(rows: Iterator[tuple], schema: pa.Schema, text_at: int | None = None) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of at most 4,096 rows or about 16 MB of text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[text_at] or "") if text_at is not None else 0
        if len(held) == 4096 or size > 1 << 24:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def repaired(rows: DataFrame) -> DataFrame:
    """Messages of the repaired conversations: ``conv_id``, ``place`` from 0, ``edit``, ``turn``, ``role``, ``text``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns don't matter. Messages stand in the order of
    ``turn``, nulls first, then role and text. One without role and text only names its conversation, as an outer join
    gives it. Any other null is an empty text. Inserted messages have an empty text and no turn. Repeated
    rows are duplicates of each other.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def kept() -> Iterator[tuple]:
            for _, edits in groupby(_edited(batches), lambda e: e[0]):
                messages = (e for e in edits if e[1] not in (None, "D"))
                for place, (conv_id, edit, turn, _, _, role, text) in enumerate(messages):
                    yield conv_id, place, edit, turn, role, text

        yield from _batches(kept(), schema, 5)

    return _coded(rows).mapInArrow(run, "conv_id long, place long, edit string, turn long, role string, text string")


def _figures(conv_id: int, edits: Iterator[tuple]) -> tuple:
    """The row of :func:`repair_report` for one conversation."""
    faults, audit, digest, cost = dict.fromkeys(FAULTS, 0), [], hashlib.sha256(), 0
    turns: list[int] = []
    distinct = illegal = 0
    last, separator = None, ""
    for _, edit, turn, fault, initial, role, text in edits:
        if edit is None:
            continue
        audit.append(edit)
        cost += COSTS[edit] + (CUT_OFF if fault == "truncated" and edit != "D" else 0)
        if edit != "I":
            faults[fault] += 1
            illegal += last is not None and last + initial not in ("su", "ua", "au")
            last = initial
            if turn is not None and (not turns or turn != turns[1]):
                turns = [turns[0] if turns else turn, turn]
                distinct += 1
        if edit != "D":
            digest.update(f"{separator}{role}:{text}".encode())
            separator = "\n"
    gaps = turns[1] - turns[0] + 1 - distinct if turns else 0
    return conv_id, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost, "".join(audit), digest.hexdigest()


def repair_report(rows: DataFrame) -> DataFrame:
    """One row for each conversation of ``rows`` (see :func:`repaired`).

    ``gaps`` counts the turn numbers missing between the first and the last; ``blank``, ``duplicate`` and
    ``truncated`` the messages by their first fault; ``illegal`` the neighbours whose roles can't follow each other; all
    before the repair. ``cost`` and ``audit`` give the edits, ``repaired_sha256`` the digest of the repaired
    ``role:text`` lines.
    """
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in counts), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_figures(c, e) for c, e in groupby(_edited(batches), lambda e: e[0])), schema)

    return _coded(rows).mapInArrow(run, f"conv_id long, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string")
