"""Conversation repair against an exhaustive search. All messages are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random

from sensorframe.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn int, role string, text string, place string"


def _cheapest(codes):
    """Uniform-cost search: the first finished path is the cheapest, the first in ASCII order on ties."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, edits, i, last = heapq.heappop(heap)
        if i == len(codes) and last in ("", "a"):
            return cost, edits
        if (i, last) in seen:
            continue
        seen.add((i, last))
        due = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 5, edits + "I", i, due))
        if i < len(codes):
            role, fault = "sua?"[int(codes[i], 16) // 4], int(codes[i], 16) % 4
            heapq.heappush(heap, (cost + 2, edits + "D", i + 1, last))
            if fault in (0, 3):
                more = 5 * (fault == 3)
                if role == due or (role == "s" and not last):
                    heapq.heappush(heap, (cost + more, edits + "K", i + 1, role))
                heapq.heappush(heap, (cost + more + 1, edits + "R", i + 1, due))


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(3)
    for n in [*range(9)] * 60 + [15, 16, 17, 33, 40, 100] * 12:
        codes = "".join(rng.choice("0444488889abc567") for _ in range(n))
        assert repair.cheapest_edits(codes) == _cheapest(codes)[1], codes


def test_long_conversations_are_repaired():
    edits = repair.cheapest_edits("48" * 20_000 + "4")
    assert edits == "KK" * 20_000 + "D"


def _rows(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def test_messages_and_report(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi."), (1, 1, "assistant", "Hi."), (1, 4, "user", "And?"), (1, 5, "user", "Yes."),
        (2, None, None, None),  # a conversation without messages
        (3, None, "user", None), (3, 2, "tool", "Out "), (3, 3, None, "Fine!  \n"),
    ]
    df = _rows(spark, rows)
    report = {r.conv_id: r for r in repair.repair_report(df).collect()}
    one = report[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 0, 2)
    assert (one.cost, one.audit) == (3, "KKDKR")
    text = "user:Hello.\nassistant:Hi.\nuser:And?\nassistant:Yes."
    assert one.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert (report[2].audit, report[2].cost, report[2].repaired_sha256) == ("", 0, hashlib.sha256(b"").hexdigest())
    assert (report[3].gaps, report[3].blank, report[3].truncated, report[3].audit) == (0, 1, 1, "DDD")
    messages = repair.repaired(df).orderBy("conv_id", "place").collect()
    assert "\n".join(f"{m.role}:{m.text}" for m in messages) == text
    assert [m.edit for m in messages] == ["K", "K", "K", "R"]


def test_report_equals_message_by_message_repair(spark):
    rng = random.Random(4)
    rows = []
    for conv in range(60):
        for turn in range(rng.randrange(1, 40)):
            rows.append((conv, turn, rng.choice(["user", "assistant", "assistant", "system"]), rng.choice(["", "a.", "b!", "c", *[f"t{turn}?"] * 8])))
    got = {r.conv_id: r for r in repair.repair_report(_rows(spark, rows)).collect()}
    for conv in range(60):
        mine = [r for r in rows if r[0] == conv]
        codes, seen = "", set()
        for _, _, role, text in mine:
            fault = 1 if not text else 2 if (role, text) in seen else 3 if text[-1] not in ".!?" else 0
            seen.add((role, text))
            codes += "%x" % (4 * "sua".index(role[0]) + fault)
        cost, edits = _cheapest(codes)
        lines, at, last = [], 0, ""
        for e in edits:
            due = "assistant" if last == "user" else "user"
            if e == "I":
                lines.append(f"{due}:")
            else:
                _, _, role, text = mine[at]
                at += 1
                due = role if e == "K" else due
                if e != "D":
                    lines.append(f"{due}:{text}")
            last = last if e == "D" else due
        assert (got[conv].cost, got[conv].audit) == (cost, edits)
        assert got[conv].repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_empty_table(spark):
    assert repair.repair_report(_rows(spark, [])).count() == 0
    assert repair.repaired(_rows(spark, [])).count() == 0
