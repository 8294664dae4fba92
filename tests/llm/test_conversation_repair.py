"""Conversation repair against a search over all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from regpanel.llm.conversation_repair import FAULTS, NEXT_STATE, cheapest_edits, plan_repairs, repaired_digests, repaired_turns


def slow_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The first complete conversation in order of cost, then edits, over every possible edit."""
    queue = [(0, "", 0, 0)]
    while True:
        cost, edits, done, state = heapq.heappop(queue)
        if done == len(turns) and state in (0, 3):
            return cost, edits
        steps = [(5, "I", done, NEXT_STATE[role].get(state)) for role in "ua"]
        if done < len(turns):
            role, fault = turns[done]
            steps.append((2, "D", done + 1, state))
            if fault in ("", "truncated"):
                extra = 5 * (fault == "truncated")
                steps.append((extra, "K", done + 1, NEXT_STATE.get(role, {}).get(state)))
                steps += [(1 + extra, "R", done + 1, NEXT_STATE[other].get(state)) for other in "ua"]
        for price, edit, after, reached in steps:
            if reached is not None and edits[-3:] + edit != "IIII":
                heapq.heappush(queue, (cost + price, edits + edit, after, reached))


def symbols(turns: list[tuple[str, str]]) -> str:
    return "".join(chr(97 + 4 * ("sua".find(role) % 4) + FAULTS.index(fault)) for role, fault in turns)


def test_cheapest_edits_equal_a_search_over_all():
    source = random.Random(8)
    for _ in range(1_500):
        turns = [(source.choice("suuaaat"), source.choice(["", "", "", "truncated", "blank", "duplicate"]))
                 for _ in range(source.randrange(4)) for _ in range(source.randrange(1, 3))]
        assert cheapest_edits(symbols(turns)) == slow_edits(turns)


@pytest.mark.parametrize("length", [1, 2, 3, 7, 64, 4_096, 10_001])
def test_long_runs_are_advanced_at_once(length):
    cost, edits = cheapest_edits("e" * length)  # user turns: every second one becomes an assistant turn
    assert cost == length // 2 + (2 if length % 2 else 0)
    assert len(edits) == length


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hi there"), (1, 2, "user", "Hello?"), (1, 4, "assistant", "Hello."),
    (2, 0, "user", "Once."), (2, 1, "assistant", "Yes."), (2, 2, "user", "Once."), (2, 3, "assistant", " \t"),
    (3, None, "assistant", "First!"), (3, 5, None, None), (3, 5, "user", "So?"), (3, 5, "user", "So?"),
    (4, None, "tool", "x" * 300 + "."), (None, 1, "user", "Alone."),
]


def test_plans_and_repaired_turns(spark):
    turns = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string").withColumn("audit", F.lit(1))
    plans = plan_repairs(turns)
    found = {row.conv_id: tuple(row)[1:] for row in plans.collect()}
    assert found == {
        1: (1, 0, 0, 1, 1, 2, "KDKK"),
        2: (0, 1, 1, 0, 0, 4, "KKDD"),
        3: (0, 1, 1, 0, 3, 6, "RDRD"),
        4: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 2, "D"),
    }
    kept = sorted(map(tuple, repaired_turns(turns, plans).collect()))
    assert kept == [
        (1, 1, "system", "Be kind."), (1, 2, "user", "Hello?"), (1, 3, "assistant", "Hello."),
        (2, 1, "user", "Once."), (2, 2, "assistant", "Yes."), (3, 1, "user", "First!"), (3, 2, "assistant", "So?"),
    ]
    lines = {i: "\n".join(f"{role}:{text}" for _, _, role, text in rows) for i, rows in groupby(kept, key=lambda row: row[0])}
    digests = {row.conv_id: row.repaired_sha256 for row in repaired_digests(turns, plans).collect()}
    assert digests == {i: hashlib.sha256(lines.get(i, "").encode()).hexdigest() for i in (1, 2, 3, 4, None)}
    empty = turns.limit(0)
    assert plan_repairs(empty).count() == 0 and repaired_turns(empty, plan_repairs(empty)).count() == 0


def test_a_conversation_spread_over_many_tasks(spark):
    rows = [(7, turn, "user" if turn % 2 else "assistant", f"{turn}.") for turn in range(1, 3_001)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    assert [tuple(row) for row in plan_repairs(turns).collect()] == [(7, 0, 0, 0, 0, 0, 0, "K" * 3_000)]
