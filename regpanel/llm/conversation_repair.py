"""Repairs the turn order of conversations with as few edits as possible.

A conversation should hold at most one system turn, then user and assistant turns in
alternation, ending with an assistant turn. Turns can be kept, deleted or given to the other
speaker, and empty turns can be inserted; each edit has a cost. Every turn is one symbol (its
role and its fault), and what a symbol does is a small matrix: the cheapest edits that lead
from each state of the expected order to each other one. Equal symbols in a row are advanced at
once by powers of that matrix, which are kept for reuse.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from math import inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regpanel.llm.arrow import map_rows
from regpanel.storage import materialize

#: The state after a turn of each role, from: nothing yet, after system, after user, after assistant.
NEXT_STATE = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: States in which a conversation may end.
COMPLETE = (0, 3)
#: What edits cost; keeping a turn costs nothing, and a truncated turn that stays adds its own cost.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
#: A turn's symbol is one letter: four for each role (other roles last), one for each fault.
ROLES, FAULTS = "sua", ("", "truncated", "blank", "duplicate")
#: Longest run of equal symbols that is advanced at once.
LONGEST_RUN = 4_096
#: White space that does not count as text.
BLANK = " \t\n\x0b\x0c\r"

#: Cost and edits (their initials) from each state to each other one.
Matrix = tuple[tuple[tuple[float, str], ...], ...]


def _chained(first: Matrix, second: Matrix) -> Matrix:
    """The cheapest way through both matrices; of equal ones the edits that sort first."""
    states = range(4)
    return tuple(
        tuple(min((first[i][m][0] + second[m][j][0], first[i][m][1] + second[m][j][1]) for m in states) for j in states)
        for i in states
    )


def _matrix(ways: list[tuple[int, int, float, str]]) -> Matrix:
    best = {}
    for start, end, *way in ways:
        best[start, end] = min(best.get((start, end), (inf, "")), tuple(way))
    return tuple(tuple(best.get((i, j), (inf, "")) for j in range(4)) for i in range(4))


def _steps(roles: str, cost: float, edit: str) -> list[tuple[int, int, float, str]]:
    return [(start, end, cost, edit) for role in roles for start, end in NEXT_STATE[role].items()]


_NOTHING = [(state, state, 0, "") for state in range(4)]
#: No inserted turn, one or two; more never help.
_INSERTS = _chained(_matrix(_NOTHING + _steps("ua", INSERT, "I")), _matrix(_NOTHING + _steps("ua", INSERT, "I")))
#: The cheapest ending from every state.
_ENDINGS = tuple(min(_INSERTS[state][end] for end in COMPLETE) for state in range(4))


@lru_cache(maxsize=4_096)
def run_matrix(symbol: str, length: int) -> Matrix:
    """The edits that ``length`` turns of one symbol allow, inserted turns before each included."""
    if length > 1:
        half = run_matrix(symbol, 1 << (length - 1).bit_length() - 1)
        return _chained(half, run_matrix(symbol, length - (1 << (length - 1).bit_length() - 1)))
    role, fault = divmod(ord(symbol) - ord("a"), len(FAULTS))
    ways = [(state, state, DELETE, "D") for state in range(4)]
    if fault < 2:
        ways += _steps(ROLES[role : role + 1], fault * TRUNCATED, "K") + _steps("ua", REROLE + fault * TRUNCATED, "R")
    return _chained(_INSERTS, _matrix(ways))


def cheapest_edits(symbols: str) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation; of equal ones those that sort first.

    Costs are summed from the last run to the first. The edits are then read off from the start.
    Different states can be reached by equal edits, so all of them are followed.
    """
    runs = []
    for symbol, group in groupby(symbols):
        length = sum(1 for _ in group)
        runs += [run_matrix(symbol, min(LONGEST_RUN, length - at)) for at in range(0, length, LONGEST_RUN)]
    ahead = [tuple(cost for cost, _ in _ENDINGS)]
    for run in reversed(runs):
        ahead.append(tuple(min(run[i][j][0] + ahead[-1][j] for j in range(4)) for i in range(4)))
    states, edits = {0}, []
    for run, before, after in zip(runs, reversed(ahead), reversed(ahead[:-1])):
        ways = [(run[i][j][1], j) for i in states for j in range(4) if run[i][j][0] + after[j] == before[i]]
        edits.append(min(ways)[0])
        states = {j for way, j in ways if way == edits[-1]}
    edits.append(min(_ENDINGS[state][1] for state in states))
    return int(ahead[-1][0]), "".join(edits)


def _ordered(turns: DataFrame) -> DataFrame:
    """The turns with what orders them within a conversation: ``place`` (null turns first), ``role`` and ``tie``.

    ``tie`` is the start of the text and a digest, which tells texts apart without holding long ones.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role, text)
    tie = F.concat(F.left("text", F.lit(200)), F.md5("text")).alias("tie")
    return rows.select("conv_id", "turn", F.coalesce("turn", F.lit(-(1 << 63))).alias("place"), "role", tie, "text")


def _symbols(turns: DataFrame) -> DataFrame:
    """Per conversation its turns as ``symbols`` in order, and the ``gaps`` in its turn numbers.

    Copies of a turn are counted before they are shuffled, and conversations are put together
    from slices that separate tasks have put in order, so one long conversation does not have to
    be sorted by one task.
    """
    text = F.btrim("text", F.lit(BLANK))
    fault = F.when(text == "", FAULTS.index("blank")).when(text.rlike("[.!?]$"), 0).otherwise(FAULTS.index("truncated"))
    keys = ["conv_id", "turn", "place", "role", "tie"]
    distinct = _ordered(turns).groupBy(*keys, fault.alias("fault")).agg(F.count("*").alias("copies"))
    first = distinct.groupBy("conv_id", "role", "tie").agg(F.min("place").alias("first")).alias("f")
    same = F.col("d.conv_id").eqNullSafe(F.col("f.conv_id"))
    same &= (F.col("d.role") == F.col("f.role")) & (F.col("d.tie") == F.col("f.tie"))
    joined = distinct.alias("d").join(first, same).select("d.*", "first")

    role = F.lit(len(ROLES))
    for number, initial in enumerate(ROLES):
        role = F.when(F.startswith("role", F.lit(initial)), number).otherwise(role)
    symbol = lambda fault: F.char(ord("a") + len(FAULTS) * role + fault)
    again = F.when(F.col("fault") == FAULTS.index("blank"), F.col("fault")).otherwise(FAULTS.index("duplicate"))
    here = F.when(F.col("place") == F.col("first"), F.col("fault")).otherwise(again)
    written = F.concat(symbol(here), F.repeat(symbol(again), (F.col("copies") - 1).cast("int"))).alias("symbols")

    sliced = joined.select(*keys, written).repartitionByRange("conv_id", "place").withColumn("slice", F.spark_partition_id())
    slices = sliced.groupBy("conv_id", "slice").agg(
        F.array_sort(F.collect_list(F.struct("place", "role", "tie", "symbols"))).alias("rows"),
        F.min("turn").alias("low"),
        F.max("turn").alias("high"),
    )
    numbers = F.array_distinct(F.transform("rows", lambda row: row["place"]))
    slices = slices.select(
        "conv_id",
        F.struct("slice", F.array_join("rows.symbols", "").alias("symbols")).alias("part"),
        "low",
        "high",
        F.size(F.array_remove(numbers, F.lit(-(1 << 63)))).alias("numbers"),
    )
    parts = slices.groupBy("conv_id").agg(
        F.array_sort(F.collect_list("part")).alias("parts"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
    )
    return parts.select("conv_id", "gaps", F.array_join("parts.symbols", "").alias("symbols"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation, and the cheapest edits that mend it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns follow each other by turn
    (null first), then role and text. A turn's first fault counts: blank text, the same role and
    text as an earlier turn (duplicate), or an end without . ! or ? (truncated). Blank and
    duplicate turns have to go. Per conversation: ``gaps`` in the turn numbers, the number of
    ``blank``, ``duplicate`` and ``truncated`` turns, ``illegal`` neighbours, the ``cost`` and the
    ``audit``: the initials of Keep, Rerole, Delete and Insert in order.

    Null roles and texts count as empty, and null conv_ids form one conversation. Other columns
    are ignored. The result is stored under spark.checkpoint.dir.
    """
    legal = {("s", "u"), ("u", "a"), ("a", "u")}
    letters = {ord("a") + len(FAULTS) * r + f: role for r, role in enumerate(ROLES + "?") for f in range(len(FAULTS))}

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for conv_id, gaps, symbols in zip(*(column.to_pylist() for column in batch.columns)):
                roles = symbols.translate(letters)
                found = [sum(symbols.count(chr(ord("a") + 4 * r + f)) for r in range(4)) for f in (2, 3, 1)]
                illegal = len(roles) - 1 - sum(roles.count(a + b) for a, b in legal)
                yield conv_id, gaps, *found, illegal, *cheapest_edits(symbols)

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = f"conv_id long, {', '.join(f'{name} long' for name in counts)}, audit string"
    return materialize(map_rows(_symbols(turns), solve, schema), "conversation-repairs")


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Applies each plan to the turns after it: (conv_id, position, role, text), position 0 for the plan itself."""
    conv_id, edits, at, state, position = None, "", 0, 0, 0

    def added(role: str, text: str) -> tuple:
        nonlocal state, position
        state, position = NEXT_STATE[role[0]][state], position + 1
        return conv_id, position, role, text

    other = lambda: "assistant" if state == 2 else "user"
    for batch in batches:
        for owner, is_turn, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            while at < len(edits) and edits[at] == "I":
                at += 1
                yield added(other(), "")
            if not is_turn:
                conv_id, edits, at, state, position = owner, text, 0, 0, 0
                yield conv_id, 0, None, None
                continue
            at += 1
            if edits[at - 1] != "D":
                yield added(role if edits[at - 1] == "K" else other(), text)
    while at < len(edits):
        at += 1
        yield added(other(), "")


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    """SHA-256 per conversation over its ``role:text`` lines, joined by line feeds."""
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256()
        for _, position, role, text in turns:
            if position:
                digest.update(f"{chr(10) if position > 1 else ''}{role}:{text}".encode())
        yield conv_id, digest.hexdigest()


def _with_plans(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Each conversation's plan, followed by its turns in order."""
    blank = F.lit("")
    rows = _ordered(turns).select("conv_id", F.lit(True).alias("is_turn"), "place", "role", "tie", "text")
    heads = plans.select("conv_id", F.lit(False), F.lit(0).cast("long"), blank, blank, F.col("audit"))
    both = heads.union(rows).toDF(*rows.columns).repartition("conv_id")
    return both.sortWithinPartitions("conv_id", "is_turn", "place", "role", "tie").select("conv_id", "is_turn", "role", "text")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after the edits of :func:`plan_repairs`: ``conv_id``, ``position`` from 1, ``role`` and ``text``.

    Turns are streamed through their task in order; of a conversation only its edits are held.
    """
    edited = map_rows(_with_plans(turns, plans), _edited, "conv_id long, position long, role string, text string")
    return edited.filter("position > 0")


def repaired_digests(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256`` over the ``role:text`` lines of every repaired conversation."""
    digests = lambda batches: _digests(_edited(batches))
    return map_rows(_with_plans(turns, plans), digests, "conv_id long, repaired_sha256 string")
