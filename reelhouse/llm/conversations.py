"""Repair of conversation structure by the cheapest edits.

A good conversation is empty, or alternates user and assistant from a user to an
assistant, after at most one system turn.  Each turn is kept (K), given the other
role (R) or deleted (D), and empty turns can be inserted (I).  Blank and repeated
turns must go; a turn that breaks off costs extra if it stays.  Among the cheapest
repairs, the one whose letters come first in ASCII order is taken.

Turns are sorted over all tasks and cut into blocks, so a long conversation is
shared between tasks.  A block's repair depends only on the turns' roles and faults
and on the state in which it is entered.  Iterative-deepening A* finds it: a
depth-first search in letter order under a growing cost bound, with a table of what
failed states still need.  The blocks of a long conversation are searched for all
ways through them, and the best chain of ways is its repair.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import materialize

BLOCK_BITS = 5
DELETE, INSERT, REROLE, BROKEN = 4, 3, 3, 3

# What has been said so far: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
END = -1
_ROW_EDITS = re.compile(r"I*[DKR](?:I+$)?")


def _due(state: int) -> str:
    """Initial of the role that an inserted or changed turn gets."""
    return "a" if state == USER else "u"


@lru_cache(maxsize=1 << 16)
def cheapest(initials: str, faults: str, start: int, goal: int) -> tuple[int, str] | None:
    """Cost and letters of the best repair from state ``start`` to ``goal``, or None if there is none.

    ``END`` as the goal asks for a complete conversation, with turns added after
    the last one if needed.  ``initials`` and ``faults`` have a character per
    turn: of the role, and b(lank), d(uplicate), t(runcated) or a hyphen.
    """
    n = len(initials)
    least = [0] * (n + 1)
    for i in reversed(range(n)):
        keep = BROKEN * (faults[i] == "t") + REROLE * (initials[i] not in "sua")
        least[i] = least[i + 1] + (DELETE if faults[i] in "bd" else min(DELETE, keep))
    failed: dict[tuple[int, int], float] = {}

    def needs(i: int, state: int) -> float:
        if (i, state) in failed:
            return failed[i, state]
        if goal in (START, SYSTEM):  # all turns go, but for one that may lead there
            return DELETE * max(0, n - i - (state < goal)) if state <= goal else math.inf
        return least[i]

    def walk(i: int, state: int, budget: float) -> str | None:
        if i == n and (state == goal or goal == END and state in COMPLETE):
            return ""
        steps = []
        if i < n:
            steps.append(("D", DELETE, i + 1, state))
        if i < n or goal == END:
            steps.append(("I", INSERT, i, FOLLOWING[state, _due(state)]))
        if i < n and faults[i] not in "bd":
            extra = BROKEN * (faults[i] == "t")
            if (state, initials[i]) in FOLLOWING:
                steps.append(("K", extra, i + 1, FOLLOWING[state, initials[i]]))
            steps.append(("R", REROLE + extra, i + 1, FOLLOWING[state, _due(state)]))
        lacking = math.inf
        for letter, cost, after, reached in steps:
            if cost + needs(after, reached) <= budget:
                rest = walk(after, reached, budget - cost)
                if rest is not None:
                    return letter + rest
            lacking = min(lacking, cost + needs(after, reached))
        failed[i, state] = lacking
        return None

    # Deleting every turn and inserting up to two leads wherever a way leads at all.
    while (bound := needs(0, start)) <= DELETE * n + 3 * INSERT:
        found = walk(0, start, bound)
        if found is not None:
            return int(bound), found
    return None


def ordered(turns: DataFrame) -> DataFrame:
    """``conv_id, at, turn, role, text``, numbered in order by ``at`` and stored in the shared folder.

    The order is by turn, NULLs first, then role and text.  NULL roles and texts
    are read as one space; turns without a conversation are left out.
    """
    text = F.coalesce("text", F.lit(" "))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    return materialize(
        rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
        .sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("at", F.monotonically_increasing_id()))


def blocks(rows: DataFrame) -> DataFrame:
    """``conv_id, block, first, initials, faults``: up to 32 neighbouring turns in one row."""
    last = F.substring(F.rtrim("text", F.lit(" \t\n\x0b\x0c\r")), -1, 1)
    light = rows.select(
        "conv_id", "at", F.xxhash64("role", "text").alias("said"), F.crc32("text").alias("check"),
        F.rpad(F.substring("role", 1, 1), 1, " ").alias("initial"),
        F.when(last == "", "b").when(~last.isin(".", "!", "?"), "t").otherwise("-").alias("fault"))
    # A turn is new if it is the first of its conversation to say so.
    new = light.groupBy("conv_id", "said", "check").agg(F.min("at").alias("new")).select("new")
    fault = F.when(F.col("new").isNull() & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
    marked = light.join(new, F.col("at") == F.col("new"), "left").select("conv_id", "at", "initial", fault.alias("fault"))
    gathered = F.array_sort(F.collect_list(F.struct("at", "initial", "fault")))
    return marked.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block")).agg(gathered.alias("t")).select(
        "conv_id", "block", F.col("t")[0]["at"].alias("first"),
        F.array_join("t.initial", "").alias("initials"), F.array_join("t.fault", "").alias("faults"))


def _ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every way through each block, numbered by the order of its letters."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            starts = (START,) if row["opens"] else range(4)
            goals = (END,) if row["closes"] else range(4)
            ways = [(way[1], start, goal, way[0]) for start in starts for goal in goals
                    if (way := cheapest(row["initials"], row["faults"], start, goal))]
            found += [(row["conv_id"], row["block"], row["first"], start, goal, cost, order, letters)
                      for order, (letters, start, goal, cost) in enumerate(sorted(ways))]
        columns = zip(*found) if found else [[]] * 8
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, [
                pa.int64(), pa.int64(), pa.int64(), *[pa.int32()] * 4, pa.string()])],
            ["conv_id", "block", "first", "start", "goal", "cost", "order", "edits"])


def _chain(ways: pa.Table) -> pa.Table:
    """The cheapest chain of ways through all blocks of a conversation, first in letter order."""
    by_block: dict[int, list[dict]] = {}
    for way in ways.to_pylist():
        by_block.setdefault(way["block"], []).append(way)
    rest = [dict.fromkeys((END,), 0)]
    for block in sorted(by_block, reverse=True):
        best: dict[int, int] = {}
        for way in by_block[block]:
            if way["goal"] in rest[-1]:
                total = way["cost"] + rest[-1][way["goal"]]
                best[way["start"]] = min(total, best.get(way["start"], total))
        rest.append(best)
    rest.pop()
    state, chosen = START, []
    for block in sorted(by_block):
        after = rest.pop()
        _, _, way = min((w["cost"] + after[w["goal"]], w["order"], i) for i, w in enumerate(by_block[block])
                        if w["start"] == state and w["goal"] in after)
        way = by_block[block][way]
        state = way["goal"]
        chosen.append(way)
    return pa.Table.from_pylist(chosen, ways.schema)


def audits(cut: DataFrame) -> DataFrame:
    """``conv_id, block, first, start, cost, edits``: the repair of every block."""
    whole = Window.partitionBy("conv_id")
    placed = cut.select("*", (F.min("block").over(whole) == F.col("block")).alias("opens"),
                        (F.max("block").over(whole) == F.col("block")).alias("closes"))
    # The search takes much longer than its few bytes suggest, so all tasks get a share.
    shares = int(cut.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ways = materialize(placed.repartition(shares).mapInArrow(
        _ways, "conv_id bigint, block bigint, first bigint, start int, goal int, cost int, `order` int, edits string"))
    alone = (F.col("start") == START) & (F.col("goal") == END)
    long = ways.groupBy("conv_id").agg(F.min("block").alias("a"), F.max("block").alias("b")).where("a < b").select("conv_id")
    light = ways.join(long, "conv_id").select("conv_id", "block", "start", "goal", "cost", "order")
    chosen = light.groupBy("conv_id").applyInArrow(_chain, light.schema).select("conv_id", "block", "start", "goal")
    columns = ["conv_id", "block", "first", "start", "cost", "edits"]
    return ways.join(long, "conv_id", "left_anti").where(alone).select(columns).union(
        ways.join(chosen, ["conv_id", "block", "start", "goal"]).select(columns))


def _with_edits(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Each block's edits, followed by its turns when sorted by ``conv_id, at, role``."""
    return rows.select("conv_id", "at", F.shiftright("at", BLOCK_BITS).alias("block"), "role", "text",
                       F.lit(None).cast("int").alias("start")).union(
        edits.select("conv_id", "first", "block", F.lit(None).cast("string"), "edits", "start"))


def _edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """``conv_id, at, step, role, text`` of the repaired turns; role None for a turn that went."""
    names = {"u": "user", "a": "assistant"}
    state, edits = START, iter(())
    for batch in batches:
        for row in batch.to_pylist():
            if row["start"] is not None:
                state, edits = row["start"], iter(_ROW_EDITS.findall(row["text"]))
                continue
            for step, letter in enumerate(next(edits)):
                due = _due(state)
                if letter == "D":
                    yield row["conv_id"], row["at"], step, None, None
                    continue
                role = row["role"] if letter == "K" else names[due]
                state = FOLLOWING[state, role[0]]
                yield row["conv_id"], row["at"], step, role, "" if letter == "I" else row["text"]


def _batches(rows: Iterator[tuple], kinds: dict[str, pa.DataType]) -> Iterator[pa.RecordBatch]:
    while held := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*held), kinds.values())], list(kinds))


def repaired(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Turns of the repaired conversations: ``conv_id, at, step, role, text``, in order of ``at, step``."""
    kinds = {"conv_id": pa.int64(), "at": pa.int64(), "step": pa.int32(), "role": pa.string(), "text": pa.string()}
    return _with_edits(rows, edits).repartitionByRange("conv_id", "block").sortWithinPartitions(
        "conv_id", "at", "role").mapInArrow(
        lambda batches: _batches((r for r in _edited(batches) if r[3] is not None), kinds),
        "conv_id bigint, at bigint, step int, role string, text string")


def digests(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """``conv_id, repaired_sha256``: checksum over the repaired ``role:text`` lines.

    A checksum has to be taken in order, so a conversation's turns stream
    through one task; none of them are held.
    """
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, turns in groupby(_edited(batches), key=lambda r: r[0]):
            total, between = hashlib.sha256(), b""
            for _, _, _, role, text in turns:
                if role is not None:
                    total.update(between + f"{role}:{text}".encode())
                    between = b"\n"
            yield conv_id, total.hexdigest()

    return _with_edits(rows, edits).repartition("conv_id").sortWithinPartitions("conv_id", "at", "role").mapInArrow(
        lambda batches: _batches(sums(batches), {"conv_id": pa.int64(), "repaired_sha256": pa.string()}),
        "conv_id bigint, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, repair and result of each ``conv_id`` of ``conversations``.

    ``gaps`` counts the turn numbers that are missing, ``illegal`` the
    neighbouring turns whose roles don't follow each other.  ``audit`` has the
    letters of the edits.  A conversation without turns has zeros, an empty
    audit and the checksum of an empty text; so an empty table of turns gives
    only such rows.  Repeated turns are faults like any other.  Very long texts
    are read whole, but never gathered.  Other columns are ignored.
    """
    rows = ordered(turns)
    cut = materialize(blocks(rows))
    edits = materialize(audits(cut))
    before = F.lag(F.substring("initials", -1, 1), 1, "").over(Window.partitionBy("conv_id").orderBy("block"))
    linked = cut.select("conv_id", "faults", F.concat(before, "initials").alias("roles"))
    pairs = F.transform(F.sequence(F.lit(1), F.length("roles")), lambda i: F.col("roles").substr(i, F.lit(2)))
    wrong = F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin("su", "ua", "au")))
    count = lambda fault: F.sum(F.regexp_count("faults", F.lit(fault))).cast("bigint")
    faults = linked.groupBy("conv_id").agg(
        count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
        F.sum(wrong).cast("bigint").alias("illegal"))
    gaps = rows.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).cast("bigint").alias("gaps"))
    repairs = edits.groupBy("conv_id").agg(
        F.sum("cost").cast("bigint").alias("cost"),
        F.array_join(F.array_sort(F.collect_list(F.struct("block", "edits")))["edits"], "").alias("audit"))
    known = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
    found = known
    for part in (gaps, faults, repairs, digests(rows, edits)):
        found = found.join(part, "conv_id", "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return found.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce(
        "repaired_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("repaired_sha256"))
