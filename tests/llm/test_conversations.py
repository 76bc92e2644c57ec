"""Repair of conversations against a dynamic program over all repairs, on chat turns made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from reelhouse.llm import conversations
from reelhouse.llm.conversations import END, FOLLOWING, cheapest
from reelhouse.session import materialize

SCHEMA = "conv_id bigint, turn bigint, role string, text string, at string, block int"


def _best(initials, faults, start=0, goal=END):
    """Cheapest cost and first letters, from the best repair for each state after each turn."""
    def inserted(best):
        for _ in range(3):
            for state, (cost, letters) in list(best.items()):
                after = FOLLOWING[state, "a" if state == 2 else "u"]
                best[after] = min(best.get(after, (999, "")), (cost + 3, letters + "I"))
        return best

    best = {start: (0, "")}
    for initial, fault in zip(initials, faults):
        steps = []
        for state, (cost, letters) in inserted(best).items():
            steps.append((state, cost + 4, letters + "D"))
            if fault not in "bd":
                extra = 3 * (fault == "t")
                steps.append((FOLLOWING[state, "a" if state == 2 else "u"], cost + extra + 3, letters + "R"))
                if (state, initial) in FOLLOWING:
                    steps.append((FOLLOWING[state, initial], cost + extra, letters + "K"))
        best = {s: min((c, x) for state, c, x in steps if state == s) for s in {s for s, _, _ in steps}}
    if goal != END:
        return best.get(goal)
    return min(v for s, v in inserted(best).items() if s in (0, 3))


def test_every_short_conversation_gets_its_cheapest_repair():
    for n in range(4):
        for initials in itertools.product("suax", repeat=n):
            for faults in itertools.product("-td", repeat=n):
                assert cheapest("".join(initials), "".join(faults), 0, END) == _best(initials, faults)


def test_ways_through_a_block():
    rnd = random.Random(3)
    for _ in range(150):
        n = rnd.randint(1, 9)
        initials, faults = "".join(rnd.choices("suax", k=n)), "".join(rnd.choices("---tbd", k=n))
        for start, goal in itertools.product(range(4), (0, 1, 2, 3, END)):
            assert cheapest(initials, faults, start, goal) == _best(initials, faults, start, goal)


def _turns(spark):
    rnd = random.Random(7)
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (2, 0, "system", "Be kind."), (2, 2, "assistant", "Yes."),
            (3, None, None, None), (3, 5, "user", " \t"), (4, 0, "user", "Why?"), (4, 0, "user", "Why?"), (4, 1, "assistant", "So"),
            (None, 1, "user", "Lost.")]
    for turn in range(300):  # one long conversation
        role = rnd.choice(["user", "assistant"]) if rnd.random() < 0.2 else ["user", "assistant"][turn % 2]
        rows.append((5, turn, role, rnd.choice(["Same.", f"No {turn}.", f"Nr {turn}.", f"cut {turn}", ""])))
    return rows, spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)


@pytest.mark.parametrize("bits", [2, 5])
def test_report(spark, monkeypatch, bits):
    monkeypatch.setattr(conversations, "BLOCK_BITS", bits)
    rows, turns = _turns(spark)
    asked = spark.createDataFrame([(i,) for i in (1, 1, 2, 3, 4, 5, 6)], "conv_id bigint")
    got = {r.conv_id: r for r in conversations.repair_report(turns, asked).collect()}
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert tuple(got[1]) == (1, 0, 0, 0, 0, 0, 0, "KK", sha("user:Hi.", "assistant:Hello!"))
    assert tuple(got[2]) == (2, 1, 0, 0, 0, 1, 3, "KIK", sha("system:Be kind.", "user:", "assistant:Yes."))
    assert tuple(got[3]) == (3, 0, 2, 0, 0, 1, 8, "DD", sha())
    assert tuple(got[4]) == (4, 0, 0, 1, 1, 1, 7, "KDK", sha("user:Why?", "assistant:So"))
    assert tuple(got[6]) == (6, 0, 0, 0, 0, 0, 0, "", sha())
    long, seen, faults = [r for r in rows if r[0] == 5], set(), ""
    for _, _, role, text in long:
        faults += "b" if not text else "d" if (role, text) in seen else "-" if text.endswith(".") else "t"
        seen.add((role, text))
    assert (got[5].cost, got[5].audit) == _best("".join(r[2][0] for r in long), faults)
    assert (got[5].blank, got[5].duplicate, got[5].truncated) == tuple(map(faults.count, "bdt"))


def test_repaired_turns_are_in_order_and_alternate(spark):
    placed = conversations.ordered(_turns(spark)[1])
    edits = materialize(conversations.audits(conversations.blocks(placed)))
    turns = conversations.repaired(placed, edits).where("conv_id = 5").orderBy("at", "step").collect()
    assert [t.role for t in turns] == ["user", "assistant"] * (len(turns) // 2) and len(turns) > 150


def test_no_turns(spark):
    empty = _turns(spark)[1].limit(0)
    assert conversations.repair_report(empty, empty).count() == 0
