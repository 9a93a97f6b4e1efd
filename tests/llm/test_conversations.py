"""The cheapest repair of each conversation against every possible one; all turns here are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import pytest

from intakeflow.llm import conversations as C

SCHEMA = "conv_id long, turn long, role string, text string, place int"


def brute(turns: list[tuple[str, str]]) -> dict:
    """Tries every edit of some (role, text) turns."""
    seen, faults = set(), []
    for turn in turns:
        end = turn[1].rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not end else "duplicate" if turn in seen else "truncated" if end[-1] not in ".!?" else None)
        seen.add(turn)
    options = []
    for (role, text), fault in zip(turns, faults, strict=True):
        more = 5 * (fault == "truncated")
        ways = [(2, "D", [])] + ([] if fault in ("blank", "duplicate") else [(more, "K", [(role, text)])] + [(1 + more, "R", [(r, text)]) for r in ("user", "assistant")])
        options += [[(0, "", []), (5, "I", [("user", "")]), (5, "I", [("assistant", "")])], ways]
    best = min(
        (sum(e[0] for e in edits), "".join(e[1] for e in edits), [t for e in edits for t in e[2]])
        for edits in product(*options)
        if re.fullmatch("(s?(ua)+)?", "".join(t[0][:1] or "-" for e in edits for t in e[2]))
    )
    initials = [role[:1] for role, _ in turns]
    return {
        **{name: faults.count(name) for name in C.FAULTS},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
        "cost": best[0],
        "audit": best[1],
        "repaired_sha256": hashlib.sha256("\n".join(f"{r}:{t}" for r, t in best[2]).encode()).hexdigest(),
    }


@pytest.mark.parametrize("block", [256, 2])
def test_cheapest_repairs_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(C, "BLOCK", block)
    rng = random.Random(5)
    talks = {k: [(rng.choice(["user", "assistant", "system", "user", "assistant", "tool", ""]), rng.choice(["Hello.", "Cut sho", "\t", "Why?", f"Turn {j}!"])) for j in range(1 + k % 4)] for k in range(60)}
    rows = [(k, 3 * j, *turn, 0) for k, talk in talks.items() for j, turn in enumerate(talk)]
    found = {r.conv_id: r.asDict() for r in C.reports(C.repair(spark.createDataFrame(rows, SCHEMA))).collect()}
    for k, talk in talks.items():
        assert found[k] == {"conv_id": k, "gaps": 2 * (len(talk) - 1)} | brute(talk)


def test_odd_rows(spark):
    rows = [(1, None, None, None, 9), (1, 5, "user", "Hi.", 9), (1, 5, "user", "Hi.", 9), (1, 9, "assistant", "Yes.", 9), (None, None, "user", "Hm.", 9)]
    rows += [(2, 0, "user", "long " * 200_000 + ".", None), (2, 1, "assistant", "Ok.", None)]
    edits = C.repair(spark.createDataFrame(rows, SCHEMA))
    found = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.illegal, r.cost, r.audit) for r in C.reports(edits).collect()}
    assert found == {1: (3, 1, 1, 2, 4, "DKDK"), None: (0, 0, 0, 0, 2, "D"), 2: (0, 0, 0, 0, 0, "KK")}
    assert [r.text for r in edits.filter("conv_id = 1 AND edit <> 'Delete'").orderBy("place").collect()] == ["Hi.", "Yes."]
    assert C.reports(C.repair(spark.createDataFrame([], SCHEMA))).count() == 0


def test_a_long_conversation_is_solved_in_blocks(spark):
    rows = [(7, k, "assistant" if k % 2 else "user", f"Turn {k}.", 0) for k in range(2001)]
    found = C.reports(C.repair(spark.createDataFrame(rows, SCHEMA))).first()
    assert (found.cost, len(found.audit), found.audit.count("D")) == (2, 2001, 1)
    turns = "".join(r[2][0] + "." for r in rows[:301])
    cost, letters, _ = C.ways_through(turns)["", "a"]
    assert (cost, "".join(letters)) == C.lightest(turns, "")["a"]
