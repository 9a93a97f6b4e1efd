"""Repairs the structure of damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Turns are kept, given another role, deleted or inserted. The cheapest repair is
the lightest derivation of a weighted hypergraph: an item says that the first turns of a stretch
have been edited and which turn must come next, and a deduction joins an item with one more
edit. Knuth's algorithm pops items from an agenda in the order of (cost, edits). Adding an edit
never makes a derivation lighter and never changes which of two is lighter, so an item is final
when it is popped, and the search ends as soon as every goal is.

A long conversation is cut into blocks of consecutive turn numbers. Each block is solved by
itself for every way to enter and leave it; one task then joins a conversation's blocks, from
one letter for each edit and never from texts.

Rules for odd rows: a null role or text counts as one space and a null turn comes before all
others. Turns with equal numbers follow each other in the order of their contents, equal rows
side by side. Rows with a null conv_id form a conversation of their own. Further columns are left out.
"""

from __future__ import annotations

import hashlib
import heapq
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intakeflow.llm.selection import stored

#: What each edit costs; a turn that ends in mid-sentence costs CUT_SHORT more unless it is deleted.
COSTS = {"Delete": 2, "Insert": 5, "Keep": 0, "Rerole": 1}
CUT_SHORT = 5
ROLES = {"u": "user", "a": "assistant"}
#: What may follow nothing, a system turn, a user turn and an assistant turn; and after which of them a conversation may end.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
LEGAL = {"su", "ua", "au"}
FAULTS = ("blank", "duplicate", "truncated")
BLANKS = " \t\n\x0b\x0c\r"
#: Consecutive turn numbers that are solved at once.
BLOCK = 256


def _edits(turn: str, after: str) -> list[tuple[int, str, str]]:
    """Ways to treat one turn when ``after`` is the last one kept: (cost, letter, last one then).

    ``turn`` has two letters: the role's initial, and x (must go), t (cut short) or a dot.
    """
    role, fault = turn
    found = [(COSTS["Delete"], "D", after)]
    if fault != "x":
        more = CUT_SHORT if fault == "t" else 0
        found += [(COSTS["Keep"] + more, "K", role)] if role in NEXT[after] else []
        found += [(COSTS["Rerole"] + more, "R", new) for new in NEXT[after] if new in ROLES]
    return found


@lru_cache(1 << 16)
def lightest(turns: str, entry: str) -> dict[str, tuple[int, str]]:
    """The lightest (cost, letters) that edits all ``turns``, for each last turn it can leave.

    ``turns`` has two letters for each turn (see _edits); ``entry`` is the last turn kept before them.
    """
    agenda, final, goals = [(0, "", 0, entry)], set(), {}
    while agenda and len(goals) < len(NEXT):
        cost, letters, place, last = heapq.heappop(agenda)
        if (place, last) in final:
            continue
        final.add((place, last))
        if 2 * place == len(turns):
            goals[last] = cost, letters
        steps = [(COSTS["Insert"], "I", new, place) for new in NEXT[last] if new in ROLES]
        if 2 * place < len(turns):
            steps += [(*edit, place + 1) for edit in _edits(turns[2 * place : 2 * place + 2], last)]
        for more, letter, new, at in steps:
            if (at, new) not in final:
                heapq.heappush(agenda, (cost + more, letters + letter, at, new))
    return goals


#: For each (last turn before, last turn after) some blocks: the cost, and each block's letters and last turn before it.
Ways = dict[tuple[str, str], tuple[int, tuple[str, ...], tuple[str, ...]]]


def join_blocks(blocks: list[Ways]) -> Ways:
    """The lightest way through consecutive blocks, for each last turn before and after them.

    Halves are joined pair by pair, so that the letters of a long conversation are not copied for each block.
    """
    if len(blocks) == 1:
        return blocks[0]
    left, right = join_blocks(blocks[: len(blocks) // 2]), join_blocks(blocks[len(blocks) // 2 :])
    found: Ways = {}
    for (entry, middle), (cost, letters, entries) in left.items():
        for (start, last), (more, others, starts) in right.items():
            if middle == start:
                new, old = (cost + more, letters + others, entries + starts), found.get((entry, last))
                if old is None or (new[0], "".join(new[1])) < (old[0], "".join(old[1])):
                    found[entry, last] = new
    return found


def ways_through(turns: str) -> Ways:
    """The lightest way through a stretch of turns for each last turn before and after it."""
    pieces = [turns[k : k + 2 * BLOCK] for k in range(0, len(turns), 2 * BLOCK)]
    ways = join_blocks([{(e, last): (cost, (letters,), (e,)) for e in NEXT for last, (cost, letters) in lightest(piece, e).items()} for piece in pieces])
    return {ends: (cost, ("".join(letters),), entries[:1]) for ends, (cost, letters, entries) in ways.items()}


def with_faults(conversations: DataFrame) -> DataFrame:
    """Each distinct turn with its number of copies and its fault.

    Columns: conv_id, turn, mark (a hash of role and text), role, text, copies, fault. ``fault`` is the first that
    holds: blank, duplicate (role and text stand earlier in the conversation) or truncated (the last visible
    character ends no sentence); null if none. Copies after the first are duplicates, unless they are blank.
    """
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("mark", F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    rows = stored(rows.groupBy("conv_id", "turn", "mark").agg(F.any_value("role").alias("role"), F.any_value("text").alias("text"), F.count("*").alias("copies")))
    # What is said at one turn number only has no later copy and needs no partner.
    said = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("mark").alias("_mark")).agg(F.count("*").alias("_n"), F.min(F.struct("turn")).alias("_first")).filter("_n > 1")
    found = rows.join(said, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("mark") == F.col("_mark")), "left")
    end = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(end == "", "blank")
        .when(F.col("_n").isNotNull() & ~F.struct("turn").eqNullSafe(F.col("_first")), "duplicate")
        .when(~F.substring(end, -1, 1).isin(".", "!", "?"), "truncated")
    )
    return found.select("conv_id", "turn", "mark", "role", "text", "copies", fault.alias("fault"))


def _in_order(turns: list[dict]) -> list[dict]:
    """A block's turns in order, each copy by itself, with the two letters of _edits as ``code``."""
    found = []
    for turn in sorted(turns, key=lambda t: (t["turn"] is not None, t["turn"], t["mark"])):
        initial = turn["initial"] if turn["initial"] in NEXT else "-"
        again = turn["fault"] if turn["fault"] == "blank" else "duplicate"
        for fault in [turn["fault"]] + [again] * (turn["copies"] - 1):
            found.append(turn | {"fault": fault, "code": (initial or "-") + {None: ".", "truncated": "t"}.get(fault, "x")})
    return found


TURNS = "array<struct<turn: long, mark: string, copies: long, fault: string, initial: string>>"
WAYS = "array<struct<entry: string, last: string, cost: long, letters: string>>"


def _solve(batches):
    """Adds to each block its lightest edits for every way to enter and leave it."""
    way = pa.struct([("entry", pa.string()), ("last", pa.string()), ("cost", pa.int64()), ("letters", pa.string())])
    for batch in batches:
        found = []
        for turns in batch.column("turns").to_pylist():
            ways = ways_through("".join(t["code"] for t in _in_order(turns)))
            found.append([{"entry": e, "last": last, "cost": cost, "letters": letters[0]} for (e, last), (cost, letters, _) in ways.items()])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(way))], [*batch.schema.names, "ways"])


def _choose(batches):
    """Joins the blocks of each conversation and says how each of them is edited, and at which place its edits begin."""
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            blocks = sorted(row["blocks"], key=lambda b: (b["block"] is not None, b["block"]))
            ways = join_blocks([{(w["entry"], w["last"]): (w["cost"], (w["letters"],), (w["entry"],)) for w in b["ways"]} for b in blocks])
            _, letters, entries = min((ways["", last] for last in ENDS if ("", last) in ways), key=lambda w: (w[0], "".join(w[1])))
            place = 0
            for block, edits, entry in zip(blocks, letters, entries, strict=True):
                found.append((row["conv_id"], block["block"], edits, entry, place))
                place += len(edits)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)], ["conv", "at", "letters", "entry", "place"])


def _apply(batches):
    """One row for each edit of each block."""
    names = {name[0]: name for name in COSTS}
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            turns, last = iter(_in_order(row["turns"])), row["entry"]
            for k, letter in enumerate(row["letters"]):
                turn = {"turn": None, "mark": None, "fault": None} if letter == "I" else next(turns)
                new = None
                if letter in "IR":
                    last = next(r for r in NEXT[last] if r in ROLES)
                    new = ROLES[last]
                elif letter == "K":
                    last = turn["code"][0]
                found.append((row["conv_id"], row["place"] + k, names[letter], turn["turn"], turn["mark"], turn["fault"], new))
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)], ["conv", "place", "edit", "at", "said", "fault", "new_role"])


def repair(conversations: DataFrame) -> DataFrame:
    """The edits that make each conversation sound at the least cost, in order.

    ``conversations`` has conv_id, turn, role and text. Columns: conv_id, place (from 0 in each conversation), edit
    (Keep, Rerole, Delete or Insert), fault, turn, old_role, role and text. The last two are null for deleted
    turns; old_role and turn are null for inserted ones, whose text is empty. Of equally cheap repairs, the one
    whose edits come first in the alphabet is taken.
    """
    rows = stored(with_faults(conversations))
    turn = F.struct("turn", "mark", "copies", "fault", F.substring("role", 1, 1).alias("initial"))
    blocks = rows.groupBy("conv_id", F.floor(F.col("turn") / BLOCK).alias("block")).agg(F.collect_list(turn).alias("turns"))
    solved = stored(blocks.mapInArrow(_solve, f"conv_id long, block long, turns {TURNS}, ways {WAYS}"))
    chosen = solved.groupBy("conv_id").agg(F.collect_list(F.struct("block", "ways")).alias("blocks"))
    chosen = chosen.mapInArrow(_choose, "conv long, at long, letters string, entry string, place long")
    edits = solved.join(chosen, F.col("conv_id").eqNullSafe(F.col("conv")) & F.col("block").eqNullSafe(F.col("at"))).select("conv_id", "turns", "letters", "entry", "place")
    edits = edits.mapInArrow(_apply, "conv long, place long, edit string, at long, said string, fault string, new_role string")
    texts = rows.select("conv_id", "turn", "mark", F.col("role").alias("old_role"), "text")
    same = F.col("conv").eqNullSafe(F.col("conv_id")) & F.col("at").eqNullSafe(F.col("turn")) & (F.col("said") == F.col("mark"))
    kept = F.col("edit") != "Delete"
    return edits.join(texts, same, "left").select(
        F.col("conv").alias("conv_id"), "place", "edit", "fault", F.col("at").alias("turn"), "old_role",
        F.when(kept, F.coalesce("new_role", "old_role")).alias("role"),
        F.when(kept, F.coalesce("text", F.lit(""))).alias("text"),
    )


def _report(batches):
    """Reads each conversation's edits in order, one batch at a time."""
    state, done = None, []

    def close():
        if state is not None:
            done.append([state["conv_id"], state["turns"] and state["turn"] - state["low"] + 1 - state["turns"], *(state[k] for k in FAULTS), state["illegal"], state["cost"], "".join(state["audit"]), state["hash"].hexdigest()])

    def flush():
        nonlocal done
        rows, done = done, []
        return pa.RecordBatch.from_pylist([dict(zip(REPORT.names, r, strict=True)) for r in rows], schema=REPORT)

    for batch in batches:
        for row in batch.to_pylist():
            if state is None or state["conv_id"] != row["conv_id"]:
                close()
                state = {"conv_id": row["conv_id"], "turn": None, "low": None, "turns": 0, "role": None, "illegal": 0, "cost": 0, "audit": [], "hash": hashlib.sha256(), "any": False} | dict.fromkeys(FAULTS, 0)
            state["audit"].append(row["edit"][0])
            state["cost"] += COSTS[row["edit"]]
            if row["edit"] != "Delete":
                state["hash"].update((("\n" if state["any"] else "") + row["role"] + ":" + row["text"]).encode())
                state["any"] = True
                state["cost"] += CUT_SHORT * (row["fault"] == "truncated")
            if row["edit"] != "Insert":
                if row["fault"]:
                    state[row["fault"]] += 1
                state["illegal"] += state["role"] is not None and state["role"] + row["old_role"][:1] not in LEGAL
                state["role"] = row["old_role"][:1]
                if row["turn"] is not None and row["turn"] != state["turn"]:
                    state["low"] = row["turn"] if state["low"] is None else state["low"]
                    state["turn"], state["turns"] = row["turn"], state["turns"] + 1
        if len(done) >= 1000:
            yield flush()
    close()
    yield flush()


REPORT = pa.schema([("conv_id", pa.int64()), *((name, pa.int64()) for name in ("gaps", *FAULTS, "illegal", "cost")), ("audit", pa.string()), ("repaired_sha256", pa.string())])


def reports(edits: DataFrame) -> DataFrame:
    """What was wrong with each conversation and how it was repaired, from the result of ``repair``.

    Columns: conv_id, gaps (missing turn numbers), blank, duplicate, truncated (turns with that fault), illegal
    (neighbouring roles that may not follow each other), cost, audit (the initials of all edits) and repaired_sha256
    (of the repaired turns as role:text lines). A hash has to read its text in order, so one task reads each
    conversation, a batch at a time.
    """
    schema = ", ".join(f"{f.name} {'string' if f.type == pa.string() else 'long'}" for f in REPORT)
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(_report, schema)
