"""Conversation repair: the cheapest edits that make user and assistant take turns.

A sound conversation is empty, or an optional system turn and then pairs of a
user's and an assistant's turn.  Edits keep a turn, give it another role,
delete it, or insert an empty one.  Going backward from the end, four numbers
say what the rest costs from each state, and less their minimum they take few
different values.  So tables hold the step for every such vector and every
block of turns, and a conversation is a lookup for each block.  Tracing the
edits opens the blocks again, one turn at a time, and prefers the first letter
of the alphabet among edits of equal cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5  # costs; the last one for a truncated turn that stays
ROLES = "sua"
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})  # from the start, and after a system, user or assistant turn
WRITES = (2, 2, 3, 2)  # the state that an inserted or changed turn leads to
END = (0, 2 * INSERT, INSERT, 0)
GONE, SYMBOLS, BLOCK = 8, 9, 3
WHITE = " \t\n\v\f\r"
RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role: string, text: string>>")


def symbol(role: str, fault: str | None) -> int:
    """What the costs depend on: the role's initial and whether the turn is cut off, or that it must go."""
    if fault in ("blank", "duplicate"):
        return GONE
    initial = ROLES.find(role[0]) if role else -1
    return (initial if initial >= 0 else 3) + 4 * (fault == "truncated")


def turn_before(after: tuple, symbol: int) -> tuple[tuple, tuple]:
    """Costs from each state before a turn, given those after it; and each state's edits up to this turn, with the state they lead to."""
    role, cut = (ROLES + "?")[symbol % 4], CUT_OFF * (symbol >= 4)
    options = []
    for state in range(4):
        ways = [(DELETE + after[state], "D", state)]
        if symbol != GONE:
            ways.append((REROLE + cut + after[WRITES[state]], "R", WRITES[state]))
            if role in FOLLOWS[state]:
                ways.append((KEEP + cut + after[FOLLOWS[state][role]], "K", FOLLOWS[state][role]))
        options.append(ways)
    costs = [min(ways)[0] for ways in options]
    for _ in range(2):
        costs = [min(c, INSERT + costs[WRITES[s]]) for s, c in enumerate(costs)]
    edits = []
    for state in range(4):
        letters = ""
        while True:
            ways = [*options[state], (INSERT + costs[WRITES[state]], "I", WRITES[state])]
            _, letter, state_after = min((w for w in ways if w[0] == costs[state]), key=lambda w: w[1])
            letters, state = letters + letter, state_after
            if letter != "I":
                break
        edits.append((letters, state))
    return tuple(costs), tuple(edits)


@cache
def tables() -> tuple[np.ndarray, np.ndarray, list, list, list]:
    """The vector before every block of turns, what it adds, and the same for single turns with their edits.

    Vectors are numbered as they are found, beginning with the one at the end.
    """
    numbers, vectors, following, added, edits = {END: 0}, [END], [], [], []
    for vector in vectors:
        steps = [turn_before(vector, s) for s in range(SYMBOLS)]
        lows = [min(costs) for costs, _ in steps]
        for (costs, _), low in zip(steps, lows):
            if (normal := tuple(c - low for c in costs)) not in numbers:
                numbers[normal] = len(vectors)
                vectors.append(normal)
        following.append([numbers[tuple(c - low for c in costs)] for (costs, _), low in zip(steps, lows)])
        added.append(lows)
        edits.append([e for _, e in steps])
    step, add = np.array(following), np.array(added)
    blocks = np.arange(SYMBOLS**BLOCK)
    at, total = np.repeat(np.arange(len(vectors))[:, None], len(blocks), 1), 0
    for i in range(BLOCK):  # the last turn of a block comes first
        turn = blocks // SYMBOLS**i % SYMBOLS
        total, at = total + add[at, turn], step[at, turn]
    return at, total, following, added, [edits, [v[0] for v in vectors]]


def cheapest_edits(symbols: list[int]) -> tuple[int, str]:
    """Least cost of a sound conversation, and the first of its edits in alphabetical order."""
    before, adds, step, added, (edits, at_start) = tables()
    head, cost, at = len(symbols) % BLOCK, 0, 0
    borders = []
    for i in range(len(symbols) - BLOCK, head - 1, -BLOCK):
        borders.append(at)
        block = (symbols[i] * SYMBOLS + symbols[i + 1]) * SYMBOLS + symbols[i + 2]
        cost, at = cost + int(adds[at, block]), int(before[at, block])
    borders.append(at)
    for s in reversed(symbols[:head]):
        cost, at = cost + added[at][s], step[at][s]
    cost += at_start[at]
    letters, state, first = [], 0, 0
    for end in range(head, len(symbols) + 1, BLOCK):
        inner = [borders.pop()]
        for s in reversed(symbols[first + 1:end]):
            inner.append(step[inner[-1]][s])
        for s in symbols[first:end]:
            found, state = edits[inner.pop()][s][state]
            letters.append(found)
        first = end
    letters.append("I" * (END[state] // INSERT))
    return cost, "".join(letters)


def repaired(turns: list[dict]) -> dict:
    """Faults of a conversation, whose turns are in order, and its cheapest repair."""
    seen, faults = set(), []
    for t in turns:
        text = t["text"].strip(WHITE)
        same = (t["role"], t["text"])
        faults.append("blank" if not text else "duplicate" if same in seen else None if text[-1] in ".!?" else "truncated")
        seen.add(same)
    cost, audit = cheapest_edits([symbol(t["role"], f) for t, f in zip(turns, faults)])
    left, state, kept = iter(turns), 0, []
    for edit in audit:
        turn = {"role": "", "text": ""} if edit == "I" else next(left)
        if edit == "D":
            continue
        state = FOLLOWS[state][turn["role"][0]] if edit == "K" else WRITES[state]
        kept.append({"role": turn["role"] if edit == "K" else ("user", "assistant")[state - 2], "text": turn["text"]})
    numbers = {t["turn"] for t in turns} - {None}
    initials = [t["role"][:1] for t in turns]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{f: faults.count(f) for f in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "repaired": kept}


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Repair every conversation of ``conv_id, turn, role, text``; other columns are ignored.

    Returns ``conv_id``; the missing numbers between its first and last
    ``turn`` (``gaps``); turns by first fault: ``blank``, ``duplicate`` (role and
    text came before), ``truncated`` (no final mark); ``illegal``, neighbours
    whose roles may not follow each other; and ``cost``, ``audit`` (edits by
    initial: Keep, Rerole, Delete, Insert) and ``repaired``, the turns, of the repair.

    Turns go by number, NULL first, and equal numbers by role and text.  A NULL
    role or text is one space.  A conversation is held whole by one task, like
    the document that it is.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
                    F.coalesce("text", F.lit(" ")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {RESULT}"

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [("role", pa.string()), ("text", pa.string())]
        schema = pa.schema([*[(n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                            ("audit", pa.string()), ("repaired", pa.list_(pa.struct(kinds)))])
        for batch in batches:
            found = pa.RecordBatch.from_pylist([repaired(x) for x in batch["turns"].to_pylist()], schema)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], *found.columns], ["conv_id", *schema.names])

    return whole.mapInArrow(repair, schema)
