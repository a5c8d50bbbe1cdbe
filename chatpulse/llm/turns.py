"""Repair of conversations whose turns are damaged.

A sound conversation is `(s?(ua)+)?` in the initials of its roles: perhaps a
system turn, then pairs of user and assistant. Turns without text and repeats
of an earlier turn have to go; the others may be kept, given the other role or
deleted, and turns without text may be put in. The repair with the least cost
is found by aligning the turns with the grammar's string of every length that
could still win. The edits are written down as an audit, one letter each: Keep,
Rerole, Delete, Insert. Of equally cheap repairs, the least audit wins.

Turns are taken in the order of turn (nulls first), role and text. A null role
or text counts as one space. Rows that are repeated are repeated turns. A null
id is a conversation too. Other columns are not used. An empty table gives no
rows. A conversation is handled as one row, so it has to fit into the memory of
a task; its alignment takes time and memory by turns times cost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3
BLANKS = " \t\n\x0b\x0c\r"
ENDS = ".!?"
ROLES = {"u": "user", "a": "assistant"}
NEVER = 1 << 29

TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
REPAIR = pa.struct([(c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")] + [("audit", pa.string()), ("repaired", pa.list_(TURN))])
REPAIR_SQL = ("struct<gaps:long,blank:long,duplicate:long,truncated:long,illegal:long,cost:long,audit:string,"
              "repaired:array<struct<role:string,text:string>>>")


def plain_repair_cost(turns: str) -> int:
    """Cost of giving each turn the role that is due, in one pass: the first
    bound for the alignment. Turns are written as for `alignment`."""
    cost, due, begun = 0, "u", False
    for turn in turns:
        if turn == "x":
            cost += DELETE
            continue
        cost += CUT_OFF * turn.isupper()
        if begun or turn.lower() != "s":
            cost += REROLE * (turn.lower() != due)
            due = "a" if due == "u" else "u"
        begun = True
    only_system = begun and due == "u" and sum(t != "x" for t in turns) == 1
    return cost + INSERT * (due == "a") + 2 * INSERT * only_system


def alignment(turns: str) -> tuple[int, str]:
    """Cost and audit of the best repair. Turns are letters: the role's initial
    (o for others), upper case if the text is cut off, or x if it has to go.

    `costs[i][j]` aligns the turns from i on with the last symbols of the
    grammar's string: as many as there are turns, plus j - back. As all strings
    end alike, one table serves every length. An alignment no dearer than the
    bound never leaves the band by more deletions or insertions than it can pay."""
    n, bound = len(turns), plain_repair_cost(turns)
    back, ahead = bound // DELETE, bound // INSERT
    shift = np.arange(-back, ahead + 1)
    costs = [np.where(shift >= 0, INSERT * shift, NEVER)]
    for i in range(n - 1, -1, -1):
        after, symbols = costs[-1], n - i + shift
        best = np.append(after[1:], NEVER) + DELETE
        if turns[i] != "x":
            fits = (symbols % 2 == 0) if turns[i].lower() == "u" else (symbols % 2 == 1) if turns[i].lower() == "a" else False
            kept = after + np.where(fits, 0, REROLE) + CUT_OFF * turns[i].isupper()
            best = np.minimum(best, np.where(symbols > 0, kept, NEVER))
        best = np.where(symbols >= 0, best, NEVER)
        costs.append(np.minimum(np.minimum.accumulate(best - INSERT * shift) + INSERT * shift, NEVER))
    costs.reverse()

    def audit(i: int, j: int) -> str:
        """The least of the cheapest audits from a cell on."""
        edits = []
        while i < n or shift[j] > 0:
            here = costs[i][j]
            if i < n and j + 1 < len(shift) and here == costs[i + 1][j + 1] + DELETE:
                edits.append("D")
                i, j = i + 1, j + 1
            elif j > 0 and here == costs[i][j - 1] + INSERT:
                edits.append("I")
                j -= 1
            else:
                due = "u" if (n - i + shift[j]) % 2 == 0 else "a"
                edits.append("K" if turns[i].lower() == due else "R")
                i += 1
        return "".join(edits)

    starts = [(int(costs[0][j]), 0, j) for j in np.flatnonzero((n + shift) % 2 == 0)]
    for i in range(min(n, bound // DELETE + 1)):
        if turns[i] in "sS":
            rest = n - i - 1 + shift
            begun = DELETE * i + CUT_OFF * turns[i].isupper()
            starts += [(begun + int(costs[i + 1][j]), i + 1, j) for j in np.flatnonzero((rest % 2 == 0) & (rest > 0))]
    least = min(starts)[0]
    return least, min(("D" * (i - 1) + "K" if i else "") + audit(i, j) for cost, i, j in starts if cost == least)


#: Most conversations are short and share few patterns.
known_alignment = lru_cache(maxsize=1 << 15)(alignment)


def repaired(roles: list[str], texts: list[str], audit: str) -> list[dict]:
    """The turns after the edits of an audit."""
    left, due, done = iter(zip(roles, texts)), "u", []
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(left)
        if edit == "D":
            continue
        done.append({"role": role if edit == "K" else ROLES[due], "text": text})
        if not (edit == "K" and role[0] == "s"):
            due = "a" if due == "u" else "u"
    return done


def repair_one(numbers: list, roles: list[str], texts: list[str]) -> dict:
    """Counts, audit and repaired turns of one conversation in order."""
    seen, turns = set(), []
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    for role, text in zip(roles, texts):
        end = text.rstrip(BLANKS)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ENDS else None
        seen.add((role, text))
        initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
        if fault:
            faults[fault] += 1
        turns.append("x" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
    turns = "".join(turns)
    cost, audit = (known_alignment if len(turns) <= 32 else alignment)(turns)
    given = {x for x in numbers if x is not None}
    illegal = sum(a[:1] + b[:1] not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
    return {"gaps": max(given) - min(given) + 1 - len(given) if given else 0, **faults, "illegal": illegal, "cost": cost,
            "audit": audit, "repaired": repaired(roles, texts, audit)}


def repair(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired) of the rows (conv_id, turn, role, text). `gaps` counts the missing
    turn numbers, `illegal` the neighbouring roles that the grammar rules out."""

    @F.arrow_udf(REPAIR_SQL)
    def mended(conversations: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in conversations:
            numbers, roles, texts = (batch.flatten().field(c).to_pylist() for c in ("turn", "role", "text"))
            ends = np.cumsum([0, *batch.value_lengths().to_pylist()])
            yield pa.array([repair_one(numbers[a:b], roles[a:b], texts[a:b]) for a, b in zip(ends, ends[1:])], REPAIR)

    filled = [F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")]
    rows = turns.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), *filled).alias("row"))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return whole.select("conv_id", mended("rows").alias("repair")).select("conv_id", "repair.*")
