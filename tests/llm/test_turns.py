"""Repairs against a search of every edit script, on made-up conversations."""

import heapq
import itertools
import random
import re

from chatpulse.llm.turns import alignment, repair, repair_one, repaired


def searched(turns):
    """Cheapest cost and least audit, by trying edits in the order of cost."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, roles = heapq.heappop(heap)
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if (i, roles, audit) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((i, roles, audit))
        if i < len(turns):
            cut = 3 * turns[i].isupper()
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, roles))
            if turns[i] != "x":
                heapq.heappush(heap, (cost + cut, audit + "K", i + 1, roles + turns[i].lower()))
                for role in "ua":
                    heapq.heappush(heap, (cost + cut + 3, audit + "R", i + 1, roles + role))
        for role in "ua":
            heapq.heappush(heap, (cost + 3, audit + "I", i, roles + role))


def test_alignment_equals_search():
    short = ["".join(t) for n in range(4) for t in itertools.product("suaxUSo", repeat=n)]
    chance = random.Random(1)
    longer = ["".join(chance.choices("suaxUASo", (1, 6, 6, 2, 1, 1, 1, 1), k=chance.randint(4, 6))) for _ in range(120)]
    for turns in short + longer:
        assert alignment(turns) == searched(turns), turns


def test_long_conversation_is_aligned():
    turns = "s" + "uauaxuaUuaa" * 90
    cost, audit = alignment(turns)
    assert len(audit) - audit.count("I") == len(turns) and audit[0] == "K"
    roles = repaired([t.lower() for t in turns], [""] * len(turns), audit)
    assert re.fullmatch("s(ua)+", "".join(r["role"][0] for r in roles))
    assert cost == 4 * audit.count("D") + 3 * (audit.count("I") + audit.count("R")) + 3 * sum(
        t == "U" and e != "D" for t, e in zip(turns, audit.replace("I", "")))


def test_faults_and_repaired_turns():
    found = repair_one([None, 1, 2, 2, 6], ["system", "user", "assistant", "assistant", "tool"], ["Be kind.", "Hi there", "Yes.", "Yes.", " \t"])
    assert found == {"gaps": 3, "blank": 1, "duplicate": 1, "truncated": 1, "illegal": 2, "cost": 11, "audit": "KKKDD", "repaired": [
        {"role": "system", "text": "Be kind."}, {"role": "user", "text": "Hi there"}, {"role": "assistant", "text": "Yes."}]}


def test_odd_rows_and_empty_table(spark):
    rows = [(1, 1, "user", "A?", "x"), (1, 0, "user", "B?", "y"), (None, 0, "user", "C.", None), (2, None, None, None, "z"), (3, 0, "", "D.", "z"), (3, 0, "", "D.", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, audit string")
    found = {r["conv_id"]: (r["cost"], r["audit"], [tuple(t) for t in r["repaired"]]) for r in repair(turns).collect()}
    assert found == {1: (3, "KR", [("user", "B?"), ("assistant", "A?")]), None: (3, "KI", [("user", "C."), ("assistant", "")]),
                     2: (4, "D", []), 3: (8, "DD", [])}
    assert repair(turns.limit(0)).count() == 0
