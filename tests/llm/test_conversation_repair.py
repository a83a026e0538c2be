"""Conversation repair against a search over all edits; every turn here is made up for the tests."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

import pytest

from leadloom.llm.conversation_repair import conversation_report, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, steps string"


def _faults(turns):
    seen = set()
    for role, text in turns:
        said = text.rstrip(" \t\n\v\f\r")
        yield ("blank" if not said else "duplicate" if (role, text) in seen else
               "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))


def _cheapest(turns, faults):
    """(cost, edits, remaining turns) by a walk over all edits, the cheapest and then ASCII-least first."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, before, left = heapq.heappop(heap)
        if i == len(turns) and before in ("", "a"):
            return cost, edits, "\n".join(left)
        if (i, before) in done:
            continue
        done.add((i, before))
        role = "assistant" if before == "u" else "user"
        heapq.heappush(heap, (cost + 3, edits + "I", i, role[0], (*left, f"{role}:")))
        if i == len(turns):
            continue
        heapq.heappush(heap, (cost + 4, edits + "D", i + 1, before, left))
        if faults[i] in ("blank", "duplicate"):
            continue
        old, text = turns[i]
        cost += 3 * (faults[i] == "truncated")
        heapq.heappush(heap, (cost + 3, edits + "R", i + 1, role[0], (*left, f"{role}:{text}")))
        if old[:1] == role[0] or (old[:1] == "s" and not before):
            heapq.heappush(heap, (cost, edits + "K", i + 1, old[0], (*left, f"{old}:{text}")))


def _expected(rows):
    rows = sorted(((t, r or " ", x or " ") if x is None or r is None else (t, r, x) for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turns, numbers = [row[1:] for row in rows], {row[0] for row in rows} - {None}
    faults = list(_faults(turns))
    cost, edits, left = _cheapest(turns, faults)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False)), cost, edits, left)


@pytest.mark.parametrize("long_turns", [8_192, 3])
def test_repairs_are_the_cheapest(spark, long_turns):
    """Random turns with every fault, repeated rows, nulls and ties; short pieces give what whole conversations give."""
    rng, rows = random.Random(4), []
    for conv in [*range(300), None]:
        for i in range(rng.randint(1, 13)):
            odd = rng.random() < 0.4
            rows.append((conv, rng.choice([None, *range(9)]) if odd else i,
                         rng.choice(["user", "assistant", "system", "tool", "", None]) if odd else ("user", "assistant")[i % 2],
                         rng.choice(["Hi.", "Yes!", "so", " \n", "", None, "b. \n"]) if odd else f"turn {rng.random()}.", "extra"))
    by = defaultdict(list)
    for conv, *turn, _ in rows:
        by[conv].append(turn)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = conversation_report(repair_conversations(turns, long_turns=long_turns)).collect()
    assert {row[0]: tuple(row)[1:] for row in got} == {conv: _expected(of) for conv, of in by.items()}


def test_no_turns(spark):
    assert conversation_report(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
