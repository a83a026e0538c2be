"""Repair the turns of conversations with the cheapest edits.

A sound conversation is an optional system turn and then user and assistant
turns in alternation, or nothing at all.  Each turn can be kept, given another
role or deleted, and empty turns can be inserted; the cheapest edits win, and
among equally cheap ones those whose initials come first in ASCII order.

What remains to be paid from a turn on depends only on what has been said
before it: nothing, a system, a user or an assistant turn.  The four costs,
less the lowest of them, take few different values.  Tables worked out
beforehand therefore lead from the costs behind a block of turns to those
before it in one lookup.  Edits are then read off forwards, expanding one block
at a time.

Conversations that fit a task's memory are repaired whole.  Longer ones are cut
into pieces, and each piece says what it does to any costs behind it and any
turn before it, so pieces of one conversation are worked on side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice, product

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from leadloom.llm.tables import stored

RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns that one table lookup covers.
BLOCK = 4
#: Conversations with more turns, or more bytes of text, are repaired in pieces.
LONG_TURNS, LONG_BYTES = 8_192, 32 << 20

_WHITE = " \t\n\v\f\r"
_INITIALS = {"s": 0, "u": 1, "a": 2}
START, SYSTEM, USER, ASSISTANT = range(4)
_THEN = (USER, USER, ASSISTANT, USER)  # state after a user or assistant turn that fits
_ROLE = {USER: "user", ASSISTANT: "assistant"}
#: Symbols of turns: 0 must go; the others are 1 + 2 * role (system, user, assistant, other) + truncated.
SYMBOLS = 9
_STEPS = "array<struct<edit:string,fault:string,turn:{turn},old_role:string,role:string,text:string>>"


def _options(behind: tuple[int, ...], symbol: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, state after it, cost with all that follows) of the edits that use up a turn."""
    found = [("D", state, DELETE + behind[state])]
    if symbol:
        role, cut = divmod(symbol - 1, 2)
        fits = (state == START, state != USER, state == USER, False)[role]
        if fits:
            to = SYSTEM if role == 0 else _THEN[state]
            found.append(("K", to, TRUNCATED * cut + behind[to]))
        found.append(("R", _THEN[state], RELABEL + TRUNCATED * cut + behind[_THEN[state]]))
    return found


def _before(behind: tuple[int, ...], symbol: int) -> tuple[int, ...]:
    """Costs from each state before a turn, given those behind it."""
    costs = [min(c for *_, c in _options(behind, symbol, s)) for s in range(4)]
    for _ in range(2):
        costs = [min(c, INSERT + costs[_THEN[s]]) for s, c in enumerate(costs)]
    return tuple(costs)


class Tables:
    """``step`` and ``block`` lead from costs behind one turn or ``BLOCK`` turns to those before; ``edits`` and
    ``after`` give, for the costs behind a turn, the state before it and its symbol, the best edits and the next state."""

    def __init__(self) -> None:
        known = {(0, 2 * INSERT, INSERT, 0): 0}  # costs behind the last turn
        step, edits, after = [], [], []
        for behind in (queue := list(known)):
            row = []
            for symbol in range(SYMBOLS):
                costs = _before(behind, symbol)
                edits.append([])
                for state in range(4):
                    done, here = "", state
                    while True:
                        best = [(e, s) for e, s, c in _options(behind, symbol, here) if c == costs[here]]
                        if INSERT + costs[_THEN[here]] == costs[here]:
                            best.append(("I", _THEN[here]))
                        edit, here = min(best)
                        done += edit
                        if edit != "I":
                            break
                    edits[-1].append(done)
                    after.append(here)
                lowest = tuple(c - min(costs) for c in costs)
                if lowest not in known:
                    known[lowest] = len(known)
                    queue.append(lowest)
                row.append(known[lowest])
            step.append(row)
        self.step = np.array(step, np.int16)
        self.edits = [edits[i:i + SYMBOLS] for i in range(0, len(edits), SYMBOLS)]
        self.after = np.array(after, np.int8).reshape(-1, SYMBOLS, 4)
        self.block = self.step
        for _ in range(BLOCK - 1):
            self.block = np.stack([self.step[self.block, s] for s in range(SYMBOLS)], 1).reshape(len(step), -1)
        self.codes = {bytes(symbols): code for code, symbols in enumerate(product(range(SYMBOLS), repeat=BLOCK))}
        self.block_rows, self.step_rows, self.after_rows = self.block.tolist(), self.step.tolist(), self.after.tolist()


TABLES = Tables()


def best_edits(symbols: bytes, behind: int = 0, state: int = START) -> tuple[list[str], int]:
    """(edits of each turn with the insertions before it, state after the last).

    ``behind`` numbers the costs behind these turns in ``TABLES``, ``state`` is what stands before them.
    """
    t, head = TABLES, len(symbols) % BLOCK
    blocks = [symbols[:head], *(symbols[i:i + BLOCK] for i in range(head, len(symbols), BLOCK))]
    costs = []
    for block in reversed(blocks):
        costs.append(behind)
        if len(block) == BLOCK:
            behind = t.block_rows[behind][t.codes[block]]
    found = []
    for block in blocks:
        inside = [costs.pop()]
        for symbol in reversed(block[1:]):
            inside.append(t.step_rows[inside[-1]][symbol])
        for symbol in block:
            at = inside.pop()
            found.append(t.edits[at][symbol][state])
            state = t.after_rows[at][symbol][state]
    return found, state


def read_turns(roles: list[str], texts: list[str], repeated: frozenset[int] = frozenset()) -> tuple[bytearray, list[str | None]]:
    """(symbol, first fault) of consecutive turns; those in ``repeated`` are known to occur earlier."""
    symbols, faults, seen = bytearray(), [], set()
    for i, turn in enumerate(zip(roles, texts, strict=True)):
        role, said = turn[0], turn[1].rstrip(_WHITE)
        cut = said[-1:] not in (".", "!", "?")
        fault = "blank" if not said else "duplicate" if turn in seen or i in repeated else "truncated" if cut else None
        seen.add(turn)
        faults.append(fault)
        symbols.append(0 if fault in ("blank", "duplicate") else 1 + 2 * _INITIALS.get(role[:1], 3) + cut)
    return symbols, faults


def _steps(turns: list, roles: list[str], texts: list[str], faults: list[str | None], edits: list[str], state: int,
           last: bool) -> list[tuple]:
    """One tuple of the columns of ``_STEP`` per edit."""
    found = []
    for i, todo in enumerate(edits):
        for edit in todo:
            if edit == "D":
                found.append((edit, faults[i], turns[i], roles[i], None, texts[i]))
                continue
            keeps_system = edit == "K" and roles[i][:1] == "s"
            state = SYSTEM if keeps_system else _THEN[state]
            found.append((edit, None, None, None, _ROLE[state], "") if edit == "I" else
                         (edit, faults[i], turns[i], roles[i], roles[i] if edit == "K" else _ROLE[state], texts[i]))
    while last and state in (SYSTEM, USER):
        state = _THEN[state]
        found.append(("I", None, None, None, _ROLE[state], ""))
    return found


def _runs(batches: Iterator[pa.RecordBatch], turns: int, size: int) -> Iterator[tuple[object, list, list[str], list[str]]]:
    """(conv_id, turns, roles, texts) of neighbouring rows with one id, at most ``turns`` or about ``size`` bytes."""
    held: tuple[object, list, list[str], list[str]] | None = None
    used = 0
    for batch in batches:
        for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns[:4]), strict=True):
            if held is None or held[0] != conv or len(held[1]) >= turns or used > size:
                if held:
                    yield held
                held, used = (conv, [], [], []), 0
            used += len(text)
            for values, value in zip(held[1:], (turn, role, text), strict=True):
                values.append(value)
    if held:
        yield held


def _batches(rows: Iterator[tuple], schema: StructType, most: int = 500) -> Iterator[pa.RecordBatch]:
    arrow = to_arrow_schema(schema)
    while held := list(islice(rows, most)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held, strict=True), arrow, strict=True)],
                                         schema=arrow)


def repair_conversations(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", long_turns: int = LONG_TURNS, long_bytes: int = LONG_BYTES) -> DataFrame:
    """The cheapest edits that make each conversation sound.

    One row per conversation with the column ``steps``, its edits in order:

    * ``edit``: K (keep, free), R (new role, 3), D (delete, 4) or I (insert an empty turn, 3)
    * ``fault``: the turn's first fault of blank (must go), duplicate (role and
      text occurred earlier; must go) and truncated (no end mark; 3 if it stays)
    * ``turn``, ``old_role``, ``text``: as given; null, null and '' for inserted turns
    * ``role``: the repaired role; null for deleted turns

    A conversation of more than ``long_turns`` turns or ``long_bytes`` bytes
    has several rows, ordered by ``piece``, with ``whole`` false.

    Turns are taken in ascending order, null first, turns with one number by
    role and text.  Null roles and texts read as one space, rows without
    ``conv_id`` are one conversation, and other columns are ignored.
    """
    order = ["conv_id", "turn", "role", "text"]
    named = turns.select(F.col(conv_id).alias("conv_id"), F.col(turn).alias("turn"),
                         *(F.coalesce(F.col(c), F.lit(" ")).alias(n) for c, n in ((role, "role"), (text, "text"))))
    schema = StructType([named.schema["conv_id"], *_parse_datatype_string(
        "piece long, whole boolean, steps " + _STEPS.format(turn=named.schema["turn"].dataType.simpleString()))])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conv, at, roles, texts in _runs(batches, long_turns + 1, long_bytes + 1):
                symbols, faults = read_turns(roles, texts)
                yield conv, 0, True, _steps(at, roles, texts, faults, best_edits(bytes(symbols))[0], START, True)
        yield from _batches(rows(), schema)

    sizes = named.groupBy("conv_id").agg(F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("text")).alias("size"))
    long = stored(sizes.filter((F.col("n") > long_turns) | (F.col("size") > long_bytes)).select(F.col("conv_id").alias("long")),
                  "long-conversations")
    some = not long.isEmpty()
    is_long = F.col("conv_id").eqNullSafe(F.col("long"))
    short = named.join(long, is_long, "left_anti") if some else named
    whole = short.repartition("conv_id").sortWithinPartitions(*order).mapInArrow(repair, schema)
    return whole.union(_repair_in_pieces(named.join(long, is_long, "left_semi"), schema, long_turns, long_bytes)) if some else whole


def _repair_in_pieces(turns: DataFrame, schema: StructType, most: int, size: int) -> DataFrame:
    """Repair conversations whose turns are spread over many tasks."""
    conv, turn = (turns.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    cut_schema = _parse_datatype_string(f"conv_id {conv}, piece long, turns array<{turn}>, roles array<string>, "
                                        "texts array<string>, symbols binary, digests array<binary>")
    jump_schema = _parse_datatype_string(f"conv_id {conv}, piece long, before binary, after binary")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            first = TaskContext.get().partitionId() << 32
            for piece, (conv, at, roles, texts) in enumerate(_runs(batches, most, size), first):
                symbols, _ = read_turns(roles, texts)
                digests = [hashlib.sha256(f"{r}\0{t}".encode()).digest() if s else None
                           for r, t, s in zip(roles, texts, symbols, strict=True)]
                yield conv, piece, at, roles, texts, bytes(symbols), digests
        yield from _batches(rows(), cut_schema, 1)

    def jump(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For any costs behind a piece: those before it and, for any state before it, the state after it."""
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for conv, piece, symbols, repeated in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    marked = np.frombuffer(symbols, np.uint8).copy()
                    marked[repeated or []] = 0
                    behind = [np.arange(len(TABLES.step))]
                    for s in marked[::-1]:
                        behind.append(TABLES.step[behind[-1], s])
                    state = np.tile(np.arange(4), (len(TABLES.step), 1))
                    for s, costs in zip(marked, behind[-2::-1], strict=True):
                        state = TABLES.after[costs[:, None], s, state]
                    yield conv, piece, behind[-1].astype(np.int16).tobytes(), state.astype(np.int8).tobytes()
        yield from _batches(rows(), jump_schema)

    def place(pieces: pa.Table) -> pa.Table:
        """What stands before and behind each piece of one conversation."""
        pieces = pieces.sort_by("piece")
        before = [np.frombuffer(b, np.int16) for b in pieces["before"].to_pylist()]
        after = [np.frombuffer(b, np.int8).reshape(-1, 4) for b in pieces["after"].to_pylist()]
        behind, states = [0], [START]
        for costs in before[:0:-1]:
            behind.append(int(costs[behind[-1]]))
        behind.reverse()
        for move, costs in zip(after[:-1], behind, strict=False):
            states.append(int(move[costs, states[-1]]))
        return pa.table({"piece": pieces["piece"], "behind": pa.array(behind, pa.int32()), "state": pa.array(states, pa.int32()),
                         "last": [False] * (len(behind) - 1) + [True]})

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for conv, piece, at, roles, texts, repeated, behind, state, last in zip(
                        *(c.to_pylist() for c in batch.columns), strict=True):
                    symbols, faults = read_turns(roles, texts, frozenset(repeated or ()))
                    edits, _ = best_edits(bytes(symbols), behind, state)
                    yield conv, piece, False, _steps(at, roles, texts, faults, edits, state, last)
        yield from _batches(rows(), schema, 1)

    # The beginning of the text lets turns with one number and role be dealt out too, in the order of the sort.
    pieces = stored(turns.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 40))
                    .sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(cut, cut_schema), "conversation-pieces")
    said = pieces.select("conv_id", "piece", F.posexplode("digests").alias("at", "digest")).filter("digest is not null")
    first = said.groupBy(F.col("conv_id").alias("conv"), F.col("digest").alias("said")).agg(F.min("piece").alias("first"))
    repeated = (said.join(first, F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("digest") == F.col("said")))
                .filter("piece > first").groupBy("piece").agg(F.collect_list("at").alias("repeated")))
    marked = pieces.join(repeated, "piece", "left")
    places = (marked.select("conv_id", "piece", "symbols", "repeated").mapInArrow(jump, jump_schema)
              .groupBy("conv_id").applyInArrow(place, "piece long, behind int, state int, last boolean"))
    return (marked.join(places, "piece").select("conv_id", "piece", "turns", "roles", "texts", "repeated", "behind", "state", "last")
            .mapInArrow(repair, schema))


def conversation_report(repaired: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation of ``repair_conversations``.

    ``gaps`` counts missing turn numbers between the lowest and the highest,
    ``illegal`` neighbouring turns, as given, that are no system-user,
    user-assistant or assistant-user pair.  ``audit`` holds the edits' initials
    and ``repaired`` the turns that remain, one ``role:text`` a line.
    """
    parts = (repaired.filter("not whole").groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("piece", "steps"))).alias("parts"))
             .selectExpr("conv_id", "flatten(parts.steps) as steps"))
    faults = [f"cast(size(filter(steps, s -> s.fault = '{f}')) as long) as {f}" for f in ("blank", "duplicate", "truncated")]
    return (repaired.filter("whole").select("conv_id", "steps").union(parts)
            .selectExpr("*", "array_distinct(filter(steps.turn, t -> t is not null)) as turns",
                        "transform(filter(steps, s -> s.edit != 'I'), s -> substring(s.old_role, 1, 1)) as initials")
            .selectExpr(
                "conv_id", "coalesce(array_max(turns) - array_min(turns) + 1 - size(turns), 0) as gaps", *faults,
                "cast(size(filter(zip_with(initials, slice(initials, 2, size(initials)), (a, b) -> a || b), "
                "p -> p not in ('su', 'ua', 'au'))) as long) as illegal",
                f"aggregate(steps, 0L, (n, s) -> n + case s.edit when 'D' then {DELETE} when 'I' then {INSERT} "
                f"when 'R' then {RELABEL} else 0 end + if(s.edit != 'D' and s.fault = 'truncated', {TRUNCATED}, 0)) as cost",
                "array_join(steps.edit, '') as audit",
                "array_join(transform(filter(steps, s -> s.edit != 'D'), s -> s.role || ':' || s.text), '\n') as repaired"))
