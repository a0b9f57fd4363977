"""Repair of broken conversations by the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user's and
an assistant's turn.  Turns that are blank or repeat an earlier one must go;
others may be kept, given another role or deleted, and empty turns may be
inserted.  The cheapest edits are found by dynamic programming over the four
states such a conversation can be in.

What an edit costs depends only on a turn's symbol: its role and whether it is
faulty.  Equal consecutive symbols form a run, and a run is one (min, +) matrix
product with a power of the symbol's transition matrix, put together from powers
of two that are kept.  Going back over the runs gives the cost of everything
that follows; going forth then tells the edits, halving each run in turn.

Texts stay out of this: only symbols and digests of texts are sorted for it.  The
repaired texts are then written as a stream in order, so that memory does not grow
with the texts of a conversation, but only with its list of edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trialscope.executors import send_package
from trialscope.llm.columns import WHITE_SPACE

REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
NEVER = 1 << 60
#: States by the role of the last turn: none yet, system, user, assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: A conversation may end in these.
COMPLETE = (START, ASSISTANT)
#: The only role that may be given or inserted in a state, as the state that it leads to.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: The symbol of a turn that must go.  Others are the initial of their role, in capitals if the text is cut short.
FAULTY = "-"
ROWS = 4096

Vector = tuple[int, int, int, int]


def kept_state(symbol: str, state: int) -> int | None:
    """The state after a turn of this symbol is kept, None where it may not be."""
    role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(symbol.lower())
    if role == SYSTEM:
        return SYSTEM if state == START else None
    return role if role == NEXT[state] else None


def turn_edits(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """``edit, cost, state after it`` of all ways to deal with one turn."""
    edits = [("D", DELETE, state)]
    if symbol != FAULTY:
        extra = TRUNCATED * symbol.isupper()
        kept = kept_state(symbol, state)
        edits += [("K", extra, kept)] * (kept is not None) + [("R", REROLE + extra, NEXT[state])]
    return edits


def inserted(after: Vector) -> Vector:
    """The lowest cost to go from each state if turns may be inserted first."""
    best = list(after)
    for _ in STATES:
        best = [min(best[s], INSERT + best[NEXT[s]]) for s in STATES]
    return tuple(best)


@lru_cache(maxsize=None)
def power(symbol: str, doublings: int) -> tuple[Vector, ...]:
    """Costs from state to state over 2 to the power of ``doublings`` turns of one symbol.

    There are few symbols, and no more doublings than a row number has bits.
    """
    if not doublings:
        columns = []
        for goal in STATES:
            after = [0 if s == goal else NEVER for s in STATES]
            columns.append(inserted(tuple(min(cost + after[to] for _, cost, to in turn_edits(symbol, s)) for s in STATES)))
        return tuple(zip(*columns))
    half = power(symbol, doublings - 1)
    return tuple(tuple(min(NEVER, *(half[s][m] + half[m][t] for m in STATES)) for t in STATES) for s in STATES)


def before(symbol: str, turns: int, after: Vector) -> Vector:
    """The cost to go from each state before so many turns of one symbol, from those after them."""
    doublings = 0
    while turns:
        if turns & 1:
            costs = power(symbol, doublings)
            after = tuple(min(NEVER, *(costs[s][t] + after[t] for t in STATES)) for s in STATES)
        turns, doublings = turns >> 1, doublings + 1
    return after


def unroll(symbol: str, turns: int, state: int, after: Vector, edits: list[str]) -> int:
    """Appends the cheapest edits of a run, the first in the alphabet among equals, and returns the state after it."""
    if turns > 1:
        first = 1 << (turns - 1).bit_length() - 1
        state = unroll(symbol, first, state, before(symbol, turns - first, after), edits)
        return unroll(symbol, turns - first, state, after, edits)
    costs = before(symbol, 1, after)
    while True:
        options = turn_edits(symbol, state)
        for edit, cost, to in sorted([*options, ("I", INSERT, NEXT[state])]):
            left = costs[to] if edit == "I" else after[to]
            if cost + left == costs[state]:
                break
        edits.append(edit)
        state = to
        if edit != "I":
            return state


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """The lowest cost of repairing a conversation, and its edits in order.

    ``runs`` holds symbols and how often each comes in a row.  ``K`` keeps a turn,
    ``R`` gives it the role that fits, ``D`` deletes it and ``I`` inserts one.
    """
    end = inserted(tuple(0 if s in COMPLETE else NEVER for s in STATES))
    costs = [end]
    for symbol, turns in reversed(runs):
        costs.append(before(symbol, turns, costs[-1]))
    state, edits = START, []
    for place, (symbol, turns) in enumerate(runs):
        state = unroll(symbol, turns, state, costs[-2 - place], edits)
    while state not in COMPLETE:
        edits.append("I")
        state = NEXT[state]
    return costs[-1][START], "".join(edits)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield from zip(*(column.to_pylist() for column in batch.slice(start, ROWS).columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of at most ``ROWS`` rows and about 16 million characters in their last column."""
    held, characters = [], 0
    for row in rows:
        held.append(row)
        characters += len(row[-1] or "")
        if len(held) == ROWS or characters > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, characters = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _result(turns: DataFrame, columns: str) -> StructType:
    """``conv_id`` as in ``turns``, and further columns."""
    return StructType([turns.schema["conv_id"], *StructType.fromDDL(columns)])


def _turns(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))


#: Turns without a number come first, as Spark sorts nulls; those of one number have a fixed order too.
ORDER = ("turn", "role", "digest")


def audit(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): its faults and how to repair them.

    ``gaps`` counts missing turn numbers.  ``blank``, ``duplicate`` and ``truncated``
    count turns without any text, turns whose role and text came before, and turns that
    do not end like a sentence; each turn has at most one fault.  ``illegal`` counts
    neighbours whose roles don't follow each other.  ``cost`` and ``edits`` are those of
    the cheapest repair (see ``cheapest_edits``).

    A null role or text counts as empty, turns without a number come first, and a null
    ``conv_id`` is a conversation of its own.  Equal rows count as duplicates.
    """
    send_package(turns.sparkSession)
    bare = F.btrim("text", F.lit(WHITE_SPACE))
    small = _turns(turns).select("conv_id", "turn", "role", "digest", F.when(bare == "", "b").when(
        ~F.right(bare, F.lit(1)).isin(".", "!", "?"), "t").otherwise("").alias("fault"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    symbols = small.repartition("conv_id").withColumn("fault", F.when((F.col("fault") != "b") & seen, "d").otherwise(F.col("fault")))
    symbols = symbols.sortWithinPartitions("conv_id", *ORDER).select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")
    result = _result(turns, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string")
    schema = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((_audited(conv_id, own) for conv_id, own in groupby(_rows(batches), itemgetter(0))), schema)

    return symbols.mapInArrow(run, result)


def _audited(conv_id: object, turns: Iterator[tuple]) -> tuple:
    """The audit of one conversation from its ``conv_id, turn, initial, fault`` in order."""
    lowest = highest = last_turn = last = None
    different = illegal = 0
    faults = {"b": 0, "d": 0, "t": 0, "": 0}
    runs: list[list] = []
    for _, turn, initial, fault in turns:
        if turn is not None:
            lowest, highest = turn if lowest is None else lowest, turn
            different += turn != last_turn
            last_turn = turn
        illegal += last is not None and last + initial not in ("su", "ua", "au")
        last = initial
        faults[fault] += 1
        known = initial if initial in ("s", "u", "a") else "x"
        symbol = FAULTY if fault in ("b", "d") else known.upper() if fault else known
        if runs and runs[-1][0] == symbol:
            runs[-1][1] += 1
        else:
            runs.append([symbol, 1])
    gaps = 0 if lowest is None else highest - lowest + 1 - different
    return conv_id, gaps, faults["b"], faults["d"], faults["t"], illegal, *cheapest_edits(runs)


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations as ``conv_id, place, role, text``, from ``turns`` and what ``audit`` said of them.

    Places count from 0.  Each conversation comes in one piece and in order.
    Conversations without an audit are left out.
    """
    send_package(turns.sparkSession)
    # A conversation's edits come as a row before its turns.
    edits = audits.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.col("edits").alias("text"), F.lit(None).cast("binary").alias("digest"))
    both = edits.unionByName(_turns(turns).withColumn("part", F.lit(1))).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", "part", *ORDER).select("conv_id", "part", "role", "text")

    result = _result(turns, "place long, role string, text string")
    schema = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((row for _, own in groupby(_rows(batches), itemgetter(0)) for row in _edited(own)), schema)

    return ordered.mapInArrow(run, result)


def _edited(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The turns that one conversation's edits leave, from a row with these edits and the old turns."""
    conv_id, part, _, edits = next(rows)
    if part:
        return
    state, place = START, 0
    for edit in edits:
        if edit == "I":
            role, text = ROLES[NEXT[state]], ""
        else:
            _, _, role, text = next(rows)
            if edit == "D":
                continue
            role = ROLES[NEXT[state]] if edit == "R" else role
        state = SYSTEM if edit == "K" and role.startswith("s") else NEXT[state]
        yield conv_id, place, role, text
        place += 1


def digests(conversations: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines, as ``repaired`` returns them: whole and in order."""
    result = _result(conversations, "sha256 string")
    schema = to_arrow_schema(result)

    def digest(turns: Iterator[tuple]) -> str:
        whole = hashlib.sha256()
        for _, place, role, text in turns:
            whole.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
        return whole.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(((conv_id, digest(own)) for conv_id, own in groupby(_rows(batches), itemgetter(0))), schema)

    return conversations.mapInArrow(run, result)
