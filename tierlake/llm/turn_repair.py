"""Repair of conversations by the cheapest edits.

A conversation is in order if it is empty or has an optional system turn and
then pairs of a user's and an assistant's turn.  Edits make it so: ``K`` keeps a
turn, ``R`` gives it the role that is due, ``D`` deletes it and ``I`` inserts an
empty turn of the role that is due.  Turns that are blank or repeat an earlier
one can only be deleted; a turn that breaks off costs extra unless deleted.

The edits form a lattice: a node for each place between turns and each state of
the role pattern, an arc for each edit at its cost.  The auction algorithm finds
the distance to the end: a path grows from the start along the best arc while
its last node's price covers that arc, else the price rises and the path shrinks
by a node.  Where prices have converged, the arcs they exactly cover make up all
cheapest repairs, and the one whose letters come first is followed.

Conversations stream through in order, backwards for the prices and forwards for
the edits.  Prices are found for a stretch of turns at a time and handed to the
stretch before it, so a conversation of any length needs little memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tierlake.llm.batches import bounded

BLANKS = " \t\n\v\f\r"
START, SYSTEM, USER, ASSISTANT = range(4)
# The state after a user's or assistant's turn was added where it is due.
DUE = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The state after a kept turn, by its state before and the role's initial.
KEPT = {
    (START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER,
    (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT,
}
REROLE, DELETE, INSERT, BROKEN_OFF = 3, 4, 3, 3
COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
FAULTS = ("none", "blank", "duplicate", "truncated")
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
# Costs to complete a conversation from each state, by inserted turns.
COMPLETE = (0, 2 * INSERT, INSERT, 0)
# Turns whose prices are found together.
STRETCH = 16


def _arcs(initial: str, fault: int) -> list[list[tuple[str, int, int, int]]]:
    """For each state before a turn, the edits there in the order of their
    letters: letter, cost, whether the turn is passed, state after."""
    extra = BROKEN_OFF if fault == TRUNCATED else 0
    out = []
    for state in range(4):
        edits = [("D", DELETE, 1, state), ("I", INSERT, 0, DUE[state])]
        if fault not in (BLANK, DUPLICATE):
            if (state, initial) in KEPT:
                edits.append(("K", extra, 1, KEPT[state, initial]))
            edits.append(("R", REROLE + extra, 1, DUE[state]))
        out.append(edits)
    return out


def _auction(arcs: list[list[tuple[int, int]]], price: list[int], origins: range) -> None:
    """Raise ``price`` until it is the distance from each of ``origins`` to the
    last node.  ``arcs`` holds (cost, target) per node; at first no price may be
    above the cost of an arc and its target's price."""
    goal = len(arcs)
    for origin in origins:
        path = [origin]
        while path[-1] != goal:
            node = path[-1]
            best, target = min((cost + price[to], to) for cost, to in arcs[node])
            if price[node] == best:
                path.append(target)
            else:
                price[node] = best
                if len(path) > 1:
                    path.pop()


@lru_cache(maxsize=1 << 16)  # most stretches are like others
def cheapest_edits(turns: tuple[tuple[str, int], ...], ends: tuple[int, ...] = COMPLETE) -> tuple[list[list[str]], tuple[int, ...]]:
    """Edits of ``turns`` (initial of the role, fault), if what follows them costs
    ``ends`` from each state.  For each turn and state before it: the letters of
    the edits up to and with the turn, then the state after; of equally cheap
    ones those that come first.  Also the costs from each state before all turns."""
    edits = [_arcs(*turn) for turn in turns]
    goal = 4 * len(turns) + 4
    arcs = [
        [(cost, 4 * (i + passed) + after) for _, cost, passed, after in options]
        for i, states in enumerate(edits) for options in states
    ] + [[(cost, goal)] for cost in ends]
    # No repair costs less than each turn's cheapest edit and the cheapest end.
    price = [0] * (goal + 1)
    least = min(ends)
    for i in range(len(turns), -1, -1):
        if i < len(turns):
            least += min(cost for options in edits[i] for _, cost, passed, _ in options if passed)
        price[4 * i : 4 * i + 4] = [least] * 4
    _auction(arcs, price, range(4))
    moves: list[list[str]] = [[""] * 4 for _ in turns]
    reaches = [False] * (goal - 4) + [price[goal - 4 + s] == cost for s, cost in enumerate(ends)]
    for i in range(len(turns) - 1, -1, -1):
        # An inserted turn leads to a state with a lower price at the same place.
        for state in sorted(range(4), key=lambda s: price[4 * i + s]):
            node = 4 * i + state
            for letter, cost, passed, after in edits[i][state]:
                target = 4 * (i + passed) + after
                if reaches[target] and price[node] == cost + price[target]:
                    reaches[node] = True
                    moves[i][state] = f"{letter}{after}" if passed else letter + moves[i][after]
                    break
    return moves, tuple(price[:4])


def _priced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``moves`` to turns that come last first, each conversation together."""
    current, ends = object(), COMPLETE
    for batch in batches:
        ids, kinds = batch.column("id").to_pylist(), list(zip(batch.column("initial").to_pylist(), batch.column("fault").to_pylist()))
        moves: list[list[str]] = []
        start = 0
        while start < len(ids):
            if ids[start] != current:
                current, ends = ids[start], COMPLETE
            stop = start + 1
            while stop < min(len(ids), start + STRETCH) and ids[stop] == current:
                stop += 1
            found, ends = cheapest_edits(tuple(kinds[start:stop][::-1]), ends)
            moves += found[::-1]
            start = stop
        yield batch.append_column("moves", pa.array(moves, pa.list_(pa.string())))


def _ordered(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns with their faults and cheapest edits; each conversation is within
    one partition and in order."""
    text = lambda name: F.coalesce(F.col(name), F.lit(" "))
    rows = turns.select(
        F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), text(role_col).alias("role"), text(text_col).alias("text")
    ).repartition("id")
    copy = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    shown = F.rtrim("text", F.lit(BLANKS))
    fault = (
        F.when(shown == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
        .when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    )
    rows = rows.withColumn("copy", copy).withColumns({"fault": fault, "initial": F.left("role", F.lit(1))})
    order = ["id", "turn", "role", "text", "copy"]
    last_first = rows.sortWithinPartitions(*[F.desc_nulls_last(c) for c in order])
    kinds = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
    return last_first.mapInArrow(_priced, f"{kinds}, moves array<string>").sortWithinPartitions(*[F.asc_nulls_first(c) for c in order])


def _endings(state: int) -> list[tuple[str, str, str]]:
    """The turns (edit, role, text) inserted after the last one."""
    left = []
    while state in (SYSTEM, USER):
        state = DUE[state]
        left.append(("I", ROLES[state], ""))
    return left


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, dict | None, str, list[tuple[str, str, str]]]]:
    """Follow the edits: for each turn its conversation's id, the turn, the
    letters of the edits up to it and what they leave (edit, role, text).  Each
    conversation ends with the edits after its last turn, and None for a turn."""
    started, current, state = False, None, START

    def ending(state: int) -> tuple[str, list[tuple[str, str, str]]]:
        left = _endings(state)
        return "I" * len(left), left

    for batch in bounded(batches, "text"):
        for turn in batch.to_pylist():
            if started and turn["id"] != current:
                yield current, None, *ending(state)
                state = START
            started, current = True, turn["id"]
            *letters, after = turn["moves"][state]
            left = []
            for letter in letters[:-1]:
                state = DUE[state]
                left.append((letter, ROLES[state], ""))
            state = int(after)
            if letters[-1] == "K":
                left.append(("K", turn["role"], turn["text"]))
            elif letters[-1] == "R":
                left.append(("R", ROLES[state], turn["text"]))
            yield current, turn, "".join(letters), left
    if started:
        yield current, None, *ending(state)


def _as_table(rows: DataFrame, make: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``make``, which turns a partition's batches into tuples."""
    kinds = to_arrow_schema(rows.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = make(batches)
        while some := list(islice(found, 1000)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), kinds)], schema=kinds)

    return rows.mapInArrow(run, schema)


def repaired_turns(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The turns of the repaired conversations: id, ``place`` from 0, role, text
    and the ``edit`` that left each.  See ``repair_conversations``."""
    rows = _ordered(turns, id_col, turn_col, role_col, text_col)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        place = 0
        for conversation, turn, _, left in _followed(batches):
            for edit, role, text in left:
                yield conversation, place, role, text, edit
                place += 1
            if turn is None:
                place = 0

    kind = rows.schema["id"].dataType.simpleString()
    return _as_table(rows, write, f"id {kind}, place long, role string, text string, edit string").withColumnRenamed("id", id_col)


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: id, ``gaps`` (turn numbers missing between the
    smallest and the largest), how many turns are ``blank``, ``duplicate`` (role
    and text seen earlier) or ``truncated`` (no end mark), by the first that
    holds, ``illegal`` (neighbours whose roles cannot follow each other), the
    repair's ``cost``, its ``audit`` (the edits' letters) and ``repaired_sha256``
    of the repaired ``role:text`` lines.

    Turns go by number, those without one first, equal numbers by role and text.
    A NULL role or text counts as one space.  Turns without a conversation id
    form a conversation; other columns are not read.
    """
    rows = _ordered(turns, id_col, turn_col, role_col, text_col)

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fresh = lambda: ([0] * len(FAULTS), sha256(), bytearray())
        faults, digest, audit = fresh()
        illegal = cost = lines = distinct = 0
        least = latest = before = None
        for conversation, turn, letters, left in _followed(batches):
            audit += letters.encode()
            for _, role, text in left:
                digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                lines += 1
            cost += sum(COSTS[letter] for letter in letters)
            if turn is not None:
                faults[turn["fault"]] += 1
                cost += BROKEN_OFF if turn["fault"] == TRUNCATED and letters[-1] != "D" else 0
                illegal += before is not None and before + turn["initial"] not in ("su", "ua", "au")
                before = turn["initial"]
                if turn["turn"] is not None and turn["turn"] != latest:
                    latest, distinct = turn["turn"], distinct + 1
                    least = latest if least is None else least
                continue
            gaps = latest - least + 1 - distinct if distinct else 0
            yield conversation, gaps, *faults[1:], illegal, cost, audit.decode(), digest.hexdigest()
            faults, digest, audit = fresh()
            illegal = cost = lines = distinct = 0
            least = latest = before = None

    kind = rows.schema["id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in ("gaps", *FAULTS[1:], "illegal", "cost"))
    return _as_table(rows, report, f"id {kind}, {counts}, audit string, repaired_sha256 string").withColumnRenamed("id", id_col)
