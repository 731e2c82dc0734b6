"""Runs: stretches of a text whose words recur with a fixed period.

Word ``i`` of a run of period ``q`` equals word ``i + q``, and neither neighbour
of the run extends it.  An enhanced suffix array (sorted suffixes, their ranks
and common prefixes) finds all of them.  Suffixes that share exactly ``d`` words
form an interval of ranks around a place where the common prefix is ``d`` long.
Where suffixes ``i`` and ``i + d`` lie on different sides of that place, the
``2 d`` words from ``i`` are a square, the same ``d`` words twice, that ends a
run.  Looking only at the smaller side's suffixes ``i`` and asking for the ranks
of ``i + d`` and ``i - d`` finds every such square in O(n log n) steps.  Rotating
a square to the left as far as words agree gives the whole run.

A text is handled by itself in memory, a few dozen bytes a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.batches import bounded

NO_RUNS = np.empty((0, 3), dtype=np.int64)


def _ranks(words: np.ndarray, shared: int) -> list[np.ndarray]:
    """Ranks of the stretches of 1, 2, 4, ... words from each place, up to the
    length at which all differ; none if no ``shared`` words occur twice.  Each
    ends with the rank -1 of the empty stretch."""
    rank, levels = np.append(np.unique(words, return_inverse=True)[1], -1), []
    while True:
        levels.append(rank.astype(np.int32))
        size = 1 << (len(levels) - 1)
        if rank.max() + 2 == len(rank):
            return levels if size > shared else []
        after = np.append(rank[size:], np.full(min(size, len(rank)), -1))[: len(rank) - 1]
        rank = np.append(np.unique(rank[:-1] * len(rank) + after + 1, return_inverse=True)[1], -1)


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words agree from places ``a`` and ``b`` on, or before them."""
    a, b, total = a.copy(), b.copy(), np.zeros(len(a), dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        rank, size = levels[level], 1 << level
        if back:
            same = (np.minimum(a, b) >= size) & (rank[np.maximum(a - size, 0)] == rank[np.maximum(b - size, 0)])
        else:
            same = rank[a] == rank[b]
        step = np.where(same, size, 0)
        total += step
        a += -step if back else step
        b += -step if back else step
    return total


def _sides(common: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place between two ranks, the first rank of the suffixes before it
    and the end of those after it that share as many words as the two there."""
    n = len(common)
    first, end, open_places = np.zeros(n, dtype=np.int64), np.full(n, n, dtype=np.int64), []
    for k in range(1, n):
        while open_places and common[open_places[-1]] > common[k]:
            end[open_places.pop()] = k
        first[k] = open_places[-1] if open_places else 0
        open_places.append(k)
    return first, end


def _squares(by_rank: np.ndarray, rank: np.ndarray, common: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts and periods up to ``most`` of the squares that end a run."""
    n = len(by_rank)
    first, end = _sides(common.tolist())
    at = np.flatnonzero((common > 0) & (common <= most))
    left = at - first[at] <= end[at] - at
    low, size = np.where(left, first[at], at), np.where(left, at - first[at], end[at] - at)
    other, beyond = np.where(left, at, first[at]), np.where(left, end[at], at)
    done = np.cumsum(size)
    start = 0
    while start < len(at):
        # About a million suffixes at a time, so that long texts need little memory.
        stop = max(start + 1, int(np.searchsorted(done, (done[start - 1] if start else 0) + (1 << 20), "right")))
        part = slice(start, stop)
        number = np.repeat(np.arange(start, stop), size[part])
        before = np.cumsum(size[part]) - size[part]
        i = by_rank[low[number] + np.arange(len(number)) - np.repeat(before, size[part])]
        period = common[at[number]]
        for j in (i + period, i - period):
            inside = (j >= 0) & (j < n)
            place = rank[np.where(inside, j, 0)]
            found = inside & (place >= other[number]) & (place < beyond[number])
            yield np.minimum(i, j)[found], period[found]
        start = stop


def runs_of(words: np.ndarray, length: int = 6, periods: int = 4) -> np.ndarray:
    """(start, length, smallest period) of each run of at least ``length`` words
    and ``periods`` (2 or more) times its period, by start and period.
    ``words`` are numbers, equal for equal words."""
    n = len(words)
    if n < length:
        return NO_RUNS
    # A run agrees with itself one period later in all words but that period's.
    shared = min(max(length, periods * q) - q for q in range(1, length // periods + 2))
    levels = _ranks(words, shared)
    if not levels:
        return NO_RUNS
    rank = levels[-1][:-1]
    by_rank = np.empty(n, dtype=np.int64)
    by_rank[rank] = np.arange(n)
    common = np.append(0, _common(levels, by_rank[:-1], by_rank[1:]))
    if common.max() < shared:
        return NO_RUNS
    found = [NO_RUNS]
    for start, period in _squares(by_rank, rank, common, n // periods):
        room = start >= (periods - 2) * period
        start, period = start[room], period[room]
        end = start + 2 * period
        start = start - _common(levels, start, start + period, back=True)
        long = end - start >= np.maximum(length, periods * period)
        found.append(np.stack([start, end - start, period], axis=1)[long])
    runs = np.concatenate(found)
    # A run of period q is also found with multiples of q; the smallest counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), dtype=bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, each run cut to its first period.  A word that
    any run drops is dropped."""
    if len(runs):
        steps = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
    return b" ".join(words)


def find_runs(
    docs: DataFrame, length: int = 6, periods: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its id, ``runs`` (start in words, length and
    period, by start and period) and ``collapsed``, the text's words joined by
    spaces with every run cut to its first period.

    Words are what blanks separate and compare exactly.  A NULL, empty or blank
    text has no runs and an empty ``collapsed``.  Repeated rows and ids give a
    row each; other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1):
            found, collapsed = [], []
            for text in batch.column(1).to_pylist():
                words = (text or b"").split()
                numbers: dict[bytes, int] = {}
                runs = runs_of(np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64), length, periods)
                found.append(runs)
                collapsed.append(without_repeats(words, runs))
            flat = np.concatenate(found)
            ends = np.append(0, np.cumsum([len(r) for r in found])).astype(np.int32)
            values = pa.StructArray.from_arrays([pa.array(flat[:, c]) for c in range(3)], fields=list(run_type))
            lists = pa.ListArray.from_arrays(pa.array(ends), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists, pa.array(collapsed, pa.binary())], ["id", "runs", "collapsed"])

    found = source.mapInArrow(find, f"id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed binary")
    return found.select(F.col("id").alias(id_col), "runs", F.col("collapsed").cast("string").alias("collapsed"))
