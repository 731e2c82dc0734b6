"""Sources mixed to target weights, exactly and without replacement.

Each source's documents form one stream of words in the order of their ids,
cut into blocks of equal length.  A target above the source's size takes the
stream as a whole as often as it fits; the rest of the target comes from
blocks at the front of a random permutation of the source's blocks, the last of
them cut short so that the target is met to the word.

The blocks drawn from all sources are dealt to output shards by a splitting
tree: a node's blocks per source are split between its two halves by a draw
from the multivariate hypergeometric distribution, down to single shards.  A
shard's counts then add up to the quotas exactly, and vary as they would if all
blocks had been shuffled together.  Each shard owns its own stretch of every
source's permutation, so shards are disjoint, and is shuffled locally.

A document travels with the block of its first word taken and is only cut where
its source's last, partial pass ends at a block.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.batches import bounded, free_names, keep, one_of_equal, row_key

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# The hypergeometric draws take fewer than this many blocks.
MOST_BLOCKS = 10**9
# Every task gets a number per source and shard.
MOST_SHARDS = 1 << 16


def share_out(sizes: Sequence[int], weights: Sequence[float], most_copies: float = 3.0) -> list[float]:
    """Targets that share ``sum(sizes)`` by ``weights``, none above
    ``most_copies`` times its size: what is above is shared among the others
    by weight, until none is."""
    targets, full, left = [0.0] * len(sizes), set(), float(sum(sizes))
    while True:
        weight = sum(w for i, w in enumerate(weights) if i not in full)
        over = [i for i, w in enumerate(weights) if i not in full and left * w / weight > most_copies * sizes[i]]
        if not over:
            return [t if i in full else left * weights[i] / weight for i, t in enumerate(targets)]
        for i in over:
            targets[i] = most_copies * sizes[i]
            full.add(i)
            left -= targets[i]


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """Places of ``numbers`` in a permutation of 0 to ``n - 1`` given by
    ``key``: a Feistel network, applied until the result is below ``n``."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(1, 1 << 62, 4, dtype=np.uint64) | np.uint64(1)
    out = numbers.astype(np.uint64)
    again = np.ones(len(out), dtype=bool)
    while again.any():
        high, low = out[again] >> np.uint64(half), out[again] & mask
        for k in keys:
            mixed = (low + k) * np.uint64(0x9E3779B97F4A7C15)
            high, low = low, high ^ ((mixed ^ (mixed >> np.uint64(29))) * k >> np.uint64(40) & mask)
        out[again] = high << np.uint64(half) | low
        again = out >= np.uint64(n)
    return out.astype(np.int64)


def split_quotas(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) in each shard (rows)."""
    out = np.zeros((shards, len(quotas)), dtype=np.int64)
    nodes = [(0, shards, np.array(quotas, dtype=np.int64))]
    while nodes:
        first, end, counts = nodes.pop()
        if end - first == 1:
            out[first] = counts
            continue
        middle = (first + end) // 2
        size = int(counts.sum()) * (middle - first) // (end - first)
        rng = np.random.default_rng((seed, first, end))
        left = rng.multivariate_hypergeometric(counts, size, method="marginals")
        nodes += [(first, middle, left), (middle, end, counts - left)]
    return out


@dataclass
class SourcePlan:
    """What is taken of one source: ``copies`` of all its words, then
    ``blocks`` of the permutation and ``rest`` words of the next one."""

    words: int
    block: int
    target: float
    key: int

    def __post_init__(self):
        self.count = -(-self.words // self.block)
        self.copies, rest = divmod(round(self.target), self.words) if self.words else (0, 0)
        # The stream's last block may be shorter than the others.
        missing = self.count * self.block - self.words
        short = int(permute(np.array([self.count - 1]), self.count, self.key)[0]) if self.count else 0
        self.blocks = rest // self.block
        if short <= self.blocks:
            self.blocks = max(self.blocks, (rest + missing) // self.block)
        self.rest = rest - self.blocks * self.block + (missing if short < self.blocks else 0)
        self.draws = self.copies * self.count + self.blocks + (self.rest > 0)

    def taken(self, block: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Permuted places of blocks and the words taken from their fronts."""
        place = permute(block, self.count, self.key) if self.count else block
        return place, np.where(place < self.blocks, self.block, np.where(place == self.blocks, self.rest, 0))


PART = "struct<copy: int, shard: int, ranges: array<struct<start: long, words: long>>>"
RANGE = pa.struct([("start", pa.int64()), ("words", pa.int64())])
ARROW_PART = pa.struct([("copy", pa.int32()), ("shard", pa.int32()), ("ranges", pa.list_(RANGE))])


def document_parts(
    start: int, size: int, plan: SourcePlan, firsts: list[int], places: list[int], fronts: list[int]
) -> tuple[int, list[dict]]:
    """Words taken from a document that lies at ``start`` of its source's
    stream, and a part for each time it is taken (without ranges: as a whole).

    ``firsts`` are the numbers of the shards' first draws from the source;
    ``places`` and ``fronts`` are what ``plan.taken`` says of its blocks.
    """
    part = lambda draw, ranges: {"copy": draw // plan.count, "shard": bisect_right(firsts, draw) - 1, "ranges": ranges}
    parts = [part(copy * plan.count + places[0], None) for copy in range(plan.copies)]
    ranges: list[dict] = []
    first = -1
    for block, (place, front) in enumerate(zip(places, fronts), start // plan.block):
        begin = max(block * plan.block, start) - start
        end = min(block * plan.block + front, start + size) - start
        if end > begin:
            first = place if first < 0 else first
            if ranges and ranges[-1]["start"] + ranges[-1]["words"] == begin:
                ranges[-1]["words"] += end - begin
            else:
                ranges.append({"start": begin, "words": end - begin})
    taken = sum(r["words"] for r in ranges)
    if taken:
        parts.append(part(plan.copies * plan.count + first, ranges if taken < size else None))
    return plan.copies * size + taken, parts


def batch_parts(
    sources: np.ndarray, starts: np.ndarray, sizes: np.ndarray, plans: list[SourcePlan], firsts: np.ndarray
) -> tuple[list[int], list[list[dict]]]:
    """``document_parts`` of many documents; those without words have none."""
    taken, parts = [0] * len(sizes), [[] for _ in sizes]
    for s in np.unique(sources):
        plan, rows = plans[s], np.flatnonzero((sources == s) & (sizes > 0))
        if not len(rows):
            continue
        low, high = starts[rows] // plan.block, (starts[rows] + sizes[rows] - 1) // plan.block
        ends = np.cumsum(high - low + 1)
        blocks = np.arange(ends[-1]) + np.repeat(high + 1 - ends, high - low + 1)
        places, fronts = (x.tolist() for x in plan.taken(blocks))
        shard_starts, begin = firsts[:, s].tolist(), 0
        for row, end in zip(rows.tolist(), ends.tolist()):
            taken[row], parts[row] = document_parts(
                int(starts[row]), int(sizes[row]), plan, shard_starts, places[begin:end], fronts[begin:end]
            )
            begin = end
    return taken, parts


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_copies: float = 3.0, block_words: int = 512,
    shard_words: int = 1 << 18, seed: int = 17,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """One row per document: its id, ``size`` in words, ``source_size``,
    ``target`` (its source's), ``taken`` (words the mix takes, repeats counted),
    ``parts``: for each time it is taken the shard, and the ranges of its
    words unless it is taken as a whole; and ``row``, the row's ``row_key``.

    Sources in code-point order, NULL last, take ``weights`` in turn.  A NULL or
    empty text has no words and is not taken.  The result depends on the rows
    and ``seed`` alone, not on their order.  Rows that repeat an id are taken
    row by row.
    """
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]++")).cast("long")
    source = F.col(source_col).cast("string")
    row = row_key(docs, id_col).alias("row")
    sizes = keep(docs.select(F.col(id_col).alias("id"), source.alias("source"), size.alias("size"), row), "sizes")
    # One row per source: a mix names its sources, so they are few.
    totals = {r.source: int(r.words) for r in sizes.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    words = [totals[s] for s in names]
    targets = share_out(words, [weights[i % len(weights)] for i in range(len(names))], most_copies) if sum(words) else [0.0] * len(words)
    block = max(block_words, -(-4 * sum(words) // MOST_BLOCKS))
    plans = [SourcePlan(w, block, t, seed + i) for i, (w, t) in enumerate(zip(words, targets))]
    shards = min(MOST_SHARDS, max(1, -(-sum(words) // shard_words)))
    dealt = split_quotas([p.draws for p in plans], shards, seed) if plans else np.zeros((1, 0), dtype=np.int64)
    firsts = np.cumsum(dealt, axis=0) - dealt
    number = {s: i for i, s in enumerate(names)}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Starts of documents in their source's stream within this task."""
        at = [0] * len(plans)
        for batch in batches:
            starts, numbers = [], [number[s] for s in batch.column(1).to_pylist()]
            for s, n in zip(numbers, batch.column(2).to_pylist()):
                starts.append(at[s])
                at[s] += n
            columns = [batch.column(0), pa.array(numbers, pa.int32()), batch.column(2), pa.array(starts, pa.int64()), batch.column(3)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "source", "size", "start", "row"])

    kind, key = (sizes.schema[c].dataType.simpleString() for c in ("id", "row"))
    ordered = sizes.repartitionByRange("source", "id", "size", "row").sortWithinPartitions("source", "id", "size", "row")
    placed = ordered.mapInArrow(place, f"id {kind}, source int, size long, start long, row {key}")
    placed = keep(placed.withColumn("task", F.spark_partition_id()), "sizes")
    # A task's documents follow those of the tasks before it.
    before = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = placed.groupBy("source", "task").agg(F.sum("size").alias("words"))
    tasks = tasks.select("source", "task", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    streams = placed.join(tasks, ["source", "task"]).select("id", "source", "size", (F.col("start") + F.col("before")).alias("start"), "row")

    def take(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, sources, lengths, starts, rows = batch.columns
            numbers = sources.to_pylist()
            taken, parts = batch_parts(*(x.to_numpy() for x in (sources, starts, lengths)), plans, firsts)
            yield pa.RecordBatch.from_arrays(
                [ids, lengths, pa.array([words[s] for s in numbers], pa.int64()), pa.array([targets[s] for s in numbers], pa.float64()),
                 pa.array(taken, pa.int64()), pa.array(parts, pa.list_(ARROW_PART)), rows],
                ["id", "size", "source_size", "target", "taken", "parts", "row"],
            )

    mixed = streams.mapInArrow(take, f"id {kind}, size long, source_size long, target double, taken long, parts array<{PART}>, row {key}")
    return mixed.withColumnRenamed("id", id_col)


def cut_words(text: str, ranges: list[dict]) -> str:
    """The stretches of ``text`` that hold ``ranges`` of its words, one per line."""
    spans = [m.span() for m in WORD.finditer(text)]
    return "\n".join(text[spans[r["start"]][0] : spans[r["start"] + r["words"] - 1][1]] for r in ranges)


def mixed_documents(
    docs: DataFrame, mixed: DataFrame, seed: int = 17, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The training mix: a row of ``docs`` for each part in ``mixed``, with the
    words taken as its text, shard by shard and shuffled within each.

    ``mixed`` comes from the same ``docs``, and every row gets its own parts.
    Rows equal in all columns are one row here that gets the parts of all.
    """
    key, part, *added = free_names(docs, "key", "part", "shard", "place", "ranges")
    planned = keep(mixed.filter(F.size("parts") > 0).select(F.col("row").alias(key), "parts"), "parts")
    repeated = planned.groupBy(key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select(key)
    parts = planned.select(key, F.explode("parts").alias(part))
    order = F.xxhash64(F.lit(seed), key, f"{part}.copy")
    parts = parts.select(key, F.col(f"{part}.shard").alias(added[0]), order.alias(added[1]), F.col(f"{part}.ranges").alias(added[2]))
    keyed = docs.withColumn(key, row_key(docs, id_col))
    joined = one_of_equal(keyed, keep(repeated, "parts"), key).join(parts, key).select(*docs.columns, *added)
    at, ranges = docs.columns.index(text_col), len(docs.columns) + 2

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, at):
            taken = zip(batch.column(at).to_pylist(), batch.column(ranges).to_pylist())
            columns = batch.columns
            columns[at] = pa.array([cut_words(t, r) if r else t for t, r in taken], columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    mix = joined.mapInArrow(cut, joined.schema).repartition(added[0]).sortWithinPartitions(*added)
    return mix.select(*docs.columns)
