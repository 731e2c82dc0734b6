"""Near-duplicates by SimHash fingerprints within a few bits of each other.

A text's fingerprint has a bit set where more than half of its shingles' hashes
have it, so texts that share most shingles differ in few bits.

Links are found by the general pigeonhole principle.  The 64 bits are split
into partitions, bits that agree with each other in the same one.  Partition i
gets its own threshold t(i); if the thresholds sum to ``distance - partitions
+ 1``, two fingerprints within ``distance`` bits differ in at most t(i) bits of
some partition i.  A partition at -1 is not searched at all.  Dynamic
programming chooses the thresholds for which the fewest candidates are
expected, from counts over all fingerprints.  Fingerprints then probe the other
values of a partition within its threshold, and the whole fingerprints are
compared.

Equal fingerprints are one node.  Where more fingerprints meet at a value than
are worth comparing with each other, the principle is applied again to the bits
outside that partition: split into one part more than bits may differ, one part
agrees in full.  That goes on until few meet at each value.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.llm.batches import bounded, free_names, keep, one_of_equal, row_key
from tierlake.llm.components import connected_components

BITS = 64
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
PLACES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash over XXH64 (seed 42) of the lower-cased text's runs of
    ``shingle`` words, repeats included.  A shorter text is one shingle; a text
    without words has the fingerprint 0."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxh64_intdigest(run, 42) for run in map(b" ".join, runs)], dtype="<u8")
    # Bits are counted through the 256 values of each of the eight bytes.
    values = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + PLACES).ravel(), minlength=2048)
    ones = (values.reshape(8, 256) @ BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fp`` (as a signed number) of every row; NULL is an empty text."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1):
            found = np.array([fingerprint(t, shingle) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fp"])

    return source.mapInArrow(run, f"id {kind}, fp long")


def _agreement(nodes: DataFrame) -> np.ndarray:
    """For each pair of bits, how often both are set, over all fingerprints."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS), dtype=np.int64)
        for batch in batches:
            fps = batch.column(0).to_numpy().astype("<i8")
            bits = np.unpackbits(fps.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(range(BITS * BITS), pa.int32()), pa.array(both.ravel())], ["cell", "n"])

    out = np.zeros(BITS * BITS)
    for row in nodes.select("fp").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect():
        out[row[0]] = row[1]
    return out.reshape(BITS, BITS)


def group_bits(both: np.ndarray, n: int, parts: int) -> list[list[int]]:
    """Split the bits into ``parts`` partitions of equal size, each grown from
    one bit by those that correlate most with the ones already in it."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    free, groups = list(range(BITS)), []
    for part in range(parts):
        group = [free.pop(0)]
        while len(group) < (BITS * (part + 1)) // parts - (BITS * part) // parts:
            group.append(free.pop(int(np.argmax(related[np.ix_(group, free)].sum(0)))))
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], total: int) -> list[int]:
    """Thresholds from -1 on that sum to ``total`` at the least summed cost;
    ``costs[i][t + 1]`` is partition i's cost at threshold t."""
    best = {0: (0.0, [])}
    for cost in costs:
        after: dict[int, tuple[float, list[int]]] = {}
        for used, (spent, chosen) in best.items():
            for t, more in enumerate(cost, -1):
                option = (spent + more, [*chosen, t])
                after[used + t] = min(after.get(used + t, option), option)
        best = after
    return best[total][1]


def _mask(bits: list[int]) -> int:
    """The number with ``bits`` set, as a signed 64-bit one."""
    return int(np.array([sum(1 << b for b in bits)], dtype=np.uint64).view(np.int64)[0])


def _thresholds(nodes: DataFrame, groups: list[list[int]], both: np.ndarray, n: int, distance: int) -> list[int]:
    """Thresholds for the fewest expected candidates.

    The pairs that agree in a whole partition are counted exactly.  For pairs
    that differ in one more bit the count is scaled by how much likelier two
    fingerprints agree in a bit than differ in it.
    """
    values = F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_mask(g))).alias("value"))
        for i, g in enumerate(groups)
    ]))
    sizes = nodes.select(values.alias("x")).groupBy("x.part", "x.value").agg(F.count(F.lit(1)).cast("double").alias("n"))
    pairs = dict(sizes.groupBy("part").agg(F.sum(F.col("n") * F.col("n"))).collect())
    p = np.diag(both) / max(n, 1)
    agree = p * p + (1 - p) ** 2
    costs = []
    for i, group in enumerate(groups):
        differ = float(np.mean((1 - agree[group]) / agree[group]))
        at, total = [0.0], 0.0
        for t in range(distance + 1):
            probes = comb(len(group), t)
            total += probes * (n + pairs.get(i, 0.0) * differ**t)
            at.append(total)
        costs.append(at)
    return allocate(costs, distance - len(groups) + 1)


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks of all sets of up to ``most`` of ``bits``."""
    sets = [[]]
    for b in bits:
        sets += [[*s, b] for s in sets if len(s) < most]
    return [_mask(s) for s in sets]


def _apart(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _links_in_crowds(meeting: DataFrame, distance: int) -> DataFrame:
    """Pairs within ``distance`` of the fingerprints ``v`` that meet at the same
    ``value``, where they have all but the bits ``free`` in common."""
    found = None
    while True:
        masks = [row[0] for row in meeting.select("free").distinct().collect()]
        pieces = []
        for mask in masks:
            bits = [b for b in range(BITS) if mask >> b & 1]
            parts = [_mask(bits[i :: distance + 1]) for i in range(distance + 1)]
            pieces += [(mask, part, mask ^ part) for part in parts]
        pieces = meeting.sparkSession.createDataFrame(pieces, "free long, part long, rest long")
        meeting = meeting.join(F.broadcast(pieces), "free").select(
            "v", F.col("rest").alias("free"), F.xxhash64("value", "part", F.col("v").bitwiseAND(F.col("part"))).alias("value")
        )
        sizes = meeting.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        meeting = keep(meeting.join(sizes, "value"), "fingerprints")
        # With so few bits left there is nothing to split any more.
        many = (F.col("n") > BITS) & (F.bit_count("free") > distance)
        few = meeting.where(~many)
        near = few.join(few.select("value", F.col("v").alias("u")), "value")
        near = near.where((F.col("u") < F.col("v")) & (_apart("u", "v") <= distance)).select("u", "v")
        found = near if found is None else found.unionByName(near)
        meeting = meeting.where(many).select("v", "free", "value")
        if meeting.isEmpty():
            return found


def links_within(nodes: DataFrame, distance: int = 2) -> DataFrame:
    """Pairs (``u``, ``v``) of distinct fingerprints ``fp`` that differ in at
    most ``distance`` bits."""
    n = nodes.count()
    parts = min(distance + 2, max(2, round(BITS / max(1.0, log2(n + 1)))))
    both = _agreement(nodes)
    groups = group_bits(both, n, parts)
    thresholds = _thresholds(nodes, groups, both, n, distance)
    stored = F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_mask(groups[i]))).alias("value"))
        for i, t in enumerate(thresholds) if t >= 0
    ]))
    index = nodes.select("fp", stored.alias("x")).select("fp", "x.*")
    sizes = index.groupBy("part", "value").agg(F.count(F.lit(1)).alias("n"))
    crowded = keep(sizes.filter(F.col("n") > BITS).select("part", "value"), "fingerprints")
    probes = F.explode(F.array(*[
        F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(_mask(groups[i]))).bitwiseXOR(F.lit(m)).alias("value"))
        for i, t in enumerate(thresholds) if t >= 0 for m in _flips(groups[i], t)
    ]))
    probing = nodes.select(F.col("fp").alias("v"), probes.alias("x")).select("v", "x.*")
    near = (
        probing.join(index.join(crowded, ["part", "value"], "left_anti").withColumnRenamed("fp", "u"), ["part", "value"])
        .filter((F.col("u") != F.col("v")) & (_apart("u", "v") <= distance))
        .select("u", "v")
    )
    if crowded.isEmpty():
        return near
    free = F.array(*[F.lit(_mask([b for b in range(BITS) if b not in group])) for group in groups])
    meeting = probing.join(crowded, ["part", "value"], "left_semi").select("v", free[F.col("part")].alias("free"), F.xxhash64("part", "value").alias("value"))
    return near.unionByName(_links_in_crowds(meeting, distance))


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id among the documents it is linked with,
    directly or through others, itself included.

    Texts without words (NULL, empty, blank) have the fingerprint 0 and are
    linked as any other.  A NULL id is never a component's; repeated rows give
    repeated results; other columns are not read.
    """
    found = keep(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    nodes = keep(found.groupBy("fp").agg(F.min("id").alias("first")), "fingerprints")
    roots = connected_components(links_within(nodes.select("fp"), distance))
    member = nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = member.groupBy("root").agg(F.min("first").alias("component_id"))
    components = keep(member.join(least, "root").select("fp", "component_id"), "fingerprints")
    return found.join(components, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row of ``docs`` for each component of near-duplicates: one with the
    smallest id, or without an id if none has any."""
    (key,) = free_names(docs, "key")
    keyed = docs.withColumn(key, row_key(docs, id_col))
    found = near_duplicates(keyed, shingle, distance, key, text_col)
    chosen = F.col(key) == F.col("component_id")
    # Rows with the same key have the same text, so they share a component.
    marks = found.groupBy(key, chosen.alias("chosen")).agg(F.count(F.lit(1)).alias("n"))
    marks = keep(marks.filter(~F.col("chosen") | (F.col("n") > 1)).select(key, "chosen"), "fingerprints")
    rest = keyed.join(marks.filter(~F.col("chosen")).select(key), key, "left_anti")
    return one_of_equal(rest, marks.filter("chosen").select(key), key).select(*docs.columns)
