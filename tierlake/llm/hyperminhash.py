"""Near-duplicates by the share of common shingles, searched with HyperMinHash.

A document is the set of its distinct word shingles.  Its sketch spreads their
hashes over buckets and keeps the smallest of each in 16 bits: the number of
leading zeros and ten bits after them.  A bucket that stays empty takes over
that of another, in an order fixed for each bucket, so that short texts compare
like long ones.  Two sets agree in a register about as often as in a shingle.
Four registers form a band; sets that agree in a band are candidates.  At a
similarity of 0.85, two sets share none of 24 bands once in 50 million times.

Candidates with a common band may be very many, so they are not compared with
each other but with one of them, the centre: the one that shares bands with the
most.  The members' differences from the centre then decide about all pairs.
Members linked to the centre are connected already.  Any other member can only be
linked to one that differs from the centre in the same way for the most part, so
the two have a difference in common, among the rarest of each.  Only such pairs go on: to an estimate from
their sketches, corrected for registers equal by chance, and then to the
comparison of the whole sets, which alone makes a link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlake.llm.batches import bounded, keep
from tierlake.llm.components import connected_components

REGISTERS, LANES = 96, 4
MANTISSA = 10
ZEROS = 58  # bits of a hash once its bucket is taken out


def shingle_hashes(text: bytes, shingle: int = 3) -> np.ndarray:
    """Sorted XXH64 hashes of the lower-cased text's distinct runs of ``shingle``
    words; a shorter text is one run, a text without words has none."""
    from xxhash import xxh64_intdigest

    words = text.lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    return np.unique(np.array([xxh64_intdigest(run) for run in map(b" ".join, runs)], dtype=np.uint64))


def _stand_ins() -> np.ndarray:
    """For each bucket, the places of all buckets in the order in which it looks
    for one that is not empty."""
    from xxhash import xxh64_intdigest

    draws = np.array([[xxh64_intdigest(f"{i} {j}") for j in range(REGISTERS)] for i in range(REGISTERS)], dtype=np.uint64)
    return draws.argsort(axis=1).argsort(axis=1)


def registers(hashes: np.ndarray, stand_ins: np.ndarray) -> np.ndarray:
    """The sketch of a set of at least one hash."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max)
    bucket = (hashes % np.uint64(REGISTERS)).astype(np.int64)
    np.minimum.at(least, bucket, hashes // np.uint64(REGISTERS))
    filled = np.unique(bucket)
    fraction, size = np.frexp(np.maximum(least[filled], 1).astype(np.float64))
    out = np.empty(REGISTERS, dtype="<u2")
    out[filled] = ((ZEROS - size) << MANTISSA) + ((2 * fraction - 1) * (1 << MANTISSA)).astype(np.int64)
    if len(filled) < REGISTERS:
        empty = np.setdiff1d(np.arange(REGISTERS), filled)
        out[empty] = out[filled[stand_ins[np.ix_(empty, filled)].argmin(axis=1)]]
    return out


def chance_agreement(sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How likely a register of two sets without a common shingle agrees, by
    their sizes: both have as many zeros, then the same bits."""
    edges = 2.0 ** -np.arange(ZEROS + 1)

    def zeros(n: np.ndarray) -> np.ndarray:
        above = np.exp(-np.maximum(n[:, None] / REGISTERS, 1) * edges)
        return above[:, 1:] - above[:, :-1]

    return (zeros(sizes) * zeros(others)).sum(axis=1) / (1 << MANTISSA)


def estimated_similarity(a: np.ndarray, b: np.ndarray, sizes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Share of common shingles of pairs of sketches, corrected for registers
    that agree by chance."""
    chance = chance_agreement(sizes, others)
    return ((a == b).mean(axis=1) - chance) / (1 - chance)


def sketches(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """``id``, ``text_key``, ``n`` (distinct shingles), ``set_key`` (equal for
    equal sets) and ``bands`` of every row; the last two are NULL for no shingle."""
    text = F.col(text_col)
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        stand_ins = _stand_ins()
        for batch in bounded(batches, "text"):
            n, keys, bands = [], [], []
            for text in batch.column("text").to_pylist():
                hashes = shingle_hashes(text or b"", shingle)
                n.append(len(hashes))
                keys.append(xxh3_128_digest(hashes.tobytes()) if n[-1] else None)
                bands.append(registers(hashes, stand_ins).view("<i8") if n[-1] else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_key"), pa.array(n, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "text_key", "n", "set_key", "bands"],
            )

    return source.mapInArrow(run, f"id {kind}, text_key long, n long, set_key binary, bands array<long>")


def _shingle_sets(docs: DataFrame, wanted: DataFrame, shingle: int, text_col: str) -> DataFrame:
    """``set_key``, ``n`` and the hashes of the texts whose ``text_key`` is wanted."""
    texts = docs.select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).cast("binary").alias("text"))
    texts = texts.join(wanted, "text_key", "left_semi").groupBy("text_key").agg(F.first("text").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        for batch in bounded(batches, "text"):
            sets = [shingle_hashes(text, shingle) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()), pa.array(list(map(len, sets)), pa.int64()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["set_key", "n", "hashes"],
            )

    return texts.select("text").mapInArrow(run, "set_key binary, n long, hashes array<long>")


def _stars(nodes: DataFrame) -> DataFrame:
    """(``centre``, ``set_key``): each set that shares a band with others, with the
    one among them that shares bands with the most."""
    bands = nodes.select("set_key", F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("band", "value").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    bands = keep(bands.join(shared, ["band", "value"]), "bands")
    weights = bands.groupBy("set_key").agg(F.sum("members").alias("weight"))
    centre = F.max(F.struct("weight", "set_key"))["set_key"]
    centres = bands.join(weights, "set_key").groupBy("band", "value").agg(centre.alias("centre"))
    return bands.join(centres, ["band", "value"]).where("centre != set_key").select("centre", "set_key").distinct()


def _differences(stars: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Each star's member with the ``shingles`` that it and the centre do not
    share, their number (``apart``) and whether the two are linked."""
    named = lambda suffix: sets.select(*[F.col(c).alias(c + suffix) for c in sets.columns])
    both = stars.join(named("_c"), F.col("centre") == F.col("set_key_c")).join(sets, "set_key")
    both = both.withColumn("shingles", F.concat(F.array_except("hashes", "hashes_c"), F.array_except("hashes_c", "hashes")))
    both = both.withColumn("apart", F.size("shingles").cast("long"))
    linked = (100 + percent) * F.col("apart") <= (100 - percent) * (F.col("n") + F.col("n_c"))
    return both.select("centre", "set_key", "n", "apart", linked.alias("linked"), "shingles")


def _pairs(around: DataFrame, percent: int) -> DataFrame:
    """Pairs (``u``, ``v``) of members of a star, at least one not linked to the
    centre, that may have enough differences from it in common.

    Of two sets with ``c`` common ones among ``apart`` each, one is among the
    first ``apart - c + 1`` in any order; here the rarest come first."""
    whole = 100 + percent
    unlinked = around.where("NOT linked").select("centre").distinct()
    each = around.join(unlinked, "centre", "left_semi").withColumn("shingle", F.explode("shingles")).drop("shingles")
    shared = each.groupBy("centre", "shingle").agg(F.count(F.lit(1)).alias("members"))
    rarest = Window.partitionBy("centre", "set_key").orderBy("members", "shingle")
    each = each.join(shared, ["centre", "shingle"]).withColumn("place", F.row_number().over(rarest))
    # A link allows (100 - percent) / percent * n differences.  A partner of a
    # member that is not linked has those from the centre in common with it that
    # go beyond; of a linked member's own, more than percent / (100 + percent).
    least = F.when(F.col("linked"), F.floor(percent * F.col("apart") / whole) + 1).otherwise(
        F.greatest(F.lit(1), F.col("apart") - F.floor((100 - percent) * F.col("n") / percent))
    )
    each = each.where((F.col("members") > 1) & (F.col("place") + least <= F.col("apart") + 1)).drop("members")
    other = each.select("centre", "shingle", *[F.col(c).alias(c + "_o") for c in ("set_key", "n", "apart", "linked", "place")])
    common = F.ceil((whole * (F.col("apart") + F.col("apart_o")) - (100 - percent) * (F.col("n") + F.col("n_o"))) / (2 * whole))
    return (
        each.where("NOT linked").join(other, ["centre", "shingle"])
        .where(F.when(F.col("linked_o"), F.col("set_key") != F.col("set_key_o")).otherwise(F.col("set_key") < F.col("set_key_o")))
        .where((F.col("place") + common <= F.col("apart") + 1) & (F.col("place_o") + common <= F.col("apart_o") + 1))
        .select(F.col("set_key").alias("u"), F.col("set_key_o").alias("v")).distinct()
    )


def _likely(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches allow the similarity, with a margin of six standard
    deviations of the estimate."""
    named = lambda side: nodes.select(F.col("set_key").alias(side), F.col("n").alias("n_" + side), F.col("bands").alias("bands_" + side))
    both = pairs.join(named("u"), "u").join(named("v"), "v")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least = percent / 100
        for batch in batches:
            if batch.num_rows == 0:
                continue
            n_u, n_v = (batch.column(c).to_numpy() for c in ("n_u", "n_v"))
            codes = [batch.column(c).flatten().to_numpy().astype("<i8").view("<u2").reshape(-1, REGISTERS) for c in ("bands_u", "bands_v")]
            margin = 6 * np.sqrt(least * (1 - least) / np.minimum(REGISTERS, np.minimum(n_u, n_v)))
            likely = estimated_similarity(*codes, n_u, n_v) >= least - margin
            yield batch.select(["u", "v"]).filter(pa.array(likely))

    return both.mapInArrow(run, "u binary, v binary")


def _similar(percent: int) -> Column:
    common = F.size(F.array_intersect("hashes_u", "hashes_v"))
    return 100 * common >= percent * (F.col("n_u") + F.col("n_v") - common)


def links(docs: DataFrame, nodes: DataFrame, percent: int, shingle: int, text_col: str) -> DataFrame:
    """Pairs (``u``, ``v``) of different sets of ``nodes`` with at least ``percent``
    of their shingles in common, enough of them to connect all that are linked."""
    stars = keep(_stars(nodes), "stars")
    members = stars.select("set_key").union(stars.select("centre")).distinct()
    sets = keep(_shingle_sets(docs, nodes.join(members, "set_key").select("text_key"), shingle, text_col), "shingle-sets")
    around = keep(_differences(stars, sets, percent), "differences")
    near = _likely(_pairs(around, percent), nodes, percent)
    named = lambda side: sets.select(*[F.col(c).alias(f"{c}_{side}") for c in ("n", "hashes")], F.col("set_key").alias(side))
    near = near.join(named("u"), "u").join(named("v"), "v").where(_similar(percent)).select("u", "v")
    return around.where("linked").select(F.col("centre").alias("u"), F.col("set_key").alias("v")).union(near)


def near_duplicates(
    docs: DataFrame, percent: int = 85, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` (the smallest
    id among the documents it is linked with, directly or through others, itself
    included) and ``kept``, whether that is its own id.

    Two documents are linked if at least ``percent`` of the shingles that either
    has are in both.  Shingles compare by their 64-bit hashes.  Texts without
    words (NULL, empty, blank) are linked with nothing.  A NULL id is never a
    component's; repeated rows give repeated results; other columns are not read.
    """
    found = keep(sketches(docs, shingle, id_col, text_col), "sketches")
    nodes = found.where("n > 0").groupBy("set_key").agg(
        F.min("id").alias("first"), F.min("text_key").alias("text_key"), F.first("n").alias("n"), F.first("bands").alias("bands")
    )
    nodes = keep(nodes, "sketches")
    roots = connected_components(links(docs, nodes, percent, shingle, text_col))
    member = nodes.select("set_key", "first").join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
    member = member.withColumn("root", F.coalesce("root", "set_key"))
    least = member.groupBy("root").agg(F.min("first").alias("component_id"))
    components = keep(member.join(least, "root").select("set_key", "component_id"), "sketches")
    component = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id"))
    result = found.join(components, "set_key", "left").select("id", "n", component.alias("component_id"))
    return result.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )
