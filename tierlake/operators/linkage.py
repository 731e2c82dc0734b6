"""Record linkage: rows that describe the same thing, without a common key.

Only rows that share a block, such as a birth date and the start of a name, are
compared.  Each column that both have speaks for or against a match, the more so
the rarer it is that two rows of the table agree there by chance.  A pair matches
if all columns together outweigh how unlikely any pair is to match.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlake.session import ensure_checkpoint_dir

# How often a column agrees in two rows of the same thing.
RELIABILITY = 0.95


def chance_agreement(records: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """How likely two rows agree in a column where both have a value."""
    found = {}
    for column in columns:  # one small result a column
        sizes = records.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).cast("double").alias("n"))
        pairs, total = sizes.agg(F.sum(F.col("n") * F.col("n")), F.sum("n")).first()
        found[column] = min(max(pairs / total**2 if total else 1.0, 1e-9), 0.999)
    return found


def matching_pairs(
    records: DataFrame, id_col: str, columns: Mapping[str, int], blocks: Sequence[Column], certainty: float = 0.9
) -> DataFrame:
    """Pairs (``u``, ``v``) of ids whose rows match with at least ``certainty``.
    ``columns`` gives, for each column to compare, how many letters may differ.
    Rows meet if one of ``blocks`` is equal and not NULL."""
    chance = chance_agreement(records, list(columns))
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("block"), b.cast("string").alias("key")) for i, b in enumerate(blocks)]))
    placed = records.select(F.col(id_col).alias("id"), *columns, keys.alias("k")).where("k.key IS NOT NULL").select("*", "k.*").drop("k")
    named = lambda side: placed.select("block", "key", *[F.col(c).alias(f"{c}_{side}") for c in ("id", *columns)])
    pairs = named("u").join(named("v"), ["block", "key"]).where("id_u < id_v")
    weight = F.lit(0.0)
    for column, letters in columns.items():
        u, v = F.col(f"{column}_u"), F.col(f"{column}_v")
        same = F.levenshtein(u, v, letters) >= 0 if letters else u == v
        agree, differ = log(RELIABILITY / chance[column]), log((1 - RELIABILITY) / (1 - chance[column]))
        weight += F.when(u.isNull() | v.isNull(), 0.0).when(same, agree).otherwise(differ)
    needed = log(max(records.count(), 2)) + log(certainty / (1 - certainty))
    return pairs.where(weight >= needed).select(F.col("id_u").alias("u"), F.col("id_v").alias("v")).distinct()


def groups_of(pairs: DataFrame) -> DataFrame:
    """(``id``, ``first``) for each id in ``pairs``: the smallest id it is linked to,
    directly or through others.  Made for small groups: a group takes as many
    rounds as its longest chain."""
    ensure_checkpoint_dir(pairs.sparkSession)
    links = pairs.union(pairs.select("v", "u")).distinct().checkpoint()
    groups = links.groupBy(F.col("u").alias("id")).agg(F.least(F.col("id"), F.min("v")).alias("first")).checkpoint()
    while True:
        through = links.join(groups, F.col("v") == F.col("id")).groupBy(F.col("u").alias("id")).agg(F.min("first").alias("other"))
        joined = groups.join(through, "id").select("id", F.least("first", "other").alias("first"), (F.col("other") < F.col("first")).alias("moved"))
        joined = joined.checkpoint()
        groups = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return groups


def link_records(records: DataFrame, id_col: str, columns: Mapping[str, int], blocks: Sequence[Column], certainty: float = 0.9) -> DataFrame:
    """``records`` with ``first``, the smallest id among the rows that describe the
    same thing; see ``matching_pairs``."""
    groups = groups_of(matching_pairs(records, id_col, columns, blocks, certainty))
    found = records.join(groups.withColumnRenamed("id", id_col), id_col, "left")
    return found.withColumn("first", F.coalesce("first", id_col))
