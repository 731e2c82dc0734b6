"""Co-occurrence counting: pairs of items that appear in the same basket.

Only items present in at least ``min_baskets`` baskets can belong to a pair
that reaches ``min_baskets``, so rarer items are dropped before any pair is
formed.  Pairs are then formed by a self-join on the basket.  A basket with
many items is split into blocks of at most ``block`` items and the pairs of
two blocks are formed in their own join group, so no task ever holds more
than ``(2 * block) ** 2`` pairs of one basket, however large the basket is.
Pair counts are partially aggregated before the final shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def co_occurring_pairs(
    rows: DataFrame,
    basket: str,
    item: str,
    min_baskets: int,
    block: int = 256,
) -> DataFrame:
    """Unordered pairs ``item_a < item_b`` held together by at least
    ``min_baskets`` distinct baskets; columns ``item_a, item_b, baskets``.
    Repeated rows of one basket count once."""
    held = rows.where(F.col(basket).isNotNull() & F.col(item).isNotNull()).select(
        F.col(basket).alias("b"), F.col(item).alias("i")
    ).distinct()
    frequent = held.groupBy("i").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_baskets)
    held = held.join(frequent.select("i"), "i", "left_semi")
    sizes = held.groupBy("b").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= 2)
    held = held.join(sizes, "b", "inner").withColumn(
        "blocks", F.ceil(F.col("size") / F.lit(block)).cast("int")
    )
    # Each item sits in one block of its basket and is copied to every cell
    # (lo, hi) that pairs its block with another block of the basket.
    held = held.withColumn("blk", F.pmod(F.xxhash64("i"), F.col("blocks")).cast("int"))
    cells = held.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "b", "i", "blk",
        F.least("blk", "other").alias("lo"),
        F.greatest("blk", "other").alias("hi"),
    )
    a, c = cells.alias("a"), cells.alias("c")
    joined = a.join(
        c,
        (F.col("a.b") == F.col("c.b"))
        & (F.col("a.lo") == F.col("c.lo"))
        & (F.col("a.hi") == F.col("c.hi"))
        & (F.col("a.i") < F.col("c.i"))
        & ((F.col("a.lo") == F.col("a.hi")) | (F.col("a.blk") != F.col("c.blk"))),
    )
    return (
        joined.groupBy(F.col("a.i").alias("item_a"), F.col("c.i").alias("item_b"))
        .agg(F.count(F.lit(1)).alias("baskets"))
        .where(F.col("baskets") >= min_baskets)
    )
