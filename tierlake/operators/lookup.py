"""Dimension lookups for fact rows: price, product hierarchy, territory.

Dimension tables are joined one at a time.  Each is a plain scan whose
estimated size the planner compares with ``spark.sql.autoBroadcastJoinThreshold``:
a small dimension is broadcast (no shuffle of the fact rows), a large one is
joined by shuffle.  Joining the dimensions to each other first would hide
their sizes behind a join estimate and lose the broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.functions import join_text, line_value


def with_product(facts: DataFrame, catalog: DataFrame, *cols: str) -> DataFrame:
    """Left-join catalog columns on ``ProductKey``; facts without a catalog
    row keep NULLs."""
    return facts.join(catalog.select("ProductKey", *cols), "ProductKey", "left")


def with_value(lines: DataFrame, catalog: DataFrame, quantity: str = "OrderQuantity") -> DataFrame:
    """Adds ``ProductPrice`` and ``value`` = quantity * price (NULL unless
    both exist)."""
    return with_product(lines, catalog, "ProductPrice").withColumn(
        "value", line_value(quantity, "ProductPrice")
    )


def with_category(
    facts: DataFrame,
    subcategories: DataFrame,
    categories: DataFrame | None = None,
    subcategory_name: bool = False,
) -> DataFrame:
    """For facts that carry ``ProductSubcategoryKey``: adds the subcategory's
    ``ProductCategoryKey`` (and ``SubcategoryName`` / ``CategoryName`` when
    asked).  Missing links give NULL."""
    cols = ["ProductSubcategoryKey", "ProductCategoryKey"]
    if subcategory_name:
        cols.append("SubcategoryName")
    out = facts.join(subcategories.select(*cols), "ProductSubcategoryKey", "left")
    if categories is not None:
        out = out.join(
            categories.select("ProductCategoryKey", "CategoryName"), "ProductCategoryKey", "left"
        )
    return out


def with_territory(facts: DataFrame, territories: DataFrame, *cols: str) -> DataFrame:
    """Left-join territory columns on ``TerritoryKey = SalesTerritoryKey``."""
    t = territories.select(F.col("SalesTerritoryKey").alias("TerritoryKey"), *cols)
    return facts.join(t, "TerritoryKey", "left")


def shopper_names(shoppers: DataFrame) -> DataFrame:
    """``CustomerKey`` and ``fullName`` per customer (repeated shopper rows
    are copies; one is kept)."""
    return shoppers.dropDuplicates(["CustomerKey"]).select(
        "CustomerKey", join_text("Prefix", "FirstName", "LastName").alias("fullName")
    )


def left_join_nullable_key(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_cols: list[str] | None = None,
    buckets: int = 4096,
) -> DataFrame:
    """Left join on a key that may be NULL on the left.

    NULL keys never match, yet a shuffle join would send all of them to one
    task.  Each side joins on a (is-null, key, salt) struct instead: NULL
    rows get a salt hashed from their own values, which spreads them over
    ``buckets`` partitions, and the right side never carries the NULL flag,
    so they still match nothing.  The salt is deterministic, so a retried
    task sends every row where it went before.  ``salt_cols`` (default: all
    columns) should be columns the result needs anyway, so that hashing them
    does not widen the scan."""
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in (salt_cols or left.columns)]), F.lit(buckets))
    null = F.col(key).isNull()
    lk = F.struct(
        null.alias("n"), F.col(key).alias("v"), F.when(null, salt).otherwise(F.lit(0)).cast("long").alias("s")
    )
    rk = F.struct(F.lit(False).alias("n"), F.col(key).alias("v"), F.lit(0).cast("long").alias("s"))
    joined = left.withColumn("_jk", lk).join(
        right.withColumn("_jk", rk).drop(key), "_jk", "left"
    )
    return joined.drop("_jk")
