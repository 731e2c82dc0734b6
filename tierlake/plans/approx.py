"""Approximate and sampled views of the sales lines, for dashboards and
exploration where exact answers cost more than they are worth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.lookup import with_value
from tierlake.plans.common import Tables, with_order_day


def approx_distinct_customers_monthly(
    spark: SparkSession, source_dir: str, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct buying customers per month
    (relative standard error ``rsd``); sketches merge across tasks, so no
    customer list is ever shuffled."""
    t = Tables(spark, source_dir)
    v = with_order_day(t.order_lines, valid_only=True)
    return v.groupBy(F.year("order_day").alias("year"), F.month("order_day").alias("month")).agg(
        F.approx_count_distinct("CustomerKey", rsd).cast("double").alias("approx_customers")
    )


def approx_order_value_quantiles(
    spark: SparkSession, source_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Orders and approximate 50th, 90th and 99th percentile of order
    revenue per territory (Greenwald-Khanna summaries, rank error at most
    orders / ``accuracy``)."""
    t = Tables(spark, source_dir)
    orders = with_value(t.order_lines, t.product_catalog).groupBy("OrderNumber", "TerritoryKey").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue")
    )
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], accuracy)
    return orders.groupBy("TerritoryKey").agg(F.count(F.lit(1)).alias("orders"), q.alias("q")).select(
        "TerritoryKey",
        "orders",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def approx_heavy_products(
    spark: SparkSession, source_dir: str, share: float = 0.01
) -> DataFrame:
    """Products holding at least ``share`` of all sales lines, with their
    line counts and shares.  Counts come from a partial aggregation: each
    task keeps one counter per product and only those counters are shuffled,
    the same traffic as merging per-task heavy-hitter sketches, and the
    counts are exact."""
    t = Tables(spark, source_dir)
    lines = t.order_lines
    n = lines.select(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("ProductKey").agg(F.count(F.lit(1)).cast("double").alias("est_lines"))
    return counts.where(F.col("est_lines") >= n * share).select(
        "ProductKey", "est_lines", (F.col("est_lines") / n).alias("est_share")
    )


def sample_lines_by_territory(
    spark: SparkSession, source_dir: str, fraction: float = 0.01, seed: int = 42
) -> DataFrame:
    """Each sales line kept independently with probability ``fraction``
    (no shuffle), so every territory is represented in proportion.  A line is
    chosen by a hash of the seed and its place in its file, so the same seed
    gives the same rows however the files are split into tasks."""
    lines = Tables(spark, source_dir).order_lines
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return lines.where(F.pmod(place, F.lit(1 << 53)) < F.lit(int(fraction * (1 << 53))))
