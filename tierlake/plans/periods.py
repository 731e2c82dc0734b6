"""Distinct customers of any period, from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.plans.common import Tables, with_order_day
from tierlake.session import workspace
from tierlake.sources.parquet import read_parquet, write_load

# 2 ** 14 registers: an error of 0.8 % and at most 16 KB, however many customers.
PRECISION = 14


def store_customer_days(lines: DataFrame, path: str, load: str) -> None:
    """Add a summary of the customers of each order day in ``lines`` to those in
    ``path``.  Summaries of a day add up, whatever was stored before; the same load
    stored again is replaced.  Days whose customers are all unknown are kept."""
    days = with_order_day(lines, valid_only=True).groupBy("order_day")
    write_load(days.agg(F.hll_sketch_agg("CustomerKey", PRECISION).alias("customers")), path, load)


def distinct_customers(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (``first`` and ``last`` day) with the estimated number of their
    distinct customers.  Days without a summary count as days without customers."""
    days = periods.select("first", "last", F.explode(F.sequence("first", "last")).alias("order_day"))
    merged = days.join(summaries, "order_day").groupBy("first", "last").agg(F.hll_union_agg("customers").alias("customers"))
    found = periods.join(merged, ["first", "last"], "left")
    # An estimate also uses the order in which customers came, unless the summary is
    # a union of large ones.  United with itself it always is.
    estimate = F.hll_sketch_estimate(F.hll_union("customers", "customers"))
    return found.select("first", "last", F.coalesce(estimate, F.lit(0)).cast("double").alias("approx_customers"))


def by_month(summaries: DataFrame) -> DataFrame:
    """Daily summaries merged to one for each month, on its first day."""
    month = F.trunc("order_day", "month").alias("order_day")
    return summaries.groupBy(month).agg(F.hll_union_agg("customers").alias("customers"))


def distinct_customers_any_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct customers of every period of whole months, from summaries
    stored in two goes, the second adding late lines to days of the first."""
    path = workspace(spark, "customer-days")
    lines = Tables(spark, source_dir).order_lines
    late = F.year("extracted_at") > 2021
    store_customer_days(lines.where(~late), path, "early")
    store_customer_days(lines.where(late), path, "late")
    months = by_month(read_parquet(spark, path))
    starts = months.select(F.col("order_day").alias("first"))
    ends = months.agg(F.collect_set("order_day").alias("ends"))  # one for each month
    periods = starts.join(F.broadcast(ends)).select("first", F.explode("ends").alias("last")).where("first <= last")
    return distinct_customers(months, periods).withColumnsRenamed({"first": "from_month", "last": "to_month"})
