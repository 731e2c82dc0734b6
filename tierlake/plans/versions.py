"""Customers and prices as they were: history of the customer extracts, and
sales seen with the details and prices of their order day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions import line_value, parse_mdy
from tierlake.operators.asof import asof_latest_row
from tierlake.operators.lookup import with_product
from tierlake.operators.versions import VersionHistory, extract_times, versions
from tierlake.plans.common import Tables, with_order_day, zero_if_null
from tierlake.session import workspace


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per customer version with the time it was valid, kept as a
    stored table that each full customer extract is added to in turn."""
    extracts = Tables(spark, source_dir).shopper_extracts
    history = VersionHistory(spark, workspace(spark, "customer-history"))
    for time in extract_times(extracts, "extracted_at"):
        taken = F.col("extracted_at") == F.lit(time.isoformat(sep=" ")).cast("timestamp_ntz")
        history.add(extracts.where(taken).drop("extracted_at"), time)
    return history.read()


def sales_as_ordered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales line with the customer's details and the product's price as
    they were at the start of the order day; NULL where none was valid."""
    t = Tables(spark, source_dir)
    details = ["MaritalStatus", "AnnualIncome", "TotalChildren"]
    customers = versions(t.shopper_extracts, "extracted_at").select("CustomerKey", "valid_from", "valid_to", *details)
    lines = t.order_lines.select(
        "OrderNumber", "OrderLineItem", "source_file", parse_mdy("OrderDate").alias("order_date"),
        "ProductKey", "CustomerKey", "OrderQuantity",
    ).withColumn("_at", F.col("order_date").cast("timestamp_ntz"))
    line = ["OrderNumber", "OrderLineItem"]
    lines = asof_latest_row(lines, "_at", t.product_prices, "ValidFrom", "ProductKey", "_price", line)
    lines = asof_latest_row(lines, "_at", customers, "valid_from", "CustomerKey", "_who", line)
    valid = F.col("_who.valid_to").isNull() | (F.col("_who.valid_to") > F.col("_at"))
    who = {c: F.when(valid, F.col(f"_who.{c}")) for c in ["valid_from", *details]}
    return lines.select(
        *line, "source_file", "order_date", "ProductKey", "CustomerKey",
        who["valid_from"].alias("customer_valid_from"), *[who[c].alias(c) for c in details],
        "OrderQuantity", F.col("_price.ListPrice").alias("ListPrice"),
        line_value("OrderQuantity", "_price.ListPrice").alias("revenue"),
    )


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and revenue of each product in each of its price periods, at
    that period's price and at the catalog's price.  Lines ordered before a
    product's first price have a row without a period."""
    t = Tables(spark, source_dir)
    following = F.lead("ValidFrom").over(Window.partitionBy("ProductKey").orderBy("ValidFrom"))
    periods = t.product_prices.dropDuplicates(["ProductKey", "ValidFrom"]).select(
        "ProductKey", F.col("ValidFrom").alias("valid_from"), following.alias("valid_to"), "ListPrice"
    )
    # Lines are first reduced to one row per product and day.
    sold = with_order_day(t.order_lines, valid_only=True).groupBy("ProductKey", "order_day").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("OrderQuantity").alias("units")
    ).withColumn("_at", F.col("order_day").cast("timestamp_ntz"))
    sold = asof_latest_row(sold, "_at", periods, "valid_from", "ProductKey", "_period", ["order_day"])
    period = ["valid_from", "valid_to", "ListPrice"]
    sold = sold.select("ProductKey", *[F.col(f"_period.{c}").alias(c) for c in period], "lines", "units")
    unsold = periods.select("*", F.lit(0).cast("bigint").alias("lines"), F.lit(None).cast("bigint").alias("units"))
    totals = sold.unionByName(unsold).groupBy("ProductKey", *period).agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units")
    )
    return with_product(totals, t.product_catalog, "ProductPrice").select(
        "ProductKey", *period, "lines", zero_if_null(F.col("units")).alias("units"),
        zero_if_null(line_value("units", "ListPrice"), "double").alias("revenue"),
        zero_if_null(line_value("units", "ProductPrice"), "double").alias("list_revenue"),
    )
