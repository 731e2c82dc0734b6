"""Goods between stocking and ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions import line_value, order_key, parse_mdy
from tierlake.operators.lookup import with_product
from tierlake.plans.common import Tables, with_order_day, zero_if_null


def order_fulfilment_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from stocking to ordering per month and territory, beside the share
    of orders shipped in parts.  Lines are first reduced to one row per order."""
    lines = with_order_day(Tables(spark, source_dir).order_lines, valid_only=True)
    group = ["year", "month", "TerritoryKey"]
    orders = lines.select(
        F.year("order_day").alias("year"), F.month("order_day").alias("month"), "TerritoryKey",
        order_key("OrderNumber").alias("_order"), F.datediff("order_day", parse_mdy("StockDate")).alias("_lag"),
    ).groupBy(*group, "_order").agg(
        F.count("_lag").alias("_lines"), F.sum("_lag").alias("_days"), F.max("_lag").alias("_longest")
    )
    return orders.groupBy(*group).agg(
        F.sum("_lines").alias("lag_lines"),
        F.try_divide(F.sum("_days"), F.sum("_lines")).alias("avg_lag_days"),
        F.max("_longest").alias("max_lag_days"),
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_order").endswith("-S")).alias("split_orders"),
    ).withColumn("split_share", F.col("split_orders") / F.col("orders"))


def stock_on_hand_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units of each product in stock at every month end, and their cost.  Stock
    is known from the goods ordered later: a line lies in stock from its stock
    day until the day before its order day."""
    t = Tables(spark, source_dir)
    lines = with_order_day(t.order_lines, valid_only=True).withColumn("_stocked", parse_mdy("StockDate"))
    # Lines that lie over the same month ends are added up before they are
    # repeated for each of these.
    spans = lines.select(
        "ProductKey", "OrderQuantity",
        F.trunc("_stocked", "month").alias("_first"), F.add_months(F.trunc("order_day", "month"), -1).alias("_last"),
    ).where("_first <= _last").groupBy("ProductKey", "_first", "_last").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("OrderQuantity").alias("units")
    )
    months = F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH")))
    stock = spans.select("ProductKey", "lines", "units", months.alias("_month")).groupBy(
        F.last_day("_month").alias("month_end"), "ProductKey"
    ).agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"))
    return with_product(stock, t.product_catalog, "ProductCost").select(
        "month_end", "ProductKey", "lines", zero_if_null(F.col("units")).alias("units"),
        zero_if_null(line_value("units", "ProductCost"), "double").alias("stock_cost"),
    )
