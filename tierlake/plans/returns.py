"""Returns analytics: enriched return events, return rates, monthly returns
and the lag between a sale and its return."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions import line_value, parse_mdy
from tierlake.operators.asof import asof_latest_day
from tierlake.operators.lookup import with_category, with_product, with_territory
from tierlake.plans.common import Tables, with_order_day


def returns_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every return event with product, subcategory, category and territory
    attributes and the returned value."""
    t = Tables(spark, source_dir)
    r = with_product(
        t.product_returns, t.product_catalog, "ProductName", "ProductSubcategoryKey", "ProductPrice"
    )
    r = with_category(r, t.product_subcategories, t.product_categories, subcategory_name=True)
    r = with_territory(r, t.sales_territories, "Region", "Country", "Continent")
    return r.select(
        parse_mdy("ReturnDate").alias("return_date"),
        "ProductKey",
        "ProductName",
        "SubcategoryName",
        "CategoryName",
        "TerritoryKey",
        "Region",
        "Country",
        "Continent",
        "ReturnQuantity",
        line_value("ReturnQuantity", "ProductPrice").alias("returned_value"),
    )


def _sold_and_returned(t: Tables, key: str, sold: DataFrame, returned: DataFrame) -> DataFrame:
    """Units sold and returned per ``key``: both facts are reduced to one
    column pair and unioned, then summed in one aggregation (a NULL key is
    one group)."""
    s = sold.select(key, F.col("OrderQuantity").alias("sold"), F.lit(None).cast("int").alias("ret"))
    r = returned.select(key, F.lit(None).cast("int").alias("sold"), F.col("ReturnQuantity").alias("ret"))
    g = s.unionByName(r).groupBy(key).agg(
        F.coalesce(F.sum("sold"), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(F.sum("ret"), F.lit(0)).cast("bigint").alias("units_returned"),
    )
    return g.withColumn(
        "return_rate",
        F.when(F.col("units_sold") != 0, F.col("units_returned") / F.col("units_sold")),
    )


def return_rate_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold, units returned and their ratio for every product seen in
    sales or returns."""
    t = Tables(spark, source_dir)
    return _sold_and_returned(t, "ProductKey", t.order_lines, t.product_returns)


def return_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold, units returned and their ratio per product category
    (facts with a missing link in the hierarchy form the NULL category)."""
    t = Tables(spark, source_dir)

    def categorised(facts: DataFrame) -> DataFrame:
        f = with_product(facts, t.product_catalog, "ProductSubcategoryKey")
        return with_category(f, t.product_subcategories)

    g = _sold_and_returned(
        t, "ProductCategoryKey", categorised(t.order_lines), categorised(t.product_returns)
    )
    names = t.product_categories.select("ProductCategoryKey", "CategoryName")
    return g.join(names, "ProductCategoryKey", "left").select(
        "ProductCategoryKey", "CategoryName", "units_sold", "units_returned", "return_rate"
    )


def returns_by_month_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return events and returned units per month and territory."""
    t = Tables(spark, source_dir)
    r = t.product_returns.withColumn("day", parse_mdy("ReturnDate")).where(F.col("day").isNotNull())
    return r.groupBy(F.year("day").alias("year"), F.month("day").alias("month"), "TerritoryKey").agg(
        F.count(F.lit(1)).alias("returns"),
        F.coalesce(F.sum("ReturnQuantity"), F.lit(0)).cast("bigint").alias("units"),
    )


def return_lag_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each return matched to the latest sale day of the same product in the
    same territory on or before the return day, with the lag in days."""
    t = Tables(spark, source_dir)
    probes = t.product_returns.withColumn("return_date", parse_mdy("ReturnDate"))
    sales = with_order_day(t.order_lines, valid_only=True)
    m = asof_latest_day(
        probes, "return_date", sales, "order_day", ["ProductKey", "TerritoryKey"], "matched_order_date"
    )
    return m.select(
        "return_date",
        "TerritoryKey",
        "ProductKey",
        "ReturnQuantity",
        "matched_order_date",
        F.datediff("return_date", "matched_order_date").alias("lag_days"),
    )
