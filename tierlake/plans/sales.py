"""Sales analytics over the order lines.

Conventions shared by every job here: every order line counts, repeated rows
included, unless a job says otherwise.  A line's value is
``OrderQuantity * ProductPrice`` (catalog price) and counts only when both
exist.  An order is a distinct ``OrderNumber`` compared as exact text.  Order
days come from ``OrderDate`` read as ``M/d/yyyy``; invalid days are left out
of day-based results.

Scale notes: dimension tables are small and fixed-size, so the planner
broadcasts them and the order lines are never shuffled for a lookup.  All
aggregations are algebraic (count, sum, min, max) and are partially
aggregated before the shuffle, so a hot product or territory is combined on
the map side instead of landing whole on one task.  Distinct counts are
planned by Spark as a two-level aggregation over (key, value), which spreads
a hot key over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions import exact_value, first_token, line_value, order_key, parse_mdy
from tierlake.operators.lookup import (
    left_join_nullable_key,
    shopper_names,
    with_category,
    with_product,
    with_territory,
    with_value,
)
from tierlake.operators.pairs import co_occurring_pairs
from tierlake.plans.common import Tables, with_order_day, zero_if_null


def _units(col: str = "OrderQuantity"):
    return F.sum(col).cast("bigint")


def _revenue(zero: bool = True):
    s = F.sum("value")
    return F.coalesce(s, F.lit(0.0)) if zero else s


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order: day, customer, territory, lines, distinct line
    items, units and revenue."""
    t = Tables(spark, source_dir)
    v = with_value(with_order_day(t.order_lines), t.product_catalog)
    g = v.groupBy("OrderNumber").agg(
        F.min("order_day").alias("order_date"),
        F.min("CustomerKey").alias("CustomerKey"),
        F.min("TerritoryKey").alias("TerritoryKey"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("OrderLineItem").alias("line_items"),
        zero_if_null(_units()).alias("units"),
        _revenue().alias("revenue"),
    )
    return g.select(
        "OrderNumber",
        "order_date",
        "CustomerKey",
        "TerritoryKey",
        "lines",
        "line_items",
        "units",
        "revenue",
    )


def basket_size_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of orders by how many distinct line items they hold."""
    t = Tables(spark, source_dir)
    sizes = (
        t.order_lines.select("OrderNumber", "OrderLineItem")
        .distinct()
        .groupBy("OrderNumber")
        .agg(F.count(F.lit(1)).alias("line_items"))
    )
    return sizes.groupBy("line_items").agg(F.count(F.lit(1)).alias("orders"))


def monthly_sales_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders, units and revenue per month and territory."""
    t = Tables(spark, source_dir)
    v = with_value(with_order_day(t.order_lines, valid_only=True), t.product_catalog)
    return v.groupBy(
        F.year("order_day").alias("year"), F.month("order_day").alias("month"), "TerritoryKey"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("OrderNumber").alias("orders"),
        zero_if_null(_units()).alias("units"),
        _revenue().alias("revenue"),
    )


def _lines_with_category(t: Tables, with_names: bool = False) -> DataFrame:
    v = with_product(
        t.order_lines, t.product_catalog, "ProductPrice", "ProductSubcategoryKey"
    ).withColumn("value", line_value("OrderQuantity", "ProductPrice"))
    return with_category(v, t.product_subcategories, t.product_categories if with_names else None)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and revenue per product category through the product
    hierarchy; lines with a missing link form the NULL category."""
    t = Tables(spark, source_dir)
    g = _lines_with_category(t).groupBy("ProductCategoryKey").agg(
        F.count(F.lit(1)).alias("lines"), _units().alias("units"), _revenue().alias("revenue")
    )
    names = t.product_categories.select("ProductCategoryKey", "CategoryName")
    return g.join(names, "ProductCategoryKey", "left").select(
        "ProductCategoryKey", "CategoryName", "lines", "units", "revenue"
    )


def quarterly_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units and revenue by year, quarter and month with subtotals per
    quarter and year and a grand total (``level`` = number of totalled
    columns)."""
    t = Tables(spark, source_dir)
    v = with_value(with_order_day(t.order_lines, valid_only=True), t.product_catalog)
    v = v.select(
        F.year("order_day").alias("year"),
        F.quarter("order_day").alias("quarter"),
        F.month("order_day").alias("month"),
        "OrderQuantity",
        "value",
    )
    g = v.rollup("year", "quarter", "month").agg(
        (F.grouping("year") + F.grouping("quarter") + F.grouping("month")).cast("int").alias("level"),
        _units().alias("units"),
        _revenue(zero=False).alias("revenue"),
    )
    return g.select("year", "quarter", "month", "level", "units", "revenue")


def category_territory_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines for every (category, continent) pair with all
    subtotals; ``g_*`` tell a totalled column from a NULL missing match."""
    t = Tables(spark, source_dir)
    v = _lines_with_category(t, with_names=True)
    v = with_territory(v, t.sales_territories, "Continent")
    v = v.select(F.col("CategoryName").alias("category"), F.col("Continent").alias("continent"), "value")
    g = v.cube("category", "continent").agg(
        F.grouping("category").cast("int").alias("g_category"),
        F.grouping("continent").cast("int").alias("g_continent"),
        F.count(F.lit(1)).alias("lines"),
        _revenue(zero=False).alias("revenue"),
    )
    return g.select("category", "continent", "g_category", "g_continent", "lines", "revenue")


def category_year_pivot(
    spark: SparkSession, source_dir: str, years: Sequence[int] = (2021, 2022, 2023)
) -> DataFrame:
    """One row per category name with one revenue column for each of ``years``
    (``rev_<year>``), NULL where the category sold nothing that year.  Lines of
    other years add no column."""
    t = Tables(spark, source_dir)
    v = with_order_day(_lines_with_category(t, with_names=True))
    v = v.withColumn("year", F.year("order_day"))
    return v.groupBy("CategoryName").agg(
        *[F.sum(F.when(F.col("year") == y, F.col("value"))).alias(f"rev_{y}") for y in years]
    )


def top_products_by_revenue(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` catalog products with the highest revenue (ties: smaller
    key first), ranked 1..n."""
    t = Tables(spark, source_dir)
    v = t.order_lines.join(
        t.product_catalog.select("ProductKey", "ProductName", "ProductPrice"), "ProductKey", "inner"
    ).withColumn("value", exact_value("OrderQuantity", "ProductPrice"))
    g = v.groupBy("ProductKey", "ProductName").agg(
        _units().alias("units"), F.sum("value").alias("exact")
    )
    order = [F.col("exact").desc_nulls_last(), F.col("ProductKey").asc()]
    top = g.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "ProductKey",
        "ProductName",
        "units",
        F.col("exact").cast("double").alias("revenue"),
    )


def product_rank_in_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of every sold catalog product by revenue within its
    subcategory (products without subcategory are ranked together)."""
    t = Tables(spark, source_dir)
    v = t.order_lines.join(
        t.product_catalog.select("ProductKey", "ProductSubcategoryKey", "ProductPrice"),
        "ProductKey",
        "inner",
    ).withColumn("value", exact_value("OrderQuantity", "ProductPrice"))
    g = v.groupBy("ProductSubcategoryKey", "ProductKey").agg(
        F.coalesce(F.sum("value"), F.lit(0).cast("decimal(10,0)")).alias("exact")
    )
    w = Window.partitionBy("ProductSubcategoryKey").orderBy(F.col("exact").desc())
    return g.select(
        "ProductSubcategoryKey",
        "ProductKey",
        F.col("exact").cast("double").alias("revenue"),
        F.dense_rank().over(w).alias("rank"),
    )


def top_customers_by_revenue(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest revenue (ties: smaller key
    first) with their full name, ranked 1..n."""
    t = Tables(spark, source_dir)
    v = with_product(
        t.order_lines.where(F.col("CustomerKey").isNotNull()), t.product_catalog, "ProductPrice"
    ).withColumn("value", exact_value("OrderQuantity", "ProductPrice"))
    g = v.groupBy("CustomerKey").agg(
        F.countDistinct("OrderNumber").alias("orders"),
        F.coalesce(F.sum("value"), F.lit(0).cast("decimal(10,0)")).alias("exact"),
    )
    order = [F.col("exact").desc(), F.col("CustomerKey").asc()]
    top = g.orderBy(*order).limit(n)
    named = top.join(shopper_names(t.shoppers), "CustomerKey", "left")
    return named.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "CustomerKey",
        "fullName",
        "orders",
        F.col("exact").cast("double").alias("revenue"),
    )


def _daily(t: Tables) -> DataFrame:
    v = with_value(with_order_day(t.order_lines, valid_only=True), t.product_catalog)
    return v.groupBy(F.col("order_day").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), _units().alias("units"), _revenue().alias("revenue")
    )


def daily_sales_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, units and revenue for every calendar day, zero on days
    without sales; sales on days missing from the calendar do not show."""
    t = Tables(spark, source_dir)
    days = (
        t.calendar_days.select(parse_mdy("Date").alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    return days.join(_daily(t), "day", "left").select(
        "day",
        zero_if_null(F.col("lines")).alias("lines"),
        zero_if_null(F.col("units")).alias("units"),
        zero_if_null(F.col("revenue"), "double").alias("revenue"),
    )


def calendar_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """A clean date dimension: one row per distinct valid calendar day with
    year, quarter, month, day of month, ISO day of week (1 = Monday), ISO
    week, weekend flag and English month name."""
    t = Tables(spark, source_dir)
    days = (
        t.calendar_days.select(parse_mdy("Date").alias("day"))
        .where(F.col("day").isNotNull())
        .distinct()
    )
    dow = (F.weekday("day") + 1).cast("int")
    return days.select(
        "day",
        F.year("day").alias("year"),
        F.quarter("day").alias("quarter"),
        F.month("day").alias("month"),
        F.dayofmonth("day").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.weekofyear("day").alias("iso_week"),
        (dow >= 6).alias("is_weekend"),
        F.date_format("day", "MMMM").alias("month_name"),
    )


def running_revenue_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue per territory with its running total.  The window runs
    over one territory's days, at most one row per calendar day."""
    t = Tables(spark, source_dir)
    v = with_value(with_order_day(t.order_lines, valid_only=True), t.product_catalog)
    daily = v.groupBy("TerritoryKey", F.col("order_day").alias("day")).agg(
        _revenue().alias("revenue")
    )
    w = Window.partitionBy("TerritoryKey").orderBy("day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily.withColumn("running_revenue", F.sum("revenue").over(w))


def _growth(cur, prev):
    return F.when(prev.isNotNull() & (prev != 0), (cur - prev) / prev)


def month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with the previous calendar month's revenue and the
    growth rate."""
    t = Tables(spark, source_dir)
    v = with_value(with_order_day(t.order_lines, valid_only=True), t.product_catalog)
    m = v.groupBy(F.year("order_day").alias("year"), F.month("order_day").alias("month")).agg(
        _revenue(zero=False).alias("revenue")
    ).withColumn("idx", F.col("year") * 12 + F.col("month") - 1)
    # One row per month is left, so one task orders them all.
    w = Window.orderBy("idx")
    follows = F.lag("idx").over(w) == F.col("idx") - 1
    m = m.withColumn("prev_revenue", F.when(follows, F.lag("revenue").over(w)))
    return m.select(
        "year", "month", "revenue", "prev_revenue",
        _growth(F.col("revenue"), F.col("prev_revenue")).alias("growth"),
    )


def year_over_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category and year against the same category's previous
    year."""
    t = Tables(spark, source_dir)
    v = with_order_day(_lines_with_category(t), valid_only=True)
    y = v.groupBy("ProductCategoryKey", F.year("order_day").alias("year")).agg(
        _revenue(zero=False).alias("revenue")
    )
    w = Window.partitionBy("ProductCategoryKey").orderBy("year")
    follows = F.lag("year").over(w) == F.col("year") - 1
    y = y.withColumn("prior_revenue", F.when(follows, F.lag("revenue").over(w)))
    return y.select(
        "ProductCategoryKey", "year", "revenue", "prior_revenue",
        _growth(F.col("revenue"), F.col("prior_revenue")).alias("yoy_growth"),
    )


def territory_share_of_continent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each territory's revenue and its share of its continent's revenue."""
    t = Tables(spark, source_dir)
    v = with_value(t.order_lines, t.product_catalog)
    per = v.groupBy(F.col("TerritoryKey").alias("SalesTerritoryKey")).agg(
        _revenue(zero=False).alias("revenue")
    )
    terr = t.sales_territories.select("SalesTerritoryKey", "Continent")
    out = terr.join(per, "SalesTerritoryKey", "left").withColumn(
        "revenue", F.coalesce("revenue", F.lit(0.0))
    )
    w = Window.partitionBy("Continent")
    out = out.withColumn("continent_revenue", F.sum("revenue").over(w))
    return out.withColumn(
        "share",
        F.when(F.col("continent_revenue") != 0, F.col("revenue") / F.col("continent_revenue")),
    )


def sku_family_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products sold, units and revenue per SKU family (SKU text before its
    first '-')."""
    t = Tables(spark, source_dir)
    cat = t.product_catalog.select(
        "ProductKey", first_token("ProductSKU", "-").alias("sku_family"), "ProductPrice"
    )
    v = t.order_lines.join(cat, "ProductKey", "inner").withColumn(
        "value", line_value("OrderQuantity", "ProductPrice")
    )
    return v.groupBy("sku_family").agg(
        F.countDistinct("ProductKey").alias("products"),
        _units().alias("units"),
        _revenue(zero=False).alias("revenue"),
    )


def gross_margin_by_subcategory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost, margin and margin rate per product subcategory, over
    lines with a quantity whose product has both price and cost."""
    t = Tables(spark, source_dir)
    cat = t.product_catalog.where(
        F.col("ProductPrice").isNotNull() & F.col("ProductCost").isNotNull()
    ).select("ProductKey", "ProductSubcategoryKey", "ProductPrice", "ProductCost")
    v = t.order_lines.where(F.col("OrderQuantity").isNotNull()).join(cat, "ProductKey", "inner")
    g = v.groupBy("ProductSubcategoryKey").agg(
        F.sum(line_value("OrderQuantity", "ProductPrice")).alias("revenue"),
        F.sum(line_value("OrderQuantity", "ProductCost")).alias("cost"),
    )
    g = g.withColumn("margin", F.col("revenue") - F.col("cost")).withColumn(
        "margin_pct", F.when(F.col("revenue") != 0, F.col("margin") / F.col("revenue"))
    )
    names = t.product_subcategories.select("ProductSubcategoryKey", "SubcategoryName")
    return g.join(names, "ProductSubcategoryKey", "left").select(
        "ProductSubcategoryKey", "SubcategoryName", "revenue", "cost", "margin", "margin_pct"
    )


def stock_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from stocking to ordering per product subcategory (lines having
    both days; negative leads kept)."""
    t = Tables(spark, source_dir)
    v = t.order_lines.select(
        "ProductKey",
        F.datediff(parse_mdy("OrderDate"), parse_mdy("StockDate")).alias("lead"),
    ).where(F.col("lead").isNotNull())
    v = with_product(v, t.product_catalog, "ProductSubcategoryKey")
    return v.groupBy("ProductSubcategoryKey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg("lead").alias("avg_lead_days"),
        F.min("lead").cast("int").alias("min_lead_days"),
        F.max("lead").cast("int").alias("max_lead_days"),
    )


def median_order_size_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median and mean units per order in each territory.  The exact
    percentile keeps one counter per distinct unit count, which is small and
    merges across tasks."""
    t = Tables(spark, source_dir)
    orders = t.order_lines.groupBy("OrderNumber", "TerritoryKey").agg(
        zero_if_null(_units()).alias("units")
    )
    return orders.groupBy("TerritoryKey").agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile(F.col("units").cast("double"), F.lit(0.5)).alias("median_units"),
        F.avg("units").alias("mean_units"),
    )


def product_pair_affinity(spark: SparkSession, source_dir: str, min_orders: int = 10) -> DataFrame:
    """Pairs of different products bought in the same order, in at least
    ``min_orders`` orders, with their support among all orders."""
    t = Tables(spark, source_dir)
    baskets = t.order_lines.select("OrderNumber", "ProductKey")
    total = baskets.select(F.countDistinct("OrderNumber")).scalar()
    pairs = co_occurring_pairs(baskets, "OrderNumber", "ProductKey", min_orders)
    return pairs.select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("baskets").alias("pair_orders"),
        (F.col("baskets") / total).alias("support"),
    )


def gold_sales_enriched(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sales line with its product, subcategory, category, territory
    and customer attributes and its revenue."""
    t = Tables(spark, source_dir)
    v = with_product(
        t.order_lines, t.product_catalog, "ProductName", "ProductSubcategoryKey", "ProductPrice"
    )
    v = with_category(v, t.product_subcategories, t.product_categories, subcategory_name=True)
    v = with_territory(v, t.sales_territories, "Region", "Country", "Continent")
    v = left_join_nullable_key(
        v, shopper_names(t.shoppers), "CustomerKey", ["OrderNumber", "OrderLineItem", "ProductKey"]
    )
    return v.select(
        "OrderNumber",
        "OrderLineItem",
        parse_mdy("OrderDate").alias("order_date"),
        "ProductKey",
        "ProductName",
        "SubcategoryName",
        "CategoryName",
        "CustomerKey",
        "fullName",
        "TerritoryKey",
        "Region",
        "Country",
        "Continent",
        "OrderQuantity",
        "ProductPrice",
        line_value("OrderQuantity", "ProductPrice").alias("revenue"),
    )


def split_shipment_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of orders shipped in parts (order number ending in ``-S``) per
    month and territory.  Orders are compared in their normal form (trimmed,
    upper case), so a padded or lower-case copy of a number is one order."""
    t = Tables(spark, source_dir)
    v = with_order_day(t.order_lines, valid_only=True).withColumn("order", order_key("OrderNumber"))
    orders = v.select(
        F.year("order_day").alias("year"), F.month("order_day").alias("month"), "TerritoryKey", "order"
    ).distinct()
    g = orders.groupBy("year", "month", "TerritoryKey").agg(
        F.count("order").alias("orders"),
        F.count(F.when(F.col("order").endswith("-S"), 1)).alias("split_orders"),
    )
    return g.withColumn("split_share", F.col("split_orders") / F.col("orders"))


def weekday_sales_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, orders, units and revenue by ISO day of week (1 = Monday), with
    the number of such order days and the mean revenue per such day.  An order
    has one day, so orders are counted per day and summed."""
    t = Tables(spark, source_dir)
    v = with_value(with_order_day(t.order_lines, valid_only=True), t.product_catalog)
    days = v.groupBy("order_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("OrderNumber").alias("orders"),
        _units().alias("units"),
        _revenue().alias("revenue"),
    )
    g = days.groupBy((F.weekday("order_day") + 1).cast("int").alias("day_of_week")).agg(
        F.sum("lines").alias("lines"),
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("days"),
    )
    return g.withColumn("revenue_per_day", F.col("revenue") / F.col("days"))
