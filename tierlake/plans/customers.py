"""Customer analytics: lifetime value, recency/frequency/monetary scores,
cohorts, gaps between purchases, demographics and segments.

A buying customer is a non-NULL ``CustomerKey`` on an order line.  Customer
activity is first reduced to one row per (customer, day) or (customer,
month) before any window or self-join, so the work per customer is bounded
by the number of calendar days, not by how many lines a heavy account holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.functions import parse_amount, parse_mdy
from tierlake.operators.kmeans import assign_segments
from tierlake.operators.lookup import with_value
from tierlake.plans.common import Tables, with_order_day, zero_if_null


def _buyer_lines(t: Tables) -> DataFrame:
    lines = t.order_lines.where(F.col("CustomerKey").isNotNull())
    return with_order_day(lines, valid_only=True)


def customer_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer of the shopper table: first and last order day, orders,
    lines, units and revenue over the whole history (zero without lines)."""
    t = Tables(spark, source_dir)
    v = with_order_day(with_value(t.order_lines.where(F.col("CustomerKey").isNotNull()), t.product_catalog))
    per = v.groupBy("CustomerKey").agg(
        F.min("order_day").alias("first_order"),
        F.max("order_day").alias("last_order"),
        F.countDistinct("OrderNumber").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("OrderQuantity").cast("bigint").alias("units"),
        F.sum("value").alias("revenue"),
    )
    keys = t.shoppers.select("CustomerKey").distinct()
    return keys.join(per, "CustomerKey", "left").select(
        "CustomerKey",
        "first_order",
        "last_order",
        zero_if_null(F.col("orders")).alias("orders"),
        zero_if_null(F.col("lines")).alias("lines"),
        zero_if_null(F.col("units")).alias("units"),
        zero_if_null(F.col("revenue"), "double").alias("revenue"),
    )


def rfm_scores(t: Tables) -> DataFrame:
    """Recency (days to the day after the last order in the table),
    frequency (distinct orders) and monetary value per buying customer."""
    v = with_value(_buyer_lines(t), t.product_catalog)
    as_of = F.date_add(
        with_order_day(t.order_lines, valid_only=True).select(F.max("order_day")).scalar(), 1
    )
    per = v.groupBy("CustomerKey").agg(
        F.max("order_day").alias("last_day"),
        F.countDistinct("OrderNumber").alias("frequency"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("monetary"),
    )
    return per.select(
        "CustomerKey",
        F.datediff(as_of, F.col("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_rfm(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every buying customer."""
    return rfm_scores(Tables(spark, source_dir))


def _customer_months(t: Tables) -> DataFrame:
    """Distinct (customer, month) activity with the customer's first month."""
    months = _buyer_lines(t).select(
        "CustomerKey", F.trunc("order_day", "month").alias("month_start")
    ).distinct()
    first = F.min("month_start").over(Window.partitionBy("CustomerKey"))
    return months.withColumn("first_month", first)


def new_vs_returning_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month, buying customers whose first month it is and those who
    bought before."""
    m = _customer_months(Tables(spark, source_dir))
    is_new = F.col("month_start") == F.col("first_month")
    return m.groupBy(
        F.year("month_start").alias("year"), F.month("month_start").alias("month")
    ).agg(
        F.count(F.when(is_new, 1)).alias("new_customers"),
        F.count(F.when(~is_new, 1)).alias("returning_customers"),
    )


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-order-month cohort buying again N months later."""
    m = _customer_months(Tables(spark, source_dir))
    m = m.select(
        F.date_format("first_month", "yyyy-MM").alias("cohort"),
        F.months_between("month_start", "first_month").cast("int").alias("months_since"),
    )
    active = m.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("customers"))
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).withColumn(
        "retention", F.col("customers") / F.col("cohort_size")
    )


def customer_order_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer with two or more buying days: number, mean and longest
    gap in days between consecutive buying days."""
    t = Tables(spark, source_dir)
    days = _buyer_lines(t).select("CustomerKey", "order_day").distinct()
    w = Window.partitionBy("CustomerKey").orderBy("order_day")
    gaps = days.withColumn(
        "gap", F.datediff("order_day", F.lag("order_day").over(w))
    ).where(F.col("gap").isNotNull())
    return gaps.groupBy("CustomerKey").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg("gap").alias("avg_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


def active_customers_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact distinct buying customers per month, plus guest lines."""
    t = Tables(spark, source_dir)
    v = with_order_day(t.order_lines, valid_only=True)
    return v.groupBy(F.year("order_day").alias("year"), F.month("order_day").alias("month")).agg(
        F.countDistinct("CustomerKey").alias("customers"),
        F.count(F.when(F.col("CustomerKey").isNull(), 1)).alias("guest_lines"),
    )


def demographic_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buying customers, orders and revenue by education level and
    occupation.  An order has one customer, so lines are first reduced to one
    row per order."""
    t = Tables(spark, source_dir)
    v = with_value(t.order_lines.where(F.col("CustomerKey").isNotNull()), t.product_catalog)
    per_order = v.groupBy("CustomerKey", "OrderNumber").agg(F.sum("value").alias("value"))
    people = t.shoppers.dropDuplicates(["CustomerKey"]).select(
        "CustomerKey", "EducationLevel", "Occupation"
    )
    j = per_order.join(people, "CustomerKey", "inner")
    return j.groupBy("EducationLevel", "Occupation").agg(
        F.countDistinct("CustomerKey").alias("customers"),
        F.count("OrderNumber").alias("orders"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue"),
    )


def income_band_basket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average lines and units per order for each customer income level
    (income text such as ``$60,000`` read as a number)."""
    t = Tables(spark, source_dir)
    orders = t.order_lines.where(F.col("CustomerKey").isNotNull()).groupBy(
        "CustomerKey", "OrderNumber"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        zero_if_null(F.sum("OrderQuantity")).alias("units"),
    )
    people = t.shoppers.dropDuplicates(["CustomerKey"]).select(
        "CustomerKey", parse_amount("AnnualIncome").alias("income")
    )
    j = orders.join(people, "CustomerKey", "inner")
    return j.groupBy("income").agg(
        F.countDistinct("CustomerKey").alias("customers"),
        F.count("OrderNumber").alias("orders"),
        F.avg("lines").alias("avg_lines"),
        F.avg("units").alias("avg_units"),
    )


def customer_segments_kmeans(
    spark: SparkSession, source_dir: str, k: int = 5, seed: int = 7
) -> DataFrame:
    """Five customer segments from standardised log recency, frequency and
    monetary value (k-means)."""
    rfm = rfm_scores(Tables(spark, source_dir))
    feats = rfm.select(
        "CustomerKey",
        F.log1p("recency_days").alias("r"),
        F.log1p("frequency").alias("f"),
        F.log1p("monetary").alias("m"),
    )
    stats = feats.agg(
        *[F.avg(c).alias(f"mu_{c}") for c in "rfm"],
        *[F.stddev_pop(c).alias(f"sd_{c}") for c in "rfm"],
    ).first()
    def z(c):
        sd = stats[f"sd_{c}"] or 1.0
        return (F.col(c) - F.lit(stats[f"mu_{c}"])) / F.lit(sd)
    std = feats.select(
        "CustomerKey",
        z("r").alias("f_recency"),
        z("f").alias("f_frequency"),
        z("m").alias("f_monetary"),
    )
    return assign_segments(std, ["f_recency", "f_frequency", "f_monetary"], k=k, seed=seed)


def age_in_years(birth, day):
    """Whole years from ``birth`` to ``day`` (the birthday must have passed)."""
    before = (F.month(day) < F.month(birth)) | (
        (F.month(day) == F.month(birth)) & (F.dayofmonth(day) < F.dayofmonth(birth))
    )
    return (F.year(day) - F.year(birth) - F.when(before, 1).otherwise(0)).cast("int")


def customer_age_band_revenue(spark: SparkSession, source_dir: str, width: int = 10) -> DataFrame:
    """Buying customers, lines and revenue by the customer's age on the order
    day, in bands of ``width`` years (``age_band`` is the band's lower
    bound).  Lines need a known customer with a valid birth day and a valid
    order day."""
    t = Tables(spark, source_dir)
    v = with_value(with_order_day(t.order_lines.where(F.col("CustomerKey").isNotNull()), valid_only=True),
                   t.product_catalog)
    people = t.shoppers.dropDuplicates(["CustomerKey"]).select(
        "CustomerKey", parse_mdy("BirthDate").alias("birth")
    ).where(F.col("birth").isNotNull())
    j = v.join(people, "CustomerKey", "inner").withColumn("age", age_in_years(F.col("birth"), F.col("order_day")))
    return j.groupBy((F.floor(F.col("age") / width) * width).cast("int").alias("age_band")).agg(
        F.countDistinct("CustomerKey").alias("customers"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue"),
    )
