"""Data-quality reports over the raw extracts: late arrivals, repeated
lines, orphan references and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions import parse_mdy
from tierlake.operators.dedupe import repeated_keys, same_key
from tierlake.operators.profile import profile_columns
from tierlake.plans.common import Tables
from tierlake.tables import RAW_TABLES


def late_arrivals_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines that arrived in an extract of another year than their order
    year, per extract and order year, with first and last arrival."""
    t = Tables(spark, source_dir)
    v = t.order_lines.select(
        "source_file",
        F.regexp_extract("source_file", r"([0-9]{4})", 1).cast("int").alias("extract_year"),
        F.year(parse_mdy("OrderDate")).alias("order_year"),
        "extracted_at",
    ).where(F.col("order_year") != F.col("extract_year"))
    return v.groupBy("source_file", "order_year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("extracted_at").alias("first_arrival"),
        F.max("extracted_at").alias("last_arrival"),
    )


def duplicate_lines_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line identities (exact order number, line item) held by two or more
    rows, with the number of copies, extracts, and whether all copies are
    equal in every column.  Repeated identities are found from the key columns
    alone; only their rows are compared, as min(row) = max(row)."""
    t = Tables(spark, source_dir)
    lines = t.order_lines
    row = F.struct(*[F.col(c) for c in lines.columns])
    key = ["OrderNumber", "OrderLineItem"]
    repeated = repeated_keys(lines, key)
    copies = lines.join(repeated, same_key(lines, repeated, key), "left_semi")
    return copies.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("source_file").alias("extracts"),
        F.min(row).eqNullSafe(F.max(row)).alias("identical"),
    )


# The references checked: (fact table, column, dimension table, dimension key).
REFERENCES = (
    ("order_lines", "ProductKey", "product_catalog", "ProductKey"),
    ("product_returns", "ProductKey", "product_catalog", "ProductKey"),
    ("order_lines", "CustomerKey", "shoppers", "CustomerKey"),
    ("order_lines", "TerritoryKey", "sales_territories", "SalesTerritoryKey"),
    ("product_returns", "TerritoryKey", "sales_territories", "SalesTerritoryKey"),
    ("product_catalog", "ProductSubcategoryKey", "product_subcategories", "ProductSubcategoryKey"),
    ("product_subcategories", "ProductCategoryKey", "product_categories", "ProductCategoryKey"),
)


def orphan_references(
    fact: DataFrame, column: str, dimension: DataFrame, key: str, table_name: str
) -> DataFrame:
    """One row: rows whose non-NULL ``column`` matches no ``key``, distinct
    such values, and rows where ``column`` is NULL.

    The fact column is first reduced to its distinct values with their row
    counts (partially aggregated, so a hot value or the NULLs collapse on
    the map side); only those values are joined to the dimension keys."""
    values = fact.groupBy(F.col(column).alias("_v")).agg(F.count(F.lit(1)).alias("_n"))
    keys = dimension.select(F.col(key).alias("_v")).distinct().withColumn("_hit", F.lit(True))
    joined = values.join(keys, "_v", "left")  # the NULL group is one row and matches nothing
    orphan = F.col("_v").isNotNull() & F.col("_hit").isNull()
    return joined.agg(
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count(F.when(orphan, 1)).alias("orphan_keys"),
        F.coalesce(F.sum(F.when(F.col("_v").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_rows"),
    ).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
        "orphan_rows", "orphan_keys", "null_rows",
    )


def orphan_keys_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan and NULL counts for each foreign key of the retail tables."""
    t = Tables(spark, source_dir)
    parts = [
        orphan_references(getattr(t, fact), col, getattr(t, dim), key, fact)
        for fact, col, dim, key in REFERENCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, NULLs and exact distinct values of every column of every raw
    table."""
    t = Tables(spark, source_dir)
    parts = [profile_columns(getattr(t, name), name) for name in RAW_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
