"""The raw retail tables: their names, declared column types and readers.

A *source folder* holds one Parquet dataset per table, named
``<table>.parquet``.  The declared types are used whenever a table is read
back from text (bronze CSV), so types never depend on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared types of the raw tables, in column order.
SCHEMAS: dict[str, str] = {
    "order_lines": (
        "OrderDate STRING, StockDate STRING, OrderNumber STRING, ProductKey BIGINT, "
        "CustomerKey BIGINT, TerritoryKey BIGINT, OrderLineItem INT, OrderQuantity INT, "
        "source_file STRING, extracted_at TIMESTAMP_NTZ"
    ),
    "shoppers": (
        "CustomerKey BIGINT, Prefix STRING, FirstName STRING, LastName STRING, "
        "BirthDate STRING, MaritalStatus STRING, Gender STRING, EmailAddress STRING, "
        "AnnualIncome STRING, TotalChildren INT, EducationLevel STRING, "
        "Occupation STRING, HomeOwner STRING"
    ),
    "product_returns": (
        "ReturnDate STRING, TerritoryKey BIGINT, ProductKey BIGINT, ReturnQuantity INT"
    ),
    "product_catalog": (
        "ProductKey BIGINT, ProductSubcategoryKey BIGINT, ProductSKU STRING, "
        "ProductName STRING, ModelName STRING, ProductDescription STRING, "
        "ProductColor STRING, ProductSize STRING, ProductStyle STRING, "
        "ProductCost DOUBLE, ProductPrice DOUBLE"
    ),
    "product_subcategories": (
        "ProductSubcategoryKey BIGINT, SubcategoryName STRING, ProductCategoryKey BIGINT"
    ),
    "product_categories": "ProductCategoryKey BIGINT, CategoryName STRING",
    "sales_territories": (
        "SalesTerritoryKey BIGINT, Region STRING, Country STRING, Continent STRING"
    ),
    "calendar_days": "Date STRING",
    "ingest_manifest": "p_rel_url STRING, p_sink_folder STRING, p_sink_file STRING",
}

RAW_TABLES = tuple(SCHEMAS)


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table; Parquet keeps its own schema, filters and column
    selections made later are pushed into the scan."""
    return spark.read.parquet(table_path(source_dir, name))


def distinct_shoppers(shoppers: DataFrame) -> DataFrame:
    """One row per customer.  Repeated shopper rows are exact copies, so any
    copy may stand for the customer; a keyed dedupe avoids comparing all
    thirteen columns."""
    return shoppers.dropDuplicates(["CustomerKey"])


def register_tables(
    spark: SparkSession, source_dir: str, names: tuple[str, ...] = RAW_TABLES
) -> list[str]:
    """Register the raw tables as temporary views under their own names, so
    they can be queried with ``spark.sql``; the views read the Parquet files
    at query time, with filters and column lists pushed into the scan."""
    for name in names:
        read_table(spark, source_dir, name).createOrReplaceTempView(name)
    return list(names)
