"""Bronze-to-silver curation of the retail tables.

Each table has a spec: the raw table it comes from, the transform applied on
the way to silver, the silver folder and the gold view.  Transforms keep the
row count and pass every column they do not touch through unchanged; a
replaced column keeps its position and new columns go at the end.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from tierlake.functions import (
    first_token,
    join_text,
    month_of,
    multiply,
    parse_mdy,
    parse_mdy_strict,
    rewrite,
    year_of,
)


def _day(df: DataFrame, name: str, strict: bool = False) -> Column:
    """DATE of a column: text is read as ``M/d/yyyy``; a column a reader
    already typed as a date or timestamp is only cast.  ``strict`` fails the
    job on a value that is not a valid day instead of giving NULL."""
    if isinstance(df.schema[name].dataType, (DateType, TimestampType, TimestampNTZType)):
        return F.col(name).cast("date")
    return parse_mdy_strict(name) if strict else parse_mdy(name)


def curate_calendar(df: DataFrame, strict: bool = False) -> DataFrame:
    """``Date`` becomes a DATE (``M/d/yyyy``; invalid days give NULL, or
    fail the job when ``strict``), then ``Month`` and ``Year`` of it are
    added."""
    df = df.withColumn("Date", _day(df, "Date", strict))
    return df.withColumns({"Month": month_of("Date"), "Year": year_of("Date")})


def curate_customers(df: DataFrame) -> DataFrame:
    """Adds ``fullName``: prefix, first and last name joined by one space,
    NULL parts skipped, empty parts kept, never NULL."""
    return df.withColumn("fullName", join_text("Prefix", "FirstName", "LastName"))


def curate_products(df: DataFrame) -> DataFrame:
    """Cuts ``ProductSKU`` to its text before the first '-' and
    ``ProductName`` to its text before the first space."""
    return df.withColumns(
        {
            "ProductSKU": first_token("ProductSKU", "-"),
            "ProductName": first_token("ProductName", " "),
        }
    )


def curate_sales(df: DataFrame, strict: bool = False) -> DataFrame:
    """``StockDate`` becomes midnight of its day (TIMESTAMP_NTZ, NULL when not
    a valid ``M/d/yyyy`` day, or a failed job when ``strict``); every
    upper-case 'S' of ``OrderNumber`` becomes 'T'; ``multiply`` =
    ``OrderLineItem * OrderQuantity`` is added."""
    return df.withColumns(
        {
            "StockDate": _day(df, "StockDate", strict).cast("timestamp_ntz"),
            "OrderNumber": rewrite("OrderNumber", "S", "T"),
            "multiply": multiply("OrderLineItem", "OrderQuantity"),
        }
    )


def unchanged(df: DataFrame) -> DataFrame:
    """Typed copy, values unchanged."""
    return df


@dataclass(frozen=True)
class TableSpec:
    name: str  # lake table name
    source: str  # raw table the rows come from
    curate: Callable[[DataFrame], DataFrame]
    silver: str | None  # silver folder; None keeps the table in bronze only
    view: str | None  # gold view name
    replaces: tuple[str, ...] = ()  # source columns the curation rewrites
    in_loads: bool = False  # several writers add to the silver folder


RETAIL_TABLES: tuple[TableSpec, ...] = (
    TableSpec("calendar", "calendar_days", curate_calendar, "calendar", "calendar", ("Date",)),
    TableSpec("customers", "shoppers", curate_customers, "customers", "customers"),
    TableSpec("categories", "product_categories", unchanged, None, None),
    TableSpec("subcategories", "product_subcategories", unchanged, "subcategories", "subcat"),
    TableSpec("products", "product_catalog", curate_products, "products", "products",
              ("ProductSKU", "ProductName")),
    TableSpec("returns", "product_returns", unchanged, "returns", "returns"),
    TableSpec("sales", "order_lines", curate_sales, "sales", "sales", ("StockDate", "OrderNumber"), True),
    TableSpec("territories", "sales_territories", unchanged, "territories", "territories"),
)

SPEC_BY_NAME = {spec.name: spec for spec in RETAIL_TABLES}


def retail_tables(sources: dict[str, str]) -> tuple[TableSpec, ...]:
    """The retail specs with their raw sources renamed, for a landing whose
    files use other names: ``{"calendar": "Shop_Calendar", "sales": "Shop_Sales", ...}``.
    Silver folders and views keep their names."""
    return tuple(replace(s, source=sources.get(s.name, s.source)) for s in RETAIL_TABLES)
