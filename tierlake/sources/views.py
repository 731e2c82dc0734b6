"""Gold: catalog views over silver folders, read at query time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierlake.sources.parquet import LOAD


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create the view schema if absent.  ``location`` keeps the schema's
    folder out of the process's working directory."""
    sql = f"CREATE SCHEMA IF NOT EXISTS {_quote(schema)}"
    if location:
        sql += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(sql)


def create_view(spark: SparkSession, name: str, path: str, schema: str = "gold") -> str:
    """Create or replace ``schema.name`` as ``SELECT *`` over the Parquet
    folder ``path``.  The view stores no data: rows appended to the folder
    later are visible, and a filter or column list on the view is pushed into
    the Parquet scan.  The names of loads are left out.  A missing folder fails
    here, at creation."""
    target = "parquet.`" + path.replace("`", "``") + "`"
    columns = f"* EXCEPT ({LOAD})" if LOAD in spark.read.parquet(path).columns else "*"
    return create_query_view(spark, name, f"SELECT {columns} FROM {target}", schema)


def create_query_view(spark: SparkSession, name: str, query: str, schema: str = "gold") -> str:
    """Create or replace ``schema.name`` as the SQL ``query``, in one step."""
    spark.sql(f"CREATE OR REPLACE VIEW {_quote(schema)}.{_quote(name)} AS {query}")
    return f"{schema}.{name}"


def read_view(spark: SparkSession, qualified_name: str) -> DataFrame:
    return spark.table(qualified_name)
