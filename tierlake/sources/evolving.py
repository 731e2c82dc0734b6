"""Parquet tables whose columns change from one append to the next.

Files are never rewritten.  The table's schema is kept beside them: a column new
in an append is added, and one with a wider type widens the column.  Readers get
all files with that schema, so a row has NULL in columns that its file lacks.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tierlake.sources.parquet import LOAD, SchemaMismatch, stored_schema, write_load

# Types that hold all values of those before them in the same row.
WIDENING = (("tinyint", "smallint", "int", "bigint"), ("float", "double"), ("tinyint", "smallint", "int", "double"))


def _wider(name: str, old: StructField, new: StructField) -> StructField:
    a, b = old.dataType.simpleString(), new.dataType.simpleString()
    if a == b:
        return old
    for types in WIDENING:
        if a in types and b in types:
            return max(old, new, key=lambda field: types.index(field.dataType.simpleString()))
    raise SchemaMismatch(f"column {name} is {a} in the table and {b} in the new rows")


def merged_schema(table: StructType, rows: StructType) -> StructType:
    """Schema of a table after rows of another one join it, by column name.
    Raises ``SchemaMismatch`` for types of which neither holds the other's values."""
    new = {field.name: field for field in rows.fields}
    fields = [_wider(f.name, f, new.pop(f.name)) if f.name in new else f for f in table.fields]
    return StructType([StructField(f.name, f.dataType) for f in [*fields, *new.values()]])


def table_schema(spark: SparkSession, path: str) -> StructType | None:
    """The current schema of an evolving table, None before the first append."""
    log = f"{path.rstrip('/')}/_schemas"
    if stored_schema(spark, log) is None:
        return None
    return StructType.fromJson(json.loads(spark.read.parquet(log).orderBy(F.desc("number")).first().schema))


def append_evolving(df: DataFrame, path: str, load: str) -> None:
    """Add ``df`` to the table in ``path`` as the load named ``load``; the same load
    written again is replaced.  Rows that do not fit are refused before anything
    is written."""
    spark, log = df.sparkSession, f"{path.rstrip('/')}/_schemas"
    old = table_schema(spark, path)
    schema = merged_schema(old or StructType(), df.schema)
    if schema != old:
        number = 1 + (spark.read.parquet(log).count() if old else 0)
        spark.createDataFrame([(number, schema.json())], "number BIGINT, schema STRING").coalesce(1).write.mode("append").parquet(log)
    write_load(df, path, load, guard=False)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """All rows of an evolving table with its current schema."""
    schema = table_schema(spark, path)
    if schema is None:
        raise ValueError(f"no rows have been added to {path}")
    return spark.read.schema(schema).parquet(path).drop(LOAD)
