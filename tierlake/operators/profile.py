"""Column profiles: rows, NULLs and exact distinct values per column.

Columns of one type are unpivoted together to (column number, value) pairs,
then counted with two aggregations: first per (column, value), then per column.
A frequent value is combined before the shuffle, and values keep their type.
Text is compared exactly: case, spaces and Unicode form all count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _count_values(df: DataFrame, numbers: list[int]) -> DataFrame:
    """``number``, rows, nulls and distinct_values of the columns at ``numbers``,
    which have one type."""
    pairs = F.array(*[F.struct(F.lit(n).alias("number"), F.col(f"`{df.columns[n]}`").alias("value")) for n in numbers])
    values = df.select(F.explode(pairs).alias("x")).groupBy("x.number", "x.value").agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy("number").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
        F.count("value").alias("distinct_values"),
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: table_name, column_name, rows, nulls,
    distinct_values (distinct non-NULL values); zeros for an empty table."""
    by_type: dict[str, list[int]] = {}
    for number, (_, kind) in enumerate(df.dtypes):
        by_type.setdefault(kind, []).append(number)
    counts = reduce(DataFrame.unionByName, [_count_values(df, numbers) for numbers in by_type.values()])
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "number INT, column_name STRING")
    return names.join(counts, "number", "left").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("rows", "nulls", "distinct_values")],
    )
