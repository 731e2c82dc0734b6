"""Files that arrive, lines that are damaged, and columns that change.  All rows
are made up."""

import os

import pytest
from pyspark.sql import functions as F
from tierlake.sources.evolving import append_evolving, read_evolving
from tierlake.sources.parquet import SchemaMismatch

DDL = "id INT, note STRING, at TIMESTAMP_NTZ"


def put(folder, name, *lines):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/{name}", "w", encoding="utf-8") as file:
        file.write("\n".join(["id,note,at", *lines]) + "\n")


def test_table_gains_columns_and_wider_types(spark, scratch):
    path = scratch + "/t"
    append_evolving(spark.createDataFrame([(1, 1.5, 3)], "a INT, b FLOAT, n SMALLINT"), path, "one")
    append_evolving(spark.createDataFrame([(2**40, "new", 7)], "a BIGINT, c STRING, n INT"), path, "two")
    append_evolving(spark.createDataFrame([(2.5, 3)], "n DOUBLE, a INT"), path, "three")
    append_evolving(spark.createDataFrame([(2.5, 3)], "n DOUBLE, a INT"), path, "three")
    with pytest.raises(SchemaMismatch, match="column a"):
        append_evolving(spark.createDataFrame([("x",)], "a STRING"), path, "four")
    found = read_evolving(spark, path)
    assert found.dtypes == [("a", "bigint"), ("b", "float"), ("n", "double"), ("c", "string")]
    assert sorted(map(tuple, found.collect())) == [(1, 1.5, 3.0, None), (3, None, 2.5, None), (2**40, None, 7.0, "new")]
    assert found.where(F.col("a") > 2**32).count() == 1
