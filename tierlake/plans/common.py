"""Reading helpers shared by the analytics jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.functions import parse_mdy
from tierlake.tables import read_table


class Tables:
    """The raw tables a job reads, by name.

    ``source`` is a folder holding ``<table>.parquet`` datasets, or a
    mapping of table names to DataFrames (for instance gold views or a
    filtered slice), or another ``Tables``.  Every analytics job accepts any
    of these as its ``source_dir`` argument::

        sales.order_summary(spark, {"order_lines": spark.table("gold.sales_raw"),
                                    "product_catalog": catalog_df})
    """

    def __init__(self, spark: SparkSession, source: str | Mapping[str, DataFrame] | Tables):
        self.spark = spark
        if isinstance(source, Tables):
            self.source_dir, self.frames = source.source_dir, dict(source.frames)
        elif isinstance(source, Mapping):
            self.source_dir, self.frames = None, dict(source)
        else:
            self.source_dir, self.frames = source, {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "source_dir", "frames"):
            raise AttributeError(name)
        if name in self.frames:
            return self.frames[name]
        if self.source_dir is None:
            raise KeyError(f"no DataFrame given for table {name!r}")
        return read_table(self.spark, self.source_dir, name)


def with_order_day(lines: DataFrame, valid_only: bool = False) -> DataFrame:
    """Adds ``order_day`` (DATE of ``OrderDate``); ``valid_only`` keeps only
    lines whose OrderDate is a valid day."""
    out = lines.withColumn("order_day", parse_mdy("OrderDate"))
    return out.where(F.col("order_day").isNotNull()) if valid_only else out


def zero_if_null(c, kind: str = "bigint"):
    return F.coalesce(c.cast(kind), F.lit(0).cast(kind))
