"""History of rows that arrive as successive full extracts.

A version is a longest run of consecutive extracts that hold a row with the same
values.  ``valid_from`` is the time of the run's first extract, ``valid_to`` that
of the next extract after the run (NULL while the row is still current).
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierlake.sources.parquet import LOAD, check_loads, stored_schema, write_load

VALIDITY = ("valid_from", "valid_to")


def _stamp(time: datetime.datetime | None) -> Column:
    """A wall-clock time as a literal that no time zone setting can shift."""
    return F.lit(None if time is None else time.isoformat(sep=" ")).cast("timestamp_ntz")


def extract_times(extracts: DataFrame, time: str) -> list[datetime.datetime]:
    """When the extracts were taken, in order: one value for each extract."""
    return sorted(r[0] for r in extracts.select(time).distinct().collect())


def versions(extracts: DataFrame, time: str) -> DataFrame:
    """All versions in ``extracts``, where equal ``time`` marks one extract.
    Repeated rows count once; NULL equals NULL."""
    values = [c for c in extracts.columns if c != time]
    taken = extract_times(extracts, time)
    if not taken:
        return extracts.select(*values, *[_stamp(None).alias(c) for c in VALIDITY])
    times = F.array(*[_stamp(t) for t in taken])
    numbered = extracts.distinct().select(*values, F.array_position(times, F.col(time)).alias("_n"))
    in_order = Window.partitionBy(*values).orderBy("_n")
    runs = numbered.withColumn("_run", F.col("_n") - F.row_number().over(in_order))
    ends = runs.groupBy(*values, "_run").agg(F.min("_n").alias("_first"), F.max("_n").alias("_last"))
    return ends.select(
        *values,
        F.get(times, (F.col("_first") - 1).cast("int")).alias("valid_from"),
        F.get(times, F.col("_last").cast("int")).alias("valid_to"),
    )


class VersionHistory:
    """Versions stored under ``path`` and extended one extract at a time.

    Each extract adds one load that holds only what it changed: versions that
    begin with it, and those that end with it, now with their ``valid_to``.  No
    earlier file is rewritten.  An extract's load follows from the loads before
    it, so adding the latest extract again, also after a stop, replaces its load
    with the same rows."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def add(self, extract: DataFrame, time: datetime.datetime) -> None:
        """Add the full extract taken at ``time``, the latest so far."""
        load = f"extract-{time:%Y%m%dT%H%M%S.%f}"
        values = extract.columns
        seen = extract.distinct().select(
            *values, _stamp(None).alias("valid_from"), F.lit(0).alias("_open"), F.lit(1).alias("_seen")
        )
        schema = extract.select("*", *[_stamp(None).alias(c) for c in VALIDITY]).schema
        check_loads(self.spark, self.path, schema)
        if stored_schema(self.spark, self.path) is not None:
            stored = self.spark.read.parquet(self.path)
            if not stored.where(F.col(LOAD) > load).isEmpty():
                raise ValueError(f"the history already holds extracts later than {time}")
            begun = F.when(F.col("valid_to").isNull(), 1).otherwise(-1)
            earlier = stored.where(F.col(LOAD) < load)
            seen = seen.unionByName(earlier.select(*values, "valid_from", begun.alias("_open"), F.lit(0).alias("_seen")))
        state = seen.groupBy(*values).agg(
            F.max("valid_from").alias("_since"), F.sum("_open").alias("_open"), F.sum("_seen").alias("_seen")
        )
        changed = state.where(F.col("_open") != F.col("_seen"))
        begins = F.col("_seen") == 1
        rows = changed.select(
            *values,
            F.when(begins, _stamp(time)).otherwise(F.col("_since")).alias("valid_from"),
            F.when(~begins, _stamp(time)).alias("valid_to"),
        )
        write_load(rows, self.path, load, guard=False)

    def read(self) -> DataFrame:
        """Every version once."""
        stored = self.spark.read.parquet(self.path).drop(LOAD)
        keys = [c for c in stored.columns if c != "valid_to"]
        return stored.groupBy(*keys).agg(F.max("valid_to").alias("valid_to"))
