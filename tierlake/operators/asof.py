"""As-of lookup: for each probe row, the latest lookup day on or before
the probe's day within the same key.

Spark has no as-of join, and a range join on ``day <= probe day`` would pair
every probe with every earlier lookup row.  Instead the lookup side is
reduced to its distinct days per key (at most one per calendar day, so a hot
key stays small), collected per key into a sorted array, and joined to the
probes by key equality.  The match is then picked from the array with
built-in array functions, inside the JVM.  The arrays are one row per key,
so the planner may broadcast them when small; otherwise the join is a
shuffle join whose skewed keys adaptive execution splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.operators.lookup import left_join_nullable_key


def asof_latest_day(
    probes: DataFrame,
    probe_day: str,
    lookup: DataFrame,
    lookup_day: str,
    keys: Sequence[str],
    out: str = "matched_day",
) -> DataFrame:
    """``probes`` with ``out`` = greatest ``lookup_day`` <= ``probe_day``
    among lookup rows with equal ``keys`` (NULL when none, or when the
    probe day or a key is NULL).  Every probe row is kept, repeats included."""
    days = (
        lookup.where(F.col(lookup_day).isNotNull())
        .select(*keys, F.col(lookup_day).alias("_d"))
        .distinct()
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list("_d")).alias("_days"))
    )
    joined = probes.join(days, list(keys), "left")
    earlier = F.filter(F.col("_days"), lambda d: d <= F.col(probe_day))
    return joined.withColumn(
        out, F.when(F.col(probe_day).isNotNull(), F.array_max(earlier))
    ).drop("_days")


def asof_latest_row(
    probes: DataFrame, at: str, lookup: DataFrame, since: str, key: str, out: str, salt_cols: Sequence[str]
) -> DataFrame:
    """``probes`` with ``out`` = the lookup row of the same ``key`` with the
    greatest ``since`` <= ``at``, as a struct (NULL when there is none).

    For lookups with few rows a key, such as prices or versions of a customer.
    Equal lookup rows count once.  Every probe row is kept; those with a NULL
    key are spread by ``salt_cols``."""
    rest = [c for c in lookup.columns if c not in (key, since)]
    rows = lookup.groupBy(key).agg(F.collect_set(F.struct(since, *rest)).alias("_rows"))
    joined = left_join_nullable_key(probes, rows, key, list(salt_cols))
    return joined.withColumn(out, F.array_max(F.filter("_rows", lambda r: r[since] <= F.col(at)))).drop("_rows")
