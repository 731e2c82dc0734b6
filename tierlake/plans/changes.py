"""Changes to a finished lake: what a refresh changed, what its views serve, and
erasure of customers."""

from __future__ import annotations

from functools import reduce
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.operators.lookup import left_join_nullable_key
from tierlake.plans.curation import SPEC_BY_NAME
from tierlake.plans.lake import LakeLog, open_lake, refresh_lake
from tierlake.session import workspace
from tierlake.sources.csv import read_csv, write_csv
from tierlake.sources.generations import NAMES
from tierlake.sources.manifest import CsvSourceFolder, SourceFolder, plan_entries
from tierlake.sources.parquet import LOAD, stored_schema
from tierlake.tables import read_table


def describe_views(spark: SparkSession, views: list[str]) -> DataFrame:
    """One row per view and column: its place, name and type, the rows of the view
    and how many of them are NULL there.  Each view is scanned once."""
    parts = []
    for view in views:
        df = spark.table(view)
        nulls = [F.count_if(F.col(f"`{c}`").isNull()).alias(f"_{i}") for i, c in enumerate(df.columns)]
        counts = df.agg(F.count(F.lit(1)).alias("_rows"), *nulls)
        columns = F.explode(F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"),
                     F.col("_rows").alias("rows"), F.col(f"_{i}").alias("nulls"))
            for i, (name, kind) in enumerate(df.dtypes)
        ]))
        parts.append(counts.select(columns.alias("_c")).select(F.lit(view).alias("view_name"), "_c.*"))
    return reduce(DataFrame.unionByName, parts)


def reopen_lake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill a lake, forget its views as a new session would, publish them again
    from the root folder alone and describe what they serve."""
    root = workspace(spark, "lake")
    refresh_lake(spark, read_table(spark, source_dir, "ingest_manifest"), SourceFolder(spark, source_dir), root)
    for view in open_lake(spark, root):
        spark.sql(f"DROP VIEW {view}")
    return describe_views(spark, open_lake(spark, root))


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: how many rows there were and are, and how many were added and
    removed.  Repeats count and NULL equals NULL."""
    both = before.select("*", F.lit(1).alias("_b"), F.lit(0).alias("_a")).unionByName(
        after.select("*", F.lit(0).alias("_b"), F.lit(1).alias("_a"))
    )
    copies = both.groupBy(*before.columns).agg(F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
    totals = {
        "rows_before": F.col("_b"), "rows_after": F.col("_a"),
        "rows_added": F.greatest(F.col("_a") - F.col("_b"), F.lit(0)),
        "rows_removed": F.greatest(F.col("_b") - F.col("_a"), F.lit(0)),
    }
    return copies.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(name) for name, n in totals.items()])


def missing_rows(reads: dict[str, DataFrame], states: dict[str, DataFrame]) -> DataFrame:
    """One row per read: its name as ``moment``, its ``rows`` and, for each state of
    the table, ``<state>_missing``, how many of its rows the read lacks.  Repeats
    count and NULL equals NULL.

    Rows are told apart by two 64-bit hashes over all columns, so that no whole row
    is shuffled.  Reads and states with equal sums of these hold the same rows;
    only one of them takes part in the comparison."""
    every = {**{f"_read_{name}": df for name, df in reads.items()}, **{f"_state_{name}": df for name, df in states.items()}}
    columns = [F.col(f"`{c}`") for c in next(iter(every.values())).columns]
    # A hash passes over NULLs, so their places are hashed too.
    hashes = [F.xxhash64(F.lit(n), *columns, *[c.isNull() for c in columns]).alias(f"_hash_{n}") for n in (1, 2)]
    every = {name: df.select(*hashes) for name, df in every.items()}
    sums = [F.sum(F.col(f"_hash_{n}").cast("decimal(20,0)")) for n in (1, 2)]
    parts = [df.agg(F.count(F.lit(1)), *sums).select(F.lit(name), "*") for name, df in every.items()]
    first: dict[tuple, str] = {}
    same = {name: first.setdefault(tuple(held), name) for name, *held in reduce(DataFrame.union, parts).collect()}
    tagged = reduce(DataFrame.unionByName, [
        every[name].select("*", *[F.lit(int(other == name)).alias(other) for other in first.values()]) for name in first.values()
    ])
    copies = tagged.groupBy("_hash_1", "_hash_2").agg(*[F.sum(name).alias(name) for name in first.values()])
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    held = lambda name: F.col(same[name])
    lacks = lambda read, state: F.greatest(held(f"_state_{state}") - held(f"_read_{read}"), F.lit(0))
    totals = copies.agg(*[
        F.struct(total(held(f"_read_{r}")).alias("rows"), *[total(lacks(r, s)).alias(f"{s}_missing") for s in states]).alias(r)
        for r in reads
    ])
    rows = F.explode(F.array(*[F.struct(F.lit(r).alias("moment"), F.col(r).alias("_t")) for r in reads]))
    return totals.select(rows.alias("_r")).select("_r.moment", "_r._t.*")


def refresh_with_changes(
    spark: SparkSession, manifest: DataFrame, sources: SourceFolder | CsvSourceFolder, lake_root: str
) -> DataFrame:
    """Refresh a finished lake and report, per gold view, its rows before and
    after and how many were added and removed (repeats count)."""
    # Reads planned before the refresh go on with the rows of that time.
    before = {view: spark.table(view) for view in open_lake(spark, lake_root)}
    refresh_lake(spark, manifest, sources, lake_root)
    return reduce(DataFrame.unionByName, [
        row_changes(old, spark.table(view)).select(F.lit(view).alias("view_name"), "*") for view, old in before.items()
    ])


class _Folder:
    """A folder of the lake, named relative to its root."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark, self.name, self.path = spark, name, f"{root}/{name}"
        self.csv = name.startswith("bronze/")
        self.aside = f"{root}/_erasure/rows/{quote(name, safe='')}"

    def read(self) -> DataFrame:
        # Bronze values are read as text, so that those kept stay as they are.
        return read_csv(self.spark, self.path) if self.csv else self.spark.read.parquet(self.path)

    def replace(self, log: LakeLog) -> None:
        """Put the rows written aside in place of the folder's, then empty the copy."""
        kept = self.spark.read.parquet(self.aside)
        if self.csv:
            write_csv(kept, self.path, compression="gzip")
        else:
            kept.write.mode("overwrite").parquet(self.path)
        log.record("aside", quote(self.name, safe=""), "replaced", 0)
        self.spark.createDataFrame([], kept.schema).write.mode("overwrite").parquet(self.aside)

    def erase(self, keys: DataFrame, log: LakeLog) -> bool:
        """Erase the customers in ``keys``; False if the folder holds none of them."""
        rows = self.read()
        keys = keys.select(F.col("CustomerKey").cast(rows.schema["CustomerKey"].dataType)).distinct()
        if rows.join(keys, "CustomerKey", "left_semi").isEmpty():
            return False
        if "OrderNumber" in rows.columns:
            marked = keys.withColumn("_erase", F.lit(True))
            found = left_join_nullable_key(rows, marked, "CustomerKey", ["OrderNumber", "OrderLineItem"])
            kept = found.withColumn("CustomerKey", F.when(F.col("_erase").isNull(), F.col("CustomerKey")))
        else:
            kept = rows.join(keys, "CustomerKey", "left_anti")
        kept.select(*rows.columns).write.mode("overwrite").parquet(self.aside)
        log.record("aside", quote(self.name, safe=""), "written", 0)
        self.replace(log)
        return True


def erase_customers(
    spark: SparkSession, manifest: DataFrame, sources: SourceFolder | CsvSourceFolder, lake_root: str, keys: DataFrame
) -> list[str]:
    """Erase the customers in ``keys`` (``CustomerKey``) from bronze and silver,
    and with that from gold; their sales stay as guest sales.  Returns the folders
    that were rewritten: those that held one of the customers.

    A folder's remaining rows are first written aside and recorded, then replace
    the folder.  After a stop in between, the next call first finishes that copy,
    so no other row is lost.  The sources must drop the customers too, or the next
    refresh brings them back."""
    root = lake_root.rstrip("/")
    log = LakeLog(spark, f"{root}/_erasure/log")
    for (_, name), (state, _) in log.completed().items():
        if state == "written":
            _Folder(spark, root, unquote(name)).replace(log)
    customers, sales = SPEC_BY_NAME["customers"], SPEC_BY_NAME["sales"]
    held = [e for e in plan_entries(manifest, sources) if e.table in (customers.source, sales.source)]
    loads = spark.read.parquet(f"{root}/silver/{sales.silver}").select(LOAD).distinct().collect()
    # Both generations, as the one not served still holds the rows of earlier days.
    tables = [f"silver/{generation}/{spec.silver}" for generation in NAMES for spec in (customers, sales)]
    names = [
        *[f"bronze/{e.sink_folder}" for e in held],
        *[name for name in tables if stored_schema(spark, f"{root}/{name}") is not None],
        *[f"silver/{sales.silver}/{LOAD}={quote(r[0], safe='')}" for r in loads],
    ]
    # Held in memory and counted, so that Spark knows how few they are and need not
    # shuffle all sales to find theirs.
    keys = keys.distinct().persist()
    try:
        keys.count()
        return [name for name in names if _Folder(spark, root, name).erase(keys, log)]
    finally:
        keys.unpersist()
