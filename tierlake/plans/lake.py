"""The lake itself: landing, silver curation, gold views and whole-lake runs.

Layout of a lake root::

    <root>/bronze/<sink folder>/   CSV, one folder per manifest entry
    <root>/silver/refresh-a/<table>/, refresh-b/
                                   Parquet, one folder per curated table; refreshes
                                   write the two generations in turn
    <root>/silver/sales/           sales that extracts added later and streams
                                   bring, one load each
    <root>/_served/                which generation is served
    <root>/_lake_log/              JSON records of completed steps

Gold is a schema of catalog views over the silver folders.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierlake.functions import parse_mdy, year_of
from tierlake.plans.curation import RETAIL_TABLES, SPEC_BY_NAME, TableSpec, curate_sales
from tierlake.session import workspace
from tierlake.sources.csv import read_csv
from tierlake.sources.extracts import check_headers, consolidate, header_report
from tierlake.sources.generations import Generations
from tierlake.sources.manifest import (
    CsvSourceFolder,
    Entry,
    SourceFolder,
    land,
    land_entry,
    plan_entries,
    run_concurrently,
)
from tierlake.sources.parquet import SchemaMismatch, read_parquet, stored_schema, write_load, write_parquet
from tierlake.sources.views import create_query_view, create_schema, create_view
from tierlake.tables import SCHEMAS, read_table

LAYERS = ("source", "bronze", "silver", "gold")
COUNTS_SCHEMA = "table_name STRING, layer STRING, rows BIGINT"
_LOG_SCHEMA = "layer STRING, name STRING, table_name STRING, rows BIGINT, finished_at TIMESTAMP_NTZ"


class LakeRunStopped(RuntimeError):
    """A lake run stopped after its step budget; rerun to continue."""


# ---------------------------------------------------------------- helpers


def _manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "ingest_manifest")


def land_tables(
    spark: SparkSession, source_dir: str, bronze_root: str, tables: Sequence[str], workers: int = 8
) -> list[Entry]:
    """Land only the manifest entries whose source is one of ``tables``.
    The whole manifest is still validated first."""
    sources = SourceFolder(spark, source_dir)
    entries = [e for e in plan_entries(_manifest(spark, source_dir), sources) if e.table in tables]
    run_concurrently([lambda e=e: land_entry(sources, e, bronze_root) for e in entries], workers)
    return entries


def _extracts(entries: Sequence[Entry], bronze_root: str, table: str) -> list[tuple[str, str]]:
    return [
        (e.extract or e.segment, f"{bronze_root}/{e.sink_folder}")
        for e in entries
        if e.table == table
    ]


def read_bronze(
    spark: SparkSession,
    entries: Sequence[Entry],
    bronze_root: str,
    table: str,
    schema: str | None = None,
) -> DataFrame:
    """A table from its bronze folder(s), with its declared column types
    (``schema``, else those of the known raw tables, else inferred from the
    values).  Several folders (yearly extracts) are consolidated after a
    header check."""
    extracts = _extracts(entries, bronze_root, table)
    if not extracts:
        raise ValueError(f"no bronze folder holds {table}")
    schema = schema or SCHEMAS.get(table)
    if len(extracts) == 1:
        return read_csv(spark, extracts[0][1], schema=schema, infer=schema is None)
    if schema is None:
        check_headers(spark, extracts)
        return read_csv(spark, [folder for _, folder in extracts], infer=True)
    return consolidate(spark, extracts, schema)


def write_counted(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Pass ``df`` to ``write`` and return the rows written, counted during the
    write (no second pass)."""
    obs = Observation()
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])


def _silver_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    spec = SPEC_BY_NAME[name]
    path = f"{workspace(spark, 'silver-' + name)}/silver/{spec.silver}"
    write_parquet(spec.curate(read_table(spark, source_dir, spec.source)), path, mode="append")
    return spark.read.parquet(path)


# ------------------------------------------------------------ bronze jobs


def land_manifest_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every dataset of the manifest into its own bronze CSV folder and
    report the rows landed per entry (sink folder, sink file, rows)."""
    bronze = workspace(spark, "bronze") + "/bronze"
    _, report = land(spark, _manifest(spark, source_dir), SourceFolder(spark, source_dir), bronze)
    return report


def bronze_read_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the customers extract, then read its bronze folder back with
    header names and the declared types."""
    bronze = workspace(spark, "bronze") + "/bronze"
    entries = land_tables(spark, source_dir, bronze, ["shoppers"])
    return read_bronze(spark, entries, bronze, "shoppers")


def consolidate_sales_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the yearly sales extracts, then read all of them as one table
    (every row kept, headers checked first)."""
    bronze = workspace(spark, "bronze") + "/bronze"
    entries = land_tables(spark, source_dir, bronze, ["order_lines"])
    return read_bronze(spark, entries, bronze, "order_lines")


def header_drift_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the yearly sales extracts and report each one's header and
    whether it equals the earliest extract's."""
    bronze = workspace(spark, "bronze") + "/bronze"
    entries = land_tables(spark, source_dir, bronze, ["order_lines"])
    return header_report(spark, _extracts(entries, bronze, "order_lines"))


def bronze_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the product categories and load them from bronze with typed
    columns.  They stay in memory: no silver folder, no view."""
    bronze = workspace(spark, "bronze") + "/bronze"
    entries = land_tables(spark, source_dir, bronze, ["product_categories"])
    return read_bronze(spark, entries, bronze, "product_categories")


# ------------------------------------------------------------ silver jobs


def silver_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate the calendar (parsed Date, Month, Year) into a silver folder."""
    return _silver_job(spark, source_dir, "calendar")


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate customers (added fullName) into a silver folder."""
    return _silver_job(spark, source_dir, "customers")


def silver_subcategories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy product subcategories, values unchanged, into a silver folder."""
    return _silver_job(spark, source_dir, "subcategories")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate products (SKU and name cut to their first token) into silver."""
    return _silver_job(spark, source_dir, "products")


def silver_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy product returns, values unchanged, into a silver folder."""
    return _silver_job(spark, source_dir, "returns")


def silver_territories(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copy sales territories, values unchanged, into a silver folder."""
    return _silver_job(spark, source_dir, "territories")


def silver_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate all sales lines (stock date parsed, order number rewritten,
    ``multiply`` added) into a silver folder."""
    return _silver_job(spark, source_dir, "sales")


def silver_parquet_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the sales curation twice into one silver folder (append) and read
    every Parquet file of it back as one table."""
    path = workspace(spark, "silver-sales") + "/silver/sales"
    curated = curate_sales(read_table(spark, source_dir, "order_lines"))
    write_parquet(curated, path, mode="append")
    write_parquet(curated, path, mode="append")
    return spark.read.parquet(path)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """``n`` rows of ``df`` for a quick look: any ``n`` (the scan stops
    early), or the first ``n`` by ``order_by`` when the result must be
    repeatable (a per-task top-n, then one merge)."""
    return df.orderBy(*order_by).limit(n) if order_by else df.limit(n)


def preview_rows(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """Five rows of the curated customers for a quick look (any five)."""
    return preview(silver_customers(spark, source_dir), n)


def sales_by_order_year_partitioned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write curated sales partitioned by order year, so that a filter on
    ``order_year`` reads only that partition, and read the folder back."""
    path = workspace(spark, "silver-sales-by-year") + "/silver/sales_by_order_year"
    curated = curate_sales(read_table(spark, source_dir, "order_lines"))
    curated = curated.withColumn("order_year", year_of(parse_mdy("OrderDate")))
    # Each task gets a bounded part of one year: it has little to sort by year before
    # it writes, and a year gets few files.
    write_parquet(curated.hint("rebalance", "order_year"), path, mode="overwrite", partition_by=["order_year"])
    return spark.read.schema(curated.schema).parquet(path)


def append_schema_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append the returns to an empty folder twice, then once more with
    ``ReturnQuantity`` as text.  The third append is refused before any file
    is written.  One report row per attempt with the rows held afterwards."""
    path = workspace(spark, "guarded") + "/silver/returns"
    returns = read_table(spark, source_dir, "product_returns")
    attempts = [
        returns,
        returns,
        returns.withColumn("ReturnQuantity", F.col("ReturnQuantity").cast("string")),
    ]
    report = []
    for number, df in enumerate(attempts, start=1):
        try:
            write_parquet(df, path, mode="append")
            status = "appended"
        except SchemaMismatch:
            status = "rejected"
        held = spark.read.parquet(path).count() if stored_schema(spark, path) else 0
        report.append((number, status, held))
    return spark.createDataFrame(report, "attempt INT, status STRING, rows_after BIGINT")


def parse_dates_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Divert sales lines whose StockDate is present but not a valid day to a
    quarantine folder with a reason; curate the other lines to silver.
    Returns the quarantined rows as stored."""
    root = workspace(spark, "quarantine")
    lines = read_table(spark, source_dir, "order_lines")
    bad = F.col("StockDate").isNotNull() & parse_mdy("StockDate").isNull()
    quarantine = lines.where(bad).withColumn("reason", F.lit("invalid StockDate"))
    write_parquet(quarantine, f"{root}/quarantine/sales", mode="append")
    write_parquet(curate_sales(lines.where(~bad)), f"{root}/silver/sales", mode="append")
    return spark.read.schema(quarantine.schema).parquet(f"{root}/quarantine/sales")


def incremental_extract_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales extracts arrive one at a time; after each arrival the
    loader curates the extracts not yet loaded and appends them to silver
    sales, recording each in a load log.  The loader is run again after the
    last arrival to show that a rerun adds nothing.  Returns the rows of each
    extract held in silver sales."""
    root = workspace(spark, "incremental")
    bronze, silver, log = f"{root}/bronze", f"{root}/silver/sales", f"{root}/_load_log"
    sources = SourceFolder(spark, source_dir)
    entries = [e for e in plan_entries(_manifest(spark, source_dir), sources) if e.table == "order_lines"]
    arrived: list[tuple[str, str]] = []
    for entry in sorted(entries, key=lambda e: e.segment):
        land_entry(sources, entry, bronze)
        arrived.append((entry.extract or entry.segment, f"{bronze}/{entry.sink_folder}"))
        load_new_extracts(spark, arrived, silver, log)
    load_new_extracts(spark, arrived, silver, log)
    return (
        read_parquet(spark, silver)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def loaded_extracts(spark: SparkSession, log: str) -> set[str]:
    if stored_schema(spark, log) is None:
        return set()
    return {r.source_file for r in spark.read.parquet(log).select("source_file").distinct().collect()}


def load_new_extracts(
    spark: SparkSession, arrived: Sequence[tuple[str, str]], silver: str, log: str
) -> list[str]:
    """Curate and load every arrived extract ``(name, bronze folder)`` that
    the log does not list yet.

    Each extract becomes a load of its own in the silver folder, then is
    recorded.  A stop between the two leaves the extract unrecorded; the next
    run writes that load again, so an extract is never doubled or left partial.
    Whole-lake runs use the same loads, and streams add theirs beside them.
    A row labelled with another extract's name fails the load."""
    done = loaded_extracts(spark, log)
    loaded = []
    for name, folder in arrived:
        if name in done:
            continue
        label = F.col("source_file")
        stray = F.raise_error(F.concat(F.lit(f"{name} holds a row of "), F.coalesce(label, F.lit("no extract"))))
        rows = read_csv(spark, folder, schema=SCHEMAS["order_lines"]).withColumn(
            "source_file", F.when(label.eqNullSafe(F.lit(name)), label).otherwise(stray.cast("string"))
        )
        n = write_counted(curate_sales(rows), lambda df: write_load(df, silver, name))
        spark.createDataFrame([(name, n)], "source_file STRING, rows BIGINT") \
            .write.mode("append").parquet(log)
        loaded.append(name)
    return loaded


# ------------------------------------------------------------------ gold


def publish_views(
    spark: SparkSession,
    silver_folders: dict[str, str],
    schema: str = "gold",
    schema_location: str | None = None,
) -> list[str]:
    """Create the schema if absent and one view per ``{view: folder}``."""
    create_schema(spark, schema, schema_location)
    return [create_view(spark, view, folder, schema) for view, folder in silver_folders.items()]


def open_lake(
    spark: SparkSession, lake_root: str, tables: Sequence[TableSpec] = RETAIL_TABLES, view_schema: str = "gold"
) -> list[str]:
    """Publish the gold views of a lake from its root folder alone, and return
    their names.  Tables without silver rows yet get no view."""
    root = lake_root.rstrip("/")
    silver = Generations(spark, root)
    create_schema(spark, view_schema, f"{root}/{view_schema}.db")
    queries = {spec.view: silver.query(spec.silver) for spec in tables if spec.view}
    return [create_query_view(spark, view, query, view_schema) for view, query in queries.items() if query]


def publish_gold_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Curate the seven silver tables into empty folders, publish them as
    gold views and report the rows each view returns."""
    root = workspace(spark, "gold")
    specs = [spec for spec in RETAIL_TABLES if spec.silver is not None]
    folders = {spec.view: f"{root}/silver/{spec.silver}" for spec in specs}
    run_concurrently(
        [
            lambda spec=spec: write_parquet(
                spec.curate(read_table(spark, source_dir, spec.source)), folders[spec.view], mode="append"
            )
            for spec in specs
        ],
        8,
    )
    views = publish_views(spark, folders, "gold", f"{root}/gold.db")
    return _view_counts(spark, views)


def _view_counts(spark: SparkSession, views: Sequence[str]) -> DataFrame:
    parts = [
        spark.table(v).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(v).alias("view_name"), "rows")
        for v in views
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ----------------------------------------------------------- whole lake


class LakeLog:
    """Completed steps of lake runs, one small JSON folder per step under the
    log folder.  A step's record is written only after its data is
    committed; separate folders let steps finish concurrently.  A run that
    reached its end is recorded too: the steps before it no longer count as
    done, so the next run reads all sources again."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def completed(self) -> dict[tuple[str, str], tuple[str, int]]:
        try:
            rows = self.spark.read.schema(_LOG_SCHEMA).json(self.path + "/*").collect()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return {}  # no run has completed a step yet
            raise
        ended = max((r.finished_at for r in rows if r.layer == "run"), default=datetime.datetime.min)
        return {(r.layer, r.name): (r.table_name, r.rows) for r in rows if r.finished_at > ended}

    def report(self) -> DataFrame:
        """Completed steps: layer, step name, source table, rows and when the
        step finished (wall-clock time of the Spark driver)."""
        try:
            log = self.spark.read.schema(_LOG_SCHEMA).json(self.path + "/*")
            log.schema  # resolves the path
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return self.spark.createDataFrame([], _LOG_SCHEMA)
            raise
        return log.where(F.col("layer") != "run").orderBy("finished_at", "layer", "name")

    def record(self, layer: str, name: str, table: str, rows: int) -> None:
        finished = datetime.datetime.now()
        self.spark.createDataFrame([(layer, name, table, rows, finished)], _LOG_SCHEMA) \
            .coalesce(1).write.mode("overwrite").json(f"{self.path}/{layer}__{name}")


def build_generation(
    spark: SparkSession,
    manifest: DataFrame,
    sources: SourceFolder | CsvSourceFolder,
    lake_root: str,
    tables: Sequence[TableSpec] = RETAIL_TABLES,
    stop_after: int | None = None,
    workers: int = 8,
    bronze_compression: str | None = "gzip",
) -> str:
    """Load all sources into bronze and from there into the silver generation
    that is not served, and return its name.  What the views serve does not
    change.  See ``refresh_lake``, which also serves the result."""
    root = lake_root.rstrip("/")
    bronze, silver = f"{root}/bronze", Generations(spark, root)
    generation = silver.next()
    log = LakeLog(spark, f"{root}/_lake_log")
    done = log.completed()
    entries = plan_entries(manifest, sources)  # validated before any write
    budget = [stop_after]

    def take(steps: list) -> tuple[list, bool]:
        """The steps the remaining budget allows, and whether any is left."""
        if budget[0] is None:
            return steps, False
        allowed = steps[: max(budget[0], 0)]
        budget[0] -= len(allowed)
        return allowed, len(allowed) < len(steps)

    def land_step(entry: Entry) -> None:
        rows = land_entry(sources, entry, bronze, bronze_compression)
        log.record("bronze", entry.sink_folder, entry.table, rows)

    def silver_step(spec: TableSpec) -> None:
        loaded = read_bronze(spark, entries, bronze, spec.source, sources.schema_of(spec.source))
        folder = silver.folder(spec.silver, generation)
        rows = write_counted(spec.curate(loaded), lambda df: write_parquet(df, folder, mode="overwrite"))
        log.record("silver", f"{spec.name}-{generation}", spec.source, rows)

    pending, short = take([e for e in entries if ("bronze", e.sink_folder) not in done])
    run_concurrently([lambda e=e: land_step(e) for e in pending], workers)
    if short:
        raise LakeRunStopped("step budget used up; rerun to continue")
    # A table without silver folder (the categories) is only loaded when used.
    todo, short = take([s for s in tables if s.silver is not None and ("silver", f"{s.name}-{generation}") not in done])
    run_concurrently([lambda s=s: silver_step(s) for s in todo], workers)
    if short:
        raise LakeRunStopped("step budget used up; rerun to continue")
    return generation


def serve_generation(
    spark: SparkSession, lake_root: str, generation: str, tables: Sequence[TableSpec] = RETAIL_TABLES, view_schema: str = "gold"
) -> list[str]:
    """Let the gold views serve a finished silver generation, and return their names."""
    silver = Generations(spark, lake_root)
    shared = [spec.silver for spec in tables if spec.in_loads]
    for table in shared:
        silver.share(table, generation)
    silver.serve(generation, shared)
    views = open_lake(spark, lake_root, tables, view_schema)
    LakeLog(spark, f"{lake_root.rstrip('/')}/_lake_log").record("run", "finished", "", 0)
    return views


def refresh_lake(
    spark: SparkSession,
    manifest: DataFrame,
    sources: SourceFolder | CsvSourceFolder,
    lake_root: str,
    tables: Sequence[TableSpec] = RETAIL_TABLES,
    view_schema: str = "gold",
    stop_after: int | None = None,
    workers: int = 8,
    bronze_compression: str | None = "gzip",
) -> DataFrame:
    """Run the lake: manifest to bronze, bronze to silver, silver to gold.

    Every bronze and silver step is recorded in the lake log once its data is
    committed, and skipped if the run is interrupted and started again.  After
    a finished run the next one loads all sources anew.  A step that was
    stopped midway has no record, so the next run writes it again with
    ``overwrite`` and the folder ends with exactly one copy.

    Readers of the gold views get the rows from before until all of silver is
    written, then the new ones; a read that began before can finish.  Rows that
    added extracts and streams brought stay, unless their extract now holds them
    too.  ``stop_after`` ends the run cleanly after that many steps (raising
    ``LakeRunStopped``), for runs split over several maintenance windows.
    Independent steps of one layer run up to ``workers`` at a time.
    ``bronze_compression`` names the compression of the landed CSV part files:
    as text a table takes many times the room it has in Parquet.  None leaves
    them plain.

    Returns row counts per table and layer (source, bronze, silver, gold).
    """
    generation = build_generation(spark, manifest, sources, lake_root, tables, stop_after, workers, bronze_compression)
    views = serve_generation(spark, lake_root, generation, tables, view_schema)

    bronze, silver = f"{lake_root.rstrip('/')}/bronze", Generations(spark, lake_root)
    entries = plan_entries(manifest, sources)
    folders = [s for s in tables if s.silver is not None]
    parts = (
        [(spec.name, "source", lambda s=spec: sources.read_table(s.source)) for spec in tables]
        + [(s.name, "bronze", lambda s=s: read_bronze(spark, entries, bronze, s.source, sources.schema_of(s.source))) for s in tables]
        + [(s.name, "silver", lambda s=s: spark.sql(silver.query(s.silver))) for s in folders]
        + [(spec.name, "gold", lambda v=view: spark.table(v)) for spec, view in zip([s for s in tables if s.view], views)]
    )
    rows = run_concurrently([lambda read=read: read().count() for _, _, read in parts], workers)
    return spark.createDataFrame([(name, layer, n) for (name, layer, _), n in zip(parts, rows)], COUNTS_SCHEMA)


def lake_status(spark: SparkSession, lake_root: str) -> DataFrame:
    """The steps a lake root has completed so far (empty before any run)."""
    return LakeLog(spark, f"{lake_root.rstrip('/')}/_lake_log").report()


def lake_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One whole run of the lake into an empty root, with row counts per
    table and layer."""
    return refresh_lake(
        spark, _manifest(spark, source_dir), SourceFolder(spark, source_dir), workspace(spark, "lake")
    )


def resume_lake_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """A lake run that is stopped part way, resumed on the same root, then
    run once more: the final counts equal those of one uninterrupted run."""
    manifest, sources = _manifest(spark, source_dir), SourceFolder(spark, source_dir)
    root = workspace(spark, "lake")
    try:
        refresh_lake(spark, manifest, sources, root, stop_after=7)
    except LakeRunStopped:
        pass
    refresh_lake(spark, manifest, sources, root)
    return refresh_lake(spark, manifest, sources, root)


def reconcile_counts(counts: DataFrame) -> DataFrame:
    """Turn per-layer counts into one row per table with a consistency flag:
    every count that exists equals the source count."""
    wide = (
        counts.groupBy("table_name")
        .pivot("layer", list(LAYERS))
        .agg(F.first("rows"))
        .select(
            "table_name",
            F.col("source").alias("source_rows"),
            F.col("bronze").alias("bronze_rows"),
            F.col("silver").alias("silver_rows"),
            F.col("gold").alias("gold_rows"),
        )
    )
    ok = F.lit(True)
    for c in ("bronze_rows", "silver_rows", "gold_rows"):
        ok = ok & (F.col(c).isNull() | (F.col(c) == F.col("source_rows")))
    return wide.withColumn("consistent", ok)


def value_differences(source: DataFrame, silver: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """One row: source rows missing from silver and silver rows not in the
    source, as multisets over ``columns`` (NULLs compare equal, repeats
    count).  Both sides are tagged +1 / -1 and summed per distinct row in
    one aggregation, so identical rows collapse before the shuffle."""
    cols = list(columns)
    tagged = source.select(*cols, F.lit(1).alias("_t")).unionByName(
        silver.select(*cols, F.lit(-1).alias("_t"))
    )
    net = tagged.groupBy(*cols).agg(F.sum("_t").alias("_n"))
    return net.agg(
        F.coalesce(F.sum(F.when(F.col("_n") > 0, F.col("_n"))), F.lit(0)).cast("bigint").alias("missing_rows"),
        F.coalesce(F.sum(F.when(F.col("_n") < 0, -F.col("_n"))), F.lit(0)).cast("bigint").alias("extra_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(len(cols)).alias("compared_columns"),
        "missing_rows",
        "extra_rows",
        ((F.col("missing_rows") == 0) & (F.col("extra_rows") == 0)).alias("consistent"),
    )


def silver_value_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the lake once, then check per silver table that every column the
    curation does not rewrite holds exactly the source's values, row for
    row, after the trip through bronze CSV."""
    root = workspace(spark, "lake")
    refresh_lake(spark, _manifest(spark, source_dir), SourceFolder(spark, source_dir), root)
    parts = []
    for spec in RETAIL_TABLES:
        if spec.silver is None:
            continue
        source = read_table(spark, source_dir, spec.source)
        kept = [c for c in source.columns if c not in spec.replaces]
        silver = spark.sql(Generations(spark, root).query(spec.silver))
        parts.append(value_differences(source, silver, kept, spec.name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the lake once and reconcile row counts across its layers."""
    return reconcile_counts(lake_refresh(spark, source_dir))


def serve_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Curate one lake table from bronze into its silver folder, publish its
    gold view and return ``SELECT *`` of the view.  Yearly extracts are
    landed, header-checked and consolidated first."""
    spec = SPEC_BY_NAME[name]
    root = workspace(spark, "gold-" + name)
    bronze = f"{root}/bronze"
    entries = land_tables(spark, source_dir, bronze, [spec.source])
    silver = f"{root}/silver/{spec.silver}"
    write_parquet(spec.curate(read_bronze(spark, entries, bronze, spec.source)), silver, mode="append")
    (view,) = publish_views(spark, {spec.view: silver}, "gold", f"{root}/gold.db")
    return spark.table(view)


def gold_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The lake's flagship path for sales: land the yearly extracts, read
    them back as one table, curate them into the silver sales folder and
    serve ``SELECT * FROM gold.sales``."""
    return serve_table(spark, source_dir, "sales")


def gold_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """``SELECT * FROM gold.calendar`` after a bronze-to-gold run."""
    return serve_table(spark, source_dir, "calendar")


def gold_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """``SELECT * FROM gold.customers`` after a bronze-to-gold run."""
    return serve_table(spark, source_dir, "customers")


def gold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """``SELECT * FROM gold.products`` after a bronze-to-gold run."""
    return serve_table(spark, source_dir, "products")


def gold_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """``SELECT * FROM gold.returns`` after a bronze-to-gold run."""
    return serve_table(spark, source_dir, "returns")


def gold_subcat(spark: SparkSession, source_dir: str) -> DataFrame:
    """``SELECT * FROM gold.subcat`` after a bronze-to-gold run."""
    return serve_table(spark, source_dir, "subcategories")


def gold_territories(spark: SparkSession, source_dir: str) -> DataFrame:
    """``SELECT * FROM gold.territories`` after a bronze-to-gold run."""
    return serve_table(spark, source_dir, "territories")
