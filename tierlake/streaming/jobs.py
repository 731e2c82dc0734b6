"""Structured Streaming jobs over arriving extract files.

Sources are folders that extract files land in; each job reads them with a
declared schema and keeps its progress in a checkpoint folder, so a stopped
job restarts where it left off.  Sinks are exactly-once:

* curated sales lines go to the silver sales folder that batch jobs fill too;
  each micro-batch is a load of its own there, which a replayed batch replaces;
* running aggregates use update mode and ``foreachBatch``; each micro-batch
  writes the keys it changed into its own ``batch_id`` partition with a
  dynamic overwrite, so a replayed batch replaces its own output.  The
  current value of a key is the one from its highest batch.

By default no watermark is set: late rows are never dropped and update
their own day, week or window.  State is one row per key (day, week x
product, day x product), bounded by the calendar rather than by the
number of rows; a ``lateness`` bound adds a watermark that evicts the state
of closed days and windows when lateness can be bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlake.functions import line_value, parse_mdy
from tierlake.plans.curation import curate_sales
from tierlake.sources.parquet import check_loads, stored_schema, write_load
from tierlake.tables import SCHEMAS


def read_arrivals(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """A stream of the rows of every Parquet file that lands in ``folder``,
    typed as the raw ``table``; ``files_per_batch`` bounds a micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def write_batch_snapshot(df: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch's changed keys in partition ``batch_id``."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _latest_per_key(snaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    values = [c for c in snaps.columns if c not in keys and c != "batch_id"]
    latest = snaps.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v." + c).alias(c) for c in values])


def _snapshots(spark: SparkSession, path: str, compacted: str | None, upto: int | None = None) -> DataFrame:
    """Snapshot rows to reduce: the newest compaction (as one batch) plus
    the batches after it, up to ``upto``; older batch partitions are pruned."""
    snaps = spark.read.parquet(path)
    if upto is not None:
        snaps = snaps.where(F.col("batch_id") <= upto)
    if compacted is None or stored_schema(spark, compacted) is None:
        return snaps
    base = spark.read.parquet(compacted)
    last = base.agg(F.max("upto")).first()[0]
    base = base.where(F.col("upto") == last).withColumnRenamed("upto", "batch_id")
    return base.select(*snaps.columns).unionByName(snaps.where(F.col("batch_id") > last))


def current_values(
    spark: SparkSession,
    path: str,
    keys: Sequence[str],
    schema: str | None = None,
    compacted: str | None = None,
) -> DataFrame:
    """Latest value per key of a snapshot folder written by
    ``write_batch_snapshot`` (empty with ``schema`` when nothing was
    written yet).  With ``compacted`` (kept by ``compact_snapshots``) only
    its newest compaction and the batches after it are read."""
    if schema is not None and stored_schema(spark, path) is None:
        return spark.createDataFrame([], schema)
    return _latest_per_key(_snapshots(spark, path, compacted), keys)


def compact_snapshots(spark: SparkSession, path: str, keys: Sequence[str], compacted: str) -> int | None:
    """Write the value of every key as of the latest batch so far into
    ``<compacted>/upto=<batch>``; returns that batch id (None before the
    first batch).  Safe while the stream runs, which only adds newer batch
    partitions; readers use the newest compaction.  A compaction reads the
    previous one and writes a new folder, never the folder it reads; a
    rerun with no newer batch does nothing."""
    if stored_schema(spark, path) is None:
        return None
    upto = int(spark.read.parquet(path).agg(F.max("batch_id")).first()[0])
    if stored_schema(spark, compacted) is not None:
        last = spark.read.parquet(compacted).agg(F.max("upto")).first()[0]
        if last is not None and last >= upto:
            return int(last)  # already compacted up to this batch
    current = _latest_per_key(_snapshots(spark, path, compacted, upto), keys)
    current.write.mode("overwrite").parquet(f"{compacted.rstrip('/')}/upto={upto}")
    return upto


def _snapshot_sink(aggregated: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        aggregated.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda df, batch_id: write_batch_snapshot(df, batch_id, path))
    )
    return _run(writer, available_now)


# ------------------------------------------------------------------ jobs


def _sales_loader(lines: DataFrame, silver: str, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """A function that writes one micro-batch as a load of silver sales.  The
    checkpoint tells this stream's loads from those of other streams."""
    check_loads(lines.sparkSession, silver, curate_sales(lines).schema)
    stream = sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    return lambda df, batch_id: write_load(curate_sales(df), silver, f"stream-{stream}-{batch_id}", guard=False)


def land_sales_stream(
    lines: DataFrame, silver: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Curate arriving sales lines (as the batch silver job does) and
    append them to the silver sales folder, each row exactly once."""
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _sales_loader(lines, silver, checkpoint)
    )
    return _run(writer, available_now)


def _instant(day):
    """The instant of UTC midnight of a DATE: windows align to whole days
    and a watermark can use it, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


def _date(instant):
    """The DATE whose UTC midnight is ``instant`` (inverse of ``_instant``)."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def _event_time(df: DataFrame, day_col: str, lateness: str | None) -> DataFrame:
    """Rows with a valid day, stamped with the day as event time; with
    ``lateness`` a watermark lets Spark drop the state of days older than
    the latest day seen minus ``lateness`` (and rows arriving later than
    that).  Without it every day is kept and no row is ever dropped."""
    out = df.withColumn("day", parse_mdy(day_col)).where(F.col("day").isNotNull())
    out = out.withColumn("event_ts", _instant(F.col("day")))
    return out.withWatermark("event_ts", lateness) if lateness else out


def daily_revenue_stream(
    lines: DataFrame,
    catalog: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    lateness: str | None = None,
) -> StreamingQuery:
    """Keep lines, units and revenue per order day current.  The catalog is
    a static table joined to every micro-batch."""
    priced = lines.join(catalog.select("ProductKey", "ProductPrice"), "ProductKey", "left")
    daily = (
        _event_time(priced, "OrderDate", lateness)
        .groupBy("event_ts")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("OrderQuantity").cast("bigint").alias("units"),
            F.coalesce(F.sum(line_value("OrderQuantity", "ProductPrice")), F.lit(0.0)).alias("revenue"),
        )
        .select(_date(F.col("event_ts")).alias("day"), "lines", "units", "revenue")
    )
    return _snapshot_sink(daily, sink, checkpoint, available_now)


def weekly_returns_stream(
    returns: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    lateness: str | None = None,
) -> StreamingQuery:
    """Keep returns and returned units per (Monday-to-Sunday week, product)
    current."""
    stamped = _event_time(returns, "ReturnDate", lateness)
    weekly = (
        stamped.groupBy(F.window("event_ts", "7 days", startTime="4 days").alias("w"), "ProductKey")
        .agg(
            F.count(F.lit(1)).alias("returns"),
            F.coalesce(F.sum("ReturnQuantity"), F.lit(0)).cast("bigint").alias("units"),
        )
        .select(_date(F.col("w.start")).alias("week_start"), "ProductKey", "returns", "units")
    )
    return _snapshot_sink(weekly, sink, checkpoint, available_now)


def daily_products_stream(
    lines: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    lateness: str | None = None,
) -> StreamingQuery:
    """Keep line counts per order day and product current."""
    counts = _event_time(lines, "OrderDate", lateness).groupBy("event_ts", "ProductKey").agg(
        F.count(F.lit(1)).alias("lines")
    )
    return _snapshot_sink(
        counts.select(_date(F.col("event_ts")).alias("day"), "ProductKey", "lines"), sink, checkpoint, available_now
    )


def hot_products(day_counts: DataFrame, share: float = 0.05, days: int = 7) -> DataFrame:
    """Products holding at least ``share`` of the lines in a window of ``days``
    order days, from the current counts per day and product.  A window starts
    on every day and exists once it holds a line."""
    starts = F.explode(F.sequence(F.date_sub("day", days - 1), F.col("day")))
    window_counts = (
        day_counts.select(starts.alias("window_start"), "ProductKey", "lines")
        .groupBy("window_start", "ProductKey")
        .agg(F.sum("lines").alias("lines"))
        .withColumn("window_end", F.date_add("window_start", days))
    )
    totals = window_counts.groupBy("window_start").agg(F.sum("lines").alias("window_lines"))
    return (
        window_counts.join(totals, "window_start")
        .withColumn("share", F.col("lines") / F.col("window_lines"))
        .where(F.col("share") >= share)
        .select("window_start", "window_end", "ProductKey", "lines", "window_lines", "share")
    )


def is_late(days: int = 30):
    """A line is late when it was extracted ``days`` or more after midnight
    of its order day; lines without a valid order day are not late."""
    due = F.date_add(parse_mdy("OrderDate"), days).cast("timestamp_ntz")
    return F.coalesce(F.col("extracted_at") >= due, F.lit(False))


def late_lines_stream(
    lines: DataFrame,
    quarantine: str,
    silver: str,
    checkpoint: str,
    days: int = 30,
    available_now: bool = True,
) -> StreamingQuery:
    """Divert lines arriving ``days`` or more after their order day to a
    quarantine folder and curate the others to the silver sales folder.  Each
    micro-batch is read once per output (re-reading its files is cheaper than
    caching the batch), and a replayed batch replaces its own rows in both."""
    load = _sales_loader(lines, silver, checkpoint)

    def split(df: DataFrame, batch_id: int) -> None:
        late = is_late(days)
        write_batch_snapshot(df.where(late), batch_id, quarantine)
        load(df.where(~late), batch_id)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(split)
    return _run(writer, available_now)


def read_batches(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written by ``write_batch_snapshot`` calls, without the batch
    column.  When no batch has written a row yet, an empty DataFrame with
    ``schema`` (if given) is returned instead of failing."""
    if schema is not None and stored_schema(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")
