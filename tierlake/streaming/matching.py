"""Returns matched to the sales they may come from, while both arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlake.functions import parse_mdy
from tierlake.streaming.jobs import _instant, _run, _snapshot_sink, current_values, read_batches, write_batch_snapshot
from tierlake.tables import SCHEMAS

PLACE = ["ProductKey", "TerritoryKey"]


def returnable_sales_stream(lines: DataFrame, sink: str, checkpoint: str, days: int = 90, available_now: bool = True) -> StreamingQuery:
    """Keep how many lines of each product and territory were ordered on each day.

    ``lines`` arrive in the order of ``extracted_at``.  A line extracted ``days`` or
    more after its order day is left out, so once that time has passed a day's
    count is final and leaves the state."""
    day = parse_mdy("OrderDate")
    fresh = lines.select(*PLACE, day.alias("day"), F.to_date("extracted_at").alias("extracted"))
    fresh = fresh.where(F.datediff("extracted", "day") < days)
    # The clock is the extraction: an order day beyond it must not run ahead.
    fresh = fresh.withColumn("event_ts", _instant(F.least("day", "extracted"))).withWatermark("event_ts", f"{days + 1} days")
    counts = fresh.groupBy("event_ts", "day", *PLACE).agg(F.count(F.lit(1)).alias("lines"))
    return _snapshot_sink(counts, sink, checkpoint, available_now)


def returns_stream(returns: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store arriving returns, each once."""
    writer = returns.writeStream.option("checkpointLocation", checkpoint)
    return _run(writer.foreachBatch(lambda batch, number: write_batch_snapshot(batch, number, sink)), available_now)


def matched_returns(spark: SparkSession, returns: str, sales: str, days: int = 90) -> DataFrame:
    """Every return that has arrived, with how many sales lines of its product and
    territory were ordered in the ``days`` up to it, and the latest of these days,
    as far as the sales have arrived.  ``returns`` and ``sales`` are the two streams'
    folders."""
    counts = current_values(
        spark, sales, ["event_ts", "day", *PLACE], "event_ts TIMESTAMP, day DATE, ProductKey BIGINT, TerritoryKey BIGINT, lines BIGINT"
    )
    found = read_batches(spark, returns, SCHEMAS["product_returns"]).withColumn("return_date", parse_mdy("ReturnDate"))
    # Sales and returns of a place stand in one list by day, so that the sales of a
    # return are those shortly above it.  The list has a row per day, however many
    # lines and returns there are.
    asked = found.where("return_date IS NOT NULL").select(F.col("return_date").alias("day"), *PLACE, F.lit(None).cast("bigint").alias("lines"), F.lit(True).alias("asked"))
    both = asked.unionByName(counts.select("day", *PLACE, "lines", F.lit(False).alias("asked")))
    listed = both.groupBy("day", *PLACE).agg(F.sum("lines").alias("lines"), F.max("asked").alias("asked"))
    before = Window.partitionBy(*PLACE).orderBy(F.unix_date("day")).rangeBetween(-days, 0)
    sold = listed.select(
        F.col("day").alias("return_date"), *PLACE, "asked", F.sum("lines").over(before).alias("lines"),
        F.max(F.when(F.col("lines").isNotNull(), F.col("day"))).over(before).alias("last_order_date"),
    ).where("asked").drop("asked")
    return found.join(sold, ["return_date", *PLACE], "left").select(
        "return_date", "TerritoryKey", "ProductKey", "ReturnQuantity", F.coalesce("lines", F.lit(0)).alias("sale_lines"), "last_order_date"
    )
