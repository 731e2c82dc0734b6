"""Alerts for orders that stay incomplete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierlake.operators.dedupe import same_key
from tierlake.streaming.jobs import _run, write_batch_snapshot

ALERTS = "OrderNumber STRING, first_arrival TIMESTAMP_NTZ, alert_at TIMESTAMP_NTZ, lines_seen INT, lines_missing INT"
DAY = 24 * 3600 * 1_000_000
# Orders as of a batch: when the first line arrived, the line numbers seen in time,
# how far time had come, and whether the order's own time was up (``closed``).
_ORDERS = "OrderNumber STRING, first BIGINT, items ARRAY<INT>, clock BIGINT, batch_id BIGINT, closed BOOLEAN"


def incomplete_orders_stream(
    lines: DataFrame, sink: str, checkpoint: str, days: int = 7, available_now: bool = True
) -> StreamingQuery:
    """One alert for every order that lacks a line ``days`` days after its first
    line was extracted: a number between 1 and the highest seen.

    ``lines`` arrive in the order of ``extracted_at``, whose progress is the clock:
    an alert is due when any later line has arrived.  Lines extracted after that
    change nothing.  Alerts are stored per batch; ``read_batches`` returns them.

    Orders are kept beside the checkpoint's own files.  A batch writes those that
    still wait or whose time is up with it, so what it writes grows with the lines of
    some days, not with the history; of orders closed before, it reads the numbers.
    """
    wait, orders = days * DAY, f"{checkpoint.rstrip('/')}/orders"
    arrived = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', extracted_at)")
    stamped = lines.select("OrderNumber", F.col("OrderLineItem").alias("item"), arrived.alias("arrived"))

    def follow(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        clock = batch.agg(F.max("arrived")).first()[0]
        if number:
            known = spark.read.schema(_ORDERS).parquet(orders).where(F.col("batch_id") < number)
            before, latest = known.agg(F.max("clock"), F.max("batch_id")).first()
            clock = max((time for time in (clock, before) if time is not None), default=None)
            past = known.where("closed").select("OrderNumber")
            waiting = known.where(~F.col("closed") & (F.col("batch_id") == F.lit(latest)))
            batch = batch.join(past, same_key(batch, past, ["OrderNumber"]), "left_anti").unionByName(
                waiting.select("OrderNumber", F.explode_outer("items").alias("item"), F.col("first").alias("arrived"))
            )
        # Copies of a line count once and are dropped before the shuffle.
        seen = batch.groupBy("OrderNumber").agg(F.min("arrived").alias("first"), F.collect_set(F.struct("item", "arrived")).alias("seen"))
        in_time = F.filter("seen", lambda line: (line["item"] >= 1) & (line["arrived"] < F.col("first") + wait))
        items = F.array_distinct(F.transform(in_time, lambda line: line["item"]))
        now = seen.select(
            "OrderNumber", "first", items.alias("items"), F.lit(clock).cast("bigint").alias("clock"),
            F.lit(number).cast("bigint").alias("batch_id"), (F.col("first") + wait <= F.lit(clock)).alias("closed"),
        )
        writer = now.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id", "closed").parquet(orders)
        found = spark.read.schema(_ORDERS).parquet(orders).where((F.col("batch_id") == number) & F.col("closed"))
        missing = F.array_max("items") - F.size("items")
        moment = lambda micros: F.expr(f"timestampadd(MICROSECOND, {micros}, TIMESTAMP_NTZ'1970-01-01 00:00:00')")
        alerts = found.where(missing > 0).select(
            "OrderNumber", moment("first").alias("first_arrival"), moment(f"first + {wait}").alias("alert_at"),
            F.size("items").alias("lines_seen"), missing.alias("lines_missing"),
        )
        write_batch_snapshot(alerts, number, sink)

    writer = stamped.writeStream.option("checkpointLocation", checkpoint)
    return _run(writer.foreachBatch(follow), available_now)
