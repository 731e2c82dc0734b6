"""Streaming jobs on small arrival files written by the tests: rows land
exactly once across a restart, late rows update their own day, and late
lines are diverted."""

import datetime as dt

from pyspark.sql import functions as F

from tierlake.operators.lookup import left_join_nullable_key
from tierlake.sources.parquet import read_parquet
from tierlake.streaming import jobs, matching
from tierlake.streaming.orders import ALERTS, incomplete_orders_stream
from tierlake.tables import SCHEMAS


def _line(day, number, product, qty, extracted, source="order_lines_2022.csv"):
    return (day, "1/1/2022", number, product, 7, 1, 1, qty, source, extracted)


# Made-up sales lines for the test.
LINES = [
    _line("3/1/2022", "SO1", 1, 2, dt.datetime(2022, 3, 1, 9)),
    _line("3/1/2022", "SO1", 1, 2, dt.datetime(2022, 3, 1, 9)),  # exact repeat, kept
    _line("3/2/2022", "SO2", 2, None, dt.datetime(2022, 3, 2, 9)),
    _line("2/30/2022", "SO3", 1, 1, dt.datetime(2022, 3, 3, 9)),  # invalid order day
]
LATE = [_line("3/1/2022", "SO4", 2, 3, dt.datetime(2022, 4, 15, 9))]  # 45 days late


def _arrive(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMAS["order_lines"]).coalesce(1).write.mode("append").parquet(folder)


def test_landing_is_exactly_once_across_restart(spark, scratch):
    incoming, silver, ckpt = scratch + "/in", scratch + "/silver", scratch + "/ckpt"
    _arrive(spark, incoming, LINES)
    jobs.land_sales_stream(jobs.read_arrivals(spark, incoming, "order_lines"), silver, ckpt).awaitTermination()
    _arrive(spark, incoming, LATE)
    for _ in range(2):  # a restart, then a rerun with nothing new
        jobs.land_sales_stream(jobs.read_arrivals(spark, incoming, "order_lines"), silver, ckpt).awaitTermination()
    out = read_parquet(spark, silver)
    assert out.count() == len(LINES) + len(LATE)
    assert out.where(F.col("OrderNumber") == "TO1").count() == 2
    assert "multiply" in out.columns


def test_daily_revenue_takes_late_rows(spark, scratch):
    incoming, sink, ckpt = scratch + "/in", scratch + "/daily", scratch + "/ckpt"
    catalog = spark.createDataFrame([(1, 10.0), (2, 5.0)], "ProductKey BIGINT, ProductPrice DOUBLE")
    _arrive(spark, incoming, LINES)
    jobs.daily_revenue_stream(jobs.read_arrivals(spark, incoming, "order_lines"), catalog, sink, ckpt).awaitTermination()
    _arrive(spark, incoming, LATE)
    jobs.daily_revenue_stream(jobs.read_arrivals(spark, incoming, "order_lines"), catalog, sink, ckpt).awaitTermination()
    got = {r.day: (r.lines, r.units, r.revenue) for r in jobs.current_values(spark, sink, ["day"]).collect()}
    assert got == {dt.date(2022, 3, 1): (3, 7, 55.0), dt.date(2022, 3, 2): (1, None, 0.0)}


def test_late_lines_go_to_quarantine(spark, scratch):
    incoming, ckpt = scratch + "/in", scratch + "/ckpt"
    q, silver = scratch + "/quarantine", scratch + "/silver"
    _arrive(spark, incoming, LINES + LATE)
    jobs.late_lines_stream(jobs.read_arrivals(spark, incoming, "order_lines"), q, silver, ckpt).awaitTermination()
    assert [r.OrderNumber for r in jobs.read_batches(spark, q).collect()] == ["SO4"]
    assert read_parquet(spark, silver).count() == len(LINES)


def test_hot_products_share_of_window(spark, scratch):
    incoming, sink, ckpt = scratch + "/in", scratch + "/w", scratch + "/ckpt"
    _arrive(spark, incoming, LINES + LATE)
    jobs.daily_products_stream(jobs.read_arrivals(spark, incoming, "order_lines"), sink, ckpt).awaitTermination()
    alerts = jobs.hot_products(jobs.current_values(spark, sink, ["day", "ProductKey"]), share=0.5)
    rows = {(r.window_start, r.ProductKey): (r.lines, r.window_lines) for r in alerts.collect()}
    # The window starting on 2 March holds only the line of product 2 that day.
    assert rows[(dt.date(2022, 3, 2), 2)] == (1, 1)
    assert rows[(dt.date(2022, 2, 24), 1)] == (2, 4)
    assert all(r[1] >= 1 for r in rows.values())


def test_salted_null_key_join_equals_left_join(spark):
    left = spark.createDataFrame([(1, "a"), (None, "b"), (None, "b"), (2, "c"), (3, None)], "k BIGINT, x STRING")
    right = spark.createDataFrame([(1, "one"), (2, "two")], "k BIGINT, name STRING")
    got = sorted(map(tuple, left_join_nullable_key(left, right, "k").select("k", "x", "name").collect()), key=str)
    want = sorted(map(tuple, left.join(right, "k", "left").select("k", "x", "name").collect()), key=str)
    assert got == want


def test_windows_align_to_days_in_any_time_zone(spark, scratch):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        incoming, sink, ckpt = scratch + "/in", scratch + "/w", scratch + "/ckpt"
        returns = [("3/6/2022", 1, 5, 2), ("3/7/2022", 1, 5, 1), ("3/13/2022", 1, 5, None)]
        spark.createDataFrame(returns, SCHEMAS["product_returns"]).write.parquet(incoming)
        jobs.weekly_returns_stream(jobs.read_arrivals(spark, incoming, "product_returns"), sink, ckpt).awaitTermination()
        got = {r.week_start: (r.returns, r.units) for r in jobs.current_values(spark, sink, ["week_start", "ProductKey"]).collect()}
        # 6 March 2022 is a Sunday; 7 and 13 March fall in the week of Monday 7 March.
        assert got == {dt.date(2022, 2, 28): (1, 2), dt.date(2022, 3, 7): (2, 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_lateness_bound_evicts_old_days(spark, scratch):
    incoming, sink, ckpt = scratch + "/in", scratch + "/daily", scratch + "/ckpt"
    catalog = spark.createDataFrame([(1, 10.0)], "ProductKey BIGINT, ProductPrice DOUBLE")
    _arrive(spark, incoming, [_line("3/1/2022", "SO1", 1, 1, dt.datetime(2022, 3, 1)),
                              _line("6/1/2022", "SO2", 1, 1, dt.datetime(2022, 6, 1))])
    def run():
        return jobs.daily_revenue_stream(
            jobs.read_arrivals(spark, incoming, "order_lines"), catalog, sink, ckpt, lateness="10 days")
    run().awaitTermination()
    _arrive(spark, incoming, [_line("3/2/2022", "SO3", 1, 1, dt.datetime(2022, 6, 2))])  # far too late
    run().awaitTermination()
    days = {r.day for r in jobs.current_values(spark, sink, ["day"]).collect()}
    assert days == {dt.date(2022, 3, 1), dt.date(2022, 6, 1)}


def test_empty_outputs_read_as_empty_tables(spark, scratch):
    incoming, ckpt = scratch + "/in", scratch + "/ckpt"
    q, silver = scratch + "/quarantine", scratch + "/silver"
    _arrive(spark, incoming, LINES)  # nothing late
    jobs.late_lines_stream(jobs.read_arrivals(spark, incoming, "order_lines"), q, silver, ckpt).awaitTermination()
    empty = jobs.read_batches(spark, q, SCHEMAS["order_lines"])
    assert empty.count() == 0 and empty.columns[0] == "OrderDate"


def test_compaction_keeps_current_values(spark, scratch):
    incoming, sink, ckpt, comp = scratch + "/in", scratch + "/daily", scratch + "/ckpt", scratch + "/compact"
    catalog = spark.createDataFrame([(1, 10.0), (2, 5.0)], "ProductKey BIGINT, ProductPrice DOUBLE")

    def run():
        return jobs.daily_revenue_stream(jobs.read_arrivals(spark, incoming, "order_lines"), catalog, sink, ckpt)

    _arrive(spark, incoming, LINES)
    run().awaitTermination()
    first = jobs.compact_snapshots(spark, sink, ["day"], comp)
    _arrive(spark, incoming, LATE)
    run().awaitTermination()
    want = sorted(map(tuple, jobs.current_values(spark, sink, ["day"]).collect()))
    assert sorted(map(tuple, jobs.current_values(spark, sink, ["day"], compacted=comp).collect())) == want
    second = jobs.compact_snapshots(spark, sink, ["day"], comp)
    assert second > first
    assert jobs.compact_snapshots(spark, sink, ["day"], comp) == second  # nothing newer: no-op
    assert sorted(map(tuple, jobs.current_values(spark, sink, ["day"], compacted=comp).collect())) == want


def test_returns_are_matched_without_a_row_per_day(spark, scratch):
    # Made-up returns and daily counts of sales lines, all of one territory.
    start, day = dt.date(2022, 1, 1), dt.timedelta(days=1)
    returns = [((start + n * day).strftime("%-m/%-d/%Y"), 1, n % 3, 1) for n in range(0, 300, 7)] * 2 + [("2/30/2022", 1, 1, 1)]
    sales = {(start + n * day, n % 3): n % 5 + 1 for n in range(0, 300, 11)}
    rows = [(dt.datetime.combine(d, dt.time()), d, product, 1, lines) for (d, product), lines in sales.items()]
    counts = spark.createDataFrame(rows, "event_ts TIMESTAMP, day DATE, ProductKey BIGINT, TerritoryKey BIGINT, lines BIGINT")
    jobs.write_batch_snapshot(counts, 0, scratch + "/sales")
    jobs.write_batch_snapshot(spark.createDataFrame(returns, SCHEMAS["product_returns"]), 0, scratch + "/returns")
    found = matching.matched_returns(spark, scratch + "/returns", scratch + "/sales")
    expected = []
    for text, territory, product, quantity in returns[:-1]:
        back = dt.datetime.strptime(text, "%m/%d/%Y").date()
        fitting = [d for d, p in sales if p == product and back - 90 * day <= d <= back]
        expected.append((back, territory, product, quantity, sum(sales[d, product] for d in fitting), max(fitting, default=None)))
    assert sorted(map(tuple, found.where("return_date IS NOT NULL").collect()), key=str) == sorted(expected, key=str)
    assert [tuple(r) for r in found.where("return_date IS NULL").collect()] == [(None, 1, 1, 1, 0, None)]
    # Days times returns would outgrow memory where they are broadcast.
    assert "Generate" not in found._jdf.queryExecution().executedPlan().toString()


def test_incomplete_orders_alert_once_and_without_python(spark, scratch):
    incoming, sink, ckpt = scratch + "/in", scratch + "/alerts", scratch + "/ckpt"
    plans, start = [], dt.datetime(2022, 3, 1, 9)
    # Made-up orders: the day of each arrival with the order and its line.
    arrivals = [
        [(0, "A", 1), (0, "A", 3), (0, "A", 3), (0, "B", 1), (0, "C", 2)],
        [(3, "C", 1), (6, "D", 0), (6, "E", 2)],  # C is complete in time
        [(7, "A", 2), (7, "B", 3)],  # too late for A and B
        [(8, "A", 5), (8, "F", 4)],  # no second alert
        [(13, "F", 1)],
    ]
    for batch in arrivals:
        _arrive(spark, incoming, [_line("3/1/2022", order, 1, 1, start + dt.timedelta(days=day))[:6] + (line, 1, "order_lines_2022.csv", start + dt.timedelta(days=day)) for day, order, line in batch])
        query = incomplete_orders_stream(jobs.read_arrivals(spark, incoming, "order_lines"), sink, ckpt)
        query.awaitTermination()
        plans.append(query._jsq.explainInternal(False))
    found = jobs.read_batches(spark, sink, ALERTS)
    day = lambda n: start + dt.timedelta(days=n)
    assert sorted(map(tuple, found.collect())) == [("A", day(0), day(7), 2, 1), ("E", day(6), day(13), 1, 1)]
    # A Python call per order takes longer than the rest of the job.
    assert not any("Pandas" in plan for plan in plans)
