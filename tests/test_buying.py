"""Buying patterns against plain versions.  All purchases are made up."""

import datetime
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierlake.plans import periods, propensity, recommend, sequences
from tierlake.sources.parquet import read_parquet


@pytest.mark.parametrize("local_items", [sequences.LOCAL_ITEMS, 1])
def test_sequences_match_brute_force(spark, monkeypatch, local_items):
    monkeypatch.setattr(sequences, "LOCAL_ITEMS", local_items)
    rng = np.random.default_rng(1)
    rows = [(int(b), int(d), int(i)) for b, d, i in zip(rng.integers(0, 20, 260), rng.integers(0, 12, 260), rng.integers(0, 4, 260))]
    found = sequences.frequent_sequences(spark.createDataFrame(rows, "buyer INT, day INT, item INT"), 0.4).collect()
    days = defaultdict(lambda: defaultdict(set))
    for buyer, day, item in rows:
        days[buyer][day].add(item)

    def follows(buyer, sequence):
        left = list(sequence)
        for day in sorted(days[buyer]):
            if left and left[0] in days[buyer][day]:
                left.pop(0)
        return not left

    expected, grow = {}, [(i,) for i in range(4)]
    while grow:
        grow = [s for s in grow if sum(follows(b, s) for b in days) >= 0.4 * len(days)]
        expected |= {">".join(map(str, s)): sum(follows(b, s) for b in days) for s in grow if len(s) > 1}
        grow = [(*s, i) for s in grow for i in range(4)]
    assert {r.sequence: r.customers for r in found} == expected and len(expected) > 4
    none = spark.createDataFrame([], "buyer INT, day INT, item INT")
    assert sequences.frequent_sequences(none, 0.2).collect() == []


def test_periods_are_answered_from_stored_days(spark, scratch):
    lines = spark.range(40_000).select(
        F.concat(F.lit("1/"), F.col("id") % 20 + 1, F.lit("/2024")).alias("OrderDate"),
        F.when(F.col("id") % 20 != 19, F.floor(F.col("id") / 7)).alias("CustomerKey"),
    )
    odd = F.col("CustomerKey") % 2 == 1
    periods.store_customer_days(lines, scratch + "/once", "all")
    for load, part in {"odd": odd, "other": ~F.coalesce(odd, F.lit(False)), "again": odd}.items():
        periods.store_customer_days(lines.where(part), scratch + "/parts", load)
    spans = [(datetime.date(2024, 1, a), datetime.date(2024, 1, b)) for a, b in ((1, 1), (1, 19), (5, 9), (20, 20), (25, 30))]
    asked = spark.createDataFrame(spans, "first DATE, last DATE")
    once, parts = (
        {(r.first, r.last): r.approx_customers for r in periods.distinct_customers(read_parquet(spark, f"{scratch}/{p}"), asked).collect()}
        for p in ("once", "parts")
    )
    assert once == parts
    for first, last in spans:
        exact = len({i // 7 for i in range(40_000) if first.day <= i % 20 + 1 <= last.day and i % 20 != 19})
        assert abs(once[first, last] - exact) <= 0.05 * exact


def test_propensity_reads_sales_once(spark, small_dir):
    scores = propensity.purchase_propensity(spark, small_dir)
    assert scores.count() > 0
    # The buying days are stored, so no part of the result goes back to the sales lines.
    assert not any("order_lines" in path for path in scores.inputFiles())


def test_customers_and_products_may_have_keys_of_any_size(spark):
    customer, product = F.col("id") % 40, F.col("id") % 7 + F.floor(F.col("id") / 40) % 2
    small = spark.range(280).select(customer.alias("CustomerKey"), product.alias("ProductKey"))
    large = small.select((F.col("CustomerKey") + 2**40).alias("CustomerKey"), (-F.col("ProductKey") - 2**33).alias("ProductKey"))
    found = recommend.suggest_products(large.where("CustomerKey % 5 <> ProductKey % 5"), k=3)
    bought = {tuple(r) for r in large.where("CustomerKey % 5 <> ProductKey % 5").distinct().collect()}
    rows = found.collect()
    products = {p for _, p in bought}
    assert {r.CustomerKey for r in rows} == {c for c, _ in bought if len({p for d, p in bought if d == c}) < len(products)}
    assert all(r.ProductKey in products and (r.CustomerKey, r.ProductKey) not in bought for r in rows)
