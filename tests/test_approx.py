"""Approximate and sampled jobs against exact answers computed from the
same tables."""

import math
import os

import pytest

from pyspark.sql import functions as F

from tierlake.plans import approx, customers
from tierlake.plans.common import Tables
from tierlake.operators.lookup import with_value


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_distinct_customers_within_five_percent(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    est = {(r.year, r.month): r.approx_customers for r in approx.approx_distinct_customers_monthly(spark, d).collect()}
    exact = {(r.year, r.month): r.customers for r in customers.active_customers_monthly(spark, d).collect()}
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n, (k, est[k], n)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_order_value_quantiles_rank_error(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    t = Tables(spark, d)
    orders = with_value(t.order_lines, t.product_catalog).groupBy("OrderNumber", "TerritoryKey").agg(
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("revenue"))
    values = {}
    for r in orders.collect():
        values.setdefault(r.TerritoryKey, []).append(r.revenue)
    for r in approx.approx_order_value_quantiles(spark, d).collect():
        vs = sorted(values[r.TerritoryKey])
        assert r.orders == len(vs)
        slack = math.ceil(0.01 * len(vs))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * len(vs))
            positions = [i + 1 for i, v in enumerate(vs) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= slack


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_heavy_products_bounds(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    lines = Tables(spark, d).order_lines
    n = lines.count()
    exact = {r.ProductKey: r["count"] for r in lines.groupBy("ProductKey").count().collect()}
    got = {r.ProductKey: r.est_lines for r in approx.approx_heavy_products(spark, d).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, e in got.items():
        assert abs(e - exact[k]) <= 0.001 * n


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_sample_is_proportional_and_repeatable(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    lines = Tables(spark, d).order_lines
    sizes = {r.TerritoryKey: r["count"] for r in lines.groupBy("TerritoryKey").count().collect()}
    s1 = approx.sample_lines_by_territory(spark, d, seed=5)
    got = {r.TerritoryKey: r["count"] for r in s1.groupBy("TerritoryKey").count().collect()}
    for k, n in sizes.items():
        assert abs(got.get(k, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 2
    s2 = approx.sample_lines_by_territory(spark, d, seed=5)
    assert sorted(map(tuple, s1.collect()), key=str) == sorted(map(tuple, s2.collect()), key=str)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_segments_are_stable(spark, data_root, sf):
    d = os.path.join(data_root, sf)
    rows = customers.customer_segments_kmeans(spark, d).collect()
    feats = {}
    for r in rows:
        feats.setdefault(r.segment, []).append((r.f_recency, r.f_frequency, r.f_monetary))
    assert sorted(feats) == [0, 1, 2, 3, 4]
    means = {s: [sum(p[i] for p in pts) / len(pts) for i in range(3)] for s, pts in feats.items()}
    for r in rows:
        x = (r.f_recency, r.f_frequency, r.f_monetary)
        dist = {s: sum((a - b) ** 2 for a, b in zip(x, m)) for s, m in means.items()}
        assert dist[r.segment] <= min(dist.values()) + 1e-6
