"""Operators checked against brute-force Python on small rows the tests
build, including NULLs, repeats and a basket larger than one block."""

import datetime as dt
import itertools
import random
from collections import Counter

from pyspark.sql import functions as F


from tierlake.operators.asof import asof_latest_day
from tierlake.operators.kmeans import assign_segments
from tierlake.operators.pairs import co_occurring_pairs
from tierlake.operators.profile import profile_columns


def test_pairs_match_brute_force_with_split_baskets(spark):
    rng = random.Random(3)
    rows = []
    for b in range(60):
        size = 40 if b == 0 else rng.randint(1, 6)  # basket 0 spans many blocks
        for _ in range(size):
            rows.append((f"o{b}", rng.randint(1, 12)))
    rows += [("o1", None), (None, 3), ("o2", rows[0][1])]
    df = spark.createDataFrame(rows, "b string, i long")
    got = {(r.item_a, r.item_b): r.baskets for r in co_occurring_pairs(df, "b", "i", 3, block=4).collect()}
    baskets = {}
    for b, i in rows:
        if b is not None and i is not None:
            baskets.setdefault(b, set()).add(i)
    want = Counter(p for items in baskets.values() for p in itertools.combinations(sorted(items), 2))
    assert got == {p: n for p, n in want.items() if n >= 3}


def test_asof_latest_day_matches_brute_force(spark):
    d = dt.date
    ref = [(1, 1, d(2022, 1, 1)), (1, 1, d(2022, 1, 5)), (1, 1, d(2022, 1, 5)), (1, 2, d(2022, 1, 3)),
           (2, 1, None), (2, 1, d(2022, 2, 1))]
    probes = [(1, 1, d(2022, 1, 5)), (1, 1, d(2022, 1, 4)), (1, 1, d(2021, 12, 31)), (1, 1, None),
              (1, 2, d(2022, 1, 3)), (3, 3, d(2022, 1, 1)), (1, 1, d(2022, 1, 4))]
    r = spark.createDataFrame(ref, "p long, t long, day date")
    q = spark.createDataFrame(probes, "p long, t long, at date")
    got = sorted(
        (tuple(x) for x in asof_latest_day(q, "at", r, "day", ["p", "t"], "m").select("p", "t", "at", "m").collect()),
        key=str,
    )
    want = []
    for p, t, at in probes:
        days = [day for pp, tt, day in ref if (pp, tt) == (p, t) and day is not None and at is not None and day <= at]
        want.append((p, t, at, max(days) if days else None))
    assert got == sorted(want, key=str)


def test_profile_columns_counts_exact_text(spark):
    # Composed and decomposed forms of the same accented name are two values.
    rows = [("Jos\u00e9", 1), ("Jose\u0301", 1), (None, None), ("x ", 2), ("x", 2), ("x", None)]
    df = spark.createDataFrame(rows, "name string, n int")
    got = {r.column_name: (r.rows, r.nulls, r.distinct_values) for r in profile_columns(df, "t").collect()}
    assert got == {"name": (6, 1, 4), "n": (6, 2, 2)}


def test_kmeans_rows_sit_nearest_their_segment_mean(spark):
    rng = random.Random(11)
    rows = [(i, rng.gauss(c, 0.3), rng.gauss(-c, 0.3), rng.gauss(c / 2, 0.3))
            for i in range(400) for c in [(i % 5) * 3.0]]
    df = spark.createDataFrame(rows, "id long, x double, y double, z double")
    out = assign_segments(df, ["x", "y", "z"], k=5, seed=1).collect()
    by_seg = {}
    for r in out:
        by_seg.setdefault(r.segment, []).append((r.x, r.y, r.z))
    assert sorted(by_seg) == [0, 1, 2, 3, 4]
    means = {s: tuple(sum(v[i] for v in pts) / len(pts) for i in range(3)) for s, pts in by_seg.items()}
    for r in out:
        d = {s: sum((a - b) ** 2 for a, b in zip((r.x, r.y, r.z), m)) for s, m in means.items()}
        assert d[r.segment] <= min(d.values()) + 1e-6


def test_jobs_accept_dataframes_instead_of_a_folder(spark, small_dir):
    from tierlake.plans import sales
    from tierlake.plans.common import Tables

    lines = spark.read.parquet(small_dir + "/order_lines.parquet")
    frames = {"order_lines": lines.where("TerritoryKey = 5")}
    got = sales.basket_size_histogram(spark, frames).agg(F.sum("orders")).first()[0]
    want = lines.where("TerritoryKey = 5").select("OrderNumber").distinct().count()
    assert got == want
    mixed = Tables(spark, Tables(spark, small_dir))
    assert mixed.product_catalog.count() == spark.read.parquet(small_dir + "/product_catalog.parquet").count()
