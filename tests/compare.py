"""Compare a Spark result with a DuckDB result as unordered bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = (
    "order_lines", "shoppers", "product_returns", "product_catalog", "product_subcategories",
    "product_categories", "sales_territories", "calendar_days", "ingest_manifest",
    "shopper_extracts", "product_prices",
)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{source_dir}/{t}.parquet"
        if os.path.isdir(path):  # a dataset written as a folder of part files
            path += "/*.parquet"
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return round(float(v), 6)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is None else "", v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6)
    return a == b


def compare(df: DataFrame, source_dir: str, sql: str) -> list[str]:
    """Problems found (empty when the results agree)."""
    problems = []
    cols, expected = duckdb_rows(source_dir, sql)
    if list(df.columns) != cols:
        problems.append(f"columns {df.columns} != {cols}")
    got = [tuple(_norm(v) for v in r) for r in df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    if len(got) != len(exp):
        problems.append(f"rows {len(got)} != {len(exp)}")
        return problems
    got.sort(key=_key)
    exp.sort(key=_key)
    bad = [(g, e) for g, e in zip(got, exp) if len(g) != len(e) or not all(_close(a, b) for a, b in zip(g, e))]
    if bad:
        problems.append(f"{len(bad)} differing rows, first: {bad[0]}")
    return problems
