"""Yearly extracts of one table, landed as separate bronze folders.

Before the folders are read as one table their headers are compared: a
header that differs in names or order would otherwise be read by position
and silently put values under the wrong column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tierlake.sources.csv import read_csv, read_header

HEADER_REPORT_SCHEMA = "source_file STRING, header STRING, matches BOOLEAN"


class HeaderDrift(ValueError):
    """Extracts of one table disagree on their header."""


def header_report(spark: SparkSession, extracts: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per extract ``(name, folder)``: its header joined by ',' and
    whether it equals the header of the earliest extract (smallest name, as
    names carry the year).  Names compare case-sensitively.  Only header
    lines are read, one small job per extract."""
    rows = _headers(spark, extracts)
    first = rows[0][1] if rows else None
    data = [(name, header, header == first) for name, header in rows]
    return spark.createDataFrame(data, HEADER_REPORT_SCHEMA)


def _headers(spark: SparkSession, extracts: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
    ordered = sorted(extracts, key=lambda e: e[0])
    return [(name, ",".join(read_header(spark, folder))) for name, folder in ordered]


def check_headers(spark: SparkSession, extracts: Sequence[tuple[str, str]]) -> None:
    """Raise ``HeaderDrift`` unless all extracts share one header."""
    rows = _headers(spark, extracts)
    bad = [(n, h) for n, h in rows if h != rows[0][1]]
    if bad:
        raise HeaderDrift(f"header of {rows[0][0]} is {rows[0][1]!r}; differing: {bad}")


def consolidate(
    spark: SparkSession,
    extracts: Sequence[tuple[str, str]],
    schema: str,
    check: bool = True,
) -> DataFrame:
    """All rows of all extract folders as one table (a UNION ALL: repeats and
    lines present in two extracts are kept; no column is added).  Folders are
    read whole, whatever the file extensions.  With the declared ``schema``
    every file's header is also checked by the reader."""
    if check:
        check_headers(spark, extracts)
    return read_csv(spark, [folder for _, folder in extracts], schema=schema)
