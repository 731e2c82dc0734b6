"""Bronze CSV: faithful text round trips.

Bronze keeps values exactly as the source had them, so the writer and the
reader agree on every option that could change a value:

* quotes are escaped by doubling them (RFC 4180), and fields holding the
  separator, a quote or a line break are quoted;
* leading and trailing spaces are kept (Spark trims them by default on write);
* NULL is written as an empty unquoted field and the empty string as ``""``;
  the reader maps only the unquoted empty field back to NULL;
* timestamps keep all six fractional digits.

A file that is read with ``multiLine`` (needed for values with line breaks) cannot
be split, so each part file gets a bounded number of rows: reading stays parallel
whatever the size of the table and of the files it came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Written for NULL. The reader also takes unquoted empty fields for it, while a
# quoted empty field ("") stays an empty string.
NULL_MARK = "\\N"
# Rows of a part file at most, some tens of MB of sales lines.
FILE_ROWS = 250_000

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": STAMP_FORMAT,
    "timestampFormat": STAMP_FORMAT + "XXX",
    "dateFormat": "yyyy-MM-dd",
}

WRITE_OPTIONS = {**_COMMON, "nullValue": NULL_MARK, "emptyValue": '""'}
READ_OPTIONS = {
    **_COMMON,
    "multiLine": "true",
    "nullValue": NULL_MARK,
    "mode": "FAILFAST",
    "enforceSchema": "false",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str | None = None) -> None:
    """Write ``df`` as a CSV folder with one header line per part file.
    ``compression`` (for example ``"gzip"``) compresses each part file; the
    reader decompresses by file extension, and since every part file is read
    by one task anyway, compression costs no parallelism.  NULL is written as
    ``NULL_MARK``; a text that equals it fails the job."""
    clash = F.raise_error(F.lit(f"a value equals the mark for NULL, {NULL_MARK}")).cast("string")
    texts = [c for c, kind in df.dtypes if kind == "string"]
    df = df.withColumns({c: F.when(F.col(f"`{c}`") == NULL_MARK, clash).otherwise(F.col(f"`{c}`")) for c in texts})
    writer = df.write.mode(mode).options(**WRITE_OPTIONS).option("maxRecordsPerFile", FILE_ROWS)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(path)


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: str | None = None,
    infer: bool = False,
    multiline: bool = True,
) -> DataFrame:
    """Read one or more CSV folders, taking column names from the header.

    With ``schema`` (a DDL string) the types are declared and every file's
    header is checked against the declared names and order, so files whose
    columns were reordered fail instead of being read by position.  Without
    it, columns are strings unless ``infer`` asks for a typing pass over the
    data (an extra full scan; avoid on large inputs).

    ``multiline`` allows quoted values to span lines, which makes each file
    one input split.  Part files written by Spark are bounded in size, so
    that keeps the read parallel; for a few large external files without
    embedded line breaks, ``multiline=False`` lets Spark split each file.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", "true")
    if isinstance(paths, str):
        return reader.csv(paths)
    return reader.csv(list(paths))


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of a CSV folder.  Only the first
    record is parsed."""
    return spark.read.options(**{**READ_OPTIONS, "multiLine": "false"}).csv(path).columns
