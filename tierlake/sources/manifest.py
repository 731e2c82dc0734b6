"""Landing: copy every dataset a JSON manifest lists into its bronze folder.

A manifest entry has three fields: ``p_rel_url`` (the source path relative to
a base), ``p_sink_folder`` (the bronze folder) and ``p_sink_file`` (the file
name the source had; kept as a label because a Spark write produces part
files).  The entry's source is named by the last segment of ``p_rel_url``:
``<table>.csv`` is a whole table, ``<table>_YYYY.csv`` one yearly extract of
a table whose ``source_file`` column names the extract each row came from.

Landing validates the whole manifest before the first write, then writes one
bronze CSV folder per entry with ``overwrite``, so running it again replaces
each folder instead of appending.  Row counts are observed during the write
itself; no extra pass over the data is made.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tierlake.sources.csv import read_csv, write_csv
from tierlake.sources.parquet import stored_schema
from tierlake.tables import SCHEMAS, table_path

MANIFEST_SCHEMA = SCHEMAS["ingest_manifest"]
REPORT_SCHEMA = "p_sink_folder STRING, p_sink_file STRING, rows BIGINT"
_EXTRACT = re.compile(r"(?P<table>.+)_(?P<year>[0-9]{4})")


class ManifestError(ValueError):
    """The manifest cannot be landed; nothing has been written."""


@dataclass(frozen=True)
class Entry:
    rel_url: str
    sink_folder: str
    sink_file: str
    segment: str  # last path segment, e.g. 'order_lines_2022.csv'
    table: str  # source table, e.g. 'order_lines'
    extract: str | None  # value of source_file for a yearly extract, else None


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a manifest written as one JSON array (possibly spread over many
    lines)."""
    return spark.read.schema(MANIFEST_SCHEMA).option("multiLine", "true").json(path)


class SourceFolder:
    """Resolves manifest entries against a folder of Parquet tables
    (``<table>.parquet``)."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir.rstrip("/")
        self._schemas: dict[str, object] = {}

    def _schema(self, table: str):
        if table not in self._schemas:
            self._schemas[table] = stored_schema(self.spark, table_path(self.source_dir, table))
        return self._schemas[table]

    def resolve(self, rel_url: str) -> tuple[str, str | None] | None:
        segment = rel_url.rstrip("/").rsplit("/", 1)[-1]
        stem = segment[:-4] if segment.lower().endswith(".csv") else segment
        m = _EXTRACT.fullmatch(stem)
        if m:
            schema = self._schema(m["table"])
            if schema is not None and "source_file" in schema.fieldNames():
                return m["table"], segment
        if self._schema(stem) is not None:
            return stem, None
        return None

    def read(self, entry: Entry) -> DataFrame:
        df = self.spark.read.parquet(table_path(self.source_dir, entry.table))
        if entry.extract is not None:
            df = df.where(F.col("source_file") == F.lit(entry.extract))
        return df

    def read_table(self, table: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.source_dir, table))

    def schema_of(self, table: str) -> str | None:
        """Declared column types used when the table is read from bronze."""
        return SCHEMAS.get(table)

    def empty_extracts(self, entries: list[Entry]) -> list[Entry]:
        """Extract entries whose table holds no row for them: one grouped
        query per table over its ``source_file`` column only."""
        wanted: dict[str, set[str]] = {}
        for e in entries:
            if e.extract is not None:
                wanted.setdefault(e.table, set()).add(e.extract)
        present: set[tuple[str, str]] = set()
        for table, names in wanted.items():
            found = (
                self.read_table(table)
                .where(F.col("source_file").isin(sorted(names)))
                .select("source_file")
                .distinct()
                .collect()
            )
            present |= {(table, r.source_file) for r in found}
        return [e for e in entries if e.extract is not None and (e.table, e.extract) not in present]


class CsvSourceFolder:
    """Resolves manifest entries to CSV files under a base folder: the entry
    ``p_rel_url`` is the file's path relative to ``base``.  A file named
    ``<table>_YYYY.csv`` is one yearly extract of ``<table>``; other files
    are whole tables named by their stem.  Files are read as text with
    header names, so landing copies values unchanged.  ``schemas`` may
    declare column types per table; tables without one get inferred types
    when read from bronze.  ``multiline=False`` lets Spark split large
    source files that hold no line breaks inside quoted values."""

    def __init__(
        self,
        spark: SparkSession,
        base: str,
        schemas: dict[str, str] | None = None,
        multiline: bool = True,
    ):
        self.spark, self.base = spark, base.rstrip("/")
        self.schemas = dict(schemas or {})
        self.multiline = multiline
        self._files: dict[str, list[str]] = {}

    def _path(self, rel_url: str) -> str:
        return f"{self.base}/{rel_url.lstrip('/')}"

    def resolve(self, rel_url: str) -> tuple[str, str | None] | None:
        path = self._path(rel_url)
        try:
            self.spark.read.text(path).schema
        except AnalysisException:
            return None
        segment = rel_url.rstrip("/").rsplit("/", 1)[-1]
        stem = segment[:-4] if segment.lower().endswith(".csv") else segment
        m = _EXTRACT.fullmatch(stem)
        table, extract = (m["table"], segment) if m else (stem, None)
        files = self._files.setdefault(table, [])
        if path not in files:
            files.append(path)
        return table, extract

    def read(self, entry: Entry) -> DataFrame:
        return read_csv(self.spark, self._path(entry.rel_url), multiline=self.multiline)

    def read_table(self, table: str) -> DataFrame:
        return read_csv(self.spark, self._files[table], multiline=self.multiline)

    def schema_of(self, table: str) -> str | None:
        return self.schemas.get(table)

    def empty_extracts(self, entries: list[Entry]) -> list[Entry]:
        return []  # every resolved file exists


def _valid_folder(name: str) -> bool:
    return bool(name) and "/" not in name and "\\" not in name and name not in (".", "..") \
        and not name.startswith((".", "_"))


def plan_entries(manifest: DataFrame, sources: SourceFolder | CsvSourceFolder) -> list[Entry]:
    """Validate the manifest and resolve every entry, raising
    ``ManifestError`` for a missing source, a duplicated or unsafe sink
    folder.  The manifest is a short list of datasets, so it is collected."""
    rows = manifest.select("p_rel_url", "p_sink_folder", "p_sink_file").collect()
    problems: list[str] = []
    seen: set[str] = set()
    entries: list[Entry] = []
    for r in rows:
        if r.p_rel_url is None or r.p_sink_folder is None or r.p_sink_file is None:
            problems.append(f"incomplete entry {tuple(r)}")
            continue
        if not _valid_folder(r.p_sink_folder):
            problems.append(f"unsafe sink folder {r.p_sink_folder!r}")
        if r.p_sink_folder in seen:
            problems.append(f"sink folder {r.p_sink_folder!r} listed twice")
        seen.add(r.p_sink_folder)
        found = sources.resolve(r.p_rel_url)
        if found is None:
            problems.append(f"missing source {r.p_rel_url!r}")
            continue
        table, extract = found
        entries.append(Entry(r.p_rel_url, r.p_sink_folder, r.p_sink_file,
                             r.p_rel_url.rstrip("/").rsplit("/", 1)[-1], table, extract))
    for entry in sources.empty_extracts(entries):
        problems.append(f"missing source {entry.rel_url!r} (no rows for {entry.extract})")
    if problems:
        raise ManifestError("; ".join(problems))
    return entries


def run_concurrently(tasks, workers: int):
    """Run independent Spark actions from a small thread pool, so that the
    scheduler can overlap their jobs; results come back in task order."""
    tasks = list(tasks)
    if workers <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return [f.result() for f in [pool.submit(t) for t in tasks]]


def land_entry(
    sources: SourceFolder | CsvSourceFolder,
    entry: Entry,
    bronze_root: str,
    compression: str | None = None,
) -> int:
    """Land one entry into ``<bronze_root>/<sink folder>``; returns the rows
    written, counted while writing."""
    obs = Observation(f"landed_{entry.sink_folder}")
    df = sources.read(entry).observe(obs, F.count(F.lit(1)).alias("rows"))
    write_csv(df, f"{bronze_root.rstrip('/')}/{entry.sink_folder}", mode="overwrite", compression=compression)
    return int(obs.get["rows"])


def land(
    spark: SparkSession,
    manifest: DataFrame,
    sources: SourceFolder | CsvSourceFolder,
    bronze_root: str,
    workers: int = 8,
    compression: str | None = None,
) -> tuple[list[Entry], DataFrame]:
    """Validate, then land every entry (up to ``workers`` at a time).  Returns the entries and a report
    with one row per entry: sink folder, sink file and rows landed."""
    entries = plan_entries(manifest, sources)
    rows = run_concurrently(
        [lambda e=e: land_entry(sources, e, bronze_root, compression) for e in entries], workers
    )
    report = [(e.sink_folder, e.sink_file, n) for e, n in zip(entries, rows)]
    return entries, spark.createDataFrame(report, REPORT_SCHEMA)
