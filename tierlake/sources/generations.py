"""Silver tables in two generations, so that readers never meet a refresh at work.

A refresh writes all tables into the generation that is not served, then one
appended record makes it the served one.  Until then, and for reads that began
before, the rows of the other generation stay as they are; the next refresh
replaces them.

Some tables get rows from other writers too, such as added extracts and streams.
Those keep their loads in a folder that all generations share.  A refresh brings
everything that its extracts held at that time, so of each extract only those
added rows count that were extracted later than the latest row it brought.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlake.sources.parquet import LOAD, stored_schema

NAMES = ("refresh-a", "refresh-b")
_SCHEMA = "number BIGINT, name STRING, brought MAP<STRING, MAP<STRING, TIMESTAMP_NTZ>>"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Generations:
    """The silver generations of the lake in ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.silver, self.log = spark, f"{root.rstrip('/')}/silver", f"{root.rstrip('/')}/_served"

    def _served(self) -> tuple[int, str | None, dict[str, dict[str, datetime.datetime]]]:
        if stored_schema(self.spark, self.log) is None:
            return 0, None, {}
        row = self.spark.read.schema(_SCHEMA).parquet(self.log).orderBy(F.desc("number")).first()
        return row.number, row.name, row.brought

    def served(self) -> str | None:
        """Name of the served generation; None before the first refresh."""
        return self._served()[1]

    def next(self) -> str:
        """Name of the generation that the next refresh writes."""
        return NAMES[1] if self.served() == NAMES[0] else NAMES[0]

    def folder(self, table: str, generation: str) -> str:
        return f"{self.silver}/{generation}/{table}"

    def added(self, table: str) -> str:
        """The folder in which other writers keep their loads of ``table``."""
        return f"{self.silver}/{table}"

    def latest(self, table: str, generation: str) -> dict[str, datetime.datetime]:
        """When the latest row of each extract in a table was extracted; empty if
        the rows do not tell."""
        rows = self.spark.read.parquet(self.folder(table, generation))
        if not {"source_file", "extracted_at"} <= set(rows.columns):
            return {}
        found = rows.where("source_file IS NOT NULL").groupBy("source_file").agg(F.max("extracted_at").cast("timestamp_ntz").alias("t"))
        return {r.source_file: r.t for r in found.where("t IS NOT NULL").collect()}

    def serve(self, generation: str, shared: list[str]) -> None:
        """Make ``generation`` the served one.  ``shared`` names the tables that
        other writers add to."""
        brought = {table: self.latest(table, generation) for table in shared}
        record = [(self._served()[0] + 1, generation, brought)]
        self.spark.createDataFrame(record, _SCHEMA).coalesce(1).write.mode("append").parquet(self.log)

    def query(self, table: str) -> str | None:
        """SQL for the served rows of ``table``; None if it has none yet.  Rows
        added later show without a new query."""
        _, generation, brought = self._served()
        folder = generation and self.folder(table, generation)
        if not folder or stored_schema(self.spark, folder) is None:
            return None
        source = lambda path: "parquet.`" + path.replace("`", "``") + "`"
        if table not in brought:
            return f"SELECT * FROM {source(folder)}"
        names = ", ".join("`" + c.replace("`", "``") + "`" for c in self.spark.read.parquet(folder).columns)
        later = "true"
        if brought[table]:
            pairs = ", ".join(f"{_text(name)}, TIMESTAMP_NTZ'{time}'" for name, time in sorted(brought[table].items()))
            later = f"NOT coalesce(extracted_at <= element_at(map({pairs}), source_file), false)"
        added = self.added(table)
        return f"SELECT {names} FROM {source(folder)} UNION ALL SELECT {names} FROM {source(added)} WHERE {later}"

    def share(self, table: str, generation: str) -> None:
        """Give ``table`` its folder for other writers, if it has none yet."""
        if stored_schema(self.spark, self.added(table)) is None:
            rows: DataFrame = self.spark.read.parquet(self.folder(table, generation)).limit(0)
            rows.write.mode("overwrite").parquet(f"{self.added(table)}/{LOAD}=none")
