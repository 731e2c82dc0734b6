"""Silver Parquet folders: appends guarded by the stored schema.

A table that several jobs add to (yearly extracts, streams) is kept in *loads*:
each writer puts what it brings into a subfolder named for it, so it can write
that again after a stop without doubling it and without touching other rows.
Readers get all loads as one table.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Partition column of a table kept in loads; readers leave it out.
LOAD = "load_name"


class SchemaMismatch(ValueError):
    """An append whose columns or types differ from the folder's."""


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """Schema kept in the Parquet footers of a folder, or None when the
    folder does not exist or holds no data file yet.  Reads metadata only."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as err:
        cond = err.getCondition() or ""
        if cond in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") or "Path does not exist" in str(err):
            return None
        raise


def schema_signature(schema: StructType) -> list[tuple[str, str]]:
    """Names and types in order; nullability is ignored because Parquet
    stores every column as nullable."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "append",
    partition_by: Sequence[str] | None = None,
    guard: bool = True,
    dynamic_overwrite: bool = False,
) -> None:
    """Write ``df`` to a Parquet folder.

    An append (the default, as the silver layer is append-only) first
    compares ``df``'s schema with the folder's; a mismatch raises
    ``SchemaMismatch`` before any file is written, so a folder never mixes
    types that would make it unreadable.  ``dynamic_overwrite`` replaces only
    the partitions present in ``df``, which makes reloading a partition
    idempotent.
    """
    if guard and mode == "append":
        existing = stored_schema(df.sparkSession, path)
        if existing is not None:
            incoming = df.schema
            if partition_by:
                keep = [f for f in incoming.fields if f.name not in partition_by]
                tail = [incoming[name] for name in partition_by]
                incoming = StructType(keep + tail)
            if schema_signature(existing) != schema_signature(incoming):
                raise SchemaMismatch(
                    f"refusing to append to {path}: folder has "
                    f"{schema_signature(existing)}, rows have {schema_signature(incoming)}"
                )
    writer = df.write.mode(mode)
    if dynamic_overwrite:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def check_loads(spark: SparkSession, path: str, schema: StructType) -> None:
    """Raise ``SchemaMismatch`` if rows of ``schema`` cannot be a load of the
    table in ``path``: it has other columns, or files outside any load."""
    existing = stored_schema(spark, path)
    if existing is None:
        return
    if LOAD not in existing.names:
        raise SchemaMismatch(f"{path} holds files outside its loads; give the loads a folder of their own")
    stored = StructType([f for f in existing.fields if f.name != LOAD])
    if schema_signature(stored) != schema_signature(schema):
        raise SchemaMismatch(
            f"refusing to load into {path}: folder has {schema_signature(stored)}, "
            f"rows have {schema_signature(schema)}"
        )


def write_load(df: DataFrame, path: str, load: str, guard: bool = True) -> None:
    """Write ``df`` as the load named ``load`` of the table in ``path``.  The
    same load written again is replaced; all others stay as they are."""
    if guard:
        check_loads(df.sparkSession, path, df.schema)
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{LOAD}={quote(load, safe='')}")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """All Parquet files of a folder, or all loads, as one table with the
    stored schema."""
    return spark.read.parquet(path).drop(LOAD)
