"""Changes to a finished lake: erasure that survives a stop, and reports."""

import pytest
from pyspark.sql import functions as F

from tierlake.plans import changes
from tierlake.plans.lake import LakeRunStopped, build_generation, refresh_lake, serve_generation
from tierlake.sources.csv import read_csv
from tierlake.sources.manifest import SourceFolder
from tierlake.tables import RAW_TABLES, read_table, table_path


def test_row_changes_count_repeats_and_nulls(spark):
    before = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "a")], "k INT, v STRING")
    after = spark.createDataFrame([(1, None), (2, "A"), (3, "a"), (3, "a")], "k INT, v STRING")
    assert [tuple(r) for r in changes.row_changes(before, after).collect()] == [(4, 4, 3, 3)]
    assert [tuple(r) for r in changes.row_changes(before.limit(0), after.limit(0)).collect()] == [(0, 0, 0, 0)]


def test_erasure_stopped_midway_is_finished_by_the_next_call(spark, small_dir, scratch, monkeypatch):
    manifest, sources = read_table(spark, small_dir, "ingest_manifest"), SourceFolder(spark, small_dir)
    refresh_lake(spark, manifest, sources, scratch)
    sales, people = spark.table("gold.sales"), spark.table("gold.customers")
    key = sales.join(people, "CustomerKey", "left_semi").groupBy("CustomerKey").count().orderBy(F.desc("count")).first()[0]
    lines, guests, others = sales.count(), sales.where("CustomerKey IS NULL").count(), people.where(f"CustomerKey <> {key}").count()
    bought = sales.where(F.col("CustomerKey") == key).count()
    keys = spark.createDataFrame([(key,), (key,), (-1,)], "CustomerKey BIGINT")

    finish = changes._Folder.replace

    def stop_in_silver(folder, log):
        if folder.name.endswith("/sales"):
            spark.createDataFrame([], folder.read().schema).write.mode("overwrite").parquet(folder.path)
            raise RuntimeError("stopped")  # the folder's rows are gone, its copy is not back yet
        finish(folder, log)

    monkeypatch.setattr(changes._Folder, "replace", stop_in_silver)
    with pytest.raises(RuntimeError, match="stopped"):
        changes.erase_customers(spark, manifest, sources, scratch, keys)
    monkeypatch.setattr(changes._Folder, "replace", finish)
    changes.erase_customers(spark, manifest, sources, scratch, keys)

    sales, people = spark.table("gold.sales"), spark.table("gold.customers")
    assert sales.count() == lines and people.count() == others
    assert sales.where("CustomerKey IS NULL").count() == guests + bought
    assert sales.where(F.col("CustomerKey") == key).isEmpty() and people.where(F.col("CustomerKey") == key).isEmpty()
    for entry in manifest.collect():
        bronze = read_csv(spark, f"{scratch}/bronze/{entry.p_sink_folder}")
        assert "CustomerKey" not in bronze.columns or bronze.where(F.col("CustomerKey") == str(key)).isEmpty()
    assert changes.erase_customers(spark, manifest, sources, scratch, keys) == []


def test_readers_keep_the_old_rows_until_a_refresh_is_complete(spark, small_dir, scratch):
    manifest, sources = read_table(spark, small_dir, "ingest_manifest"), SourceFolder(spark, small_dir)
    for name in RAW_TABLES:
        half = read_table(spark, small_dir, name)
        (half if name == "ingest_manifest" else half.unionAll(half)).write.parquet(table_path(f"{scratch}/doubled", name))
    refresh_lake(spark, manifest, sources, scratch)
    old = spark.table("gold.returns").count()
    with pytest.raises(LakeRunStopped):
        build_generation(spark, manifest, SourceFolder(spark, f"{scratch}/doubled"), scratch, stop_after=13)
    assert spark.table("gold.returns").count() == old
    generation = build_generation(spark, manifest, SourceFolder(spark, f"{scratch}/doubled"), scratch)
    begun = spark.table("gold.returns")
    assert begun.count() == old
    serve_generation(spark, scratch, generation)
    assert begun.count() == old and spark.table("gold.returns").count() == 2 * old


def test_missing_rows_count_repeats_and_nulls(spark):
    table = lambda *rows: spark.createDataFrame(rows, "k INT, v STRING")
    states = {"old": table((1, None), (1, None), (2, "a")), "new": table((3, "b"))}
    reads = {"first": table((1, None), (2, "a")), "second": states["new"]}
    found = {r.moment: (r.rows, r.old_missing, r.new_missing) for r in changes.missing_rows(reads, states).collect()}
    assert found == {"first": (2, 1, 1), "second": (1, 3, 0)}


def test_equal_reads_are_compared_once_and_places_of_nulls_count(spark, scratch):
    rows = {"old": [("a", None), ("b", "c")], "new": [(None, "a"), ("b", "c")], "read": [("b", "c"), ("a", None)]}
    tables = {}
    for name, held in rows.items():
        spark.createDataFrame(held, "k STRING, v STRING").coalesce(1).write.parquet(f"{scratch}/{name}")
        tables[name] = spark.read.parquet(f"{scratch}/{name}")
    found = changes.missing_rows({"read": tables["read"]}, {name: tables[name] for name in ("old", "new")})
    assert [tuple(r) for r in found.collect()] == [("read", 2, 0, 1)]
    assert {path.split("/")[-2] for path in found.inputFiles()} == {"read", "new"}


def test_keys_to_erase_are_read_once(spark, small_dir, scratch):
    manifest, sources = read_table(spark, small_dir, "ingest_manifest"), SourceFolder(spark, small_dir)
    refresh_lake(spark, manifest, sources, scratch)
    asked = spark.sparkContext.accumulator(0)

    def read(batches):
        asked.add(1)
        yield from batches

    keys = read_table(spark, small_dir, "shoppers").where("EmailAddress IS NULL").select("CustomerKey").coalesce(1)
    assert changes.erase_customers(spark, manifest, sources, scratch, keys.mapInArrow(read, "CustomerKey BIGINT"))
    assert asked.value == 1
