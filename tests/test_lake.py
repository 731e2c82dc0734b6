"""Landing, bronze CSV, silver guards, gold views and whole-lake runs, on
small tables the tests write themselves."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import write_tables
from tierlake.plans import lake
from tierlake.plans.curation import curate_sales
from tierlake.sources.csv import read_csv, write_csv
from tierlake.sources.extracts import HeaderDrift, consolidate, header_report
from tierlake.sources.manifest import ManifestError, SourceFolder, land
from tierlake.sources.generations import Generations
from tierlake.sources.parquet import SchemaMismatch, read_parquet, write_load, write_parquet
from tierlake.sources.views import create_schema, create_view
from tierlake.streaming import jobs
from tierlake.tables import SCHEMAS

# Made-up values for the test: padding, quotes, commas, line breaks, accents.
ODD_TEXT = [
    (1, "  padded  ", 'a "quoted", value', "line\nbreak", "José", dt.datetime(2022, 3, 9, 1, 2, 3, 456789)),
    (2, "", None, "José", "", dt.datetime(2021, 1, 1)),
    (3, None, ",", '""', " ", None),
    (3, None, ",", '""', " ", None),
]
ODD_DDL = "k BIGINT, a STRING, b STRING, c STRING, d STRING, t TIMESTAMP_NTZ"


def test_csv_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(ODD_TEXT, ODD_DDL)
    write_csv(df.repartition(3), scratch + "/bronze")
    back = read_csv(spark, scratch + "/bronze", schema=ODD_DDL)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ODD_TEXT, key=str)
    # Read back as all-string columns, NULL and '' stay distinct.
    text = read_csv(spark, scratch + "/bronze")
    assert text.columns == ["k", "a", "b", "c", "d", "t"]
    assert sorted(r.a for r in text.collect() if r.a is not None) == ["", "  padded  "]


def _manifest(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["ingest_manifest"])


def _sources(spark, folder):
    # Made-up sales lines for the test, including a repeat and a padded, lower-case order number.
    lines = [
        ("1/2/2021", "12/1/2020", "SO1", 1, 10, 1, 1, 1, "order_lines_2021.csv", dt.datetime(2021, 1, 2)),
        ("1/2/2021", "12/1/2020", "SO1", 1, 10, 1, 1, 1, "order_lines_2021.csv", dt.datetime(2021, 1, 2)),
        ("12/30/2021", None, "so2 ", 2, None, 13, 1, None, "order_lines_2022.csv", dt.datetime(2022, 1, 3)),
    ]
    return write_tables(spark, folder, {
        "order_lines": (lines, SCHEMAS["order_lines"]),
        "product_categories": ([(1, "Cycles"), (2, "Gear")], SCHEMAS["product_categories"]),
    })


def test_land_validates_before_writing(spark, scratch):
    src = SourceFolder(spark, _sources(spark, scratch + "/src"))
    dup = _manifest(spark, [("x/product_categories.csv", "Cats", "a.csv"),
                            ("x/order_lines_2021.csv", "Cats", "b.csv")])
    with pytest.raises(ManifestError, match="listed twice"):
        land(spark, dup, src, scratch + "/bronze")
    missing = _manifest(spark, [("x/product_categories.csv", "Cats", "a.csv"),
                                ("x/order_lines_2030.csv", "S30", "b.csv")])
    with pytest.raises(ManifestError, match="missing source"):
        land(spark, missing, src, scratch + "/bronze")
    from tierlake.sources.parquet import stored_schema
    assert stored_schema(spark, scratch + "/bronze/Cats") is None


def test_land_reports_rows_and_rerun_replaces(spark, scratch):
    src = SourceFolder(spark, _sources(spark, scratch + "/src"))
    m = _manifest(spark, [("x/order_lines_2021.csv", "S21", "S21.csv"),
                          ("x/order_lines_2022.csv", "S22", "S22.cvsv"),
                          ("x/product_categories.csv", "Cats", "Cats.csv")])
    for _ in range(2):
        _, report = land(spark, m, src, scratch + "/bronze")
        assert sorted(map(tuple, report.collect())) == [("Cats", "Cats.csv", 2), ("S21", "S21.csv", 2), ("S22", "S22.cvsv", 1)]
    both = consolidate(spark, [("order_lines_2021.csv", scratch + "/bronze/S21"),
                               ("order_lines_2022.csv", scratch + "/bronze/S22")], SCHEMAS["order_lines"])
    assert both.count() == 3
    assert both.where(F.col("OrderNumber") == "so2 ").count() == 1


def test_header_drift_fails_consolidation(spark, scratch):
    good = spark.createDataFrame([(1, "a")], "x INT, y STRING")
    write_csv(good, scratch + "/e1")
    write_csv(good.select("y", "x"), scratch + "/e2")
    extracts = [("e1", scratch + "/e1"), ("e2", scratch + "/e2")]
    assert [tuple(r) for r in header_report(spark, extracts).orderBy("source_file").collect()] == [
        ("e1", "x,y", True), ("e2", "y,x", False)]
    with pytest.raises(HeaderDrift):
        consolidate(spark, extracts, "x INT, y STRING")
    with pytest.raises(Exception):
        consolidate(spark, extracts, "x INT, y STRING", check=False).collect()


def test_append_guard_refuses_and_writes_nothing(spark, scratch):
    path = scratch + "/silver"
    df = spark.createDataFrame([(1, 2)], "a INT, b INT")
    write_parquet(df, path)
    write_parquet(df, path)
    with pytest.raises(SchemaMismatch):
        write_parquet(df.withColumn("b", F.col("b").cast("string")), path)
    assert spark.read.parquet(path).count() == 2


def test_view_sees_appends_and_missing_folder_fails(spark, scratch):
    path = scratch + "/silver/t"
    write_parquet(spark.createDataFrame([(1,)], "a INT"), path)
    create_schema(spark, "gold_test", scratch + "/gold_test.db")
    view = create_view(spark, "t", path, "gold_test")
    write_parquet(spark.createDataFrame([(2,)], "a INT"), path)
    assert spark.table(view).count() == 2
    with pytest.raises(Exception):
        create_view(spark, "missing", scratch + "/nowhere", "gold_test")


def test_lake_resumes_after_stop_and_partial_write(spark, small_dir, scratch):
    manifest = spark.read.parquet(small_dir + "/ingest_manifest.parquet")
    sources = SourceFolder(spark, small_dir)
    root = scratch + "/lake"
    with pytest.raises(lake.LakeRunStopped):
        lake.refresh_lake(spark, manifest, sources, root, stop_after=11)
    # A stopped silver write leaves files but no record.
    lines = spark.read.parquet(small_dir + "/order_lines.parquet").where("source_file = 'order_lines_2021.csv'")
    curate_sales(lines.limit(5)).write.mode("append").parquet(Generations(spark, root).folder("sales", "refresh-a"))
    first = sorted(map(tuple, lake.refresh_lake(spark, manifest, sources, root).collect()))
    again = sorted(map(tuple, lake.refresh_lake(spark, manifest, sources, root).collect()))
    assert first == again
    counts = {}
    for table, layer, rows in first:
        counts.setdefault(table, {})[layer] = rows
    assert counts["categories"].keys() == {"source", "bronze"}
    for table, layers in counts.items():
        assert len(set(layers.values())) == 1, (table, layers)
    recon = lake.reconcile_counts(lake.refresh_lake(spark, manifest, sources, root))
    assert all(r.consistent for r in recon.collect())


def test_incremental_load_is_not_doubled_by_a_stopped_run(spark, small_dir, scratch):
    from tierlake.sources.manifest import plan_entries, land_entry
    manifest = spark.read.parquet(small_dir + "/ingest_manifest.parquet")
    sources = SourceFolder(spark, small_dir)
    entries = [e for e in plan_entries(manifest, sources) if e.table == "order_lines"]
    bronze, silver, log = scratch + "/bronze", scratch + "/silver", scratch + "/log"
    arrived = []
    for e in entries:
        land_entry(sources, e, bronze)
        arrived.append((e.extract, f"{bronze}/{e.sink_folder}"))
    lake.load_new_extracts(spark, arrived[:1], silver, log)
    # A stop after writing the next extract but before recording it.
    rows = read_csv(spark, arrived[1][1], schema=SCHEMAS["order_lines"])
    write_load(curate_sales(rows), silver, arrived[1][0])
    lake.load_new_extracts(spark, arrived, silver, log)
    lake.load_new_extracts(spark, arrived, silver, log)
    got = {r.source_file: r["count"] for r in spark.read.parquet(silver).groupBy("source_file").count().collect()}
    want = {r.source_file: r["count"] for r in
            spark.read.parquet(small_dir + "/order_lines.parquet").groupBy("source_file").count().collect()}
    assert got == want


def test_command_line_lists_and_runs_jobs(spark, small_dir, capsys):
    from tierlake.__main__ import jobs, main

    names = jobs()
    assert {"lake_refresh", "order_summary", "stream_sales_landing"} & set(names) == {"lake_refresh", "order_summary"}
    assert "serve_table" not in names
    main(["run", "basket_size_histogram", small_dir, "--show", "2"])
    assert "line_items" in capsys.readouterr().out


def test_value_differences_counts_multiset_changes(spark):
    source = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "k INT, v STRING")
    silver = spark.createDataFrame([(1, "a"), (2, None), (3, "C"), (4, "d")], "k INT, v STRING")
    row = lake.value_differences(source, silver, ["k", "v"], "t").first()
    # missing: one copy of (1, a) and (3, c); extra: (3, C) and (4, d)
    assert (row.missing_rows, row.extra_rows, row.consistent) == (2, 2, False)
    same = lake.value_differences(source, source, ["k", "v"], "t").first()
    assert (same.missing_rows, same.extra_rows, same.consistent) == (0, 0, True)


def test_sql_over_registered_tables_and_lake_status(spark, small_dir, scratch):
    from tierlake.tables import register_tables

    register_tables(spark, small_dir)
    n = spark.sql("SELECT count(*) FROM order_lines WHERE TerritoryKey = 5").first()[0]
    assert n == spark.read.parquet(small_dir + "/order_lines.parquet").where("TerritoryKey = 5").count()
    root = scratch + "/lake"
    assert lake.lake_status(spark, root).count() == 0
    manifest = spark.read.parquet(small_dir + "/ingest_manifest.parquet")
    with pytest.raises(lake.LakeRunStopped):
        lake.refresh_lake(spark, manifest, SourceFolder(spark, small_dir), root, stop_after=3)
    assert [r.layer for r in lake.lake_status(spark, root).collect()] == ["bronze"] * 3


def test_compressed_bronze_round_trip(spark, scratch):
    df = spark.createDataFrame(ODD_TEXT, ODD_DDL)
    write_csv(df.repartition(2), scratch + "/bronze", compression="gzip")
    import glob
    assert glob.glob(scratch + "/bronze/*.csv.gz")
    back = read_csv(spark, scratch + "/bronze", schema=ODD_DDL)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(ODD_TEXT, key=str)


def test_lake_with_compressed_bronze(spark, small_dir, scratch):
    manifest = spark.read.parquet(small_dir + "/ingest_manifest.parquet")
    report = lake.refresh_lake(spark, manifest, SourceFolder(spark, small_dir), scratch + "/lake",
                               bronze_compression="gzip")
    assert all(r.consistent for r in lake.reconcile_counts(report).collect())


def test_command_line_writes_a_job_result(spark, small_dir, scratch, capsys):
    from tierlake.__main__ import main

    main(["run", "returns_by_month_territory", small_dir, "--out", scratch + "/out"])
    assert "wrote" in capsys.readouterr().out
    written = spark.read.parquet(scratch + "/out")
    assert written.columns == ["year", "month", "TerritoryKey", "returns", "units"]
    assert written.agg({"returns": "sum"}).first()[0] > 0


def test_all_writers_of_silver_sales_share_one_folder(spark, small_dir, scratch):
    manifest = spark.read.parquet(small_dir + "/ingest_manifest.parquet")
    root = scratch + "/lake"
    silver = root + "/silver/sales"
    lake.refresh_lake(spark, manifest, SourceFolder(spark, small_dir), root)
    lines = spark.read.parquet(small_dir + "/order_lines.parquet")
    first = lines.count()
    # A later extract, made up from one line; the loader also meets an extract the lake already holds.
    extra = lines.limit(1).withColumn("source_file", F.lit("order_lines_2024.csv"))
    write_csv(extra, scratch + "/bronze/2024")
    held = lines.where(F.col("source_file") == "order_lines_2021.csv")
    write_csv(held, scratch + "/bronze/2021")
    arrived = [("order_lines_2021.csv", scratch + "/bronze/2021"), ("order_lines_2024.csv", scratch + "/bronze/2024")]
    assert len(lake.load_new_extracts(spark, arrived, silver, scratch + "/log")) == 2
    # Two streams, each with its own checkpoint, bring lines extracted later than the
    # lake's, and one that it holds already.
    latest = F.col("extracted_at") + F.expr("INTERVAL 3 YEARS")
    lines.limit(3).withColumn("extracted_at", latest).unionAll(lines.limit(1)).write.parquet(scratch + "/incoming")
    for number in (1, 2):
        stream = jobs.read_arrivals(spark, scratch + "/incoming", "order_lines")
        jobs.land_sales_stream(stream, silver, f"{scratch}/checkpoint-{number}").awaitTermination()
    served = spark.table("gold.sales")
    assert served.columns == curate_sales(lines).columns
    assert served.count() == first + 1 + 6
    # Another refresh leaves what only others brought.
    lake.refresh_lake(spark, manifest, SourceFolder(spark, small_dir), root)
    assert spark.table("gold.sales").count() == first + 1 + 6


def test_loads_refuse_other_columns_and_plain_folders(spark, scratch):
    row = spark.createDataFrame([(1,)], "a INT")
    write_load(row, scratch + "/t", "one/2021: a=b")
    write_load(row, scratch + "/t", "one/2021: a=b")
    with pytest.raises(SchemaMismatch):
        write_load(row.withColumn("a", F.lit("x")), scratch + "/t", "two")
    assert [tuple(r) for r in read_parquet(spark, scratch + "/t").collect()] == [(1,)]
    write_parquet(row, scratch + "/plain")
    with pytest.raises(SchemaMismatch):
        write_load(row, scratch + "/plain", "one")


def test_extract_with_a_row_of_another_fails(spark, small_dir, scratch):
    lines = spark.read.parquet(small_dir + "/order_lines.parquet").limit(2)
    write_csv(lines.withColumn("source_file", F.lit("order_lines_2022.csv")), scratch + "/bronze")
    with pytest.raises(Exception, match="holds a row of order_lines_2022.csv"):
        lake.load_new_extracts(spark, [("order_lines_2021.csv", scratch + "/bronze")], scratch + "/s", scratch + "/log")
    assert lake.loaded_extracts(spark, scratch + "/log") == set()


def test_views_of_a_finished_lake_open_again(spark, small_dir, scratch, capsys):
    from tierlake.__main__ import main

    manifest = spark.read.parquet(small_dir + "/ingest_manifest.parquet")
    lake.refresh_lake(spark, manifest, SourceFolder(spark, small_dir), scratch + "/lake")
    want = spark.table("gold.sales").count()
    spark.sql("DROP SCHEMA gold CASCADE")
    assert len(lake.open_lake(spark, scratch + "/lake")) == 7
    assert spark.table("gold.sales").count() == want
    main(["open", scratch + "/lake", "--sql", "SELECT count(*) AS n FROM gold.sales"])
    assert str(want) in capsys.readouterr().out


def test_a_year_of_sales_gets_few_files_whatever_the_source_has(spark, small_dir, scratch):
    spark.read.parquet(f"{small_dir}/order_lines.parquet").repartition(4).write.parquet(f"{scratch}/order_lines.parquet")
    stored = lake.sales_by_order_year_partitioned(spark, scratch)
    files = [path.split("order_year=")[1].split("/")[0] for path in stored.inputFiles()]
    assert len(files) == len(set(files)) > 1
