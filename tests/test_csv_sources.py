"""A lake landed from CSV files that a JSON manifest names: a garden centre
whose till, web shop and warehouse each export to a folder of their own.
Orders come in yearly files, one of which has no rows yet; one file has its
extension in capitals.  All names and contents are made up for the test."""

import json
import os

from tierlake.plans import lake
from tierlake.plans.curation import retail_tables
from tierlake.sources.csv import read_csv, write_csv
from tierlake.sources.manifest import CsvSourceFolder, land_entry, plan_entries, read_manifest

ORDER_HEADER = "OrderDate,StockDate,OrderNumber,ProductKey,CustomerKey,TerritoryKey,OrderLineItem,OrderQuantity\n"
FILES = {
    "till/orders_2031.csv": ORDER_HEADER + "5/2/2031,4/30/2031,SO900,11,70,3,1,1\n5/3/2031,4/30/2031,SO901,12,71,3,2,3\n",
    "till/orders_2032.csv": ORDER_HEADER + "6/1/2032,5/30/2032,SO950,11,70,4,1,2\n",
    "till/orders_2033.csv": ORDER_HEADER,
    "till/brought_back.csv": "ReturnDate,TerritoryKey,ProductKey,ReturnQuantity\n5/9/2031,3,11,1\n",
    "web/people.CSV": "CustomerKey,Prefix,FirstName,LastName\n70,DR.,Ida,Moss\n71,,Olu,Fern\n",
    "warehouse/plants.csv": "ProductKey,ProductSubcategoryKey,ProductSKU,ProductName\n11,5,FERN-S-2,Fern small\n12,5,PALM-L-9,Palm large\n",
    "warehouse/shelves.csv": "ProductSubcategoryKey,SubcategoryName,ProductCategoryKey\n5,Pot plants,2\n",
    "warehouse/halls.csv": "ProductCategoryKey,CategoryName\n2,Indoor\n",
    "office/branches.csv": "SalesTerritoryKey,Region,Country,Continent\n3,Harbour,Norway,Europe\n4,Hill,Norway,Europe\n",
    "office/open_days.csv": "Date\n5/2/2031\n5/3/2031\n2/29/2032\n",
}
MANIFEST = [
    {"p_rel_url": path, "p_sink_folder": path.replace("/", "-").split(".")[0], "p_sink_file": f"part{n}.csv"}
    for n, path in enumerate(FILES)
]
NAMES = {
    "sales": "orders", "returns": "brought_back", "customers": "people", "products": "plants",
    "subcategories": "shelves", "categories": "halls", "territories": "branches", "calendar": "open_days",
}


def test_lake_from_csv_files(spark, scratch):
    base = scratch + "/src"
    for rel, text in FILES.items():
        os.makedirs(os.path.dirname(f"{base}/{rel}"), exist_ok=True)
        with open(f"{base}/{rel}", "w") as f:
            f.write(text)
    with open(scratch + "/manifest.json", "w") as f:
        json.dump(MANIFEST, f, indent=4)
    manifest = read_manifest(spark, scratch + "/manifest.json")
    report = lake.refresh_lake(spark, manifest, CsvSourceFolder(spark, base), scratch + "/lake",
                               tables=retail_tables(NAMES), view_schema="gold_csv")
    counts = {}
    for r in report.collect():
        counts.setdefault(r.table_name, {})[r.layer] = r.rows
    assert counts["sales"] == {"source": 3, "bronze": 3, "silver": 3, "gold": 3}
    assert counts["categories"] == {"source": 1, "bronze": 1}
    sales = {r.OrderNumber: (r.multiply, str(r.StockDate)) for r in spark.table("gold_csv.sales").collect()}
    assert sales == {"TO900": (1, "2031-04-30 00:00:00"), "TO901": (6, "2031-04-30 00:00:00"),
                     "TO950": (2, "2032-05-30 00:00:00")}
    cal = sorted((str(r.Date), r.Month, r.Year) for r in spark.table("gold_csv.calendar").collect())
    assert cal == [("2031-05-02", 5, 2031), ("2031-05-03", 5, 2031), ("2032-02-29", 2, 2032)]
    names = sorted(r.fullName for r in spark.table("gold_csv.customers").collect())
    assert names == ["DR. Ida Moss", "Olu Fern"]
    prods = sorted((r.ProductSKU, r.ProductName) for r in spark.table("gold_csv.products").collect())
    assert prods == [("FERN", "Fern"), ("PALM", "Palm")]
    # More orders arrive in a file that the finished lake has read before.
    with open(f"{base}/till/orders_2033.csv", "a") as f:
        f.write("7/1/2033,6/1/2033,SO990,12,71,4,1,5\n")
    lake.refresh_lake(spark, manifest, CsvSourceFolder(spark, base), scratch + "/lake",
                      tables=retail_tables(NAMES), view_schema="gold_csv")
    assert spark.table("gold_csv.sales").count() == 4


def test_bronze_keeps_null_and_empty_text_of_a_single_column(spark, scratch):
    from tierlake.sources.csv import read_csv, write_csv

    rows = [(None,), ("",), ("text",), ("\\n",), (None,)]
    write_csv(spark.createDataFrame(rows, "v string").coalesce(1), scratch + "/one")
    assert [tuple(r) for r in read_csv(spark, scratch + "/one", schema="v string").collect()] == rows


def test_command_line_refresh_from_csv(spark, scratch, capsys):
    from tierlake.__main__ import main

    base = scratch + "/src"
    for rel, text in FILES.items():
        os.makedirs(os.path.dirname(f"{base}/{rel}"), exist_ok=True)
        with open(f"{base}/{rel}", "w") as f:
            f.write(text)
    with open(scratch + "/manifest.json", "w") as f:
        json.dump(MANIFEST, f)
    args = ["refresh", "--manifest", scratch + "/manifest.json", "--csv-base", base, "--lake", scratch + "/lake"]
    for name, stem in NAMES.items():
        args += ["--table", f"{name}={stem}"]
    main(args)
    out = capsys.readouterr().out
    assert "lake root" in out and "sales" in out


def test_command_line_status(spark, scratch, capsys):
    from tierlake.__main__ import main

    main(["status", scratch + "/no-lake-yet"])
    assert "finished_at" in capsys.readouterr().out


def test_large_csv_source_is_read_by_several_tasks(spark, scratch):
    os.makedirs(scratch + "/src")
    with open(scratch + "/src/plants.csv", "w") as f:
        f.write("ProductKey,ProductName\n" + "".join(f"{n},Fern {n}\n" for n in range(20_000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        manifest = spark.createDataFrame([("plants.csv", "plants", "p.csv")], "p_rel_url STRING, p_sink_folder STRING, p_sink_file STRING")
        sources = CsvSourceFolder(spark, scratch + "/src", multiline=False)
        (entry,) = plan_entries(manifest, sources)
        rows = sources.read(entry)
        assert rows.rdd.getNumPartitions() > 1
        assert land_entry(sources, entry, scratch + "/bronze") == 20_000
        assert len([f for f in os.listdir(scratch + "/bronze/plants") if f.endswith(".csv")]) > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_landed_files_stay_small_enough_for_one_task(spark, scratch):
    rows = spark.range(600_000).coalesce(1)  # one task writes them all
    write_csv(rows, scratch + "/landed")
    landed = read_csv(spark, scratch + "/landed", schema="id BIGINT")
    assert len(landed.inputFiles()) == 3
    assert landed.distinct().count() == 600_000
