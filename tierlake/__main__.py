"""Command line: run the lake or one named job.

    python -m tierlake refresh SOURCE_DIR [--lake LAKE_ROOT]
    python -m tierlake refresh --manifest MANIFEST.json --csv-base FOLDER
                               [--table calendar=Shop_Calendar ...] [--lake LAKE_ROOT]
                               [--single-line]
    python -m tierlake open LAKE_ROOT [--sql QUERY]
    python -m tierlake run JOB SOURCE_DIR [--out PARQUET_FOLDER] [--show N]
    python -m tierlake status LAKE_ROOT
    python -m tierlake list

``SOURCE_DIR`` holds the raw tables as ``<table>.parquet``.  With
``--manifest`` and ``--csv-base`` the lake lands CSV files named by a JSON
manifest instead; ``--table`` maps a lake table to its file name stem, and
``--single-line`` says that no value holds a line break, so that large files are
read by many tasks.  ``open`` publishes the gold views of a finished lake again
and can query them, as in ``--sql "SELECT count(*) FROM gold.sales"``.  Jobs
writing files use the session's ``spark.checkpoint.dir`` as their shared
root.
"""

from __future__ import annotations

import argparse
import inspect

from tierlake.plans import approx, changes, customers, history, lake, propensity, quality, returns, sales, stock, versions

MODULES = (lake, changes, sales, customers, returns, quality, approx, history, versions, stock, propensity)


def jobs() -> dict:
    """Every public ``(spark, source_dir)`` job of the plan modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            extra_required = [p for p in params[2:] if p.default is inspect.Parameter.empty]
            if [p.name for p in params[:2]] == ["spark", "source_dir"] and not extra_required:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tierlake")
    sub = parser.add_subparsers(dest="cmd", required=True)
    r = sub.add_parser("refresh", help="land, curate and publish the whole lake")
    r.add_argument("source_dir", nargs="?")
    r.add_argument("--lake", help="lake root (default: a new folder under spark.checkpoint.dir)")
    r.add_argument("--manifest", help="JSON manifest of CSV files to land")
    r.add_argument("--csv-base", help="folder the manifest's paths are relative to")
    r.add_argument("--table", action="append", default=[], metavar="NAME=STEM",
                   help="lake table and the file name stem of its source")
    r.add_argument("--bronze-compression", default="gzip", help="compression of landed CSV files: gzip (default), none, ...")
    r.add_argument("--single-line", action="store_true", help="no CSV value holds a line break: split large files")
    o = sub.add_parser("open", help="publish the gold views of a finished lake")
    o.add_argument("lake_root")
    o.add_argument("--sql", help="query to run over the views")
    j = sub.add_parser("run", help="run one job")
    j.add_argument("job")
    j.add_argument("source_dir")
    j.add_argument("--out", help="write the result as Parquet here")
    j.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    st = sub.add_parser("status", help="steps a lake root has completed")
    st.add_argument("lake_root")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.cmd == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return

    from tierlake.session import build_session

    spark = build_session()
    if args.cmd == "status":
        lake.lake_status(spark, args.lake_root).show(1000, truncate=False)
        return
    if args.cmd == "open":
        print("\n".join(lake.open_lake(spark, args.lake_root)))
        if args.sql:
            spark.sql(args.sql).show(1000, truncate=False)
        return
    if args.cmd == "refresh":
        from tierlake.plans.curation import RETAIL_TABLES, retail_tables
        from tierlake.session import workspace
        from tierlake.sources.manifest import CsvSourceFolder, SourceFolder, read_manifest
        from tierlake.tables import read_table

        root = args.lake or workspace(spark, "lake")
        if args.manifest:
            if not args.csv_base:
                parser.error("--manifest needs --csv-base")
            names = dict(item.split("=", 1) for item in args.table)
            manifest = read_manifest(spark, args.manifest)
            sources = CsvSourceFolder(spark, args.csv_base, multiline=not args.single_line)
            tables = retail_tables(names)
        else:
            if not args.source_dir:
                parser.error("give SOURCE_DIR or --manifest with --csv-base")
            manifest = read_table(spark, args.source_dir, "ingest_manifest")
            sources, tables = SourceFolder(spark, args.source_dir), RETAIL_TABLES
        report = lake.refresh_lake(spark, manifest, sources, root, tables=tables,
                                   bronze_compression=args.bronze_compression)
        print(f"lake root: {root}")
        report.orderBy("table_name", "layer").show(100, truncate=False)
        return
    df = jobs()[args.job](spark, args.source_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
        print(f"wrote {args.out}")
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
