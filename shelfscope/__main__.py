"""Command line: run one job or the weekly run against an extract folder.

    python -m shelfscope list
    python -m shelfscope run fg_review_scope --root <extracts> --out <folder> [--partition-by snapshot_date]
    python -m shelfscope ingest --workbooks <folder of .xlsx> --out <folder>
    python -m shelfscope weekly --root <extracts> --out <folder> [--date 2025-02-11]
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import SparkSession

from shelfscope import jobs
from shelfscope.plans import publish
from shelfscope.sources import sheets
from shelfscope.sources.workbooks import read_workbooks
from shelfscope.session import tune


def job_names() -> list[str]:
    return sorted(
        name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "root"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfscope")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="compute one job and write it as Parquet")
    run.add_argument("job", choices=job_names())
    run.add_argument("--root", required=True, help="folder holding <table>.parquet extracts")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--partition-by", nargs="*", default=[], help="partition columns (dynamic overwrite)")
    ingest = sub.add_parser("ingest", help="load workbooks (or a cell-grid table) into typed tables")
    ingest.add_argument("--workbooks", help="folder of .xlsx workbooks")
    ingest.add_argument("--grid", help="Parquet cell-grid table (file_path, sheet_name, row_no, cells)")
    ingest.add_argument("--out", required=True)
    weekly = sub.add_parser("weekly", help="build and write the four review lists of one week")
    weekly.add_argument("--root", required=True)
    weekly.add_argument("--out", required=True)
    weekly.add_argument("--date", type=dt.date.fromisoformat, default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = tune(SparkSession.builder.appName(f"shelfscope-{args.command}").getOrCreate())
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.root)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        if args.partition_by:
            writer = writer.partitionBy(*args.partition_by)
        writer.parquet(args.out)
    elif args.command == "ingest":
        if bool(args.workbooks) == bool(args.grid):
            parser.error("give exactly one of --workbooks and --grid")
        grid = read_workbooks(spark, args.workbooks) if args.workbooks else spark.read.parquet(args.grid)
        sheets.ingest_all(grid, args.out)
    else:
        publish.weekly_review_run(spark, args.root, args.out, args.date).show(20, truncate=False)


if __name__ == "__main__":
    main()
