"""Run one job over a folder of tables and write its result.

    spark-submit --py-files roamflow.zip roamflow/__main__.py all_hours_flow s3://bucket/tables s3://bucket/out/all_hours
    python -m roamflow hourly_cell_flow /data/tables /data/out/hourly --by-source
    python -m roamflow delivered_files /data/delivery /data/out/delivery --encoding UTF-8

The result is written as CSV with a header (default), JSON Lines with text
values, or Parquet.  ``--by-source`` writes one output per source file and
replaces only the input's sources, clearing those that now yield no rows.

``delivered_files`` starts from CSV files instead of tables: ``extracts/*.csv``,
``grid.csv`` and ``weather.csv`` in the input folder.  It writes the header audit,
the files set aside, the typed readings and the all-hours flow below the output.
"""

from __future__ import annotations

import argparse
import inspect

from roamflow import build_session, jobs
from roamflow.plans import flows
from roamflow.plans.profile import write_with_profile
from roamflow.sinks import writers
from roamflow.sources import tables
from roamflow.sources.files import DELIVERY_ENCODING


DELIVERED_FILES = "delivered_files"


def available_jobs() -> dict:
    """Every job of ``roamflow.jobs`` that takes ``(spark, root)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="roamflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted([*known, DELIVERED_FILES]))
    parser.add_argument("tables", help="folder holding <table>.parquet, or the delivered CSV files")
    parser.add_argument("output", help="output folder")
    parser.add_argument("--format", choices=("csv", "json", "parquet"), default="csv")
    parser.add_argument("--by-source", action="store_true",
                        help="one output per source file (the result needs a 'source' column)")
    parser.add_argument("--profile", action="store_true",
                        help="also print the row count and each column's type and non-null count")
    parser.add_argument("--encoding", default=DELIVERY_ENCODING, help="of delivered CSV files")
    parser.add_argument("--multi-line", action="store_true", help="delivered values may hold line breaks")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"roamflow-{args.job}")
    if args.job == DELIVERED_FILES:
        flows.run_delivered_flow(spark, f"{args.tables}/extracts/*.csv", f"{args.tables}/grid.csv", f"{args.tables}/weather.csv",
                                 args.output, args.encoding, args.multi_line)
        return
    result = known[args.job](spark, args.tables)
    if args.by_source:
        if args.format != "csv":
            parser.error("--by-source writes CSV only")
        if "source" not in result.columns:
            parser.error(f"{args.job} has no 'source' column")
        # Every source of the input is replaced, so a source that now yields
        # no rows has its old output cleared.
        loaded = [r[0] for r in tables.read_table(spark, args.tables, "terminal_counts")
                  .select("source_file").distinct().collect()]

        def write(df, path):
            writers.write_by_source(df, path, sources=loaded)
    else:
        write = {"csv": writers.write_csv, "json": writers.write_json_lines,
                 "parquet": writers.write_table}[args.format]
    if args.profile:
        rows = write_with_profile(result, args.output, write)
        print(f"rows: {rows[0]['rows'] if rows else 0}")
        for row in rows:
            print(f"{row['column']}: {row['type']}, {row['non_null']} non-null")
    else:
        write(result, args.output)


if __name__ == "__main__":
    main()
