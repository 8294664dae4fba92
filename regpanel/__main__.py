"""Command line: run one job over a folder of exported tables.

    python -m regpanel list
    python -m regpanel run kpi_summary /data/exports --show 20
    python -m regpanel run maker_scorecard_all /data/exports --out /data/results/scorecard --format parquet

Under spark-submit the session comes from the submit settings; otherwise a local
session is started. ``spark.checkpoint.dir`` must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from regpanel.operators.filters import Selection
from regpanel.plans.catalog import jobs, run


def parse_selection(text: str) -> Selection:
    """A :class:`Selection` from JSON; lists become tuples and growth_range a pair."""
    fields = json.loads(text)
    for key in ("vehicle_types", "makers", "growth_range"):
        if fields.get(key) is not None:
            fields[key] = tuple(fields[key])
    return Selection(**fields)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="regpanel", description="Registration panel analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    r = sub.add_parser("run", help="run one job")
    r.add_argument("job")
    r.add_argument("tables_dir", help="folder holding registrations_wide.parquet and the other exports")
    r.add_argument("--out", help="write the result to this new folder instead of printing it")
    r.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    r.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    r.add_argument(
        "--selection",
        help='selection as JSON, for jobs over the filtered panel, e.g. \'{"vehicle_types": ["2W"], "year_from": 2020}\'',
    )
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs().items():
            first = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:40s} {first[0] if first else ''}")
        return 0

    spark = SparkSession.builder.appName(f"regpanel {args.job}").getOrCreate()
    result = run(spark, args.job, args.tables_dir, parse_selection(args.selection) if args.selection else None)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        elif args.format == "json":
            writer.option("ignoreNullFields", False).json(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
