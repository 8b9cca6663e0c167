"""Command line: ``python -m barforge <command> ...`` (or ``spark-submit barforge/__main__.py <command> ...``).

Commands:

* ``run TABLES WAREHOUSE [--as-of DATE]``: one scheduled incremental run;
  prints the outcome and exits with its exit code (1 when a symbol failed
  or a check did not pass).
* ``ingest LANDING WAREHOUSE [--glob PATTERN]``: land new vendor reply
  files with the catch-up stream, then stop.
* ``show JOB TABLES [--rows N]``: print a job's result, e.g. ``kpi_summary``.
"""

from __future__ import annotations

import argparse
import json
import sys
from datetime import date, datetime, timezone

from pyspark.sql import SparkSession

from barforge.plans import jobs, pipeline
from barforge.sources import Warehouse
from barforge.streaming import ingest


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="barforge")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run")
    run.add_argument("tables")
    run.add_argument("warehouse")
    run.add_argument("--as-of", type=date.fromisoformat, default=None)
    stream = sub.add_parser("ingest")
    stream.add_argument("landing")
    stream.add_argument("warehouse")
    stream.add_argument("--glob", default=None)
    show = sub.add_parser("show")
    show.add_argument("job")
    show.add_argument("tables")
    show.add_argument("--rows", type=int, default=50)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"barforge-{args.command}").getOrCreate()
    now = datetime.now(timezone.utc)
    if args.command == "run":
        outcome = pipeline.incremental_load_run(
            spark, args.tables, as_of=args.as_of or now.date(), run_ts=now, warehouse=args.warehouse
        ).first().asDict()
        print(json.dumps(outcome))
        return int(outcome["exit_code"])
    if args.command == "ingest":
        wh = Warehouse(spark, args.warehouse)
        ingest.catch_up(spark, args.landing, wh, f"{wh.root}/_checkpoints/catch_up", file_glob=args.glob)
        return 0
    getattr(jobs, args.job)(spark, args.tables).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
