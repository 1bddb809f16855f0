"""Command line: run the incremental load or the measured refresh on an inbox folder.

    python -m farebox load    --inbox DIR --zones FILE --state DIR [--run-time ISO]
    python -m farebox refresh --inbox DIR --zones FILE --state DIR [--run-type initial] [--run-time ISO]

``--state`` is the folder holding the tables a pipeline keeps: for the load
``trips`` (enriched rows, partitioned by source file), ``ledger`` and
``rejections``; for the refresh ``refreshed`` (partitioned by pickup date)
and ``runs``. The Spark session comes from ``spark-submit`` or the
environment; settings such as the master and shuffle partitions are left to
the caller.
"""

from __future__ import annotations

import argparse
import os
import sys
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from farebox.columns import RUNS_SCHEMA_DDL
from farebox.plans.load import LoadTargets, load_inbox
from farebox.plans.refresh import RefreshTargets, run_measured_refresh
from farebox.sources.inbox import scan_directory
from farebox.sources.sinks import read_or_empty


def _utc_time(text: str) -> datetime:
    value = datetime.fromisoformat(text)
    return value.replace(tzinfo=timezone.utc) if value.tzinfo is None else value.astimezone(timezone.utc)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farebox", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load", "refresh"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--inbox", required=True, help="folder of delivered Parquet files")
        cmd.add_argument("--zones", required=True, help="Parquet zone lookup")
        cmd.add_argument("--state", required=True, help="folder for the pipeline's tables")
        cmd.add_argument(
            "--run-time",
            type=_utc_time,
            default=None,
            help="load time to record, ISO text in UTC (default: now); fixes it for a rerun",
        )
        if name == "refresh":
            cmd.add_argument("--run-type", default="initial", help="label recorded with the run")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"farebox-{args.command}").getOrCreate()
    zones = spark.read.parquet(args.zones)
    run_time = args.run_time or datetime.now(timezone.utc)
    if args.command == "load":
        targets = LoadTargets(
            output=os.path.join(args.state, "trips"),
            ledger=os.path.join(args.state, "ledger"),
            rejections=os.path.join(args.state, "rejections"),
        )
        written = load_inbox(spark, args.inbox, zones, targets, run_time)
        print(f"loaded {written.count()} rows")
    else:
        targets = RefreshTargets(
            output=os.path.join(args.state, "refreshed"), runs=os.path.join(args.state, "runs")
        )
        history = read_or_empty(spark, targets.runs, RUNS_SCHEMA_DDL)
        result = run_measured_refresh(
            spark,
            scan_directory(spark, args.inbox),
            zones,
            history,
            targets,
            args.inbox,
            run_time,
            run_type=args.run_type,
        )
        result.summary.orderBy("position").show(truncate=False)
        result.comparison.orderBy("ordinal").show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
