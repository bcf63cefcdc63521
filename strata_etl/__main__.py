"""Command line: run the layered job or print a report.

::

    python -m strata_etl run --inputs /data/inputs --root /shared/layers --statuses F,O
    python -m strata_etl run --inputs /data/inputs --root /shared/layers --full-refresh
    python -m strata_etl report quality_report --inputs /data/inputs

With ``spark-submit`` the session comes from the submit settings; the status
list can also be given as the setting ``custom.orderStatus``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from strata_etl.plans import entrypoints
from strata_etl.session import apply_job_settings
from strata_etl.sources.tables import InputPaths
from strata_etl.streaming.job import LayeredJob


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata_etl")
    sub = parser.add_subparsers(dest="command", required=True)

    run = sub.add_parser("run", help="process new input of every source and refresh silver and gold")
    run.add_argument("--inputs", required=True, help="folder with order_feed, order_landing and customer_feed")
    run.add_argument("--root", required=True, help="shared folder for stored layers, progress and state")
    run.add_argument("--statuses", default=None, help="comma-separated order statuses for per-status gold")
    run.add_argument("--full-refresh", action="store_true", help="rebuild every layer in a new generation")
    run.add_argument("--landing-folder", default=None, help="read landing CSV files from this folder")

    report = sub.add_parser("report", help="print one named job's result")
    report.add_argument("name", help="job name, e.g. quality_report or layer_reconciliation")
    report.add_argument("--inputs", required=True)
    report.add_argument("--rows", type=int, default=50)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("strata_etl").getOrCreate()
    apply_job_settings(spark)

    if args.command == "run":
        paths = InputPaths.in_folder(args.inputs)
        if args.landing_folder:
            paths = InputPaths(paths.order_feed, args.landing_folder, paths.customer_feed)
        job = LayeredJob(spark, paths, args.root, statuses=args.statuses, landing_folder=bool(args.landing_folder))
        result = job.run(full_refresh=args.full_refresh, cause="FULL_REFRESH" if args.full_refresh else "API_CALL")
        print(f"update {result.update_id}: generation {result.generation}, {result.batches} micro-batches")
        job.read_gold().show(truncate=False)
        return 0

    fn = getattr(entrypoints, args.name, None)
    if fn is None or not callable(fn):
        print(f"unknown job {args.name!r}", file=sys.stderr)
        return 2
    fn(spark, args.inputs).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
