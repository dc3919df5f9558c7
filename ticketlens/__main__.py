"""Command line: ``python -m ticketlens <command> <data_dir> [--env ENV]``.

Commands:
  build    stage, publish and rebuild the support-quality model for an environment
  check    build, then run the declared key checks; exit status 1 when any check fails
  load     load every billing export of <data_dir> into a new partitioned table; with --table and
           --work, apply the exports that landed since the last run to a lasting one
  daily    load the days not yet loaded into the lasting --table, and print what each day's run did
  query    run one job by name and print its rows
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from ticketlens.jobs import publish, review, streams, subscriptions
from ticketlens.plans.publish import ChecksFailed, raise_on_failures


def _job(name: str):
    for module in (review, subscriptions, streams, publish):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ticketlens")
    parser.add_argument("command", choices=["build", "check", "load", "daily", "query"])
    parser.add_argument("data_dir")
    parser.add_argument("--env", default="prod")
    parser.add_argument("--job", help="job name for the query command")
    parser.add_argument("--table", help="lasting subscription table of the load and daily commands")
    parser.add_argument("--work", help="lasting folder for the ledger and checkpoint of that table")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ticketlens-{args.command}").getOrCreate()
    if args.command == "build":
        publish.review_model_build(spark, args.data_dir, args.env).show(truncate=False)
    elif args.command == "check":
        report = publish.published_model_checks(spark, args.data_dir, args.env)
        report.show(truncate=False)
        try:
            raise_on_failures(report)
        except ChecksFailed as failure:
            print(f"key checks failed: {failure}", file=sys.stderr)
            return 1
    elif args.command == "load":
        if args.table or args.work:
            streams.subscription_stream_load(spark, args.data_dir, args.table, args.work).show()
        else:
            subscriptions.subscription_export_load(spark, args.data_dir).show()
    elif args.command == "daily":
        subscriptions.subscription_daily_load(spark, args.data_dir, args.table, args.work).orderBy("run_date").show()
    else:
        _job(args.job)(spark, args.data_dir).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
