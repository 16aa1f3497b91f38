"""Command line: publish the reports, land a snapshot, or profile the raw tables.

    python -m learnlytics refresh  --source DIR --target DIR [--as-of DATE] [--tz UTC]
    python -m learnlytics snapshot --source DIR --target DIR
    python -m learnlytics profile  --source DIR --target DIR

``--source`` is a folder of ``<table>.parquet`` raw tables; on a cluster, run
through ``spark-submit`` and point both folders at shared storage.

The source, and the target of ``refresh``, may be ``jdbc:`` addresses instead.
``--source-options`` and ``--target-options`` name JSON files with the other fields of
:class:`JdbcSource` and :class:`JdbcTarget`, so that passwords stay off the command line.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from learnlytics.session import build_session
from learnlytics.sinks.publish import JdbcTarget
from learnlytics.sources.tables import JdbcSource


def located(address: str, options_file: str | None, database: type) -> str | JdbcSource | JdbcTarget:
    """A folder as it is; a ``jdbc:`` address as a ``database`` with the file's options."""
    if not address.startswith("jdbc:"):
        return address
    options = {}
    if options_file:
        with open(options_file, encoding="utf-8") as file:
            options = json.load(file)
    return database(address, **options)


def parse_arguments(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="learnlytics")
    parser.add_argument("command", choices=["refresh", "snapshot", "profile"])
    parser.add_argument("--source", required=True)
    parser.add_argument("--target", required=True)
    parser.add_argument("--source-options", help="JSON file: properties, partitioning, fetchsize")
    parser.add_argument("--target-options", help="JSON file: schema (required), properties, batchsize, max_connections")
    parser.add_argument("--as-of", default=dt.date.today().isoformat(), help="last day of the reports; today by default")
    parser.add_argument("--days", type=int, default=180)
    parser.add_argument("--tz", default="UTC")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.target.startswith("jdbc:") and args.command != "refresh":
        parser.error(f"{args.command} writes to a folder only")
    if args.target.startswith("jdbc:") and not args.target_options:
        parser.error("a database target needs --target-options with its schema")
    args.source = located(args.source, args.source_options, JdbcSource)
    args.target = located(args.target, args.target_options, JdbcTarget)
    return args


def main(argv: list[str] | None = None) -> None:
    args = parse_arguments(argv)
    spark = build_session(master=args.master)
    if args.command == "refresh":
        from learnlytics.plans.refresh import refresh
        for report, rows, mode in refresh(spark, args.source, args.target, tz=args.tz,
                                          as_of=args.as_of, days=args.days):
            print(f"{report}\t{rows}\t{mode}")
    elif args.command == "snapshot":
        from learnlytics.sources.snapshot import land_snapshot
        land_snapshot(spark, args.source, args.target).show(truncate=False)
    else:
        from learnlytics.sources.snapshot import profile_source
        profile_source(spark, args.source).write.mode("overwrite").parquet(f"{args.target}/source_profile")


if __name__ == "__main__":
    main()
