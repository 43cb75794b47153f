"""Run a job stand-alone: ``python -m feedwright <job> --feeds <base> [options]``.

Connections come from the caller: ``--target`` is a Parquet table folder, or
``--jdbc-url``/``--jdbc-table`` with ``--jdbc-option key=value`` pairs for a
database table. Streaming jobs keep checkpoints under ``--state`` (default: a
fresh folder under ``spark.checkpoint.dir``; pass the same ``--state`` again to
resume) and run until the input that exists is processed, or continuously
with ``--every "60 seconds"``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from feedwright.plans import sales, topics
from feedwright.session import build_session, new_run_dir
from feedwright.sinks.tables import JdbcTable, ParquetTable, write_table
from feedwright.streaming import current_view, jobs

JOBS = ["sales-lines", "sales-lines-stream", "current-sales-lines-stream", "order-headers-mirror",
        "upsert-accounts", "quarantine"]


def _target(args) -> ParquetTable | JdbcTable:
    if args.jdbc_url:
        opts = dict(kv.split("=", 1) for kv in args.jdbc_option)
        return JdbcTable(args.jdbc_url, args.jdbc_table, opts)
    return ParquetTable(args.target)


def run_quarantine(spark, base: str, target) -> None:
    """Append every undecodable topic value, with its reason, to a quarantine table."""
    write_table(topics.quarantine_bad_messages(spark, base), target, "append")


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="feedwright", description=__doc__.splitlines()[0])
    p.add_argument("job", choices=JOBS)
    p.add_argument("--feeds", required=True, help="folder holding <table>.parquet feeds and topics")
    p.add_argument("--target", help="Parquet folder of the result table")
    p.add_argument("--quarantine", help="Parquet folder for undecodable messages")
    p.add_argument("--jdbc-url")
    p.add_argument("--jdbc-table")
    p.add_argument("--jdbc-option", action="append", default=[])
    p.add_argument("--state", help="folder for checkpoints and job tables")
    p.add_argument("--every", help="run continuously with this trigger interval")
    p.add_argument("--mode", default="append", choices=["append", "overwrite"])
    p.add_argument("--status", default="CLOSED")
    p.add_argument("--since", default="2022-01-01")
    p.add_argument("--business-group", type=int, default=101)
    p.add_argument("--item-org", type=int, default=105)
    p.add_argument("--language", default="US")
    args = p.parse_args(argv)

    joined = SparkSession.getActiveSession() is not None
    spark = build_session(f"feedwright-{args.job}")
    params = sales.SalesParams(args.status, args.since, args.business_group, args.item_org,
                               args.language)
    trigger = {"processingTime": args.every} if args.every else None
    state = args.state or new_run_dir(spark, args.job)
    paths = jobs.StreamPaths(state)
    if args.job == "sales-lines":
        sales.run_sales_lines(spark, args.feeds, _target(args),
                              ParquetTable(args.quarantine) if args.quarantine else None, params)
    elif args.job == "sales-lines-stream":
        target = _target(args) if (args.target or args.jdbc_url) else None
        for q in jobs.start_sales_stream(spark, args.feeds, paths, params, args.mode, target, trigger):
            jobs.finish(q)
    elif args.job == "current-sales-lines-stream":
        current_view.current_sales_lines_stream(spark, args.feeds, params, state, trigger)
    elif args.job == "order-headers-mirror":
        jobs.order_headers_mirror(spark, args.feeds, args.mode,
                                  _target(args) if (args.target or args.jdbc_url) else None,
                                  paths, trigger)
    elif args.job == "upsert-accounts":
        jobs.upsert_accounts_target(spark, args.feeds, paths=paths, trigger=trigger)
    elif args.job == "quarantine":
        run_quarantine(spark, args.feeds, _target(args))
    if not joined:
        spark.stop()


if __name__ == "__main__":
    main()
