"""Run one job from the command line.

    python -m kassa list
    python -m kassa daily_sales_by_mall /data/tables --show 20
    python -m kassa sales_by_source_state /data/tables --out /data/out/sales_totals
    python -m kassa serve orders /data/run --kafka broker:9092 --customers /data/customers.csv
    python -m kassa serve shopping /data/run --files /data/staged/shopping --trigger "5 seconds"

The session comes from ``spark-submit`` settings (master, memory, and
``spark.checkpoint.dir``, the shared folder stream checkpoints and sinks
live in).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from kassa.jobs import catalogue


def serve(argv: list[str]) -> int:
    """Run a stream service until it stops or fails."""
    from kassa.streaming import fan_out
    from kassa.streaming.services import start_orders_service, start_shopping_service

    parser = argparse.ArgumentParser(prog="kassa serve", description="Run a stream service.")
    parser.add_argument("service", choices=["shopping", "orders"])
    parser.add_argument("root", help="shared folder for outputs and checkpoints")
    parser.add_argument("--kafka", help="Kafka bootstrap servers")
    parser.add_argument("--files", help="folder of staged message files (instead of Kafka)")
    parser.add_argument("--pattern", default="*.parquet", help="staged file name pattern")
    parser.add_argument("--customers", help="customer file (CSV or Parquet), orders service")
    parser.add_argument("--trigger", help="processing-time trigger, e.g. '15 seconds'")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"kassa-{args.service}").getOrCreate()
    extra = {"trigger": args.trigger} if args.trigger else {}
    if args.service == "shopping":
        queries = [start_shopping_service(spark, args.root, args.kafka, args.files, args.pattern, **extra)]
    else:
        if not args.customers:
            parser.error("the orders service needs --customers")
        queries = start_orders_service(spark, args.root, args.customers, args.kafka, args.files, args.pattern, **extra)
    fan_out(queries)
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "serve":
        return serve(argv[1:])
    jobs = catalogue()
    parser = argparse.ArgumentParser(prog="kassa", description="Run a retail analytics job on Spark.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables", nargs="?", help="folder holding the input tables (<name>.parquet)")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name, fn in sorted(jobs.items()):
            doc = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in jobs or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; try 'list'")
    spark = SparkSession.builder.appName(f"kassa-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
