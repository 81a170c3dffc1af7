"""Command line: ``python -m shelfline <command> --source DIR``.

Commands:
  refresh       gated full refresh; exits 1 naming every failed check. With --csv, SOURCE
                is a folder of landed CSV files, and lines that break a rule are set aside
  incremental   take newly landed files and bring every table up to date
  merge         merge newly landed files into the product dimension
  report NAME   print a report, e.g. kpi_discount_vs_rating or mart_review_quality

Spark settings (master, ``spark.checkpoint.dir``, ``spark.shelfline.warehouse``)
come from ``spark-submit`` or the environment as usual.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from shelfline.config import apply_recommended
from shelfline.operators.checks import GateFailure
from shelfline.plans import categories, changes, feed_audit, jobs, kpis, published, quality, reviews, timeline
from shelfline.plans.csv_refresh import refresh_from_csv
from shelfline.sources import tables

REPORT_MODULES = [kpis, published, quality, categories, feed_audit, timeline, reviews]


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("build_"):
            return fn
    raise SystemExit(f"unknown report {name}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shelfline", description=__doc__.splitlines()[0])
    parser.add_argument("command", choices=["refresh", "incremental", "merge", "report"])
    parser.add_argument("name", nargs="?", help="report name for the report command")
    parser.add_argument("--source", required=True, help="folder of the landed input tables")
    parser.add_argument("--csv", action="store_true", help="refresh from landed CSV files in SOURCE")
    parser.add_argument("--run-id", help="resume this refresh run")
    parser.add_argument("--rows", type=int, default=50, help="rows to print for a report")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shelfline-{args.command}").getOrCreate()
    apply_recommended(spark)
    wh = jobs.warehouse_for(spark, args.source)

    if args.csv:
        if args.command != "refresh":
            parser.error("--csv goes with refresh")
        try:
            paths = refresh_from_csv(spark, [args.source], wh)
        except GateFailure as failure:
            print(failure)
            return 1
        for name, path in paths.items():
            print(f"{name} {path}")
        return 0

    feed = tables.listing_feed(spark, args.source)
    if args.command == "refresh":
        result = jobs.full_refresh(spark, changes.without_withdrawn(wh, feed), wh, run_id=args.run_id)
        for gate, check, count in result.report:
            print(f"gate {gate} {check} {count}")
        print(f"run {result.run_id}: {result.message}")
        return 0 if result.ok else 1
    if args.command == "incremental":
        for name, count in changes.refresh(spark, feed, wh):
            print(f"{name} {count}")
        return 0
    if args.command == "merge":
        print(jobs.merge_dim_product(spark, feed, wh).count(), "products")
        return 0
    if not args.name:
        parser.error("report needs a name")
    _report(args.name)(spark, args.source).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
