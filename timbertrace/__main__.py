"""Command line for the scheduled load.

    python -m timbertrace refresh --source /data/erp/extract --target /data/mart
    python -m timbertrace refresh --source ... --target ... --tables orders
    python -m timbertrace refresh --source ... --dry-run

Under spark-submit the cluster's session settings apply; run locally, a local
session is started. The web UI is not started. The summary rows are printed.
"""

from __future__ import annotations

import argparse
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from .plans import refresh
from .sources.tables import load_sources

TABLE_CHOICES = {"all": "all", "orders": "orders", "products": "products"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="timbertrace")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="rebuild the mart facts and restore the report views")
    run.add_argument("--source", required=True, help="folder with one <table>.parquet per source")
    run.add_argument("--target", help="mart location (required unless --dry-run)")
    run.add_argument("--tables", choices=sorted(TABLE_CHOICES), default="all")
    run.add_argument("--as-of", help="snapshot moment, default the extract's reporting moment")
    run.add_argument("--dry-run", action="store_true", help="build and count, write nothing")
    args = parser.parse_args(argv)

    spark = (SparkSession.builder.appName("timbertrace-refresh")
             .config("spark.ui.enabled", "false").getOrCreate())
    sources = load_sources(spark, args.source)
    if args.dry_run:
        summary = refresh.refresh_dry_run(spark, sources, as_of=args.as_of)
    else:
        if not args.target:
            parser.error("--target is required unless --dry-run is given")
        loaded_at = datetime.now(timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
        summary = refresh.refresh_mart(spark, sources, args.target, as_of=args.as_of,
                                       loaded_at=loaded_at, tables=TABLE_CHOICES[args.tables])
    for row in summary.collect():
        print(row.asDict())
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
