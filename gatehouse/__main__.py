"""Command line: ``python -m gatehouse <command>`` or ``spark-submit gatehouse/__main__.py``.

Commands:
  ingest    land every ``<table>.csv`` of a folder into the raw zone
  validate  load, check and promote orders, customers and payments from the raw zone
  mart      rebuild the order-value table from the staging layer
  run       ingest, validate and rebuild the mart only if all three tables passed
  report    run one report over a folder of raw Parquet tables and write it as Parquet
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from gatehouse.plans import end_to_end, geo, graphs, mart, models, quality
from gatehouse.plans import marketplace as mk
from gatehouse.schemas import MIN_PAYMENT_BOUNDS, ROW_COUNT_BOUNDS
from gatehouse.session import RECOMMENDED_CONF
from gatehouse.sources.csv import ingest
from gatehouse.sources.layers import Lakehouse
from gatehouse.sources.tables import MARKETPLACE_TABLES


def _reports() -> dict:
    """Every ``run_<job>(spark, source_dir)`` of the plans, by job name."""
    reports = {}
    for module in (mart, mk, geo, quality, graphs, models):
        for attr in dir(module):
            job = getattr(module, attr)
            if attr.startswith("run_") and len(inspect.signature(job).parameters) == 2:
                reports[attr.removeprefix("run_")] = job
    return reports


def _exports(folder: str) -> dict[str, str]:
    """Where the nine exports lie; one that is missing fails when it is read."""
    return {t: f"{folder.rstrip('/')}/{t}.csv" for t in MARKETPLACE_TABLES}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gatehouse", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "validate", "mart", "run"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--lake", required=True, help="shared folder holding the layers")
        cmd.add_argument("--namespace", default="", help="prefix of the layer schema names")
        if name in ("ingest", "run"):
            cmd.add_argument("--exports", required=True, help="folder of <table>.csv files")
        if name in ("validate", "run"):
            cmd.add_argument("--run-id", required=True)
            cmd.add_argument("--min-rows", type=int, default=ROW_COUNT_BOUNDS[0])
            cmd.add_argument("--max-rows", type=int, default=ROW_COUNT_BOUNDS[1])
            cmd.add_argument("--min-payment", type=float, default=MIN_PAYMENT_BOUNDS[0])
            cmd.add_argument("--max-payment", type=float, default=MIN_PAYMENT_BOUNDS[1])
    report = sub.add_parser("report")
    report.add_argument("name", choices=sorted(_reports()))
    report.add_argument("--source", required=True, help="folder of <table>.parquet")
    report.add_argument("--out", required=True, help="Parquet folder to write; must not exist")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command; returns the process exit code (1 when a validation fails)."""
    args = _parser().parse_args(argv)
    if spark is None:
        builder = SparkSession.builder.appName(f"gatehouse-{args.command}")
        for key, value in RECOMMENDED_CONF.items():
            builder = builder.config(key, value)
        spark = builder.getOrCreate()
    if args.command == "report":
        _reports()[args.name](spark, args.source).write.mode("errorifexists").parquet(args.out)
        return 0
    lake = Lakehouse(args.lake, namespace=args.namespace)
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    rows = (args.min_rows, args.max_rows) if hasattr(args, "min_rows") else None
    pays = (args.min_payment, args.max_payment) if hasattr(args, "min_payment") else None
    if args.command == "ingest":
        for result in ingest(spark, _exports(args.exports), lake.raw_path):
            print(f"{result.table_name}\t{result.row_count}")
    elif args.command == "validate":
        sources = {gate: spark.read.parquet(lake.raw_path(raw))
                   for raw, gate in end_to_end.VALIDATED.items()}
        outcomes = quality.validate_and_promote(spark, sources, lake, args.run_id, now,
                                                rows, pays)
        for o in outcomes:
            print(f"{o.table_name}\tloaded={o.loaded}\tsuccess={o.success}\t"
                  f"promoted={o.promoted}\tstaged_rows={o.staged_rows}")
        return 0 if all(o.promoted for o in outcomes) else 1
    elif args.command == "mart":
        staged = {t: spark.table(lake.table(quality.STAGING, t))
                  for t in end_to_end.VALIDATED.values()}
        name = mart.publish_mart(mart.build_order_value_mart(
            staged["orders"], staged["customers"], staged["payments"]), lake)
        print(f"{name}\t{spark.table(name).count()}")
    elif args.command == "run":
        report = end_to_end.raw_to_mart(spark, _exports(args.exports), lake, args.run_id, now,
                                      rows, pays).collect()
        for r in report:
            print("\t".join(str(v) for v in r))
        return 1 if any(r["promoted"] is False for r in report) else 0
    return 0


if __name__ == "__main__":
    sys.exit(main())
