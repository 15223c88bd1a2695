"""The whole run: land the CSV exports, validate and promote, then rebuild the mart.

The mart is rebuilt only when all three validated tables were promoted in this run;
otherwise it keeps its earlier content, so it never mixes fresh and stale staging tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from gatehouse import schemas
from gatehouse.plans.mart import MART_TABLE, build_order_value_mart, publish_mart
from gatehouse.plans.quality import STAGING, validate_and_promote
from gatehouse.sources.csv import ingest
from gatehouse.sources.layers import Lakehouse
from gatehouse.sources.tables import CUSTOMERS, ORDERS, PAYMENTS

RUN_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("rows", LongType()),
    StructField("success", BooleanType()), StructField("promoted", BooleanType()),
])

# Which raw export feeds which validated table.
VALIDATED = {ORDERS: "orders", CUSTOMERS: "customers", PAYMENTS: "payments"}


def raw_to_mart(spark: SparkSession, exports: Mapping[str, str], lake: Lakehouse, run_id: str,
                run_time: dt.datetime | None = None, row_bounds=schemas.ROW_COUNT_BOUNDS,
                min_bounds=schemas.MIN_PAYMENT_BOUNDS) -> DataFrame:
    """Run ingest, validation with promotion, and the mart, reporting each step.

    One row per landed export (``rows`` landed; ``success`` and ``promoted`` only for the
    three validated tables) and one row for the mart (``rows`` when rebuilt, else NULL).
    """
    landed = ingest(spark, exports, lake.raw_path)
    sources = {VALIDATED[t]: spark.read.parquet(lake.raw_path(t)) for t in VALIDATED}
    outcomes = {o.table_name: o for o in validate_and_promote(
        spark, sources, lake, run_id, run_time, row_bounds, min_bounds)}
    rows = []
    for result in landed:
        gate = outcomes.get(VALIDATED.get(result.table_name, ""))
        rows.append((result.table_name, result.row_count,
                     gate.success if gate else None, gate.promoted if gate else None))
    rebuilt = all(o.promoted for o in outcomes.values())
    mart_rows = None
    if rebuilt:
        staged = {t: spark.table(lake.table(STAGING, t)) for t in VALIDATED.values()}
        name = publish_mart(build_order_value_mart(staged["orders"], staged["customers"],
                                                   staged["payments"]), lake)
        mart_rows = spark.table(name).count()
    rows.append((MART_TABLE, mart_rows, rebuilt, rebuilt))
    return spark.createDataFrame(rows, RUN_SCHEMA)
