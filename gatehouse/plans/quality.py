"""Checks, suites, loads under declared schemas, validation history and the quality gate.

The validation job loads each table into a per-run scratch layer, runs its suite,
appends the results to a history table, and promotes the loaded rows to staging only if
the suite passes (the load is stored as a staging version, so promotion switches the
staging view instead of copying). Tables are handled independently, and the scratch
layer is dropped whatever the outcome.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from gatehouse import schemas
from gatehouse.operators.checks import (SUITE_COLUMNS, SUITE_RESULT_SCHEMA, DistinctValuesInSet,
                                        MinBetween, RowCountBetween, Suite, ValuesUnique,
                                        check_rows, run_suite)
from gatehouse.operators.profile import (approx_distinct_profile, dangling_keys,
                                         duplicate_rows_report, key_conflicts, profile_tables)
from gatehouse.operators.relational import union_all
from gatehouse.session import new_run_folder, new_run_name
from gatehouse.sources.declared import load_declared, required_null_counts
from gatehouse.sources.layers import (Lakehouse, append, discard_unpublished, promote, publish,
                                      table_exists)
from gatehouse.sources.tables import (CUSTOMERS, MARKETPLACE_TABLES, ORDERS, PAYMENTS, Marketplace)

LOG = logging.getLogger("gatehouse.quality")

SCRATCH = "testing"
STAGING = "staging"
QUALITY = "quality"
HISTORY_TABLE = "validation_history"


# ---------------------------------------------------------------- single checks

CHECK_SQL_COLUMNS = ("table_name, check_type, column_name, success, observed_value, "
                     "element_count, unexpected_count, unexpected_percent")


def _row_count_sql(table: str, low, high) -> str:
    return f"""SELECT '{table}' AS table_name, 'row_count_between' AS check_type,
       CAST(NULL AS VARCHAR) AS column_name, COUNT(*) BETWEEN {low} AND {high} AS success,
       CAST(COUNT(*) AS DOUBLE) AS observed_value, COUNT(*) AS element_count,
       CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent
FROM {table}"""


def _unique_sql(table: str, column: str) -> str:
    return f"""SELECT '{table}' AS table_name, 'values_unique' AS check_type,
       '{column}' AS column_name, coalesce(SUM(CASE WHEN v IS NOT NULL AND n > 1 THEN n END), 0) = 0 AS success,
       CAST(NULL AS DOUBLE) AS observed_value, CAST(coalesce(SUM(n), 0) AS BIGINT) AS element_count,
       CAST(coalesce(SUM(CASE WHEN v IS NOT NULL AND n > 1 THEN n END), 0) AS BIGINT) AS unexpected_count,
       100.0 * coalesce(SUM(CASE WHEN v IS NOT NULL AND n > 1 THEN n END), 0)
         / NULLIF(SUM(CASE WHEN v IS NOT NULL THEN n END), 0) AS unexpected_percent
FROM (SELECT {column} AS v, COUNT(*) AS n FROM {table} GROUP BY 1)"""


def _in_set_sql(table: str, column: str, values) -> str:
    allowed = ", ".join(f"'{v}'" for v in values)
    bad = f"COUNT(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN ({allowed}))"
    return f"""SELECT '{table}' AS table_name, 'distinct_values_in_set' AS check_type,
       '{column}' AS column_name, {bad} = 0 AS success, CAST(NULL AS DOUBLE) AS observed_value,
       COUNT(*) AS element_count, {bad} AS unexpected_count,
       100.0 * {bad} / NULLIF(COUNT({column}), 0) AS unexpected_percent
FROM {table}"""


def _min_sql(table: str, column: str, low, high) -> str:
    return f"""SELECT '{table}' AS table_name, 'min_between' AS check_type,
       '{column}' AS column_name, coalesce(MIN({column}) BETWEEN {low} AND {high}, false) AS success,
       CAST(MIN({column}) AS DOUBLE) AS observed_value, COUNT(*) AS element_count,
       CAST(NULL AS BIGINT) AS unexpected_count, CAST(NULL AS DOUBLE) AS unexpected_percent
FROM {table}"""


CHECK_ROW_COUNT_SQL = "\nUNION ALL\n".join(
    _row_count_sql(t, *schemas.ROW_COUNT_BOUNDS) for t in (ORDERS, CUSTOMERS))
CHECK_UNIQUE_VALUES_SQL = "\nUNION ALL\n".join(
    [_unique_sql(ORDERS, "order_id"), _unique_sql(CUSTOMERS, "customer_id")])
CHECK_VALUES_IN_SET_SQL = "\nUNION ALL\n".join(
    [_in_set_sql(ORDERS, "order_status", schemas.ORDER_STATUSES),
     _in_set_sql(PAYMENTS, "payment_type", schemas.PAYMENT_TYPES)])
CHECK_MIN_BETWEEN_SQL = _min_sql(PAYMENTS, "payment_value", *schemas.MIN_PAYMENT_BOUNDS)


def run_check_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    check = RowCountBetween(*schemas.ROW_COUNT_BOUNDS)
    return union_all([check_rows(shop.orders, ORDERS, [check]),
                       check_rows(shop.customers, CUSTOMERS, [check])])


def run_check_unique_values(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return union_all([check_rows(shop.orders, ORDERS, [ValuesUnique("order_id")]),
                       check_rows(shop.customers, CUSTOMERS, [ValuesUnique("customer_id")])])


def run_check_values_in_set(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return union_all([
        check_rows(shop.orders, ORDERS,
                   [DistinctValuesInSet("order_status", schemas.ORDER_STATUSES)]),
        check_rows(shop.payments, PAYMENTS,
                   [DistinctValuesInSet("payment_type", schemas.PAYMENT_TYPES)])])


def run_check_min_between(spark: SparkSession, source_dir: str) -> DataFrame:
    check = MinBetween("payment_value", *schemas.MIN_PAYMENT_BOUNDS)
    return check_rows(Marketplace(spark, source_dir).payments, PAYMENTS, [check])


# ---------------------------------------------------------------- suites


def _suite_sql(suite: str, parts: list[str]) -> str:
    numbered = "\nUNION ALL\n".join(
        f"SELECT {i + 1} AS check_index, * FROM ({p})" for i, p in enumerate(parts))
    return f"""SELECT '{suite}' AS suite, CAST(check_index AS INTEGER) AS check_index,
       {CHECK_SQL_COLUMNS}, bool_and(success) OVER () AS suite_success
FROM ({numbered})"""


SUITE_ORDERS_SQL = _suite_sql("orders_expectations", [
    _row_count_sql(ORDERS, *schemas.ROW_COUNT_BOUNDS), _unique_sql(ORDERS, "order_id"),
    _in_set_sql(ORDERS, "order_status", schemas.ORDER_STATUSES)])
SUITE_CUSTOMERS_SQL = _suite_sql("customers_expectations", [
    _row_count_sql(CUSTOMERS, *schemas.ROW_COUNT_BOUNDS)])
SUITE_PAYMENTS_SQL = _suite_sql("payments_expectations", [
    _min_sql(PAYMENTS, "payment_value", *schemas.MIN_PAYMENT_BOUNDS),
    _in_set_sql(PAYMENTS, "payment_type", schemas.PAYMENT_TYPES)])


def run_suite_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_suite(Marketplace(spark, source_dir).orders, ORDERS, schemas.orders_suite())


def run_suite_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_suite(Marketplace(spark, source_dir).customers, CUSTOMERS,
                     schemas.customers_suite())


def run_suite_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_suite(Marketplace(spark, source_dir).payments, PAYMENTS,
                     schemas.payments_suite())


# ---------------------------------------------------------------- history and report

HISTORY_SCHEMA = StructType(
    [StructField("run_id", StringType()), StructField("run_time", TimestampNTZType())]
    + SUITE_RESULT_SCHEMA.fields)


def suite_results(df: DataFrame, table: str, suite: Suite) -> list:
    """Evaluate a suite and bring its few result rows to the driver."""
    return run_suite(df, table, suite).select(*SUITE_COLUMNS).collect()


def record_results(spark: SparkSession, rows: list, run_id: str, run_time: dt.datetime,
                   history: str) -> None:
    """Append one run's suite rows to the history table, creating it on first use."""
    batch = spark.createDataFrame([(run_id, run_time, *r) for r in rows], HISTORY_SCHEMA)
    append(batch, history)


def _history_lake(spark: SparkSession) -> Lakehouse:
    return Lakehouse(new_run_folder(spark, "quality"), namespace=new_run_name("q") + "_")


def validation_history(spark: SparkSession, tables: Mapping[str, DataFrame],
                       suites: Mapping[str, Suite], runs, history: str) -> DataFrame:
    """Run every suite once per (run_id, run_time) and append each run's results.

    A run's rows from all suites are appended together, in one write per run.
    """
    for run_id, run_time in runs:
        rows = [row for table, df in tables.items()
                for row in suite_results(df, table, suites[table])]
        record_results(spark, rows, run_id, run_time, history)
    return spark.table(history)


DEFAULT_RUNS = (("run_1", dt.datetime(2019, 9, 1)), ("run_2", dt.datetime(2019, 9, 2)))


def _raw_suites(shop: Marketplace):
    tables = {ORDERS: shop.orders, CUSTOMERS: shop.customers, PAYMENTS: shop.payments}
    suites = {ORDERS: schemas.orders_suite(), CUSTOMERS: schemas.customers_suite(),
              PAYMENTS: schemas.payments_suite()}
    return tables, suites


def run_validation_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two validation runs of the three suites, appended to a fresh history table."""
    lake = _history_lake(spark)
    lake.create_layer(spark, QUALITY)
    tables, suites = _raw_suites(Marketplace(spark, source_dir))
    return validation_history(spark, tables, suites, DEFAULT_RUNS,
                              lake.table(QUALITY, HISTORY_TABLE))


def quality_report(history: DataFrame) -> DataFrame:
    """Per run and suite: checks evaluated, checks failed and whether the suite passed."""
    return (history.groupBy("run_id", "suite", "table_name", "run_time")
            .agg(F.count(F.lit(1)).alias("checks"),
                 F.count_if(~F.col("success")).alias("failed_checks"))
            .withColumn("success", F.col("failed_checks") == 0)
            .select("run_id", "suite", "table_name", "run_time", "checks", "failed_checks",
                    "success"))


def run_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality_report(run_validation_history(spark, source_dir))


# ---------------------------------------------------------------- loads and the gate

LOADS = {
    "orders": (ORDERS, schemas.ORDERS_SCHEMA),
    "customers": (CUSTOMERS, schemas.CUSTOMERS_SCHEMA),
    "payments": (PAYMENTS, schemas.PAYMENTS_SCHEMA),
}


def _testing_lake(spark: SparkSession, purpose: str) -> Lakehouse:
    return Lakehouse(new_run_folder(spark, purpose), namespace=new_run_name(purpose) + "_")


def run_load_declared(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Load one raw table into a fresh testing layer under its declared schema."""
    raw_name, declared = LOADS[table]
    lake = _testing_lake(spark, "load")
    lake.create_layer(spark, SCRATCH)
    target = lake.table(SCRATCH, table)
    load_declared(Marketplace(spark, source_dir).table(raw_name), declared, target)
    return spark.table(target)


# Reference SQL for the loaded tables: every source row, declared columns in declared order.
LOAD_ORDERS_DECLARED_SQL = "SELECT " + ", ".join(
    c.name for c in schemas.ORDERS_SCHEMA.columns) + " FROM shop_orders"
LOAD_CUSTOMERS_DECLARED_SQL = "SELECT " + ", ".join(
    c.name for c in schemas.CUSTOMERS_SCHEMA.columns) + " FROM customers"
LOAD_PAYMENTS_DECLARED_SQL = "SELECT " + ", ".join(
    c.name for c in schemas.PAYMENTS_SCHEMA.columns) + " FROM order_payments"


def run_load_orders_declared(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_load_declared(spark, source_dir, "orders")


def run_load_customers_declared(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_load_declared(spark, source_dir, "customers")


def run_load_payments_declared(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_load_declared(spark, source_dir, "payments")


REQUIRED_COLUMN_NULLS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{raw}' AS table_name, '{col}' AS column_name, "
    f"COUNT(*) FILTER (WHERE {col} IS NULL) AS null_count, "
    f"COUNT(*) FILTER (WHERE {col} IS NULL) > 0 AS rejected FROM {raw}"
    for raw, declared in LOADS.values() for col in declared.required)


def run_required_column_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return union_all([required_null_counts(shop.table(raw), declared, raw)
                       for raw, declared in LOADS.values()])


@dataclass(frozen=True)
class GateOutcome:
    """What happened to one table in a validation run; ``error`` explains a failure."""

    table_name: str
    loaded: bool
    success: bool
    promoted: bool
    staged_rows: int
    error: str | None = None


GATE_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("success", BooleanType()),
    StructField("promoted", BooleanType()), StructField("staged_rows", LongType()),
])
VERDICT_SCHEMA = StructType([
    StructField("table_name", StringType()), StructField("loaded", BooleanType()),
    StructField("success", BooleanType()), StructField("promoted", BooleanType()),
    StructField("staged_rows", LongType()),
])


def gate_table(spark: SparkSession, table: str, testing: str, suite: Suite, staging: str,
               history: str | None = None, run_id: str | None = None,
               run_time: dt.datetime | None = None) -> GateOutcome:
    """Run ``suite`` on a loaded testing table and promote it to staging if it passes.

    The suite reads the immutable version that was loaded, and promotion hands staging
    that same version (switching its view when the load was stored for staging, else
    copying it), so staging receives exactly the rows that were validated. A check that
    errors counts as failed and is reported; staging is then left untouched.
    """
    errors = []

    def attempt(step: str, action):
        """Run one step; a failure is reported and leaves the other steps alone."""
        try:
            return action()
        except Exception as exc:  # reported in the outcome
            errors.append(f"{step}: {type(exc).__name__}: {exc}")
            LOG.error("%s of suite %s on %s failed: %s", step, suite.name, table, exc)
            return None

    rows = attempt("evaluation", lambda: suite_results(spark.table(testing), table, suite))
    success = rows is not None and all(r["success"] for r in rows)
    if rows is not None and history is not None:
        attempt("history", lambda: record_results(spark, rows, run_id, run_time, history))
    promoted = success and attempt("promotion", lambda: promote(spark, testing, staging)) is not None
    if not promoted:
        discard_unpublished(spark, testing, staging)
        LOG.warning("%s was not promoted; staging left unchanged", table)
    staged = spark.table(staging).count() if table_exists(spark, staging) else 0
    return GateOutcome(table, True, success, promoted, staged, "; ".join(errors) or None)


def _suites_for(row_bounds, min_bounds) -> dict[str, Suite]:
    return {"orders": schemas.orders_suite(row_bounds),
            "customers": schemas.customers_suite(row_bounds),
            "payments": schemas.payments_suite(min_bounds)}


def _safe_layer(run_id: str) -> str:
    return re.sub(r"[^A-Za-z0-9_]", "_", run_id).lower()


def validate_and_promote(spark: SparkSession, sources: Mapping[str, DataFrame], lake: Lakehouse,
                         run_id: str, run_time: dt.datetime | None = None,
                         row_bounds=schemas.ROW_COUNT_BOUNDS,
                         min_bounds=schemas.MIN_PAYMENT_BOUNDS) -> list[GateOutcome]:
    """The whole validation job for one run over ``orders``, ``customers``, ``payments``.

    Creates a scratch layer for the run with empty typed tables, loads each source under
    its declared schema (rejecting NULLs in required columns), runs its suite, appends the
    results to the history, and promotes passing tables. The scratch layer is dropped
    whatever happens; one table's failure does not affect the others.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    suites = _suites_for(row_bounds, min_bounds)
    scratch = f"{SCRATCH}_{_safe_layer(run_id)}"
    for layer in (STAGING, QUALITY):
        lake.create_layer(spark, layer)
    history = lake.table(QUALITY, HISTORY_TABLE)
    outcomes = []
    lake.create_layer(spark, scratch)
    try:
        for table, source in sources.items():
            _, declared = LOADS[table]
            testing = lake.table(scratch, table)
            staging = lake.table(STAGING, table)
            try:
                load_declared(source, declared, testing, promote_to=staging)
            except Exception as exc:  # a rejected or crashed load promotes nothing
                LOG.error("load of %s rejected in run %s: %s", table, run_id, exc)
                staged = spark.table(staging).count() if table_exists(spark, staging) else 0
                outcomes.append(GateOutcome(table, False, False, False, staged,
                                            f"{type(exc).__name__}: {exc}"))
                continue
            outcomes.append(gate_table(spark, table, testing, suites[table], staging, history,
                                       run_id, run_time))
    finally:
        lake.drop_layer(spark, scratch)
    return outcomes


def raw_sources(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The three validated tables read from a folder of raw Parquet tables."""
    shop = Marketplace(spark, source_dir)
    return {"orders": shop.orders, "customers": shop.customers, "payments": shop.payments}


def verdicts_frame(spark: SparkSession, outcomes: list[GateOutcome]) -> DataFrame:
    """One row per table: loaded, success, promoted and staged rows."""
    return spark.createDataFrame(
        [(o.table_name, o.loaded, o.success, o.promoted, o.staged_rows) for o in outcomes],
        VERDICT_SCHEMA)


def run_validate_and_promote(spark: SparkSession, source_dir: str) -> DataFrame:
    """One validation run with the declared suites, into a fresh lake."""
    lake = _testing_lake(spark, "validate")
    outcomes = validate_and_promote(spark, raw_sources(spark, source_dir), lake, "run_1")
    return verdicts_frame(spark, outcomes)


def quality_gate(spark: SparkSession, lake: Lakehouse, loaded: Mapping[str, str],
                 row_bounds=schemas.ROW_COUNT_BOUNDS,
                 min_bounds=schemas.MIN_PAYMENT_BOUNDS) -> list[GateOutcome]:
    """Gate already loaded testing tables (``table -> catalog name``) into staging."""
    suites = _suites_for(row_bounds, min_bounds)
    lake.create_layer(spark, STAGING)
    return [gate_table(spark, table, testing, suites[table], lake.table(STAGING, table))
            for table, testing in loaded.items()]


def run_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the three tables, then gate them into an empty staging layer."""
    lake = _testing_lake(spark, "gate")
    lake.create_layer(spark, SCRATCH)
    loaded = {}
    for table, source in raw_sources(spark, source_dir).items():
        target = lake.table(SCRATCH, table)
        load_declared(source, LOADS[table][1], target)
        loaded[table] = target
    outcomes = quality_gate(spark, lake, loaded)
    return spark.createDataFrame(
        [(o.table_name, o.success, o.promoted, o.staged_rows) for o in outcomes], GATE_SCHEMA)


# ---------------------------------------------------------------- profiles

ORPHAN_LINKS = (
    (ORDERS, "customer_id", CUSTOMERS, "customer_id"),
    (PAYMENTS, "order_id", ORDERS, "order_id"),
    ("order_items", "order_id", ORDERS, "order_id"),
    ("order_reviews", "order_id", ORDERS, "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("products", "product_category_name", "category_names", "product_category_name"),
)


def _link_name(child, child_col, parent, parent_col) -> str:
    return f"{child}.{child_col}->{parent}.{parent_col}"


ORPHAN_KEYS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{_link_name(c, cc, p, pc)}' AS link, COUNT(*) AS child_rows,
       COUNT(*) FILTER (WHERE x.{cc} IS NULL) AS null_rows,
       COUNT(*) FILTER (WHERE x.{cc} IS NOT NULL AND x.{cc} NOT IN
                        (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS orphan_rows
FROM {c} x""" for c, cc, p, pc in ORPHAN_LINKS)


def run_orphan_keys_report(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return union_all([dangling_keys(shop.table(c), cc, shop.table(p), pc,
                                     _link_name(c, cc, p, pc))
                       for c, cc, p, pc in ORPHAN_LINKS])


def _all_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    shop = Marketplace(spark, source_dir)
    return {name: shop.table(name) for name in MARKETPLACE_TABLES}


COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE v IS NULL) AS null_count, COUNT(DISTINCT v) AS distinct_count,
       100.0 * COUNT(*) FILTER (WHERE v IS NULL) / COUNT(*) AS null_percent
FROM (WITH c AS (SELECT COLUMNS(*)::VARCHAR FROM {t})
      SELECT * FROM c UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*))))
GROUP BY column_name""" for t in MARKETPLACE_TABLES)

DUPLICATE_ROWS_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, COUNT(*) AS row_count,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows
FROM {t}""" for t in MARKETPLACE_TABLES)


def run_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_tables(_all_tables(spark, source_dir))


def run_approx_distinct_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_profile(spark, _all_tables(spark, source_dir))


def run_duplicate_rows_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_rows_report(_all_tables(spark, source_dir))


CUSTOMER_KEY_CONFLICTS_SQL = """
SELECT customer_id, CAST(SUM(n) AS BIGINT) AS row_count, COUNT(*) AS versions
FROM (SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
             customer_state, COUNT(*) AS n FROM customers GROUP BY ALL)
GROUP BY 1 HAVING COUNT(*) >= 2
"""


def run_customer_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_conflicts(Marketplace(spark, source_dir).customers, "customer_id")


# ---------------------------------------------------------------- quarantine

QUARANTINE_BAD_ORDERS_SQL = """
SELECT order_id, order_status,
       CASE WHEN order_status IS NOT NULL AND order_status NOT IN ({allowed}) THEN 'status_not_allowed'
            WHEN COUNT(*) OVER (PARTITION BY order_id) > 1 THEN 'duplicate_order_id' END AS reason
FROM shop_orders
""".format(allowed=", ".join(f"'{s}'" for s in schemas.ORDER_STATUSES))


def classify_orders(orders: DataFrame, statuses=schemas.ORDER_STATUSES) -> DataFrame:
    """Each order row with the first row rule it breaks, or NULL when accepted.

    Repeated ids are found by counting rows per id (combined on each task before the
    shuffle) and joining the counts back, a join that adaptive execution can split when
    one id is very frequent.
    """
    status = F.col("order_status")
    repeated_ids = (orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("__n"))
                    .where(F.col("__n") > 1).select("order_id", F.lit(True).alias("__repeated")))
    flagged = orders.join(repeated_ids, "order_id", "left")
    reason = (F.when(status.isNotNull() & ~status.isin(list(statuses)), "status_not_allowed")
              .when(F.col("__repeated"), "duplicate_order_id"))
    return flagged.withColumn("reason", reason).select(*orders.columns, "reason")


def quarantine_orders(orders: DataFrame, accepted: str, quarantine: str) -> tuple[str, str]:
    """Write accepted rows and quarantined rows (with reason) to two tables."""
    classified = classify_orders(orders)
    publish(classified.where(F.col("reason").isNull()).drop("reason"), accepted)
    publish(classified.where(F.col("reason").isNotNull()), quarantine)
    return accepted, quarantine


def run_quarantine_bad_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    lake = _testing_lake(spark, "quarantine")
    lake.create_layer(spark, STAGING)
    accepted, quarantine = quarantine_orders(
        Marketplace(spark, source_dir).orders, lake.table(STAGING, "orders_accepted"),
        lake.table(STAGING, "orders_quarantine"))
    kept = spark.table(accepted).select("order_id", "order_status",
                                        F.lit(None).cast("string").alias("reason"))
    return kept.unionByName(spark.table(quarantine).select("order_id", "order_status", "reason"))
