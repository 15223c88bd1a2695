"""Checks, suites, declared loads, history, gate and profiles."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from gatehouse import schemas
from gatehouse.operators.checks import (DistinctValuesInSet, MinBetween, RowCountBetween,
                                        Suite, ValuesUnique, check_rows, run_suite)
from gatehouse.plans import quality as q
from gatehouse.session import new_run_folder, new_run_name
from gatehouse.sources.declared import (DeclaredColumn, DeclaredSchema,
                                        RequiredColumnNullError, SchemaMismatchError, conform,
                                        load_declared)
from gatehouse.sources.layers import Lakehouse, publish, table_versions
from tests.oracle import assert_matches

T = dt.datetime

# Hand-written order rows covering the edge cases: other statuses, NULL keys and times,
# a status that differs only by case.
EDGE_ORDERS = [
    ("o1", "c1", "delivered", T(2017, 12, 31, 23, 59, 59)),
    ("o2", "c2", "delivered", T(2018, 1, 1)),
    ("o3", "c1", "canceled", T(2018, 2, 1, 10)),
    ("o4", "c1", "delivered", T(2018, 3, 1, 10)),
    ("o5", "c9", "delivered", T(2018, 4, 1, 10)),
    ("o6", None, "delivered", T(2018, 5, 1, 10)),
    ("o7", "c3", "delivered", None),
    ("o8", "c1", None, T(2018, 6, 1, 10)),
    ("o9", "c1", "Delivered", T(2018, 7, 1, 10)),
]
EDGE_PAYMENTS = [
    ("o1", 1, "credit_card", 2, 10.10), ("o1", 2, "voucher", 1, 20.20),
    ("o2", 1, "not_defined", 1, 0.00), ("o3", 1, "boleto", 1, 5.00),
    ("o5", 1, "boleto", 1, 7.00), ("o6", 1, "debit_card", 1, 8.00),
    ("o7", 1, None, 1, None), ("o8", 1, "boleto", 1, 9.00), ("o9", 1, "boleto", 1, 4.00),
    ("o99", 1, "boleto", 1, 3.00),
]
ORDER_DDL = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz"
PAYMENT_DDL = ("order_id string, payment_sequential bigint, payment_type string, "
               "payment_installments bigint, payment_value double")


@pytest.fixture
def edge_orders(spark):
    return spark.createDataFrame(EDGE_ORDERS, ORDER_DDL)


@pytest.fixture
def edge_payments(spark):
    return spark.createDataFrame(EDGE_PAYMENTS, PAYMENT_DDL)


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_row_count_bounds_are_inclusive(edge_orders):
    assert one(check_rows(edge_orders, "o", [RowCountBetween(9, 9)]))["success"]
    r = one(check_rows(edge_orders, "o", [RowCountBetween(10, 20)]))
    assert not r["success"] and r["observed_value"] == 9.0
    assert one(check_rows(edge_orders, "o", [RowCountBetween(None, 9)]))["success"]


def test_uniqueness_counts_every_repeated_row(edge_orders):
    assert one(check_rows(edge_orders, "o", [ValuesUnique("order_id")]))["success"]
    r = one(check_rows(edge_orders, "o", [ValuesUnique("customer_id")]))
    assert not r["success"] and r["unexpected_count"] == 5 and r["element_count"] == 9
    assert r["unexpected_percent"] == pytest.approx(62.5)


def test_in_set_is_exact_and_ignores_null(edge_orders, edge_payments):
    r = one(check_rows(edge_orders, "o",
                       [DistinctValuesInSet("order_status", schemas.ORDER_STATUSES)]))
    assert not r["success"] and r["unexpected_count"] == 1
    assert one(check_rows(edge_payments, "p",
                          [DistinctValuesInSet("payment_type", schemas.PAYMENT_TYPES)]))["success"]


def test_min_between_means_exactly_zero(edge_payments):
    assert one(check_rows(edge_payments, "p", [MinBetween("payment_value", 0, 0)]))["success"]
    r = one(check_rows(edge_payments.where("order_id <> 'o2'"), "p",
                       [MinBetween("payment_value", 0, 0)]))
    assert not r["success"] and r["observed_value"] == 3.0


def test_empty_table_checks(spark):
    empty = spark.createDataFrame([], PAYMENT_DDL)
    rows = check_rows(empty, "p", [ValuesUnique("order_id"),
                                   DistinctValuesInSet("payment_type", ("boleto",)),
                                   MinBetween("payment_value", 0, 0),
                                   RowCountBetween(0, 0)]).collect()
    got = {r["check_type"]: r for r in rows}
    assert got["values_unique"]["success"] and got["values_unique"]["unexpected_percent"] is None
    assert got["distinct_values_in_set"]["success"]
    assert got["min_between"]["success"] is False
    assert got["row_count_between"]["observed_value"] == 0.0


def test_suite_evaluates_every_check(edge_orders):
    rows = run_suite(edge_orders, "orders", schemas.orders_suite((9, 9))).collect()
    assert [r["check_index"] for r in sorted(rows, key=lambda r: r["check_index"])] == [1, 2, 3]
    assert {r["suite_success"] for r in rows} == {False}
    assert sorted(r["success"] for r in rows) == [False, True, True]


CHECKS = [
    (q.run_check_row_count, q.CHECK_ROW_COUNT_SQL),
    (q.run_check_unique_values, q.CHECK_UNIQUE_VALUES_SQL),
    (q.run_check_values_in_set, q.CHECK_VALUES_IN_SET_SQL),
    (q.run_check_min_between, q.CHECK_MIN_BETWEEN_SQL),
    (q.run_suite_orders, q.SUITE_ORDERS_SQL),
    (q.run_suite_customers, q.SUITE_CUSTOMERS_SQL),
    (q.run_suite_payments, q.SUITE_PAYMENTS_SQL),
    (q.run_required_column_nulls, q.REQUIRED_COLUMN_NULLS_SQL),
    (q.run_orphan_keys_report, q.ORPHAN_KEYS_REPORT_SQL),
    (q.run_customer_key_conflicts, q.CUSTOMER_KEY_CONFLICTS_SQL),
    (q.run_quarantine_bad_orders, q.QUARANTINE_BAD_ORDERS_SQL),
    (q.run_column_profile, q.COLUMN_PROFILE_SQL),
    (q.run_duplicate_rows_report, q.DUPLICATE_ROWS_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKS, ids=lambda c: getattr(c, "__name__", "sql"))
def test_checks_match_reference(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), sql, odd_dir)


def test_profiles_against_brute_force(spark, odd_dir):
    import duckdb
    profile = {(r["table_name"], r["column_name"]): r
               for r in q.run_column_profile(spark, odd_dir).collect()}
    approx = {(r["table_name"], r["column_name"]): r
              for r in q.run_approx_distinct_profile(spark, odd_dir).collect()}
    dups = {r["table_name"]: r for r in q.run_duplicate_rows_report(spark, odd_dir).collect()}
    assert set(profile) == set(approx)
    con = duckdb.connect()
    for table in {t for t, _ in profile}:
        path = f"{odd_dir}/{table}.parquet"
        cols = [c for (t, c) in profile if t == table]
        for col in cols:
            n, nulls, distinct = con.sql(
                f"SELECT COUNT(*), COUNT(*) FILTER (WHERE \"{col}\" IS NULL), "
                f"COUNT(DISTINCT \"{col}\") FROM read_parquet('{path}')").fetchall()[0]
            row = profile[(table, col)]
            assert (row["row_count"], row["null_count"], row["distinct_count"]) == (n, nulls, distinct)
            est = approx[(table, col)]["approx_distinct"]
            assert est == distinct if distinct < 100 else abs(est - distinct) <= 0.05 * distinct
        n, distinct_rows = con.sql(
            f"SELECT COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM read_parquet('{path}'))) "
            f"FROM read_parquet('{path}')").fetchall()[0]
        assert (dups[table]["row_count"], dups[table]["distinct_rows"]) == (n, distinct_rows)
        assert dups[table]["repeated_rows"] == n - distinct_rows


def fresh_lake(spark, purpose="t"):
    return Lakehouse(new_run_folder(spark, purpose), namespace=new_run_name(purpose) + "_")


def test_conform_rejects_fractions_and_missing_columns(spark):
    df = spark.createDataFrame([("a", "u", 1.7, "x", "y")],
                               "customer_id string, customer_unique_id string, "
                               "customer_zip_code_prefix double, customer_city string, "
                               "customer_state string")
    with pytest.raises(Exception):
        conform(df, schemas.CUSTOMERS_SCHEMA).collect()
    with pytest.raises(SchemaMismatchError):
        conform(df.drop("customer_city"), schemas.CUSTOMERS_SCHEMA)
    whole = conform(df.withColumn("customer_zip_code_prefix", F.lit(1037.0)),
                    schemas.CUSTOMERS_SCHEMA).first()
    assert whole["customer_zip_code_prefix"] == 1037


def test_rejected_load_keeps_target(spark, edge_payments):
    lake = fresh_lake(spark)
    lake.create_layer(spark, "testing")
    target = lake.table("testing", "payments")
    load_declared(edge_payments, schemas.PAYMENTS_SCHEMA, target)
    bad = edge_payments.unionByName(
        spark.createDataFrame([(None, 1, "boleto", 1, 1.0)], PAYMENT_DDL))
    with pytest.raises(RequiredColumnNullError):
        load_declared(bad, schemas.PAYMENTS_SCHEMA, target)
    assert spark.table(target).count() == len(EDGE_PAYMENTS)


def test_history_and_report(spark, odd_dir):
    history = q.run_validation_history(spark, odd_dir)
    assert history.count() == 12
    assert history.select("run_id").distinct().count() == 2
    report = q.quality_report(history).collect()
    assert len(report) == 6
    for r in report:
        assert r["success"] == (r["failed_checks"] == 0)


def test_validate_and_promote_accepts_with_loose_bounds(spark, odd_dir):
    lake = fresh_lake(spark, "vp")
    outcomes = q.validate_and_promote(spark, q.raw_sources(spark, odd_dir), lake, "run_ok",
                                      row_bounds=(0, 10 ** 9), min_bounds=(0, 0))
    by_table = {o.table_name: o for o in outcomes}
    assert by_table["customers"].promoted
    assert by_table["customers"].staged_rows == q.raw_sources(spark, odd_dir)["customers"].count()
    assert not lake.layer_exists(spark, "testing_run_ok")
    assert lake.layer_exists(spark, "staging")
    # Promotion hands staging the loaded version itself; failed tables leave no version.
    for table, outcome in by_table.items():
        versions = table_versions(spark, lake.table("staging", table))
        assert len(versions) == (1 if outcome.promoted else 0)


def test_validate_and_promote_with_reference_suites(spark, odd_dir):
    got = q.run_validate_and_promote(spark, odd_dir).collect()
    assert {r["table_name"] for r in got} == {"orders", "customers", "payments"}
    for r in got:
        assert r["promoted"] == (r["loaded"] and r["success"])
        if not r["promoted"]:
            assert r["staged_rows"] == 0


def test_quality_gate_reports_each_table(spark, odd_dir):
    got = {r["table_name"]: r for r in q.run_quality_gate(spark, odd_dir).collect()}
    assert set(got) == {"orders", "customers", "payments"}
    for r in got.values():
        assert r["promoted"] == r["success"]


@pytest.mark.parametrize("kind,value,target", [
    ("string", "2018-01-01 00:00:00+05:00", "timestamp_ntz"), ("string", "abc", "bigint"),
    ("bigint", 9007199254740993, "double"), ("double", 1.5, "bigint")])
def test_inexact_conversions_fail(spark, kind, value, target):
    declared = DeclaredSchema("t", (DeclaredColumn("v", target),))
    rows = spark.createDataFrame([(value,)], f"v {kind}")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            with pytest.raises(Exception, match="does not convert exactly"):
                conform(rows, declared).collect()
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_exact_conversions_pass(spark):
    declared = DeclaredSchema("t", (DeclaredColumn("a", "bigint"), DeclaredColumn("b", "timestamp_ntz"),
                                    DeclaredColumn("c", "double")))
    rows = spark.createDataFrame([("01037", "2018-01-01 10:00:00", 7), (None, None, None)],
                                 "a string, b string, c bigint")
    assert sorted(map(str, conform(rows, declared).collect())) == sorted(map(str, [
        Row(a=1037, b=dt.datetime(2018, 1, 1, 10), c=7.0), Row(a=None, b=None, c=None)]))


def test_failures_leave_staging_and_other_steps_alone(spark, monkeypatch):
    lake = fresh_lake(spark, "gate")
    for layer in ("testing", "staging"):
        lake.create_layer(spark, layer)
    testing, staging = lake.table("testing", "t"), lake.table("staging", "t")
    publish(spark.range(1), staging)
    publish(spark.range(5), testing)
    fails = Suite("s", (RowCountBetween(100, 200),))
    passes = Suite("s", (RowCountBetween(1, 10),))
    outcome = q.gate_table(spark, "t", testing, fails, staging)
    assert not outcome.success and not outcome.promoted and outcome.staged_rows == 1
    # A history that cannot be written does not turn a passing suite into a failing one.
    outcome = q.gate_table(spark, "t", testing, passes, staging, "no_such_schema.history", "r",
                           dt.datetime(2019, 9, 1))
    assert outcome.success and outcome.promoted and "history" in outcome.error
    assert outcome.staged_rows == 5

    def broken(*_):
        raise OSError("no space")

    publish(spark.range(3), testing)
    monkeypatch.setattr(q, "promote", broken)
    outcome = q.gate_table(spark, "t", testing, passes, staging)
    assert outcome.success and not outcome.promoted and outcome.staged_rows == 5
