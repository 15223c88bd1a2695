"""Properties: checks against a brute-force evaluator, one scan for fused checks, totals."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gatehouse.operators.checks import (DistinctValuesInSet, MinBetween, RowCountBetween,
                                        ValuesUnique, check_rows, run_suite)
from gatehouse.operators.profile import dangling_keys, duplicate_rows, key_conflicts
from gatehouse.plans import mart
from gatehouse.schemas import orders_suite
from gatehouse.sources.tables import Marketplace
from gatehouse.streaming import jobs

ALLOWED = ("a", "b")
rows_strategy = st.lists(
    st.tuples(st.sampled_from([None, "k1", "k2", "k3", "K1", " k1"]),
              st.sampled_from([None, "a", "b", "c", "A"]),
              st.one_of(st.none(), st.sampled_from([0.0, 1.5, -2.0, 3.25]))),
    max_size=12)


def brute_force(rows, low, high):
    keys = [k for k, _, _ in rows if k is not None]
    dup = sum(1 for k in keys if keys.count(k) > 1)
    values = [v for _, v, _ in rows if v is not None]
    bad = sum(1 for v in values if v not in ALLOWED)
    nums = [x for _, _, x in rows if x is not None]
    low_value = min(nums) if nums else None
    return {
        "row_count_between": (low <= len(rows) <= high, float(len(rows)), None),
        "values_unique": (dup == 0, None, dup),
        "distinct_values_in_set": (bad == 0, None, bad),
        "min_between": (low_value is not None and -1.0 <= low_value <= 1.0, low_value, None),
    }


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, low=st.integers(0, 6), span=st.integers(0, 6))
def test_checks_agree_with_brute_force(spark, rows, low, span):
    df = spark.createDataFrame(rows, "k string, v string, x double")
    checks = [RowCountBetween(low, low + span), ValuesUnique("k"),
              DistinctValuesInSet("v", ALLOWED), MinBetween("x", -1.0, 1.0)]
    got = {r["check_type"]: r for r in check_rows(df, "t", checks).collect()}
    for kind, (success, observed, unexpected) in brute_force(rows, low, low + span).items():
        row = got[kind]
        assert row["success"] is success
        assert row["element_count"] == len(rows)
        if observed is not None:
            assert math.isclose(row["observed_value"], observed)
        if unexpected is not None:
            assert row["unexpected_count"] == unexpected


def test_fused_checks_scan_once(spark, odd_dir):
    payments = Marketplace(spark, odd_dir).payments
    checks = [RowCountBetween(1, 10), DistinctValuesInSet("payment_type", ("boleto",)),
              MinBetween("payment_value", 0, 0)]
    plan = check_rows(payments, "p", checks)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1


def test_mart_total_equals_matched_payments(spark, odd_dir):
    shop = Marketplace(spark, odd_dir)
    orders = shop.orders.dropDuplicates(["order_id"])
    customers = shop.customers.dropDuplicates(["customer_id"])
    total = mart.build_order_value_mart(orders, customers, shop.payments).agg(
        F.sum(F.col("total_order_value").cast("decimal(18,2)"))).first()[0]
    matched = (orders.where(F.col("order_status") == "delivered")
               .join(customers, "customer_id", "left_semi")
               .join(shop.payments, "order_id")
               .agg(F.sum(F.col("payment_value").cast("decimal(18,2)"))).first()[0])
    assert total == matched


def test_streaming_suite_matches_batch_suite(spark):
    folder = tempfile.mkdtemp(prefix="gatehouse-monitor-")
    ddl = "order_id string, order_status string, order_purchase_timestamp timestamp_ntz"
    t = dt.datetime(2018, 1, 1)
    first = [("o1", "delivered", t), ("o2", "Delivered", t), ("o3", None, t)]
    second = [("o1", "delivered", t), ("o4", "shipped", t)]  # o1 repeats across batches
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{folder}/in/{i}")
        stream = (spark.readStream.schema(ddl).option("recursiveFileLookup", True)
                  .parquet(f"{folder}/in"))
        jobs.start_key_value_counts(stream, "order_id", "order_status", f"{folder}/log",
                                    f"{folder}/progress")
    suite = orders_suite((0, 10))
    streamed = jobs.suite_from_key_value_counts(spark, f"{folder}/log", "o", suite)
    batch = run_suite(spark.createDataFrame(first + second, ddl), "o", suite)
    assert sorted(map(tuple, streamed.collect())) == sorted(map(tuple, batch.collect()))


order_rows = st.lists(st.tuples(
    st.sampled_from(["o1", "o2", "o3", "o4"]),
    st.sampled_from([None, "c1", "c2", "c9"]),
    st.sampled_from([None, "delivered", "Delivered", " delivered", "shipped"]),
    st.sampled_from([None, dt.datetime(2017, 12, 31, 23, 59, 59), dt.datetime(2018, 1, 1)])),
    max_size=8)
customer_rows = st.lists(st.tuples(
    st.sampled_from(["c1", "c2", "c3"]), st.sampled_from(["u1", "u2"]),
    st.sampled_from([None, "SP", "sp"])), max_size=5)
payment_rows = st.lists(st.tuples(
    st.sampled_from(["o1", "o2", "o3", "o9"]),
    st.one_of(st.none(), st.sampled_from([0.0, 0.1, 0.2, 10.1, 99.99]))), max_size=8)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(orders=order_rows, customers=customer_rows, payments=payment_rows)
def test_mart_matches_reference_sql_on_random_rows(spark, orders, customers, payments):
    o_ddl = "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz"
    c_ddl = "customer_id string, customer_unique_id string, customer_state string"
    p_ddl = "order_id string, payment_value double"
    got = mart.build_order_value_mart(spark.createDataFrame(orders, o_ddl),
                                      spark.createDataFrame(customers, c_ddl),
                                      spark.createDataFrame(payments, p_ddl)).collect()
    con = duckdb.connect()
    con.register("shop_orders", pd.DataFrame(orders, columns=[
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"]).astype(
        {"order_purchase_timestamp": "datetime64[us]"}))
    con.register("customers", pd.DataFrame(customers, columns=[
        "customer_id", "customer_unique_id", "customer_state"]))
    con.register("order_payments", pd.DataFrame(payments, columns=["order_id", "payment_value"]).astype(
        {"payment_value": "float64"}))
    want = con.sql(mart.ORDER_VALUE_MART_SQL).fetchall()

    def norm(rows):
        return sorted((tuple(None if v is None or v != v else (round(v, 6) if isinstance(v, float)
                                                              else str(v)) for v in r)
                       for r in rows), key=str)
    assert norm(map(tuple, got)) == norm(want)


child_rows = st.lists(st.tuples(st.sampled_from([None, "k1", "k2", "k3", "K1"]),
                                st.sampled_from(["x", "y", None])), max_size=10)
parent_keys = st.lists(st.sampled_from([None, "k1", "k2", "k4"]), max_size=5)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(children=child_rows, parents=parent_keys)
def test_profiles_agree_with_brute_force(spark, children, parents):
    child = spark.createDataFrame(children, "k string, v string")
    parent = spark.createDataFrame([(p,) for p in parents], "k string")
    got = dangling_keys(child, "k", parent, "k", "c.k->p.k").first()
    known = {p for p in parents if p is not None}
    assert got["child_rows"] == len(children)
    assert got["null_rows"] == sum(1 for k, _ in children if k is None)
    assert got["orphan_rows"] == sum(1 for k, _ in children if k is not None and k not in known)
    dup = duplicate_rows(child, "c").first()
    assert (dup["row_count"], dup["distinct_rows"]) == (len(children), len(set(children)))
    conflicts = {r["k"]: (r["row_count"], r["versions"]) for r in key_conflicts(child, "k").collect()}
    expected = {}
    for key in {k for k, _ in children}:
        rows = [r for r in children if r[0] == key]
        if len(set(rows)) >= 2:
            expected[key] = (len(rows), len(set(rows)))
    assert conflicts == expected
