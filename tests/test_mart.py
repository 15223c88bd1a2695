"""The order-value table and the reports computed from it, against reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gatehouse.plans import mart
from gatehouse.session import new_run_folder, new_run_name
from gatehouse.sources.layers import Lakehouse
from tests.oracle import assert_matches

CASES = [
    (mart.run_monthly_revenue_by_state, mart.MONTHLY_REVENUE_BY_STATE_SQL),
    (mart.run_customer_lifetime_value, mart.CUSTOMER_LIFETIME_VALUE_SQL),
    (mart.run_customer_cohort_retention, mart.CUSTOMER_COHORT_RETENTION_SQL),
    (mart.run_top_customers_by_state, mart.TOP_CUSTOMERS_BY_STATE_SQL),
]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_mart_matches_reference(spark, request, which):
    source = request.getfixturevalue(which)
    assert_matches(mart.mart_from_tables(spark, source), mart.ORDER_VALUE_MART_SQL, source)


@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
def test_reports_match_reference(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), sql, odd_dir)


def test_published_mart_round_trip(spark, odd_dir):
    result = mart.run_order_value_mart(spark, odd_dir)
    assert_matches(result, mart.ORDER_VALUE_MART_SQL, odd_dir)


def test_year_totals_prune_partitions(spark, odd_dir):
    assert_matches(mart.run_mart_partition_year_totals(spark, odd_dir), mart.YEAR_TOTALS_SQL,
                   odd_dir)


# ---------------------------------------------------------------- hand-written edge rows

T = dt.datetime
ORDERS = [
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
CUSTOMERS = [("c1", "u1", 1037, "sao paulo", "SP"), ("c2", "u1", 22041, "rio de janeiro", "RJ"),
             ("c3", "u2", 30110, None, None)]
PAYMENTS = [("o1", 1, "credit_card", 2, 10.10), ("o1", 2, "voucher", 1, 20.20),
            ("o2", 1, "not_defined", 1, 0.00), ("o3", 1, "boleto", 1, 5.00),
            ("o5", 1, "boleto", 1, 7.00), ("o6", 1, "debit_card", 1, 8.00),
            ("o7", 1, None, 1, None), ("o8", 1, "boleto", 1, 9.00),
            ("o9", 1, "boleto", 1, 4.00), ("o99", 1, "boleto", 1, 3.00)]
ORDER_DDL = ("order_id string, customer_id string, order_status string, "
             "order_purchase_timestamp timestamp_ntz")
CUSTOMER_DDL = ("customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
                "customer_city string, customer_state string")
PAYMENT_DDL = ("order_id string, payment_sequential bigint, payment_type string, "
               "payment_installments bigint, payment_value double")


def edge_mart(spark, customers=CUSTOMERS):
    return mart.build_order_value_mart(spark.createDataFrame(ORDERS, ORDER_DDL),
                                       spark.createDataFrame(customers, CUSTOMER_DDL),
                                       spark.createDataFrame(PAYMENTS, PAYMENT_DDL))


def test_edge_rows(spark):
    got = sorted(map(tuple, edge_mart(spark).collect()), key=lambda r: r[0])
    assert got == [
        ("o1", "c1", T(2017, 12, 31, 23, 59, 59), "2017-12", "u1", "SP", 30.30),
        ("o2", "c2", T(2018, 1, 1), "2018-01", "u1", "RJ", 0.0),
        ("o7", "c3", None, None, "u2", None, None),
    ]


def test_repeated_customer_row_multiplies(spark):
    doubled = CUSTOMERS + [("c1", "u1", 1037, "sao paulo", "SP")]
    assert [r["order_id"] for r in edge_mart(spark, doubled).collect()].count("o1") == 2


def test_totals_do_not_depend_on_partitioning(spark, odd_dir):
    def totals(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        try:
            return sorted(map(tuple, mart.mart_from_tables(spark, odd_dir)
                              .select("order_id", "customer_id", "total_order_value").collect()),
                          key=str)
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", "true")
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert totals(1) == totals(7)


def test_plan_pushes_filters_and_uses_no_python(spark, odd_dir):
    plan = mart.mart_from_tables(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(order_status,delivered)" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "ReadSchema: struct<order_id:string,payment_value:double>" in plan


def test_published_mart_prunes_years_and_keeps_null_year(spark):
    lake = Lakehouse(new_run_folder(spark, "edge"), namespace=new_run_name("edge") + "_")
    name = mart.publish_mart(edge_mart(spark), lake)
    one_year = spark.table(name).where(F.col("order_year") == 2018)
    plan = one_year._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan
    assert [r["order_id"] for r in one_year.collect()] == ["o2"]
    assert spark.table(name).where(F.col("order_year").isNull()).count() == 1
    assert mart.read_mart(spark, name).columns == list(mart.MART_COLUMNS)


def test_republish_replaces_whole_table(spark):
    lake = Lakehouse(new_run_folder(spark, "edge"), namespace=new_run_name("edge") + "_")
    name = mart.publish_mart(edge_mart(spark).where(F.col("order_id") == "o1"), lake)
    mart.publish_mart(edge_mart(spark).where(F.col("order_id") != "o1"), lake)
    assert sorted(r["order_id"] for r in spark.table(name).collect()) == ["o2", "o7"]
