"""Reports over the raw tables, against reference SQL and brute-force counts."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gatehouse.plans import marketplace as mk, mart
from gatehouse.sources.tables import Marketplace
from tests.oracle import assert_matches, run_reference


def test_purchase_period_ignores_session_zone(spark, odd_dir):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        assert_matches(mk.run_purchase_year_month(spark, odd_dir), mk.PURCHASE_YEAR_MONTH_SQL,
                       odd_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_sample_keeps_rare_statuses_and_is_reproducible(spark, odd_dir):
    orders = Marketplace(spark, odd_dir).orders
    first = mk.sample_orders_by_status(orders, seed=7)
    second = mk.sample_orders_by_status(orders, seed=7)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    rare = orders.where(~F.col("order_status").eqNullSafe("delivered"))
    assert first.where(~F.col("order_status").eqNullSafe("delivered")).count() == rare.count()
    n = orders.where(F.col("order_status") == "delivered").count()
    k = first.where(F.col("order_status") == "delivered").count()
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1
    assert first.exceptAll(orders).count() == 0


def test_top_sellers_within_bounds(spark, odd_dir):
    items = Marketplace(spark, odd_dir).items
    exact = {r["seller_id"]: r["count"] for r in items.groupBy("seller_id").count().collect()}
    total = sum(exact.values())
    got = mk.approx_top_sellers(items).collect()
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    twentieth = sorted(exact.values(), reverse=True)[19]
    listed = {r["seller_id"] for r in got}
    for r in got:
        assert abs(r["approx_lines"] - exact[r["seller_id"]]) <= 0.001 * total
    for seller, count in exact.items():
        if count > twentieth + 0.002 * total:
            assert seller in listed


def test_percentiles_are_data_values_near_their_rank(spark, odd_dir):
    got = mart.run_approx_order_value_percentiles(spark, odd_dir).collect()
    values = run_reference(
        f"SELECT order_year_month, total_order_value FROM ({mart.ORDER_VALUE_MART_SQL}) "
        "WHERE total_order_value IS NOT NULL", odd_dir)
    for row in got:
        month = row["order_year_month"]
        subset = values[values.order_year_month.isna()] if month is None else \
            values[values.order_year_month == month]
        ordered = sorted(subset.total_order_value)
        n = len(ordered)
        assert row["n_values"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == row[name]]
            assert ranks, (month, name)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_distinct_buyer_estimates(spark, odd_dir):
    got = {r["order_year_month"]: r for r in
           mart.run_approx_distinct_buyers_by_month(spark, odd_dir).collect()}
    exact = run_reference(
        f"SELECT order_year_month, COUNT(*) AS n, COUNT(DISTINCT customer_unique_id) AS b "
        f"FROM ({mart.ORDER_VALUE_MART_SQL}) GROUP BY 1", odd_dir)
    assert len(got) == len(exact)
    for row in exact.itertuples():
        month = None if row.order_year_month is None or row.order_year_month != row.order_year_month \
            else row.order_year_month
        mine = got[month]
        assert mine["mart_rows"] == row.n
        if row.b < 100:
            assert mine["approx_buyers"] == row.b
        else:
            assert abs(mine["approx_buyers"] - row.b) <= 0.05 * row.b


def test_sample_does_not_depend_on_how_the_table_is_split(spark, odd_dir):
    setting = "spark.sql.files.maxPartitionBytes"
    before, samples = spark.conf.get(setting), []
    try:
        for size in ("256m", "64k"):
            spark.conf.set(setting, size)
            rows = mk.run_sample_orders_by_status(spark, odd_dir).collect()
            samples.append(sorted(map(str, rows)))
    finally:
        spark.conf.set(setting, before)
    assert samples[0] == samples[1] and samples[0]


def test_day_differences_do_not_depend_on_the_session_zone(spark):
    # In New York, clocks skip from 2:00 to 3:00 on this day.
    rows = spark.createDataFrame([(1,)], "n int").selectExpr(
        "timestamp_ntz'2018-03-11 01:30:00' AS a", "timestamp_ntz'2018-03-11 02:30:00' AS b")
    before, days = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            days.append(rows.select(mk.fractional_days("a", "b")).first()[0])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == [1 / 24, 1 / 24]


def test_order_lines_are_shuffled_once(spark, odd_dir):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        frame = mk.run_payment_item_reconciliation(spark, odd_dir)
        plan = frame._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, before)
    assert plan.count("Exchange hashpartitioning(order_id") == 2  # payments and lines


def test_answer_times_per_seller(spark):
    made = dt.datetime(2018, 5, 1)
    reviews = [(f"o{k}", f"r{k}", made, made + dt.timedelta(hours=k)) for k in range(1, 11)]
    reviews += [("o1", "r1", made, made + dt.timedelta(hours=1)), ("o2", "open", made, None), ("none", "r", made, made),
                ("late", "r", made, None)]
    items = [(f"o{k}", "s") for k in range(1, 11)] + [("o1", "s"), ("late", "t")]
    got = mk.review_answer_time(
        spark.createDataFrame(reviews, "order_id string, review_id string, review_creation_date timestamp_ntz, "
                                       "review_answer_timestamp timestamp_ntz"),
        spark.createDataFrame(items, "order_id string, seller_id string"))
    rows = {r["seller_id"]: tuple(r)[1:] for r in got.collect()}
    assert rows["s"][:3] == ("2018-05", 11, 10) and rows["s"][3:] == pytest.approx((5.5, 9.0))
    assert rows["t"] == ("2018-05", 1, 0, None, None)


def test_value_bridge_adds_up(spark, odd_dir):
    """Every payment and every row of the mart is accounted for once."""
    rows = mart.run_mart_value_bridge(spark, odd_dir).collect()
    cents = F.sum(F.col("payment_value").cast("decimal(18,6)")).cast("double")
    paid = Marketplace(spark, odd_dir).payments.agg(cents).first()[0]
    whole = mart.mart_from_tables(spark, odd_dir)
    value = whole.agg(F.sum(F.col("total_order_value").cast("decimal(18,6)")).cast("double")).first()[0]
    assert sum(r["paid_value"] for r in rows) == pytest.approx(paid)
    assert sum(r["mart_value"] for r in rows) == pytest.approx(value)
    assert sum(r["mart_rows"] for r in rows) == whole.count()
    once = next(r for r in rows if r["reason"] == "counted_once")
    assert once["paid_value"] == pytest.approx(once["mart_value"])
