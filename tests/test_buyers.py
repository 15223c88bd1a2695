"""Buyer reports against reference SQL, hand-written rows and their own laws."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from gatehouse.operators.changes import snapshot_changes
from gatehouse.operators.ranks import order_statistics
from gatehouse.plans import buyers
from tests.oracle import assert_matches

CASES = [
    (buyers.run_buyer_segments, buyers.BUYER_SEGMENTS_SQL),
    (buyers.run_buyer_address_history, buyers.BUYER_ADDRESS_HISTORY_SQL),
    (buyers.run_also_bought_products, buyers.ALSO_BOUGHT_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", "sql"))
def test_report_matches_reference(spark, odd_dir, job, sql):
    assert_matches(job(spark, odd_dir), sql, odd_dir)


def day(n):
    return dt.datetime(2018, 1, 1) + dt.timedelta(days=n)


def test_order_statistics_of_many_equal_and_null_values(spark):
    rng = random.Random(1)
    values = [rng.choice([None, 1.5, 2.0, *map(float, range(100))]) for _ in range(2000)]
    frame = spark.createDataFrame([(v,) for v in values], "v double").repartition(7)
    ranked = sorted(values, key=lambda v: (v is not None, v))
    positions = [1, 13, 14, 500, 1999, 2000]
    assert order_statistics(frame, F.col("v"), positions) == [(ranked[p - 1],) for p in positions]
    assert order_statistics(frame.limit(0), F.col("v"), []) == []


def test_segments_share_scores_and_rank_null_lowest(spark):
    rows = [("a", None, 1, None), ("b", day(1), 1, 10.0), ("c", day(1), 1, 10.001), ("d", day(2), 1, 20.0),
            ("e", day(3), 9, 30.0)]
    frame = spark.createDataFrame(
        rows, "customer_unique_id string, last_purchase timestamp_ntz, orders bigint, total_value double")
    scored = buyers.buyer_segments(frame)
    got = {r[0]: tuple(r)[4:] for r in scored.collect()}
    assert got == {"a": (1, 1, 1), "b": (2, 1, 2), "c": (2, 1, 2), "d": (4, 1, 4), "e": (5, 5, 5)}
    # The buyers themselves are never brought together in one partition, nor sorted.
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Window" not in plan
    assert buyers.buyer_segments(frame.limit(0)).count() == 0


def test_address_periods_have_no_gaps(spark):
    orders = [("o1", "a", day(0)), ("o2", "a", day(3)), ("o2", "a", day(3)), ("o3", "b", day(40)), ("o4", "a", day(41)),
              ("o5", "a", day(99)), ("o6", "n", day(5)), ("o7", "a", None), ("o8", None, day(1))]
    customers = [("a", "u", 10), ("b", "u", 20), ("n", "v", None)]
    got = buyers.buyer_address_history(
        spark.createDataFrame(orders, "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz"),
        spark.createDataFrame(customers, "customer_id string, customer_unique_id string, "
                                         "customer_zip_code_prefix bigint"))
    assert sorted(map(tuple, got.collect())) == [
        ("u", day(0), day(40), 10, 2), ("u", day(40), day(41), 20, 1), ("u", day(41), None, 10, 2),
        ("v", day(5), None, None, 1)]


@pytest.mark.parametrize("block", [3, 1000])
def test_pairs_of_a_buyer_with_many_products(spark, block):
    """Small blocks spread the pairs of one buyer over many meetings."""
    rng = random.Random(2)
    bought = {"all": set(range(30))} | {f"u{i}": set(rng.sample(range(30), rng.randrange(5))) for i in range(40)}
    frame = spark.createDataFrame([(u, f"p{p:02}") for u, own in bought.items() for p in own],
                                  "customer_unique_id string, product_id string")
    want = {(f"p{a:02}", f"p{b:02}"): sum({a, b} <= own for own in bought.values())
            for a, b in itertools.combinations(range(30), 2)}
    got = {(r["one"], r["other"]): r["shared_buyers"] for r in buyers.shared_buyers(frame, block).collect()}
    assert got == want
    top = buyers.also_bought_products(frame, block=block).where("product_id = 'p00'").orderBy("rank").collect()
    holders = [sum(p in own for own in bought.values()) for p in range(30)]
    shared = {b: want["p00", f"p{b:02}"] for b in range(1, 30)}
    order = sorted(shared, key=lambda b: (-shared[b], -shared[b] / (holders[0] + holders[b] - shared[b]), b))
    assert [r["suggested_product_id"] for r in top] == [f"p{b:02}" for b in order[:5]]


def test_snapshot_changes_treat_null_as_a_value(spark):
    ddl = "k string, a int, b string"
    old = spark.createDataFrame([("same", None, "x"), ("same", None, "x"), ("gone", 1, "x"), ("both", None, "x"),
                                 ("one", 1, None)], ddl)
    new = spark.createDataFrame([("same", None, "x"), ("new", 1, "x"), ("both", 1, "y"), ("one", 2, None)], ddl)
    got = {tuple(r) for r in snapshot_changes(old, new, "k", show=["b"]).collect()}
    assert got == {("gone", "removed", None, "x", None), ("new", "added", None, None, "x"),
                   ("both", "changed", "a,b", "x", "y"), ("one", "changed", "a", None, None)}
