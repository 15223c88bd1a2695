"""Buyers disappear from all tables and versions, also when a run is repeated."""

from __future__ import annotations

import datetime as dt

import pytest

from gatehouse.plans import erasure, mart
from gatehouse.session import new_run_folder, new_run_name
from gatehouse.sources import layers
from gatehouse.sources.layers import Lakehouse, publish, table_versions

DAY = dt.datetime(2018, 3, 1)
ROWS = {
    # c2 is shared by two buyers; u3 is another spelling than U3.
    "customers": ("customer_id string, customer_unique_id string, customer_state string",
                  [("c1", "u1", "SP"), ("c2", "u1", "RJ"), ("c2", "u2", "RJ"), ("c3", "U3", "SP"), (None, "u4", "SP")]),
    "shop_orders": ("order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz",
                    [("o1", "c1", "delivered", DAY), ("o2", "c2", "delivered", DAY), ("o3", "c3", "delivered", DAY),
                     ("o3", "c3", "delivered", DAY), ("o4", None, "delivered", DAY)]),
    "order_payments": ("order_id string, payment_value double",
                       [("o1", 1.0), ("o1", 1.0), ("o2", 2.0), ("o3", 3.0), ("o9", 9.0)]),
    "order_items": ("order_id string, product_id string", [("o2", "p"), ("o3", "p")]),
    "order_reviews": ("order_id string, review_id string", [("o3", "r"), ("o4", "r")]),
}
WANT = {"customers": (5, 2, 3), "shop_orders": (5, 2, 3), "order_payments": (5, 3, 2), "order_items": (2, 1, 1),
        "order_reviews": (2, 0, 2), "order_customer_value_data": (5, 3, 2)}


@pytest.fixture
def tables(spark):
    """The tables, each with an earlier version of the same rows."""
    lake = Lakehouse(new_run_folder(spark, "erasure"), namespace=new_run_name("erasure") + "_")
    lake.create_layer(spark, "staging")
    names = {}
    for table, (ddl, rows) in ROWS.items():
        names[table] = lake.table("staging", table)
        for _ in range(2):
            publish(spark.createDataFrame(rows, ddl), names[table])
    built = mart.build_order_value_mart(*[spark.table(names[t]) for t in
                                          ("shop_orders", "customers", "order_payments")])
    names[mart.MART_TABLE] = mart.publish_mart(built, lake)
    return names


def report(spark, tables, buyers=("u1", "u3", None)):
    asked = spark.createDataFrame([(b,) for b in buyers], "customer_unique_id string")
    return {r["table_name"]: tuple(r)[1:] for r in erasure.erase_buyers(spark, asked, tables).collect()}


def check_erased(spark, tables):
    mart_now = mart.read_mart(spark, tables[mart.MART_TABLE])
    rebuilt = mart.build_order_value_mart(*[spark.table(tables[t]) for t in
                                            ("shop_orders", "customers", "order_payments")])
    assert sorted(map(tuple, mart_now.collect())) == sorted(map(tuple, rebuilt.collect()))
    for table, name in tables.items():
        for version in table_versions(spark, name):
            found = spark.table(version).collect()
            assert not {r["order_id"] for r in found if "order_id" in r} & {"o1", "o2"}, table
            assert "u1" not in {r["customer_unique_id"] for r in found if "customer_unique_id" in r}
    assert all(erased == 0 for _, erased, _ in report(spark, tables).values())


def test_buyers_leave_all_tables_and_versions(spark, tables):
    assert report(spark, tables) == WANT
    check_erased(spark, tables)
    assert len(table_versions(spark, tables["order_reviews"])) == 2  # neither held an erased row


@pytest.mark.parametrize("calls", [3, 8])
def test_a_stopped_run_is_repeated(spark, tables, monkeypatch, calls):
    left = [calls]

    def stopping(function):
        def call(*args, **kwargs):
            if not left[0]:
                raise KeyboardInterrupt
            left[0] -= 1
            return function(*args, **kwargs)
        return call

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "publish", stopping(publish))
        patch.setattr(erasure, "delete_version", stopping(layers.delete_version))
        with pytest.raises(KeyboardInterrupt):
            report(spark, tables)
    report(spark, tables)
    check_erased(spark, tables)


def test_versions_of_other_processes_are_named(spark, tables, monkeypatch):
    old = {version for name in tables.values() for version in table_versions(spark, name)}
    monkeypatch.setattr(layers, "_written", {})
    with pytest.raises(erasure.EarlierVersionsError) as error:
        report(spark, tables)
    assert set(error.value.versions) == {v for v in old if "order_reviews" not in v}
    assert spark.table(tables["shop_orders"]).count() == 3
