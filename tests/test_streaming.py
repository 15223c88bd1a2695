"""Streaming jobs resume from saved progress without losing or repeating rows."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from gatehouse.plans import mart
from gatehouse.session import new_run_folder, new_run_name
from gatehouse.sources.layers import Lakehouse, table_property, versions_read
from gatehouse.streaming import changelog, jobs

PAYMENT_DDL = ("order_id string, payment_sequential bigint, payment_type string, "
               "payment_installments bigint, payment_value double")
ORDER_DDL = "order_id string, order_status string, order_purchase_timestamp timestamp_ntz"


def drop(spark, rows, ddl, folder, name):
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{folder}/incoming/{name}")


def stream(spark, folder, ddl):
    return (spark.readStream.schema(ddl).option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", 1).parquet(f"{folder}/incoming"))


def test_payment_totals_survive_restart_and_late_rows(spark):
    folder = tempfile.mkdtemp(prefix="gatehouse-stream-")
    changelog, progress = f"{folder}/totals", f"{folder}/progress"
    drop(spark, [("o1", 1, "boleto", 1, 10.10), ("o2", 1, "voucher", 1, None)], PAYMENT_DDL,
         folder, "a")
    jobs.start_payment_totals(stream(spark, folder, PAYMENT_DDL), changelog, progress)
    assert jobs.compact_payment_totals(spark, changelog) >= 0
    # A late payment of o1, a repeated row and a first value for o2 arrive after a restart.
    drop(spark, [("o1", 2, "voucher", 1, 20.20), ("o1", 2, "voucher", 1, 20.20),
                 ("o2", 2, "boleto", 1, 5.0)], PAYMENT_DDL, folder, "b")
    jobs.start_payment_totals(stream(spark, folder, PAYMENT_DDL), changelog, progress)
    jobs.start_payment_totals(stream(spark, folder, PAYMENT_DDL), changelog, progress)
    got = {r["order_id"]: (r["total_order_value"], r["payment_rows"])
           for r in jobs.current_payment_totals(spark, changelog).collect()}
    assert got == {"o1": (50.5, 3), "o2": (5.0, 2)}
    jobs.compact_payment_totals(spark, changelog)
    again = {r["order_id"]: (r["total_order_value"], r["payment_rows"])
             for r in jobs.current_payment_totals(spark, changelog).collect()}
    assert again == got


def test_daily_orders_count_late_rows_once(spark):
    folder = tempfile.mkdtemp(prefix="gatehouse-stream-")
    changelog, progress = f"{folder}/days", f"{folder}/progress"
    day1, day2 = dt.datetime(2018, 1, 1, 10), dt.datetime(2018, 1, 2, 9)
    drop(spark, [("o1", "delivered", day1), ("o2", "shipped", day2)], ORDER_DDL, folder, "a")
    jobs.start_daily_orders(stream(spark, folder, ORDER_DDL), changelog, progress)
    drop(spark, [("o3", "delivered", day1), ("o1", "delivered", day1), ("o4", None, None)],
         ORDER_DDL, folder, "b")
    jobs.start_daily_orders(stream(spark, folder, ORDER_DDL), changelog, progress)
    got = {r["purchase_date"]: r["orders"]
           for r in jobs.current_daily_orders(spark, changelog).collect()}
    assert got == {dt.date(2018, 1, 1): 2, dt.date(2018, 1, 2): 1}


def test_state_is_not_split_as_finely_as_a_large_batch_shuffle(spark):
    folder = tempfile.mkdtemp(prefix="gatehouse-stream-")
    changelog, progress = f"{folder}/days", f"{folder}/progress"
    day = dt.datetime(2018, 1, 1, 10)
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "150")
    try:
        for order in ("o1", "o2"):  # the second run resumes
            drop(spark, [(order, "delivered", day)], ORDER_DDL, folder, order)
            jobs.start_daily_orders(stream(spark, folder, ORDER_DDL), changelog, progress)
        assert spark.conf.get(setting) == "150"
    finally:
        spark.conf.set(setting, before)
    assert len(glob.glob(f"{progress}/state/0/[0-9]*")) == 32
    assert [tuple(r) for r in jobs.current_daily_orders(spark, changelog).collect()] == [(day.date(), 2)]


def test_streaming_mart_refresh_matches_a_batch_build(spark):
    folder = tempfile.mkdtemp(prefix="gatehouse-smart-")
    lake = Lakehouse(new_run_folder(spark, "smart"), namespace=new_run_name("smart") + "_")
    o_ddl = ("order_id string, customer_id string, order_status string, "
             "order_purchase_timestamp timestamp_ntz")
    c_ddl = ("customer_id string, customer_unique_id string, customer_zip_code_prefix bigint, "
             "customer_city string, customer_state string")
    t = dt.datetime(2018, 3, 1, 12)
    phases = [
        {"orders": [("o1", "c1", "delivered", t), ("o2", "c2", "delivered", t),
                    ("o3", "c1", "shipped", t)],
         "customers": [("c1", "u1", 1, "x", "SP")],
         "payments": [("o1", 1, "boleto", 1, 10.0)]},
        # A late payment for o1, o2's customer arriving after it, a second version of c1,
        # and a new order with its payment.
        {"orders": [("o4", "c1", "delivered", t)],
         "customers": [("c2", "u2", 2, "y", "RJ"), ("c1", "u1", 1, "x", "sp")],
         "payments": [("o1", 2, "voucher", 1, 5.0), ("o2", 1, "boleto", 1, 7.0),
                      ("o4", 1, "boleto", 1, 3.0)]},
    ]
    ddl = {"orders": o_ddl, "customers": c_ddl, "payments": PAYMENT_DDL}
    name = None
    for i, phase in enumerate(phases):
        for label, rows in phase.items():
            spark.createDataFrame(rows, ddl[label]).coalesce(1).write.parquet(
                f"{folder}/{label}/incoming/{i}")
        streams = {label: stream(spark, f"{folder}/{label}", ddl[label]) for label in ddl}
        name = jobs.advance_order_value_mart(spark, streams["orders"], streams["customers"],
                                             streams["payments"], f"{folder}/state", lake)
        assert table_property(spark, name, jobs.TOTALS_MARK) is not None
    everything = {label: spark.createDataFrame([r for p in phases for r in p[label]], ddl[label])
                  for label in ddl}
    expected = mart.build_order_value_mart(everything["orders"], everything["customers"],
                                           everything["payments"])
    got = mart.read_mart(spark, name)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    assert got.count() == 5


def test_a_refresh_writes_only_the_years_it_touches(spark):
    """Files with old times are processed too, as progress does not depend on clocks."""
    folder = tempfile.mkdtemp(prefix="gatehouse-smart-")
    lake = Lakehouse(new_run_folder(spark, "smart"), namespace=new_run_name("smart") + "_")
    ddl = {"orders": "order_id string, customer_id string, order_status string, "
                     "order_purchase_timestamp timestamp_ntz",
           "customers": "customer_id string, customer_unique_id string, customer_state string",
           "payments": PAYMENT_DDL}

    def advance(phase, **rows):
        for label, given in rows.items():
            spark.createDataFrame(given, ddl[label]).coalesce(1).write.parquet(
                f"{folder}/{label}/incoming/{phase}")
            for file in glob.glob(f"{folder}/{label}/incoming/{phase}/part*"):
                os.utime(file, (1e9 - phase, 1e9 - phase))
        streams = {label: stream(spark, f"{folder}/{label}", ddl[label]) for label in ddl}
        return jobs.advance_order_value_mart(spark, streams["orders"], streams["customers"],
                                             streams["payments"], f"{folder}/state", lake)

    def values(name):
        return {r["order_id"]: r["total_order_value"] for r in mart.read_mart(spark, name).collect()}

    name = advance(0, orders=[(f"o{y}", "c", "delivered", dt.datetime(y, 5, 1)) for y in (2017, 2018)]
                   + [("none", "c", "delivered", None)], customers=[("c", "u", "SP")],
                   payments=[(o, 1, "boleto", 1, 1.0) for o in ("o2017", "o2018", "none")])
    first = versions_read(spark, name)
    advance(1, orders=[("late", "c", "delivered", dt.datetime(2018, 1, 1))],
            payments=[("late", 1, "boleto", 1, 5.0), ("o2018", 2, "boleto", 1, 2.0)])
    assert values(name) == {"o2017": 1.0, "o2018": 3.0, "none": 1.0, "late": 5.0}
    second = versions_read(spark, name) - first
    assert len(second) == 1 and first < versions_read(spark, name)
    assert {r["order_year"] for r in spark.table(second.pop()).collect()} == {2018}
    before = versions_read(spark, name)
    advance(2, payments=[])
    assert versions_read(spark, name) == before


def test_unfinished_batches_and_snapshots_are_not_read(spark):
    folder = tempfile.mkdtemp(prefix="gatehouse-log-")
    rows = spark.createDataFrame([("a", 1)], "k string, n long")
    log = f"{folder}/log"
    changelog.batch_writer(log)(rows, 0)
    assert changelog.compact(spark, log, rows.schema, ["k"]) == 0
    other = spark.createDataFrame([("a", 99)], "k string, n long")
    for cut_short in (f"{log}/batch_id=1", f"{log}/batch_id=0", f"{log}.snapshots/upto=5"):
        other.write.parquet(f"{cut_short}/attempt=a9")  # no mark says that it finished
    assert [tuple(r) for r in changelog.latest_state(spark, log, rows.schema, ["k"]).collect()] == [("a", 1)]
    assert changelog.last_batch(spark, log) == 0
