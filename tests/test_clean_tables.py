"""The nine tables published as one set: what is rejected, and that readers see whole sets only."""

from __future__ import annotations

import pytest

from gatehouse.plans import clean_tables
from gatehouse.plans.clean_tables import (CLEAN, judged_rows, publish_clean_tables,
                                          run_publish_clean_tables)
from gatehouse.session import new_run_name
from gatehouse.sources import layers
from gatehouse.sources.layers import Lakehouse, switch_together, write_version
from gatehouse.sources.tables import MARKETPLACE_TABLES, Marketplace
from tests.oracle import assert_matches


@pytest.fixture
def lake(tmp_path):
    return Lakehouse(str(tmp_path), f"{new_run_name('set')}_")


def test_matches_reference(spark, odd_dir):
    assert_matches(run_publish_clean_tables(spark, odd_dir), clean_tables.PUBLISH_CLEAN_TABLES_SQL, odd_dir)


def test_published_tables_reject_nothing_and_no_row_is_lost(spark, odd_dir, lake):
    raw = {t: Marketplace(spark, odd_dir).table(t) for t in MARKETPLACE_TABLES}
    publish_clean_tables(spark, raw, lake)
    for table, df in raw.items():
        name = lake.table(CLEAN, table)
        rejected = spark.table(f"{name}_rejected")
        again = spark.table(name).unionByName(
            rejected.selectExpr(*df.columns, "explode(sequence(1, copies)) AS n").drop("n"))
        assert again.exceptAll(df).isEmpty() and df.exceptAll(again).isEmpty()
    # The set is published again from itself.
    clean = {t: spark.table(lake.table(CLEAN, t)) for t in MARKETPLACE_TABLES}
    for row in publish_clean_tables(spark, clean, lake).collect():
        assert row.rows_in == row.published_rows > 0


def test_first_reason_that_fits(spark):
    rows = spark.createDataFrame(
        [(1, "a", "x"), (1, "a", "x"), (1, "b", "x"), (2, "a", "lost"), (2, "a", "lost"), (3, None, None),
         (None, "a", "x"), (None, "b", "x")], "id int, v string, ref string")
    keys = spark.createDataFrame([("x",), ("x",), (None,)], "ref string")
    found = judged_rows(rows, {"ref": keys}, "id").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, "a", "x", 1, None), (1, "a", "x", 1, "repeated"), (1, "b", "x", 1, "conflicting"),
        (2, "a", "lost", 1, "dangling"), (2, "a", "lost", 1, "repeated"), (3, None, None, 1, None),
        (None, "a", "x", 1, None), (None, "b", "x", 1, None)], key=str)


def test_tables_switch_at_one_moment(spark, lake, monkeypatch):
    lake.create_layer(spark, CLEAN)
    names, release = [lake.table(CLEAN, t) for t in ("one", "two")], lake.table(CLEAN, "release")

    def publish(value: int) -> None:
        versions = {n: write_version(spark.range(value, value + 1), n) for n in names}
        switch_together(spark, versions, release)

    def read() -> list[int]:
        return [spark.table(n).first().id for n in names]

    publish(1)
    define = layers._define
    for stop_after, expected in ((1, 1), (2, 1), (3, 3), (4, 3)):
        calls = []

        def stopping(*args):
            if len(calls) == stop_after:
                raise KeyboardInterrupt
            calls.append(args)
            define(*args)

        monkeypatch.setattr(layers, "_define", stopping)
        with pytest.raises(KeyboardInterrupt):
            publish(3)
        monkeypatch.setattr(layers, "_define", define)
        assert read() == [expected] * 2
    publish(4)
    assert read() == [4, 4]
    assert spark.table(names[0])._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 1
