"""Versions, parts of tables, expiry, and landings that were cut short."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gatehouse.session import new_run_folder, new_run_name
from gatehouse.sources import layers
from gatehouse.sources.layers import Lakehouse, publish, publish_parts, table_versions, versions_read
from gatehouse.sources.retention import NoVersionError, expire_versions, restore_tables, unfinished_versions

NOW = dt.datetime(2019, 9, 1)


@pytest.fixture
def name(spark):
    lake = Lakehouse(new_run_folder(spark, "versions"), namespace=new_run_name("versions") + "_")
    lake.create_layer(spark, "staging")
    return lake.table("staging", "t")


def days_ago(days):
    return NOW - dt.timedelta(days=days)


def states(report):
    return sorted((r["written_at"], r["state"], r["kept"], r["row_count"]) for r in report.collect())


def test_expiry_deletes_old_versions_but_never_the_current_one(spark, name):
    for days, rows in ((90, 1), (60, 2), (30, 3), (29, 4)):
        publish(spark.range(rows), name, written_at=days_ago(days))
    stopped = spark.range(9).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stopped")))
                                    .otherwise(F.col("id")).alias("id"))
    for days in (40, 5):
        with pytest.raises(Exception):
            publish(stopped, name, written_at=days_ago(days))
    assert states(expire_versions(spark, [name], NOW)) == [
        (days_ago(90), "superseded", False, None), (days_ago(60), "superseded", False, None),
        (days_ago(40), "unfinished", False, None), (days_ago(30), "superseded", False, None),
        (days_ago(29), "current", True, 4), (days_ago(5), "unfinished", True, None)]
    assert spark.table(name).count() == 4 and len(table_versions(spark, name)) == 1
    assert len(unfinished_versions(spark, name)) == 1
    later = NOW + dt.timedelta(days=900)
    assert states(expire_versions(spark, [name], later)) == [
        (days_ago(29), "current", True, 4), (days_ago(5), "unfinished", False, None)]
    assert states(expire_versions(spark, [name], later)) == [(days_ago(29), "current", True, 4)]


def test_versions_of_other_processes_are_reported_and_kept(spark, name, monkeypatch):
    publish(spark.range(1), name, written_at=days_ago(90))
    publish(spark.range(2), name, written_at=days_ago(1))
    monkeypatch.setattr(layers, "_written", {})
    assert states(expire_versions(spark, [name], NOW)) == [
        (days_ago(90), "superseded", True, 1), (days_ago(1), "current", True, 2)]


def test_only_changed_parts_are_written(spark, name):
    def rows(*given):
        return spark.createDataFrame(given, "id long, year int")

    first = publish_parts(rows((1, 2017), (2, 2018), (3, None), (4, 2018)), name, "year")
    second = publish_parts(rows((5, 2018), (6, 2019)), name, "year", [2018, 2019, 2016])
    assert sorted(map(tuple, spark.table(name).select("id").collect())) == [(1,), (3,), (5,), (6,)]
    assert [r["year"] for r in spark.table(second).select("year").distinct().orderBy("year").collect()] == [
        2018, 2019]
    assert versions_read(spark, name) == {first, second}
    third = publish_parts(rows((7, 2017), (8, None)), name, "year", [2017, None])
    assert versions_read(spark, name) == {second, third}
    assert publish_parts(rows(), name, "year", []) is None
    assert {r["id"] for r in spark.table(name).collect()} == {5, 6, 7, 8}
    expire_versions(spark, [name], dt.datetime(2999, 1, 1))
    assert {r["id"] for r in spark.table(name).collect()} == {5, 6, 7, 8}
    assert table_versions(spark, name) == sorted([second, third])


def test_parts_of_an_empty_table(spark, name):
    empty = spark.createDataFrame([], "id long, year int")
    publish_parts(empty, name, "year")
    assert spark.table(name).columns == ["id", "year"] and spark.table(name).count() == 0
    publish_parts(spark.createDataFrame([(1, 2018)], "id long, year int"), name, "year", [2018])
    assert spark.table(name).count() == 1


def test_tables_return_to_an_earlier_time_and_back(spark, name):
    other = f"{name}_other"
    for days, rows in ((9, 1), (5, 2)):
        publish(spark.range(rows), name, written_at=days_ago(days))
    publish(spark.range(7), other, written_at=days_ago(8))
    for _ in range(2):
        got = restore_tables(spark, [name, other], days_ago(6)).collect()
        assert [r["restored_version"] for r in got] == [days_ago(9), days_ago(8)]
        assert (spark.table(name).count(), spark.table(other).count()) == (1, 7)
    restore_tables(spark, [name], NOW)
    assert spark.table(name).count() == 2
    with pytest.raises(NoVersionError):
        restore_tables(spark, [name, other], days_ago(9))  # the other table did not exist yet
    assert spark.table(name).count() == 2
