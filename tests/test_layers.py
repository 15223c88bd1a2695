"""Table writes: replace, failed replace, append, write-if-empty, copy, merge, layers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gatehouse.session import new_run_folder, new_run_name
from gatehouse.sources.layers import (Lakehouse, TableMissingError, TableNotEmptyError, append,
                                      copy_table, create_empty_table, current_version,
                                      overwrite, publish, table_versions, upsert, write_if_empty)

DDL = "k string, v bigint, year int"


@pytest.fixture
def lake(spark):
    lake = Lakehouse(new_run_folder(spark, "layers"), namespace=new_run_name("layers") + "_")
    lake.create_layer(spark, "staging")
    return lake


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_replace_keeps_only_the_second_write(spark, lake):
    name = lake.table("staging", "t")
    publish(spark.createDataFrame([("a", 1, 2017), ("b", 2, 2018)], DDL), name, ["year"])
    publish(spark.createDataFrame([("c", 3, 2019), ("c", 3, 2019)], DDL), name, ["year"])
    assert rows(spark.table(name)) == [("c", 3, 2019), ("c", 3, 2019)]
    assert len(table_versions(spark, name)) == 2
    assert current_version(spark, name) == table_versions(spark, name)[-1]


def test_failed_write_leaves_previous_content(spark, lake):
    name = lake.table("staging", "t")
    publish(spark.createDataFrame([("a", 1, 2017)], DDL), name)
    failing = spark.range(100).select(
        F.lit("x").alias("k"),
        F.when(F.col("id") == 77, F.raise_error(F.lit("interrupted"))).otherwise(F.col("id"))
        .alias("v"), F.lit(2018).alias("year"))
    with pytest.raises(Exception):
        publish(failing, name)
    assert rows(spark.table(name)) == [("a", 1, 2017)]
    assert len(table_versions(spark, name)) == 1


def test_rejected_validation_leaves_previous_content(spark, lake):
    name = lake.table("staging", "t")
    publish(spark.createDataFrame([("a", 1, 2017)], DDL), name)

    def refuse(written):
        if written.where(F.col("k").isNull()).count():
            raise ValueError("NULL key")

    with pytest.raises(ValueError):
        publish(spark.createDataFrame([(None, 1, 2017)], DDL), name, validate=refuse)
    assert rows(spark.table(name)) == [("a", 1, 2017)]


def test_append_creates_then_adds(spark, lake):
    name = lake.table("staging", "t")
    append(spark.createDataFrame([("a", 1, 2017)], DDL), name, ["year"])
    append(spark.createDataFrame([("a", 1, 2017), ("b", 2, 2018)], DDL), name, ["year"])
    assert rows(spark.table(name)) == [("a", 1, 2017), ("a", 1, 2017), ("b", 2, 2018)]


def test_write_if_empty(spark, lake):
    name = lake.table("staging", "t")
    create_empty_table(spark, name, spark.createDataFrame([], DDL).schema)
    write_if_empty(spark.createDataFrame([("a", 1, 2017)], DDL), name)
    with pytest.raises(TableNotEmptyError):
        write_if_empty(spark.createDataFrame([("b", 2, 2018)], DDL), name)
    assert rows(spark.table(name)) == [("a", 1, 2017)]


def test_never_create(spark, lake):
    with pytest.raises(TableMissingError):
        overwrite(spark.createDataFrame([("a", 1, 2017)], DDL), lake.table("staging", "nope"),
                  create_if_needed=False)


def test_copy_replaces_target_and_keeps_source(spark, lake):
    lake.create_layer(spark, "testing")
    source, target = lake.table("testing", "t"), lake.table("staging", "t")
    publish(spark.createDataFrame([("a", 1, 2017), ("a", 1, 2017)], DDL), source)
    publish(spark.createDataFrame([("z", 9, 2019)], DDL), target)
    copy_table(spark, source, target)
    assert rows(spark.table(target)) == [("a", 1, 2017), ("a", 1, 2017)]
    assert rows(spark.table(source)) == [("a", 1, 2017), ("a", 1, 2017)]


def test_upsert_updates_inserts_and_is_idempotent(spark, lake):
    name = lake.table("staging", "t")
    publish(spark.createDataFrame([("a", 1, 2017), ("b", 2, 2017)], DDL), name)
    batch = spark.createDataFrame([("b", 20, 2018), ("b", 20, 2018), ("c", 3, 2018)], DDL)
    upsert(batch, name, ["k"])
    once = rows(spark.table(name))
    upsert(batch, name, ["k"])
    assert once == rows(spark.table(name)) == [("a", 1, 2017), ("b", 20, 2018), ("c", 3, 2018)]


def test_layer_drop_removes_tables(spark, lake):
    lake.create_layer(spark, "testing_run")
    publish(spark.createDataFrame([("a", 1, 2017)], DDL), lake.table("testing_run", "t"))
    lake.drop_layer(spark, "testing_run")
    assert not lake.layer_exists(spark, "testing_run")
    assert lake.layer_exists(spark, "staging")
