"""Return to earlier versions of stored tables, and delete those that nobody reads any more.

The library deletes only versions that the same process wrote. Expired ones of earlier processes are
reported as kept, so that whoever runs the storage can drop them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from gatehouse.sources.layers import (delete_version, file_system, may_delete, schema_folder,
                                      switch_version, table_versions, version_time, versions_read)

MAX_AGE = dt.timedelta(days=30)
CURRENT, SUPERSEDED, UNFINISHED = "current", "superseded", "unfinished"


def unfinished_versions(spark: SparkSession, name: str) -> list[str]:
    """Versions whose write began but did not finish: they have a folder and no table."""
    schema, table = name.rsplit(".", 1)
    files, pattern = file_system(spark, f"{schema_folder(spark, name)}/{table}__v*")
    begun = {f"{schema}.{found.getPath().getName()}" for found in files.globStatus(pattern) or []}
    return sorted(begun - set(table_versions(spark, name)))


def version_states(spark: SparkSession, name: str) -> dict[str, str]:
    """Every version of a table that is still stored, with its state."""
    read = versions_read(spark, name)
    states = {v: CURRENT if v in read else SUPERSEDED for v in table_versions(spark, name)}
    return states | dict.fromkeys(unfinished_versions(spark, name), UNFINISHED)


def expire_versions(spark: SparkSession, tables: Iterable[str], now: dt.datetime,
                    max_age: dt.timedelta = MAX_AGE) -> DataFrame:
    """Delete versions written or begun at least ``max_age`` before ``now``, except current ones.

    ``now`` is in UTC without a zone. A table made of parts has several current versions. Returns one
    row per version found, deleted ones included: ``table_name, written_at, state, kept, row_count``,
    the last being NULL for deleted and unfinished ones.
    """
    report = []
    for name in tables:
        for version, state in version_states(spark, name).items():
            expired = state != CURRENT and version_time(version) <= now - max_age
            kept = not (expired and may_delete(version))
            if not kept:
                delete_version(spark, version)
            count = spark.table(version).count() if kept and state != UNFINISHED else None
            report.append((name.rsplit(".", 1)[1], version_time(version), state, kept, count))
    return spark.createDataFrame(
        report, "table_name string, written_at timestamp_ntz, state string, kept boolean, row_count bigint")


class NoVersionError(RuntimeError):
    """A table has no single version that holds what it read at the given time."""


def restore_tables(spark: SparkSession, tables: Iterable[str], at: dt.datetime) -> DataFrame:
    """Let every table read as it did ``at`` a time in UTC: its newest version written by then.

    Only the views change. Later versions stay, so a restore can be undone by another one, and one
    that stopped midway is simply repeated. Nothing changes unless all tables have such a version.
    Tables published by parts have none. Returns ``table_name, restored_version, rows_before,
    rows_after``, the second being the time the version was written.
    """
    chosen = {}
    for name in tables:
        earlier = [v for v in table_versions(spark, name) if version_time(v) <= at]
        if not earlier or len(versions_read(spark, name)) > 1:
            raise NoVersionError(f"{name} has no whole version written by {at}")
        chosen[name] = earlier[-1]
    report = []
    for name, version in chosen.items():
        before = spark.table(name).count()
        switch_version(spark, name, version)
        report.append((name.rsplit(".", 1)[1], version_time(version), before, spark.table(name).count()))
    return spark.createDataFrame(
        report, "table_name string, restored_version timestamp_ntz, rows_before bigint, rows_after bigint")
