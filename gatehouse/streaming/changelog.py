"""A per-batch log of streamed rows or updated aggregates, and the latest state read from it.

Every batch is written to a folder of its own. Only folders whose write finished are read, so an
interrupted one counts as if it had never begun.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gatehouse.sources.layers import file_system


def _attempt_name() -> str:
    """A folder value that sorts by time and never reads back as a number."""
    return f"a{time.time_ns():020d}{uuid.uuid4().hex[:6]}"


def _write_attempt(rows: DataFrame, folder: str) -> None:
    """Write rows below ``folder`` and mark them as finished."""
    target = f"{folder}/attempt={_attempt_name()}"
    rows.write.mode("errorifexists").parquet(target)
    files, done = file_system(rows.sparkSession, f"{target}.finished")
    files.create(done).close()


def _finished(spark: SparkSession, path: str, column: str) -> dict[int, str]:
    """The latest finished attempt for each value of ``column`` below ``path``."""
    files, marks = file_system(spark, f"{path.rstrip('/')}/{column}=*/attempt=*.finished")
    found = sorted(str(mark.getPath()).removesuffix(".finished") for mark in files.globStatus(marks) or [])
    return {int(attempt.rsplit("/", 2)[1].removeprefix(f"{column}=")): attempt for attempt in found}


def batch_writer(path: str):
    """A ``foreachBatch`` function writing each batch to its own attempt folder.

    Rows go to ``<path>/batch_id=<id>/attempt=<stamp>``. A batch replayed after a failure
    writes a second attempt instead of touching the first, and readers use only the
    latest finished attempt of each batch, so a replay never counts rows twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_attempt(batch, f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def last_batch(spark: SparkSession, path: str) -> int:
    """The newest finished batch of a log, or -1 if there is none."""
    return max(_finished(spark, path, "batch_id"), default=-1)


def read_changelog(spark: SparkSession, path: str, schema: StructType, after: int = -1) -> DataFrame:
    """Rows of every finished batch later than ``after``, with their ``batch_id``."""
    full = StructType(schema.fields + [StructField("batch_id", LongType()),
                                       StructField("attempt", StringType())])
    folders = [f for batch, f in _finished(spark, path, "batch_id").items() if batch > after]
    if not folders:
        return spark.createDataFrame([], full).drop("attempt")
    return spark.read.schema(full).option("basePath", path).parquet(*folders).drop("attempt")


def _snapshot_folder(path: str) -> str:
    return f"{path.rstrip('/')}.snapshots"


def _reduce_latest(rows: DataFrame, schema: StructType, keys: Sequence[str]) -> DataFrame:
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def latest_state(spark: SparkSession, path: str, schema: StructType,
                 keys: Sequence[str]) -> DataFrame:
    """The most recent row of every key: the aggregate's current state.

    Reads the newest finished snapshot (see ``compact``) and only the batches after it, so the
    cost follows the state size plus recent changes, not the stream's whole history.
    """
    snapshots = _finished(spark, _snapshot_folder(path), "upto")
    if not snapshots:
        return _reduce_latest(read_changelog(spark, path, schema), schema, keys)
    upto = max(snapshots)
    base = (spark.read.schema(schema).parquet(snapshots[upto])
            .withColumn("batch_id", F.lit(upto).cast("long")))
    return _reduce_latest(base.unionByName(read_changelog(spark, path, schema, after=upto)), schema, keys)


def compact(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> int:
    """Write the current state as a snapshot covering every batch so far; returns that batch.

    Snapshots are written beside the changelog under ``<path>.snapshots``; the changelog
    itself is left as it is. Later reads start from the newest snapshot.
    """
    covered = last_batch(spark, path)
    if covered >= 0:
        _write_attempt(latest_state(spark, path, schema, keys), f"{_snapshot_folder(path)}/upto={covered}")
    return covered
