"""Exact order statistics of a column of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.session import ensure_checkpoint_dir


def order_statistics(rows: DataFrame, value: Column, positions: Sequence[int]) -> list[tuple]:
    """The values at some ``positions`` (from 1) of all rows sorted by ``value``, NULL first.

    Equal values are counted before they are dealt to ranges. Sums over the ranges then tell how
    many rows lie below each, so that no task sees more than its own range. Returns ``(value,)``
    per position; positions must not exceed the number of rows.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    counted = (rows.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("n"))
               .repartitionByRange("value").withColumn("range", F.spark_partition_id()).checkpoint())
    # One row per range, of which there are as many as shuffle partitions.
    sizes = sorted(map(tuple, counted.groupBy("range").agg(F.sum("n")).collect()))
    below, starts = 0, []
    for part, size in sizes:
        starts += [F.lit(part), F.lit(below)]
        below += size
    if not starts:
        return []
    in_range = Window.partitionBy("range").orderBy("value")
    upto = F.sum("n").over(in_range) + F.create_map(*starts)[F.col("range")]
    wanted = F.exists(F.array(*[F.lit(p) for p in positions]),
                      lambda p: (p <= F.col("upto")) & (p > F.col("upto") - F.col("n")))
    found = counted.withColumn("upto", upto).where(wanted).orderBy("upto").collect()
    return [next((row["value"],) for row in found if row["upto"] >= p) for p in positions]
