"""Compare two snapshots of a table by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def snapshot_changes(old: DataFrame, new: DataFrame, key: str,
                     show: Sequence[str] = ()) -> DataFrame:
    """Keys that were added, removed or changed between two snapshots with the same columns.

    Returns ``key, change, changed_columns`` and, for each column in ``show``, its old and new
    value. ``changed_columns`` lists the differing columns in table order, NULL unless the key is in
    both snapshots. NULL equals NULL. Rows that repeat a key are copies and count once; if they
    differ, the smallest row counts. Both snapshots are grouped by key together, which takes one
    shuffle and drops the copies before it.
    """
    columns = [c for c in new.columns if c != key]

    def side(rows: DataFrame, mine: str, other: str) -> DataFrame:
        row = F.struct(*columns)
        return rows.select(key, row.alias(mine), F.when(F.lit(False), row).alias(other))

    both = (side(old, "old", "new").unionByName(side(new, "new", "old"))
            .groupBy(key).agg(F.min("old").alias("old"), F.min("new").alias("new")))
    differing = F.concat_ws(",", *[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))
                                   for c in columns])
    change = (F.when(F.col("old").isNull(), ADDED).when(F.col("new").isNull(), REMOVED)
              .when(differing != "", CHANGED))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(key, "change", F.when(F.col("change") == CHANGED, differing).alias("changed_columns"),
                    *[F.col(f"{side}.{c}").alias(f"{side}_{c.removeprefix('order_')}")
                      for c in show for side in ("old", "new")]))
