"""Relational building blocks of the order-value table and the reports around it.

Each function takes and returns DataFrames and leaves the physical plan to Catalyst:
filters and projections reach the Parquet scan, aggregations run partial and final
around one exchange, and the join strategy is chosen at run time by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.functions.columns import MONEY_SUM_TYPE, exact_sum, purchase_year, year_month

DELIVERED = "delivered"


def delivered_orders(orders: DataFrame, status: str = DELIVERED) -> DataFrame:
    """Rows whose ``order_status`` equals ``status`` exactly; NULL status is dropped."""
    return orders.where(F.col("order_status") == F.lit(status))


def orders_with_customers(orders: DataFrame, customers: DataFrame,
                          customer_columns: Sequence[str] = ("customer_unique_id",
                                                             "customer_city",
                                                             "customer_state")) -> DataFrame:
    """Inner equi-join on ``customer_id``; NULL keys never match, duplicates multiply."""
    right = customers.select("customer_id", *customer_columns)
    return orders.join(right, "customer_id", "inner")


def distinct_lines(items: DataFrame, *columns: str) -> DataFrame:
    """Order lines without repeated rows, with their keys and some ``columns``.

    Rows equal in order and line number are copies. Spreading the lines by order first lets
    the removal of copies and a later join or grouping by order share one shuffle.
    """
    return (items.select("order_id", "order_item_id", *columns).repartition("order_id")
            .distinct())


def order_payment_totals(payments: DataFrame, money_type: str | None = MONEY_SUM_TYPE) -> DataFrame:
    """One row per ``order_id`` of the payments: exact value total and row count."""
    return (payments.groupBy("order_id")
            .agg(exact_sum("payment_value", money_type).alias("total_order_value"),
                 F.count(F.lit(1)).alias("payment_rows")))


def orders_with_payment_totals(orders: DataFrame, totals: DataFrame) -> DataFrame:
    """Inner join of order rows to per-order totals; totals are unique per order."""
    return orders.join(totals.select("order_id", "total_order_value"), "order_id", "inner")


def with_purchase_period(orders: DataFrame, ts: str = "order_purchase_timestamp") -> DataFrame:
    """Add ``order_year_month`` ('yyyy-MM') and ``order_year`` of the purchase time."""
    return (orders.withColumn("order_year_month", year_month(ts))
            .withColumn("order_year", purchase_year(ts)))


def ranked_top(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[Column],
               n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group under a total order, numbered from 1.

    The window sorts within each group after one shuffle on the group keys; groups are
    report keys (states, categories), and each holds only its already-aggregated rows.
    """
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(window))
            .where(F.col(rank_col) <= n))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack DataFrames with the same columns, matched by name, keeping every row."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key."""
    renamed = right
    for key in keys:
        renamed = renamed.withColumnRenamed(key, f"__r_{key}")
    cond = None
    for key in keys:
        term = left[key].eqNullSafe(renamed[f"__r_{key}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{key}" for key in keys])
