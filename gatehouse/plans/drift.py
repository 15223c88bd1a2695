"""How far the values of order columns shift from one purchase month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.columns import year_month
from gatehouse.operators.relational import union_all
from gatehouse.session import ensure_checkpoint_dir
from gatehouse.sources.tables import ITEMS, ORDERS, PAYMENTS, REVIEWS, Marketplace

#: The columns watched, by table: those compared as text and those compared as numbers.
WATCHED = {
    ORDERS: (("order_status",), ()),
    PAYMENTS: (("payment_type",), ("payment_installments", "payment_value")),
    ITEMS: ((), ("price", "freight_value")),
    REVIEWS: ((), ("review_score",)),
}

MONTHLY_DRIFT_REPORT_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_status, strftime(order_purchase_timestamp, '%Y-%m') AS m
           FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL),
v AS (SELECT 'shop_orders' AS t, 'order_status' AS c, m, order_status AS s, NULL::DOUBLE AS x FROM o
      {others}),
months AS (SELECT t, c, m, COUNT(*) AS n, COUNT(s) + COUNT(x) AS filled FROM v GROUP BY ALL),
pairs AS (SELECT a.t, a.c, a.m, a.filled AS own, b.m AS before, b.filled AS earlier
          FROM months a JOIN months b ON a.c = b.c AND b.m < a.m AND a.filled > 0 AND b.filled > 0
          QUALIFY row_number() OVER (PARTITION BY a.c, a.m ORDER BY b.m DESC) = 1),
points AS (SELECT DISTINCT p.*, v.s, v.x FROM pairs p JOIN v ON v.c = p.c AND v.m IN (p.m, p.before)
           WHERE v.s IS NOT NULL OR v.x IS NOT NULL),
counts AS (SELECT c, m, s, x, COUNT(*) AS n FROM v GROUP BY ALL),
shares AS (SELECT p.c, p.m, p.s,
                  coalesce(SUM(k.n) FILTER (WHERE k.m = p.m), 0) / any_value(p.own)
                  - coalesce(SUM(k.n) FILTER (WHERE k.m = p.before), 0) / any_value(p.earlier) AS gap
           FROM points p JOIN counts k ON k.c = p.c AND k.m IN (p.m, p.before)
                AND (k.s = p.s OR k.x <= p.x) GROUP BY p.c, p.m, p.s, p.x),
drifts AS (SELECT c, m, round(CASE WHEN COUNT(s) > 0 THEN SUM(abs(gap)) / 2 ELSE MAX(abs(gap)) END, 6)
                  AS drift FROM shares GROUP BY c, m)
SELECT t AS table_name, months.c AS column_name, months.m AS order_year_month, n AS row_count,
       (n - filled) / n AS null_share, drift
FROM months LEFT JOIN drifts ON months.c = drifts.c AND months.m = drifts.m
""".format(others="\n      ".join(
    f"UNION ALL SELECT '{t}', '{c}', m, {c if c in texts else 'NULL'}, {'NULL' if c in texts else c} "
    f"FROM {t} JOIN o USING (order_id)"
    for t, (texts, numbers) in WATCHED.items() if t != ORDERS for c in texts + numbers))


def _watched_values(rows: DataFrame, table: str) -> DataFrame:
    """Rows per watched column, month and value: ``text`` or ``number`` holds the value."""
    texts, numbers = WATCHED[table]
    cells = [F.struct(F.lit(c).alias("column_name"),
                      (F.col(c) if c in texts else F.lit(None)).cast("string").alias("text"),
                      (F.col(c) if c in numbers else F.lit(None)).cast("double").alias("number"))
             for c in texts + numbers]
    return (rows.select("order_year_month", F.inline(F.array(*cells)))
            .groupBy(F.lit(table).alias("table_name"), "column_name", "order_year_month", "text", "number")
            .agg(F.count(F.lit(1)).alias("n")))


def monthly_drift(orders: DataFrame, others: dict[str, DataFrame]) -> DataFrame:
    """Drift of each watched column against the latest earlier month that has values.

    For text it is half the sum of the differences between the shares of each value; for numbers the
    largest difference between the shares of values up to any x. Both lie between 0 and 1. ``others``
    holds the tables that refer to orders, by name. Equal values are counted first, so what is
    compared, and sorted for numbers, are the different values of a month and not its rows.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    dated = (orders.select("order_id", year_month("order_purchase_timestamp").alias("order_year_month"),
                           "order_status")
             .where("order_year_month IS NOT NULL").dropDuplicates(["order_id"]))
    months_of_orders = dated.select("order_id", "order_year_month")
    counts = union_all([_watched_values(dated, ORDERS)] + [
        _watched_values(df.select("order_id", *sum(WATCHED[t], ())).join(months_of_orders, "order_id"), t)
        for t, df in others.items()]).checkpoint()

    column, month = ["table_name", "column_name"], "order_year_month"
    filled = F.col("text").isNotNull() | F.col("number").isNotNull()
    months = counts.groupBy(*column, month).agg(
        F.sum("n").alias("row_count"), F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled"))
    in_time = Window.partitionBy(*column).orderBy(month)
    neighbours = months.where("filled > 0").select(
        *column, month, F.col("filled").alias("own_total"), F.lag("filled").over(in_time).alias("earlier_total"),
        F.lead(month).over(in_time).alias("next_month"))

    # Each value counts for its own month and, as the earlier one, for the month that follows.
    sides = F.array(
        F.struct(F.col(month).alias("month"), F.col("n").alias("own"), F.lit(0).cast("bigint").alias("earlier")),
        F.struct(F.col("next_month").alias("month"), F.lit(0).cast("bigint").alias("own"), F.col("n").alias("earlier")))
    values = (counts.where(filled).join(neighbours.select(*column, month, "next_month"), [*column, month])
              .select(*column, "text", "number", F.inline(sides)).where("month IS NOT NULL")
              .withColumnRenamed("month", month)
              .groupBy(*column, month, "text", "number")
              .agg(F.sum("own").alias("own"), F.sum("earlier").alias("earlier")))
    up_to = Window.partitionBy(*column, month).orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    numbers = values.where("number IS NOT NULL").withColumns(
        {"own": F.sum("own").over(up_to), "earlier": F.sum("earlier").over(up_to)})
    gap = F.abs(F.col("own") / F.col("own_total") - F.col("earlier") / F.col("earlier_total"))
    drifts = (values.where("text IS NOT NULL").unionByName(numbers)
              .join(neighbours.drop("next_month").where("earlier_total IS NOT NULL"), [*column, month])
              .groupBy(*column, month)
              .agg(F.round(F.coalesce(F.sum(F.when(F.col("text").isNotNull(), gap)) / 2, F.max(gap)), 6)
                   .alias("drift")))
    return months.join(drifts, [*column, month], "left").select(
        *column, month, "row_count",
        ((F.col("row_count") - F.col("filled")) / F.col("row_count")).alias("null_share"), "drift")


def run_monthly_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return monthly_drift(shop.orders, {t: shop.table(t) for t in (PAYMENTS, ITEMS, REVIEWS)})
