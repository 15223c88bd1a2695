"""Publish the marketplace tables as one set that joins cleanly, and keep what was rejected.

A row is rejected for the first reason that fits: it repeats another row, it conflicts with another
record of the same customer, or it refers to a row that is not published. A rejected order therefore
takes its payments, lines and reviews with it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatehouse.operators.relational import union_all
from gatehouse.session import new_run_folder, new_run_name
from gatehouse.sources.layers import Lakehouse, switch_together, write_version
from gatehouse.sources.tables import (CATEGORY_NAMES, CUSTOMERS, GEOLOCATION, ITEMS,
                                      MARKETPLACE_TABLES, ORDERS, PAYMENTS, PRODUCTS, REVIEWS,
                                      SELLERS, Marketplace)

CLEAN = "clean"
RELEASE = "release"
REPEATED, CONFLICTING, DANGLING = "repeated", "conflicting", "dangling"

#: Keys of each table that must name a published row, as (column, table). Parents come first.
REFERENCES = {
    CUSTOMERS: (), PRODUCTS: (), SELLERS: (), GEOLOCATION: (), CATEGORY_NAMES: (),
    ORDERS: (("customer_id", CUSTOMERS),),
    PAYMENTS: (("order_id", ORDERS),),
    ITEMS: (("order_id", ORDERS), ("product_id", PRODUCTS), ("seller_id", SELLERS)),
    REVIEWS: (("order_id", ORDERS),),
}
#: Tables that keep one row per value of a key.
UNIQUE_KEYS = {CUSTOMERS: "customer_id"}

PUBLISH_CLEAN_TABLES_SQL = """
WITH o AS (SELECT DISTINCT * FROM shop_orders),
good AS (SELECT order_id FROM o
         WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers)),
p AS (SELECT DISTINCT * FROM order_payments), i AS (SELECT DISTINCT * FROM order_items),
r AS (SELECT DISTINCT * FROM order_reviews),
counted AS (
  SELECT 'shop_orders' AS table_name, (SELECT COUNT(*) FROM shop_orders) AS rows_in,
         (SELECT COUNT(*) FROM o) AS different, 0 AS conflicting, (SELECT COUNT(*) FROM good) AS published
  UNION ALL SELECT 'order_payments', (SELECT COUNT(*) FROM order_payments), (SELECT COUNT(*) FROM p), 0,
         (SELECT COUNT(*) FROM p WHERE order_id IN (FROM good))
  UNION ALL SELECT 'order_reviews', (SELECT COUNT(*) FROM order_reviews), (SELECT COUNT(*) FROM r), 0,
         (SELECT COUNT(*) FROM r WHERE order_id IN (FROM good))
  UNION ALL SELECT 'order_items', (SELECT COUNT(*) FROM order_items), (SELECT COUNT(*) FROM i), 0,
         (SELECT COUNT(*) FROM i WHERE order_id IN (FROM good)
             AND product_id IN (SELECT product_id FROM products)
             AND seller_id IN (SELECT seller_id FROM sellers))
  UNION ALL SELECT 'customers', COUNT(*), (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)),
         (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM customers)) - COUNT(DISTINCT customer_id),
         COUNT(DISTINCT customer_id) FROM customers
  {others})
SELECT table_name, rows_in, rows_in - different AS repeated_rows, conflicting AS conflicting_rows,
       different - conflicting - published AS dangling_rows, published AS published_rows
FROM counted
""".format(others="\n  ".join(
    f"UNION ALL SELECT '{t}', (SELECT COUNT(*) FROM {t}), COUNT(*), 0, COUNT(*) "
    f"FROM (SELECT DISTINCT * FROM {t})" for t in (PRODUCTS, SELLERS, GEOLOCATION, CATEGORY_NAMES)))


def judged_rows(df: DataFrame, references: Mapping[str, DataFrame],
                unique_key: str | None = None) -> DataFrame:
    """The different rows of a table, with ``copies`` and the ``reason`` of those rejected.

    ``references`` maps a column to a frame whose first column holds the keys it may name. NULL keys
    may always stay. Of rows that share a ``unique_key``, the smallest one stays. A row given several
    times appears once by itself and once as repeated, with the number of surplus ``copies``, so a
    very frequent row stays small.
    """
    columns = df.columns
    rows = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n"))
    reason = F.lit(None).cast("string")
    for column, keys in references.items():
        key, known = f"__key_{column}", F.col(f"__key_{column}").isNotNull()
        rows = rows.join(keys.select(F.col(keys.columns[0]).alias(key)).distinct(),
                         F.col(column) == F.col(key), "left")
        reason = F.when(F.col(column).isNotNull() & ~known, DANGLING).otherwise(reason)
    if unique_key:
        whole = F.struct(*columns)
        first = (df.where(F.col(unique_key).isNotNull()).groupBy(F.col(unique_key).alias("__unique"))
                 .agg(F.min(whole).alias("__first")))
        rows = rows.join(first, F.col(unique_key) == F.col("__unique"), "left")
        reason = F.when(~whole.eqNullSafe(F.col("__first")) & F.col("__first").isNotNull(),
                        CONFLICTING).otherwise(reason)
    itself = F.struct(F.lit(1).cast("bigint").alias("copies"), reason.alias("reason"))
    surplus = F.struct((F.col("__n") - 1).alias("copies"), F.lit(REPEATED).alias("reason"))
    verdicts = F.when(F.col("__n") > 1, F.array(itself, surplus)).otherwise(F.array(itself))
    return rows.select(*columns, F.inline(verdicts))


def _counts(judged: DataFrame, table: str) -> DataFrame:
    def copies(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, F.col("copies"))), F.lit(0).cast("bigint"))

    reason = F.col("reason")
    return judged.agg(
        F.lit(table).alias("table_name"), copies(F.lit(True)).alias("rows_in"),
        *[copies(reason == r).alias(f"{r}_rows") for r in (REPEATED, CONFLICTING, DANGLING)],
        copies(reason.isNull()).alias("published_rows"))


def publish_clean_tables(spark: SparkSession, tables: Mapping[str, DataFrame],
                         lake: Lakehouse) -> DataFrame:
    """Publish the nine ``tables`` together in the clean layer and count what was rejected.

    Readers find ``<table>`` and ``<table>_rejected``, the latter with ``reason`` and ``copies``. Both
    are views of one stored table, partitioned by reason, so each reads only its own files. All
    tables change at the same moment; a run that fails before leaves the earlier set in place.
    Returns ``table_name, rows_in, repeated_rows, conflicting_rows, dangling_rows, published_rows``.
    """
    lake.create_layer(spark, CLEAN)
    versions: dict[str, str] = {}
    for table, links in REFERENCES.items():
        keys = {column: spark.table(versions[parent]).where("reason IS NULL").select(column)
                for column, parent in links}
        versions[table] = write_version(judged_rows(tables[table], keys, UNIQUE_KEYS.get(table)),
                                        lake.table(CLEAN, f"{table}_judged"), ["reason"])
    switch_together(spark, {lake.table(CLEAN, f"{t}_judged"): v for t, v in versions.items()},
                    lake.table(CLEAN, RELEASE))
    for table in versions:
        name, columns = lake.table(CLEAN, table), ", ".join(f"`{c}`" for c in tables[table].columns)
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS "
                  f"SELECT {columns} FROM {name}_judged WHERE reason IS NULL")
        spark.sql(f"CREATE VIEW IF NOT EXISTS {name}_rejected AS "
                  f"SELECT {columns}, copies, reason FROM {name}_judged WHERE reason IS NOT NULL")
    return union_all([_counts(spark.table(versions[table]), table) for table in MARKETPLACE_TABLES])


def run_publish_clean_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    lake = Lakehouse(new_run_folder(spark, "clean-tables"), f"{new_run_name('clean')}_")
    return publish_clean_tables(spark, {t: shop.table(t) for t in MARKETPLACE_TABLES}, lake)
