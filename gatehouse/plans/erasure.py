"""Erase buyers from every stored table, the order-value table included.

The keys lead from buyers to their customer rows, from these to orders, and from orders to all that
hangs on them. Dependent tables are replaced first and the customers last, so that the keys can be
found again if a run stops midway: the same request then finishes the work. Superseded versions that
still hold an erased row are deleted at the end, in the same order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators.relational import union_all
from gatehouse.plans.mart import MART_TABLE
from gatehouse.session import new_run_folder
from gatehouse.sources.layers import delete_version, file_system, may_delete, publish, table_versions
from gatehouse.sources.retention import CURRENT, UNFINISHED, version_states
from gatehouse.sources.tables import CUSTOMERS, ITEMS, ORDERS, PAYMENTS, REVIEWS

#: Tables in the order of their replacement, with the key that leads to a buyer.
ERASED_BY = {MART_TABLE: "order_id", PAYMENTS: "order_id", ITEMS: "order_id", REVIEWS: "order_id",
             ORDERS: "order_id", CUSTOMERS: "customer_unique_id"}


class EarlierVersionsError(RuntimeError):
    """Versions written by other processes still hold erased rows and have to be dropped."""

    def __init__(self, versions: list[str]):
        self.versions = versions
        super().__init__("drop these versions to complete the erasure: " + ", ".join(versions))


def orders_of(buyers: DataFrame, customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Ids of all orders whose ``customer_id`` stands on a row of one of the ``buyers``."""
    records = customers.join(buyers, "customer_unique_id", "left_semi").select("customer_id")
    return orders.join(records, "customer_id", "left_semi").select("order_id").distinct()


def _replace(spark: SparkSession, name: str, key: str, erased: DataFrame) -> tuple[int, int]:
    """Publish a table without the erased rows; returns its rows before and after."""
    stored = spark.table(name)
    before = stored.count()
    if stored.join(erased, key, "left_semi").isEmpty():
        return before, before
    newest = table_versions(spark, name)[-1]
    partitions = [c.name for c in spark.catalog.listColumns(newest) if c.isPartition]
    publish(stored.join(erased, key, "left_anti"), name, partitions)
    return before, spark.table(name).count()


def erase_buyers(spark: SparkSession, buyers: DataFrame, tables: Mapping[str, str]) -> DataFrame:
    """Erase ``buyers`` (``customer_unique_id``) and report ``table_name, rows_before, rows_erased,
    rows_after``.

    ``tables`` gives the stored name of every table of ``ERASED_BY``. Ids compare exactly, and a NULL
    erases nothing. A table without a row to erase is left as it is. The library deletes only versions
    that this process wrote; if others still hold erased rows, everything else is done first and
    ``EarlierVersionsError`` then lists them.
    """
    buyers = buyers.select("customer_unique_id").where("customer_unique_id is not null").distinct()

    def every_version(table: str, *columns: str) -> DataFrame:
        return union_all([spark.table(version).select(*columns)
                          for version in table_versions(spark, tables[table])])

    folder = new_run_folder(spark, "erasure")
    try:
        orders_of(buyers, spark.table(tables[CUSTOMERS]), spark.table(tables[ORDERS])).write.parquet(
            f"{folder}/now")
        orders_of(buyers, every_version(CUSTOMERS, "customer_id", "customer_unique_id"),
                  every_version(ORDERS, "order_id", "customer_id")).write.parquet(f"{folder}/ever")
        keys = {"order_id": spark.read.parquet(f"{folder}/now"), "customer_unique_id": buyers}
        past_keys = keys | {"order_id": spark.read.parquet(f"{folder}/ever")}
        report, remaining = [], []
        for table, key in ERASED_BY.items():
            before, after = _replace(spark, tables[table], key, keys[key])
            report.append((table, before, before - after, after))
        for table, key in ERASED_BY.items():
            for version, state in version_states(spark, tables[table]).items():
                # An unfinished version cannot be read, so it may hold anything.
                if state == CURRENT or (state != UNFINISHED and spark.table(version).join(
                        past_keys[key], key, "left_semi").isEmpty()):
                    continue
                if may_delete(version):
                    delete_version(spark, version)
                else:
                    remaining.append(version)
    finally:  # the keys are personal data too
        files, place = file_system(spark, folder)
        files.delete(place, True)
    if remaining:
        raise EarlierVersionsError(remaining)
    return spark.createDataFrame(
        report, "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint")
