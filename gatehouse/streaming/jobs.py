"""Streaming jobs over arriving marketplace rows.

Each ``start_*`` function takes a streaming DataFrame and folders for its checkpoint and
output, processes everything available (``availableNow``) and returns the finished query;
run it again with the same folders to resume. Aggregates keep no watermark: rows may
arrive arbitrarily late and must still count, so state holds one entry per key.
"""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (DateType, DecimalType, LongType, StringType, StructField,
                               StructType)

from gatehouse.functions.columns import MONEY_SUM_TYPE, purchase_year
from gatehouse.operators.checks import (SUITE_COLUMNS, DistinctValuesInSet, RowCountBetween,
                                        Suite, ValuesUnique)
from gatehouse.operators.relational import union_all
from gatehouse.plans.mart import MART_TABLE, mart_from_totals
from gatehouse.session import bounded_state_partitions, ensure_checkpoint_dir
from gatehouse.sources.layers import publish_parts, table_property
from gatehouse.streaming.changelog import (batch_writer, compact, last_batch, latest_state,
                                          read_changelog)


def _run(query_writer, checkpoint: str, trigger_once: bool = True,
         starting: AbstractContextManager | None = None) -> StreamingQuery:
    """Start a stream, inside ``starting`` if given, and wait for it if it is to end."""
    writer = query_writer.option("checkpointLocation", checkpoint)
    if trigger_once:
        writer = writer.trigger(availableNow=True)
    with starting or nullcontext():
        query = writer.start()
    if trigger_once:
        query.awaitTermination()
    return query


def _run_aggregate(state: DataFrame, changelog: str, checkpoint: str,
                   trigger_once: bool) -> StreamingQuery:
    """Keep an aggregate of a stream up to date, logging the rows that each batch changes."""
    return _run(state.writeStream.outputMode("update").foreachBatch(batch_writer(changelog)),
                checkpoint, trigger_once, bounded_state_partitions(state.sparkSession))


def start_file_landing(stream: DataFrame, target_path: str, checkpoint: str,
                       trigger_once: bool = True) -> StreamingQuery:
    """Append arriving rows to a Parquet dataset, each source file's rows exactly once.

    The file sink commits each batch in its metadata log together with the checkpoint's
    record of source files, so a restart neither skips nor repeats a file.
    """
    return _run(stream.writeStream.format("parquet").option("path", target_path)
                .outputMode("append"), checkpoint, trigger_once)


# ---------------------------------------------------------------- payment totals

TOTALS_STATE = StructType([
    StructField("order_id", StringType()),
    StructField("total", DecimalType(28, 6)),
    StructField("payment_rows", LongType()),
])


def start_payment_totals(payments: DataFrame, changelog: str, checkpoint: str,
                         trigger_once: bool = True) -> StreamingQuery:
    """Keep each order's exact payment total and row count as payments arrive."""
    totals = payments.groupBy("order_id").agg(
        F.sum(F.col("payment_value").cast(MONEY_SUM_TYPE)).alias("total"),
        F.count(F.lit(1)).alias("payment_rows"))
    return _run_aggregate(totals, changelog, checkpoint, trigger_once)


def compact_payment_totals(spark: SparkSession, changelog: str) -> int:
    """Snapshot the totals so later reads skip the batches before it."""
    return compact(spark, changelog, TOTALS_STATE, ["order_id"])


def current_payment_totals(spark: SparkSession, changelog: str) -> DataFrame:
    """Totals as of the last processed batch: order_id, total_order_value, payment_rows."""
    state = latest_state(spark, changelog, TOTALS_STATE, ["order_id"])
    return state.select("order_id", F.col("total").cast("double").alias("total_order_value"),
                        "payment_rows")


# ---------------------------------------------------------------- daily orders

DAILY_STATE = StructType([StructField("purchase_date", DateType()),
                          StructField("orders", LongType())])


def start_daily_orders(orders: DataFrame, changelog: str, checkpoint: str,
                       trigger_once: bool = True) -> StreamingQuery:
    """Distinct orders per purchase day; a late row still counts in its own day."""
    days = (orders.select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date"))
            .where(F.col("purchase_date").isNotNull())
            .dropDuplicates(["order_id", "purchase_date"])
            .groupBy("purchase_date").agg(F.count(F.lit(1)).alias("orders")))
    return _run_aggregate(days, changelog, checkpoint, trigger_once)


def current_daily_orders(spark: SparkSession, changelog: str) -> DataFrame:
    """Distinct orders per purchase day as of the last processed batch."""
    return latest_state(spark, changelog, DAILY_STATE, ["purchase_date"])


# ---------------------------------------------------------------- suite monitor

KEY_COUNT_STATE = StructType([StructField("key", StringType()),
                              StructField("value", StringType()),
                              StructField("n", LongType())])


def start_key_value_counts(rows: DataFrame, key: str, value: str, changelog: str,
                           checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Running row counts per (key, value) pair: the state behind a streaming suite."""
    counts = (rows.groupBy(F.col(key).alias("key"), F.col(value).alias("value"))
              .agg(F.count(F.lit(1)).alias("n")))
    return _run_aggregate(counts, changelog, checkpoint, trigger_once)


def suite_from_key_value_counts(spark: SparkSession, changelog: str, table: str,
                                suite: Suite) -> DataFrame:
    """Suite rows over all rows received so far, from running (key, value) counts.

    Supports the checks a key-and-value state can answer: row count, uniqueness of the
    key, and value sets on the value column. Results equal those of the batch suite on
    the same rows. Counts are summed per key first (carrying the value-set tallies), then
    once more into a single row, so no step holds more than one key's state.
    """
    state = latest_state(spark, changelog, KEY_COUNT_STATE, ["key", "value"])
    value = F.col("value")
    sets = {i: list(c.values) for i, c in enumerate(suite.checks)
            if isinstance(c, DistinctValuesInSet)}
    for i, check in enumerate(suite.checks):
        if not isinstance(check, (RowCountBetween, ValuesUnique, DistinctValuesInSet)):
            raise ValueError(f"unsupported streaming check {check}")
    per_key = state.groupBy("key").agg(
        F.sum("n").alias("k"),
        F.sum(F.when(value.isNotNull(), F.col("n")).otherwise(0)).alias("v_nn"),
        *[F.sum(F.when(value.isNotNull() & ~value.isin(vals), F.col("n")).otherwise(0))
          .alias(f"bad_{i}") for i, vals in sets.items()])
    present = F.col("key").isNotNull()
    totals = per_key.agg(
        F.coalesce(F.sum("k"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(present, F.col("k"))), F.lit(0)).alias("key_nn"),
        F.coalesce(F.sum(F.when(present & (F.col("k") > 1), F.col("k"))), F.lit(0)).alias("dup"),
        F.coalesce(F.sum("v_nn"), F.lit(0)).alias("val_nn"),
        *[F.coalesce(F.sum(f"bad_{i}"), F.lit(0)).alias(f"bad_{i}") for i in sets])
    rows = []
    for i, check in enumerate(suite.checks):
        observed = unexpected = nonnull = None
        if isinstance(check, RowCountBetween):
            success = F.lit(True)
            if check.min_value is not None:
                success = success & (F.col("rows") >= check.min_value)
            if check.max_value is not None:
                success = success & (F.col("rows") <= check.max_value)
            observed = F.col("rows")
        elif isinstance(check, ValuesUnique):
            unexpected, nonnull = F.col("dup"), F.col("key_nn")
            success = unexpected == 0
        else:
            unexpected, nonnull = F.col(f"bad_{i}"), F.col("val_nn")
            success = unexpected == 0
        percent = (F.try_divide(unexpected.cast("double") * 100.0, nonnull.cast("double"))
                   if unexpected is not None else F.lit(None).cast("double"))
        rows.append(F.struct(
            F.lit(suite.name).alias("suite"), F.lit(i + 1).alias("check_index"),
            F.lit(table).alias("table_name"), F.lit(check.check_type).alias("check_type"),
            F.lit(check.column).cast("string").alias("column_name"),
            success.alias("success"),
            (observed if observed is not None else F.lit(None)).cast("double")
            .alias("observed_value"),
            F.col("rows").cast("bigint").alias("element_count"),
            (unexpected if unexpected is not None else F.lit(None)).cast("bigint")
            .alias("unexpected_count"),
            percent.alias("unexpected_percent"),
            F.lit(True).alias("suite_success")))
    exploded = totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    verdict = F.min(F.col("success").cast("int")).over(Window.partitionBy("suite"))
    return exploded.withColumn("suite_success", verdict.cast("boolean")).select(*SUITE_COLUMNS)


# ---------------------------------------------------------------- order-value table

ORDERS_MARK = "gatehouse.refresh.orders_batch"
CUSTOMERS_MARK = "gatehouse.refresh.customers_batch"
TOTALS_MARK = "gatehouse.refresh.totals_batch"


def start_row_log(rows: DataFrame, log: str, checkpoint: str, trigger_once: bool = True) -> StreamingQuery:
    """Keep arriving rows under the id of the batch that brought them, each row once."""
    return _run(rows.writeStream.foreachBatch(batch_writer(log)), checkpoint, trigger_once)


def refresh_mart(spark: SparkSession, orders_log: str, customers_log: str,
                 totals_changelog: str, orders_schema: StructType,
                 customers_schema: StructType, lake, layer: str = "warehouse") -> str:
    """Bring the order-value table up to date with logged orders and customers and live totals.

    Orders and customers are logged by ``start_row_log``; payment totals come from the state of
    ``start_payment_totals``, so a late payment updates its order's total. After the first build,
    only orders touched since the previous refresh are rebuilt: orders of later batches, orders of
    customers of later batches, and orders whose totals changed in later batches. Only the purchase
    years that hold such orders are written again. Batch ids mark the progress; they are stored on
    the published table in the switch that shows the new rows, so a refresh that stops halfway is
    simply done again.
    """
    name = lake.table(layer, MART_TABLE)
    marks = {ORDERS_MARK: last_batch(spark, orders_log), CUSTOMERS_MARK: last_batch(spark, customers_log),
             TOTALS_MARK: last_batch(spark, totals_changelog)}
    previous = {key: table_property(spark, name, key) for key in marks}
    orders = read_changelog(spark, orders_log, orders_schema)
    customers = read_changelog(spark, customers_log, customers_schema).drop("batch_id")
    totals = current_payment_totals(spark, totals_changelog)
    properties = {key: str(batch) for key, batch in marks.items()}
    year = purchase_year("order_purchase_timestamp")
    if any(value is None for value in previous.values()):
        lake.create_layer(spark, layer)
        mart = mart_from_totals(orders.drop("batch_id"), customers, totals)
        publish_parts(mart.withColumn("order_year", year), name, "order_year", properties=properties)
        return name
    orders_done, customers_done, totals_done = (int(previous[key]) for key in marks)
    new_customers = (read_changelog(spark, customers_log, customers_schema, after=customers_done)
                     .select("customer_id").distinct())
    touched = union_all([
        orders.where(F.col("batch_id") > orders_done).select("order_id"),
        orders.join(new_customers, "customer_id", "left_semi").select("order_id"),
        read_changelog(spark, totals_changelog, TOTALS_STATE, after=totals_done).select("order_id"),
    ]).distinct()
    ensure_checkpoint_dir(spark)
    touched = touched.checkpoint()
    published = spark.table(name)
    rebuilt = mart_from_totals(orders.drop("batch_id").join(touched, "order_id", "left_semi"), customers,
                               totals.join(touched, "order_id", "left_semi")).withColumn("order_year", year)
    rebuilt = rebuilt.checkpoint()
    years = [row[0] for row in published.join(touched, "order_id", "left_semi").select("order_year")
             .union(rebuilt.select("order_year")).distinct().collect()]
    in_years = reduce(or_, [F.col("order_year").eqNullSafe(F.lit(y)) for y in years], F.lit(False))
    kept = published.where(in_years).join(touched, "order_id", "left_anti")
    publish_parts(kept.unionByName(rebuilt), name, "order_year", years, properties)
    return name


def advance_order_value_mart(spark: SparkSession, orders: DataFrame, customers: DataFrame,
                             payments: DataFrame, folder: str, lake,
                             layer: str = "warehouse") -> str:
    """Process everything that has arrived on the three streams, then refresh the mart.

    ``folder`` holds the logged rows, payment totals and the three checkpoints; calling
    this again with the same folder resumes each stream where it stopped. Returns the
    published mart's name.
    """
    base = folder.rstrip("/")
    start_row_log(orders, f"{base}/orders/log", f"{base}/orders/progress")
    start_row_log(customers, f"{base}/customers/log", f"{base}/customers/progress")
    start_payment_totals(payments, f"{base}/payments/totals", f"{base}/payments/progress")
    return refresh_mart(spark, f"{base}/orders/log", f"{base}/customers/log",
                        f"{base}/payments/totals", orders.schema, customers.schema, lake, layer)
