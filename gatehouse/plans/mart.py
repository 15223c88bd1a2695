"""The order-value table ("the mart") and the reports computed from it.

The mart holds one row per delivered order row and matching customer row whose order has
at least one payment, with the order's payment total. It is published partitioned by
purchase year into the warehouse layer, replacing the whole table each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.columns import MONEY_SUM_TYPE, exact_sum, purchase_year, year_month
from gatehouse.operators.relational import (delivered_orders, order_payment_totals,
                                            orders_with_customers, orders_with_payment_totals,
                                            ranked_top)
from gatehouse.operators.sketches import distinct_estimate
from gatehouse.session import new_run_folder, new_run_name
from gatehouse.sources.layers import Lakehouse, publish
from gatehouse.sources.tables import Marketplace

MART_TABLE = "order_customer_value_data"
WAREHOUSE = "warehouse"
MART_COLUMNS = ("order_id", "customer_id", "order_purchase_timestamp", "order_year_month",
                "customer_unique_id", "customer_state", "total_order_value")

# Reference SQL (DuckDB dialect) for the mart over the raw tables.
ORDER_VALUE_MART_SQL = """
WITH totals AS (
  SELECT order_id, CAST(SUM(CAST(payment_value AS DECIMAL(18,6))) AS DOUBLE) AS total_order_value
  FROM order_payments GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.order_purchase_timestamp,
       strftime(o.order_purchase_timestamp, '%Y-%m') AS order_year_month,
       c.customer_unique_id, c.customer_state, t.total_order_value
FROM shop_orders o
JOIN customers c ON o.customer_id = c.customer_id
JOIN totals t ON o.order_id = t.order_id
WHERE o.order_status = 'delivered'
"""


def build_order_value_mart(orders: DataFrame, customers: DataFrame, payments: DataFrame,
                           money_type: str | None = MONEY_SUM_TYPE) -> DataFrame:
    """Delivered orders joined to their customers and to the total of their payments.

    Payments are aggregated before the join (partial and final aggregation around one
    exchange), so the join sees one row per order. The status filter and the column
    selection reach the Parquet scans. Nothing is deduplicated: repeated order or
    customer rows multiply, as an inner join does.
    """
    return mart_from_totals(orders, customers, order_payment_totals(payments, money_type))


def mart_from_totals(orders: DataFrame, customers: DataFrame, totals: DataFrame) -> DataFrame:
    """The mart from orders, customers and already computed per-order payment totals."""
    delivered = delivered_orders(orders).select("order_id", "customer_id",
                                                "order_purchase_timestamp")
    with_customer = orders_with_customers(delivered, customers,
                                          ("customer_unique_id", "customer_state"))
    joined = orders_with_payment_totals(with_customer, totals)
    return joined.select("order_id", "customer_id", "order_purchase_timestamp",
                         year_month("order_purchase_timestamp").alias("order_year_month"),
                         "customer_unique_id", "customer_state", "total_order_value")


def mart_from_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mart as a lazy DataFrame over the raw tables in ``source_dir``."""
    shop = Marketplace(spark, source_dir)
    return build_order_value_mart(shop.orders, shop.customers, shop.payments)


def publish_mart(mart: DataFrame, lake: Lakehouse, layer: str = WAREHOUSE,
                 table: str = MART_TABLE, properties: dict[str, str] | None = None) -> str:
    """Publish the mart partitioned by purchase year, replacing the whole table.

    ``order_year`` is a real column because Spark partitions by columns; rows with a NULL
    purchase time land in the default partition and are kept. Returns the table name.
    """
    spark = mart.sparkSession
    lake.create_layer(spark, layer)
    name = lake.table(layer, table)
    publish(mart.withColumn("order_year", purchase_year("order_purchase_timestamp")), name,
            partition_by=["order_year"], properties=properties)
    return name


def read_mart(spark: SparkSession, name: str) -> DataFrame:
    """The published mart's seven columns."""
    return spark.table(name).select(*MART_COLUMNS)


def run_order_value_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the mart from the raw tables, publish it in a fresh warehouse, read it back."""
    lake = Lakehouse(new_run_folder(spark, "mart"), namespace=new_run_name("mart") + "_")
    name = publish_mart(mart_from_tables(spark, source_dir), lake)
    return read_mart(spark, name)


# ---------------------------------------------------------------- year partitions

YEAR_TOTALS_SQL = """
SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year,
       COUNT(*) AS mart_rows,
       CAST(SUM(CAST(total_order_value AS DECIMAL(18,6))) AS DOUBLE) AS total_value
FROM ({mart}) m GROUP BY 1
""".format(mart=ORDER_VALUE_MART_SQL)


def year_totals(published: DataFrame) -> DataFrame:
    """Rows and order value per partition year of a published mart."""
    return (published.groupBy("order_year")
            .agg(F.count(F.lit(1)).alias("mart_rows"),
                 exact_sum("total_order_value").alias("total_value")))


def run_mart_partition_year_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the mart, then report rows and value per purchase year read back from it."""
    lake = Lakehouse(new_run_folder(spark, "mart"), namespace=new_run_name("mart") + "_")
    name = publish_mart(mart_from_tables(spark, source_dir), lake)
    return year_totals(spark.table(name))


# ---------------------------------------------------------------- reports over the mart

MONTHLY_REVENUE_BY_STATE_SQL = """
SELECT order_year_month, customer_state, COUNT(*) AS mart_rows,
       COUNT(DISTINCT order_id) AS orders, COUNT(DISTINCT customer_unique_id) AS buyers,
       CAST(SUM(CAST(total_order_value AS DECIMAL(18,6))) AS DOUBLE) AS revenue
FROM ({mart}) m GROUP BY 1, 2
""".format(mart=ORDER_VALUE_MART_SQL)


def monthly_revenue_by_state(mart: DataFrame) -> DataFrame:
    """Rows, distinct orders and buyers and revenue per purchase month and state."""
    return (mart.groupBy("order_year_month", "customer_state")
            .agg(F.count(F.lit(1)).alias("mart_rows"),
                 F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer_unique_id").alias("buyers"),
                 exact_sum("total_order_value").alias("revenue")))


def run_monthly_revenue_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue_by_state(mart_from_tables(spark, source_dir))


CUSTOMER_LIFETIME_VALUE_SQL = """
WITH pairs AS (
  SELECT customer_unique_id, order_id, any_value(total_order_value) AS v,
         min(order_purchase_timestamp) AS ts_min, max(order_purchase_timestamp) AS ts_max
  FROM ({mart}) m WHERE customer_unique_id IS NOT NULL GROUP BY 1, 2)
SELECT customer_unique_id, COUNT(*) AS orders,
       CAST(SUM(CAST(v AS DECIMAL(18,6))) AS DOUBLE) AS total_value,
       min(ts_min) AS first_purchase, max(ts_max) AS last_purchase
FROM pairs GROUP BY 1
""".format(mart=ORDER_VALUE_MART_SQL)


def customer_lifetime_value(mart: DataFrame) -> DataFrame:
    """Per buyer: distinct delivered orders, their total value, first and last purchase.

    Each (buyer, order) pair counts once, so a repeated customer row does not double the
    buyer's value. The pair step and the buyer step both group by the buyer first, so
    Spark shuffles once on the buyer for both.
    """
    pairs = (mart.where(F.col("customer_unique_id").isNotNull())
             .groupBy("customer_unique_id", "order_id")
             .agg(F.first("total_order_value", ignorenulls=True).alias("value"),
                  F.min("order_purchase_timestamp").alias("first_ts"),
                  F.max("order_purchase_timestamp").alias("last_ts")))
    return (pairs.groupBy("customer_unique_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 exact_sum("value").alias("total_value"),
                 F.min("first_ts").alias("first_purchase"),
                 F.max("last_ts").alias("last_purchase")))


def run_customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_lifetime_value(mart_from_tables(spark, source_dir))


CUSTOMER_COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_unique_id,
         year(order_purchase_timestamp) * 12 + month(order_purchase_timestamp) - 1 AS m
  FROM ({mart}) x
  WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL),
cohorts AS (SELECT customer_unique_id, min(m) AS c FROM active GROUP BY 1),
counts AS (
  SELECT c, CAST(a.m - c AS INTEGER) AS month_offset, COUNT(*) AS active_buyers
  FROM active a JOIN cohorts USING (customer_unique_id) GROUP BY 1, 2)
SELECT printf('%04d-%02d', c // 12, c % 12 + 1) AS cohort_month, month_offset, active_buyers,
       max(CASE WHEN month_offset = 0 THEN active_buyers END) OVER (PARTITION BY c) AS cohort_size
FROM counts
""".format(mart=ORDER_VALUE_MART_SQL)


def customer_cohort_retention(mart: DataFrame) -> DataFrame:
    """Active buyers per first-purchase cohort and whole months since the cohort month.

    Months are numbered ``year * 12 + month - 1``. A buyer is always active in their
    cohort month, so the cohort size is the count at offset 0.
    """
    month_index = (F.year("order_purchase_timestamp") * 12
                   + F.month("order_purchase_timestamp") - 1)
    active = (mart.where(F.col("customer_unique_id").isNotNull()
                         & F.col("order_purchase_timestamp").isNotNull())
              .select("customer_unique_id", month_index.alias("m"))
              .distinct())
    by_buyer = Window.partitionBy("customer_unique_id")
    offsets = (active.withColumn("c", F.min("m").over(by_buyer))
               .groupBy("c", (F.col("m") - F.col("c")).cast("int").alias("month_offset"))
               .agg(F.count(F.lit(1)).alias("active_buyers")))
    by_cohort = Window.partitionBy("c")
    cohort_month = F.format_string("%04d-%02d", F.floor(F.col("c") / 12).cast("int"),
                                   (F.col("c") % 12 + 1).cast("int"))
    return offsets.select(
        cohort_month.alias("cohort_month"), "month_offset", "active_buyers",
        F.max(F.when(F.col("month_offset") == 0, F.col("active_buyers")))
        .over(by_cohort).alias("cohort_size"))


def run_customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_cohort_retention(mart_from_tables(spark, source_dir))


TOP_CUSTOMERS_BY_STATE_SQL = """
WITH pairs AS (
  SELECT customer_state, customer_unique_id, order_id, any_value(total_order_value) AS v
  FROM ({mart}) m WHERE customer_unique_id IS NOT NULL GROUP BY 1, 2, 3),
buyers AS (
  SELECT customer_state, customer_unique_id,
         coalesce(CAST(SUM(CAST(v AS DECIMAL(18,6))) AS DOUBLE), 0.0) AS value
  FROM pairs GROUP BY 1, 2),
ranked AS (
  SELECT customer_state, CAST(row_number() OVER (PARTITION BY customer_state
         ORDER BY value DESC, customer_unique_id) AS INTEGER) AS rank, customer_unique_id, value
  FROM buyers)
SELECT * FROM ranked WHERE rank <= 10
""".format(mart=ORDER_VALUE_MART_SQL)


def top_customers_by_state(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` buyers of highest delivered order value per state, ranked from 1.

    Ties in value go to the smaller buyer id. The ranking runs on per-buyer sums, and
    Spark limits each window group before and after its shuffle, so a state holding a
    large share of all buyers sends only its local leaders across the network.
    """
    pairs = (mart.where(F.col("customer_unique_id").isNotNull())
             .groupBy("customer_state", "customer_unique_id", "order_id")
             .agg(F.first("total_order_value", ignorenulls=True).alias("v")))
    buyers = (pairs.groupBy("customer_state", "customer_unique_id")
              .agg(F.coalesce(exact_sum("v"), F.lit(0.0)).alias("value")))
    top = ranked_top(buyers, ["customer_state"],
                     [F.col("value").desc(), F.col("customer_unique_id").asc()], n)
    return top.select("customer_state", F.col("rank").cast("int").alias("rank"),
                      "customer_unique_id", "value")


def run_top_customers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_customers_by_state(mart_from_tables(spark, source_dir))


def approx_distinct_buyers_by_month(mart: DataFrame) -> DataFrame:
    """Exact rows and estimated distinct buyers per purchase month, from one sketch pass."""
    return mart.groupBy("order_year_month").agg(
        F.count(F.lit(1)).alias("mart_rows"),
        distinct_estimate("customer_unique_id").alias("approx_buyers"))


def run_approx_distinct_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_buyers_by_month(mart_from_tables(spark, source_dir))


def approx_order_value_percentiles(mart: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of order value per month, from quantile sketches.

    ``percentile_approx`` keeps a bounded summary per group and merges summaries across
    tasks; its rank error is at most ``n / accuracy``, and each result is a data value.
    """
    values = mart.where(F.col("total_order_value").isNotNull())
    qs = F.percentile_approx("total_order_value", [0.5, 0.9, 0.99], accuracy)
    agg = values.groupBy("order_year_month").agg(F.count(F.lit(1)).alias("n_values"),
                                                 qs.alias("q"))
    return agg.select("order_year_month", "n_values",
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def run_approx_order_value_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_value_percentiles(mart_from_tables(spark, source_dir))


# ---------------------------------------------------------------- reconciliation

MART_VALUE_BRIDGE_SQL = """
WITH m AS (
  SELECT order_id, COUNT(*) AS rows, SUM(CAST(total_order_value AS DECIMAL(18,6))) AS value FROM ({mart}) GROUP BY 1),
p AS (SELECT order_id, SUM(CAST(payment_value AS DECIMAL(18,6))) AS value FROM order_payments GROUP BY 1),
o AS (
  SELECT order_id, bool_or(coalesce(order_status = 'delivered', false)) AS delivered,
         bool_or(customer_id IN (SELECT customer_id FROM customers)) AS known
  FROM shop_orders GROUP BY 1),
ids AS (SELECT order_id FROM o UNION SELECT order_id FROM p),
r AS (
  SELECT CASE WHEN o.order_id IS NULL THEN 'order_unknown' WHEN NOT delivered THEN 'not_delivered'
              WHEN known IS NOT TRUE THEN 'customer_unknown' WHEN p.order_id IS NULL THEN 'payment_missing'
              WHEN m.rows = 1 THEN 'counted_once' ELSE 'counted_repeatedly' END AS reason,
         coalesce(m.rows, 0) AS rows, p.value AS paid, m.value AS mart
  FROM ids LEFT JOIN o USING (order_id) LEFT JOIN p USING (order_id) LEFT JOIN m USING (order_id))
SELECT reason, COUNT(*) AS orders, CAST(SUM(rows) AS BIGINT) AS mart_rows,
       CAST(coalesce(SUM(paid), 0) AS DOUBLE) AS paid_value, CAST(coalesce(SUM(mart), 0) AS DOUBLE) AS mart_value
FROM r GROUP BY 1
""".format(mart=ORDER_VALUE_MART_SQL)


def mart_value_bridge(mart: DataFrame, orders: DataFrame, customers: DataFrame,
                      payments: DataFrame) -> DataFrame:
    """Account for every order's payments: which reach the mart, how often, and why others do not.

    Each order id of the orders or payments gets the first reason that fits, so the paid values add up
    to all payments and the mart values to the whole mart. The three tables are summed up by order on
    their own and brought together by one grouping, which an order that only one of them holds passes
    too.
    """
    known = customers.select(F.col("customer_id").alias("known_id")).distinct()
    sides = {
        "delivered": orders.select("order_id", "order_status", "customer_id")
        .join(known, F.col("customer_id") == F.col("known_id"), "left")
        .select("order_id", F.coalesce(F.col("order_status") == "delivered", F.lit(False)).alias("delivered"),
                F.col("known_id").isNotNull().alias("known")),
        "paid": payments.select("order_id", F.col("payment_value").cast(MONEY_SUM_TYPE).alias("paid"),
                                F.lit(1).alias("payments")),
        "mart": mart.select("order_id", F.col("total_order_value").cast(MONEY_SUM_TYPE).alias("mart"),
                            F.lit(1).alias("rows")),
    }
    stacked = sides["delivered"].unionByName(sides["paid"], allowMissingColumns=True).unionByName(
        sides["mart"], allowMissingColumns=True)
    by_order = stacked.groupBy("order_id").agg(
        F.max("delivered").alias("delivered"), F.max("known").alias("known"), F.sum("paid").alias("paid"),
        F.count("payments").alias("payments"), F.sum("mart").alias("mart"), F.count("rows").alias("rows"))
    reason = (F.when(F.col("delivered").isNull(), "order_unknown").when(~F.col("delivered"), "not_delivered")
              .when(~F.col("known"), "customer_unknown").when(F.col("payments") == 0, "payment_missing")
              .when(F.col("rows") == 1, "counted_once").otherwise("counted_repeatedly"))
    return by_order.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("rows").alias("mart_rows"),
        F.coalesce(F.sum("paid").cast("double"), F.lit(0.0)).alias("paid_value"),
        F.coalesce(F.sum("mart").cast("double"), F.lit(0.0)).alias("mart_value"))


def run_mart_value_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return mart_value_bridge(mart_from_tables(spark, source_dir), shop.orders, shop.customers, shop.payments)
