"""Reports over the raw marketplace tables: orders, payments, lines, products and reviews.

Every report is a declarative DataFrame plan. Aggregations run partial then final, so a
hot key (one seller holds about a tenth of all lines) is combined map-side before the
shuffle; top-n lists limit each group before and after their shuffle; small fixed
dimension tables are the only ones broadcast by hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.columns import exact_sum, year_month
from gatehouse.operators.relational import (delivered_orders, distinct_lines,
                                            order_payment_totals, orders_with_customers,
                                            orders_with_payment_totals, ranked_top, with_purchase_period)
from gatehouse.session import new_run_folder, new_run_name
from gatehouse.sources.layers import Lakehouse, publish
from gatehouse.sources.tables import Marketplace

DELIVERED_ORDERS_SQL = "SELECT * FROM shop_orders WHERE order_status = 'delivered'"


def run_delivered_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivered_orders(Marketplace(spark, source_dir).orders)


ORDERS_WITH_CUSTOMERS_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
       c.customer_unique_id, c.customer_city, c.customer_state
FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
"""


def run_orders_with_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    orders = shop.orders.select("order_id", "customer_id", "order_status",
                                "order_purchase_timestamp")
    return orders_with_customers(orders, shop.customers).select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "customer_unique_id", "customer_city", "customer_state")


ORDER_PAYMENT_TOTALS_SQL = """
SELECT order_id, CAST(SUM(CAST(payment_value AS DECIMAL(18,6))) AS DOUBLE) AS total_order_value,
       COUNT(*) AS payment_rows
FROM order_payments GROUP BY order_id
"""


def run_order_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_payment_totals(Marketplace(spark, source_dir).payments)


PURCHASE_YEAR_MONTH_SQL = """
SELECT order_id, order_purchase_timestamp,
       strftime(order_purchase_timestamp, '%Y-%m') AS order_year_month,
       CAST(year(order_purchase_timestamp) AS INTEGER) AS order_year
FROM shop_orders
"""


def run_purchase_year_month(spark: SparkSession, source_dir: str) -> DataFrame:
    orders = Marketplace(spark, source_dir).orders.select("order_id", "order_purchase_timestamp")
    return with_purchase_period(orders)


ORDERS_WITH_PAYMENT_TOTALS_SQL = """
SELECT o.order_id, o.customer_id, o.order_status, t.total_order_value
FROM shop_orders o JOIN ({totals}) t ON o.order_id = t.order_id
""".format(totals=ORDER_PAYMENT_TOTALS_SQL)


def run_orders_with_payment_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    orders = shop.orders.select("order_id", "customer_id", "order_status")
    return orders_with_payment_totals(orders, order_payment_totals(shop.payments))


# ---------------------------------------------------------------- payments and orders

PAYMENT_MIX_SQL = """
SELECT payment_type, payment_installments, COUNT(*) AS payments,
       COUNT(DISTINCT order_id) AS orders,
       CAST(SUM(CAST(payment_value AS DECIMAL(18,6))) AS DOUBLE) AS value
FROM order_payments GROUP BY 1, 2
"""


def payment_mix(payments: DataFrame) -> DataFrame:
    """Rows, distinct orders and value per payment type and number of installments."""
    return (payments.groupBy("payment_type", "payment_installments")
            .agg(F.count(F.lit(1)).alias("payments"),
                 F.count_distinct("order_id").alias("orders"),
                 exact_sum("payment_value").alias("value")))


def run_payment_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_mix(Marketplace(spark, source_dir).payments)


def fractional_days(start: str, end: str) -> F.Column:
    """``end - start`` in days, with fractions, for wall-clock timestamps.

    The difference of two such timestamps does not depend on the session's time zone.
    """
    seconds = (F.col(end) - F.col(start)).cast("interval second").cast("decimal(18,6)")
    return seconds.cast("double") / F.lit(86_400.0)


DELIVERY_PERFORMANCE_BY_STATE_SQL = """
WITH o AS (
  SELECT DISTINCT * FROM shop_orders
  WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
    AND order_delivered_customer_date IS NOT NULL),
c AS (SELECT DISTINCT customer_id, customer_state FROM customers)
SELECT c.customer_state, COUNT(DISTINCT o.order_id) AS orders,
       AVG(date_diff('microsecond', o.order_purchase_timestamp,
                     o.order_delivered_customer_date) / 86400000000.0) AS avg_delivery_days,
       CAST(SUM(CASE WHEN o.order_estimated_delivery_date IS NOT NULL
                      AND o.order_delivered_customer_date > o.order_estimated_delivery_date
                THEN 1 ELSE 0 END) AS DOUBLE)
         / NULLIF(SUM(CASE WHEN o.order_estimated_delivery_date IS NOT NULL THEN 1 ELSE 0 END), 0)
         AS late_share
FROM o JOIN c ON o.customer_id = c.customer_id
GROUP BY 1
"""


def delivery_performance_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Delivered orders, mean days to delivery and late share per customer state."""
    done = (delivered_orders(orders)
            .where(F.col("order_purchase_timestamp").isNotNull()
                   & F.col("order_delivered_customer_date").isNotNull())
            .distinct())
    states = customers.select("customer_id", "customer_state").distinct()
    has_estimate = F.col("order_estimated_delivery_date").isNotNull()
    late = has_estimate & (F.col("order_delivered_customer_date")
                           > F.col("order_estimated_delivery_date"))
    return (done.join(states, "customer_id")
            .groupBy("customer_state")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.avg(fractional_days("order_purchase_timestamp",
                                       "order_delivered_customer_date")).alias("avg_delivery_days"),
                 F.try_divide(F.count_if(late).cast("double"),
                              F.count_if(has_estimate).cast("double")).alias("late_share")))


def run_delivery_performance_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return delivery_performance_by_state(shop.orders, shop.customers)


ORDER_STATUS_BY_MONTH_SQL = """
SELECT strftime(order_purchase_timestamp, '%Y-%m') AS order_year_month, order_status,
       COUNT(DISTINCT order_id) AS orders, COUNT(*) AS order_rows
FROM shop_orders GROUP BY 1, 2
"""


def order_status_by_month(orders: DataFrame) -> DataFrame:
    """Distinct orders and rows per purchase month and raw status."""
    return (orders.groupBy(year_month("order_purchase_timestamp").alias("order_year_month"),
                           "order_status")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("order_rows")))


def run_order_status_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_status_by_month(Marketplace(spark, source_dir).orders)


SAMPLE_FRACTIONS = {"delivered": 0.01}


def sample_orders_by_status(orders: DataFrame, fractions: dict[str, float] | None = None,
                            default_fraction: float = 1.0, seed: int = 42) -> DataFrame:
    """Bernoulli sample with a keep probability per status; unlisted statuses use the default.

    Each row is kept independently; exact repeats are numbered and drawn one by one. The draw
    is a hash of the seed, the row and that number, so the same rows and seed give the same
    sample however the table is stored or read.
    """
    fractions = SAMPLE_FRACTIONS if fractions is None else fractions
    probability = F.lit(default_fraction)
    for status, fraction in fractions.items():
        probability = F.when(F.col("order_status") == F.lit(status),
                             F.lit(fraction)).otherwise(probability)
    copies = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).cast("int").alias("__n"))
    numbered = copies.withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__n"))))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("__copy"), *[F.col(c) for c in orders.columns]),
                  F.lit(1 << 40)) / F.lit(float(1 << 40))
    return numbered.where(draw < probability).select(*orders.columns)


def run_sample_orders_by_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return sample_orders_by_status(Marketplace(spark, source_dir).orders)


# Lifecycle rules: name, earlier timestamp column, later timestamp column. A row breaks a
# rule when both are present and the later one is strictly before the earlier one.
TIMESTAMP_RULES = (
    ("approved_before_purchase", "order_purchase_timestamp", "order_approved_at"),
    ("carrier_before_approval", "order_approved_at", "order_delivered_carrier_date"),
    ("delivered_before_carrier", "order_delivered_carrier_date", "order_delivered_customer_date"),
    ("delivered_before_purchase", "order_purchase_timestamp", "order_delivered_customer_date"),
)

TIMESTAMP_ORDER_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{rule}' AS rule,
       COUNT(*) FILTER (WHERE {first} IS NOT NULL AND {then} IS NOT NULL) AS checked_rows,
       COUNT(*) FILTER (WHERE {then} < {first}) AS violating_rows,
       COUNT(DISTINCT CASE WHEN {then} < {first} THEN order_id END) AS violating_orders
FROM shop_orders""" for rule, first, then in TIMESTAMP_RULES)


def timestamp_order_violations(orders: DataFrame) -> DataFrame:
    """Rows checked and rows and distinct orders breaking each lifecycle rule.

    Row counts come from one aggregate over the table; distinct orders are counted only
    among breaking rows, exploded to one (rule, order) pair each.
    """
    counts = []
    for rule, first, then in TIMESTAMP_RULES:
        both = F.col(first).isNotNull() & F.col(then).isNotNull()
        counts += [F.count_if(both).alias(f"{rule}__checked"),
                   F.count_if(F.col(then) < F.col(first)).alias(f"{rule}__violating")]
    totals = orders.agg(*counts)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.col(f"{rule}__checked").alias("checked_rows"),
                 F.col(f"{rule}__violating").alias("violating_rows"))
        for rule, _, _ in TIMESTAMP_RULES]))
    per_rule = totals.select(stacked.alias("r")).select("r.*")
    breaking = F.filter(F.array(*[
        F.when(F.col(then) < F.col(first), F.lit(rule)) for rule, first, then in TIMESTAMP_RULES]),
        lambda x: x.isNotNull())
    violators = (orders.select("order_id", F.explode(breaking).alias("rule"))
                 .groupBy("rule").agg(F.count_distinct("order_id").alias("violating_orders")))
    return (per_rule.join(violators, "rule", "left")
            .select("rule", "checked_rows", "violating_rows",
                    F.coalesce("violating_orders", F.lit(0)).cast("bigint")
                    .alias("violating_orders")))


def run_timestamp_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return timestamp_order_violations(Marketplace(spark, source_dir).orders)


# ---------------------------------------------------------------- lines, sellers, products

SELLER_REVENUE_BY_MONTH_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items),
o AS (SELECT DISTINCT order_id, strftime(order_purchase_timestamp, '%Y-%m') AS ym FROM shop_orders)
SELECT l.seller_id, o.ym AS order_year_month, COUNT(*) AS lines,
       COUNT(DISTINCT l.order_id) AS orders,
       CAST(SUM(CAST(l.price AS DECIMAL(18,6))) AS DOUBLE) AS revenue,
       CAST(SUM(CAST(l.freight_value AS DECIMAL(18,6))) AS DOUBLE) AS freight
FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2
"""


def seller_revenue_by_month(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct lines, orders, item revenue and freight per seller and purchase month."""
    lines = distinct_lines(items, "seller_id", "price", "freight_value")
    months = orders.select("order_id", year_month("order_purchase_timestamp")
                           .alias("order_year_month")).distinct()
    return (lines.join(months, "order_id")
            .groupBy("seller_id", "order_year_month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 exact_sum("price").alias("revenue"),
                 exact_sum("freight_value").alias("freight")))


def run_seller_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return seller_revenue_by_month(shop.items, shop.orders)


def categorised_lines(items: DataFrame, products: DataFrame,
                      category_names: DataFrame) -> DataFrame:
    """Distinct lines with their product's category and its English name (NULL if none).

    Product ids and category names are unique, so the joins add no rows.
    """
    names = category_names.select(
        "product_category_name",
        F.col("product_category_name_english").alias("category_english"))
    return (distinct_lines(items, "product_id", "price")
            .join(products.select("product_id", "product_category_name"), "product_id", "left")
            .join(names, "product_category_name", "left"))


CATEGORY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items)
SELECT p.product_category_name, n.product_category_name_english AS category_english,
       COUNT(*) AS lines, COUNT(DISTINCT l.order_id) AS orders,
       CAST(SUM(CAST(l.price AS DECIMAL(18,6))) AS DOUBLE) AS revenue
FROM l LEFT JOIN products p ON l.product_id = p.product_id
LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
GROUP BY 1, 2
"""


def category_revenue(items: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Distinct lines, orders and item revenue per product category."""
    return (categorised_lines(items, products, category_names)
            .groupBy("product_category_name", "category_english")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_distinct("order_id").alias("orders"),
                 exact_sum("price").alias("revenue")))


def run_category_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return category_revenue(shop.items, shop.products, shop.category_names)


TOP_PRODUCTS_BY_CATEGORY_SQL = """
WITH po AS (
  SELECT i.product_id, p.product_category_name, COUNT(DISTINCT i.order_id) AS orders
  FROM order_items i JOIN products p ON i.product_id = p.product_id GROUP BY 1, 2),
r AS (
  SELECT product_category_name, CAST(row_number() OVER (PARTITION BY product_category_name
         ORDER BY orders DESC, product_id) AS INTEGER) AS rank, product_id, orders FROM po)
SELECT * FROM r WHERE rank <= 5
"""


def top_products_by_category(items: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` products in the most distinct orders per category, ties by product id."""
    per_product = (items.groupBy("product_id")
                   .agg(F.count_distinct("order_id").alias("orders"))
                   .join(products.select("product_id", "product_category_name"), "product_id"))
    top = ranked_top(per_product, ["product_category_name"],
                     [F.col("orders").desc(), F.col("product_id").asc()], n)
    return top.select("product_category_name", F.col("rank").cast("int").alias("rank"),
                      "product_id", "orders")


def run_top_products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return top_products_by_category(shop.items, shop.products)


def approx_top_sellers(items: DataFrame, n: int = 20) -> DataFrame:
    """Sellers with the most order lines, ranked, with their line counts.

    Counts are exact, which meets any error bound: each task pre-aggregates its lines per
    seller, so only one row per seller and task crosses the network even when one seller
    holds a large share of all lines. The top ``n`` are then picked from the per-seller
    counts.
    """
    counts = items.groupBy("seller_id").agg(F.count(F.lit(1)).alias("approx_lines"))
    top = counts.orderBy(F.col("approx_lines").desc(), F.col("seller_id").asc()).limit(n)
    order = Window.orderBy(F.col("approx_lines").desc(), F.col("seller_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("rank"),
                      "seller_id", "approx_lines")


def run_approx_top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_sellers(Marketplace(spark, source_dir).items)


# ---------------------------------------------------------------- reviews and reconciliation

REVIEW_SCORE_BY_SELLER_SQL = """
WITH s AS (SELECT DISTINCT seller_id, order_id FROM order_items),
r AS (SELECT DISTINCT order_id, review_id, review_score FROM order_reviews)
SELECT s.seller_id, COUNT(DISTINCT s.order_id) AS reviewed_orders, COUNT(*) AS reviews,
       AVG(r.review_score) AS avg_score,
       AVG(CASE WHEN r.review_score IN (1, 2) THEN 1.0 ELSE 0.0 END) AS low_share
FROM s JOIN r ON s.order_id = r.order_id GROUP BY 1
"""


def review_score_by_seller(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed orders, reviews, mean score and share of 1-2 scores per seller."""
    pairs = items.select("seller_id", "order_id").repartition("order_id").distinct()
    scored = reviews.select("order_id", "review_id", "review_score").distinct()
    low = F.when(F.col("review_score").isin(1, 2), 1.0).otherwise(0.0)
    return (pairs.join(scored, "order_id")
            .groupBy("seller_id")
            .agg(F.count_distinct("order_id").alias("reviewed_orders"),
                 F.count(F.lit(1)).alias("reviews"),
                 F.avg(F.col("review_score").cast("double")).alias("avg_score"),
                 F.avg(low).alias("low_share")))


def run_review_score_by_seller(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return review_score_by_seller(shop.items, shop.reviews)


PAYMENT_ITEM_RECONCILIATION_SQL = """
WITH p AS (SELECT order_id, CAST(SUM(CAST(payment_value AS DECIMAL(18,6))) AS DOUBLE) AS paid
           FROM order_payments GROUP BY 1),
b AS (SELECT order_id,
             CAST(SUM(CAST(coalesce(price, 0) + freight_value AS DECIMAL(18,6))) AS DOUBLE) AS billed
      FROM (SELECT DISTINCT * FROM order_items) GROUP BY 1)
SELECT coalesce(p.order_id, b.order_id) AS order_id, p.paid, b.billed, p.paid - b.billed AS difference
FROM p FULL OUTER JOIN b ON p.order_id = b.order_id
"""


def payment_item_reconciliation(payments: DataFrame, items: DataFrame) -> DataFrame:
    """Per order: what was paid, what its distinct lines billed, and the difference."""
    paid = payments.groupBy("order_id").agg(exact_sum("payment_value").alias("paid"))
    billed = (distinct_lines(items, "price", "freight_value").groupBy("order_id")
              .agg(exact_sum(F.coalesce("price", F.lit(0.0)) + F.col("freight_value"))
                   .alias("billed")))
    return (paid.join(billed, "order_id", "full")
            .select("order_id", "paid", "billed",
                    (F.col("paid") - F.col("billed")).alias("difference")))


def run_payment_item_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return payment_item_reconciliation(shop.payments, shop.items)


# ---------------------------------------------------------------- line-level fact table

FACT_TABLE = "order_items_fact"
FACT_COLUMNS = ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
                "order_status", "order_purchase_timestamp", "customer_unique_id",
                "customer_state", "product_category_name", "category_english", "seller_state")

ORDER_ITEMS_FACT_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items),
o AS (SELECT DISTINCT order_id, customer_id, order_status, order_purchase_timestamp FROM shop_orders),
c AS (SELECT DISTINCT * FROM customers)
SELECT l.order_id, l.order_item_id, l.product_id, l.seller_id, l.price, l.freight_value,
       o.order_status, o.order_purchase_timestamp, c.customer_unique_id, c.customer_state,
       p.product_category_name, n.product_category_name_english AS category_english,
       s.seller_state
FROM l JOIN o ON l.order_id = o.order_id
LEFT JOIN c ON o.customer_id = c.customer_id
LEFT JOIN products p ON l.product_id = p.product_id
LEFT JOIN category_names n ON p.product_category_name = n.product_category_name
LEFT JOIN sellers s ON l.seller_id = s.seller_id
"""


def order_items_fact(items: DataFrame, orders: DataFrame, customers: DataFrame,
                     products: DataFrame, category_names: DataFrame,
                     sellers: DataFrame) -> DataFrame:
    """Distinct lines of known orders with order, customer, category and seller attributes.

    Lines are joined to their orders first, so lines of unknown orders are dropped before
    the outer joins that attach attributes.
    """
    order_rows = orders.select("order_id", "customer_id", "order_status",
                               "order_purchase_timestamp").distinct()
    buyers = customers.distinct().select("customer_id", "customer_unique_id", "customer_state")
    names = category_names.select(
        "product_category_name",
        F.col("product_category_name_english").alias("category_english"))
    lines = distinct_lines(items, "product_id", "seller_id", "price", "freight_value")
    return (lines.join(order_rows, "order_id")
            .join(products.select("product_id", "product_category_name"), "product_id", "left")
            .join(names, "product_category_name", "left")
            .join(buyers, "customer_id", "left")
            .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .select(*FACT_COLUMNS))


def run_order_items_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table, publish it partitioned by purchase year, read it back."""
    shop = Marketplace(spark, source_dir)
    fact = order_items_fact(shop.items, shop.orders, shop.customers, shop.products,
                            shop.category_names, shop.sellers)
    lake = Lakehouse(new_run_folder(spark, "fact"), namespace=new_run_name("fact") + "_")
    lake.create_layer(spark, "warehouse")
    name = lake.table("warehouse", FACT_TABLE)
    publish(fact.withColumn("order_year", F.year("order_purchase_timestamp")), name,
            partition_by=["order_year"])
    return spark.table(name).select(*FACT_COLUMNS)


# ---------------------------------------------------------------- seller hand-off

SELLER_LATE_SHIPMENTS_SQL = """
WITH l AS (SELECT DISTINCT order_id, order_item_id, seller_id, shipping_limit_date FROM order_items),
o AS (SELECT DISTINCT order_id, order_delivered_carrier_date FROM shop_orders)
SELECT l.seller_id, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE o.order_delivered_carrier_date IS NOT NULL
                        AND l.shipping_limit_date IS NOT NULL) AS handed_over,
       COUNT(*) FILTER (WHERE o.order_delivered_carrier_date > l.shipping_limit_date) AS late_lines,
       CAST(COUNT(*) FILTER (WHERE o.order_delivered_carrier_date > l.shipping_limit_date) AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE o.order_delivered_carrier_date IS NOT NULL
                                   AND l.shipping_limit_date IS NOT NULL), 0) AS late_share
FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1
"""


def seller_late_shipments(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per seller: lines, lines handed to the carrier, and how many after their limit.

    A line is late when its order reached the carrier after the line's shipping limit.
    Lines are distinct (order, line number, seller, limit) records of known orders; the
    share is over lines with both dates, NULL when there are none.
    """
    lines = distinct_lines(items, "seller_id", "shipping_limit_date")
    handoff = orders.select("order_id", "order_delivered_carrier_date").distinct()
    both = (F.col("order_delivered_carrier_date").isNotNull()
            & F.col("shipping_limit_date").isNotNull())
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    return (lines.join(handoff, "order_id")
            .groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(both).alias("handed_over"),
                 F.count_if(late).alias("late_lines"))
            .withColumn("late_share", F.try_divide(F.col("late_lines").cast("double"),
                                                   F.col("handed_over").cast("double"))))


def run_seller_late_shipments(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return seller_late_shipments(shop.items, shop.orders)


# ---------------------------------------------------------------- answers to reviews

REVIEW_ANSWER_TIME_SQL = """
WITH r AS (
  SELECT DISTINCT i.seller_id, r.order_id, r.review_id, r.review_creation_date AS made,
         r.review_answer_timestamp AS answer
  FROM order_reviews r JOIN order_items i ON r.order_id = i.order_id),
h AS (SELECT seller_id, strftime(made, '%Y-%m') AS review_month,
             (epoch_us(answer) - epoch_us(made)) / 3600000000.0 AS hours FROM r)
SELECT seller_id, review_month, COUNT(*) AS reviews, COUNT(hours) AS answered,
       avg(hours) AS avg_hours, quantile_disc(hours, 0.9) AS p90_hours
FROM h GROUP BY 1, 2
"""


def review_answer_time(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Hours from a review's creation to its answer, per seller and month of creation.

    A review counts for every seller in its order. ``p90_hours`` is the smallest time that nine in
    ten answers did not exceed. Equal times are counted first and then summed up in order, so a
    seller with very many reviews is sorted, not held in memory.
    """
    sellers = items.select("order_id", "seller_id").distinct()
    rows = reviews.select("order_id", "review_id", "review_creation_date", "review_answer_timestamp").distinct()
    hours = fractional_days("review_creation_date", "review_answer_timestamp") * 24
    keys = ["seller_id", "review_month"]
    counted = (rows.join(sellers, "order_id")
               .groupBy("seller_id", year_month("review_creation_date").alias("review_month"),
                        hours.alias("hours"))
               .agg(F.count(F.lit(1)).alias("n")))
    answered = F.when(F.col("hours").isNotNull(), F.col("n")).otherwise(0)
    upto = F.sum("answered").over(Window.partitionBy(*keys).orderBy(F.col("hours").asc_nulls_first()))
    total = F.sum("answered").over(Window.partitionBy(*keys))
    placed = counted.withColumn("answered", answered).withColumns({"upto": upto, "total": total})
    return placed.groupBy(*keys).agg(
        F.sum("n").alias("reviews"), F.sum("answered").alias("answered"),
        (F.try_divide(F.sum(F.col("hours") * F.col("n")), F.sum("answered"))).alias("avg_hours"),
        F.min(F.when(F.col("upto") * 10 >= F.col("total") * 9, F.col("hours"))).alias("p90_hours"))


def run_review_answer_time(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return review_answer_time(shop.reviews, shop.items)


# ---------------------------------------------------------------- freight share

FREIGHT_SHARE_BY_STATE_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_items WHERE price IS NOT NULL AND freight_value IS NOT NULL),
o AS (
  SELECT DISTINCT o.order_id, upper(trim(c.customer_state)) AS customer_state,
         strftime(o.order_purchase_timestamp, '%Y-%m') AS order_year_month
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id),
s AS (
  SELECT customer_state, order_year_month, COUNT(*) AS lines,
         CAST(SUM(CAST(price AS DECIMAL(18,6))) AS DOUBLE) AS revenue,
         CAST(SUM(CAST(freight_value AS DECIMAL(18,6))) AS DOUBLE) AS freight
  FROM l JOIN o ON l.order_id = o.order_id GROUP BY 1, 2)
SELECT *, freight / NULLIF(revenue, 0) AS freight_share FROM s
"""


def freight_share_by_state(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Freight as a share of item revenue per customer state and purchase month.

    States are compared in upper case without outer spaces. A line counts once in every state of its
    order's customer, however often the order or the customer is repeated.
    """
    placed = (orders_with_customers(orders.select("order_id", "customer_id", "order_purchase_timestamp"),
                                    customers, ("customer_state",))
              .select("order_id", F.upper(F.trim("customer_state")).alias("customer_state"),
                      year_month("order_purchase_timestamp").alias("order_year_month")).distinct())
    lines = (items.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull()).distinct()
             .select("order_id", "price", "freight_value"))
    return (lines.join(placed, "order_id").groupBy("customer_state", "order_year_month")
            .agg(F.count(F.lit(1)).alias("lines"), exact_sum("price").alias("revenue"),
                 exact_sum("freight_value").alias("freight"))
            .withColumn("freight_share", F.try_divide("freight", "revenue")))


def run_freight_share_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return freight_share_by_state(shop.items, shop.orders, shop.customers)


# ---------------------------------------------------------------- open orders

OPEN_ORDERS_BY_DAY_SQL = """
WITH o AS (
  SELECT DISTINCT * FROM shop_orders
  WHERE order_purchase_timestamp IS NOT NULL
    AND coalesce(order_status NOT IN ('canceled', 'unavailable'), true)
    AND NOT (coalesce(order_status = 'delivered', false) AND order_delivered_customer_date IS NULL)),
d AS (
  SELECT order_purchase_timestamp::DATE AS p, order_approved_at::DATE AS a, order_delivered_carrier_date::DATE AS c,
         order_delivered_customer_date::DATE AS d, order_estimated_delivery_date::DATE AS e FROM o),
days AS (
  SELECT unnest(generate_series((SELECT min(p) FROM d), (SELECT max(p) FROM d), INTERVAL 1 DAY))::DATE AS day),
open AS (
  SELECT day, CASE WHEN c <= day THEN 'with_carrier' WHEN a <= day THEN 'approved' ELSE 'purchased' END AS stage,
         COUNT(*) AS n, COUNT(*) FILTER (WHERE e < day) AS late
  FROM days JOIN d ON p <= day AND (d IS NULL OR d > day) GROUP BY 1, 2)
SELECT day, stage, coalesce(n, 0) AS open_orders, coalesce(late, 0) AS overdue_orders
FROM days CROSS JOIN (VALUES ('purchased'), ('approved'), ('with_carrier')) s(stage) LEFT JOIN open USING (day, stage)
"""


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    """Orders still open at the end of each day, by the furthest step they had reached.

    An order adds one to a stage on the day it enters and takes it back on the day it leaves, so each
    is counted with a few changes however long it stays open; running sums over the days do the
    rest. Cancelled orders, and delivered ones without a delivery date, are left out.
    """
    status = F.col("order_status")
    counted = orders.where(
        F.col("order_purchase_timestamp").isNotNull()
        & F.coalesce(~status.isin("canceled", "unavailable"), F.lit(True))
        & ~(F.coalesce(status == "delivered", F.lit(False)) & F.col("order_delivered_customer_date").isNull()))
    never = F.lit("9999-12-31").cast("date")

    def reached(step: str) -> F.Column:
        return F.coalesce(F.to_date(step), never)

    steps = counted.distinct().select(
        F.to_date("order_purchase_timestamp").alias("bought"), reached("order_approved_at").alias("approved"),
        reached("order_delivered_carrier_date").alias("shipped"),
        reached("order_delivered_customer_date").alias("delivered"),
        reached("order_estimated_delivery_date").alias("due"))
    stays = {"purchased": ("bought", F.least("approved", "shipped", "delivered")),
             "approved": ("approved", F.least("shipped", "delivered")), "with_carrier": ("shipped", F.col("delivered"))}
    changes = []
    for stage, (start, end) in stays.items():
        entered = F.greatest("bought", start)
        late = F.greatest(entered, F.date_add(F.least("due", F.date_sub(never, 1)), 1))
        for day, sign, is_open, is_late in ((entered, 1, entered < end, F.lit(False)), (late, 1, F.lit(False), late < end),
                                            (end, -1, entered < end, late < end)):
            changes.append(F.struct(day.alias("day"), F.lit(stage).alias("stage"),
                                    (is_open.cast("int") * sign).alias("open"),
                                    (is_late.cast("int") * sign).alias("late")))
    events = (steps.select(F.explode(F.array(*changes)).alias("change")).select("change.*")
              .where((F.col("open") != 0) | (F.col("late") != 0))
              .groupBy("day", "stage").agg(F.sum("open").alias("open"), F.sum("late").alias("late")))
    days = (steps.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).where("first is not null")
            .select(F.explode(F.sequence("first", "last")).alias("day"))
            .select("day", F.explode(F.array(*map(F.lit, stays))).alias("stage")))
    upto = Window.partitionBy("stage").orderBy("day")  # one row per day
    return (days.join(events, ["day", "stage"], "left")
            .select("day", "stage", F.sum(F.coalesce("open", F.lit(0))).over(upto).alias("open_orders"),
                    F.sum(F.coalesce("late", F.lit(0))).over(upto).alias("overdue_orders")))


def run_open_orders_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return open_orders_by_day(Marketplace(spark, source_dir).orders)
