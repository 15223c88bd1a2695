"""Reports on buyers: their value compared with all others, their addresses, what else they buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.columns import wall_clock
from gatehouse.operators.ranks import order_statistics
from gatehouse.operators.relational import orders_with_customers, ranked_top
from gatehouse.plans.mart import CUSTOMER_LIFETIME_VALUE_SQL, customer_lifetime_value, mart_from_tables
from gatehouse.session import ensure_checkpoint_dir
from gatehouse.sources.tables import Marketplace

# ---------------------------------------------------------------- segments

SEGMENTS = 5

BUYER_SEGMENTS_SQL = """
WITH b AS ({buyers}),
s AS (SELECT *, COUNT(*) OVER () AS n,
        rank() OVER (ORDER BY last_purchase NULLS FIRST) - 1 AS r,
        rank() OVER (ORDER BY orders NULLS FIRST) - 1 AS f,
        rank() OVER (ORDER BY round(total_value, 2) NULLS FIRST) - 1 AS v FROM b)
SELECT customer_unique_id, last_purchase, orders, total_value,
       CAST(1 + 5 * r // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * f // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * v // n AS INTEGER) AS value_score
FROM s
""".format(buyers=CUSTOMER_LIFETIME_VALUE_SQL)


def segment_score(rows: DataFrame, value: Column, count: int, segments: int = SEGMENTS) -> Column:
    """Score of ``value`` from 1 to ``segments`` by the share of all ``count`` rows below it.

    With b rows strictly lower the score is 1 + floor(segments * b / count). It exceeds s where the
    row at position ceil(s * count / segments) is lower, so a few order statistics decide it and no
    row has to be ranked. NULL is lower than all else.
    """
    positions = [-(-step * count // segments) for step in range(1, segments)] if count else []
    score = F.lit(1)
    for (limit,) in order_statistics(rows, value, positions):
        if limit is None:
            above = value.isNotNull()
        else:
            above = value > (wall_clock(limit) if hasattr(limit, "year") else F.lit(limit))
        score = score + F.coalesce(above, F.lit(False)).cast("int")
    return score


def buyer_segments(buyers: DataFrame) -> DataFrame:
    """Every buyer with scores for recency, number of orders and value against all others.

    ``buyers`` is the result of ``customer_lifetime_value``. Equal figures share a score.
    """
    ensure_checkpoint_dir(buyers.sparkSession)
    buyers = buyers.checkpoint()
    count = buyers.count()
    scores = {"recency_score": F.col("last_purchase"), "frequency_score": F.col("orders"),
              "value_score": F.round("total_value", 2)}
    return buyers.select("customer_unique_id", "last_purchase", "orders", "total_value",
                         *[segment_score(buyers, value, count).alias(name)
                           for name, value in scores.items()])


def run_buyer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return buyer_segments(customer_lifetime_value(mart_from_tables(spark, source_dir)))


# ---------------------------------------------------------------- address history

BUYER_ADDRESS_HISTORY_SQL = """
WITH p AS (
  SELECT c.customer_unique_id AS u, o.order_purchase_timestamp AS t, o.order_id,
         c.customer_zip_code_prefix AS z
  FROM shop_orders o JOIN customers c ON o.customer_id = c.customer_id
  WHERE o.order_purchase_timestamp IS NOT NULL),
times AS (SELECT u, t, min(z) AS z FROM p GROUP BY u, t),
marked AS (SELECT *, CASE WHEN z = lag(z) OVER (PARTITION BY u ORDER BY t) THEN 0 ELSE 1 END AS start FROM times),
periods AS (SELECT u, t, z, SUM(start) OVER (PARTITION BY u ORDER BY t) AS k FROM marked),
counted AS (
  SELECT k.u, k.k, min(k.t) AS valid_from, any_value(k.z) AS z, COUNT(DISTINCT p.order_id) AS orders
  FROM periods k JOIN p ON p.u = k.u AND p.t = k.t GROUP BY 1, 2)
SELECT u AS customer_unique_id, valid_from,
       lead(valid_from) OVER (PARTITION BY u ORDER BY valid_from) AS valid_to,
       z AS customer_zip_code_prefix, orders
FROM counted
"""


def _merged_neighbours(periods: DataFrame, *keys: str) -> DataFrame:
    """Merge periods of equal prefix that follow each other within a group."""
    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    starts = ~F.col("customer_zip_code_prefix").eqNullSafe(F.lag("customer_zip_code_prefix").over(in_time))
    return (periods.withColumn("starts", (starts | (F.row_number().over(in_time) == 1)).cast("int"))
            .withColumn("period", F.sum("starts").over(in_time))
            .groupBy(*keys, "period")
            .agg(F.min("valid_from").alias("valid_from"),
                 F.first("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
                 F.sum("orders").alias("orders"))
            .drop("period"))


def buyer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The zip prefixes that each buyer ordered from, each with the period in which it held.

    Neighbouring purchases with one prefix form a period, which ends where the next begins. Periods
    are merged within each month first, so that a buyer with very many orders reaches the final
    merge as few rows. Of several prefixes at one time the smallest counts.
    """
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", "customer_id", F.col("order_purchase_timestamp").alias("valid_from"))
    times = (orders_with_customers(dated, customers, ("customer_unique_id", "customer_zip_code_prefix"))
             .groupBy("customer_unique_id", "valid_from")
             .agg(F.min("customer_zip_code_prefix").alias("customer_zip_code_prefix"),
                  F.count_distinct("order_id").alias("orders"))
             .withColumn("month", F.trunc("valid_from", "month")))
    periods = _merged_neighbours(_merged_neighbours(times, "customer_unique_id", "month"),
                                 "customer_unique_id")
    by_buyer = Window.partitionBy("customer_unique_id").orderBy("valid_from")
    return periods.select("customer_unique_id", "valid_from",
                          F.lead("valid_from").over(by_buyer).alias("valid_to"),
                          "customer_zip_code_prefix", "orders")


def run_buyer_address_history(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return buyer_address_history(shop.orders, shop.customers)


# ---------------------------------------------------------------- also bought

#: Products of one buyer that a task pairs with as many others at once.
PRODUCT_BLOCK = 1_000

ALSO_BOUGHT_PRODUCTS_SQL = """
WITH b AS (
  SELECT DISTINCT c.customer_unique_id AS u, i.product_id AS p
  FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
  JOIN customers c ON o.customer_id = c.customer_id
  WHERE c.customer_unique_id IS NOT NULL AND i.product_id IS NOT NULL),
n AS (SELECT p, COUNT(*) AS n FROM b GROUP BY p),
pairs AS (SELECT x.p, y.p AS q, COUNT(*) AS shared FROM b x JOIN b y ON x.u = y.u AND x.p <> y.p GROUP BY 1, 2),
scored AS (
  SELECT pairs.p, q, shared, CAST(shared AS DOUBLE) / (np.n + nq.n - shared) AS similarity
  FROM pairs JOIN n np ON np.p = pairs.p JOIN n nq ON nq.p = pairs.q),
ranked AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY shared DESC, similarity DESC, q) AS r FROM scored)
SELECT p AS product_id, CAST(r AS INTEGER) AS rank, q AS suggested_product_id, shared AS shared_buyers, similarity
FROM ranked WHERE r <= 5
"""


def products_of_buyers(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct ``customer_unique_id, product_id`` over all orders, whatever their status."""
    lines = items.where(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    people = (orders_with_customers(orders.select("order_id", "customer_id"), customers, ("customer_unique_id",))
              .where(F.col("customer_unique_id").isNotNull())
              .select("order_id", "customer_unique_id").distinct())
    return lines.join(people, "order_id").select("customer_unique_id", "product_id").distinct()


def shared_buyers(bought: DataFrame, block: int = PRODUCT_BLOCK) -> DataFrame:
    """Buyers that two products share: ``one, other, shared_buyers``, with ``one < other``.

    A buyer's products are dealt into blocks and every two blocks meet on their own, so that the
    pairs of a buyer with very many products are spread over many tasks.
    """
    # Only buyers of more than one block are listed, which are few.
    large = bought.groupBy("customer_unique_id").agg(
        F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where(F.col("blocks") > 1)
    dealt = (bought.join(large, "customer_unique_id", "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int")))
    # Blocks i and j meet once, where i <= j.
    left = dealt.select("customer_unique_id", F.col("product_id").alias("a"), F.col("own").alias("i"),
                        F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"))
    right = dealt.select("customer_unique_id", F.col("product_id").alias("b"), F.col("own").alias("j"),
                         F.explode(F.sequence(F.lit(0), F.col("own"))).alias("i"))
    met = left.join(right, ["customer_unique_id", "i", "j"]).where(
        (F.col("i") < F.col("j")) | (F.col("a") < F.col("b")))
    return (met.groupBy(F.least("a", "b").alias("one"), F.greatest("a", "b").alias("other"))
            .agg(F.count(F.lit(1)).alias("shared_buyers")))


def also_bought_products(bought: DataFrame, n: int = 5, block: int = PRODUCT_BLOCK) -> DataFrame:
    """For each product the ``n`` others that most of its buyers also bought.

    ``bought`` has distinct ``customer_unique_id, product_id``. ``similarity`` is the share of the
    buyers of either product that bought both. Ties go to the more similar, then the smaller id.
    """
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    pairs = shared_buyers(bought, block)
    either = pairs.select(F.explode(F.array(
        F.struct(F.col("one").alias("product_id"), F.col("other").alias("suggested_product_id"), "shared_buyers"),
        F.struct(F.col("other").alias("product_id"), F.col("one").alias("suggested_product_id"), "shared_buyers")))
        .alias("pair")).select("pair.*")
    others = buyers.select(F.col("product_id").alias("suggested_product_id"), F.col("buyers").alias("theirs"))
    scored = (either.join(buyers, "product_id").join(others, "suggested_product_id")
              .withColumn("similarity", F.col("shared_buyers").cast("double")
                          / (F.col("buyers") + F.col("theirs") - F.col("shared_buyers"))))
    order = [F.col("shared_buyers").desc(), F.col("similarity").desc(), F.col("suggested_product_id")]
    return ranked_top(scored, ["product_id"], order, n).select(
        "product_id", "rank", "suggested_product_id", "shared_buyers", "similarity")


def run_also_bought_products(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    ensure_checkpoint_dir(spark)
    return also_bought_products(products_of_buyers(shop.items, shop.orders, shop.customers).checkpoint())
