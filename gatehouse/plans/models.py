"""Learned models over order facts: bad-review risk, delivery time, weekly order volume.

Features are built with DataFrame aggregates per order, and models are trained with
Spark ML, so both feature building and training run distributed. Training uses orders
purchased before a cut-off date and predictions cover orders on or after it, so no model
sees the period it is evaluated on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gatehouse.functions.columns import haversine_km, wall_clock
from gatehouse.operators.relational import distinct_lines, null_safe_join
from gatehouse.plans.geo import zip_centroids
from gatehouse.plans.marketplace import fractional_days
from gatehouse.session import ensure_checkpoint_dir
from gatehouse.sources.tables import Marketplace

CUTOFF = dt.datetime(2019, 1, 1)


def _order_rows(orders: DataFrame) -> DataFrame:
    """One row per order id (rows sharing an id are copies)."""
    return orders.dropDuplicates(["order_id"])


def _line_facts(items: DataFrame) -> DataFrame:
    lines = distinct_lines(items, "seller_id", "product_id", "price", "freight_value")
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("seller_id").alias("n_sellers"),
        F.count_distinct("product_id").alias("n_products"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("items_price"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("items_freight"))


def _payment_facts(payments: DataFrame) -> DataFrame:
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.coalesce(F.max("payment_installments"), F.lit(0)).cast("double").alias("installments"),
        F.coalesce(F.sum("payment_value"), F.lit(0.0)).alias("paid"),
        F.count_if(F.col("payment_type") == "voucher").cast("double").alias("vouchers"))


def state_code(column: str) -> F.Column:
    """A state's two letters, whatever their case and padding."""
    return F.upper(F.trim(column))


def _days(start: str, end: str) -> F.Column:
    return fractional_days(start, end)


# ---------------------------------------------------------------- bad review risk

REVIEW_FEATURES = ["delay_days", "late", "undelivered", "canceled", "transit_days",
                   "promised_days", "approval_hours", "n_lines", "n_sellers", "n_products",
                   "items_price", "items_freight", "n_payments", "installments", "paid",
                   "vouchers", "has_lines", "has_payment"]


def review_features(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: delivery, status, line and payment facts known without its reviews."""
    base = _order_rows(orders)
    delivered = F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    facts = (base.join(_line_facts(items), "order_id", "left")
             .join(_payment_facts(payments), "order_id", "left"))
    return facts.select(
        "order_id", "order_purchase_timestamp",
        F.coalesce(_days("order_estimated_delivery_date", "order_delivered_customer_date"),
                   F.lit(0.0)).alias("delay_days"),
        F.when(delivered > estimated, 1.0).otherwise(0.0).alias("late"),
        F.when(delivered.isNull(), 1.0).otherwise(0.0).alias("undelivered"),
        F.when(F.lower(F.trim("order_status")).isin("canceled", "unavailable"), 1.0)
        .otherwise(0.0).alias("canceled"),
        F.coalesce(_days("order_purchase_timestamp", "order_delivered_customer_date"),
                   F.lit(-1.0)).alias("transit_days"),
        F.coalesce(_days("order_purchase_timestamp", "order_estimated_delivery_date"),
                   F.lit(-1.0)).alias("promised_days"),
        F.coalesce(_days("order_purchase_timestamp", "order_approved_at") * 24.0,
                   F.lit(-1.0)).alias("approval_hours"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
          for c in ["n_lines", "n_sellers", "n_products", "items_price", "items_freight",
                    "n_payments", "installments", "paid", "vouchers"]],
        F.when(F.col("n_lines").isNull(), 0.0).otherwise(1.0).alias("has_lines"),
        F.when(F.col("n_payments").isNull(), 0.0).otherwise(1.0).alias("has_payment"))


def review_labels(reviews: DataFrame) -> DataFrame:
    """1.0 for orders with any review scored 1 or 2, else 0.0."""
    return reviews.groupBy("order_id").agg(
        F.max(F.when(F.col("review_score").isin(1, 2), 1.0).otherwise(0.0)).alias("label"))


def review_bad_score_model(orders: DataFrame, items: DataFrame, payments: DataFrame,
                           reviews: DataFrame, cutoff: dt.datetime = CUTOFF,
                           seed: int = 7) -> DataFrame:
    """Probability of a bad review for reviewed orders purchased on or after ``cutoff``.

    Gradient-boosted trees learn from reviewed orders purchased before the cut-off; the
    only review information used is the label itself.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    # Per-order features are built once and checkpointed: training and scoring both read
    # them instead of repeating the joins over orders, lines and payments.
    data = (review_features(orders, items, payments)
            .join(review_labels(reviews), "order_id")
            .where(F.col("order_purchase_timestamp").isNotNull())).checkpoint()
    train = data.where(F.col("order_purchase_timestamp") < wall_clock(cutoff))
    score = data.where(F.col("order_purchase_timestamp") >= wall_clock(cutoff))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=REVIEW_FEATURES, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4,
                      stepSize=0.1, seed=seed),
    ]).fit(train)
    scored = model.transform(score)
    return scored.select("order_id",
                         vector_to_array("probability")[1].cast("double").alias("p_bad"))


def run_review_bad_score_model(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return review_bad_score_model(shop.orders, shop.items, shop.payments, shop.reviews)


# ---------------------------------------------------------------- delivery time

DELIVERY_FEATURES = ["promised_days", "approval_hours", "n_lines", "n_sellers", "items_price",
                     "items_freight", "weight_g", "volume_cm3", "distance_km", "same_state",
                     "purchase_month", "purchase_dow", "state_index", "seller_state_index"]


def delivery_target_orders(orders: DataFrame) -> DataFrame:
    """Distinct delivered orders with both timestamps, and their delivery time in days."""
    done = (orders.where((F.col("order_status") == "delivered")
                         & F.col("order_purchase_timestamp").isNotNull()
                         & F.col("order_delivered_customer_date").isNotNull())
            .dropDuplicates(["order_id"]))
    return done.withColumn("days", _days("order_purchase_timestamp",
                                         "order_delivered_customer_date"))


def delivery_features(orders: DataFrame, customers: DataFrame, items: DataFrame,
                      sellers: DataFrame, products: DataFrame,
                      geolocation: DataFrame) -> DataFrame:
    """Per delivered order: promise, basket, parcel size, route and calendar facts.

    Uses no delivery timestamp of the order itself; the estimated date is the promise
    made at purchase.
    """
    target = delivery_target_orders(orders)
    buyer = customers.groupBy("customer_id").agg(
        F.min(state_code("customer_state")).alias("customer_state"),
        F.min("customer_zip_code_prefix").alias("customer_zip"))
    lines = distinct_lines(items, "seller_id", "product_id", "price", "freight_value").join(
        products.select("product_id", "product_weight_g", "product_length_cm",
                        "product_height_cm", "product_width_cm"), "product_id", "left")
    lines = lines.join(sellers.select("seller_id", state_code("seller_state").alias("seller_state"),
                                      "seller_zip_code_prefix"),
                       "seller_id", "left")
    basket = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("n_lines"),
        F.count_distinct("seller_id").cast("double").alias("n_sellers"),
        F.coalesce(F.sum("price"), F.lit(0.0)).alias("items_price"),
        F.coalesce(F.sum("freight_value"), F.lit(0.0)).alias("items_freight"),
        F.coalesce(F.sum("product_weight_g"), F.lit(0)).cast("double").alias("weight_g"),
        F.coalesce(F.sum(F.col("product_length_cm") * F.col("product_height_cm")
                         * F.col("product_width_cm")), F.lit(0)).cast("double")
        .alias("volume_cm3"),
        F.min("seller_state").alias("seller_state"),
        F.min("seller_zip_code_prefix").alias("seller_zip"))
    centroids = zip_centroids(geolocation).select(
        F.col("geolocation_zip_code_prefix").alias("zip"), "lat", "lng")
    c_at = centroids.select(F.col("zip").alias("customer_zip"), F.col("lat").alias("c_lat"),
                            F.col("lng").alias("c_lng"))
    s_at = centroids.select(F.col("zip").alias("seller_zip"), F.col("lat").alias("s_lat"),
                            F.col("lng").alias("s_lng"))
    facts = (target.join(buyer, "customer_id", "left").join(basket, "order_id", "left")
             .join(c_at, "customer_zip", "left").join(s_at, "seller_zip", "left"))
    return facts.select(
        "order_id", "order_purchase_timestamp", "days", "customer_state", "seller_state",
        F.coalesce(_days("order_purchase_timestamp", "order_estimated_delivery_date"),
                   F.lit(-1.0)).alias("promised_days"),
        F.coalesce(_days("order_purchase_timestamp", "order_approved_at") * 24.0,
                   F.lit(-1.0)).alias("approval_hours"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
          for c in ["n_lines", "n_sellers", "items_price", "items_freight", "weight_g",
                    "volume_cm3"]],
        F.coalesce(haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng")),
                   F.lit(-1.0)).alias("distance_km"),
        F.when(F.col("customer_state") == F.col("seller_state"), 1.0).otherwise(0.0)
        .alias("same_state"),
        F.month("order_purchase_timestamp").cast("double").alias("purchase_month"),
        F.dayofweek("order_purchase_timestamp").cast("double").alias("purchase_dow"))


def delivery_days_model(orders: DataFrame, customers: DataFrame, items: DataFrame,
                        sellers: DataFrame, products: DataFrame, geolocation: DataFrame,
                        cutoff: dt.datetime = CUTOFF, seed: int = 7) -> DataFrame:
    """Predicted days to delivery for delivered orders purchased on or after ``cutoff``.

    Gradient-boosted trees minimise absolute error over orders purchased before the
    cut-off. States enter as indexed categories; unseen states share one index.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    # Built once and checkpointed, as for the review model.
    data = delivery_features(orders, customers, items, sellers, products, geolocation).checkpoint()
    train = data.where(F.col("order_purchase_timestamp") < wall_clock(cutoff))
    score = data.where(F.col("order_purchase_timestamp") >= wall_clock(cutoff))
    states = StringIndexer(inputCols=["customer_state", "seller_state"], handleInvalid="keep",
                           outputCols=["state_index", "seller_state_index"]).fit(train)
    # Trees need a bin for each category, and one more for unseen ones.
    bins = max(64, *(len(labels) + 1 for labels in states.labelsArray))
    model = Pipeline(stages=[
        states,
        VectorAssembler(inputCols=DELIVERY_FEATURES, outputCol="features"),
        GBTRegressor(labelCol="days", featuresCol="features", lossType="absolute",
                     maxIter=60, maxDepth=5, stepSize=0.1, maxBins=bins, seed=seed),
    ]).fit(train)
    return model.transform(score).select(
        "order_id", F.col("prediction").cast("double").alias("predicted_days"))


def run_delivery_days_model(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return delivery_days_model(shop.orders, shop.customers, shop.items, shop.sellers,
                               shop.products, shop.geolocation)


# ---------------------------------------------------------------- weekly volume


def weekly_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per purchase week (Monday start) and customer state.

    Every state gets a row for every week from its first to the last week of the data,
    zero when it had no orders. Orders are aggregated once into per-(state, week) counts,
    which are checkpointed: they are bounded by states times weeks, not by orders, and
    every later step reads them instead of scanning the orders again.
    """
    ensure_checkpoint_dir(orders.sparkSession)
    buyer = customers.groupBy("customer_id").agg(F.min(state_code("customer_state")).alias("customer_state"))
    placed = (orders.where(F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", "customer_id",
                      F.to_date(F.date_trunc("week", "order_purchase_timestamp")).alias("week"))
              .join(buyer, "customer_id", "left"))
    counts = (placed.groupBy("customer_state", "week")
              .agg(F.count_distinct("order_id").alias("orders"))).checkpoint()
    everything = Window.partitionBy(F.lit(1))
    spans = (counts.groupBy("customer_state").agg(F.min("week").alias("first_week"),
                                                  F.max("week").alias("state_last"))
             .withColumn("last_week", F.max("state_last").over(everything)))
    calendar = spans.select("customer_state", F.explode(
        F.sequence("first_week", "last_week", F.expr("INTERVAL 7 DAYS"))).alias("week"))
    return (null_safe_join(calendar, counts, ["customer_state", "week"], "left")
            .select("customer_state", "week",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders")))


def weekly_order_forecast(orders: DataFrame, customers: DataFrame, horizon: int = 4,
                          alpha: float = 0.3, trend_alpha: float = 0.1,
                          as_of: dt.datetime | None = None) -> DataFrame:
    """Orders per state for each of the ``horizon`` weeks after the last purchase week.

    The last week of the data is usually partial and is left out of the history. Each
    state's level is an exponentially weighted mean of all its complete weeks (weight
    ``alpha`` on the newest), and its trend such a mean of the weekly changes, which looks
    further back; the forecast is level plus trend times the horizon, never below zero. With
    ``as_of``, only orders purchased before it are used, for back-testing.
    """
    if as_of is not None:
        orders = orders.where(F.col("order_purchase_timestamp") < wall_clock(as_of))
    weekly = weekly_orders(orders, customers).withColumn(
        "last_week", F.max("week").over(Window.partitionBy(F.lit(1))))
    complete = weekly.where(F.col("week") < F.col("last_week"))
    newest_first = Window.partitionBy("customer_state").orderBy(F.col("week").desc())
    aged = (complete.withColumn("age", F.row_number().over(newest_first) - 1)
            .withColumn("change", F.col("orders") - F.lead("orders").over(newest_first)))
    weight = F.pow(F.lit(1.0 - alpha), F.col("age"))
    slow = F.when(F.col("change").isNotNull(), F.pow(F.lit(1.0 - trend_alpha), F.col("age")))
    fit = aged.groupBy("customer_state", "last_week").agg(
        (F.sum(weight * F.col("orders")) / F.sum(weight)).alias("level"),
        F.coalesce(F.sum(slow * F.col("change")) / F.sum(slow), F.lit(0.0)).alias("trend"),
        F.count(F.lit(1)).alias("history_weeks"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon")
    return (fit.select("*", steps)
            .select("customer_state",
                    F.date_add("last_week", F.col("horizon") * 7).alias("week_start"),
                    F.col("horizon").cast("int").alias("horizon"),
                    F.greatest(F.lit(0.0), F.col("level") + F.col("trend") * F.col("horizon"))
                    .alias("forecast_orders"),
                    F.col("history_weeks").cast("int").alias("history_weeks")))


def run_weekly_order_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    shop = Marketplace(spark, source_dir)
    return weekly_order_forecast(shop.orders, shop.customers)
