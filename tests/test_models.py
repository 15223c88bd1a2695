"""Held-out quality of the learned models and the shape of the weekly forecast."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from gatehouse.functions.columns import wall_clock
from gatehouse.plans import models
from gatehouse.sources.tables import Marketplace


def auc(labels, scores) -> float:
    ranks = pd.Series(scores).rank().values
    labels = pd.Series(labels).values
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_bad_review_model_ranks_held_out_orders(spark, odd_dir):
    shop = Marketplace(spark, odd_dir)
    scored = models.run_review_bad_score_model(spark, odd_dir)
    expected = (shop.reviews.join(shop.orders.dropDuplicates(["order_id"]), "order_id")
                .where(F.col("order_purchase_timestamp") >= wall_clock(models.CUTOFF))
                .select("order_id").distinct())
    assert scored.count() == expected.count() == scored.select("order_id").distinct().count()
    got = scored.join(models.review_labels(shop.reviews), "order_id").toPandas()
    assert got.p_bad.between(0, 1).all() and got.p_bad.notna().all()
    assert auc(got.label, got.p_bad) >= 0.65


def test_delivery_model_beats_state_medians(spark, odd_dir):
    shop = Marketplace(spark, odd_dir)
    predicted = models.run_delivery_days_model(spark, odd_dir)
    target = models.delivery_target_orders(shop.orders)
    recent = target.where(F.col("order_purchase_timestamp") >= wall_clock(models.CUTOFF))
    assert predicted.count() == recent.count()
    states = shop.customers.select("customer_id", "customer_state")
    train = (target.where(F.col("order_purchase_timestamp") < wall_clock(models.CUTOFF))
             .join(states, "customer_id", "left"))
    medians = train.groupBy(F.col("customer_state").alias("m_state")).agg(
        F.median("days").alias("median"))
    overall = train.agg(F.median("days")).first()[0]
    base = (recent.join(states, "customer_id", "left")
            .join(medians, F.col("customer_state").eqNullSafe(F.col("m_state")), "left")
            .select("order_id", "days", "median").toPandas())
    base["median"] = base["median"].fillna(overall)
    baseline_mae = (base["median"] - base["days"]).abs().mean()
    got = predicted.join(recent.select("order_id", "days"), "order_id").toPandas()
    assert got.predicted_days.notna().all()
    assert (got.predicted_days - got.days).abs().mean() < baseline_mae


def test_weekly_forecast_covers_every_state_and_horizon(spark, odd_dir):
    forecast = models.run_weekly_order_forecast(spark, odd_dir).toPandas()
    shop = Marketplace(spark, odd_dir)
    last = shop.orders.agg(F.max("order_purchase_timestamp")).first()[0]
    assert (forecast.forecast_orders >= 0).all()
    assert set(forecast.horizon) == {1, 2, 3, 4}
    assert (pd.to_datetime(forecast.week_start) > pd.Timestamp(last)).all()
    per_state = forecast.groupby(forecast.customer_state.fillna("<none>")).size()
    assert (per_state == 4).all()


def test_weekly_forecast_backtest_beats_long_run_mean(spark, data_root):
    shop = Marketplace(spark, f"{data_root}/sf0.01")
    weekly = models.weekly_orders(shop.orders, shop.customers).toPandas()
    weekly["key"] = weekly.customer_state.fillna("<none>")
    for as_of in (dt.datetime(2019, 6, 3), dt.datetime(2018, 11, 5)):
        forecast = models.weekly_order_forecast(shop.orders, shop.customers,
                                                as_of=as_of).toPandas()
        forecast["key"] = forecast.customer_state.fillna("<none>")
        past = weekly[pd.to_datetime(weekly.week) < pd.Timestamp(as_of) - pd.Timedelta(days=7)]
        long_run = past.groupby("key").orders.mean()
        held_out = forecast.merge(weekly, left_on=["key", "week_start"],
                                  right_on=["key", "week"], how="left").fillna({"orders": 0})
        ours = (held_out.forecast_orders - held_out.orders).abs().mean()
        naive = (held_out.key.map(long_run).fillna(0) - held_out.orders).abs().mean()
        assert ours < naive
