"""Prediction of cart-to-purchase conversion within one hour.

The model is a logistic regression on the user's recent views of the item and the historical
purchase rates of the user, category and item.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.catalog import query
from viewtide.functions.time import HOUR_S, floor_div
from viewtide.models.training import CUTOFF_S, fit_linear
from viewtide.operators.actions import BUY, CART, VIEW, select_actions, has, is_action
from viewtide.operators.joins import lookup_join
from viewtide.operators.purchases import USER_ITEM_KEYS, with_bought, with_recent_views
from viewtide.sources import tables
from viewtide.storage.scratch import Materialized

# Pseudo-counts for smoothing each key's historical purchase rate toward the overall rate.
_PRIOR_CARTS = {"user_id": 5, "category_id": 20, "item_id": 10}


def label_carts(events: DataFrame) -> DataFrame:
    """Return distinct carts with a ``bought`` label and the user's item views in the prior hour."""
    activity_per_second = (
        events.filter(is_action(VIEW, CART) & has(*USER_ITEM_KEYS))
        .groupBy(*USER_ITEM_KEYS, "ts_s")
        .agg(
            F.count_if(is_action(VIEW)).alias("views"),
            F.bool_or(is_action(CART)).alias("is_cart"),
            F.min(F.when(is_action(CART), F.col("category_id"))).alias("category_id"),
        )
    )
    carts = (
        with_recent_views(activity_per_second, HOUR_S, up_to_s=-1)
        .filter("is_cart")
        .select(*USER_ITEM_KEYS, "ts_s", "category_id", "view_count")
    )
    return with_bought(carts, select_actions(events, BUY, *USER_ITEM_KEYS), HOUR_S)


def score_carts(events: DataFrame, cutoff_s: int = CUTOFF_S) -> DataFrame:
    """Predict ``buy_probability`` for carts at or after ``cutoff_s``.

    Training uses only carts whose one-hour conversion window closed before the cutoff. Unless the
    training set contains both classes, every cart is scored with its smoothed purchase rate.
    """
    event_time = F.col("ts_s")
    is_train = event_time < cutoff_s - HOUR_S
    carts = Materialized(
        label_carts(events).withColumn("hour", floor_div(event_time, HOUR_S)),
        examples=F.count_if(is_train),
        purchases=F.count_if(is_train & F.col("bought")),
    )
    num_examples = carts.totals["examples"]
    num_purchases = carts.totals["purchases"]
    overall_rate = (num_purchases + 1) / (num_examples + 2)
    df, probability = carts.rows, F.lit(overall_rate)
    if 0 < num_purchases < num_examples:
        for key, prior_carts in _PRIOR_CARTS.items():
            historical_rates = _historical_purchase_rate(
                carts.rows, key, prior_carts, overall_rate
            )
            df = lookup_join(df, historical_rates, [key, "hour"], "left")
        view_features = [F.col("view_count") >= min_views for min_views in (1, 2, 3)]
        rate_features = [
            F.coalesce(f"{key}_rate", F.lit(overall_rate)) for key in _PRIOR_CARTS
        ]
        df = Materialized(df).rows
        estimator = LogisticRegression(regParam=0.01, tol=1e-4)
        log_odds = fit_linear(
            estimator,
            df.filter(is_train),
            view_features + rate_features,
            F.col("bought"),
        )
        probability = 1 / (1 + F.exp(-log_odds))
    return df.filter(event_time >= cutoff_s).select(
        *USER_ITEM_KEYS,
        event_time.alias("cart_s"),
        "bought",
        probability.alias("buy_probability"),
    )


def _historical_purchase_rate(
    carts: DataFrame, key: str, prior_carts: int, overall_rate: float
) -> DataFrame:
    """Compute the smoothed purchase rate per ``key`` as of the start of each hour.

    Carts from the previous hour may still convert, so the window ends two hours back to avoid
    label leakage.
    """
    window = (
        Window.partitionBy(key)
        .orderBy("hour")
        .rangeBetween(Window.unboundedPreceding, -2)
    )
    total, bought = (
        F.coalesce(F.sum(name).over(window), F.lit(0)) for name in ("carts", "bought")
    )
    rate = (bought + prior_carts * overall_rate) / (total + prior_carts)
    return (
        carts.groupBy(key, "hour")
        .agg(F.count("*").alias("carts"), F.count_if("bought").alias("bought"))
        .select(key, "hour", rate.alias(f"{key}_rate"))
    )


@query
def cart_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a one-hour cart conversion model and score carts from the cutoff onward."""
    return score_carts(tables.user_behavior(spark, data_dir))
