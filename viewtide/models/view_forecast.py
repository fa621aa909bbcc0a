"""Forecast each active item's views for the next hour.

A ridge regression predicts log views from recent activity in the previous hour, the item's
longer-term history and the time of day. It is fitted in one pass over the data.
"""

from __future__ import annotations

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.catalog import query
from viewtide.functions.time import DAY_S, HOUR_S, MINUTE_S, floor_div
from viewtide.models.training import CUTOFF_S, fit_linear
from viewtide.operators.actions import item_views
from viewtide.sources import tables
from viewtide.storage.scratch import Materialized

_TRAILING_MINUTES = (5, 15, 30)
_LOOKBACK_HOURS = (1, 6, 24)


def build_hourly_history(events: DataFrame) -> DataFrame:
    """Build one feature row per item and hour, for items viewed in the previous hour.

    ``actual_views`` is the label. All other columns are known at the start of the hour. Views are
    pre-aggregated, so the window functions process one row per item and hour regardless of traffic.
    ``hour_start_s`` is null if it would overflow a 64-bit integer.
    """
    offset_s = F.pmod("ts_s", F.lit(HOUR_S))
    slot = floor_div(offset_s, 5 * MINUTE_S).cast("int")
    slot_bit = F.call_function("shiftleft", F.lit(1), slot)
    next_hour = (floor_div(F.col("ts_s"), HOUR_S) + 1).alias("hour")
    hourly_counts = (
        item_views(events)
        .groupBy("item_id", next_hour)
        .agg(
            F.count("*").alias("previous_views"),
            F.bit_count(F.bit_or(slot_bit)).alias("busy_slots"),
            *[
                F.count_if(offset_s >= HOUR_S - minutes * MINUTE_S).alias(
                    f"closing_{minutes}m"
                )
                for minutes in _TRAILING_MINUTES
            ],
        )
    )

    def sum_views_between(start: int, end: int) -> Column:
        window = Window.partitionBy("item_id").orderBy("hour").rangeBetween(start, end)
        return F.coalesce(F.sum("previous_views").over(window), F.lit(0))

    lookback_cols = {
        f"earlier_{span}h": sum_views_between(-span, -1) for span in _LOOKBACK_HOURS
    }
    hour_start = F.try_multiply("hour", F.lit(HOUR_S))
    target_cols = {"hour_start_s": hour_start, "actual_views": sum_views_between(1, 1)}
    return hourly_counts.withColumns(target_cols | lookback_cols).drop("hour")


def forecast_views(events: DataFrame, cutoff_s: int = CUTOFF_S) -> DataFrame:
    """Forecast hourly views from ``cutoff_s`` onward, training on the hours that ended by then.

    Falls back to the previous hour's views if there is no training data.
    """
    hour = F.col("hour_start_s")
    is_training = hour <= cutoff_s - HOUR_S
    history = Materialized(
        build_hourly_history(events), examples=F.count_if(is_training)
    )
    prediction = F.col("previous_views").cast("double")
    if history.totals["examples"]:
        ridge = LinearRegression(solver="normal", regParam=1e-3)
        training_rows = history.rows.filter(is_training)
        log_views = fit_linear(
            ridge, training_rows, _feature_columns(), F.log1p("actual_views")
        )
        prediction = F.greatest(F.expm1(log_views), F.lit(0.0))
    return history.rows.filter(hour.isNull() | (hour >= cutoff_s)).select(
        "item_id",
        hour,
        "previous_views",
        "actual_views",
        prediction.alias("predicted_views"),
    )


def _feature_columns() -> list[Column]:
    count_cols = [
        "previous_views",
        "busy_slots",
        *[f"closing_{minutes}m" for minutes in _TRAILING_MINUTES],
        *[f"earlier_{span}h" for span in _LOOKBACK_HOURS],
    ]
    # Hinge features with a knot at 8 views give popular and rarely viewed items separate slopes.
    log_counts = [F.log1p(name) for name in count_cols]
    log_counts += [
        F.log(F.greatest(F.col(name) / 8, F.lit(1.0))) for name in count_cols
    ]
    angle = F.pmod("hour_start_s", F.lit(DAY_S)) * (2 * math.pi / DAY_S)
    time_of_day = [
        fn(angle * harmonic) for harmonic in (1, 2, 3) for fn in (F.sin, F.cos)
    ]
    return [
        *log_counts,
        *time_of_day,
        *[term * F.log1p("busy_slots") for term in time_of_day],
    ]


@query
def item_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on historical traffic to forecast each active item's views for the next hour."""
    return forecast_views(tables.user_behavior(spark, data_dir))
