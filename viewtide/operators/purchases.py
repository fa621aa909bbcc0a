"""Time-based matching of view, cart and purchase events for each user-item pair.

A range join would match every event with all nearby events, which is quadratic in the traffic of a
busy pair. These operators use per-second and per-period aggregates instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.time import floor_div

USER_ITEM_KEYS = ["user_id", "item_id"]


def with_bought(carts: DataFrame, purchases: DataFrame, within_s: int) -> DataFrame:
    """Flag distinct cart events as ``bought`` if purchased in ``[ts_s, ts_s + within_s]``.

    Time is bucketed into periods of ``within_s`` seconds. A cart event converts if and only if the
    user-item pair's last purchase in the same period is at or after it, or the pair's first
    purchase in the next period is at most ``within_s`` seconds later.
    """
    event_time = F.col("ts_s")
    periods_ahead = F.col("periods_ahead")
    period = floor_div(event_time, within_s)
    purchases_by_period = (
        purchases.withColumn("periods_ahead", F.explode(F.lit([0, 1])))
        .groupBy(*USER_ITEM_KEYS, (period - periods_ahead).alias("period"))
        .agg(
            F.max(F.when(periods_ahead == 0, event_time)).alias("last_buy_s"),
            F.min(F.when(periods_ahead == 1, event_time)).alias("next_buy_s"),
        )
    )
    is_bought = (F.col("last_buy_s") >= event_time) | (
        F.col("next_buy_s") - event_time <= within_s
    )
    return (
        carts.withColumn("period", period)
        .join(purchases_by_period, [*USER_ITEM_KEYS, "period"], "left")
        .select(*carts.columns, F.coalesce(is_bought, F.lit(False)).alias("bought"))
    )


def with_recent_views(
    per_second_counts: DataFrame, within_s: int, up_to_s: int = 0
) -> DataFrame:
    """Add ``view_count`` and ``seconds_since_view`` over a lookback window of ``within_s`` seconds.

    ``per_second_counts`` has one row per user-item pair and ``ts_s``, with that second's ``views``.
    The window ends ``up_to_s`` seconds after the row, so -1 excludes the current second. The count
    is the difference of two running totals, because Spark updates those incrementally but would
    recompute a sliding frame for every row.
    """
    # Cast to decimal so that the range bounds cannot underflow at the minimum timestamp.
    window = Window.partitionBy(*USER_ITEM_KEYS).orderBy(
        F.col("ts_s").cast("decimal(20, 0)")
    )
    running_frame = window.rangeBetween(Window.unboundedPreceding, up_to_s)
    expired_frame = window.rangeBetween(Window.unboundedPreceding, -within_s - 1)
    total, expired = (
        F.zeroifnull(F.sum("views").over(frame))
        for frame in (running_frame, expired_frame)
    )
    since_view_s = F.col("ts_s") - F.max(
        F.when(F.col("views") > 0, F.col("ts_s"))
    ).over(running_frame)
    return per_second_counts.withColumns(
        {
            "view_count": total - expired,
            "seconds_since_view": F.when(since_view_s <= within_s, since_view_s),
        }
    )
