"""Exact traffic reports by window, day and category."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.functions.time import DAY_S, floor_to
from viewtide.operators.actions import (
    BEHAVIORS,
    BUY,
    CART,
    FAVORITE,
    VIEW,
    select_actions,
    has,
    is_action,
)
from viewtide.operators.grouping import partial_aggregate, spread, aggregate_by_key
from viewtide.operators.windows import SLIDING_HOUR, Windows, window_counts
from viewtide.plans.hot_items import DEFAULT_TOP_N
from viewtide.plans.view_counts import count_item_views_by_window
from viewtide.sources import tables


def summarize_window_traffic(
    events: DataFrame, windows: Windows = SLIDING_HOUR, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Count views, distinct items, distinct viewers and views of the ``top`` items per window.

    The IDs of the top items are not needed, so a histogram of view counts replaces a ranking.
    """
    view_count = F.col("view_count")
    item_count = F.col("items")
    histogram = (
        count_item_views_by_window(events, windows)
        .groupBy("window_end_ms", "view_count")
        .agg(F.count("*").alias("items"))
    )
    window_spec = Window.partitionBy("window_end_ms").orderBy(view_count.desc())
    higher_ranked_count = F.sum(item_count).over(window_spec) - item_count
    totals = (
        histogram.withColumn(
            "hot_items",
            F.least(item_count, F.greatest(top - higher_ranked_count, F.lit(0))),
        )
        .groupBy("window_end_ms")
        .agg(
            F.sum(view_count * item_count).alias("view_count"),
            F.sum(item_count).alias("item_count"),
            F.sum(view_count * F.col("hot_items")).alias("hot_views"),
        )
    )
    viewer_counts = (
        window_counts(
            select_actions(events, VIEW, "user_id", "item_id"), ["user_id"], windows
        )
        .groupBy("window_end_ms")
        .count()
    )
    return totals.join(viewer_counts, "window_end_ms", "left").select(
        "window_end_ms",
        "view_count",
        "item_count",
        F.coalesce("count", F.lit(0)).alias("viewer_count"),
        "hot_views",
        (F.col("hot_views") / view_count).alias("hot_share"),
    )


def build_category_rollup(events: DataFrame) -> DataFrame:
    """Count actions and distinct users by day and category, with subtotals labeled by ``grain``.

    Events are pre-aggregated by day, category and user before being expanded to the four grouping
    sets. Rows are partitioned by user, so each task can count its distinct users locally.
    """
    metrics = {
        "view_count": VIEW,
        "cart_count": CART,
        "fav_count": FAVORITE,
        "buy_count": BUY,
    }
    day = F.col("day_start_s")
    category = F.col("category_id")
    null_col = F.lit(None)
    grains = {
        "day_category": (day, category),
        "day": (day, null_col),
        "category": (null_col, category),
        "all": (null_col, null_col),
    }
    group_keys = ["grain", "day_start_s", "category_id"]
    grouping_sets = [
        F.struct(
            *[
                value.alias(name)
                for name, value in zip(group_keys, (F.lit(grain), *values))
            ]
        )
        for grain, values in grains.items()
    ]
    action_flags = events.filter(is_action(*BEHAVIORS) & has("category_id")).select(
        floor_to(F.col("ts_s"), DAY_S).alias("day_start_s"),
        "category_id",
        "user_id",
        *[
            is_action(action).cast("long").alias(name)
            for name, action in metrics.items()
        ],
    )
    pre_agg_keys = ["day_start_s", "category_id", "user_id"]
    agg_exprs = [F.sum(name).alias(name) for name in metrics]
    return (
        spread(
            partial_aggregate(
                action_flags, pre_agg_keys, **dict.fromkeys(metrics, F.sum)
            ),
            ["user_id"],
        )
        .select(F.inline(F.array(*grouping_sets)), "user_id", *metrics)
        .groupBy(*group_keys, "user_id")
        .agg(*agg_exprs)
        .groupBy(*group_keys)
        .agg(*agg_exprs, F.count("user_id").alias("user_count"))
    )


def build_purchase_funnel(events: DataFrame) -> DataFrame:
    """Count the user-item pairs that reach the view, intent and purchase stages in each category.

    ``wanted`` requires an intent event (cart or favorite) at or after the first view, and
    ``bought`` requires a purchase at or after the first such event. Intent events are deduplicated
    to one per pair and second before the join.
    """
    funnel_keys = ["category_id", "user_id", "item_id"]
    valid_events = events.filter(has(*funnel_keys))
    event_time = F.col("ts_s")
    views_and_buys = valid_events.filter(is_action(VIEW, BUY)).withColumns(
        {
            "first_view": F.when(is_action(VIEW), event_time),
            "last_buy": F.when(is_action(BUY), event_time),
        }
    )
    viewed_pairs = aggregate_by_key(
        views_and_buys, funnel_keys, first_view=F.min, last_buy=F.max
    ).filter("first_view IS NOT NULL")
    partial_intents = partial_aggregate(
        valid_events.filter(is_action(CART, FAVORITE)), [*funnel_keys, "ts_s"]
    )
    distinct_intents = spread(partial_intents.drop("copies"), funnel_keys).distinct()
    return (
        viewed_pairs.join(distinct_intents, funnel_keys, "left")
        .groupBy(*funnel_keys, "last_buy")
        .agg(
            F.min(F.when(event_time >= F.col("first_view"), event_time)).alias(
                "first_wish"
            )
        )
        .groupBy("category_id")
        .agg(
            F.count("*").alias("viewed"),
            F.count("first_wish").alias("wanted"),
            F.count_if(F.col("last_buy") >= F.col("first_wish")).alias("bought"),
        )
    )


@query
def window_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic and the top three items' share of views per one-hour sliding window."""
    return summarize_window_traffic(tables.user_behavior(spark, data_dir))


WINDOW_TRAFFIC_SUMMARY_SQL = f"""
    SELECT *, hot_views / view_count AS hot_share
    FROM (SELECT window_end_ms, count(*) AS view_count, count(DISTINCT item_id) AS item_count,
                 count(DISTINCT user_id) AS viewer_count
          FROM {sql.windowed(sql.views())} GROUP BY ALL)
    JOIN (SELECT window_end_ms, CAST(sum(view_count) AS BIGINT) AS hot_views
          FROM {sql.hot_items(sql.views())} GROUP BY ALL) USING (window_end_ms)"""


@query
def category_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events of each behavior and active users by day and category, with subtotals."""
    return build_category_rollup(tables.user_behavior(spark, data_dir))


CATEGORY_TRAFFIC_ROLLUP_SQL = f"""
    SELECT ['day_category', 'day', 'category', 'all'][grouping(day_start_s, category_id) + 1]
           AS grain, day_start_s, category_id,
           count(*) FILTER (behavior = 'pv') AS view_count,
           count(*) FILTER (behavior = 'cart') AS cart_count,
           count(*) FILTER (behavior = 'fav') AS fav_count,
           count(*) FILTER (behavior = 'buy') AS buy_count, count(DISTINCT user_id) AS user_count
    FROM (SELECT *, {sql.floor_to("ts_s", 86400)} AS day_start_s FROM user_behavior
          WHERE behavior IN {BEHAVIORS} AND category_id IS NOT NULL AND ts_s IS NOT NULL)
    GROUP BY CUBE (day_start_s, category_id) HAVING count(*) > 0"""


@query
def category_purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's conversion funnel from view to cart or favorite to purchase."""
    return build_purchase_funnel(tables.user_behavior(spark, data_dir))


CATEGORY_PURCHASE_FUNNEL_SQL = """
    WITH complete AS (
        SELECT *, min(ts_s) FILTER (behavior = 'pv')
                  OVER (PARTITION BY category_id, user_id, item_id) AS first_view
        FROM user_behavior WHERE COLUMNS(*) IS NOT NULL
    ), pairs AS (
        SELECT category_id, user_id, item_id,
               min(ts_s) FILTER (behavior IN ('cart', 'fav') AND ts_s >= first_view) AS first_wish,
               max(ts_s) FILTER (behavior = 'buy') AS last_buy
        FROM complete WHERE first_view IS NOT NULL GROUP BY ALL
    )
    SELECT category_id, count(*) AS viewed, count(first_wish) AS wanted,
           count(*) FILTER (last_buy >= first_wish) AS bought
    FROM pairs GROUP BY ALL"""
