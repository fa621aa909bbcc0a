"""Variants of the hourly item-view leaderboard with different keys, measures or windows."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.functions.time import DAY_S, HOUR_S, MINUTE_S, floor_to
from viewtide.operators.actions import (
    BEHAVIORS,
    VIEW,
    select_actions,
    has,
    is_action,
    item_views,
)
from viewtide.operators.grouping import partial_aggregate
from viewtide.operators.joins import lookup_join
from viewtide.operators.ranking import leaderboard, top_n
from viewtide.operators.windows import (
    FIVE_MINUTES,
    IN_SPAN,
    SLIDING_HOUR,
    Windows,
    sum_by_window,
    window_counts,
    window_distinct_counts,
    with_window_span,
)
from viewtide.plans.hot_items import DEFAULT_TOP_N, rank_hot_items
from viewtide.session import get_shuffle_parallelism
from viewtide.sources import tables
from viewtide.storage.results import write_table
from viewtide.storage.scratch import scratch_paths

# Five-minute, hourly and daily windows, each mapped to its top-N limit.
DEFAULT_LEADERBOARDS = {
    Windows(5 * MINUTE_S, MINUTE_S): 3,
    SLIDING_HOUR: 10,
    Windows(DAY_S, HOUR_S): 100,
}


def rank_categories(
    events: DataFrame, windows: Windows = SLIDING_HOUR, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank categories by views per window, including each one's count of distinct viewed items."""
    views = events.filter(is_action(VIEW) & has("category_id"))
    counts = window_distinct_counts(
        views, ["category_id"], "item_id", windows, "item_count"
    )
    return top_n(counts, ["window_end_ms"], "view_count", "category_id", top)


def rank_within_categories(
    events: DataFrame, windows: Windows = SLIDING_HOUR, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank items by views per window and category, using the category recorded on each view."""
    # Each task emits its local top N per category. Salting limits a category to a few partitions,
    # so most of its items are pruned locally while a skewed category is still split across tasks.
    salt = F.pmod(
        F.xxhash64("item_id"), F.lit(get_shuffle_parallelism(events.sparkSession))
    )
    views = select_actions(events, VIEW, "category_id", "item_id").withColumn(
        "slice", salt
    )
    partition_keys = ["category_id", "slice"]
    counts = window_counts(
        views, [*partition_keys, "item_id"], windows, together=partition_keys
    ).drop("slice")
    return top_n(counts, ["window_end_ms", "category_id"], "view_count", "item_id", top)


def rank_per_behavior(
    events: DataFrame, windows: Windows = SLIDING_HOUR, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank items per window and behavior (view, cart, favorite, buy) in a single pass."""
    valid_events = events.filter(is_action(*BEHAVIORS) & has("item_id"))
    counts = window_counts(
        valid_events, ["behavior", "item_id"], windows, "action_count"
    )
    return leaderboard(counts, top, "action_count", group=["window_end_ms", "behavior"])


def rank_by_viewers(
    events: DataFrame, windows: Windows = SLIDING_HOUR, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank items by distinct viewers per window, so page reloads cannot inflate the ranking."""
    views = select_actions(events, VIEW, "item_id", "user_id")
    counts = window_distinct_counts(
        views, ["item_id"], "user_id", windows, "viewer_count"
    )
    ranked = leaderboard(counts, top, "viewer_count")
    return ranked.select(
        "window_end_ms", "rank", "item_id", "viewer_count", "view_count"
    )


def build_leaderboards(
    events: DataFrame, top_by_window: Mapping[Windows, int] = DEFAULT_LEADERBOARDS
) -> DataFrame:
    """Build and union several leaderboards, identified by ``size_s``.

    The log is scanned once and pre-aggregated by item and time slot, using the largest slot size
    that aligns with every window boundary.
    """
    slot_s = math.gcd(
        *(math.gcd(windows.size_s, windows.slide_s) for windows in top_by_window)
    )
    slot_start = floor_to(F.col("ts_s"), slot_s).alias("ts_s")
    slot_counts = partial_aggregate(
        item_views(events).select("item_id", slot_start), ["item_id", "ts_s"]
    )

    def build_leaderboard(windows: Windows, top: int) -> DataFrame:
        measures = {"view_count": IN_SPAN}
        counts = sum_by_window(
            with_window_span(slot_counts, windows),
            ["item_id"],
            windows,
            measures,
            combined=True,
        )
        window_size = F.lit(windows.size_s).cast("long").alias("size_s")
        return leaderboard(counts, top).select(window_size, "*")

    return reduce(
        DataFrame.unionByName,
        (build_leaderboard(*spec) for spec in top_by_window.items()),
    )


def rank_by_gain(
    events: DataFrame, windows: Windows = SLIDING_HOUR, top: int = DEFAULT_TOP_N
) -> DataFrame:
    """Rank items per window by their increase in views over the preceding non-overlapping window.

    A view's span is doubled: it counts as current in its own windows and as previous in those one
    window length later. That gives both counts in one aggregation and avoids a self-join.
    """
    spans = with_window_span(
        select_actions(events, VIEW, "item_id"), windows
    ).withColumns(
        {
            "last_own_window": F.col("last_window"),
            "last_window": windows.last(F.col("ts_s") + windows.size_s),
        }
    )
    measures = {
        "view_count": "if(first_window <= {window} AND {window} <= last_own_window, 1, 0)",
        "previous_count": "if(last_own_window < {window} AND {window} <= last_window, 1, 0)",
    }
    counts = sum_by_window(spans, ["item_id"], windows, measures)
    gains = counts.withColumn("gain", F.col("view_count") - F.col("previous_count"))
    return leaderboard(gains.filter(F.col("gain") > 0), top, "gain")


def find_crawlers(
    events: DataFrame, slots: Windows = FIVE_MINUTES, max_views: int = 30
) -> DataFrame:
    """Return users with more than ``max_views`` views in any slot, with their peak slot count."""
    return (
        select_actions(events, VIEW, "user_id", "item_id")
        .groupBy("user_id", slots.first(F.col("ts_s")))
        .count()
        .filter(F.col("count") > max_views)
        .groupBy("user_id")
        .agg(F.max("count").alias("peak_slot_views"))
    )


def rank_without_crawlers(
    events: DataFrame,
    crawler_path: str,
    windows: Windows = SLIDING_HOUR,
    top: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Write detected crawlers to ``crawler_path`` and rank hot items excluding their views."""
    crawlers = write_table(find_crawlers(events), crawler_path)
    non_crawler_views = lookup_join(
        item_views(events), crawlers, ["user_id"], "left_anti"
    )
    return rank_hot_items(non_crawler_views, windows, top)


@query
def hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed categories per one-hour sliding window."""
    return rank_categories(tables.user_behavior(spark, data_dir))


_CATEGORY_COUNTS = f"""(
    SELECT window_end_ms, category_id, count(*) AS view_count, count(DISTINCT item_id) AS item_count
    FROM {sql.windowed(sql.views(needs="category_id"))} GROUP BY ALL)"""
HOT_CATEGORIES_SQL = f"FROM {sql.top(_CATEGORY_COUNTS, 'view_count DESC, category_id')}"


@query
def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per category and one-hour sliding window."""
    return rank_within_categories(tables.user_behavior(spark, data_dir))


_CATEGORY_ITEM_COUNTS = f"""(
    SELECT window_end_ms, category_id, item_id, count(*) AS view_count
    FROM {sql.windowed(sql.views(needs="category_id item_id"))} GROUP BY ALL)"""
HOT_ITEMS_PER_CATEGORY_SQL = (
    f"FROM {sql.top(_CATEGORY_ITEM_COUNTS, group='window_end_ms, category_id')}"
)


@query
def hot_items_per_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items per behavior and one-hour sliding window."""
    return rank_per_behavior(tables.user_behavior(spark, data_dir))


_ACTION_COUNTS = f"""(
    SELECT window_end_ms, behavior, item_id, count(*) AS action_count
    FROM {sql.windowed("user_behavior")}
    WHERE behavior IN {BEHAVIORS} AND item_id IS NOT NULL AND ts_s IS NOT NULL GROUP BY ALL)"""
HOT_ITEMS_PER_BEHAVIOR_SQL = f"FROM {sql.top(_ACTION_COUNTS, 'action_count DESC, item_id', 'window_end_ms, behavior')}"


@query
def hot_items_by_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items by distinct viewers per one-hour sliding window."""
    return rank_by_viewers(tables.user_behavior(spark, data_dir))


_VIEWER_COUNTS = f"""(
    SELECT window_end_ms, item_id, count(DISTINCT user_id) AS viewer_count, count(*) AS view_count
    FROM {sql.windowed(sql.views(needs="user_id item_id"))} GROUP BY ALL)"""
HOT_ITEMS_BY_VIEWERS_SQL = (
    f"FROM {sql.top(_VIEWER_COUNTS, 'viewer_count DESC, item_id')}"
)


@query
def hot_items_multi_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute top 3, hourly top 10 and daily top 100 in one DataFrame."""
    return build_leaderboards(tables.user_behavior(spark, data_dir))


HOT_ITEMS_MULTI_WINDOW_SQL = " UNION ALL ".join(
    f"SELECT CAST({size_s} AS BIGINT) AS size_s, * "
    f"FROM {sql.top(sql.item_counts(sql.windowed(sql.views(), size_s, slide_s)), n=n)}"
    for size_s, slide_s, n in [(300, 60, 3), (3600, 300, 10), (86400, 3600, 100)]
)


@query
def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items by hour-over-hour increase in views, at five-minute intervals."""
    return rank_by_gain(tables.user_behavior(spark, data_dir))


_GAINS = f"""(
    WITH counts AS {sql.item_counts(sql.windowed(sql.views()))}
    SELECT now.*, coalesce(before.view_count, 0) AS previous_count,
           now.view_count - previous_count AS gain
    FROM counts now LEFT JOIN counts before
      ON before.item_id = now.item_id AND before.window_end_ms = now.window_end_ms - 3600000
    WHERE gain > 0)"""
TRENDING_ITEMS_SQL = f"FROM {sql.top(_GAINS, 'gain DESC, item_id')}"


@query
def hot_items_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the users flagged as crawlers by view rate and rank hot items without them."""
    (crawler_path,) = scratch_paths(spark, "crawlers")
    return rank_without_crawlers(tables.user_behavior(spark, data_dir), crawler_path)


_NON_CRAWLER_VIEWS = f"""(
    FROM {sql.views()} ANTI JOIN (
        SELECT user_id FROM {sql.views()}
        GROUP BY user_id, {sql.floor_to("ts_s", 300)} HAVING count(*) > 30
    ) USING (user_id))"""
HOT_ITEMS_WITHOUT_CRAWLERS_SQL = f"FROM {sql.hot_items(_NON_CRAWLER_VIEWS)}"
