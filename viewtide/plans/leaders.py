"""Rank changes, streaks, conversion metrics and co-views for top-ranked items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.functions.time import floor_div
from viewtide.operators.actions import (
    BUY,
    CART,
    FAVORITE,
    VIEW,
    select_actions,
    has,
    is_action,
)
from viewtide.operators.grouping import aggregate_by_key
from viewtide.operators.joins import lookup_join, many_to_many_join
from viewtide.operators.ranking import top_n
from viewtide.operators.windows import (
    NUMBERED_HOUR,
    SLIDING_HOUR,
    Windows,
    window_counts,
)
from viewtide.plans.hot_items import rank_hot_items
from viewtide.sources import tables
from viewtide.storage.scratch import Materialized

# Number of consecutive windows per time bucket in the first pass of streak detection.
WINDOWS_PER_STRETCH = 1_000


def compute_rank_changes(
    rankings: DataFrame, windows: Windows = SLIDING_HOUR
) -> DataFrame:
    """Return each item's current rank, its rank one slide earlier, and the ``movement`` label."""
    slide_offset = F.col("steps_old")
    rank = F.col("rank")
    previous_rank = F.col("previous_rank")
    shifted_end_ms = F.col("window_end_ms") + windows.end_ms(slide_offset.cast("long"))
    movement = (
        F.when(previous_rank.isNull(), "in")
        .when(rank.isNull(), "out")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return (
        rankings.withColumn("steps_old", F.explode(F.lit([0, 1])))
        .groupBy(shifted_end_ms.alias("window_end_ms"), "item_id")
        .agg(
            F.max(F.when(slide_offset == 0, rank)).alias("rank"),
            F.max(F.when(slide_offset == 1, rank)).alias("previous_rank"),
        )
        .withColumn("movement", movement)
    )


def streaks(rankings: DataFrame, windows: Windows = SLIDING_HOUR) -> DataFrame:
    """Find each run of consecutive windows in which an item is on the leaderboard.

    To avoid skew from items that stay ranked for a long time, runs are first found within time
    buckets. Only runs that touch a bucket boundary are then merged across buckets per item.
    """
    window_index = F.call_function(
        "div", F.col("window_end_ms"), windows.end_ms(F.lit(1))
    )
    single_window_runs = rankings.select(
        "item_id",
        F.col("window_end_ms").alias("first_window_end_ms"),
        F.col("window_end_ms").alias("last_window_end_ms"),
        F.lit(1).alias("window_count"),
        F.col("rank").alias("best_rank"),
        F.col("view_count").alias("peak_view_count"),
        window_index.alias("last_window"),
    )
    last_window = F.col("last_window")
    bucket_before, bucket, bucket_after = (
        floor_div(window, WINDOWS_PER_STRETCH)
        for window in (
            last_window - F.col("window_count"),
            last_window,
            last_window + 1,
        )
    )
    partial_runs = _merge_adjacent_runs(single_window_runs, bucket)
    return _merge_adjacent_runs(
        partial_runs, F.when(bucket_before == bucket_after, bucket)
    ).drop("last_window")


def _merge_adjacent_runs(runs: DataFrame, part: Column) -> DataFrame:
    """Merge each item's contiguous runs that share the partition key ``part``."""
    window_spec = Window.partitionBy("item_id", "part").orderBy("last_window")
    # Gaps and islands: the window index minus the running window count is constant until a gap.
    island_id = F.col("last_window") - F.sum("window_count").over(window_spec)
    return (
        runs.withColumn("part", part)
        .withColumn("missed", island_id)
        .groupBy("item_id", "part", "missed")
        .agg(
            F.min("first_window_end_ms").alias("first_window_end_ms"),
            F.max("last_window_end_ms").alias("last_window_end_ms"),
            F.sum("window_count").alias("window_count"),
            F.min("best_rank").alias("best_rank"),
            F.max("peak_view_count").alias("peak_view_count"),
            F.max("last_window").alias("last_window"),
        )
        .drop("part", "missed")
    )


def with_conversion_metrics(
    rankings: DataFrame, events: DataFrame, windows: Windows = SLIDING_HOUR
) -> DataFrame:
    """Add each ranked item's cart, favorite and purchase counts and ``buy_rate`` for its window."""
    conversion_actions = (CART, FAVORITE, BUY)
    join_keys = ["window_end_ms", "item_id"]
    hot_items = Materialized(rankings)
    conversions = events.filter(is_action(*conversion_actions) & has("item_id"))
    counts = window_counts(
        conversions, ["item_id", "behavior"], windows, "action_count"
    )
    agg_exprs = [
        F.sum(F.when(is_action(action), F.col("action_count")).otherwise(0)).alias(
            f"{action}_count"
        )
        for action in conversion_actions
    ]
    return (
        hot_items.rows.join(
            lookup_join(counts, hot_items, join_keys, "left_semi"), join_keys, "left"
        )
        .groupBy(*rankings.columns)
        .agg(*agg_exprs)
        .withColumn("buy_rate", F.col("buy_count") / F.col("view_count"))
    )


def rank_co_viewed_items(
    rankings: DataFrame, events: DataFrame, top: int = 5
) -> DataFrame:
    """For each hot item in ``rankings``, return the ``top`` other items by shared viewer count.

    Only pairs containing a hot item are considered, and most are pruned before counting. Each hot
    item is first compared with a few of the most viewed items, giving a lower bound on the shared
    viewers needed to make its top N. Items with fewer total viewers cannot qualify, so pruning
    them keeps the result exact and skips the long tail, which a crawler would pair with every hot
    item. The remaining pairs for such a user are distributed across tasks to limit skew.
    """
    view_keys = ["user_id", "item_id"]
    distinct_views = Materialized(
        aggregate_by_key(select_actions(events, VIEW, *view_keys), view_keys).select(
            *view_keys
        )
    ).rows
    hot_items = rankings.select("item_id").distinct()
    hot_item_views = lookup_join(distinct_views, hot_items, ["item_id"], "left_semi")
    other_item_views = distinct_views.withColumnRenamed("item_id", "other_item_id")
    count_expr = F.count("*").alias("viewers")
    viewer_counts = Materialized(
        other_item_views.groupBy("other_item_id").agg(count_expr)
    )

    popular_items = viewer_counts.rows.orderBy(
        F.desc("viewers"), "other_item_id"
    ).limit(2 * top)
    popular_item_views = other_item_views.join(
        F.broadcast(popular_items), "other_item_id", "left_semi"
    )
    thresholds = (
        _rank_by_shared_viewers(hot_item_views.join(popular_item_views, "user_id"), top)
        .filter(F.col("rank") == top)
        .select("item_id", F.col("shared_viewers").alias("bar"))
    )
    views_with_threshold = lookup_join(
        hot_item_views, thresholds, ["item_id"], "left"
    ).fillna(1, "bar")
    min_thresholds = views_with_threshold.groupBy("user_id").agg(
        F.min("bar").alias("lowest_bar")
    )
    views_with_counts = lookup_join(other_item_views, viewer_counts, ["other_item_id"])
    candidates = lookup_join(views_with_counts, min_thresholds, ["user_id"]).filter(
        "viewers >= lowest_bar"
    )
    pairs = many_to_many_join(
        Materialized(candidates).rows, views_with_threshold, "user_id", "other_item_id"
    )
    return _rank_by_shared_viewers(pairs.filter(F.col("viewers") >= F.col("bar")), top)


def _rank_by_shared_viewers(pairs: DataFrame, top: int) -> DataFrame:
    shared_counts = (
        pairs.filter(F.col("item_id") != F.col("other_item_id"))
        .groupBy("item_id", "other_item_id")
        .agg(F.count("*").alias("shared_viewers"))
    )
    return top_n(shared_counts, ["item_id"], "shared_viewers", "other_item_id", top)


_BOARD = sql.hot_items(sql.views())


@query
def hot_item_rank_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entries, exits and rank changes in the top three at five-minute intervals."""
    return compute_rank_changes(rank_hot_items(tables.user_behavior(spark, data_dir)))


HOT_ITEM_RANK_MOVES_SQL = f"""
    WITH board AS {_BOARD}
    SELECT window_end_ms, item_id, rank, previous_rank,
           CASE WHEN previous_rank IS NULL THEN 'in' WHEN rank IS NULL THEN 'out'
                WHEN rank < previous_rank THEN 'up' WHEN rank > previous_rank THEN 'down'
                ELSE 'same' END AS movement
    FROM board FULL JOIN (
        SELECT window_end_ms + 300000 AS window_end_ms, item_id, rank AS previous_rank FROM board
    ) USING (window_end_ms, item_id)"""


@query
def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's runs of consecutive windows in the top three."""
    return streaks(rank_hot_items(tables.user_behavior(spark, data_dir)))


HOT_ITEM_STREAKS_SQL = f"""
    WITH board AS {_BOARD}, starts AS (
        SELECT item_id, window_end_ms AS first_window_end_ms FROM board now
        WHERE NOT EXISTS (FROM board WHERE item_id = now.item_id
                                       AND window_end_ms = now.window_end_ms - 300000)
    )
    SELECT board.item_id, first_window_end_ms, max(window_end_ms) AS last_window_end_ms,
           count(*) AS window_count, min(rank) AS best_rank, max(view_count) AS peak_view_count
    FROM board ASOF JOIN starts
      ON board.item_id = starts.item_id AND window_end_ms >= first_window_end_ms
    GROUP BY ALL"""


@query
def hot_item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hot items with their view, cart, favorite and purchase counts."""
    events = tables.user_behavior(spark, data_dir)
    return with_conversion_metrics(rank_hot_items(events), events)


HOT_ITEM_CONVERSION_SQL = f"""
    SELECT window_end_ms, rank, item_id, view_count,
           count(*) FILTER (behavior = 'cart') AS cart_count,
           count(*) FILTER (behavior = 'fav') AS fav_count,
           count(*) FILTER (behavior = 'buy') AS buy_count, buy_count / view_count AS buy_rate
    FROM {_BOARD} JOIN {sql.windowed("user_behavior")} USING (window_end_ms, item_id)
    GROUP BY window_end_ms, rank, item_id, view_count"""


@query
def hot_item_also_viewed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five co-viewed items for each item that was hot in any window."""
    events = tables.user_behavior(spark, data_dir)
    return rank_co_viewed_items(rank_hot_items(events, NUMBERED_HOUR), events)


_SHARED_VIEWERS = f"""(
    WITH seen AS (SELECT DISTINCT user_id, item_id FROM {sql.views()})
    SELECT hot.item_id, other.item_id AS other_item_id, count(*) AS shared_viewers
    FROM seen hot JOIN seen other ON hot.user_id = other.user_id AND hot.item_id <> other.item_id
    WHERE hot.item_id IN (SELECT item_id FROM {_BOARD}) GROUP BY ALL)"""
HOT_ITEM_ALSO_VIEWED_SQL = f"FROM {sql.top(_SHARED_VIEWERS, 'shared_viewers DESC, other_item_id', 'item_id', 5)}"
