"""Page view queries and counts for all items, not just the top N."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.functions.time import HOUR_S, event_time, floor_div
from viewtide.operators.actions import VIEW, is_action, item_views
from viewtide.operators.grouping import tasks_for
from viewtide.operators.ordered import with_position
from viewtide.operators.ranking import top_n
from viewtide.operators.windows import SLIDING_HOUR, Windows, window_counts
from viewtide.sources import tables
from viewtide.storage.results import write_table
from viewtide.storage.scratch import Materialized, scratch_paths

# Default as-of time for popularity scores: 2025-03-17 00:00 UTC.
SCORING_TIME_S = 1_742_169_600
_NEGLIGIBLE_WEIGHT = 1e-300
# Sliding windows expand each aggregation task's input into several times as many rows to sort.
_SORTS_PER_TASK = 2


def count_item_views_by_window(
    events: DataFrame, windows: Windows = SLIDING_HOUR
) -> DataFrame:
    """Count views per item and window as ``window_end_ms``, ``item_id`` and ``view_count``."""
    return window_counts(item_views(events), ["item_id"], windows)


def rank_all_items(counts: DataFrame) -> DataFrame:
    """Add each item's ``rank`` within its window, distributing large windows across tasks."""
    materialized = Materialized(counts).rows.withColumn(
        "fewer_views", -F.col("view_count")
    )
    ranked = with_position(
        materialized, ["fewer_views", "item_id"], "rank", group=["window_end_ms"]
    )
    return ranked.drop("fewer_views")


def sort_by_window_and_views(
    counts: DataFrame, windows: Windows = SLIDING_HOUR
) -> DataFrame:
    """Sort counts by window, descending views and item, in range partitions of bounded size.

    Sorting is fast when the first column decides most comparisons, which the window rarely does.
    An order-preserving ``place`` key is used as the sort prefix; the original columns break ties.
    """
    sort_cols = ["window_end_ms", F.desc("view_count"), "item_id"]
    item_id = F.col("item_id").cast("double")
    # Between -0.5 and 0.5 for any 64-bit id, so it never overrides a difference in view count.
    tiebreaker = F.signum(item_id) * F.sqrt(F.sqrt(F.abs(item_id))) / 2**17
    window_index = floor_div(F.col("window_end_ms"), windows.slide_s * 1000)
    return (
        counts.repartitionByRange(_SORTS_PER_TASK * tasks_for(counts), *sort_cols)
        .withColumn("place", window_index + 0.5 / (F.col("view_count") - tiebreaker))
        .sortWithinPartitions("place", *sort_cols)
        .drop("place")
    )


def find_peak_windows(events: DataFrame, windows: Windows = SLIDING_HOUR) -> DataFrame:
    """Return each item's earliest peak window and that window's share of the item's views.

    A count only increases in windows whose latest slot has views, so only those are evaluated.
    This limits each item to one row per slot, regardless of its view count.
    """
    if windows.size_s % windows.slide_s:
        raise ValueError("the window must be a whole number of slides")
    slot = windows.first(F.col("ts_s")).alias("slot")
    slot_counts = item_views(events).groupBy("item_id", slot).count()
    item_window = Window.partitionBy("item_id")
    rolling_window = item_window.orderBy("slot").rangeBetween(1 - windows.overlap, 0)
    candidates = slot_counts.select(
        "item_id",
        windows.end_ms(F.col("slot")).alias("window_end_ms"),
        F.sum("count").over(rolling_window).alias("peak_view_count"),
        F.sum("count").over(item_window).alias("total_views"),
    )
    peaks = top_n(candidates, ["item_id"], "peak_view_count", "window_end_ms", 1).drop(
        "rank"
    )
    return peaks.withColumn(
        "peak_share", F.col("peak_view_count") / F.col("total_views")
    )


def compute_decayed_popularity(
    events: DataFrame, as_of_s: int = SCORING_TIME_S, half_life_s: int = 6 * HOUR_S
) -> DataFrame:
    """Compute each item's count and exponentially decayed ``score`` of views before ``as_of_s``."""
    age_s = as_of_s - F.col("ts_s").cast("double")
    weight = F.pow(F.lit(0.5), age_s / half_life_s)
    return (
        item_views(events)
        .filter(F.col("ts_s") < as_of_s)
        .groupBy("item_id")
        .agg(
            F.count("*").alias("view_count"),
            F.sum(F.when(weight >= _NEGLIGIBLE_WEIGHT, weight).otherwise(0.0)).alias(
                "score"
            ),
        )
    )


@query
def event_time_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an ``event_time`` timestamp, derived from epoch seconds, to each archived event."""
    return tables.user_behavior(spark, data_dir).withColumn(
        "event_time", event_time(F.col("ts_s"))
    )


EVENT_TIME_ASSIGN_SQL = "SELECT *, to_timestamp(ts_s) AS event_time FROM user_behavior"


@query
def behavior_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the archive to page views: rows whose behavior is exactly ``pv``."""
    return tables.user_behavior(spark, data_dir).filter(is_action(VIEW))


BEHAVIOR_FILTER_SQL = "FROM user_behavior WHERE behavior = 'pv'"


@query
def keyed_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views per item over the whole archive, including views with a null timestamp."""
    views = behavior_filter(spark, data_dir).filter(F.col("item_id").isNotNull())
    return views.groupBy("item_id").agg(F.count("*").alias("view_count"))


KEYED_COUNT_SQL = f"""
    SELECT item_id, count(*) AS view_count {BEHAVIOR_FILTER_SQL} AND item_id IS NOT NULL
    GROUP BY ALL"""


@query
def sliding_window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of item view counts for one-hour windows sliding every five minutes."""
    (output_path,) = scratch_paths(spark, "counts")
    return write_table(
        count_item_views_by_window(tables.user_behavior(spark, data_dir)), output_path
    )


SLIDING_WINDOW_COUNT_SQL = f"FROM {sql.item_counts(sql.windowed(sql.views()))}"


@query
def window_result_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item view counts per one-hour sliding window, with start and end timestamps."""
    end_s = floor_div(F.col("window_end_ms"), 1000)
    return count_item_views_by_window(tables.user_behavior(spark, data_dir)).select(
        "item_id",
        "window_end_ms",
        "view_count",
        event_time(end_s - SLIDING_HOUR.size_s).alias("window_start"),
        event_time(end_s).alias("window_end"),
    )


WINDOW_RESULT_PROJECT_SQL = f"""
    SELECT item_id, window_end_ms, view_count,
           to_timestamp(window_end_ms // 1000 - 3600) AS window_start,
           to_timestamp(window_end_ms // 1000) AS window_end
    {SLIDING_WINDOW_COUNT_SQL}"""


@query
def window_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all viewed items within each one-hour sliding window."""
    return rank_all_items(
        count_item_views_by_window(tables.user_behavior(spark, data_dir))
    )


WINDOW_RANK_SQL = f"""
    SELECT *,
           row_number() OVER (PARTITION BY window_end_ms ORDER BY view_count DESC, item_id) AS rank
    {SLIDING_WINDOW_COUNT_SQL}"""


@query
def window_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all counts for export by window, then by descending view count."""
    return sort_by_window_and_views(
        count_item_views_by_window(tables.user_behavior(spark, data_dir))
    )


WINDOW_SORT_SQL = (
    f"{SLIDING_WINDOW_COUNT_SQL} ORDER BY window_end_ms, view_count DESC, item_id"
)


@query
def item_peak_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's peak one-hour sliding window and its share of the item's views."""
    return find_peak_windows(tables.user_behavior(spark, data_dir))


_PEAKS = sql.top(
    f"({SLIDING_WINDOW_COUNT_SQL})", "view_count DESC, window_end_ms", "item_id", 1
)
ITEM_PEAK_WINDOW_SQL = f"""
    SELECT item_id, window_end_ms, peak.view_count AS peak_view_count,
           total_views, peak.view_count / total_views AS peak_share
    FROM {_PEAKS} peak
    JOIN (SELECT item_id, count(*) AS total_views FROM {sql.views()} GROUP BY ALL)
    USING (item_id)"""


@query
def decayed_item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score item popularity at a fixed point in time, decaying views with a six-hour half-life."""
    return compute_decayed_popularity(tables.user_behavior(spark, data_dir))


DECAYED_ITEM_POPULARITY_SQL = f"""
    SELECT item_id, count(*) AS view_count, sum(if(weight < 1e-300, 0, weight)) AS score
    FROM (SELECT item_id, pow(0.5, ({SCORING_TIME_S} - ts_s) / 21600) AS weight
          FROM {sql.views()} WHERE ts_s < {SCORING_TIME_S})
    GROUP BY ALL"""
