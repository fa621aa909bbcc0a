"""Measure the impact of out-of-order events on jobs that close windows on event time.

Each row is compared with the exact event-time clock at its arrival, so unlike a live stream the
results do not depend on micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.functions.time import floor_div
from viewtide.operators.actions import viewed_item
from viewtide.operators.ordered import with_preceding_max
from viewtide.operators.ranking import leaderboard
from viewtide.operators.windows import (
    FIVE_MINUTES,
    IN_SPAN,
    NUMBERED_HOUR,
    SLIDING_HOUR,
    Windows,
    trim_spans_before,
    sum_by_window,
    with_window_span,
)
from viewtide.plans.hot_items import DEFAULT_TOP_N
from viewtide.sources import tables
from viewtide.storage.results import write_table
from viewtide.storage.scratch import Materialized, scratch_paths

# Default watermark delays to compare, in seconds.
CANDIDATE_DELAYS_S = (0, 5, 30, 60, 300, 600, 1800, 3600)
_SLOTS_PER_BUCKET = 64


def get_views_with_event_clock(
    feed: DataFrame, windows: Windows = SLIDING_HOUR
) -> DataFrame:
    """Return views with their window span and ``clock_s``, the event-time clock at arrival.

    The clock is the maximum ``ts_s`` of all rows that arrived earlier, including non-view events.
    The feed is scanned once, and the clock is computed from a materialized four-column projection.
    """
    rows = feed.filter(F.col("ts_s").isNotNull()).select(
        F.unix_micros("arrival_time").alias("arrival_us"),
        "record_id",
        viewed_item().alias("item_id"),
        "ts_s",
    )
    projected = Materialized(rows)
    order_by = ["arrival_us", "record_id"]
    with_clock = with_preceding_max(
        projected.rows, "ts_s", order_by, "clock_s", size=projected.count
    )
    return with_window_span(with_clock.filter(F.col("item_id").isNotNull()), windows)


def rank_on_time_views(
    feed: DataFrame,
    windows: Windows = SLIDING_HOUR,
    top: int = DEFAULT_TOP_N,
    delay_s: int = 0,
) -> DataFrame:
    """Rank hot items, counting each view only in the windows still open when it arrived."""
    open_spans = trim_spans_before(
        get_views_with_event_clock(feed, windows), _first_open_window(windows, delay_s)
    )
    return leaderboard(
        sum_by_window(open_spans, ["item_id"], windows, {"view_count": IN_SPAN}), top
    )


def late_views(
    feed: DataFrame, windows: Windows = NUMBERED_HOUR, delay_s: int = 0
) -> DataFrame:
    """Return views that missed a window, with their event-time lag and missed window count."""
    return (
        get_views_with_event_clock(feed, windows)
        .select(
            "record_id",
            "item_id",
            "ts_s",
            F.try_subtract("clock_s", "ts_s").alias("behind_s"),
            _missed_window_count(windows, delay_s).alias("missed_windows"),
        )
        .filter(F.col("missed_windows") > 0)
    )


def count_late_views_by_window(
    feed: DataFrame, windows: Windows = SLIDING_HOUR, delay_s: int = 0
) -> DataFrame:
    """Count each window's total views and those that arrived after it closed."""
    first_open = _first_open_window(windows, delay_s)
    views = get_views_with_event_clock(feed, windows).withColumn(
        "first_open", first_open
    )
    dropped_expr = f"if({{window}} < first_open, {IN_SPAN}, 0)"
    return sum_by_window(
        views, [], windows, {"view_count": IN_SPAN, "dropped_views": dropped_expr}
    )


def count_late_views_by_delay(
    feed: DataFrame,
    windows: Windows = NUMBERED_HOUR,
    delays_s: Sequence[int] = CANDIDATE_DELAYS_S,
) -> DataFrame:
    """For each watermark delay, count the views that would miss some or all of their windows."""

    def build_lateness_metrics(delay_s: int) -> Column:
        missed_count = _missed_window_count(windows, delay_s)
        return F.struct(
            F.lit(delay_s).cast("long").alias("delay_s"),
            F.count("*").alias("view_count"),
            F.count_if(missed_count > 0).alias("late_views"),
            F.count_if(missed_count == _span_length()).alias("lost_views"),
            F.coalesce(F.sum(missed_count), F.lit(0)).alias("missed_windows"),
        )

    per_delay = F.array(*map(build_lateness_metrics, delays_s)).alias("per_delay")
    return (
        get_views_with_event_clock(feed, windows)
        .agg(per_delay)
        .select(F.inline("per_delay"))
    )


def compute_collector_progress(
    feed: DataFrame, slots: Windows = FIVE_MINUTES
) -> DataFrame:
    """Compute each collector's row count and watermark, and the minimum watermark, per arrival slot.

    A collector appears in every non-empty slot from its first row onward. Its watermark is
    forward-filled until its next report, using an equi-join on slot buckets to match the slots
    in between.
    """
    slot = F.col("slot")
    reports = feed.groupBy(
        "collector", slots.first(F.unix_seconds("arrival_time")).alias("report_slot")
    ).agg(F.count("*").alias("row_count"), F.max("ts_s").alias("newest_s"))
    active_slots = reports.select(F.col("report_slot").alias("slot")).distinct()
    window_spec = Window.partitionBy("collector").orderBy("report_slot")
    final_slot = active_slots.agg(F.max(slot)).scalar()
    buckets = F.sequence(
        *[_slot_bucket(F.col(name)) for name in ("report_slot", "holds_until")]
    )
    report_intervals = reports.withColumns(
        {
            "watermark_s": F.max("newest_s").over(window_spec),
            "holds_until": F.coalesce(
                F.lead("report_slot").over(window_spec) - 1, final_slot
            ),
        }
    ).withColumn("stretch", F.explode(buckets))
    return (
        report_intervals.join(
            active_slots.withColumn("stretch", _slot_bucket(slot)), "stretch"
        )
        .filter(slot.between(F.col("report_slot"), F.col("holds_until")))
        .select(
            slots.end_ms(slot).alias("slot_end_ms"),
            "collector",
            F.expr("if(slot = report_slot, row_count, 0)").alias("row_count"),
            "watermark_s",
            F.min("watermark_s")
            .over(Window.partitionBy(slot))
            .alias("overall_watermark_s"),
        )
    )


def _slot_bucket(slot: Column) -> Column:
    return floor_div(slot, _SLOTS_PER_BUCKET)


def _first_open_window(windows: Windows, delay_s: int) -> Column:
    return windows.first(F.try_subtract("clock_s", F.lit(delay_s)))


def _span_length() -> Column:
    return F.col("last_window") - F.col("first_window") + 1


def _missed_window_count(windows: Windows, delay_s: int) -> Column:
    closed_count = F.greatest(
        _first_open_window(windows, delay_s) - F.col("first_window"), F.lit(0)
    )
    return F.least(closed_count, _span_length())


_FEED_WITH_EVENT_CLOCK = """(
    SELECT *, max(ts_s) OVER (ORDER BY arrival_time, record_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_s
    FROM behavior_feed)"""
_VIEW_WINDOWS = f"""(
    SELECT *, coalesce(clock_s >= window_end_ms // 1000, false) AS missed
    FROM {sql.windowed(sql.views(_FEED_WITH_EVENT_CLOCK))})"""


@query
def hot_items_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hot items with no watermark delay, dropping late views from closed windows."""
    return rank_on_time_views(tables.behavior_feed(spark, data_dir))


HOT_ITEMS_LATE_DROP_SQL = (
    f"FROM {sql.top(sql.item_counts(f'{_VIEW_WINDOWS} WHERE NOT missed'))}"
)


@query
def late_view_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the views that arrived too late for at least one window to a side table."""
    (side_table_path,) = scratch_paths(spark, "late_views")
    return write_table(
        late_views(tables.behavior_feed(spark, data_dir)), side_table_path
    )


LATE_VIEW_LOG_SQL = f"""
    SELECT record_id, item_id, ts_s, clock_s - ts_s AS behind_s, count(*) AS missed_windows
    FROM {_VIEW_WINDOWS} WHERE missed GROUP BY ALL"""


@query
def late_event_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views dropped from each one-hour sliding window with no watermark delay."""
    return count_late_views_by_window(tables.behavior_feed(spark, data_dir))


LATE_EVENT_DROP_SQL = f"""
    SELECT window_end_ms, count(*) AS view_count, count(*) FILTER (missed) AS dropped_views
    FROM {_VIEW_WINDOWS} GROUP BY ALL"""


@query
def watermark_delay_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views that each candidate watermark delay would drop."""
    return count_late_views_by_delay(tables.behavior_feed(spark, data_dir))


WATERMARK_DELAY_LOSSES_SQL = " UNION ALL ".join(f"""
    SELECT CAST({delay_s} AS BIGINT) AS delay_s, count(*) AS view_count,
           count(*) FILTER (misses > 0) AS late_views, count(*) FILTER (misses = 12) AS lost_views,
           CAST(coalesce(sum(misses), 0) AS BIGINT) AS missed_windows
    FROM (SELECT count(*) FILTER (clock_s >= window_end_ms // 1000 + {delay_s}) AS misses
          FROM {_VIEW_WINDOWS} GROUP BY record_id)""" for delay_s in CANDIDATE_DELAYS_S)


@query
def collector_watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-collector and overall watermarks to identify the source delaying window closure."""
    return compute_collector_progress(tables.behavior_feed(spark, data_dir))


COLLECTOR_WATERMARK_PROGRESS_SQL = f"""
    WITH reports AS (
        SELECT {sql.floor_to(sql.ARRIVAL_MS, 300000)} + 300000 AS report_end_ms, collector,
               count(*) AS n, max(ts_s) AS newest_s
        FROM behavior_feed GROUP BY ALL
    ), progress AS (
        SELECT slot_end_ms, collector, max(if(report_end_ms = slot_end_ms, n, 0)) AS row_count,
               max(newest_s) AS watermark_s
        FROM (SELECT DISTINCT report_end_ms AS slot_end_ms FROM reports)
        JOIN reports ON report_end_ms <= slot_end_ms GROUP BY ALL
    )
    SELECT *, min(watermark_s) OVER (PARTITION BY slot_end_ms) AS overall_watermark_s
    FROM progress"""
