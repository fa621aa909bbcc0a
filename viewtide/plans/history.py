"""Ranking history maintenance: daily backfills and corrections for late-arriving views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.functions.time import DAY_S, day_start
from viewtide.operators.actions import item_views
from viewtide.operators.ranking import leaderboard
from viewtide.operators.windows import (
    IN_SPAN,
    SLIDING_HOUR,
    Windows,
    explode_spans_to_windows,
    last_second,
    trim_spans_before,
    sum_by_window,
    with_window_span,
)
from viewtide.plans.hot_items import DEFAULT_TOP_N, rank_hot_items
from viewtide.sources import tables
from viewtide.storage.results import ResultFolder
from viewtide.storage.scratch import Materialized, scratch_paths

_RANKING_KEYS = ["window_end_ms", "rank"]


class RankingHistory:
    """Stored rankings, partitioned by ``day_start_s``: the UTC day of a window's last second."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        windows: Windows = SLIDING_HOUR,
        top: int = DEFAULT_TOP_N,
    ) -> None:
        self.table = ResultFolder(spark, path, "day_start_s")
        self._windows = windows
        self._top = top

    def build(self, events: DataFrame) -> None:
        """Overwrite the entire history."""
        self.table.replace(self._rank(events))

    def rebuild(self, events: DataFrame, first_day_s: int, last_day_s: int) -> None:
        """Overwrite the day partitions from ``first_day_s`` to ``last_day_s``, inclusive.

        Reads only the events for those days, plus a lookback of one window length.
        """
        if first_day_s % DAY_S or last_day_s % DAY_S or first_day_s > last_day_s:
            raise ValueError(
                "give the UTC midnights of the first and the last day, in that order"
            )
        event_time = F.col("ts_s")
        events_in_range = events.filter(
            event_time.between(first_day_s - self._windows.size_s, last_day_s + DAY_S)
        )
        self.rebuild_days(events_in_range, range(first_day_s, last_day_s + 1, DAY_S))

    def rebuild_days(self, events: DataFrame, days: Sequence[int]) -> None:
        """Overwrite the given day partitions. ``events`` must fully cover their windows."""
        self.table.replace(
            self._rank(events).filter(F.col("day_start_s").isin(*days)), days
        )

    def days_holding(self, events: DataFrame) -> list[int]:
        """Return the day partitions whose windows contain any of ``events``."""
        spans = (
            with_window_span(events, self._windows)
            .select("first_window", "last_window")
            .distinct()
        )
        days = _with_day_partition(explode_spans_to_windows(spans, self._windows)).agg(
            F.collect_set("day_start_s")
        )
        return sorted(days.first()[0])

    def publish_on_time(self, feed: DataFrame) -> None:
        """Overwrite the history using only the views that arrived before each window ended."""
        windows = self._windows
        first_after_arrival = windows.first(F.unix_seconds("arrival_time"))
        spans = trim_spans_before(
            with_window_span(item_views(feed), windows), first_after_arrival
        )
        counts = sum_by_window(spans, ["item_id"], windows, {"view_count": IN_SPAN})
        self.table.replace(_with_day_partition(leaderboard(counts, self._top)))

    def repair(self, feed: DataFrame) -> DataFrame:
        """Recompute rankings from all of ``feed``, upsert changed rows and return the comparison.

        Views are only ever added to a window, so stored ranks never need to be deleted.
        """
        stored = self.table.read().select(
            *_RANKING_KEYS,
            F.col("item_id").alias("old_item_id"),
            F.col("view_count").alias("old_view_count"),
        )
        joined = (
            self._rank(feed)
            .join(stored, _RANKING_KEYS, "left")
            .withColumn("outcome", _change_type())
        )
        is_changed = F.col("outcome") != "kept"
        day = F.col("day_start_s")
        comparison = Materialized(joined, days=F.collect_set(F.when(is_changed, day)))
        if changed_days := comparison.totals["days"]:
            existing = self.table.read().filter(day.isin(changed_days))
            changes = comparison.rows.filter(is_changed).select(*existing.columns)
            self.table.replace(
                changes.unionByName(existing.join(changes, _RANKING_KEYS, "left_anti")),
                changed_days,
            )
        return comparison.rows.drop("day_start_s")

    def _rank(self, events: DataFrame) -> DataFrame:
        return _with_day_partition(rank_hot_items(events, self._windows, self._top))


def _with_day_partition(rankings: DataFrame) -> DataFrame:
    return rankings.select(day_start(last_second("window_end_ms")), "*")


def _change_type() -> Column:
    same_item = F.col("old_item_id") == F.col("item_id")
    same_count = F.col("old_view_count") == F.col("view_count")
    return (
        F.when(F.col("old_item_id").isNull(), "inserted")
        .when(same_item & same_count, "kept")
        .otherwise("updated")
    )


@query
def hot_items_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranking history by day, backfill its middle day, and return the stored table."""
    events = tables.user_behavior(spark, data_dir)
    history = RankingHistory(spark, *scratch_paths(spark, "history"))
    history.build(events)
    if days := history.table.partitions:
        middle_day = days[len(days) // 2]
        history.rebuild(events, middle_day, middle_day)
    return history.table.read()


HOT_ITEMS_DAILY_BACKFILL_SQL = f"""
    SELECT {sql.floor_to("window_end_ms // 1000 - 1", 86400)} AS day_start_s, *
    FROM {sql.hot_items(sql.views())}"""


@query
def hot_items_late_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish on-time rankings, correct them for late-arriving views, and report the changes."""
    feed = tables.behavior_feed(spark, data_dir)
    history = RankingHistory(spark, *scratch_paths(spark, "history"))
    history.publish_on_time(feed)
    return history.repair(feed)


_ON_TIME = (
    f"{sql.windowed(sql.views('behavior_feed'))} WHERE {sql.ARRIVAL_MS} < window_end_ms"
)
HOT_ITEMS_LATE_REPAIR_SQL = f"""
    SELECT repaired.*, published.item_id AS old_item_id, published.view_count AS old_view_count,
           CASE WHEN old_item_id IS NULL THEN 'inserted'
                WHEN old_item_id = repaired.item_id AND old_view_count = repaired.view_count
                THEN 'kept' ELSE 'updated' END AS outcome
    FROM {sql.hot_items(sql.views("behavior_feed"))} repaired
    LEFT JOIN {sql.top(sql.item_counts(_ON_TIME))} published USING (window_end_ms, rank)"""
