"""Hot-item rankings over a feed from multiple collectors, any of which may become idle.

A window stays open until the slowest active collector reaches its end. Spark's watermark cannot
exclude idle sources, so this job tracks per-collector watermarks itself. It checks them at each
minute boundary of arrival time, which makes the result independent of micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.functions.time import MINUTE_S, floor_div
from viewtide.operators.actions import item_views
from viewtide.operators.joins import lookup_join
from viewtide.operators.ranking import leaderboard
from viewtide.operators.windows import (
    IN_SPAN,
    SLIDING_HOUR,
    Windows,
    last_second,
    trim_spans_before,
    sum_by_window,
    with_window_span,
)
from viewtide.plans.hot_items import DEFAULT_TOP_N
from viewtide.session import cached
from viewtide.sources import tables
from viewtide.storage.increments import ExpiringTable
from viewtide.storage.results import append_once, declare_result_schema
from viewtide.storage.scratch import Materialized
from viewtide.storage.table import BatchId, Table
from viewtide.streaming.job import StreamJob
from viewtide.streaming.missed import MISSED_VIEWS, missed_windows
from viewtide.streaming.reprocess import reprocess

IDLE_TIMEOUT_S = 10 * MINUTE_S
# Watermark checks are indexed by minutes since the epoch.
_CHECK_INTERVAL_US = MINUTE_S * 10**6
_RANKINGS_SCHEMA = (
    "window_end_ms long, rank long, item_id long, view_count long, closed_at_ms long"
)


def idle_sources_job(
    feed: DataFrame,
    output: str,
    checkpoint: str,
    windows: Windows = SLIDING_HOUR,
    top: int = DEFAULT_TOP_N,
    idle_s: int = IDLE_TIMEOUT_S,
    missed: str | None = None,
) -> StreamJob:
    """Append each window's ranking, with ``closed_at_ms``, from a feed in arrival order.

    A window closes at the first check where every collector active within ``idle_s`` has reached
    its end. Late views are written to the ``missed`` directory. Windows flushed at end of input
    have a null ``closed_at_ms``.
    """
    job = StreamJob(feed.sparkSession, checkpoint)
    job.pin(windows=windows)
    finalizer = _WindowFinalizer(
        job, output, missed or job.state_path(MISSED_VIEWS), windows, top, idle_s
    )
    return job.each_batch(feed, finalizer.update).on_finish(finalizer.close_all)


class _WindowFinalizer:
    """Tracks each collector's latest progress and the view counts of open windows."""

    def __init__(
        self,
        job: StreamJob,
        output: str,
        missed: str,
        windows: Windows,
        top: int,
        idle_s: int,
    ) -> None:
        self._collectors = Table(job.spark, job.state_path("collectors"))
        self._counts = ExpiringTable(job.spark, job.state_path("counts"), "last_window")
        self._last_batch = BatchId(f"{job.stream_id}-end", 0)
        self._output, self._missed = output, missed
        self._windows = windows
        self._top = top
        self._idle_s = idle_s
        declare_result_schema(job.spark.createDataFrame([], _RANKINGS_SCHEMA), output)

    def update(self, feed: DataFrame, batch_id: BatchId) -> None:
        """Process a micro-batch idempotently, saving collector state last to mark it complete."""
        if self._collectors.has_applied(batch_id):
            return
        prev_closed = self._collectors.notes.get("closed")
        with cached(feed):
            progress = Materialized(self._reports(feed), last_check=F.max("check") - 1)
            checks = Materialized(self._checks(progress), closed=F.max("closed_before"))
            self._count(feed, checks, batch_id)
        if (
            last_closed := checks.totals["closed"]
        ) != prev_closed and self._counts.table.exists:
            rankings_df = self._rank(prev_closed, last_closed)
            self._publish(
                _with_close_time(rankings_df, checks.rows, self._windows), batch_id
            )
        self._collectors.replace(
            progress.rows.filter("next_check IS NULL").drop("next_check"),
            batch_id,
            closed=last_closed,
            last_check=progress.totals["last_check"],
        )

    def close_all(self) -> None:
        if self._counts.table.exists:
            rankings_df = self._rank(self._collectors.notes.get("closed"), None)
            null_close_time = F.lit(None).cast("long")
            self._publish(
                rankings_df.withColumn("closed_at_ms", null_close_time),
                self._last_batch,
            )

    def _reports(self, feed: DataFrame) -> DataFrame:
        """Return each collector's watermark and latest arrival at each check where it has new data.

        Rows without an event time only advance arrival time and are grouped under a null collector.
        """
        collector = F.when(F.col("ts_s").isNotNull(), F.col("collector")).alias(
            "collector"
        )
        updates_df = feed.groupBy(collector, _next_check()).agg(
            F.max("ts_s").alias("clock_s"),
            F.max(F.unix_micros("arrival_time")).alias("arrival_us"),
        )
        collector_window = Window.partitionBy("collector").orderBy("arrival_us")
        return self._collectors.plus(updates_df).withColumns(
            {
                "clock_s": F.max("clock_s").over(collector_window),
                "next_check": F.lead("check").over(collector_window),
            }
        )

    def _checks(self, progress: Materialized) -> DataFrame:
        """Find the last window closed at (``closes``) and before (``closed_before``) each new check.

        The check after the latest arrival is included, but cannot close any windows yet.
        """
        metadata = self._collectors.notes
        check = F.col("check")
        last_active_check = floor_div(
            F.col("arrival_us") + self._idle_s * 10**6, _CHECK_INTERVAL_US
        )
        last_valid_check = F.least(
            last_active_check,
            F.col("next_check") - 1,
            F.lit(progress.totals["last_check"]),
        )
        min_watermark_s = F.min(F.when(check <= F.col("last"), F.col("clock_s")))
        # This unpartitioned window has one row per minute of the batch, regardless of input volume.
        preceding_checks = Window.orderBy(check).rowsBetween(
            Window.unboundedPreceding, -1
        )
        closed_before = F.greatest(
            F.max("closes").over(preceding_checks), F.lit(metadata.get("closed"))
        )
        return (
            progress.rows.withColumn("last", last_valid_check)
            .withColumn(
                "check", F.explode(F.sequence(check, F.greatest(check, "last")))
            )
            .filter(~(check <= F.lit(metadata.get("last_check"))).eqNullSafe(True))
            .groupBy(check)
            .agg(floor_div(min_watermark_s, self._windows.slide_s).alias("closes"))
            .withColumn("closed_before", closed_before)
        )

    def _count(self, feed: DataFrame, checks: Materialized, batch_id: BatchId) -> None:
        """Count each view in the windows open at its arrival; write late views to a side output."""
        windows = self._windows
        event_time_s = F.col("ts_s")
        last_closed = F.col("closed_before")
        views_df = lookup_join(
            item_views(feed).select("*", _next_check()), checks, ["check"]
        )
        missed_count = missed_windows(event_time_s, last_closed, windows).alias(
            "missed_windows"
        )
        lateness_df = views_df.select(*feed.columns, missed_count)
        append_once(
            lateness_df.filter("missed_windows > 0"),
            self._missed,
            batch_id,
            event_time_s,
        )
        spans_df = trim_spans_before(
            with_window_span(views_df.filter(windows.can_name(event_time_s)), windows),
            last_closed + 1,
        )
        with cached(
            spans_df.groupBy("item_id", "first_window", "last_window").count()
        ) as counts_df:
            (max_window,) = counts_df.agg(F.max("last_window")).first()
            self._counts.add(
                counts_df, batch_id, max_window, self._collectors.notes.get("closed")
            )

    def _rank(self, lower_bound: int | None, upper_bound: int | None) -> DataFrame:
        """Rank items for window indexes in ``(lower_bound, upper_bound]``; None means unbounded."""
        state_df = self._counts.table.read()
        last_window = F.least("last_window", F.lit(upper_bound))
        spans_df = trim_spans_before(
            state_df.withColumn("last_window", last_window), F.lit(lower_bound) + 1
        )
        measures = {"view_count": f"count * {IN_SPAN}"}
        counts_df = sum_by_window(spans_df, ["item_id"], self._windows, measures)
        return leaderboard(counts_df, self._top)

    def _publish(self, rankings_df: DataFrame, batch_id: BatchId) -> None:
        append_once(rankings_df, self._output, batch_id, last_second("window_end_ms"))


def _next_check() -> Column:
    return (floor_div(F.unix_micros("arrival_time"), _CHECK_INTERVAL_US) + 1).alias(
        "check"
    )


def _with_close_time(
    rankings_df: DataFrame, checks_df: DataFrame, windows: Windows
) -> DataFrame:
    """Add ``closed_at_ms``, the time of the first check that closes this window or a later one."""
    window_index = floor_div(F.col("window_end_ms"), windows.slide_s * 1000)
    # This unpartitioned window has only a few rows per minute and per closed window of the batch.
    first_check = F.min("check").over(Window.orderBy(F.desc("closes")))
    return (
        rankings_df.withColumn("closes", window_index)
        .unionByName(checks_df, allowMissingColumns=True)
        .select(
            *rankings_df.columns,
            (first_check * (_CHECK_INTERVAL_US // 1000)).alias("closed_at_ms"),
        )
        .filter(F.col("rank").isNotNull())
    )


@query
def hot_items_idle_source_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hot items across the feed's collectors, with a ten-minute idle timeout."""
    return reprocess(
        tables.behavior_feed(spark, data_dir), tables.ARRIVAL_ORDER, idle_sources_job
    )


_COUNTS_AT_CLOSING = f"""(
    WITH feed AS (SELECT *, epoch_us(arrival_time) AS arrival_us FROM behavior_feed
    ), checks AS (
        SELECT DISTINCT {sql.floor_to("arrival_us", _CHECK_INTERVAL_US)} + n * {_CHECK_INTERVAL_US} AS check_us
        FROM feed, range(1, 12) soon(n) WHERE check_us <= (SELECT max(arrival_us) FROM feed)
    ), active AS (
        SELECT check_us, max(ts_s) AS clock_s FROM checks JOIN feed ON arrival_us < check_us
        WHERE ts_s IS NOT NULL GROUP BY check_us, collector
        HAVING check_us - max(arrival_us) <= 600000000
    ), views AS {sql.windowed(sql.views("feed"))}, closings AS (
        SELECT window_end_ms, min(check_us) AS closed_us
        FROM (SELECT DISTINCT window_end_ms FROM views)
        JOIN (SELECT check_us, min(clock_s) AS slowest_s FROM active GROUP BY ALL)
          ON window_end_ms // 1000 <= slowest_s
        GROUP BY ALL
    )
    SELECT window_end_ms, item_id, count(*) AS view_count, closed_us // 1000 AS closed_at_ms
    FROM views LEFT JOIN closings USING (window_end_ms)
    WHERE closed_us IS NULL OR arrival_us < closed_us GROUP BY ALL)"""
HOT_ITEMS_IDLE_SOURCE_STREAM_SQL = f"FROM {sql.top(_COUNTS_AT_CLOSING)}"
