"""Streaming hot-item jobs for CSV files, out-of-order or duplicate events, and multiple sources."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.functions.time import MINUTE_S
from viewtide.operators.actions import item_views, viewed_item
from viewtide.operators.windows import (
    SLIDING_HOUR,
    Windows,
    last_second,
    with_window_span,
)
from viewtide.plans.hot_items import REPORT_COLUMNS_SQL, render_reports
from viewtide.sources import tables
from viewtide.sources.behavior_csv import FIELDS, parse_lines, split_line_stream
from viewtide.sources.replay import replay, replay_pair
from viewtide.storage.results import read_result
from viewtide.storage.scratch import scratch_paths
from viewtide.streaming.clock import count_closed_windows
from viewtide.streaming.job import StreamJob
from viewtide.streaming.leaderboard import RankingConfig, build_leaderboard_job
from viewtide.streaming.missed import route_views, to_views_and_heartbeats
from viewtide.streaming.reprocess import reprocess

HOURLY_TOP = RankingConfig()
# Maximum clock skew: how far event time may be ahead of arrival time before a row is quarantined.
MAX_AHEAD_S = MINUTE_S


def hot_items_job(
    events: DataFrame, output: str, checkpoint: str, ranking: RankingConfig = HOURLY_TOP
) -> StreamJob:
    """Append each window's most viewed items when the watermark closes it."""
    return merged_sources_job([events], output, checkpoint, ranking)


def merged_sources_job(
    streams: Sequence[DataFrame],
    output: str,
    checkpoint: str,
    ranking: RankingConfig = HOURLY_TOP,
) -> StreamJob:
    """Rank hot items across streams; a window closes only when every stream has passed its end."""
    columns = ["item_id", "first_window", "last_window", "clock_s"]
    sources = [
        _to_event_time_source(events, ranking.windows).select(*columns)
        for events in streams
    ]
    return build_leaderboard_job(
        sources, list(map(item_views, streams)), output, checkpoint, ranking
    )


def report_job(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    quarantine: str | None = None,
    ranking: RankingConfig = HOURLY_TOP,
) -> StreamJob:
    """Append a text report per window from a stream of behavior CSV lines.

    Invalid lines are appended to ``quarantine``. If it is not set, an invalid line fails the job.
    """
    valid_df, invalid_df = split_line_stream(lines, strict=quarantine is None)
    inputs = [_to_event_time_source(valid_df, ranking.windows)], [item_views(valid_df)]
    rejects = None if quarantine is None else (invalid_df, quarantine)
    return build_leaderboard_job(
        *inputs, output, checkpoint, ranking, present=render_reports, rejects=rejects
    )


def deduplicated_job(
    events: DataFrame, output: str, checkpoint: str, ranking: RankingConfig = HOURLY_TOP
) -> StreamJob:
    """Rank hot items on an at-least-once feed, deduplicating on all five action fields."""
    inputs = [_to_event_time_source(events, ranking.windows)], [item_views(events)]
    return build_leaderboard_job(
        *inputs, output, checkpoint, ranking, identity=list(FIELDS)
    )


def build_clock_skew_guarded_job(
    feed: DataFrame,
    output: str,
    checkpoint: str,
    quarantine: str,
    ranking: RankingConfig = HOURLY_TOP,
    max_ahead_s: int = MAX_AHEAD_S,
) -> StreamJob:
    """Rank hot items by event time, preventing a future timestamp from closing all open windows.

    A timestamped row is appended to ``quarantine`` if it is more than ``max_ahead_s`` ahead of its
    ``arrival_time``, or if that is null. Such rows are not counted and do not advance the watermark.
    """
    is_within_skew = F.col("ts_s") <= F.unix_seconds("arrival_time") + max_ahead_s
    valid_df = feed.filter(is_within_skew)
    invalid_df = feed.filter(
        F.col("ts_s").isNotNull() & ~is_within_skew.eqNullSafe(True)
    )
    inputs = [_to_event_time_source(valid_df, ranking.windows)], [item_views(valid_df)]
    return build_leaderboard_job(
        *inputs, output, checkpoint, ranking, rejects=(invalid_df, quarantine)
    )


def arrival_time_job(
    feed: DataFrame, output: str, checkpoint: str, ranking: RankingConfig = HOURLY_TOP
) -> StreamJob:
    """Rank hot items by arrival time, for feeds with unreliable event timestamps."""
    arrival_time_df = feed.withColumn("ts_s", F.unix_seconds("arrival_time"))
    return hot_items_job(arrival_time_df, output, checkpoint, ranking)


def early_results_job(
    feed: DataFrame,
    output: str,
    checkpoint: str,
    ranking: RankingConfig = HOURLY_TOP,
    interval_s: int = MINUTE_S,
) -> StreamJob:
    """Append the ranking of the next window to end, every ``interval_s`` seconds of arrival time.

    Snapshots are modeled as windows. A view counts toward the snapshots of its windows taken after
    its arrival. These are consecutive, so they can be represented as a regular window span.
    """
    windows = ranking.windows
    if windows.slide_s % interval_s:
        raise ValueError("the slide must be a whole number of snapshot intervals")
    snapshots = Windows(windows.size_s, interval_s)
    snapshots_per_slide = windows.slide_s // interval_s
    arrival_s = F.unix_seconds("arrival_time")
    event_time_s = F.when(windows.can_name(F.col("ts_s")), F.col("ts_s"))
    next_snapshot = snapshots.first(arrival_s)
    first_snapshot = F.greatest(
        next_snapshot, (windows.first(event_time_s) - 1) * snapshots_per_slide + 1
    )
    last_snapshot = windows.last(event_time_s) * snapshots_per_slide
    source_df = feed.select(
        F.when(first_snapshot <= last_snapshot, viewed_item()).alias("item_id"),
        first_snapshot.alias("first_window"),
        F.greatest(first_snapshot, last_snapshot).alias("last_window"),
        arrival_s.alias("clock_s"),
    )

    def with_window_end(rankings_df: DataFrame) -> DataFrame:
        return rankings_df.withColumnRenamed("window_end_ms", "as_of_ms").select(
            windows.first_end_ms(last_second("as_of_ms")).alias("window_end_ms"), "*"
        )

    inputs = ([source_df], [item_views(feed)])
    snapshot_config = replace(ranking, windows=snapshots)
    return build_leaderboard_job(
        *inputs, output, checkpoint, snapshot_config, present=with_window_end
    )


def closed_counts_job(
    events: DataFrame,
    output: str,
    checkpoint: str,
    windows: Windows = SLIDING_HOUR,
    delay_s: int = 0,
) -> StreamJob:
    """Append per-item view counts for each window when the watermark closes it."""
    job = StreamJob(events.sparkSession, checkpoint)
    job.pin(windows=windows)
    watermarked_df = job.timed(
        route_views(job, events, windows), F.col("ts_s"), delay_s
    )
    return job.append(
        count_closed_windows(watermarked_df, "item_id", windows, "view_count"), output
    )


def _to_event_time_source(events: DataFrame, windows: Windows) -> DataFrame:
    """Build a leaderboard source where views count and any timestamped row advances event time."""
    # Out-of-range rows are not counted, but still need a window span to advance the watermark.
    clamped_s = F.expr(
        f"greatest(least(ts_s, {windows.farthest_s}), -{windows.farthest_s})"
    )
    time_cols = {"clock_s": F.col("ts_s"), "ts_s": clamped_s}
    return with_window_span(
        to_views_and_heartbeats(events, windows).withColumns(time_cols), windows
    )


_FEED_VIEWS = sql.views("behavior_feed")
_FEED_CLOCK_MS = "(SELECT max(ts_s) * 1000 FROM behavior_feed)"


@query
def hot_items_report_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream behavior CSV files and publish a text report of each sliding hour's top three."""
    (quarantine,) = scratch_paths(spark, "quarantine")
    lines = parse_lines(tables.behavior_csv(spark, data_dir)).select(
        "ts_s", "line_text"
    )
    build_job = partial(report_job, quarantine=quarantine)
    return reprocess(lines, tables.EVENT_ORDER, build_job, as_text=True)


HOT_ITEMS_REPORT_STREAM_SQL = f"""
    SELECT {REPORT_COLUMNS_SQL} FROM {sql.hot_items(sql.views(sql.CSV_RECORDS))}
    GROUP BY window_end_ms"""


@query
def stream_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire feed in event-time order and publish each sliding hour's top three."""
    return reprocess(
        tables.behavior_feed(spark, data_dir), tables.EVENT_ORDER, hot_items_job
    )


STREAM_TOP_N_SQL = f"FROM {sql.hot_items(_FEED_VIEWS)}"


@query
def ascending_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rankings finalized by the watermark on an ordered feed that is still running."""
    feed = tables.behavior_feed(spark, data_dir)
    return reprocess(feed, tables.EVENT_ORDER, hot_items_job, leave_open=True)


ASCENDING_WATERMARK_SQL = f"{STREAM_TOP_N_SQL} WHERE window_end_ms <= {_FEED_CLOCK_MS}"


@query
def end_of_input_flush(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's rankings, with ``flushed`` set on those emitted only at end of input."""
    output, checkpoint = scratch_paths(spark, "rankings", "checkpoint")
    job = hot_items_job(
        replay(tables.behavior_feed(spark, data_dir), ["ts_s"]), output, checkpoint
    )
    job.drain()
    (last_closed_ms,) = read_result(spark, output).agg(F.max("window_end_ms")).first()
    job.finish()
    is_flushed = F.coalesce(F.col("window_end_ms") > F.lit(last_closed_ms), F.lit(True))
    return read_result(spark, output).withColumn("flushed", is_flushed)


END_OF_INPUT_FLUSH_SQL = (
    f"SELECT *, window_end_ms > {_FEED_CLOCK_MS} AS flushed {STREAM_TOP_N_SQL}"
)


@query
def hot_items_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the archive across a job restart, counting each view exactly once."""
    events = tables.user_behavior(spark, data_dir)
    return reprocess(events, tables.EVENT_ORDER, hot_items_job, restart=True)


HOT_ITEMS_RESUME_SQL = f"FROM {sql.hot_items(sql.views())}"


@query
def hot_items_out_of_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hot items on the feed in arrival order, with a ten-minute watermark delay.

    Views later than that may or may not be counted, depending on micro-batch boundaries.
    """
    build_job = partial(hot_items_job, ranking=RankingConfig(delay_s=10 * MINUTE_S))
    return reprocess(
        tables.behavior_feed(spark, data_dir), tables.ARRIVAL_ORDER, build_job
    )


@query
def hot_items_deduplicated_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hot items on the feed, deduplicating redelivered events."""
    return reprocess(
        tables.behavior_feed(spark, data_dir), tables.EVENT_ORDER, deduplicated_job
    )


_FEED_EVENTS = f"(SELECT DISTINCT {', '.join(FIELDS)} FROM behavior_feed)"
HOT_ITEMS_DEDUPLICATED_STREAM_SQL = f"FROM {sql.hot_items(sql.views(_FEED_EVENTS))}"


@query
def hot_items_arrival_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hot items on the feed by arrival time instead of event time."""
    return reprocess(
        tables.behavior_feed(spark, data_dir), tables.ARRIVAL_ORDER, arrival_time_job
    )


_RETIMED_FEED = (
    f"(SELECT item_id, behavior, {sql.ARRIVAL_S} AS ts_s FROM behavior_feed)"
)
HOT_ITEMS_ARRIVAL_TIME_STREAM_SQL = f"FROM {sql.hot_items(sql.views(_RETIMED_FEED))}"


@query
def hot_items_merged_sources_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hot items over the union of the replayed archive and the faster-advancing feed."""
    output, checkpoint = scratch_paths(spark, "rankings", "checkpoint")
    archive = tables.user_behavior(spark, data_dir)
    feed = tables.behavior_feed(spark, data_dir)
    streams = replay_pair(archive, feed, tables.EVENT_ORDER)
    merged_sources_job(streams, output, checkpoint).sized_for_replay().finish()
    return read_result(spark, output)


_BOTH_LOGS = "(FROM user_behavior UNION ALL BY NAME FROM behavior_feed)"
HOT_ITEMS_MERGED_SOURCES_STREAM_SQL = f"FROM {sql.hot_items(sql.views(_BOTH_LOGS))}"


@query
def hot_items_early_results_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit provisional rankings of the feed every minute up to the end of each sliding hour."""
    return reprocess(
        tables.behavior_feed(spark, data_dir), tables.ARRIVAL_ORDER, early_results_job
    )


_SNAPSHOT_COUNTS = f"""(
    SELECT window_end_ms, as_of_ms, item_id, count(*) AS view_count
    FROM (SELECT *, window_end_ms - unnest(range(5)) * 60000 AS as_of_ms
          FROM {sql.windowed(_FEED_VIEWS)})
    WHERE {sql.ARRIVAL_MS} < as_of_ms GROUP BY ALL)"""
HOT_ITEMS_EARLY_RESULTS_STREAM_SQL = (
    f"FROM {sql.top(_SNAPSHOT_COUNTS, group='window_end_ms, as_of_ms')}"
)


@query
def closed_window_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-item view counts for windows closed by the watermark on the running feed."""
    feed = tables.behavior_feed(spark, data_dir)
    return reprocess(feed, tables.EVENT_ORDER, closed_counts_job, leave_open=True)


_FEED_COUNTS = sql.item_counts(sql.windowed(_FEED_VIEWS))
CLOSED_WINDOW_COUNTS_STREAM_SQL = (
    f"FROM {_FEED_COUNTS} WHERE window_end_ms <= {_FEED_CLOCK_MS}"
)


@query
def checkpoint_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's views per item and window, resuming from a checkpoint after a restart."""
    feed = tables.behavior_feed(spark, data_dir)
    return reprocess(feed, tables.EVENT_ORDER, closed_counts_job, restart=True)


CHECKPOINT_RESUME_SQL = f"FROM {_FEED_COUNTS}"
