"""Streaming jobs that upsert each micro-batch of the feed into a stored table.

The table itself holds the state, so late rows are never dropped. Each batch writes only the keys it
changes and records its batch number in the same commit, which makes retries idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.operators.actions import VIEW, select_actions, item_views
from viewtide.operators.joins import lookup_join
from viewtide.operators.ranking import top_n
from viewtide.operators.windows import FIVE_MINUTES, SLIDING_HOUR, Windows
from viewtide.plans.hot_items import DEFAULT_TOP_N
from viewtide.sources import tables
from viewtide.storage.increments import IncrementalTable
from viewtide.storage.scratch import Materialized
from viewtide.storage.table import BatchId
from viewtide.streaming.job import StreamJob
from viewtide.streaming.missed import route_views
from viewtide.streaming.reprocess import reprocess

_SEED_BATCH = BatchId("seed", 0)
_MERGE_AGGREGATES = {"view_count": "sum"}
_LEADERBOARD_KEYS = ["category_id", "item_id"]


class SlotCounts:
    """A table of view counts per item and time slot."""

    def __init__(
        self, spark: SparkSession, path: str, slots: Windows = FIVE_MINUTES
    ) -> None:
        self._counts = IncrementalTable(
            spark, path, ["slot_end_ms", "item_id"], _MERGE_AGGREGATES
        )
        self._slots = slots

    def start_from(self, events: DataFrame) -> None:
        """Seed the table from events that predate the feed. Subsequent calls are no-ops."""
        self.add(events, _SEED_BATCH)

    def add(self, events: DataFrame, batch_id: BatchId) -> None:
        """Upsert one batch's view counts, incrementing existing keys and inserting new ones."""
        slot_end_ms = self._slots.first_end_ms(F.col("ts_s")).alias("slot_end_ms")
        counts_df = (
            item_views(events)
            .groupBy(slot_end_ms, "item_id")
            .agg(F.count("*").alias("view_count"))
        )
        self._counts.add(counts_df, batch_id)


def slot_counts_job(events: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Incrementally update the ``SlotCounts`` table at ``output``."""
    job = StreamJob(events.sparkSession, checkpoint)
    views_df = item_views(route_views(job, events, FIVE_MINUTES))
    return job.each_batch(views_df, SlotCounts(job.spark, output).add)


def item_totals_job(events: DataFrame, output: str, checkpoint: str) -> StreamJob:
    """Maintain a table of each item's total view count and first and last view times."""
    job = StreamJob(events.sparkSession, checkpoint)
    merge_aggregates = _MERGE_AGGREGATES | {"first_view_s": "min", "last_view_s": "max"}
    totals = IncrementalTable(job.spark, output, ["item_id"], merge_aggregates)

    def upsert_batch(views_df: DataFrame, batch_id: BatchId) -> None:
        updates_df = views_df.groupBy("item_id").agg(
            F.count("*").alias("view_count"),
            F.min("ts_s").alias("first_view_s"),
            F.max("ts_s").alias("last_view_s"),
        )
        totals.add(updates_df, batch_id)

    return job.each_batch(select_actions(events, VIEW, "item_id"), upsert_batch)


def current_leaderboard_job(
    events: DataFrame,
    output: str,
    checkpoint: str,
    windows: Windows = SLIDING_HOUR,
    top: int = DEFAULT_TOP_N,
) -> StreamJob:
    """Maintain a serving table of each category's top items in the window of its latest view."""
    job = StreamJob(events.sparkSession, checkpoint)
    job.pin(windows=windows, top=top)
    recent_counts = IncrementalTable(
        job.spark,
        job.state_path("recent"),
        [*_LEADERBOARD_KEYS, "last_end_ms"],
        _MERGE_AGGREGATES,
    )
    # New rows overwrite all existing rows for their category, which also deletes obsolete ranks.
    serving = IncrementalTable(job.spark, output, ["category_id"])
    event_time_s = F.col("ts_s")

    def drop_expired(counts_df: DataFrame) -> DataFrame:
        current_windows_df = (
            serving.read().filter("rank = 1").select("category_id", "window_end_ms")
        )
        joined_df = lookup_join(counts_df, current_windows_df, ["category_id"], "left")
        unexpired_df = joined_df.filter(
            "window_end_ms IS NULL OR window_end_ms <= last_end_ms"
        )
        return unexpired_df.select(counts_df.columns)

    def upsert_batch(views_df: DataFrame, batch_id: BatchId) -> None:
        if serving.table.has_applied(batch_id):
            return
        updates_df = Materialized(
            views_df.groupBy(
                *_LEADERBOARD_KEYS,
                windows.end_ms(windows.last(event_time_s)).alias("last_end_ms"),
            ).agg(
                F.count("*").alias("view_count"),
                F.max(windows.first_end_ms(event_time_s)).alias("new_end_ms"),
            )
        ).rows
        recent_counts.add(updates_df.drop("new_end_ms"), batch_id, drop_expired)
        candidates_df = updates_df.select(
            *_LEADERBOARD_KEYS,
            "new_end_ms",
            F.lit(None).cast("long").alias("window_end_ms"),
        )
        if serving.table.exists:
            candidates_df = candidates_df.unionByName(
                serving.read(), allowMissingColumns=True
            )
        serving.add(
            _recompute_changed_leaderboards(
                candidates_df, recent_counts.table.read(), top
            ),
            batch_id,
        )

    return job.each_batch(
        select_actions(route_views(job, events, windows), VIEW, *_LEADERBOARD_KEYS),
        upsert_batch,
    )


def _recompute_changed_leaderboards(
    candidates_df: DataFrame, counts_df: DataFrame, top: int
) -> DataFrame:
    """Recompute the leaderboards of categories with new views.

    ``candidates_df`` holds the newly viewed items and the previous top N. Until a category's window
    advances, its counts only increase, so only these items can be in the new top N.
    """
    old_end_ms = F.max("window_end_ms")
    new_end_ms = F.max("new_end_ms")
    category_windows_df = candidates_df.groupBy("category_id").agg(
        F.greatest(old_end_ms, new_end_ms).alias("window_end_ms"),
        (old_end_ms.isNull() | (new_end_ms > old_end_ms)).alias("has_moved"),
    )
    affected_df = lookup_join(
        counts_df, category_windows_df.filter("has_moved IS NOT NULL"), ["category_id"]
    )
    candidate_keys_df = candidates_df.select(
        *_LEADERBOARD_KEYS, F.lit(True).alias("may_lead")
    ).distinct()
    totals_df = (
        lookup_join(
            affected_df.filter("window_end_ms <= last_end_ms"),
            candidate_keys_df,
            _LEADERBOARD_KEYS,
            "left",
        )
        .filter("has_moved OR may_lead")
        .groupBy("category_id", "window_end_ms", "item_id")
        .agg(F.sum("view_count").alias("view_count"))
    )
    return top_n(totals_df, ["category_id"], "view_count", "item_id", top)


@query
def slot_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed five-minute view counts from the archive, then upsert the feed, across a restart."""

    def build_seeded_job(feed: DataFrame, output: str, checkpoint: str) -> StreamJob:
        SlotCounts(spark, output).start_from(tables.user_behavior(spark, data_dir))
        return slot_counts_job(feed, output, checkpoint)

    feed = tables.behavior_feed(spark, data_dir)
    return reprocess(feed, tables.ARRIVAL_ORDER, build_seeded_job, restart=True)


SLOT_COUNTS_UPSERT_SQL = f"""
    SELECT ({sql.floor_to("ts_s", 300)} + 300) * 1000 AS slot_end_ms, item_id,
           count(*) AS view_count
    FROM {sql.views("(FROM user_behavior UNION ALL BY NAME FROM behavior_feed)")} GROUP BY ALL"""


@query
def item_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each item's running view total from the feed, across a restart."""
    feed = tables.behavior_feed(spark, data_dir)
    return reprocess(feed, tables.ARRIVAL_ORDER, item_totals_job, restart=True)


ITEM_TOTALS_STREAM_SQL = f"""
    SELECT item_id, count(*) AS view_count, min(ts_s) AS first_view_s, max(ts_s) AS last_view_s
    FROM {sql.views("behavior_feed")} GROUP BY ALL"""


@query
def current_leaderboard_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each category's latest top three items from the feed, across a restart."""
    feed = tables.behavior_feed(spark, data_dir)
    return reprocess(feed, tables.ARRIVAL_ORDER, current_leaderboard_job, restart=True)


_CURRENT_COUNTS = f"""(
    SELECT category_id, end_s * 1000 AS window_end_ms, item_id, count(*) AS view_count
    FROM (SELECT *, max({sql.floor_to("ts_s", 300)} + 300) OVER (PARTITION BY category_id) AS end_s
          FROM {sql.views("behavior_feed", "category_id item_id")})
    WHERE ts_s >= end_s - 3600 GROUP BY ALL)"""
CURRENT_LEADERBOARD_STREAM_SQL = f"FROM {sql.top(_CURRENT_COUNTS, group='category_id')}"
