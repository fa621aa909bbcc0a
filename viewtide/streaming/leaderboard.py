"""Streaming top-N per sliding window.

Spark does not support ranking on streams, and collecting a window's counts into one list would send
every item to a single task. This job relies on counts increasing monotonically: an item with an
unchanged count cannot move up. A window's top N after a micro-batch can therefore be computed from
its previous top N and the updated counts.

- Spark's state store holds the counters, one row per item and block of windows. The watermark
  evicts a block once its last window has closed. Update mode emits the changed rows.
- A small table in the checkpoint holds the top N of each open window and the current event time.
- A window is published once, in the batch where event time passes its end plus the delay. A late
  view still counts toward any of its windows that remain open. It is also logged and appended to a
  side output with the number of windows it missed.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.time import LONG_MAX, LONG_MIN
from viewtide.operators.ranking import leaderboard, top_n
from viewtide.operators.windows import (
    IN_SPAN,
    SLIDING_HOUR,
    Windows,
    block_sums,
    last_second,
    explode_to_blocks,
    explode_blocks_to_windows,
)
from viewtide.plans.hot_items import DEFAULT_TOP_N
from viewtide.session import cached
from viewtide.storage.results import append_once, declare_result_schema
from viewtide.storage.table import BatchId, Table
from viewtide.streaming.clock import STREAM_TIME, with_release_time, with_watermark
from viewtide.streaming.job import DISABLE_NO_DATA_BATCHES, StreamJob
from viewtide.streaming.missed import MISSED_VIEWS, missed_windows

_SLOWEST_SOURCE_DECIDES = {"spark.sql.streaming.multipleWatermarkPolicy": "min"}

_log = logging.getLogger(__name__)
_union = partial(reduce, partial(DataFrame.unionByName, allowMissingColumns=True))


@dataclass(frozen=True)
class RankingConfig:
    """Settings to publish ``top`` items per window once event time is ``delay_s`` past its end.

    Missed views are written to ``missed``, which defaults to a directory inside the checkpoint.
    """

    windows: Windows = SLIDING_HOUR
    top: int = DEFAULT_TOP_N
    delay_s: int = 0
    missed: str | None = None


def build_leaderboard_job(
    sources: Sequence[DataFrame],
    views: Sequence[DataFrame],
    output: str,
    checkpoint: str,
    ranking: RankingConfig,
    identity: Sequence[str] = (),
    present: Callable[[DataFrame], DataFrame] = lambda rankings: rankings,
    rejects: tuple[DataFrame, str] | None = None,
) -> StreamJob:
    """Append each closed window's ranking to ``output``, after applying ``present``.

    Each source has ``item_id``, a non-empty window span and ``clock_s``. A row with a null item
    only advances event time. Windows close based on the slowest source's event time. If
    ``identity`` columns are given, rows are deduplicated on them.

    ``views`` are the sources' raw page views, used to detect missed views. ``rejects`` is an extra
    stream and its output directory, written by the same query to avoid reading the source again.
    """
    windows = ranking.windows
    watermarked_df = reduce(
        DataFrame.unionByName,
        (
            with_watermark(
                rows.withColumn("source", F.lit(index)),
                F.col("clock_s"),
                ranking.delay_s,
            )
            for index, rows in enumerate(sources)
        ),
    )
    if identity:
        watermarked_df = _deduplicate_events(watermarked_df, identity, windows)
    block_end_s = (F.col("block") + windows.block_width - 1) * windows.slide_s
    clocks = [
        F.max(F.when(F.col("source") == i, F.col("clock_s")))
        for i in range(len(sources))
    ]
    counters_df = (
        with_release_time(explode_to_blocks(watermarked_df, windows), block_end_s - 1)
        .groupBy(STREAM_TIME, "block", "item_id")
        .agg(
            block_sums(IN_SPAN, windows).alias("view_count"),
            F.array(*clocks).alias("clocks"),
        )
        .drop(STREAM_TIME)
    )
    job = StreamJob(
        watermarked_df.sparkSession,
        checkpoint,
        DISABLE_NO_DATA_BATCHES | _SLOWEST_SOURCE_DECIDES,
    )
    job.pin(windows=windows, top=ranking.top, sources=len(sources))
    side_outputs = {
        "view": (_union(views), ranking.missed or job.state_path(MISSED_VIEWS))
    }
    if rejects is not None:
        side_outputs["reject"] = rejects
    side_dfs = [
        rows.select(F.struct("*").alias(name))
        for name, (rows, _) in side_outputs.items()
    ]
    side_paths = {name: path for name, (_, path) in side_outputs.items()}
    publisher = _LeaderboardPublisher(
        job, output, side_paths, ranking, len(sources), present
    )
    job.each_batch(_union([counters_df, *side_dfs]), publisher.update, "update")
    return job.on_finish(publisher.close_all)


def _deduplicate_events(
    watermarked_df: DataFrame, identity: Sequence[str], windows: Windows
) -> DataFrame:
    """Drop duplicates of an event for as long as any of its windows is open.

    Streaming deduplication does no map-side aggregation. Deduplicating per input partition first
    prevents a heavily duplicated event from skewing a single task.
    """
    expiring_df = with_release_time(
        watermarked_df, F.col("last_window") * windows.slide_s - 1
    )
    return (
        expiring_df.withColumn("origin", F.spark_partition_id())
        .dropDuplicates([STREAM_TIME, *identity, "origin"])
        .dropDuplicates([STREAM_TIME, *identity])
    )


class _LeaderboardPublisher:
    """Merges updated counters into each open window's top N and publishes closed windows."""

    def __init__(
        self,
        job: StreamJob,
        output: str,
        side_folders: Mapping[str, str],
        ranking: RankingConfig,
        source_count: int,
        present: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._leaders = Table(job.spark, job.state_path("leaders"))
        self._stream_id = job.stream_id
        self._output = output
        self._side_folders = side_folders
        self._ranking = ranking
        self._source_count = source_count
        self._present = present

    def update(self, rows: DataFrame, batch_id: BatchId) -> None:
        windows = self._ranking.windows
        event_time_s = F.col("view.ts_s")
        closed_s = self._leaders.notes.get("closed_ms", LONG_MIN) // 1000
        is_missed = (event_time_s < closed_s) | ~windows.can_name(event_time_s)
        with cached(rows.filter(event_time_s.isNull() | is_missed)) as updates_df:
            # Collecting the event times also executes a retried batch, so Spark can commit state.
            agg_exprs = F.array(self._clocks()), *map(F.count, self._side_folders)
            clocks, *sizes = updates_df.agg(*agg_exprs).first()
            if not self._leaders.has_applied(batch_id):
                for name, size in zip(self._side_folders, sizes):
                    if size or batch_id.number == 0:
                        self._set_aside(updates_df, name, size, closed_s, batch_id)
                self._save_leaders(updates_df, clocks, batch_id)
        metadata = self._leaders.notes
        if metadata["closed_ms"] > metadata["published_ms"] or batch_id.number == 0:
            self._publish(metadata["published_ms"], metadata["closed_ms"], batch_id)

    def close_all(self) -> None:
        if self._leaders.exists:
            final_batch_id = BatchId(f"{self._stream_id}-end", 0)
            self._publish(self._leaders.notes["closed_ms"], LONG_MAX, final_batch_id)

    def _set_aside(
        self, rows: DataFrame, name: str, size: int, closed_s: int, batch_id: BatchId
    ) -> None:
        side_df = rows.filter(F.col(name).isNotNull()).select(f"{name}.*")
        event_time_s = None
        if name == "view":
            windows = self._ranking.windows
            event_time_s = F.col("ts_s")
            missed_count = missed_windows(
                event_time_s, F.lit(closed_s // windows.slide_s), windows
            )
            side_df = side_df.withColumn("missed_windows", missed_count)
        declare_result_schema(side_df, path := self._side_folders[name])
        if size:
            append_once(side_df, path, batch_id, event_time_s)
            _log.warning(
                "batch %d: %d rows set aside in %s", batch_id.number, size, path
            )

    def _clocks(self) -> list[Column]:
        prev_times = self._leaders.notes.get("clocks", [None] * self._source_count)
        return [
            F.greatest(F.max(F.col("clocks")[i]), F.lit(prev_s))
            for i, prev_s in enumerate(prev_times)
        ]

    def _save_leaders(
        self, updates_df: DataFrame, clocks: list[int | None], batch_id: BatchId
    ) -> None:
        """Save the top N of each unpublished window and the end of the latest closed window."""
        windows = self._ranking.windows
        top = self._ranking.top
        published_ms = closed_ms = self._leaders.notes.get("closed_ms", LONG_MIN)
        if None not in clocks:
            watermark_s = min(clocks) - self._ranking.delay_s
            boundary_ms = (watermark_s - watermark_s % windows.slide_s) * 1000
            closed_ms = min(max(closed_ms, boundary_ms), LONG_MAX)
        item_updates_df = updates_df.filter("item_id IS NOT NULL")
        new_counts_df = explode_blocks_to_windows(
            item_updates_df, ["item_id"], windows, ["view_count"]
        )
        counts_df = self._leaders.plus(
            new_counts_df.withColumn("rank", F.lit(None))
        ).drop("rank")
        unpublished_df = counts_df.filter(F.col("window_end_ms") > published_ms)
        # At most N rows per window are stale, so the top 2N contain the new top N. Each task keeps
        # only those rows, and the merge and the ranking share a single shuffle.
        candidates_df = (
            leaderboard(unpublished_df, 2 * top, gather=False)
            .groupBy("window_end_ms", "item_id")
            .agg(F.max("view_count").alias("view_count"))
        )
        top_items_df = top_n(
            candidates_df, ["window_end_ms"], "view_count", "item_id", top
        )
        metadata = {
            "clocks": clocks,
            "published_ms": published_ms,
            "closed_ms": closed_ms,
        }
        self._leaders.replace(top_items_df, batch_id, **metadata)

    def _publish(self, after_ms: int, through_ms: int, batch_id: BatchId) -> None:
        end_ms = F.col("window_end_ms")
        closed_df = (
            self._leaders.read()
            .filter((end_ms > after_ms) & (end_ms <= through_ms))
            .repartition(end_ms)
        )
        append_once(
            self._present(closed_df),
            self._output,
            batch_id,
            last_second("window_end_ms"),
        )
