"""Batch repair of published rankings, driven by the side output of missed views.

This lets the streaming job publish without waiting for late data, which is backfilled afterwards.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.functions.time import floor_div
from viewtide.operators.actions import VIEW, select_actions
from viewtide.operators.joins import lookup_join
from viewtide.operators.ranking import leaderboard
from viewtide.operators.windows import (
    SLIDING_HOUR,
    Windows,
    explode_spans_to_windows,
    window_counts,
)
from viewtide.plans.hot_items import DEFAULT_TOP_N
from viewtide.sources import tables
from viewtide.storage.results import read_result
from viewtide.storage.scratch import Materialized, scratch_paths
from viewtide.streaming.hot_items import hot_items_job
from viewtide.streaming.leaderboard import RankingConfig
from viewtide.streaming.reprocess import reprocess

_WINDOW_END_COLUMN = "window_end_ms"


def repair_rankings(
    published_df: DataFrame,
    missed_df: DataFrame,
    events: DataFrame,
    windows: Windows = SLIDING_HOUR,
    top: int = DEFAULT_TOP_N,
) -> DataFrame:
    """Return ``published_df``, recomputing the windows affected by late views in ``missed_df``.

    ``events`` is the streaming job's full input, but only views near the affected windows are
    counted. The ``repaired`` column flags recomputed rows, including windows that had only missed
    views and so were never published. Views with out-of-range timestamps trigger no repair.
    """
    stale_windows = _missed_window_ends(missed_df, windows)
    stale_windows = Materialized(
        stale_windows, first=F.min(_WINDOW_END_COLUMN), last=F.max(_WINDOW_END_COLUMN)
    )
    unaffected_df = lookup_join(
        published_df, stale_windows, [_WINDOW_END_COLUMN], "left_anti"
    )
    unaffected_df = unaffected_df.withColumn("repaired", F.lit(False))
    if not stale_windows.count:
        return unaffected_df
    counts_df = window_counts(
        _filter_views_to_windows(events, stale_windows, windows), ["item_id"], windows
    )
    ranked_df = leaderboard(
        lookup_join(counts_df, stale_windows, [_WINDOW_END_COLUMN], "left_semi"), top
    )
    return unaffected_df.unionByName(ranked_df.withColumn("repaired", F.lit(True)))


def _missed_window_ends(missed_df: DataFrame, windows: Windows) -> DataFrame:
    """Return the missed window ends. Windows close in order, so a view misses its earliest ones."""
    first_window = windows.first(F.when(windows.can_name(F.col("ts_s")), F.col("ts_s")))
    last_window = first_window + F.col("missed_windows") - 1
    spans_df = missed_df.select(
        first_window.alias("first_window"), last_window.alias("last_window")
    ).distinct()
    return explode_spans_to_windows(spans_df, windows).distinct()


def _filter_views_to_windows(
    events: DataFrame, window_ends: Materialized, windows: Windows
) -> DataFrame:
    """Return views in the slides the windows cover, pushing the time filter down to the scan."""
    event_time_s = F.col("ts_s")
    window_index = floor_div(F.col(_WINDOW_END_COLUMN), windows.slide_s * 1000)
    slide_index = F.explode(
        F.sequence(window_index - windows.overlap, window_index - 1)
    )
    slides_df = window_ends.rows.select(slide_index.alias("slide")).distinct()
    first_s = window_ends.totals["first"] // 1000 - windows.size_s
    last_s = window_ends.totals["last"] // 1000 - 1
    views_df = (
        select_actions(events, VIEW, "item_id")
        .filter(event_time_s.between(first_s, last_s) & windows.can_name(event_time_s))
        .withColumn("slide", floor_div(event_time_s, windows.slide_s))
    )
    return lookup_join(views_df, slides_df, ["slide"], "left_semi")


@query
def missed_views_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the feed with no watermark delay, then recompute only the windows with late views."""
    feed, (missed_path,) = tables.behavior_feed(spark, data_dir), scratch_paths(
        spark, "missed"
    )
    build_job = partial(hot_items_job, ranking=RankingConfig(missed=missed_path))
    published_df = reprocess(feed, tables.ARRIVAL_ORDER, build_job)
    return repair_rankings(published_df, read_result(spark, missed_path), feed).drop(
        "repaired"
    )


MISSED_VIEWS_REPAIR_SQL = f"FROM {sql.hot_items(sql.views('behavior_feed'))}"
