"""Streaming alerts for spikes in item views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.operators.windows import FIVE_MINUTES, Windows, last_second
from viewtide.sources import tables
from viewtide.streaming.clock import count_closed_windows
from viewtide.streaming.job import StreamJob
from viewtide.streaming.look_back import publish_with_look_back
from viewtide.streaming.missed import route_views
from viewtide.streaming.reprocess import reprocess


def surge_alerts_job(
    events: DataFrame,
    output: str,
    checkpoint: str,
    slots: Windows = FIVE_MINUTES,
    baseline_slots: int = 12,
    min_views: int = 5,
    factor: int = 4,
    delay_s: int = 0,
) -> StreamJob:
    """When a slot closes, append an alert for each item whose views surged in it.

    A surge requires at least ``min_views`` views and at least ``factor`` times the item's mean over
    the preceding ``baseline_slots`` slots. Views are aggregated in streaming state, so each item
    has one row per slot.
    """
    baseline_s = baseline_slots * slots.slide_s
    baseline_window = (
        Window.partitionBy("item_id").orderBy("ts_s").rangeBetween(-baseline_s, -1)
    )
    view_count = F.col("view_count")
    baseline_count = F.col("baseline_count")
    slot_keys = ["slot_end_ms", "item_id"]
    slot_s = last_second("slot_end_ms")

    def detect_surges(candidates_df: DataFrame, history_df: DataFrame) -> DataFrame:
        return (
            history_df.withColumn(
                "baseline_count", F.zeroifnull(F.sum(view_count).over(baseline_window))
            )
            .filter(view_count * baseline_slots >= baseline_count * factor)
            .join(candidates_df, slot_keys, "left_semi")
            .drop("ts_s")
        )

    job = StreamJob(events.sparkSession, checkpoint)
    job.pin(slots=slots, baseline_slots=baseline_slots)
    watermarked_df = job.timed(route_views(job, events, slots), F.col("ts_s"), delay_s)
    flags = {
        "is_released": F.lit(True),
        "is_due": view_count >= min_views,
        "is_evidence": F.lit(True),
    }
    counts_df = count_closed_windows(
        watermarked_df, "item_id", slots, "view_count"
    ).toDF(*slot_keys, "view_count")
    flagged_df = counts_df.withColumns({"ts_s": slot_s, **flags})
    return publish_with_look_back(
        job, flagged_df, output, ["item_id"], baseline_s, detect_surges, slot_s
    )


@query
def view_surge_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an item's five-minute view count far exceeds its average over the prior hour."""
    return reprocess(
        tables.user_behavior(spark, data_dir), tables.EVENT_ORDER, surge_alerts_job
    )


VIEW_SURGE_ALERTS_STREAM_SQL = f"""
    SELECT slot.window_end_ms AS slot_end_ms, slot.item_id, slot.view_count,
           coalesce(hour.view_count, 0) AS baseline_count
    FROM {sql.item_counts(sql.windowed(sql.views(), 300, 300))} slot
    LEFT JOIN {sql.item_counts(sql.windowed(sql.views()))} hour
      ON hour.item_id = slot.item_id AND hour.window_end_ms = slot.window_end_ms - 300000
    WHERE slot.view_count >= 5 AND 3 * slot.view_count >= baseline_count"""
