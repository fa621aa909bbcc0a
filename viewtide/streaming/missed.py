"""Side output that preserves the views a windowed stream cannot fully count.

A view is missed if it arrives after one of its windows was published, or if its timestamp is so far
out of range that ``window_end_ms`` would overflow 64 bits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.operators.actions import item_views, viewed_item
from viewtide.operators.windows import Windows
from viewtide.streaming.job import StreamJob

# Default directory for missed views, relative to the job's checkpoint.
MISSED_VIEWS = "missed_views"


def to_views_and_heartbeats(events: DataFrame, windows: Windows) -> DataFrame:
    """Return all timestamped rows, with ``item_id`` set only on in-range page views.

    This acts as a streaming filter: other rows are not counted, but still advance event time.
    """
    item_id = F.when(windows.can_name(F.col("ts_s")), viewed_item())
    return events.filter(F.col("ts_s").isNotNull()).withColumn("item_id", item_id)


def route_views(job: StreamJob, events: DataFrame, windows: Windows) -> DataFrame:
    """Apply ``to_views_and_heartbeats`` and route out-of-range views to the job's side output."""
    out_of_range_df = item_views(events).filter(~windows.can_name(F.col("ts_s")))
    job.append(out_of_range_df, job.state_path(MISSED_VIEWS), "side")
    return to_views_and_heartbeats(events, windows)


def missed_windows(
    event_time_s: Column, closed_window: Column, windows: Windows
) -> Column:
    """Count the windows a view misses when all windows through ``closed_window`` are closed."""
    closed_count = (
        F.least(closed_window, windows.last(event_time_s))
        - windows.first(event_time_s)
        + 1
    )
    missed_count = F.when(
        closed_window >= windows.first(event_time_s), closed_count
    ).otherwise(0)
    return F.when(windows.can_name(event_time_s), missed_count).otherwise(
        windows.overlap
    )
