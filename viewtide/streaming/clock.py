"""Watermarks and windowed aggregation for event times in 64-bit epoch seconds.

Spark's watermark is a timestamp from 1970 onward, but logs contain negative timestamps and values
sent in microseconds or nanoseconds. The watermark column, ``stream_time``, is therefore a scaled
proxy for event time: the epoch maps to the middle of Spark's range, and each second maps to one
millisecond. The mapping is exact within 126 million years of the epoch. Beyond that it is coarser,
so a group may be emitted a few hours late in event time, but never early. Keys and results always
use the original event time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.operators.windows import Windows

STREAM_TIME = "stream_time"
# Within this many seconds of the epoch, each second maps to a distinct millisecond of stream time.
EXACT_S = 4 * 10**15

_SLOWDOWN_BITS = 14
_ORIGIN_MS = 46 * 10**14


def with_watermark(
    df: DataFrame,
    event_time_s: Column,
    delay_s: int = 0,
    end_signal: DataFrame | None = None,
) -> DataFrame:
    """Add ``event_time_s`` as ``clock_s``, with a watermark ``delay_s`` behind its maximum.

    A row in the ``end_signal`` stream advances the watermark past all event times. Its other
    columns are null, so state keys must be nullable.

    Spark pushes filters below the watermark, so filtered rows would not advance it. Do not filter
    between this call and the aggregation; to exclude a row, set its key to null instead.
    """
    timed_df = df.withColumn("clock_s", event_time_s)
    timed_df = timed_df.withColumn(
        STREAM_TIME, F.timestamp_millis(_to_stream_time_ms("clock_s"))
    )
    if end_signal is not None:
        sentinel_df = end_signal.select(
            F.timestamp_millis(F.lit(2 * _ORIGIN_MS)).alias(STREAM_TIME)
        )
        timed_df = timed_df.unionByName(sentinel_df, allowMissingColumns=True)
    return timed_df.withWatermark(STREAM_TIME, f"{delay_s} milliseconds")


def with_release_time(watermarked_df: DataFrame, deadline_s: Column) -> DataFrame:
    """Set ``stream_time`` to the time at which the row's group is complete.

    State keyed by ``stream_time`` is then retained until the watermark passes ``deadline_s``.
    This generalizes how ``F.window`` uses the window end to an arbitrary deadline.
    """
    return (
        watermarked_df.withColumn("last_second", deadline_s)
        .withColumn(
            STREAM_TIME, F.timestamp_millis(_to_stream_time_ms("last_second") + 1)
        )
        .withMetadata(STREAM_TIME, watermarked_df.schema[STREAM_TIME].metadata)
        .drop("last_second")
    )


def session_window(gap_s: int) -> Column:
    """Sessionize rows at most ``gap_s`` apart. Beyond ``EXACT_S``, larger gaps may also merge."""
    return F.session_window(STREAM_TIME, f"{gap_s * 1000 + 1} microseconds")


def count_closed_windows(
    watermarked_df: DataFrame, key_col: str, windows: Windows, count_col: str
) -> DataFrame:
    """Count rows per window and non-null ``key_col``. Append mode emits each window as it closes.

    The watermark is global, so all rows of a window are emitted in the same micro-batch.
    """
    event_time_s = F.when(F.col(key_col).isNotNull(), F.col("clock_s"))
    window_index = F.explode(
        F.sequence(windows.first(event_time_s), windows.last(event_time_s))
    )
    return (
        with_release_time(
            watermarked_df.withColumn("window", window_index),
            F.col("window") * windows.slide_s - 1,
        )
        .groupBy(STREAM_TIME, "window", key_col)
        .agg(F.count("*").alias(count_col))
        .select(
            windows.end_ms(F.col("window")).alias("window_end_ms"), key_col, count_col
        )
    )


def _to_stream_time_ms(seconds_col: str) -> Column:
    clamped_s = f"greatest(least({seconds_col}, {EXACT_S}), -{EXACT_S})"
    return F.expr(
        f"{_ORIGIN_MS} + {clamped_s} + shiftright({seconds_col} - {clamped_s}, {_SLOWDOWN_BITS})"
    )
