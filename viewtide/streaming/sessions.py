"""Sessionization of the user behavior stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.catalog import query
from viewtide.functions.time import MINUTE_S
from viewtide.operators.actions import BUY, VIEW, has, is_action
from viewtide.sources import tables
from viewtide.streaming.clock import EXACT_S, session_window
from viewtide.streaming.job import StreamJob
from viewtide.streaming.reprocess import reprocess

# Merge sessions within each partition first, so a very active user shuffles only a few rows.
_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
_COUNT_COLUMNS = ("action_count", "view_count", "buy_count")
_SESSION_FIELDS = ("start_s", "end_s", *_COUNT_COLUMNS)


def sessions_job(
    events: DataFrame,
    output: str,
    checkpoint: str,
    gap_s: int = 30 * MINUTE_S,
    delay_s: int = 0,
) -> StreamJob:
    """Append each session's summary once its user has been idle for more than ``gap_s`` seconds."""
    job = StreamJob(events.sparkSession, checkpoint, _MERGE_BEFORE_SHUFFLE)
    job.pin(gap_s=gap_s)
    event_time_s = F.col("ts_s")
    events = events.filter(has("user_id"))
    is_exact = event_time_s.between(-EXACT_S, EXACT_S)
    predicates = (
        F.lit(True),
        is_action(VIEW).eqNullSafe(True),
        is_action(BUY).eqNullSafe(True),
    )
    exact_time_s = F.when(is_exact, event_time_s)
    counts = (F.count_if(is_exact & predicate) for predicate in predicates)
    summary = _session_struct(F.min(exact_time_s), F.max(exact_time_s), *counts)
    # Stream time may conflate extreme timestamps, so collect those events to sessionize exactly.
    outliers = F.collect_list(
        F.when(
            ~is_exact,
            _session_struct(
                event_time_s, event_time_s, *(p.cast("long") for p in predicates)
            ),
        )
    )
    grouped_df = (
        job.timed(events, event_time_s, delay_s)
        .groupBy(session_window(gap_s), "user_id")
        .agg(F.sort_array(F.array_append(outliers, summary)).alias("parts"))
    )
    return job.append(
        grouped_df.select("user_id", F.inline(_merge_sessions("parts", gap_s))), output
    )


def _session_struct(*values: Column) -> Column:
    return F.struct(
        *(
            value.alias(name)
            for value, name in zip(values, _SESSION_FIELDS, strict=True)
        )
    )


def _merge_sessions(parts_col: str, gap_s: int) -> Column:
    """Merge sorted partial sessions that are at most ``gap_s`` seconds apart."""

    def merge_part(sessions: Column, part: Column) -> Column:
        last = F.try_element_at(sessions, F.lit(-1))
        merged = _session_struct(
            last["start_s"], part["end_s"], *(last[c] + part[c] for c in _COUNT_COLUMNS)
        )
        updated_sessions = F.array_append(
            F.slice(sessions, 1, F.size(sessions) - 1), merged
        )
        is_within_gap = F.try_subtract(part["start_s"], last["end_s"]) <= gap_s
        return F.when(is_within_gap, updated_sessions).otherwise(
            F.array_append(sessions, part)
        )

    non_empty_parts = F.filter(parts_col, lambda part: part["action_count"] > 0)
    fields_ddl = ", ".join(f"{name} long" for name in _SESSION_FIELDS)
    empty_array = F.array().cast(f"array<struct<{fields_ddl}>>")
    return F.aggregate(non_empty_parts, empty_array, merge_part)


@query
def user_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the archived event stream and publish each user session when it ends."""
    return reprocess(
        tables.user_behavior(spark, data_dir), tables.EVENT_ORDER, sessions_job
    )


USER_SESSIONS_STREAM_SQL = """
    WITH marked AS (
        SELECT *, ts_s - lag(ts_s) OVER (PARTITION BY user_id ORDER BY ts_s) > 1800 AS after_gap
        FROM user_behavior WHERE user_id IS NOT NULL AND ts_s IS NOT NULL
    ), numbered AS (
        SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY ts_s) AS visit
        FROM marked
    )
    SELECT user_id, min(ts_s) AS start_s, max(ts_s) AS end_s, count(*) AS action_count,
           count(*) FILTER (behavior = 'pv') AS view_count,
           count(*) FILTER (behavior = 'buy') AS buy_count
    FROM numbered GROUP BY user_id, visit"""
