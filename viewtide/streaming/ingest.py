"""Streaming file ingestion with exactly-once semantics across restarts."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.functions.time import HOUR_S, event_time, floor_to, utc_date
from viewtide.operators.actions import VIEW, is_action
from viewtide.sources import tables
from viewtide.sources.behavior_csv import split_lines, valid_records
from viewtide.storage.results import EVENT_DATE, append_once, declare_result_schema
from viewtide.storage.scratch import scratch_paths
from viewtide.storage.table import BatchId
from viewtide.streaming.job import StreamJob
from viewtide.streaming.reprocess import reprocess

_FILE_ORDER = ("file_name", "line_id")


def ingest_job(
    lines: DataFrame, output: str, checkpoint: str, quarantine: str
) -> StreamJob:
    """Append valid behavior CSV records, including late data, to a table partitioned by UTC date.

    Invalid lines are appended unchanged to ``quarantine``, along with their source file name.
    """
    event_time_s = F.col("ts_s")
    time_cols = {
        "event_time": event_time(event_time_s),
        EVENT_DATE: utc_date(event_time_s),
    }

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with split_lines(batch_df) as (valid_df, invalid_df):
            append_once(valid_df.withColumns(time_cols), output, batch_id, event_time_s)
            append_once(invalid_df, quarantine, batch_id)

    declare_result_schema(valid_records(lines).withColumns(time_cols), output)
    return StreamJob(lines.sparkSession, checkpoint).each_batch(lines, write_batch)


def append_job(
    stream: DataFrame,
    output: str,
    checkpoint: str,
    step: Callable[[DataFrame], DataFrame],
) -> StreamJob:
    """Apply the ``step`` transformation to ``stream`` and append the result to ``output``."""
    return StreamJob(stream.sparkSession, checkpoint).append(step(stream), output)


def compute_hourly_totals(df: DataFrame) -> DataFrame:
    """Count records, distinct users and distinct items per hour and behavior."""
    hour_start_s = floor_to(F.col("ts_s"), HOUR_S).alias("hour_start_s")
    return df.groupBy(hour_start_s, "behavior").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("item_id").alias("item_count"),
    )


@query
def behavior_csv_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV files into a date-partitioned table across a restart and return hourly totals."""
    (quarantine,) = scratch_paths(spark, "quarantine")
    ingested_df = reprocess(
        tables.behavior_csv(spark, data_dir),
        _FILE_ORDER,
        partial(ingest_job, quarantine=quarantine),
        as_text=True,
        restart=True,
    )
    return compute_hourly_totals(ingested_df)


BEHAVIOR_CSV_INGEST_STREAM_SQL = f"""
    SELECT {sql.floor_to("ts_s", 3600)} AS hour_start_s, behavior, count(*) AS row_count,
           count(DISTINCT user_id) AS user_count, count(DISTINCT item_id) AS item_count
    FROM {sql.CSV_RECORDS} GROUP BY ALL"""


@query
def csv_behavior_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of behavior CSV files as a stream of typed records."""
    build_job = partial(append_job, step=valid_records)
    return reprocess(
        tables.behavior_csv(spark, data_dir), _FILE_ORDER, build_job, as_text=True
    )


CSV_BEHAVIOR_STREAM_SQL = f"FROM {sql.CSV_RECORDS}"


@query
def text_line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a directory of text files as a stream, one row per LF-delimited line."""
    build_job = partial(append_job, step=lambda lines: lines.select("line_text"))
    return reprocess(
        tables.text_lines(spark, data_dir), ["line_id"], build_job, as_text=True
    )


TEXT_LINE_STREAM_SQL = "SELECT line_text FROM text_lines"


@query
def result_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed's page views to a result directory as they arrive, each exactly once."""
    build_job = partial(append_job, step=lambda feed: feed.filter(is_action(VIEW)))
    return reprocess(
        tables.behavior_feed(spark, data_dir), tables.ARRIVAL_ORDER, build_job
    )


RESULT_SINK_SQL = "FROM behavior_feed WHERE behavior = 'pv'"
