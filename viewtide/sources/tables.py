"""Readers for the standard input tables, each a Parquet file or folder ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtide.sources.splits import read_in_small_splits

BEHAVIOR_SCHEMA = (
    "user_id bigint, item_id bigint, category_id int, behavior string, ts_s bigint"
)
FEED_SCHEMA = (
    f"record_id bigint, arrival_time timestamp, collector string, {BEHAVIOR_SCHEMA}"
)
CSV_LINES_SCHEMA = "line_id bigint, file_name string, line_text string"
CORRECTIONS_SCHEMA = "correction_id bigint, line_id bigint, line_text string"
TEXT_LINES_SCHEMA = "line_id bigint, arrival_time timestamp, line_text string"

# Sort keys for the feed's arrival order.
ARRIVAL_ORDER = ("arrival_time", "record_id")
# Sort key for event-time order.
EVENT_ORDER = ("ts_s",)


def user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of user events; ``ts_s`` is the event time in epoch seconds."""
    archive = spark.read.schema(BEHAVIOR_SCHEMA).parquet(
        f"{data_dir}/user_behavior.parquet"
    )
    return read_in_small_splits(archive)


def behavior_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live feed's events as received, one row per delivery."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/behavior_feed.parquet")


def behavior_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw behavior CSV, one row per line; ``line_id`` increases within each file."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(
        f"{data_dir}/behavior_csv.parquet"
    )


def csv_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read unvalidated replacement CSV lines; ``correction_id`` increases in submission order."""
    return spark.read.schema(CORRECTIONS_SCHEMA).parquet(
        f"{data_dir}/csv_corrections.parquet"
    )


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of a text stream with their arrival times."""
    return spark.read.schema(TEXT_LINES_SCHEMA).parquet(
        f"{data_dir}/text_lines.parquet"
    )


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a generic event log with ``ts``, ``event_type`` and the JSON column ``props``."""
    return spark.read.parquet(f"{data_dir}/events.parquet")
