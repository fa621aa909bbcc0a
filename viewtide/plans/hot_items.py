"""Batch ranking of the most viewed items per sliding window."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from viewtide import sql
from viewtide.catalog import query
from viewtide.functions.json_fields import extract_integer_field
from viewtide.functions.reports import format_ranking_report, window_time
from viewtide.functions.time import ntz_to_epoch_seconds
from viewtide.operators.actions import VIEW, select_actions, is_action
from viewtide.operators.ranking import leaderboard
from viewtide.operators.windows import SLIDING_HOUR, Windows, window_counts
from viewtide.sources import tables
from viewtide.sources.behavior_csv import split_lines, valid_records
from viewtide.sources.files import read_lines, unpack_lines
from viewtide.storage.results import write_table
from viewtide.storage.scratch import scratch_paths, scratch_scope

DEFAULT_TOP_N = 3


def rank_hot_items(
    events: DataFrame,
    windows: Windows = SLIDING_HOUR,
    top: int = DEFAULT_TOP_N,
    behavior: str = VIEW,
) -> DataFrame:
    """Rank the ``top`` items in each window.

    Returns ``window_end_ms``, ``rank``, ``item_id`` and ``view_count``. Duplicate rows are counted,
    ties go to the lower item ID, and windows with fewer than ``top`` items return fewer rows.
    """
    counts = window_counts(
        select_actions(events, behavior, "item_id"), ["item_id"], windows
    )
    return leaderboard(counts, top)


def render_reports(rankings: DataFrame) -> DataFrame:
    """Render one text report per window, returning ``window_end_ms`` and ``report``."""
    ranked_items = F.sort_array(
        F.collect_list(F.struct("rank", "item_id", "view_count"))
    )
    return (
        rankings.groupBy("window_end_ms")
        .agg(ranked_items.alias("places"))
        .select(
            "window_end_ms",
            format_ranking_report(F.col("window_end_ms"), F.col("places")).alias(
                "report"
            ),
        )
    )


def write_hot_items(
    spark: SparkSession,
    csv_dir: str,
    output: str,
    quarantine: str | None = None,
    windows: Windows = SLIDING_HOUR,
    top: int = DEFAULT_TOP_N,
    behavior: str = VIEW,
) -> DataFrame:
    """Rank the items in a directory of behavior CSV files and overwrite the table at ``output``.

    Invalid lines, and views whose timestamps would overflow ``window_end_ms``, are written to
    ``quarantine``. Without a quarantine path the job is strict: any such line fails it and leaves
    ``output`` unchanged. The files are read once in either mode.
    """
    lines = read_lines(spark, csv_dir)
    if quarantine is None:
        records = valid_records(lines, strict=True)
        return write_table(rank_hot_items(records, windows, top, behavior), output)
    is_usable = ~is_action(behavior) | windows.can_name(F.col("ts_s"))
    with split_lines(lines, is_usable) as (records, rejects):
        write_table(rejects, quarantine)
        return write_table(rank_hot_items(records, windows, top, behavior), output)


def json_events_as_behavior(
    events: DataFrame, view_type: str = "view", item_field: str = "k"
) -> DataFrame:
    """Extract views from a generic event log, parsing the integer item ID from JSON ``props``."""
    has_timezone = not isinstance(events.schema["ts"].dataType, TimestampNTZType)
    seconds = (
        F.unix_seconds("ts") if has_timezone else ntz_to_epoch_seconds(F.col("ts"))
    )
    # The explode blocks predicate pushdown, so filters on the item do not parse the JSON again.
    item = F.explode(F.array(extract_integer_field(F.col("props"), item_field)))
    return events.filter(F.col("event_type") == view_type).select(
        item.alias("item_id"), F.lit(VIEW).alias("behavior"), seconds.alias("ts_s")
    )


@query
def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read behavior CSV files and write the three most viewed items per one-hour sliding window."""
    output, quarantine = scratch_paths(spark, "rankings", "quarantine")
    with scratch_scope():
        csv_dir = unpack_lines(tables.behavior_csv(spark, data_dir))
        return write_hot_items(spark, csv_dir, output, quarantine)


HOT_ITEMS_SQL = f"FROM {sql.hot_items(sql.views(sql.CSV_RECORDS))}"


@query
def window_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most viewed items per one-hour sliding window from the typed archive."""
    return rank_hot_items(tables.user_behavior(spark, data_dir))


WINDOW_TOP_N_SQL = f"FROM {sql.hot_items(sql.views())}"


@query
def hot_items_json_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hot items from an event log that stores the item ID in a JSON field."""
    return rank_hot_items(json_events_as_behavior(tables.events(spark, data_dir)))


_JSON_VIEWS = f"""(
    SELECT try_cast(props ->> '$.k' AS BIGINT) AS item_id,
           {sql.floor_to("epoch_us(ts)", 1000000)} // 1000000 AS ts_s
    FROM (SELECT ts, if(json_valid(props), props, NULL) AS props
          FROM events WHERE event_type = 'view' AND ts IS NOT NULL)
    WHERE json_type(props, '$.k') IN ('BIGINT', 'UBIGINT') AND item_id IS NOT NULL)"""
HOT_ITEMS_JSON_EVENTS_SQL = f"FROM {sql.hot_items(_JSON_VIEWS)}"


@query
def format_window_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's hot items with each window end formatted as a UTC timestamp string."""
    rankings = rank_hot_items(tables.user_behavior(spark, data_dir))
    return rankings.withColumn("window_time", window_time(F.col("window_end_ms")))


_WINDOW_TIME = "strftime(epoch_ms(window_end_ms), '%Y-%m-%d %H:%M:%S.0')"
FORMAT_WINDOW_TIME_SQL = f"SELECT *, {_WINDOW_TIME} AS window_time {WINDOW_TOP_N_SQL}"


@query
def top_n_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a text report of the archive's three most viewed items per one-hour sliding window."""
    return render_reports(rank_hot_items(tables.user_behavior(spark, data_dir)))


REPORT_COLUMNS_SQL = f"""
    window_end_ms,
    repeat('=', 41) || chr(10) || '时间: ' || {_WINDOW_TIME} || chr(10)
    || string_agg(printf('No%d:   商品ID=%d   浏览量=%d', rank - 1, item_id, view_count),
                  chr(10) ORDER BY rank)
    || chr(10) || repeat('=', 41) || chr(10) AS report"""
TOP_N_REPORT_SQL = (
    f"SELECT {REPORT_COLUMNS_SQL} {WINDOW_TOP_N_SQL} GROUP BY window_end_ms"
)
