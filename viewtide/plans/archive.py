"""Maintenance jobs for the typed archive: cleaning, replay export and item category history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.functions.time import DAY_S, day_start
from viewtide.operators.actions import BEHAVIORS, has, is_action
from viewtide.operators.grouping import aggregate_by_key
from viewtide.operators.ordered import with_position
from viewtide.session import shuffle_partitions
from viewtide.sources import tables
from viewtide.sources.behavior_csv import FIELDS
from viewtide.sources.files import LINE_END, ONE_FILE_PER_PARTITION, read_numbered_lines
from viewtide.storage.results import ResultFolder, write_table
from viewtide.storage.scratch import Materialized, scratch_paths

# Maximum number of duplicates of a row that one task writes at a time.
REPEATS_PER_SHARE = 100_000
# Spark pads part file numbers to five digits, so names stop sorting correctly beyond this limit.
_MAX_ORDERED_FILES = 100_000


def clean_archive(events: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Write deduplicated valid events, and quarantine all other rows with their ``outcome``.

    Returns the row count and daily share per day and outcome, computed from the two written tables.
    """
    reject_reason = F.when(~has(*FIELDS), "missing_field").when(
        ~is_action(*BEHAVIORS), "unknown_behavior"
    )
    deduplicated = Materialized(aggregate_by_key(events, list(FIELDS)))
    rejects = deduplicated.rows.select(
        *FIELDS,
        F.coalesce(reject_reason, F.lit("repeat")).alias("outcome"),
        (F.col("copies") - reject_reason.isNull().cast("long")).alias("copies"),
    )
    clean = write_table(
        deduplicated.rows.filter(reject_reason.isNull()).select(*FIELDS), output
    )
    quarantined = write_table(_explode_copies(rejects), quarantine)
    deduplicated.discard()
    daily_total = F.sum("row_count").over(Window.partitionBy("day_start_s"))
    return (
        quarantined.unionByName(clean.withColumn("outcome", F.lit("clean")))
        .groupBy(day_start(F.col("ts_s")), "outcome")
        .agg(F.count("*").alias("row_count"))
        .withColumn("day_share", F.col("row_count") / daily_total)
    )


def export_for_replay(events: DataFrame, output: str, quarantine: str) -> None:
    """Write behavior CSV partitioned by day, so that file name order matches event time order.

    Rows with a null, or with a comma or line break in ``behavior``, go to ``quarantine``. Range
    partitioning splits each day by volume, so a busy day or second is written by many tasks.
    """
    spark = events.sparkSession
    day = day_start(F.col("ts_s"))
    is_exportable = has(*FIELDS) & ~F.col("behavior").rlike("[,\r\n]") & day.isNotNull()
    write_table(events.filter(~is_exportable), quarantine)
    sort_cols = ["day_start_s", "ts_s", "line_text"]
    num_partitions = min(shuffle_partitions(spark), _MAX_ORDERED_FILES)
    lines = (
        events.filter(is_exportable)
        .select(day, "ts_s", F.concat_ws(",", *FIELDS).alias("line_text"))
        .withColumn("origin", F.spark_partition_id())
        .repartitionByRange(num_partitions, *sort_cols, "origin")
        .sortWithinPartitions(*sort_cols)
        .select("day_start_s", "line_text")
    )
    with ResultFolder(spark, output, "day_start_s").replacement() as staging:
        writer = lines.write.mode("append").options(**ONE_FILE_PER_PARTITION)
        writer.partitionBy("day_start_s").text(staging.path, lineSep=LINE_END)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read exported lines, numbering them within each day by file name and line order."""
    day = F.regexp_extract("file_name", "day_start_s=(-?[0-9]+)/[^/]*$", 1).cast("long")
    lines = read_numbered_lines(spark, export_dir).withColumn("day_start_s", day)
    numbered = with_position(
        lines, ["file_name", "line_id"], "line_no", group=["day_start_s"]
    )
    return numbered.select("day_start_s", "line_no", "line_text")


def build_category_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of item categories, with ``valid_from_s`` and ``valid_to_s``.

    Ties within a second resolve to the lowest category ID. Changes are detected within each day
    first, so the per-item window processes little more than one row per day.
    """

    def filter_category_changes(df: DataFrame, *partition_cols: str) -> DataFrame:
        prev_category = F.lag("category_id").over(
            Window.partitionBy(*partition_cols).orderBy("ts_s")
        )
        flagged = df.withColumn(
            "is_change", ~prev_category.eqNullSafe(F.col("category_id"))
        )
        return flagged.filter("is_change")

    item_categories = (
        events.filter(has("item_id", "category_id"))
        .groupBy("item_id", "ts_s")
        .agg(F.min("category_id").alias("category_id"), day_start(F.col("ts_s")))
    )
    item_window = Window.partitionBy("item_id").orderBy("ts_s")
    return filter_category_changes(
        filter_category_changes(item_categories, "item_id", "day_start_s"), "item_id"
    ).select(
        "item_id",
        F.row_number().over(item_window).cast("long").alias("version"),
        "category_id",
        F.col("ts_s").alias("valid_from_s"),
        F.lead("ts_s").over(item_window).alias("valid_to_s"),
    )


def _explode_copies(rows: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, splitting large counts across tasks to avoid skew."""
    copies = F.col("copies")
    chunk_size = F.lit(REPEATS_PER_SHARE)
    return (
        rows.filter(copies > 0)
        .withColumn("copies", F.explode(F.sequence(copies, F.lit(1), -chunk_size)))
        .repartition(shuffle_partitions(rows.sparkSession))
        .withColumn(
            "copies", F.explode(F.sequence(F.lit(1), F.least(copies, chunk_size)))
        )
        .drop("copies")
    )


_DAY = f"{sql.floor_to('ts_s', DAY_S)} AS day_start_s"
_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in FIELDS)


@query
def behavior_archive_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a clean copy of the archive, quarantine rejected rows and report daily data quality."""
    paths = scratch_paths(spark, "clean", "quarantine")
    return clean_archive(tables.user_behavior(spark, data_dir), *paths)


BEHAVIOR_ARCHIVE_CLEAN_SQL = f"""
    SELECT day_start_s, outcome, count(*) AS row_count,
           row_count / sum(row_count) OVER (PARTITION BY day_start_s) AS day_share
    FROM (SELECT {_DAY},
                 CASE WHEN NOT ({_COMPLETE}) THEN 'missing_field'
                      WHEN behavior NOT IN {BEHAVIORS} THEN 'unknown_behavior'
                      WHEN row_number() OVER (PARTITION BY {", ".join(FIELDS)}) = 1 THEN 'clean'
                      ELSE 'repeat' END AS outcome
          FROM user_behavior)
    GROUP BY day_start_s, outcome"""


@query
def behavior_replay_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archive as time-ordered CSV files, and return the lines numbered in file order."""
    output, quarantine = scratch_paths(spark, "export", "quarantine")
    export_for_replay(tables.user_behavior(spark, data_dir), output, quarantine)
    return read_export(spark, output)


BEHAVIOR_REPLAY_EXPORT_SQL = f"""
    SELECT day_start_s,
           row_number() OVER (PARTITION BY day_start_s ORDER BY ts_s, line_text) AS line_no,
           line_text
    FROM (SELECT {_DAY}, ts_s, concat_ws(',', {", ".join(FIELDS)}) AS line_text FROM user_behavior
          WHERE {_COMPLETE} AND NOT regexp_matches(behavior, '[,\\r\\n]'))"""


@query
def item_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each item's category history for point-in-time lookups."""
    (output,) = scratch_paths(spark, "periods")
    return write_table(
        build_category_history(tables.user_behavior(spark, data_dir)), output
    )


ITEM_CATEGORY_HISTORY_SQL = """
    SELECT item_id, row_number() OVER in_time AS version, category_id, ts_s AS valid_from_s,
           lead(ts_s) OVER in_time AS valid_to_s
    FROM (FROM (SELECT item_id, ts_s, min(category_id) AS category_id FROM user_behavior
                WHERE item_id IS NOT NULL AND category_id IS NOT NULL AND ts_s IS NOT NULL
                GROUP BY ALL)
          QUALIFY category_id IS DISTINCT FROM
                  lag(category_id) OVER (PARTITION BY item_id ORDER BY ts_s))
    WINDOW in_time AS (PARTITION BY item_id ORDER BY ts_s)"""
