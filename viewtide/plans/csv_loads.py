"""Loading and auditing raw behavior CSV.

Input DataFrames have one row per line, with ``file_name``, ``line_text`` and a ``line_id`` that
increases within each file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.operators.joins import lookup_join
from viewtide.operators.ordered import with_preceding_max
from viewtide.sources import tables
from viewtide.sources.behavior_csv import (
    FIELDS,
    invalid_lines,
    parse_lines,
    split_lines,
    valid_records,
)
from viewtide.sources.files import read_lines, unpack_lines
from viewtide.storage.results import write_table
from viewtide.storage.scratch import Materialized, scratch_paths


def load_with_quarantine(
    lines: DataFrame, output: str, quarantine: str
) -> tuple[DataFrame, DataFrame]:
    """Write valid lines as typed records to ``output``, and the rest unchanged to ``quarantine``.

    Returns the two written tables. Every line is in exactly one of them.
    """
    with split_lines(lines, keep=lines.drop("line_text").columns) as (records, rejects):
        return write_table(records, output), write_table(rejects, quarantine)


def load_clean_files(lines: DataFrame, output: str) -> DataFrame:
    """Load files with no invalid lines into ``output``, and return a per-file report.

    The report includes the position of each rejected file's first invalid line, computed by
    counting the lines up to it to avoid a sort. ``loaded_rows`` is counted from the written table.
    """
    failures = Materialized(
        invalid_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("invalid_lines"),
            F.min("line_id").alias("first_invalid_id"),
        )
    )
    clean_lines = lookup_join(lines, failures, ["file_name"], "left_anti")
    loaded = write_table(parse_lines(clean_lines).select("file_name", *FIELDS), output)
    loaded_counts = loaded.groupBy("file_name").agg(F.count("*").alias("loaded_rows"))
    up_to_first_invalid = F.when(F.col("line_id") <= F.col("first_invalid_id"), 1)
    return (
        lookup_join(
            lines.select("file_name", "line_id"), failures, ["file_name"], "left"
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.max("invalid_lines").alias("invalid_lines"),
            F.sum(up_to_first_invalid).alias("first_invalid_line"),
        )
        .join(loaded_counts, "file_name", "left")
        .fillna(0, ["invalid_lines", "loaded_rows"])
    )


def audit_time_order(lines: DataFrame) -> DataFrame:
    """Report the number of out-of-order valid lines and their maximum lateness per file."""
    valid = parse_lines(lines).filter("is_valid")
    timestamps = Materialized(valid.select("file_name", "line_id", "ts_s"))
    lateness_s = F.try_subtract("newest_before_s", "ts_s")
    return (
        with_preceding_max(
            timestamps.rows, "ts_s", ["line_id"], "newest_before_s", group=["file_name"]
        )
        .groupBy("file_name")
        .agg(
            F.count("*").alias("valid_lines"),
            F.min("ts_s").alias("min_ts_s"),
            F.max("ts_s").alias("max_ts_s"),
            F.count_if(F.col("ts_s") < F.col("newest_before_s")).alias(
                "out_of_order_lines"
            ),
            F.greatest(F.max(lateness_s), F.lit(0)).alias("max_behind_s"),
        )
    )


@query
def csv_behavior_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a directory of behavior CSV files into the five typed columns."""
    return valid_records(
        read_lines(spark, unpack_lines(tables.behavior_csv(spark, data_dir)))
    )


CSV_BEHAVIOR_SCAN_SQL = f"FROM {sql.CSV_RECORDS}"


@query
def behavior_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load behavior CSV into typed and quarantine tables, and return each line's validity."""
    output, quarantine = scratch_paths(spark, "behavior", "quarantine")
    lines = tables.behavior_csv(spark, data_dir)
    records, rejects = load_with_quarantine(lines, output, quarantine)
    return (
        records.withColumn("is_valid", F.lit(True))
        .unionByName(
            rejects.withColumn("is_valid", F.lit(False)), allowMissingColumns=True
        )
        .select("line_id", "is_valid", *FIELDS)
    )


BEHAVIOR_CSV_LOAD_SQL = f"SELECT * EXCLUDE (file_name) FROM {sql.CSV_LINES}"


@query
def behavior_csv_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the CSV files without a malformed line, and report where the others fail."""
    (output,) = scratch_paths(spark, "behavior")
    return load_clean_files(tables.behavior_csv(spark, data_dir), output)


BEHAVIOR_CSV_STRICT_LOAD_SQL = f"""
    SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT is_valid) AS invalid_lines,
           min(line_no) FILTER (NOT is_valid) AS first_invalid_line,
           if(bool_and(is_valid), count(*), 0) AS loaded_rows
    FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS line_no
          FROM {sql.CSV_LINES})
    GROUP BY file_name"""


@query
def csv_time_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each CSV file is sorted by event time, as a zero-delay watermark assumes."""
    return audit_time_order(tables.behavior_csv(spark, data_dir))


CSV_TIME_ORDER_AUDIT_SQL = f"""
    SELECT file_name, count(*) AS valid_lines, min(ts_s) AS min_ts_s, max(ts_s) AS max_ts_s,
           count(*) FILTER (behind_s > 0) AS out_of_order_lines, max(behind_s) AS max_behind_s
    FROM (SELECT *, max(ts_s) OVER (PARTITION BY file_name ORDER BY line_id) - ts_s AS behind_s
          FROM {sql.CSV_LINES} WHERE is_valid)
    GROUP BY file_name"""
