"""Check that larger inputs increase the task count rather than the task size."""

import json
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, rows
from tests.odd_tables import LONG_MAX, LONG_MIN
from viewtide.catalog import named_queries
from viewtide.operators import grouping, ordered
from viewtide.plans.view_counts import sort_by_window_and_views
from viewtide.session import build_session, temporary_settings

SIZES = (10_000, 60_000)
QUERIES = [
    "sliding_window_count",
    "window_result_project",
    "hot_items_multi_window",
    "category_purchase_funnel",
    "hot_item_also_viewed",
    "top_n_report",
    "window_top_n",
    "hot_item_conversion",
    "hot_item_streaks",
    "hot_items_daily_backfill",
    "window_rank",
    "hot_items_per_category",
    "window_sort",
    "behavior_archive_clean",
    "category_traffic_rollup",
    "hot_items_by_viewers",
]
COMPRESSED_INPUT_QUERIES = [
    "window_result_project",
    "top_n_report",
    "window_top_n",
    "hot_item_conversion",
    "hot_item_streaks",
    "hot_items_daily_backfill",
]


@pytest.fixture(scope="module")
def task_memory(tmp_path_factory) -> Counter:
    """Return the peak task memory per query and input size, parsed from a Spark event log."""
    work_dir = tmp_path_factory.mktemp("tasks")
    command = [sys.executable, "-m", __name__, str(work_dir)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=900)
    run_by_stage, peaks = {}, Counter()
    with next(work_dir.glob("local-*")).open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerStageSubmitted":
                run_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                    "run"
                )
            elif "Task Metrics" in event:
                run = run_by_stage[event["Stage ID"]]
                peaks[run] = max(
                    peaks[run], event["Task Metrics"]["Peak Execution Memory"]
                )
    return peaks


def run_queries(work_dir: str) -> None:
    """Run each query on synthetic logs; the smaller log just fills one task per core."""
    spark_conf = {
        "spark.master": "local[2]",
        "spark.buffer.pageSize": "64k",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.maxPlanStringLength": "1000",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": work_dir,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("viewtide task sizes", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    for size in SIZES:
        spark.range(size).selectExpr(
            f"pmod(xxhash64(id, 1), {size // 2}) AS user_id",
            f"pmod(xxhash64(id, 2), {size}) AS item_id",
            "pmod(hash(id), 5) AS category_id",
            "if(id % 10 = 0, 'cart', 'pv') AS behavior",
            "pmod(xxhash64(id, 3), 20000) AS ts_s",
        ).write.parquet(f"{work_dir}/{size}/user_behavior.parquet")
    files = Path(work_dir).glob(f"{SIZES[0]}/*/part-*")
    grouping.INPUT_BYTES_PER_TASK = max(file.stat().st_size for file in files)
    ordered.ROWS_PER_CHUNK = 5 * SIZES[0]
    for name in QUERIES:
        for size in SIZES:
            spark.sparkContext.setLocalProperty("run", f"{name} {size}")
            result_df = named_queries()[name](spark, f"{work_dir}/{size}")
            result_df.write.format("noop").mode("overwrite").save()
    run_compressed_input_queries(spark, work_dir)
    spark.stop()


def run_compressed_input_queries(spark, work_dir: str) -> None:
    """Run queries on compressible synthetic logs whose file size barely grows with row count."""
    write_options = {
        "parquet.writer.version": "v2",
        "parquet.enable.dictionary": "false",
    }
    grouping.INPUT_ROWS_PER_TASK = SIZES[0] // 2
    for size in SIZES:
        spark.range(size).selectExpr(
            "id AS user_id",
            "id AS item_id",
            "1 AS category_id",
            f"if(id < {size // 10}, 'cart', 'pv') AS behavior",
            f"id * 20000 DIV {size} AS ts_s",
        ).write.options(**write_options).parquet(
            f"{work_dir}/packed-{size}/user_behavior.parquet"
        )
        for name in COMPRESSED_INPUT_QUERIES:
            spark.sparkContext.setLocalProperty("run", f"{name} packed {size}")
            result_df = named_queries()[name](spark, f"{work_dir}/packed-{size}")
            result_df.write.format("noop").mode("overwrite").save()


@pytest.mark.parametrize("name", QUERIES)
def test_task_memory_stays_under_2x_for_6x_input(task_memory, name):
    small_input_peak, large_input_peak = (
        task_memory[f"{name} {size}"] for size in SIZES
    )
    assert 0 < large_input_peak < 2 * small_input_peak


@pytest.mark.parametrize("name", COMPRESSED_INPUT_QUERIES)
def test_task_memory_stays_bounded_for_compressible_input(task_memory, name):
    small_input_peak, large_input_peak = (
        task_memory[f"{name} packed {size}"] for size in SIZES
    )
    assert 0 < large_input_peak < 2 * small_input_peak


@pytest.mark.parametrize("name", ["plain", "day=1", "a b+c%20é", "[a]{b,c}*?"])
def test_task_count_uses_parquet_row_count_for_any_folder_name(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(grouping, "INPUT_ROWS_PER_TASK", 100)
    spark.range(2_000).write.parquet(str(tmp_path / name))
    df = spark.read.schema("id long").parquet(str(tmp_path), recursiveFileLookup=True)
    assert grouping.tasks_for(df.filter(F.assert_true(F.col("id") < 0).isNull())) == 20


def test_aggregates_text_file_with_parquet_extension(spark, tmp_path):
    (tmp_path / "lines.parquet").write_text("a\nb\na\n")
    lines_df = spark.read.text(str(tmp_path))
    assert rows(grouping.aggregate_by_key(lines_df, ["value"])) == [("a", 2), ("b", 1)]


def test_aggregate_by_key_matches_group_by(spark):
    values = [
        (key, n % 7 or None) for n, key in enumerate([1] * 50 + [None] * 30 + [2, 3])
    ]
    df = make_df(spark, values, "key long, value long").repartition(7)
    expected = rows(df.groupBy("key").agg(F.count("*"), F.min("value")))
    unknown_size_df = spark.createDataFrame(df.rdd, df.schema)
    for source_df in (df, unknown_size_df):
        assert (
            rows(grouping.aggregate_by_key(source_df, ["key"], value=F.min)) == expected
        )


def test_partial_aggregate_spreads_skewed_key_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(grouping, "INPUT_BYTES_PER_TASK", 2_000)
    skewed_df = spark.range(0, 4_800, 1, 48).select((F.col("id") < 0).alias("key"))
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        task_sizes_df = (
            grouping.partial_aggregate(skewed_df, ["key"])
            .groupBy(F.spark_partition_id())
            .sum("copies")
        )
        assert max(size for _, size in task_sizes_df.collect()) < 4_800 / 4


def test_sort_order_is_exact_for_extreme_windows_counts_and_items(spark):
    max_index = LONG_MAX // 300_000
    expected = [
        (index * 300_000, item, views)
        for index in (
            -max_index,
            1 - max_index,
            -1,
            0,
            1,
            5_806_000,
            max_index - 1,
            max_index,
        )
        for views in (2**50 + 1, 2**50, 3, 2, 1)
        for item in (LONG_MIN, LONG_MIN + 1, -1, 0, 1, 2, 2**53, 2**53 + 1, LONG_MAX)
    ]
    counts_df = make_df(
        spark, reversed(expected), "window_end_ms long, item_id long, view_count long"
    )
    assert list(map(tuple, sort_by_window_and_views(counts_df).collect())) == expected


if __name__ == "__main__":
    run_queries(sys.argv[1])
