"""Tests that task sizes stay bounded for logs with many windows, despite traffic or hot keys."""

import json
import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, connect, sql_of
from tests.helpers import make_df, rows
from tests.odd_tables import LONG_MAX
from viewtide.catalog import named_queries
from viewtide.operators import grouping, joins, ranking
from viewtide.plans import leaders
from viewtide.session import build_session

SIZES = (10_000, 60_000)
QUERIES = ["window_top_n", "hot_item_conversion", "hot_item_streaks"]


def force_small_splits(patch: pytest.MonkeyPatch) -> None:
    """Lower the size thresholds so a week of actions is split like years of data on a cluster."""
    patch.setattr(grouping, "INPUT_ROWS_PER_TASK", SIZES[0] // 4)
    patch.setattr(ranking, "MAX_ENTRY_SCORES", 20)
    patch.setattr(joins, "BROADCAST_ROWS", 200)


def write_log(spark, data_dir: str, num_rows: int) -> None:
    """Write a week of synthetic actions with one hot item and some null timestamps."""
    spark.range(num_rows).selectExpr(
        "id AS user_id",
        f"if(id % 7 = 0, 1, pmod(xxhash64(id, 1), {num_rows})) AS item_id",
        "1 AS category_id",
        "array('pv', 'pv', 'pv', 'cart', 'fav', 'buy')[pmod(hash(id), 6)] AS behavior",
        "if(id % 99 = 0, NULL, pmod(xxhash64(id, 2), 600000) - 300000) AS ts_s",
    ).write.parquet(f"{data_dir}/user_behavior.parquet")


@pytest.fixture(scope="module")
def task_rows(tmp_path_factory) -> Counter:
    """Return each run's peak shuffle records read per task, from a separate session's event log."""
    work_dir = tmp_path_factory.mktemp("long")
    command = [sys.executable, "-m", __name__, str(work_dir)]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=900)
    runs, peak_rows = {}, Counter()
    with next(work_dir.glob("local-*")).open() as event_log:
        for event in map(json.loads, event_log):
            if event["Event"] == "SparkListenerStageSubmitted":
                runs[event["Stage Info"]["Stage ID"]] = event["Properties"].get("run")
            elif "Task Metrics" in event:
                run, stats = (
                    runs[event["Stage ID"]],
                    event["Task Metrics"]["Shuffle Read Metrics"],
                )
                peak_rows[run] = max(peak_rows[run], stats["Total Records Read"])
    return peak_rows


def run_jobs(work_dir: str) -> None:
    settings = {
        "spark.master": "local[2]",
        "spark.sql.shuffle.partitions": "2",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxPlanStringLength": "1000",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": work_dir,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("viewtide long logs", settings)
    spark.sparkContext.setLogLevel("OFF")
    force_small_splits(pytest.MonkeyPatch())

    def run_job(label: str, job, *args) -> None:
        spark.sparkContext.setLocalProperty("run", label)
        job(*args).write.format("noop").mode("overwrite").save()

    for size in SIZES:
        write_log(spark, f"{work_dir}/{size}", size)
        for name in QUERIES:
            run_job(
                f"{name} {size}", named_queries()[name], spark, f"{work_dir}/{size}"
            )

    spark.conf.set("spark.sql.shuffle.partitions", "24")
    ranking.SHARE_CONTENDERS = 500
    df = spark.read.parquet(f"{work_dir}/{SIZES[1]}/user_behavior.parquet")
    tied_df = df.selectExpr(
        "category_id AS window_end_ms", "user_id AS item_id", "1 AS view_count"
    )
    run_job("one tied window", ranking.leaderboard, tied_df, 3)
    single_leader_df = df.selectExpr(
        "user_id * 300000 AS window_end_ms",
        "1 AS rank",
        "category_id AS item_id",
        "1 AS view_count",
    )
    run_job("one steady leader", leaders.streaks, single_leader_df)
    spark.stop()


@pytest.mark.parametrize("name", QUERIES)
def test_peak_task_rows_grow_less_than_2x_for_6x_input(task_rows, name):
    small_input_peak, large_input_peak = (task_rows[f"{name} {size}"] for size in SIZES)
    assert 0 < large_input_peak < 2 * small_input_peak


def test_ranking_of_fully_tied_window_is_distributed_across_tasks(task_rows):
    assert 0 < task_rows["one tied window"] < SIZES[1] / 4


def test_streak_detection_for_single_leader_is_distributed_across_tasks(task_rows):
    assert 0 < task_rows["one steady leader"] < SIZES[1] / 4


@pytest.mark.parametrize("name", QUERIES)
def test_queries_match_sql_with_small_splits(spark, tmp_path, monkeypatch, name):
    force_small_splits(monkeypatch)
    write_log(spark, str(tmp_path), SIZES[0])
    query_fn = named_queries()[name]
    expected = (
        connect(str(tmp_path), ["user_behavior"]).sql(sql_of(query_fn)).to_arrow_table()
    )
    assert_rows_equal(query_fn(spark, str(tmp_path)).toArrow(), expected)


@pytest.mark.parametrize("places", [1, 3, 50])
def test_sharded_leaderboard_matches_row_number_ranking(spark, monkeypatch, places):
    monkeypatch.setattr(ranking, "MAX_ENTRY_SCORES", 4)
    monkeypatch.setattr(ranking, "SHARE_CONTENDERS", 5)
    scores = [
        [1] * 200,
        [2, 3] * 60,
        range(-5, 70),
        [9, 9, *[1] * 150],
        [None, 0, 4],
        [7],
    ]
    values = [
        (end, *count) for end, group in enumerate(scores) for count in enumerate(group)
    ]
    values += [(None, 1, 5), (None, 1, 5), (None, None, 5), (0, None, 1), (1, 1, 3)]
    df = make_df(spark, values, "window_end_ms long, item_id long, view_count long")
    window = Window.partitionBy("window_end_ms").orderBy(
        F.desc("view_count"), "item_id"
    )
    expected = df.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= places
    )
    actual = ranking.leaderboard(df, places)
    assert rows(actual) == rows(expected.select(*actual.columns))


@pytest.mark.parametrize("stretch", [1, 2, 5, 1_000])
def test_streaks_merge_across_time_bucket_boundaries(spark, monkeypatch, stretch):
    monkeypatch.setattr(leaders, "WINDOWS_PER_STRETCH", stretch)
    max_n = LONG_MAX // 300_000
    runs = [
        (1, -max_n, 1 - max_n),
        (1, -7, 3),
        (1, 5, 9),
        (1, 11, 11),
        (1, 13, 31),
        (1, max_n - 2, max_n),
    ]
    runs += [(2, 0, 4), (2, 6, 8), (2, 10, 14), (2, 20, 24), (2, 999, 1_000)]
    ranking_rows, expected = [], []
    for item, first, last in runs:
        streak_rows = [
            (n * 300_000, n % 3 + 1, item, n % 11 + 1) for n in range(first, last + 1)
        ]
        ends, ranks, _, views = zip(*streak_rows, strict=True)
        ranking_rows += streak_rows
        expected.append((item, ends[0], ends[-1], len(ends), min(ranks), max(views)))
    df = make_df(
        spark,
        ranking_rows,
        "window_end_ms long, rank long, item_id long, view_count long",
    )
    assert sorted(rows(leaders.streaks(df))) == expected


if __name__ == "__main__":
    run_jobs(sys.argv[1])
