"""Tests that larger logs produce more input splits, not larger ones, and each row is read once."""

import random
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, connect, sql_of
from tests.helpers import make_action, make_arrow_table, count_views, rank_counts, rows
from viewtide import cli
from viewtide.catalog import named_queries
from viewtide.sources import splits, tables
from viewtide.storage.results import declare_result_schema, read_result

SPLIT_ROWS = 200
QUERIES = [
    "top_n_report",
    "window_top_n",
    "hot_item_conversion",
    "hot_item_streaks",
    "hot_items_daily_backfill",
]


@pytest.fixture(autouse=True)
def split_finely(monkeypatch):
    monkeypatch.setattr(splits, "ROWS_PER_SPLIT", SPLIT_ROWS)


def write_log(data_dir: Path, sizes: list[int], prefix: str = "part") -> list[tuple]:
    """Write synthetic actions with nulls and duplicates, one file per size, and return them."""
    rng, written = random.Random(5), []
    choices = (
        ["pv", "pv", "cart", "fav", "buy", None],
        [*range(9), None],
        [0, 299, 90_000, None],
    )
    (table_dir := data_dir / "user_behavior.parquet").mkdir()
    for file_index, num_rows in enumerate(sizes):
        actions = [make_action(*map(rng.choice, choices)) for _ in range(num_rows)]
        file_path = table_dir / f"{prefix}-{file_index}.parquet"
        pq.write_table(make_arrow_table(actions, tables.BEHAVIOR_SCHEMA), file_path)
        written += actions
    return written


@contextmanager
def tasks_per_stage(spark):
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = str(uuid4())
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    for job_id in tracker.getJobIdsForGroup(job_group_id):
        stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        task_counts += [stage.numTasks for stage in stages if stage]


@pytest.mark.parametrize("files", [8, 48])
def test_split_size_is_independent_of_log_size(spark, tmp_path, files):
    write_log(tmp_path, [SPLIT_ROWS // 2] * files)
    sizes = (
        tables.user_behavior(spark, str(tmp_path))
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert [size for _, size in sizes.collect()] == [SPLIT_ROWS] * (files // 2)


@pytest.mark.parametrize("prefix", ["part", "a b+c%20é[1]"])
@pytest.mark.parametrize(
    "sizes", [[0, 0], [0, 2_000], [2_000, 0, 1, 799, 1, 900, *[90] * 12]]
)
def test_files_of_any_name_and_size_are_read_exactly_once(
    spark, tmp_path, sizes, prefix
):
    written = write_log(tmp_path, sizes, prefix)
    actual = tables.user_behavior(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == Counter(written)


@pytest.mark.parametrize("name", QUERIES)
def test_rankings_read_large_log_in_small_splits_and_match_sql(spark, tmp_path, name):
    written = write_log(tmp_path, [SPLIT_ROWS] * 24)
    query_fn = named_queries()[name]
    with tasks_per_stage(spark) as task_counts:
        actual = query_fn(spark, str(tmp_path)).toArrow()
    expected = (
        connect(str(tmp_path), ["user_behavior"]).sql(sql_of(query_fn)).to_arrow_table()
    )
    assert_rows_equal(actual, expected)
    assert max(task_counts) >= len(written) / SPLIT_ROWS


@pytest.mark.parametrize("declared", [False, True])
def test_backfill_command_reads_large_log_in_small_splits(
    spark, tmp_path, output, declared
):
    written = write_log(tmp_path, [SPLIT_ROWS] * 24)
    path = f"{tmp_path}/user_behavior.parquet"
    if declared:
        declare_result_schema(spark.read.parquet(path), path)
    with tasks_per_stage(spark) as task_counts:
        cli.main(["backfill", "--input", path, "--output", output])
    assert rows(read_result(spark, output).drop("day_start_s")) == rank_counts(
        count_views(written)
    )
    assert max(task_counts) >= len(written) / SPLIT_ROWS
