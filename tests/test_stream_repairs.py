"""Check that streaming rankings handle late views and future timestamps correctly."""

import random

import pytest

from tests.helpers import (
    StreamInputDir,
    make_action,
    count_views,
    log,
    rank_counts,
    rows,
    view,
)
from tests.odd_tables import LONG_MAX
from viewtide import cli
from viewtide.operators import joins
from viewtide.operators.windows import Windows
from viewtide.sources.tables import FEED_SCHEMA
from viewtide.storage.results import read_result
from viewtide.streaming.hot_items import hot_items_job
from viewtide.streaming.leaderboard import RankingConfig
from viewtide.streaming.repair import repair_rankings


@pytest.fixture
def landing(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "input")


def test_repair_reranks_only_windows_with_missed_views(
    spark, landing, output, checkpoint, tmp_path, monkeypatch
):
    config = RankingConfig(Windows(70, 20), top=2, missed=str(tmp_path / "late"))
    rng = random.Random(3)
    on_time = [view(rng.randint(1, 5), ts_s) for ts_s in range(-200, 301)]
    late = [view(9, -1_000), *[view(8, -45)] * 30, view(7, 290), view(6, LONG_MAX)]
    landing.drop(*on_time)
    landing.drop(*late)
    hot_items_job(landing.stream, output, checkpoint, config).finish()

    stale_windows = {
        end for end, _ in count_views(late[:-1], config.windows) if end <= 300_000
    }
    expected = rank_counts(count_views(on_time + late[:-1], config.windows), config.top)
    published_df = read_result(spark, output)
    missed_df = read_result(spark, config.missed)
    assert rows(published_df) != expected
    for broadcast_rows in (joins.BROADCAST_ROWS, 0):
        monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
        events_df = log(spark, on_time + late)
        repaired_df = repair_rankings(
            published_df, missed_df, events_df, config.windows, config.top
        )
        assert rows(repaired_df) == [
            (*row, row[0] in stale_windows) for row in expected
        ]


def test_repair_command_leaves_rankings_unchanged_without_missed_views(
    spark, landing, output, checkpoint, tmp_path
):
    live_path = str(tmp_path / "live")
    config = RankingConfig(Windows.tumbling(3_600))
    landing.drop(view(1, 10))
    hot_items_job(landing.stream, live_path, checkpoint, config).finish()
    path_args = f"--input {tmp_path}/input --published {live_path} --missed {checkpoint}/missed_views"
    cli.main(
        f"repair-missed {path_args} --output {output} --window 1h --slide 1h".split()
    )
    assert rows(read_result(spark, output)) == [(3_600_000, 1, 1, 1, False)]


def test_future_timestamps_do_not_close_windows(spark, output, checkpoint, tmp_path):
    feed = StreamInputDir(spark, tmp_path / "input", FEED_SCHEMA)
    batches = [
        [
            (10, view(1, 10)),
            (11, make_action("buy", 2, 10**10)),
            (12, view(2, LONG_MAX)),
        ],
        [(20, view(3, 80)), (20, view(4, 81)), (21, view(3, 21)), (22, view(5, None))],
    ]
    for batch in batches:
        feed.drop(*[(0, arrival_s * 10**6, "a", *row) for arrival_s, row in batch])
    feed.drop((0, None, "a", *view(3, 30)))
    path_args = (
        f"--input {tmp_path}/input --output {output} --quarantine {tmp_path}/ahead"
    )
    job_args = (
        f"--window 1h --slide 1h --max-ahead 1m --checkpoint {checkpoint} --mode finish"
    )
    cli.main(f"rank-guarded {path_args} {job_args}".split())
    assert rows(read_result(spark, output)) == [
        (3_600_000, 1, 3, 2),
        (3_600_000, 2, 1, 1),
    ]
    quarantined_df = read_result(spark, f"{tmp_path}/ahead").select("ts_s")
    assert rows(quarantined_df) == [(30,), (81,), (10**10,), (LONG_MAX,)]
    assert read_result(spark, f"{checkpoint}/missed_views").isEmpty()


def test_stale_counts_do_not_exclude_new_items_from_top_n(
    spark, landing, output, checkpoint
):
    config = RankingConfig(Windows.tumbling(100), top=3)
    first_batch = [
        view(item, 1)
        for item, count in [(1, 30), (2, 20), (3, 2)]
        for _ in range(count)
    ]
    second_batch = [view(1, 2), view(2, 2), *[view(4, 2)] * 5]
    landing.drop(*first_batch)
    landing.drop(*second_batch)
    hot_items_job(landing.stream, output, checkpoint, config).finish()
    expected = rank_counts(count_views(first_batch + second_batch, config.windows))
    assert rows(read_result(spark, output)) == expected
