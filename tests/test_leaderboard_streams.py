"""Tests for when ranking streams emit results and how they recover from restarts and crashes."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    StreamInputDir,
    make_action,
    count_views,
    with_read_counter,
    rank_counts,
    rows,
    view,
    window_ends_ms,
)
from tests.odd_tables import LONG_MAX, LONG_MIN
from viewtide.operators.windows import Windows
from viewtide.sources import tables
from viewtide.storage.results import read_result
from viewtide.storage.table import Table
from viewtide.streaming import hot_items, leaderboard
from viewtide.streaming.idle_sources import idle_sources_job
from viewtide.streaming.leaderboard import RankingConfig


@pytest.fixture
def landing(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "input")


def read_published_window_ends(spark, output):
    return sorted(
        {row.window_end_ms // 1000 for row in read_result(spark, output).collect()}
    )


def test_any_event_at_window_end_closes_window(spark, landing, output, checkpoint):
    job = hot_items.hot_items_job(landing.stream, output, checkpoint)
    landing.drop(view(1, 10), make_action("buy", 2, 299))
    job.drain()
    assert read_published_window_ends(spark, output) == []
    landing.drop(make_action(None, None, 300))
    job.drain()
    assert rows(read_result(spark, output)) == [(300_000, 1, 1, 1)]
    job.finish()
    assert read_published_window_ends(spark, output) == list(range(300, 3_601, 300))


def test_late_views_are_counted_in_open_windows(spark, landing, output, checkpoint):
    config = RankingConfig(Windows(70, 20), top=2, delay_s=15)
    rng = random.Random(5)
    expected, max_ts_s = count_views([]), LONG_MIN
    for start in range(-200, 100, 60):
        views = [
            view(rng.randint(1, 6), start + rng.randint(-150, 60)) for _ in range(60)
        ]
        landing.drop(*views)
        for (end_ms, item), count in count_views(views, config.windows).items():
            if end_ms // 1000 + config.delay_s > max_ts_s:
                expected[end_ms, item] += count
        max_ts_s = max(max_ts_s, *(ts_s for *_, ts_s in views))
    hot_items.hot_items_job(landing.stream, output, checkpoint, config).finish()
    assert rows(read_result(spark, output)) == rank_counts(expected, config.top)


def test_missed_views_are_recorded_exactly_once_after_crash(
    spark, landing, output, checkpoint, tmp_path, monkeypatch
):
    config = RankingConfig(missed=str(tmp_path / "missed"))
    landing.drop(view(1, 9_000))
    hot_items.hot_items_job(landing.stream, output, checkpoint, config).drain()
    assert rows(read_result(spark, config.missed)) == []

    landing.drop(
        view(2, 9_000),
        view(3, 8_999),
        view(3, 8_999),
        view(4, 0),
        make_action("buy", 5, 0),
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace", None)
        hot_items.hot_items_job(landing.stream, output, checkpoint, config).drain()
    landing.drop(view(6, LONG_MAX))
    hot_items.hot_items_job(landing.stream, output, checkpoint, config).finish()
    missed_df = read_result(spark, config.missed).select("item_id", "missed_windows")
    assert rows(missed_df) == [(3, 1), (3, 1), (4, 12), (6, 12)]


def test_inactive_collector_blocks_watermark_until_idle_timeout(
    spark, output, checkpoint, tmp_path
):
    feed = StreamInputDir(spark, tmp_path / "feed", tables.FEED_SCHEMA)

    def run_batch(*arrivals):
        feed.drop(
            *[(0, ts * 10**6, source, *view(*args)) for ts, source, *args in arrivals]
        )
        job = idle_sources_job(
            feed.stream, output, checkpoint, Windows.tumbling(100), idle_s=120
        )
        job.drain()
        return job

    run_batch((0, "slow", 1, 0), (1, "fast", 2, 150), (179, "fast", None, 150))
    assert rows(read_result(spark, output)) == []
    run_batch((180, "fast", None, 150))
    first_row = (100_000, 1, 1, 1, 180_000)
    assert rows(read_result(spark, output)) == [first_row]
    run_batch(
        (190, "slow", 1, 50), (191, "fast", None, 900), (300, "fast", 2, 160)
    ).finish()
    assert rows(read_result(spark, output)) == [first_row, (200_000, 1, 2, 2, None)]
    assert rows(read_result(spark, f"{checkpoint}/missed_views").select("ts_s")) == [
        (50,)
    ]


def test_closed_window_state_is_evicted(spark, landing, output, checkpoint):
    for item, ts_s in [(1, 10), (2, 90_000), (3, 90_001)]:
        landing.drop(view(item, ts_s))
    job = hot_items.hot_items_job(landing.stream, output, checkpoint)
    job.drain()
    counters_df = (
        spark.read.format("statestore")
        .load(job.state_path("main"))
        .select("key.item_id")
    )
    leaders_df = Table(spark, job.state_path("leaders")).read().select("item_id")
    assert set(rows(counters_df)) == set(rows(leaders_df)) == {(2,), (3,)}


def test_extreme_timestamps_do_not_fail_job(spark, landing, output, checkpoint):
    views = [view(1, -(10**15)), view(2, 10**15), view(3, 10**15), view(3, 10**15 + 1)]
    landing.drop(make_action("buy", 1, LONG_MIN), views[0])
    for event in views[1:]:
        landing.drop(event)
    landing.drop(make_action("buy", 1, LONG_MAX))
    hot_items.hot_items_job(landing.stream, output, checkpoint).drain()
    assert rows(read_result(spark, output)) == rank_counts(count_views(views))


@pytest.mark.parametrize("after_writing", [False, True])
def test_output_is_exactly_once_after_crash_during_publish(
    spark, landing, output, checkpoint, monkeypatch, after_writing
):
    views = [view(1, 10), view(2, 400), view(2, 1_000), view(1, 1_300)]
    for batch in (views[:2], views[2:3], views[3:]):
        landing.drop(*batch)
    append_once = leaderboard.append_once

    def crash_in_second_batch(rankings, path, batch, seconds):
        if batch.number != 1 or after_writing:
            append_once(rankings, path, batch, seconds)
        if batch.number == 1:
            raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(leaderboard, "append_once", crash_in_second_batch)
        hot_items.hot_items_job(landing.stream, output, checkpoint).finish()
    hot_items.hot_items_job(landing.stream, output, checkpoint).finish()
    assert rows(read_result(spark, output)) == rank_counts(count_views(views))


def test_batch_recomputed_after_cache_loss_is_counted_once(
    spark, landing, output, checkpoint, monkeypatch
):
    monkeypatch.setattr(type(landing.stream), "persist", lambda df: df)
    views = [view(1, 10), view(1, 400), view(2, 700)]
    for event in views:
        landing.drop(event)
    hot_items.deduplicated_job(landing.stream, output, checkpoint).finish()
    assert rows(read_result(spark, output)) == rank_counts(count_views(views))


@pytest.mark.parametrize(
    "build", [hot_items.hot_items_job, hot_items.closed_counts_job]
)
def test_finished_job_does_not_process_new_input(
    spark, landing, output, checkpoint, build
):
    landing.drop(view(1, 10))
    build(landing.stream, output, checkpoint).finish()
    landing.drop(view(2, 20))
    build(landing.stream, output, checkpoint).finish()
    assert rows(read_result(spark, output).select("item_id")) == [(1,)] * 12
    with pytest.raises(RuntimeError, match="has ended"):
        build(landing.stream, output, checkpoint).drain()


def test_checkpoint_allows_delay_change_but_rejects_window_change(
    landing, output, checkpoint
):
    for delay_s in (0, 600):
        hot_items.hot_items_job(
            landing.stream, output, checkpoint, RankingConfig(delay_s=delay_s)
        )
    with pytest.raises(ValueError, match="was started with"):
        hot_items.hot_items_job(
            landing.stream, output, checkpoint, RankingConfig(Windows(7_200, 600))
        )


def test_slowest_source_determines_watermark(
    spark, landing, output, checkpoint, tmp_path
):
    slow_source = StreamInputDir(spark, tmp_path / "slower")
    job = hot_items.merged_sources_job(
        [landing.stream, slow_source.stream], output, checkpoint
    )
    fast_views = [view(1, 10), view(1, 50_000), view(1, 50_001)]
    slow_views = [view(2, 20), view(2, 600)]
    for event in fast_views:
        landing.drop(event)
    job.drain()
    assert read_published_window_ends(spark, output) == []
    slow_source.drop(*slow_views)
    job.drain()
    assert read_published_window_ends(spark, output) == [300, 600]
    job.finish()
    assert rows(read_result(spark, output)) == rank_counts(
        count_views(fast_views + slow_views)
    )


def test_deduplicates_redeliveries_across_batches_and_restarts(
    spark, landing, output, checkpoint
):
    event = view(1, 10, user=None)
    other_event = view(1, 10, user=None, category=2)
    landing.drop(event, event)
    landing.drop(event, view(2, 900))
    hot_items.deduplicated_job(landing.stream, output, checkpoint).drain()
    landing.drop(event)
    landing.drop(event, other_event)
    hot_items.deduplicated_job(landing.stream, output, checkpoint).finish()
    counts = rows(read_result(spark, output).filter("item_id = 1").select("view_count"))
    assert counts == [(1,)] * 3 + [(2,)] * 9


def test_snapshots_are_triggered_by_arrival_time(spark, output, checkpoint, tmp_path):
    feed = StreamInputDir(spark, tmp_path / "feed", tables.FEED_SCHEMA)
    feed.drop((1, 10_000_000, "a", *view(1, 5)), (2, 120_000_000, "a", *view(2, 6)))
    hot_items.early_results_job(feed.stream, output, checkpoint).drain()
    assert rows(read_result(spark, output)) == [
        (300_000, ms, 1, 1, 1) for ms in (60_000, 120_000)
    ]


def test_open_window_counts_resume_after_restart(spark, landing, output, checkpoint):
    windows = Windows(14, 7)
    landing.drop(view(1, -3), make_action("fav", 1, 0))
    hot_items.closed_counts_job(landing.stream, output, checkpoint, windows).drain()
    assert rows(read_result(spark, output)) == [(0, 1, 1)]
    landing.drop(view(1, 0), make_action("buy", 1, 7))
    hot_items.closed_counts_job(landing.stream, output, checkpoint, windows).drain()
    assert rows(read_result(spark, output)) == [(0, 1, 1), (7_000, 1, 2)]


class TestReports:
    @pytest.fixture
    def files(self, spark, tmp_path):
        files = StreamInputDir(spark, tmp_path / "csv", schema=None)
        # The second line is intentionally malformed.
        files.drop("1,2,3,pv,5", "x,2,3,pv,9000", "1,2,3,buy,600\r")
        return files

    def test_invalid_lines_are_quarantined_without_advancing_watermark(
        self, spark, files, output, checkpoint, tmp_path
    ):
        quarantine = str(tmp_path / "quarantine")
        hot_items.report_job(files.stream, output, checkpoint, quarantine).drain()
        assert read_published_window_ends(spark, output) == [300, 600]
        assert rows(read_result(spark, quarantine)) == [("file-1", "x,2,3,pv,9000")]

    def test_reads_input_once_for_rankings_quarantine_and_missed_views(
        self, spark, files, output, checkpoint, tmp_path
    ):
        lines_df, read_counter = with_read_counter(files.stream)
        hot_items.report_job(
            lines_df, output, checkpoint, str(tmp_path / "quarantine")
        ).finish()
        assert read_counter.value == 3

    def test_strict_mode_fails_on_malformed_line(self, files, output, checkpoint):
        with pytest.raises(StreamingQueryException, match="malformed line in file-1"):
            hot_items.report_job(files.stream, output, checkpoint).drain()


def test_out_of_order_stream_counts_all_on_time_views(spark, odd_dir):
    feed_df = tables.behavior_feed(spark, odd_dir).orderBy(*tables.ARRIVAL_ORDER)
    actions = [tuple(row)[3:] for row in feed_df.collect() if row.ts_s is not None]
    on_time_counts, max_ts_s = count_views([]), LONG_MIN
    for _, item, _, behavior, ts_s in actions:
        if behavior == "pv" and item is not None:
            open_window_ends = [
                end for end in window_ends_ms(ts_s) if max_ts_s < end // 1000 + 600
            ]
            on_time_counts.update((end, item) for end in open_window_ends)
        max_ts_s = max(max_ts_s, ts_s)
    total_counts = count_views(actions)

    published = rows(hot_items.hot_items_out_of_order_stream(spark, odd_dir))
    for end, _, item, count in published:
        assert max(on_time_counts[end, item], 1) <= count <= total_counts[end, item]
        on_time_counts[end, item] = count
    assert published == rank_counts(on_time_counts)
