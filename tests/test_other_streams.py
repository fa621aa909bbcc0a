"""Tests for output timing and recovery of word, ingest, upsert, session and purchase streams."""

import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import StreamInputDir, make_action, log, rows, view
from tests.odd_tables import LONG_MAX
from viewtide.plans.words import keyed_sum
from viewtide.sources.tables import FEED_SCHEMA, TEXT_LINES_SCHEMA
from viewtide.storage.folders import Location
from viewtide.storage.results import read_result
from viewtide.storage.table import BatchId
from viewtide.streaming import (
    ingest,
    look_back,
    purchases,
    sessions,
    surges,
    upserts,
    words,
)


@pytest.fixture
def landing(spark, tmp_path):
    return StreamInputDir(spark, tmp_path / "input")


def test_word_counts_reset_for_each_window(spark, output, checkpoint, tmp_path):
    lines = StreamInputDir(spark, tmp_path / "lines", TEXT_LINES_SCHEMA)
    lines.drop((1, 0, "a b a"), (2, 4_999_999, "a"), (3, 5_000_000, "a"))
    words.word_count_job(lines.stream, output, checkpoint).drain()
    first_window = [(5_000, "a", 3, "(a,3)"), (5_000, "b", 1, "(b,1)")]
    assert rows(read_result(spark, output)) == first_window
    lines.drop((4, 5_000_000, "a"))
    words.word_count_job(lines.stream, output, checkpoint).finish()
    assert rows(read_result(spark, output)) == [
        *first_window,
        (10_000, "a", 2, "(a,2)"),
    ]


def test_live_window_closes_without_new_input(spark, output, checkpoint, tmp_path):
    lines = StreamInputDir(spark, tmp_path / "lines", schema=None)
    lines.drop("a b\ra")
    job = words.live_word_count_job(lines.stream, output, checkpoint, size_s=2)
    Path(output).mkdir()

    def read_published_counts():
        return rows(spark.read.schema("word string, word_count long").parquet(output))

    with ThreadPoolExecutor(1) as pool:
        pool.submit(job.follow, 0.5)
        deadline = time.monotonic() + 90
        try:
            while not read_published_counts() and time.monotonic() < deadline:
                time.sleep(0.3)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert read_published_counts() == [("a", 2), ("b", 1)]


def test_live_word_counts_match_batch_totals(spark, odd_dir):
    totals = rows(words.windowed_word_count_live(spark, odd_dir))
    assert [row[:2] for row in totals] == rows(keyed_sum(spark, odd_dir))
    assert all(
        1 <= window_count <= word_count for _, word_count, window_count in totals
    )


def test_ingest_writes_each_file_once_partitioned_by_utc_date(
    spark, output, checkpoint, tmp_path
):
    files = StreamInputDir(spark, tmp_path / "csv", schema=None)
    quarantine = str(tmp_path / "quarantine")
    # The line "broken" is intentionally malformed.
    for lines in [
        ("1,2,3,pv,86400", "broken"),
        ("1,2,3,pv,-1", f"1,2,3,pv,{LONG_MAX}"),
    ]:
        files.drop(*lines)
        ingest.ingest_job(files.stream, output, checkpoint, quarantine).drain()
    result_df = read_result(spark, output)
    assert rows(
        result_df.selectExpr("ts_s", "unix_seconds(event_time)", "string(event_date)")
    ) == [
        (-1, -1, "1969-12-31"),
        (86_400, 86_400, "1970-01-02"),
        (LONG_MAX, None, None),
    ]
    assert Path(output, "event_date=1970-01-02").is_dir()
    assert rows(read_result(spark, quarantine)) == [("file-1", "broken")]


def seeded_slot_counts_job(events, output, checkpoint):
    spark = events.sparkSession
    upserts.SlotCounts(spark, output).start_from(log(spark, [view(1, 30)]))
    return upserts.slot_counts_job(events, output, checkpoint)


class TestUpserts:
    def test_slot_count_upsert_is_idempotent(self, spark, output):
        counts = upserts.SlotCounts(spark, output)
        counts.start_from(log(spark, [view(1, 10)]))
        for _ in range(2):
            counts.add(log(spark, [view(1, 10), view(2, -1)]), BatchId("feed", 0))
        assert rows(read_result(spark, output)) == [(0, 2, 1), (300_000, 1, 2)]

    @pytest.mark.parametrize("after_commit", [False, True])
    @pytest.mark.parametrize(
        "build, expected",
        [
            (upserts.slot_counts_job, (300_000, 1, 2)),
            (seeded_slot_counts_job, (300_000, 1, 3)),
            (upserts.item_totals_job, (1, 2, 10, 20)),
            (upserts.current_leaderboard_job, (1, 1, 300_000, 1, 2)),
        ],
    )
    def test_rerun_recovers_from_crash_during_merge(
        self,
        spark,
        landing,
        output,
        checkpoint,
        monkeypatch,
        build,
        expected,
        after_commit,
    ):
        landing.drop(view(1, 20))
        landing.drop(view(1, 10))
        write_note = Location.write_note

        def crash_at_second_commit(location, text):
            is_second_commit = location.path == f"{output}/_versions/version-2"
            if after_commit or not is_second_commit:
                write_note(location, text)
            if is_second_commit:
                raise OSError("machine lost")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Location, "write_note", crash_at_second_commit)
            build(landing.stream, output, checkpoint).drain()
        build(landing.stream, output, checkpoint).drain()
        assert rows(read_result(spark, output)) == [expected]

    def test_category_leaderboard_removes_stale_ranks(
        self, spark, landing, output, checkpoint
    ):
        job = upserts.current_leaderboard_job(landing.stream, output, checkpoint)
        landing.drop(view(1, 10), view(2, 10), view(3, 10), view(9, 10, category=2))
        landing.drop(view(4, 3_600))
        job.drain()
        idle_category_row = (2, 1, 300_000, 9, 1)
        assert rows(read_result(spark, output)) == [
            (1, 1, 3_900_000, 4, 1),
            idle_category_row,
        ]
        landing.drop(view(5, 299), view(6, 300))
        job.drain()
        assert rows(read_result(spark, output).select("item_id")) == [(4,), (6,), (9,)]


def test_session_stays_open_until_gap_is_exceeded(spark, landing, output, checkpoint):
    job = sessions.sessions_job(landing.stream, output, checkpoint)
    landing.drop(view(1, 0), view(1, 1_800, user=2))
    job.drain()
    assert rows(read_result(spark, output)) == []
    landing.drop(make_action("buy", 1, 1_800), view(1, 3_601, user=3))
    job.drain()
    assert rows(read_result(spark, output)) == [
        (1, 0, 1_800, 2, 1, 1),
        (2, 1_800, 1_800, 1, 1, 0),
    ]


def test_surge_baseline_includes_earlier_batches_after_crash(
    spark, landing, output, checkpoint, monkeypatch
):
    landing.drop(*[view(1, 0)] * 15, *[view(2, 0)] * 16, make_action("fav", 1, 3_600))
    landing.drop(*[view(1, 3_600), view(2, 3_600)] * 5, make_action("fav", 1, 3_900))
    append_once = look_back.append_once

    def crash_in_second_batch(alerts, path, batch, seconds):
        if batch.number == 1:
            raise OSError("machine lost")
        append_once(alerts, path, batch, seconds)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(look_back, "append_once", crash_in_second_batch)
        surges.surge_alerts_job(landing.stream, output, checkpoint).drain()
    surges.surge_alerts_job(landing.stream, output, checkpoint).drain()
    first_slot = [(300_000, 1, 15, 0), (300_000, 2, 16, 0)]
    assert rows(read_result(spark, output)) == [*first_slot, (3_900_000, 1, 5, 15)]


def test_purchase_waits_for_views_with_same_timestamp(
    spark, output, checkpoint, tmp_path
):
    feed = StreamInputDir(spark, tmp_path / "feed", FEED_SCHEMA)
    purchase = (3, 0, "a", *make_action("buy", 1, 3_600))
    feed.drop((1, 0, "a", *view(1, -1)), (2, 0, "a", *view(1, 0)), purchase)
    job = purchases.view_to_buy_job(feed.stream, output, checkpoint)
    job.drain()
    assert rows(read_result(spark, output)) == []
    feed.drop((4, 0, "a", *view(1, 3_600)), (5, 0, "a", *make_action("buy", 2, 3_600)))
    job.finish()
    assert rows(read_result(spark, output)) == [
        (3, 1, 1, 3_600, 2, 0),
        (5, 1, 2, 3_600, 0, None),
    ]


def test_cart_is_marked_abandoned_only_after_deadline(
    spark, landing, output, checkpoint
):
    carts = [make_action("cart", item, 0) for item in (1, 2, 2, 3)]
    landing.drop(
        make_action("buy", 2, -1), *carts, make_action("buy", 3, 0), view(9, 3_600)
    )
    purchases.abandoned_carts_job(landing.stream, output, checkpoint).drain()
    assert rows(read_result(spark, output)) == []
    landing.drop(make_action("buy", 1, 3_600), view(None, 3_601))
    purchases.abandoned_carts_job(landing.stream, output, checkpoint).drain()
    assert rows(read_result(spark, output)) == [(1, 2, 0, 3_600)]


def test_late_purchase_resolves_pending_cart(spark, landing, output, checkpoint):
    landing.drop(make_action("cart", 1, 0), make_action("cart", 2, 0), view(9, 100))
    for row in (view(9, 101), make_action("buy", 1, 90), view(9, 4_000)):
        landing.drop(row)
    purchases.abandoned_carts_job(landing.stream, output, checkpoint).drain()
    assert rows(read_result(spark, output)) == [(1, 2, 0, 3_600)]
