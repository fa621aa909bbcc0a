"""Tests for the output tables written by batch jobs."""

import pytest

from tests.helpers import (
    make_action,
    count_views,
    with_read_counter,
    make_df,
    log,
    rank_counts,
    rows,
    view,
)
from viewtide.functions.time import DAY_S
from viewtide.plans import archive
from viewtide.plans.csv_loads import load_clean_files, load_with_quarantine
from viewtide.plans.history import RankingHistory
from viewtide.plans.hot_items import write_hot_items
from viewtide.plans.leaderboards import rank_without_crawlers
from viewtide.plans.reload import CorrectableLog
from viewtide.sources.tables import CORRECTIONS_SCHEMA, CSV_LINES_SCHEMA, FEED_SCHEMA
from viewtide.storage.results import read_result

# The malformed line is synthetic test data.
CSV_LINES = [
    (1, "a", "1,2,3,pv,5"),
    (2, "b", "1,2,3,pv,6"),
    (9, "b", "broken\r"),
    (5, "a", "1,2,3,,7"),
]


def files_outside(folder, *days):
    paths = folder.read().inputFiles()
    return {
        path
        for path in paths
        if not any(f"/day_start_s={day}/" in path for day in days)
    }


def test_every_line_is_loaded_or_quarantined(spark, output, tmp_path):
    quarantine_path = str(tmp_path / "quarantine")
    lines_df, read_counter = with_read_counter(
        make_df(spark, CSV_LINES, CSV_LINES_SCHEMA)
    )
    load_with_quarantine(lines_df, output, quarantine_path)
    assert read_counter.value == len(CSV_LINES)
    assert rows(read_result(spark, output).select("line_id", "ts_s")) == [
        (1, 5),
        (2, 6),
        (5, 7),
    ]
    assert rows(read_result(spark, quarantine_path)) == [(9, "b", "broken\r")]


def test_file_with_malformed_line_loads_no_rows(spark, output):
    report_df = load_clean_files(make_df(spark, CSV_LINES, CSV_LINES_SCHEMA), output)
    assert rows(report_df) == [("a", 2, 0, None, 2), ("b", 2, 1, 2, 0)]
    assert rows(read_result(spark, output)) == [
        ("a", 1, 2, 3, "", 7),
        ("a", 1, 2, 3, "pv", 5),
    ]


def test_crawlers_are_reported_and_excluded_from_all_windows(spark, output):
    human_views = (
        [view(1, 0, user=1)] * 30
        + [view(1, 300, user=1)]
        + [view(2, 0, user=None)] * 40
    )
    crawler_views = (
        [view(3, 0, user=2)] * 31
        + [view(3, 300, user=2)] * 35
        + [view(4, 9_000, user=2)]
    )
    ranked_df = rank_without_crawlers(log(spark, human_views + crawler_views), output)
    assert rows(ranked_df) == rank_counts(count_views(human_views))
    assert rows(read_result(spark, output)) == [(2, 35)]


class TestRankingHistory:
    VIEWS = [view(1, DAY_S - 1), view(2, DAY_S + 40_000), view(3, 2 * DAY_S + 40_000)]

    def test_rebuild_includes_lookback_and_rewrites_only_target_day(
        self, spark, output
    ):
        history = RankingHistory(spark, output)
        history.build(log(spark, self.VIEWS))
        other_day_files = files_outside(history.table, DAY_S)
        corrected = [*self.VIEWS, view(4, DAY_S + 5)]
        history.rebuild(log(spark, [*corrected, view(5, 100)]), DAY_S, DAY_S)
        assert rows(history.table.read().drop("day_start_s")) == rank_counts(
            count_views(corrected)
        )
        assert files_outside(history.table, DAY_S) == other_day_files

    def test_rebuild_drops_partition_without_views(self, spark, output):
        history = RankingHistory(spark, output)
        history.build(log(spark, self.VIEWS))
        history.rebuild(log(spark, self.VIEWS[:2]), 2 * DAY_S, 3 * DAY_S)
        assert history.table.partitions == [0, DAY_S]

    @pytest.mark.parametrize("days", [(1, DAY_S), (DAY_S, 0)])
    def test_rebuild_rejects_unaligned_or_reversed_day_range(self, spark, output, days):
        with pytest.raises(ValueError):
            RankingHistory(spark, output).rebuild(log(spark, []), *days)

    def test_repair_is_persisted_and_idempotent(self, spark, output):
        arrivals = [(10, view(1, 10)), (300, view(2, 20)), (600, view(2, 30))]
        feed_rows = [
            (n, ts * 10**6, "a", *action) for n, (ts, action) in enumerate(arrivals)
        ]
        feed_df = make_df(spark, feed_rows, FEED_SCHEMA)
        history = RankingHistory(spark, output)
        history.publish_on_time(feed_df)

        assert rows(history.repair(feed_df).filter("window_end_ms = 300000")) == [
            (300_000, 1, 2, 2, 1, 1, "updated"),
            (300_000, 2, 1, 1, None, None, "inserted"),
        ]
        repaired_df = read_result(spark, output)
        expected_counts = count_views(action for _, action in arrivals)
        assert rows(repaired_df.drop("day_start_s")) == rank_counts(expected_counts)
        assert {row.outcome for row in history.repair(feed_df).collect()} == {"kept"}
        assert read_result(spark, output).inputFiles() == repaired_df.inputFiles()


def test_archive_quarantines_invalid_and_duplicate_rows(
    spark, output, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "REPEATS_PER_SHARE", 3)
    quarantine_path = str(tmp_path / "quarantine")
    invalid = [view(None, 5), make_action("PV", 1, 5)]
    events_df = log(spark, [view(1, 5)] * 8 + [view(2, 5)] + invalid * 3)
    archive.clean_archive(events_df, output, quarantine_path)
    assert rows(read_result(spark, output)) == [view(1, 5), view(2, 5)]
    assert rows(read_result(spark, quarantine_path)) == [
        *[(*invalid[0], "missing_field")] * 3,
        *[(*invalid[1], "unknown_behavior")] * 3,
        *[(*view(1, 5), "repeat")] * 7,
    ]


def test_hot_items_job_reads_replay_export(spark, output, tmp_path):
    export_path = str(tmp_path / "export")
    quarantine_path = str(tmp_path / "quarantine")
    views = [view(item % 4, item * 9_000 - DAY_S) for item in range(30)]
    invalid = [view(None, 5), make_action("a\nb", 1, 5), make_action("a,b", 1, 5)]
    for _ in range(2):
        archive.export_for_replay(
            log(spark, views + invalid), export_path, quarantine_path
        )
    assert rows(write_hot_items(spark, export_path, output)) == rank_counts(
        count_views(views)
    )
    assert rows(read_result(spark, quarantine_path)) == invalid


class TestReload:
    # The malformed lines are synthetic test data.
    LINES = [
        f"1,1,1,pv,{DAY_S - 9}",
        f"1,2,1,pv,{5 * DAY_S}",
        "broken",
        "broken too",
        "hopeless",
    ]
    FIXES = [
        (1, 2, "broken again"),
        (2, 2, f"1,3,1,pv,{DAY_S}"),
        (3, 2, "1,4,1,pv,0"),
        (4, 3, "1,5,1,buy,0"),
        (5, 0, "1,6,1,pv,0"),
    ]

    @pytest.mark.parametrize("crashing", [None, "history", "quarantine"])
    def test_reload_updates_only_affected_data_and_is_idempotent(
        self, spark, output, monkeypatch, crashing
    ):
        store = CorrectableLog(spark, output)
        history = store.history.table
        folders = {
            "records": store.records,
            "history": history,
            "quarantine": store.quarantine,
        }
        lines = [(line_id, "a", line) for line_id, line in enumerate(self.LINES)]
        store.load(make_df(spark, lines, CSV_LINES_SCHEMA))
        corrections_df = make_df(spark, self.FIXES, CORRECTIONS_SCHEMA)
        other_day_files = files_outside(history, DAY_S)
        if crashing:
            with monkeypatch.context() as patch, pytest.raises(TypeError):
                patch.setattr(folders[crashing], "replace", None)
                store.reload(corrections_df)

        assert store.reload(corrections_df) == [DAY_S]
        records = [
            view(1, DAY_S - 9),
            view(2, 5 * DAY_S),
            view(3, DAY_S),
            make_action("buy", 5, 0),
        ]
        assert rows(store.records.read().drop("line_id", "day_start_s")) == records
        assert rows(store.quarantine.read()) == [(4, "a", "hopeless")]
        assert rows(history.read().drop("day_start_s")) == rank_counts(
            count_views(records)
        )
        assert files_outside(history, DAY_S) == other_day_files

        files_before = list(map(files_outside, folders.values()))
        assert store.reload(corrections_df) == []
        assert list(map(files_outside, folders.values())) == files_before
