from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import (
    make_action,
    count_views,
    make_df,
    log,
    rank_counts,
    rows,
    view,
    window_ends_ms,
)
from tests.odd_tables import LONG_MAX, LONG_MIN
from viewtide.operators import ranking
from viewtide.operators.windows import (
    SLIDING_HOUR,
    Windows,
    window_counts,
    window_distinct_counts,
)
from viewtide.plans.hot_items import rank_hot_items, render_reports
from viewtide.plans.view_counts import window_sort
from viewtide.session import temporary_settings

TIES_AND_EDGES = [
    *(view(10, ts_s) for ts_s in (0, 1, 299)),
    *(view(item, 299) for item in (20, 20, 30, 40)),
    make_action("buy", 40, 299),
    make_action("PV", 40, 299),
    view(40, 300),
]

windows_strategy = st.builds(
    lambda slide, overlap: Windows(slide + overlap, slide),
    st.integers(1, 9),
    st.integers(0, 60),
)
views_strategy = st.lists(
    st.builds(
        view, st.integers(1, 4), st.integers(-70, 70), st.sampled_from([1, 2, None])
    ),
    max_size=30,
)


def test_ranking_handles_ties_boundaries_and_sparse_windows(spark):
    expected = [(300_000, 1, 10, 3), (300_000, 2, 20, 2), (300_000, 3, 30, 1)]
    for end in range(600_000, 3_600_001, 300_000):
        expected += [(end, 1, 10, 3), (end, 2, 20, 2), (end, 3, 40, 2)]
    assert rows(rank_hot_items(log(spark, TIES_AND_EDGES))) == [
        *expected,
        (3_900_000, 1, 40, 1),
    ]


def test_report_text(spark):
    reports = dict(rows(render_reports(rank_hot_items(log(spark, TIES_AND_EDGES)))))
    assert reports[300_000] == (
        "=========================================\n"
        "时间: 1970-01-01 00:05:00.0\n"
        "No0:   商品ID=10   浏览量=3\n"
        "No1:   商品ID=20   浏览量=2\n"
        "No2:   商品ID=30   浏览量=1\n"
        "=========================================\n"
    )


def test_ranks_non_default_behavior(spark):
    ranked_df = rank_hot_items(
        log(spark, TIES_AND_EDGES), Windows.tumbling(600), behavior="buy"
    )
    assert rows(ranked_df) == [(600_000, 1, 40, 1)]


def test_extreme_timestamps_are_counted_when_window_ends_fit_int64(spark):
    views = [view(1, 1_741_963_305_880_017), view(2, -1_741_963_305_880_017)]
    views += [view(3, SLIDING_HOUR.farthest_s), view(4, -SLIDING_HOUR.farthest_s)]
    assert rows(rank_hot_items(log(spark, views))) == rank_counts(count_views(views))


@pytest.mark.parametrize("second", [LONG_MAX, LONG_MIN, 1_742_000_000_000_000_000])
def test_window_end_overflow_raises(spark, second):
    with pytest.raises(Exception, match=f"the windows of ts_s {second} end beyond"):
        rank_hot_items(log(spark, [view(1, 0), view(3, second)])).collect()


def test_exported_counts_are_sorted_by_window_then_descending_views(spark, tmp_path):
    views = [
        view(item, item % 3 * 300)
        for item in range(40, 0, -1)
        for _ in range(1 + item % 4)
    ]
    log(spark, views).repartition(5).write.parquet(
        str(tmp_path / "user_behavior.parquet")
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        exported = list(map(tuple, window_sort(spark, str(tmp_path)).collect()))
    assert exported == [
        (end, *rest) for end, _, *rest in rank_counts(count_views(views), 40)
    ]


@settings(max_examples=12, deadline=None, derandomize=True)
@given(windows=windows_strategy, views=views_strategy)
def test_window_counts_match_brute_force(spark, windows, views):
    counts = count_views(views, windows)
    user_views = [
        (user, item, ts) for user, item, _, _, ts in views if user is not None
    ]
    distinct = {
        (end, item, user)
        for user, item, ts in user_views
        for end in window_ends_ms(ts, windows)
    }
    viewer_counts = Counter((end, item) for end, item, _ in distinct)
    events_df = log(spark, views)

    expected = sorted(
        (*key, count, viewer_counts[key]) for key, count in counts.items()
    )
    assert rows(window_counts(events_df, ["item_id"], windows)) == [
        row[:3] for row in expected
    ]
    assert (
        rows(window_distinct_counts(events_df, ["item_id"], "user_id", windows, "n"))
        == expected
    )


@pytest.mark.parametrize("size_s, slide_s", [(10, 0), (10, -1), (10, 11)])
def test_rejects_invalid_window_slide(size_s, slide_s):
    with pytest.raises(ValueError):
        Windows(size_s, slide_s)


class TestRanking:
    COUNTS = Counter(
        {(end, item): 1 + item * end % 7 for end in range(9) for item in range(5 * end)}
    )

    @pytest.fixture
    def counts(self, spark):
        values = [(*key, count) for key, count in self.COUNTS.items()]
        return make_df(
            spark, values, "window_end_ms long, item_id long, view_count long"
        )

    @pytest.mark.parametrize("top", [1, 3, 50])
    def test_pruning_low_counts_preserves_ranking(self, counts, top):
        assert rows(ranking.leaderboard(counts, top)) == rank_counts(self.COUNTS, top)

    def test_groups_beyond_the_broadcast_limit_are_still_ranked(
        self, counts, monkeypatch
    ):
        monkeypatch.setattr(ranking, "MAX_ENTRY_SCORES", 2)
        assert rows(ranking.leaderboard(counts, 3)) == rank_counts(self.COUNTS)

    def test_top_n_above_window_group_limit_threshold(self, spark, counts):
        with temporary_settings(
            spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "2"}
        ):
            ranked_df = ranking.top_n(
                counts, ["window_end_ms"], "view_count", "item_id", 4
            )
            assert rows(ranked_df) == rank_counts(self.COUNTS, 4)

    def test_rejects_zero_top_n(self, counts):
        with pytest.raises(ValueError):
            ranking.leaderboard(counts, 0)
