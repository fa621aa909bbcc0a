"""Test that approximate aggregations stay within their error bounds of the exact results."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.compare import connect
from tests.helpers import count_views, make_df, log, rows, view
from viewtide import sql
from viewtide.functions.time import DAY_S
from viewtide.operators.windows import Windows
from viewtide.plans import estimates
from viewtide.sources import tables


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(count_pairs):
    errors = [
        0 if abs(estimate - exact) <= 3 else abs(estimate / exact - 1)
        for estimate, exact in count_pairs
    ]
    assert max(errors) <= 0.15
    assert sum(error > 0.05 for error in errors) <= 0.05 * len(errors)


def assert_hot_items_within_bounds(estimated_df, exact_counts):
    counts_by_window = defaultdict(dict)
    rankings_by_window = defaultdict(list)
    for (window_end, item), count in exact_counts.items():
        counts_by_window[window_end][item] = count
    for window_end, *entry in rows(estimated_df):
        rankings_by_window[window_end].append(entry)
    assert rankings_by_window.keys() == counts_by_window.keys()
    for window_end, counts in counts_by_window.items():
        total, ranking = sum(counts.values()), rankings_by_window[window_end]
        assert [rank for rank, *_ in ranking] == list(range(1, min(3, len(counts)) + 1))
        assert ranking == sorted(ranking, key=lambda entry: (-entry[2], entry[1]))
        for _, item, estimate, window_views in ranking:
            assert window_views == total
            assert abs(estimate - counts[item]) <= 0.002 * total
        min_ranked_count = min([counts.pop(item) for _, item, _, _ in ranking])
        assert max(counts.values(), default=0) - min_ranked_count <= 0.004 * total


def test_hot_items(spark, data_dir):
    exact_counts = count_views(tables.user_behavior(spark, data_dir).collect())
    assert_hot_items_within_bounds(
        estimates.approx_hot_items(spark, data_dir), exact_counts
    )


def test_hot_items_when_cardinality_exceeds_sketch_capacity(spark):
    windows = Windows(600, 300)
    uniform_views = [view(item, ts_s) for ts_s in (0, 300) for item in range(20_000)]
    views = uniform_views + [view(-1, 300)] * 500
    estimated_df = estimates.estimate_hot_items(log(spark, views), windows)
    assert_hot_items_within_bounds(estimated_df, count_views(views, windows))


def test_window_viewers(spark, data_dir):
    exact_sql = f"""SELECT window_end_ms, count(*), count(DISTINCT user_id), count(DISTINCT item_id)
                FROM {sql.windowed(sql.views())} GROUP BY ALL ORDER BY ALL"""
    expected = connect(data_dir).sql(exact_sql).fetchall()
    estimated = rows(estimates.approx_window_viewers(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in expected]
    for column in (2, 3):
        assert_close_counts(
            (a[column], b[column]) for a, b in zip(estimated, expected, strict=True)
        )


def test_category_reach(spark, data_dir):
    exact_sql = f"""
        WITH views AS (SELECT *, {sql.floor_to("ts_s", DAY_S)} AS day
                       FROM {sql.views(needs="user_id category_id")})
        SELECT category_id, day, count(*), count(DISTINCT user_id),
               (SELECT count(DISTINCT user_id) FROM views
                WHERE category_id = today.category_id AND day <= today.day)
        FROM views today GROUP BY category_id, day ORDER BY category_id, day"""
    expected = connect(data_dir).sql(exact_sql).fetchall()
    estimated = rows(estimates.approx_category_reach(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in expected]
    for column in (3, 4):
        assert_close_counts(
            (a[column], b[column]) for a, b in zip(estimated, expected, strict=True)
        )


def test_reach_updates_incrementally_from_stored_sketches(spark, output):
    estimates.update_viewer_sketches(
        log(spark, [view(1, 0, user) for user in (1, 2)]), output
    )
    next_day_df = log(spark, [view(1, DAY_S, user) for user in (2, 3, 3)])
    for _ in range(2):
        sketches_df = estimates.update_viewer_sketches(next_day_df, output)
    assert rows(estimates.estimate_cumulative_reach(sketches_df)) == [
        (1, 0, 2, 2, 2),
        (1, DAY_S, 3, 2, 3),
    ]


def test_sketch_update_merges_late_rows_and_is_idempotent(spark, output):
    first_day_views = [
        view(1, 0, user, category) for user in range(20) for category in (1, 2)
    ]
    estimates.update_viewer_sketches(log(spark, first_day_views), output)
    next_day_df = log(spark, [view(1, DAY_S, user=0), view(1, DAY_S - 1, user=77)])
    expected = [(1, 0, 21, 21, 21), (1, DAY_S, 1, 1, 21), (2, 0, 20, 20, 20)]
    for _ in range(2):
        sketches_df = estimates.update_viewer_sketches(next_day_df, output)
        assert rows(estimates.estimate_cumulative_reach(sketches_df)) == expected


def assert_frequent_words_within_bounds(estimated, exact_counts):
    total = exact_counts.total()
    estimated_counts = {word: count for word, count, _ in estimated}
    assert {row[2] for row in estimated} == {total}
    assert {
        word for word, count in exact_counts.items() if count >= 0.001 * total
    } <= set(estimated_counts)
    for word, count in estimated_counts.items():
        assert exact_counts[word] >= 0.0008 * total
        assert abs(count - exact_counts[word]) <= 0.0001 * total


def test_frequent_words(spark, data_dir):
    exact_sql = f"SELECT word, count(*) FROM {sql.WORDS} WHERE word <> '' GROUP BY ALL"
    exact_counts = Counter(dict(connect(data_dir).sql(exact_sql).fetchall()))
    estimated = rows(estimates.approx_frequent_words(spark, data_dir))
    assert_frequent_words_within_bounds(estimated, exact_counts)


def test_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    words = [f"once{n}" for n in range(200_000)]
    words += [f"often{count}" for count in range(150, 260, 2) for _ in range(count)]
    random.Random(1).shuffle(words)
    lines = [(" ".join(words[n : n + 50]),) for n in range(0, len(words), 50)]
    estimated_df = estimates.estimate_frequent_words(
        make_df(spark, lines, "line_text string")
    )
    assert_frequent_words_within_bounds(rows(estimated_df), Counter(words))


def test_delay_quantiles(spark, data_dir):
    exact_sql = f"""
        SELECT collector, {sql.floor_to(sql.ARRIVAL_S, 3600)},
               list_sort(list({sql.ARRIVAL_MS} - ts_s * 1000))
        FROM behavior_feed WHERE ts_s IS NOT NULL GROUP BY ALL"""
    expected = sorted(connect(data_dir).sql(exact_sql).fetchall())
    estimated = rows(estimates.approx_feed_delay_quantiles(spark, data_dir))
    for row, (collector, hour, delays) in zip(estimated, expected, strict=True):
        assert row[:4] == (collector, hour, len(delays), delays[-1])
        for quantile, value in zip((0.5, 0.95, 0.99), row[4:], strict=True):
            assert value in delays
            assert bisect_left(delays, value) <= (quantile + 0.005) * len(delays)
            assert bisect_right(delays, value) >= (quantile - 0.005) * len(delays)
