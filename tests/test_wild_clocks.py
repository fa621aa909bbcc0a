"""Check that microsecond or nanosecond ``ts_s`` values count normally unless results overflow."""

import random

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, connect, sql_of
from tests.helpers import StreamInputDir, make_arrow_table, make_df, rows, view
from tests.odd_tables import MIDNIGHT_S, make_edge_case_actions
from viewtide.catalog import named_queries
from viewtide.plans.estimates import estimate_delay_quantiles
from viewtide.sources.tables import BEHAVIOR_SCHEMA, FEED_SCHEMA
from viewtide.storage.results import read_result
from viewtide.streaming import hot_items, surges, upserts

MICROSECONDS = MIDNIGHT_S * 10**6
NANOSECONDS = MIDNIGHT_S * 10**9
WINDOWED = "checkpoint_resume closed_window_counts_stream stream_top_n view_surge_alerts_stream"
UNWINDOWED = """abandoned_carts_stream category_purchase_funnel category_traffic_rollup keyed_count
    decayed_item_popularity item_totals_stream result_sink user_sessions_stream
    view_to_buy_stream hot_item_also_viewed late_view_log watermark_delay_losses"""
CASES = {
    **dict.fromkeys(WINDOWED.split(), MICROSECONDS),
    **dict.fromkeys(UNWINDOWED.split(), NANOSECONDS),
}


@pytest.mark.parametrize("name, far_s", CASES.items())
def test_results_match_reference_sql(spark, tmp_path, name, far_s):
    base_rows = [
        row for row in make_edge_case_actions(random.Random(1), 400) if row[-1]
    ]
    centers = (-far_s, MIDNIGHT_S, MICROSECONDS, 4 * 10**15 - 10**5, far_s)
    actions = [
        (*row[:-1], row[-1] - MIDNIGHT_S + center)
        for center in centers
        for row in base_rows
    ]
    if far_s == NANOSECONDS:
        actions.append(view(1, far_s + 10**9))
    feed = [(index, 0, "a", *row) for index, row in enumerate(actions)]
    pq.write_table(
        make_arrow_table(actions, BEHAVIOR_SCHEMA), tmp_path / "user_behavior.parquet"
    )
    pq.write_table(
        make_arrow_table(feed, FEED_SCHEMA), tmp_path / "behavior_feed.parquet"
    )

    query = named_queries()[name]
    sql = sql_of(query)
    if far_s == NANOSECONDS:
        # The reference SQL computes intermediate window_end_ms values that overflow 64 bits here.
        sql = sql.replace("* 1000 AS window_end_ms", "* 1000::HUGEINT AS window_end_ms")
    expected = connect(str(tmp_path), ["user_behavior", "behavior_feed"]).sql(sql)
    assert_rows_equal(query(spark, str(tmp_path)).toArrow(), expected.to_arrow_table())


@pytest.mark.parametrize(
    "build",
    [
        hot_items.closed_counts_job,
        surges.surge_alerts_job,
        upserts.slot_counts_job,
        upserts.current_leaderboard_job,
    ],
)
def test_stream_records_out_of_range_views_as_missed(
    spark, tmp_path, output, checkpoint, build
):
    landing = StreamInputDir(spark, tmp_path / "input")
    landing.drop(*[view(1, 10)] * 5, view(2, NANOSECONDS))
    build(landing.stream, output, checkpoint).finish()
    assert set(rows(read_result(spark, output).select("item_id"))) == {(1,)}
    assert rows(read_result(spark, f"{checkpoint}/missed_views")) == [
        view(2, NANOSECONDS)
    ]


def test_delay_overflowing_int64_is_counted_but_reported_as_null(spark):
    timestamps = [NANOSECONDS, -1, -2, -3, -NANOSECONDS]
    feed_df = make_df(
        spark, [(1, 0, "a", *view(1, ts_s)) for ts_s in timestamps], FEED_SCHEMA
    )
    assert rows(estimate_delay_quantiles(feed_df)) == [
        ("a", 0, 5, None, 2_000, None, None)
    ]
