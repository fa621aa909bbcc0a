"""Tests that every query with a reference SQL statement returns the same rows as that SQL."""

import pytest

from tests.compare import assert_rows_equal, connect, sql_of
from viewtide.catalog import named_queries

QUERIES = named_queries()
WITH_SQL = [name for name, query_fn in QUERIES.items() if sql_of(query_fn)]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_edge_case_data(spark, odd_dir, name):
    expected = connect(odd_dir).sql(sql_of(QUERIES[name])).to_arrow_table()
    assert expected.num_rows > 0
    assert_rows_equal(QUERIES[name](spark, odd_dir).toArrow(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "approx_frequent_words",
        "behavior_csv_ingest_stream",
        "cart_purchase_model",
        "hot_items",
        "hot_items_daily_backfill",
        "hot_items_late_repair",
        "hot_items_report_stream",
        "item_browse_clusters",
        "item_totals_stream",
        "item_views_forecast",
        "missed_views_repair",
        "personal_hot_items",
        "window_rank",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


def test_watermark_losses_are_zero_for_every_delay_on_empty_input(spark, empty_dir):
    losses = QUERIES["watermark_delay_losses"](spark, empty_dir).collect()
    assert [tuple(row)[1:] for row in losses] == [(0, 0, 0, 0)] * 8
