"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from viewtide.plans.hot_items import window_top_n
from viewtide.plans.leaderboards import hot_items_multi_window, trending_items
from viewtide.plans.words import tumbling_window_sum, word_totals


@pytest.fixture
def final_plan(spark, odd_dir, capsys):
    def get_final_plan(query_fn) -> str:
        result_df = query_fn(spark, odd_dir)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_hot_items_use_filter_pushdown_column_pruning_and_partial_top_n(final_plan):
    plan = final_plan(window_top_n)
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts_s:bigint>" in plan
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(behavior,pv\)", plan)
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_score_threshold_is_applied_regardless_of_input_size(final_plan):
    assert "entry_score" in final_plan(window_top_n)


@pytest.mark.parametrize(
    "function", [window_top_n, trending_items, hot_items_multi_window]
)
def test_leaderboards_scan_once_and_stay_parallel_in_the_jvm(final_plan, function):
    plan = final_plan(function)
    assert plan.count("FileScan") == 1
    assert not re.search("Python|SinglePartition|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize("function", [tumbling_window_sum, word_totals])
def test_word_counts_use_partial_aggregation_and_single_shuffle(final_plan, function):
    plan = final_plan(function)
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan
