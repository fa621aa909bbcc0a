"""Tests that operators that split skewed groups match their single-task equivalents."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, connect, sql_of
from tests.helpers import make_df, rows
from viewtide.operators import joins, ordered
from viewtide.operators.ordered import (
    RangePartitioner,
    with_position,
    with_preceding_max,
    with_previous,
)
from viewtide.plans.csv_loads import behavior_csv_strict_load
from viewtide.plans.leaderboards import hot_items_without_crawlers
from viewtide.plans.leaders import hot_item_also_viewed
from viewtide.session import temporary_settings

SHUFFLE_ONLY_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "12",
}


@pytest.fixture(autouse=True)
def split_finely(monkeypatch):
    """Partition the small test inputs like large inputs on a cluster."""
    monkeypatch.setattr(ordered, "shuffle_partitions", lambda spark: 21)
    monkeypatch.setattr(joins, "SHARE_ROWS", 10)
    monkeypatch.setattr(joins, "SHARE_PAIRS", 100)


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return a skewed DataFrame with about half its rows in one group, mostly at one timestamp."""
    rng = random.Random(3)
    groups = ["hot"] * 5 + ["", "é", '"quoted"', "😀", "ｚ"]
    values = [
        (
            rng.choice(groups),
            rng.choice([5, 5, 5, n % 9]),
            2**60 + n,
            rng.choice([None, n % 977]),
        )
        for n in rng.sample(range(3_000), 3_000)
    ]
    return make_df(spark, values, "name string, time long, id long, value long")


@pytest.mark.parametrize("group", [[], ["name"]])
def test_preceding_max_matches_window_max(lopsided, group):
    window = Window.partitionBy(*group).orderBy("time", "id").rowsBetween(-3_000, -1)
    expected = lopsided.withColumn("top", F.max("value").over(window))
    actual = with_preceding_max(lopsided, "value", ["time", "id"], "top", group)
    assert rows(actual) == rows(expected)


@pytest.mark.parametrize("group", [[], ["name"]])
def test_position_matches_row_number(lopsided, group):
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy("time", "id"))
    expected = lopsided.withColumn("place", row_number)
    assert rows(with_position(lopsided, ["time", "id"], "place", group)) == rows(
        expected
    )


def test_previous_key_spans_partitions_and_ignores_duplicates(lopsided):
    keys = rows(lopsided.select("name", "id"))
    actual = with_previous(lopsided.union(lopsided), ["id"], ["name"]).collect()
    previous_by_key = {(name, key): prev and tuple(prev) for name, key, prev in actual}
    expected_previous = {key: prev for prev, key in pairwise(keys) if prev[0] == key[0]}
    assert previous_by_key == dict.fromkeys(keys) | expected_previous


def test_range_partitioner_splits_hot_key(lopsided):
    sizes = (
        RangePartitioner(lopsided, ["name", "time", "id"])
        .assign(lopsided)
        .groupBy("chunk")
        .count()
    )
    assert max(size for _, size in sizes.collect()) < 3_000 / 10


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, how):
    values = [
        (key, n) for n, key in enumerate([1] * 50 + [None] * 30 + [2] * 30 + [3, 4, 5])
    ]
    skewed_df = make_df(spark, values, "key long, n long").repartition(7)
    lookup_df = make_df(
        spark, [(1, "a"), (1, "b"), (3, "c"), (None, "d")], "key long, label string"
    )
    assert rows(joins.salted_join(skewed_df, lookup_df, ["key"], how)) == rows(
        skewed_df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark):
    duplicates_df = spark.range(0, 4_800, 1, 48).select(
        (F.col("id") < 0).cast("long").alias("key")
    )
    lookup_df = make_df(spark, [(0, "a")], "key long, label string")
    with temporary_settings(spark, SHUFFLE_ONLY_CONF):
        joined_df = joins.salted_join(duplicates_df, lookup_df, ["key"], "inner")
        partition_sizes = joined_df.groupBy(F.spark_partition_id()).count().collect()
    assert max(count for _, count in partition_sizes) < 4_800 / 4


def test_many_to_many_join_distributes_hot_key_across_partitions(spark):
    views = make_df(
        spark, [(1, item) for item in range(200)] + [(2, 0)], "user long, item long"
    )
    leaders = views.filter("item < 20").toDF("user", "leader")
    pairs = joins.many_to_many_join(views, leaders, "user", "item")
    assert rows(pairs) == rows(views.join(leaders, "user"))
    assert (
        max(size for _, size in pairs.groupBy(F.spark_partition_id()).count().collect())
        < 2_000
    )


@pytest.mark.parametrize(
    "function",
    [behavior_csv_strict_load, hot_items_without_crawlers, hot_item_also_viewed],
)
def test_queries_match_sql_above_broadcast_threshold(
    spark, odd_dir, monkeypatch, function
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 1)
    expected = connect(odd_dir).sql(sql_of(function)).to_arrow_table()
    assert_rows_equal(function(spark, odd_dir).toArrow(), expected)
