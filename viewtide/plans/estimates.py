"""Approximate aggregations whose memory use is independent of item, user or word cardinality."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.catalog import query
from viewtide.functions.time import HOUR_S, LONG_MAX, LONG_MIN, day_start, floor_to
from viewtide.operators.actions import VIEW, has, is_action, item_views
from viewtide.operators.ranking import top_n
from viewtide.operators.sketches import FrequentItemsSketch, distinct_sketch
from viewtide.operators.windows import (
    SLIDING_HOUR,
    Windows,
    explode_spans_to_windows,
    with_window_span,
)
from viewtide.plans.hot_items import DEFAULT_TOP_N
from viewtide.plans.words import line_words
from viewtide.session import shuffle_partitions
from viewtide.sources import tables
from viewtide.sources.behavior_csv import FIELDS
from viewtide.storage.increments import IncrementalTable
from viewtide.storage.scratch import Materialized, scratch_paths
from viewtide.storage.table import BatchId

_SPAN_COLUMNS = ["first_window", "last_window"]
_DELAY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def estimate_hot_items(
    events: DataFrame,
    windows: Windows = SLIDING_HOUR,
    top: int = DEFAULT_TOP_N,
    error: float = 0.002,
) -> DataFrame:
    """Estimate each window's top items, with counts accurate to ``error`` times its total views.

    Views are sketched once per span, and the sketches are merged per window. If traffic is so
    uniform that a sketch returns too few items, the remaining ranks are filled with fallback items:
    one viewed item per hash bucket, each with an estimated count of one.
    """
    sketch = FrequentItemsSketch(error / 2)
    item = F.col("item_id")
    bucket = F.pmod(F.xxhash64(item), F.lit(top))
    span_sketches = (
        with_window_span(item_views(events), windows)
        .groupBy(*_SPAN_COLUMNS)
        .agg(
            F.count("*").alias("views"),
            sketch.sketch("item_id").alias("sketch"),
            F.array(*[F.min(F.when(bucket == n, item)) for n in range(top)]).alias(
                "stand_ins"
            ),
        )
    )
    fallback_count = F.lit(1).cast("long").alias("count")
    fallback_items = [
        F.struct(F.min(F.col("stand_ins")[n]).alias("item"), fallback_count)
        for n in range(top)
    ]
    frequent_items = sketch.most_frequent(sketch.merge("sketch"), top)
    candidates = (
        explode_spans_to_windows(span_sketches, windows)
        .groupBy("window_end_ms")
        .agg(
            F.sum("views").alias("window_views"),
            F.concat(frequent_items, F.array(*fallback_items)).alias("candidates"),
        )
        .select("window_end_ms", "window_views", F.inline("candidates"))
        .filter(F.col("item").isNotNull())
        .groupBy("window_end_ms", F.col("item").alias("item_id"))
        .agg(
            F.max("count").alias("estimated_views"),
            F.max("window_views").alias("window_views"),
        )
    )
    return top_n(candidates, ["window_end_ms"], "estimated_views", "item_id", top)


def estimate_window_reach(
    events: DataFrame, windows: Windows = SLIDING_HOUR
) -> DataFrame:
    """Return exact view counts and HLL estimates of distinct viewers and items per window."""
    span_sketches = (
        with_window_span(item_views(events), windows)
        .groupBy(*_SPAN_COLUMNS)
        .agg(
            F.count("*").alias("views"),
            distinct_sketch("user_id").alias("viewers"),
            distinct_sketch("item_id").alias("items"),
        )
    )
    return (
        explode_spans_to_windows(span_sketches, windows)
        .groupBy("window_end_ms")
        .agg(
            F.sum("views").alias("view_count"),
            F.hll_sketch_estimate(F.hll_union_agg("viewers")).alias(
                "estimated_viewers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("estimated_items"),
        )
    )


def update_viewer_sketches(
    events: DataFrame, path: str, load_id: str | None = None
) -> DataFrame:
    """Merge new ``events`` into the viewer sketches per category and day, and return the table.

    A batch may contain rows for any day, including late data: its sketches are unioned with the
    stored ones and its counts are added. Loads are idempotent. A batch is identified by
    ``load_id``, or by a checksum of its views if no ID is given.
    """
    views = events.filter(is_action(VIEW) & has("category_id", "user_id"))
    daily_sketches = views.groupBy("category_id", day_start(F.col("ts_s"))).agg(
        F.count("*").alias("view_count"),
        distinct_sketch("user_id").alias("viewers"),
        F.sum(F.xxhash64(*FIELDS).cast("decimal(38, 0)")).alias("checksum"),
    )
    batch = Materialized(daily_sketches, checksum=F.sum("checksum"))
    merge_aggs = {"view_count": "sum", "viewers": "hll_union_agg"}
    table = IncrementalTable(
        events.sparkSession, path, ["category_id", "day_start_s"], merge_aggs
    )
    table.add(
        batch.rows.drop("checksum"),
        BatchId(load_id or str(batch.totals["checksum"]), 0),
    )
    batch.discard()
    return table.read()


def estimate_cumulative_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct viewers per category from the sketches alone."""
    cumulative_window = Window.partitionBy("category_id").orderBy("day_start_s")
    cumulative_sketch = F.hll_union_agg("viewers").over(cumulative_window)
    return daily_sketches.select(
        "category_id",
        "day_start_s",
        "view_count",
        F.hll_sketch_estimate("viewers").alias("day_viewers"),
        F.hll_sketch_estimate(cumulative_sketch).alias("viewers_to_date"),
    )


def estimate_frequent_words(
    lines: DataFrame, min_share: float = 0.001, error: float = 0.0001
) -> DataFrame:
    """Find non-empty words with a relative frequency of at least ``min_share``, within ``error``.

    Each task builds one sketch. They are merged in two stages, so no task receives all of them.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("the error must be positive and under half of the share")
    sketch = FrequentItemsSketch(error)
    threshold = min_share - error
    num_merge_groups = math.isqrt(shuffle_partitions(lines.sparkSession))
    max_candidates = math.ceil(1 / (threshold - error))
    frequent_words = sketch.most_frequent(sketch.merge("sketch"), max_candidates)
    return (
        lines.select(F.explode(line_words()).alias("word"))
        .filter(F.col("word") != "")
        .withColumn("merger", F.spark_partition_id() % num_merge_groups)
        .groupBy("merger")
        .agg(F.count("*").alias("words"), sketch.sketch("word").alias("sketch"))
        .groupBy(F.lit("all text"))
        .agg(F.sum("words").alias("total_words"), frequent_words.alias("reported"))
        .select(F.inline("reported").alias("word", "estimated_count"), "total_words")
        .filter(F.col("estimated_count") >= F.col("total_words") * threshold)
    )


def estimate_delay_quantiles(feed: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Compute the maximum and approximate p50, p95 and p99 delay per collector and arrival hour.

    Delays that overflow are clamped to the 64-bit limits. A statistic equal to a limit is null.
    """

    def null_if_clamped(delay: Column) -> Column:
        return F.when(~delay.isin(LONG_MIN, LONG_MAX), delay)

    exact_ms = F.try_subtract(
        F.unix_millis("arrival_time"), F.try_multiply("ts_s", F.lit(1000))
    )
    delay_ms = F.coalesce(
        exact_ms, F.when(F.col("ts_s") > 0, LONG_MIN).otherwise(LONG_MAX)
    )
    quantiles = F.percentile_approx(
        delay_ms, list(_DELAY_QUANTILES.values()), int(1 / rank_error)
    )
    hour = floor_to(F.unix_seconds("arrival_time"), HOUR_S).alias("hour_start_s")
    return (
        feed.filter(has())
        .groupBy("collector", hour)
        .agg(
            F.count("*").alias("row_count"),
            null_if_clamped(F.max(delay_ms)).alias("max_delay_ms"),
            *[
                null_if_clamped(quantiles[n]).alias(name)
                for n, name in enumerate(_DELAY_QUANTILES)
            ],
        )
    )


@query
def approx_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top three items per one-hour sliding window using fixed-size sketches."""
    return estimate_hot_items(tables.user_behavior(spark, data_dir))


@query
def approx_window_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct viewers and viewed items per one-hour sliding window."""
    return estimate_window_reach(tables.user_behavior(spark, data_dir))


@query
def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily viewer sketches per category and merge them to estimate cumulative reach."""
    (sketch_path,) = scratch_paths(spark, "viewer_summaries")
    daily_sketches = update_viewer_sketches(
        tables.user_behavior(spark, data_dir), sketch_path
    )
    return estimate_cumulative_reach(daily_sketches)


@query
def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which words make up at least 0.1% of the text, without exact per-word counts."""
    return estimate_frequent_words(tables.text_lines(spark, data_dir))


@query
def approx_feed_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery delay quantiles and the maximum delay per feed source and hour."""
    return estimate_delay_quantiles(tables.behavior_feed(spark, data_dir))
