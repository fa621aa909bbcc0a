"""Streaming view-to-purchase attribution and abandoned cart detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.functions.time import HOUR_S, LONG_MAX
from viewtide.operators.actions import BUY, CART, VIEW, select_actions, has, is_action
from viewtide.operators.joins import lookup_join
from viewtide.operators.purchases import USER_ITEM_KEYS, with_bought, with_recent_views
from viewtide.sources import tables
from viewtide.streaming.clock import STREAM_TIME, with_release_time
from viewtide.streaming.job import StreamJob
from viewtide.streaming.look_back import publish_with_look_back
from viewtide.streaming.reprocess import reprocess

_PAIR_TIME_KEYS = [*USER_ITEM_KEYS, "ts_s"]


def view_to_buy_job(
    feed: DataFrame,
    output: str,
    checkpoint: str,
    within_s: int = HOUR_S,
    delay_s: int = 0,
) -> StreamJob:
    """Append each purchase with the buyer's views of the item in the prior ``within_s`` seconds.

    A purchase is buffered until event time passes its timestamp, as views in the same second count.
    """

    def attribute_views(purchases_df: DataFrame, views_df: DataFrame) -> DataFrame:
        per_second_df = (
            views_df.unionByName(purchases_df)
            .groupBy(*_PAIR_TIME_KEYS)
            .agg(
                F.count_if(is_action(VIEW)).alias("views"),
                F.max(is_action(BUY)).alias("is_buy"),
            )
        )
        view_stats_df = (
            with_recent_views(per_second_df, within_s)
            .filter("is_buy")
            .select(*_PAIR_TIME_KEYS, "view_count", "seconds_since_view")
        )
        return lookup_join(purchases_df, view_stats_df, _PAIR_TIME_KEYS).select(
            "record_id", *view_stats_df.columns
        )

    job = StreamJob(feed.sparkSession, checkpoint)
    job.pin(within_s=within_s)
    actions_df = _union_lookup_actions(
        _buffer_actions(job, feed, BUY, 0, delay_s, "record_id"), feed, VIEW
    )
    return publish_with_look_back(
        job,
        actions_df,
        output,
        USER_ITEM_KEYS,
        within_s,
        attribute_views,
        F.col("ts_s"),
    )


def abandoned_carts_job(
    events: DataFrame,
    output: str,
    checkpoint: str,
    within_s: int = HOUR_S,
    delay_s: int = 0,
) -> StreamJob:
    """Append each cart without a purchase within ``within_s`` once event time passes its deadline.

    Pending carts are buffered in Spark's state store until the watermark passes. A late purchase
    still counts, as long as its cart is pending.
    """

    def find_abandoned_carts(carts_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
        outcomes_df = with_bought(
            carts_df.select(*_PAIR_TIME_KEYS), purchases_df, within_s
        )
        return outcomes_df.filter(~F.col("bought")).select(
            *USER_ITEM_KEYS,
            F.col("ts_s").alias("cart_s"),
            F.try_add("ts_s", F.lit(within_s)).alias("deadline_s"),
        )

    job = StreamJob(events.sparkSession, checkpoint)
    job.pin(within_s=within_s)
    actions_df = _union_lookup_actions(
        _buffer_actions(job, events, CART, within_s, delay_s), events, BUY
    )
    # Retention is zero because a purchase can only match carts at or before its own timestamp.
    return publish_with_look_back(
        job,
        actions_df,
        output,
        USER_ITEM_KEYS,
        0,
        find_abandoned_carts,
        F.col("cart_s"),
    )


def _buffer_actions(
    job: StreamJob,
    events: DataFrame,
    behavior: str,
    buffer_s: int,
    delay_s: int,
    *extra_keys: str,
) -> DataFrame:
    """Emit each distinct ``behavior`` action as due once event time is over ``buffer_s`` past it.

    All other rows collapse into one non-due heartbeat per second, to track event-time progress.
    """
    keys = [*USER_ITEM_KEYS, "behavior", *extra_keys]
    is_target = is_action(behavior) & has(*USER_ITEM_KEYS)
    masked_df = events.filter(has()).select(
        "ts_s", *(F.when(is_target, F.col(k)).alias(k) for k in keys)
    )
    deadline_s = F.coalesce(F.try_add("ts_s", F.lit(buffer_s)), F.lit(LONG_MAX))
    return (
        with_release_time(job.timed(masked_df, F.col("ts_s"), delay_s), deadline_s)
        .groupBy(STREAM_TIME, "ts_s", *keys)
        .agg(
            (F.count("behavior") > 0).alias("is_due"), F.lit(True).alias("is_released")
        )
        .drop(STREAM_TIME)
    )


def _union_lookup_actions(
    buffered_df: DataFrame, events: DataFrame, behavior: str
) -> DataFrame:
    """Add ``behavior`` actions as lookup rows, which bypass the watermark and so are never late."""
    lookup_df = select_actions(
        events, behavior, *USER_ITEM_KEYS, "behavior"
    ).withColumn("is_evidence", F.lit(True))
    return buffered_df.unionByName(lookup_df, allowMissingColumns=True)


@query
def view_to_buy_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each purchase in the feed to the buyer's views of that item in the preceding hour."""
    return reprocess(
        tables.behavior_feed(spark, data_dir), tables.EVENT_ORDER, view_to_buy_job
    )


VIEW_TO_BUY_STREAM_SQL = f"""
    SELECT buy.record_id, buy.user_id, buy.item_id, buy.ts_s, count(seen.ts_s) AS view_count,
           min(buy.ts_s - seen.ts_s) AS seconds_since_view
    FROM behavior_feed buy LEFT JOIN {sql.views("behavior_feed")} seen
      ON seen.user_id = buy.user_id AND seen.item_id = buy.item_id
     AND seen.ts_s BETWEEN buy.ts_s - 3600 AND buy.ts_s
    WHERE buy.behavior = 'buy'
      AND buy.user_id IS NOT NULL AND buy.item_id IS NOT NULL AND buy.ts_s IS NOT NULL
    GROUP BY ALL"""


@query
def abandoned_carts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag carts in the feed as abandoned as soon as an hour passes without a purchase."""
    feed = tables.behavior_feed(spark, data_dir)
    return reprocess(feed, tables.EVENT_ORDER, abandoned_carts_job, leave_open=True)


ABANDONED_CARTS_STREAM_SQL = """
    SELECT DISTINCT user_id, item_id, ts_s AS cart_s, ts_s + 3600 AS deadline_s
    FROM behavior_feed cart
    WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL
      AND ts_s + 3600 < (SELECT max(ts_s) FROM behavior_feed)
      AND NOT EXISTS (
          FROM behavior_feed WHERE behavior = 'buy' AND user_id = cart.user_id
          AND item_id = cart.item_id AND ts_s BETWEEN cart.ts_s AND cart.ts_s + 3600)"""
