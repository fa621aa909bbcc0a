"""Personalized top-N recommendations of unseen items.

This is a mixture model. Category weights come from the user's view history, smoothed toward the
global distribution, and each item is weighted by its share of the category's viewers.

The exact top N can be found without a user-item cross join. Items are ranked by popularity in one
list per category and one global list, identified by the ``shelf`` column. If a user has seen ``k``
items in a list, its top ``n`` unseen items are among the first ``k + n``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.catalog import query
from viewtide.models.training import CUTOFF_S
from viewtide.operators.actions import VIEW, has, is_action
from viewtide.operators.joins import lookup_join
from viewtide.operators.ordered import with_position
from viewtide.operators.ranking import top_n
from viewtide.session import shuffle_partitions
from viewtide.sources import tables
from viewtide.storage.scratch import Materialized

# Sentinel ``shelf`` values outside the range of the 32-bit category ids.
_NO_CATEGORY, _WHOLE_SHOP = 2**32, 2**32 + 1
_POSITIONS_PER_PAGE = 10_000


def recommend(
    events: DataFrame,
    cutoff_s: int = CUTOFF_S,
    limit: int = 10,
    smoothing: float = 10.0,
) -> DataFrame:
    """Return each user's top ``limit`` items among those only others viewed before the cutoff.

    A user's scores are proportional to the model's probabilities. The global prior has the weight
    of ``smoothing`` viewed items, so it dominates for new users and matters less for active ones.
    """
    views = events.filter(
        is_action(VIEW) & has("user_id", "item_id") & (F.col("ts_s") < cutoff_s)
    )
    seen = Materialized(views.select("user_id", "item_id").distinct())
    items = Materialized(_compute_item_stats(views, seen.rows))
    ranking_key = F.explode(F.array("category", F.lit(_WHOLE_SHOP))).alias("shelf")
    preferences = Materialized(
        lookup_join(seen.rows, items, ["item_id"])
        .select("user_id", ranking_key)
        .groupBy("user_id", "shelf")
        .agg(F.count("*").alias("items_seen"))
    ).rows
    rankings = _rank_shelf_items(items.rows.select(ranking_key, "item_id", "viewers"))

    is_category = F.col("shelf") != _WHOLE_SHOP
    personal_score = F.when(
        is_category, F.col("items_seen") * F.col("shelf_share")
    ).otherwise(0.0)
    popularity_score = F.col("viewers") * (smoothing / max(seen.count, 1))
    candidates = (
        lookup_join(
            _expand_candidate_positions(preferences, limit),
            rankings,
            ["shelf", "position"],
        )
        .groupBy("user_id", "item_id")
        .agg(F.max(personal_score + popularity_score).alias("score"))
        .join(seen.rows, ["user_id", "item_id"], "left_anti")
    )
    return top_n(candidates, ["user_id"], "score", "item_id", limit)


def _compute_item_stats(views: DataFrame, seen: DataFrame) -> DataFrame:
    """Return each item's count of distinct ``viewers`` and most frequent ``category``."""
    category = F.coalesce("category_id", F.lit(_NO_CATEGORY)).alias("category")
    top_category = top_n(
        views.groupBy("item_id", category).count(), ["item_id"], "count", "category", 1
    )
    viewer_counts = seen.groupBy("item_id").agg(F.count("*").alias("viewers"))
    return viewer_counts.join(top_category.select("item_id", "category"), "item_id")


def _rank_shelf_items(items: DataFrame) -> DataFrame:
    """Add popularity rank (``position``) and viewer share (``shelf_share``) per ``shelf``."""
    keyed = items.withColumn("fewer_viewers", -F.col("viewers"))
    ranked = with_position(
        keyed, ["fewer_viewers", "item_id"], "position", group=["shelf"]
    )
    totals = items.groupBy("shelf").agg(F.sum("viewers").alias("shelf_viewers"))
    share = (F.col("viewers") / F.col("shelf_viewers")).alias("shelf_share")
    return lookup_join(ranked, totals, ["shelf"]).select(
        *items.columns, "position", share
    )


def _expand_candidate_positions(preferences: DataFrame, limit: int) -> DataFrame:
    """Explode each preference into the positions that could hold the user's top unseen items.

    Positions are paginated and repartitioned to avoid task skew from heavy users such as crawlers.
    """
    max_position = F.col("items_seen") + limit
    page_start = F.col("page_start")
    page_starts = F.sequence(F.lit(1), max_position, F.lit(_POSITIONS_PER_PAGE))
    positions = F.sequence(
        page_start, F.least(max_position, page_start + _POSITIONS_PER_PAGE - 1)
    )
    return (
        preferences.withColumn("page_start", F.explode(page_starts))
        .repartition(
            shuffle_partitions(preferences.sparkSession),
            "user_id",
            "shelf",
            "page_start",
        )
        .withColumn("position", F.explode(positions))
    )


@query
def personal_hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen items per user as a personalized alternative to the global ranking."""
    return recommend(tables.user_behavior(spark, data_dir))
