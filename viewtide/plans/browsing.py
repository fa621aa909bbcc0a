"""Graph analysis of item-to-item browsing transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.catalog import query
from viewtide.functions.time import MINUTE_S
from viewtide.operators.actions import VIEW, select_actions
from viewtide.operators.graph import connected_components, page_rank
from viewtide.operators.joins import lookup_join
from viewtide.operators.ordered import with_previous
from viewtide.operators.ranking import top_n
from viewtide.sources import tables

MAX_TRANSITION_GAP_S = 30 * MINUTE_S


def build_item_transitions(
    events: DataFrame, max_gap_s: int = MAX_TRANSITION_GAP_S
) -> DataFrame:
    """Return ``user_id``, ``source`` and ``target`` for consecutive views of different items.

    Each user's views are ordered by time, then item. High-volume users such as crawlers are
    split across tasks.
    """
    previous = F.col("previous")
    return (
        with_previous(_user_views(events), ["ts_s", "item_id"], group=["user_id"])
        .filter(previous.item_id != F.col("item_id"))
        .filter(F.try_subtract("ts_s", previous.ts_s) <= max_gap_s)
        .select(
            "user_id",
            previous.item_id.alias("source"),
            F.col("item_id").alias("target"),
        )
    )


def compute_item_pagerank(
    events: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each viewed item's PageRank, with edges weighted by transition count."""
    edges = (
        build_item_transitions(events)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(_viewed_items(events), edges, iterations, damping).toDF(
        "item_id", "score"
    )


def cluster_items(
    events: DataFrame, num_neighbors: int = 5, min_users: int = 2
) -> DataFrame:
    """Return each viewed item's cluster ID (the cluster's lowest item ID) and cluster size.

    Edge strength is the number of distinct users who moved between two items in either direction.
    Two items are connected if each is among the other's ``num_neighbors`` strongest neighbors.
    """
    low = F.least("source", "target")
    high = F.greatest("source", "target")
    bidirectional_edges = F.array(
        F.struct(low.alias("source"), high.alias("target")),
        F.struct(high.alias("source"), low.alias("target")),
    )
    edge_key = [low.alias("source"), high.alias("target")]
    weighted_edges = (
        build_item_transitions(events)
        .groupBy(*edge_key)
        .agg(F.count_distinct("user_id").alias("strength"))
        .filter(F.col("strength") >= min_users)
        .select(F.inline(bidirectional_edges), "strength")
    )
    mutual_edges = (
        top_n(weighted_edges, ["source"], "strength", "target", num_neighbors)
        .groupBy(*edge_key)
        .count()
        .filter(F.col("count") == 2)
        .select(F.inline(bidirectional_edges))
    )
    components = connected_components(mutual_edges)
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    assignments = lookup_join(components, clusters, ["component"])
    return (
        _viewed_items(events)
        .join(assignments, "node", "left")
        .select(
            F.col("node").alias("item_id"),
            F.coalesce("cluster_id", "node").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )


def _user_views(events: DataFrame) -> DataFrame:
    return select_actions(events, VIEW, "user_id", "item_id")


def _viewed_items(events: DataFrame) -> DataFrame:
    return _user_views(events).select(F.col("item_id").alias("node")).distinct()


@query
def item_browse_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items by browsing PageRank, a popularity measure that page reloads cannot inflate."""
    return compute_item_pagerank(tables.user_behavior(spark, data_dir))


@query
def item_browse_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items that users view consecutively."""
    return cluster_items(tables.user_behavior(spark, data_dir))
