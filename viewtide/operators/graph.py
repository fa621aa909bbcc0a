"""Iterative graph algorithms over ``node`` IDs and ``source``-``target`` links.

Every iteration is materialized to shared scratch storage. This truncates the lineage and limits
recomputation after an executor failure to one step.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from viewtide.operators import link_parts
from viewtide.operators.joins import lookup_join
from viewtide.session import cached, get_shuffle_parallelism
from viewtide.storage.scratch import Materialized

# Target shard size when splitting a node's outgoing links.
LINKS_PER_SHARD = 5_000
# Target number of links per graph partition. A task processes one partition at a time.
LINKS_PER_PART = 1_000_000


def page_rank(
    nodes: DataFrame, links: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Run weighted PageRank for a fixed number of iterations and return ``node`` and ``score``.

    Links must be distinct and have a ``weight``. Dangling nodes distribute their score uniformly,
    so each score is the node's incoming contributions plus an equal share of the remaining
    probability mass. Links are packed into partitions once, with hubs (high out-degree nodes)
    sharded across tasks. Each iteration shuffles only aggregated scores, as one row per pair of
    partitions rather than one per link.
    """
    if not isinstance(nodes.schema["node"].dataType, IntegralType):
        return _page_rank_with_surrogate_ids(nodes, links, iterations, damping)
    stored_nodes = Materialized(nodes)
    stored_links = Materialized(links)
    num_nodes = max(stored_nodes.count, 1)
    partition_id = F.col("part")
    num_partitions = max(
        get_shuffle_parallelism(nodes.sparkSession),
        math.ceil(stored_links.count / LINKS_PER_PART),
    )
    packed_links = (
        _partition_links(stored_links.rows, num_partitions)
        .repartitionById(num_partitions, partition_id)
        .groupBy("part")
        .applyInArrow(
            lambda rows: link_parts.pack_partition(num_partitions, rows),
            link_parts.PARTITION_SCHEMA,
        )
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("part")
    )

    def propagate_scores(messages: DataFrame, base_score: float) -> DataFrame:
        grouped_messages = messages.repartitionById(
            num_partitions, partition_id
        ).groupBy("part")
        cogrouped = packed_links.groupBy("part").cogroup(grouped_messages)
        return cogrouped.applyInArrow(
            lambda partition, incoming: link_parts.distribute_scores(
                damping, base_score, partition, incoming
            ),
            link_parts.MESSAGE_SCHEMA,
        )

    messages = nodes.sparkSession.createDataFrame([], link_parts.MESSAGE_SCHEMA)
    base_score, current = 1 / num_nodes, None
    with cached(packed_links):
        for _ in range(iterations):
            outgoing = propagate_scores(messages, base_score)
            previous, current = current, Materialized(outgoing, sent=F.sum("sent"))
            if previous is not None:
                previous.discard()
            messages, base_score = (
                current.rows,
                (1 - (current.totals["sent"] or 0)) / num_nodes,
            )
    inflows = messages.groupBy("part").applyInArrow(
        link_parts.inflows, link_parts.INFLOW_SCHEMA
    )
    contributions = inflows.filter(
        partition_id == _home_partition("node", num_partitions)
    )
    score = F.coalesce("received", F.lit(0.0)) + base_score
    return stored_nodes.rows.join(contributions, "node", "left").select(
        "node", score.alias("score")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and a ``component`` label for every linked node. Links must be symmetric.

    Uses randomized contraction: each iteration merges a node into the lowest-hash node among itself
    and its neighbors, with a new seed each time. The graph shrinks by a constant factor, so even a
    long chain takes a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020).
    """
    label_mappings = []
    remaining = Materialized(links.select("source", "target"))
    while remaining.count or not label_mappings:
        mapping = Materialized(
            _first_neighbors(remaining.rows, seed=len(label_mappings))
        )
        label_mappings.append(mapping.rows)
        relabeled = _relabel_and_reverse(
            _relabel_and_reverse(remaining.rows, mapping), mapping
        )
        contracted = Materialized(relabeled.filter("source <> target").distinct())
        remaining.discard()
        remaining = contracted
    components = label_mappings.pop()
    while label_mappings:
        components = _propagate_labels(label_mappings.pop(), components)
    return components


def _page_rank_with_surrogate_ids(
    nodes: DataFrame, links: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Run ``page_rank`` on non-integer node IDs by mapping them to temporary surrogate IDs."""
    id_map = Materialized(
        nodes.select("node", F.monotonically_increasing_id().alias("number"))
    )
    for endpoint in ("source", "target"):
        mapped_links = lookup_join(
            links.withColumnRenamed(endpoint, "node"), id_map, ["node"]
        )
        links = mapped_links.drop("node").withColumnRenamed("number", endpoint)
    scores = page_rank(
        id_map.rows.select("number").toDF("node"), links, iterations, damping
    )
    return id_map.rows.join(scores.toDF("number", "score"), "number").drop("number")


def _home_partition(node: str, num_partitions: int) -> Column:
    """Return the partition of a node's first link shard. Other shards use subsequent partitions."""
    return F.pmod(F.xxhash64(F.col(node).cast("long")), F.lit(num_partitions))


def _partition_links(links: DataFrame, num_partitions: int) -> DataFrame:
    """Add each link's ``part``, its target's shard locations and a hub source's ``total`` weight."""
    required_shards = F.least(
        F.ceil(F.count("*") / LINKS_PER_SHARD), F.lit(num_partitions)
    )
    hubs = Materialized(
        links.groupBy(F.col("source").alias("node"))
        .agg(required_shards.alias("shards"), F.sum("weight").alias("total"))
        .filter(F.col("shards") > 1)
    )
    num_shards = F.coalesce("shards", F.lit(1))
    by_target = lookup_join(
        links.withColumn("node", F.col("target")), hubs, ["node"], "left"
    )
    by_source = by_target.select(
        F.col("source").alias("node"),
        "target",
        "weight",
        num_shards.alias("target_shards"),
    )
    shard_id = F.pmod(F.xxhash64("target"), num_shards)
    return lookup_join(by_source, hubs, ["node"], "left").select(
        ((_home_partition("node", num_partitions) + shard_id) % num_partitions)
        .cast("int")
        .alias("part"),
        F.col("node").cast("long").alias("source"),
        F.col("target").cast("long"),
        F.col("weight").cast("double"),
        F.col("total").cast("double"),
        _home_partition("target", num_partitions).alias("home"),
        F.col("target_shards").alias("shards"),
    )


def _first_neighbors(links: DataFrame, seed: int) -> DataFrame:
    node, neighbor = F.col("source"), F.col("target")
    node_hash, neighbor_hash = (
        F.xxhash64(F.lit(seed), endpoint) for endpoint in (node, neighbor)
    )
    min_neighbor = F.min_by(neighbor, neighbor_hash)
    representative = F.when(F.min(neighbor_hash) < node_hash, min_neighbor).otherwise(
        node
    )
    return links.groupBy("source").agg(representative).toDF("node", "component")


def _relabel_and_reverse(links: DataFrame, merge: Materialized) -> DataFrame:
    """Relabel each link's source, then reverse the link. Apply twice to relabel both endpoints."""
    labeled = lookup_join(links.withColumnRenamed("source", "node"), merge, ["node"])
    return labeled.select("target", "component").toDF("source", "target")


def _propagate_labels(merge: DataFrame, later_labels: DataFrame) -> DataFrame:
    """Map one iteration's labels through ``later_labels``, leaving unmatched labels unchanged."""
    joined = lookup_join(merge.toDF("member", "node"), later_labels, ["node"], "left")
    return joined.select("member", F.coalesce("component", "node")).toDF(
        "node", "component"
    )
