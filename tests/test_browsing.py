"""Test the browsing graph against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from tests.helpers import make_df, rows
from viewtide.operators import graph
from viewtide.plans import browsing
from viewtide.sources import tables


@pytest.fixture(scope="module")
def views(spark, odd_dir):
    return sorted(
        (user, ts_s, item)
        for user, item, _, behavior, ts_s in tables.user_behavior(
            spark, odd_dir
        ).collect()
        if behavior == "pv" and None not in (user, item, ts_s)
    )


def reference_transitions(views):
    return [
        (user, item, next_item)
        for (user, ts_s, item), (next_user, next_ts_s, next_item) in pairwise(views)
        if user == next_user and item != next_item and next_ts_s - ts_s <= 1800
    ]


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_browse_rank_matches_reference_with_sharded_hubs(
    spark, odd_dir, views, monkeypatch
):
    monkeypatch.setattr(graph, "LINKS_PER_SHARD", 8)
    transitions = reference_transitions(views)
    items = {item for *_, item in views}
    out_degree = Counter(source for _, source, _ in transitions)
    scores = dict.fromkeys(items, 1 / len(items))
    for _ in range(20):
        dangling_mass = sum(
            score for item, score in scores.items() if item not in out_degree
        )
        contributions = dict.fromkeys(items, dangling_mass / len(items))
        for _, source, target in transitions:
            contributions[target] += scores[source] / out_degree[source]
        scores = {
            item: 0.15 / len(items) + 0.85 * contributions[item] for item in items
        }
    assert dict(rows(browsing.item_browse_rank(spark, odd_dir))) == pytest.approx(
        scores, rel=1e-9
    )


def test_browse_clusters(spark, odd_dir, views):
    users_by_edge = defaultdict(set)
    for user, source, target in reference_transitions(views):
        users_by_edge[source, target].add(user)
        users_by_edge[target, source].add(user)
    neighbors = defaultdict(list)
    for neg_weight, target, source in sorted(
        (-len(users), b, a) for (a, b), users in users_by_edge.items()
    ):
        if neg_weight <= -2 and len(neighbors[source]) < 5:
            neighbors[source].append(target)
    edges = [
        (a, b) for a, b in users_by_edge if b in neighbors[a] and a in neighbors[b]
    ]
    components = reference_components({item for *_, item in views}, edges)
    assert max(map(len, components.values())) > 6
    assert rows(browsing.item_browse_clusters(spark, odd_dir)) == sorted(
        (item, min(component), len(component)) for item, component in components.items()
    )


def test_long_chain_forms_one_component(spark):
    chain = random.Random(2).sample(range(1_000), 1_000)
    edges = [*pairwise(chain), (-1, -2)]
    symmetric_edges_df = make_df(
        spark, edges + [(b, a) for a, b in edges], "source long, target long"
    )
    members = defaultdict(set)
    for node, component in rows(graph.connected_components(symmetric_edges_df)):
        members[component].add(node)
    assert sorted(members.values(), key=len) == [{-1, -2}, set(chain)]


@pytest.mark.parametrize("kind", ["long", "string"])
def test_page_rank_iteration_shuffles_at_most_one_row_per_partition_pair(
    spark, monkeypatch, kind
):
    base_class, row_counts = graph.Materialized, []

    class MaterializedSpy(base_class):
        def __init__(self, rows, **aggregates):
            super().__init__(rows, **aggregates)
            if aggregates:
                row_counts.append(self.count)

    monkeypatch.setattr(graph, "Materialized", MaterializedSpy)
    ring_df = spark.range(500).selectExpr(
        f"cast(id AS {kind}) AS source",
        f"cast((id + 1) % 500 AS {kind}) AS target",
        "2 AS weight",
    )
    scores_df = graph.page_rank(
        ring_df.select("source").toDF("node"), ring_df, iterations=2
    )
    assert [score for _, score in rows(scores_df)] == pytest.approx([1 / 500] * 500)
    assert len(row_counts) == 2
    assert max(row_counts) <= 3 * 3


def test_page_rank_is_uniform_without_edges(spark):
    nodes_df = make_df(spark, [(1,), (2,)], "node long")
    edges_df = make_df(spark, [], "source long, target long, weight long")
    assert rows(graph.page_rank(nodes_df, edges_df, iterations=2)) == [
        (1, 0.5),
        (2, 0.5),
    ]
