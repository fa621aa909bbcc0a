"""Per-partition computation for a PageRank iteration.

Each graph partition stores the outgoing links of a subset of nodes as arrays. It sums score
contributions by target and sends one packed message to every partition that stores those targets'
links.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A link's ``source`` and ``target`` index into the partition's sorted ``sources`` and ``targets``.
# ``routes`` lists target indices by destination partition, and ``bounds`` holds offsets into it.
_ARRAY_DTYPES = {
    "sources": "<i8",
    "targets": "<i8",
    "source": "<i4",
    "target": "<i4",
    "share": "<f8",
    "routes": "<i4",
    "bounds": "<i8",
}
PARTITION_SCHEMA = ", ".join(
    ["part int", *(f"{name} binary" for name in _ARRAY_DTYPES)]
)
# A partition reports its total outgoing score in the ``sent`` field of just one of its messages.
MESSAGE_SCHEMA = "part int, nodes binary, amounts binary, sent double"
INFLOW_SCHEMA = "part int, node long, received double"


def pack_partition(num_partitions: int, links: pa.Table) -> pa.Table:
    """Pack a partition's links and routing table into a single row.

    Each target's own links span ``shards`` consecutive partitions, starting at ``home``.
    """
    columns = {name: links[name].to_numpy() for name in links.column_names}
    sources, source_idx = np.unique(columns["source"], return_inverse=True)
    targets, first_idx, target_idx = np.unique(
        columns["target"], return_index=True, return_inverse=True
    )
    local_total = np.bincount(source_idx, columns["weight"])[source_idx]
    norm_weights = columns["weight"] / np.where(
        np.isnan(columns["total"]), local_total, columns["total"]
    )
    num_shards = columns["shards"][first_idx]
    routes = np.repeat(np.arange(len(targets)), num_shards)
    shard_ids = np.arange(len(routes)) - (np.cumsum(num_shards) - num_shards)[routes]
    destinations = (columns["home"][first_idx][routes] + shard_ids) % num_partitions
    order = np.argsort(destinations, kind="stable")
    bounds = np.searchsorted(destinations[order], np.arange(num_partitions + 1))
    arrays = zip(
        _ARRAY_DTYPES,
        (sources, targets, source_idx, target_idx, norm_weights, routes[order], bounds),
    )
    packed = {
        name: [array.astype(_ARRAY_DTYPES[name]).tobytes()] for name, array in arrays
    }
    return pa.table({"part": links["part"][:1], **packed})


def distribute_scores(
    damping: float, base_score: float, partition: pa.Table, messages: pa.Table
) -> pa.Table:
    """Compute a partition's outgoing messages for the next iteration.

    A node's score is the sum of its contributions in ``messages`` plus ``base_score``.
    """
    sources, targets, source_idx, target_idx, norm_weights, routes, bounds = (
        np.frombuffer(partition[name][0].as_py(), dtype)
        for name, dtype in _ARRAY_DTYPES.items()
    )
    nodes, amounts = _unpack_messages(messages)
    node_idx = np.searchsorted(sources[:-1], nodes)
    scores = (
        np.bincount(node_idx, amounts * (sources[node_idx] == nodes), len(sources))
        + base_score
    )
    contributions = damping * np.bincount(target_idx, norm_weights * scores[source_idx])
    destinations = np.flatnonzero(np.diff(bounds))
    routes_by_destination = np.split(routes, bounds[destinations[1:]])
    return pa.table(
        {
            "part": destinations.astype(np.int32),
            "nodes": [targets[indices].tobytes() for indices in routes_by_destination],
            "amounts": [
                contributions[indices].tobytes() for indices in routes_by_destination
            ],
            "sent": (destinations == destinations[0]) * contributions.sum(),
        }
    )


def inflows(messages: pa.Table) -> pa.Table:
    """Sum the contributions per node in one partition's incoming messages."""
    nodes, amounts = _unpack_messages(messages)
    unique_nodes, node_idx = np.unique(nodes, return_inverse=True)
    partition_ids = pa.repeat(messages["part"][0], len(unique_nodes))
    return pa.table(
        {
            "part": partition_ids,
            "node": unique_nodes,
            "received": np.bincount(node_idx, amounts),
        }
    )


def _unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    nodes, amounts = (
        b"".join(messages[name].to_pylist()) for name in ("nodes", "amounts")
    )
    return np.frombuffer(nodes, "<i8"), np.frombuffer(amounts, "<f8")
