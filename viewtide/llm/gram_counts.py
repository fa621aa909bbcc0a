"""Exact corpus-wide counts for the n-grams of each block of a corpus.

A join would shuffle one row per token and be skewed by frequent n-grams. Instead, each block
pre-aggregates its counts and sends one packed row to each shard of the key space. A shard sums them
and responds to each block with the totals for the keys it sent. However frequent an n-gram is, it
is shuffled once per block, and the counts are never collected on a single node.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from viewtide.llm.batches import sizes_to_offsets

MESSAGES = "block long, shard long, payload binary"
# Approximate maximum number of keys per shard, which bounds a task's memory.
KEYS_PER_SHARD = 2_000_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack(values: np.ndarray) -> bytes:
    """Compress integers, grouping their bytes by significance so that zero bytes form runs."""
    byte_planes = np.ascontiguousarray(values, "<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack(payload: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(byte_planes.T).view("<i8").ravel()


def build_requests(
    block: int, keys: np.ndarray, counts: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Build a block's requests from its sorted distinct ``keys`` and a row of counts per model."""
    order, shard_ids = _sort_by_shard(keys, num_shards)
    used_shards, starts = np.unique(shard_ids, return_index=True)
    payloads = [
        pack(np.vstack([np.diff(keys[indices], prepend=0), counts[:, indices]]))
        for indices in np.split(order, starts[1:])
    ]
    return pa.record_batch(
        {
            "block": np.full(len(used_shards), block),
            "shard": used_shards,
            "payload": payloads,
        }
    )


def aggregate_requests(requests: DataFrame, num_models: int) -> DataFrame:
    """Replace the counts in each request with their sums over all blocks."""

    def sum_counts(
        shard_id: int, key_idx: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        return np.stack(
            [np.bincount(key_idx, row).astype(np.int64)[key_idx] for row in counts]
        )

    return _build_responses(requests, num_models, sum_counts)


def number(requests: DataFrame, min_count: int, num_shards: int) -> DataFrame:
    """Assign ids, from 1 and with gaps, to keys with a total count of at least ``min_count``.

    Requests have one row of counts. Responses have two rows: each key's id, or 0 if it is too rare,
    and a flag set for exactly one of the blocks that sent a key with an id. Frequent keys get small
    ids.
    """

    def assign_ids(
        shard_id: int, key_idx: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        key_totals = np.bincount(key_idx, counts[0])
        rank = np.argsort(np.argsort(-key_totals, kind="stable"))
        ids = np.where(key_totals >= min_count, rank * num_shards + shard_id + 1, 0)
        is_first = np.zeros(len(key_idx), np.int64)
        is_first[np.unique(key_idx, return_index=True)[1]] = ids > 0
        return np.stack([ids[key_idx], is_first])

    return _build_responses(requests, 1, assign_ids)


def totals(
    keys: np.ndarray, responses: pa.Table, num_shards: int, num_models: int
) -> np.ndarray:
    """Decode a block's responses into corpus-wide counts for its ``keys``, one row per model."""
    payloads = responses.sort_by("shard")["payload"].to_pylist()
    counts = np.empty((num_models, len(keys)), np.int64)
    order, _ = _sort_by_shard(keys, num_shards)
    counts[:, order] = np.hstack(
        [unpack(payload).reshape(num_models, -1) for payload in payloads]
    )
    return counts


def _build_responses(
    requests: DataFrame,
    num_models: int,
    handler: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> DataFrame:
    """Group requests by shard and compute their responses with ``handler``.

    ``handler`` receives the shard id, each requested key's index among the shard's sorted distinct
    keys, and the counts.
    """

    def process_shard(shard: pa.Table) -> pa.Table:
        parts = [
            unpack(payload).reshape(1 + num_models, -1)
            for payload in shard["payload"].to_pylist()
        ]
        keys = np.concatenate([np.cumsum(part[0]) for part in parts])
        _, key_idx = np.unique(keys, return_inverse=True)
        results = handler(
            shard["shard"][0].as_py(), key_idx, np.hstack([part[1:] for part in parts])
        )
        responses = np.hsplit(
            results, sizes_to_offsets([part.shape[1] for part in parts])[1:-1]
        )
        return shard.drop_columns("payload").append_column(
            "payload", [list(map(pack, responses))]
        )

    return requests.groupBy("shard").applyInArrow(process_shard, MESSAGES)


def _sort_by_shard(keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort ``keys`` by shard, and the shard ids in that order."""
    shard_ids = ((keys.view(np.uint64) * _MULTIPLIER >> 32) % num_shards).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order].astype(np.int64)
