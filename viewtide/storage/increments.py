"""Incremental tables in which each batch writes only its changes.

Each batch is written as a new part. Compaction is tiered: every eighth part merges the previous
seven, every 64th the previous 63, and so on. This keeps both the number of parts and the write
amplification low, even for long-running streams.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.storage.table import BatchId, Table

_COMPACTION_FACTOR = 8
_PART = "increment"


class IncrementalTable:
    """A merge-on-read table keyed by ``keys``.

    ``merge`` maps each non-key column to an aggregate function name, and requires one row per key
    in each batch. Without it, batches are upserts: their rows for a key replace all earlier ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        merge: Mapping[str, str] | None = None,
    ) -> None:
        self.table = Table(spark, path)
        self._keys = keys
        self._merge = merge

    def add(
        self,
        df: DataFrame,
        batch_id: BatchId,
        retention_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Write a batch idempotently, applying ``retention_filter`` to rows being compacted."""
        if self.table.has_applied(batch_id):
            return
        next_part, to_compact = _plan_next_part(self.table)
        new_df = df if self._merge else df.withColumn(_PART, F.lit(next_part))
        output_df = (
            self._combine(retention_filter(self.table.plus(new_df, to_compact)))
            if to_compact
            else new_df
        )
        self.table.put(
            output_df,
            next_part,
            to_compact,
            batch_id,
            keys=self._keys,
            merge=self._merge,
        )

    def read(self) -> DataFrame:
        df = self.table.read()
        return (self._combine(df) if len(self.table.parts) > 1 else df).drop(_PART)

    def _combine(self, df: DataFrame) -> DataFrame:
        if self._merge:
            aggs = (
                F.call_function(func, name).alias(name)
                for name, func in self._merge.items()
            )
            return df.groupBy(*self._keys).agg(*aggs)
        is_latest = F.col(_PART) == F.max(_PART).over(Window.partitionBy(*self._keys))
        return (
            df.withColumn("is_newest", is_latest).filter("is_newest").drop("is_newest")
        )


class ExpiringTable:
    """A table with retention based on ``time_col``. Expired parts are dropped without a scan."""

    def __init__(self, spark: SparkSession, path: str, time_col: str) -> None:
        self.table = Table(spark, path)
        self._time = time_col

    def add(
        self, df: DataFrame, batch_id: BatchId, newest: int | None, expired: int | None
    ) -> None:
        """Add a batch whose maximum time is ``newest`` and expire data at or before ``expired``."""
        if self.table.has_applied(batch_id):
            return
        max_times = dict(self.table.notes.get("ends", []))
        cutoff = -math.inf if expired is None else expired
        to_drop = [part for part, ts in max_times.items() if ts is None or ts <= cutoff]
        if newest is None and all(max_times[part] is None for part in to_drop):
            return
        next_part, candidates = _plan_next_part(self.table)
        to_compact = [part for part in candidates if part not in to_drop]
        output_df = self.table.plus(df, to_compact)
        if expired is not None:
            output_df = output_df.filter(F.col(self._time) > expired)
        times = [max_times[part] for part in to_compact] + (
            [] if newest is None else [newest]
        )
        retained = {
            part: ts
            for part, ts in max_times.items()
            if part not in to_drop + to_compact
        }
        retained[next_part] = max(times, default=None)
        self.table.put(
            output_df,
            next_part,
            to_drop + to_compact,
            batch_id,
            ends=list(retained.items()),
        )


def _plan_next_part(table: Table) -> tuple[int, list[int]]:
    """Return the next part number and the parts to compact. Part 0, often huge, is excluded."""
    next_part, span = max(table.parts, default=-1) + 1, 1
    while next_part and next_part % (span * _COMPACTION_FACTOR) == 0:
        span *= _COMPACTION_FACTOR
    return next_part, [part for part in table.parts if part > next_part - span]
