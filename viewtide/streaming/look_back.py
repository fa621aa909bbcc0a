"""Look-back joins between rows just finalized by the watermark and recent history."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.time import LONG_MIN
from viewtide.operators.joins import lookup_join
from viewtide.session import cached
from viewtide.storage.increments import ExpiringTable
from viewtide.storage.results import append_once, declare_result_schema
from viewtide.storage.table import BatchId
from viewtide.streaming.job import StreamJob

_FLAGS = ("is_released", "is_due", "is_evidence")


def publish_with_look_back(
    job: StreamJob,
    rows: DataFrame,
    output: str,
    keys: Sequence[str],
    retention_s: int,
    compute_results: Callable[[DataFrame, DataFrame], DataFrame],
    result_time_s: Column,
) -> StreamJob:
    """Append ``compute_results(due_df, lookup_df)`` per batch, under the date of ``result_time_s``.

    ``rows`` has ``ts_s`` and three flags: ``is_released`` marks rows emitted by the watermark, and
    thus in event-time order; ``is_due`` marks rows that need a result now; ``is_evidence`` marks
    lookup rows needed by results up to ``retention_s`` later. ``compute_results`` receives batch
    DataFrames, with the lookup rows filtered to those matching a due row on ``keys``. Each batch
    writes only its own lookup rows, and a batch with no due rows does not read the history.
    """
    history = ExpiringTable(job.spark, job.state_path("recent"), "ts_s")

    def publish_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        due_df, lookup_df = (
            batch_df.filter(flag).drop(*_FLAGS) for flag in ("is_due", "is_evidence")
        )
        with cached(batch_df):
            # This action also executes a retried batch, which Spark needs to commit its state.
            agg_exprs = (
                F.max(F.when(F.col(flag), F.col("ts_s"))).alias(flag) for flag in _FLAGS
            )
            max_times = batch_df.agg(*agg_exprs).first()
            if history.table.has_applied(batch_id):
                return
            if max_times.is_due is not None:
                due_keys_df = due_df.select(*keys).distinct()
                matched_df = lookup_join(
                    history.table.plus(lookup_df), due_keys_df, keys, "left_semi"
                )
                append_once(
                    compute_results(due_df, matched_df), output, batch_id, result_time_s
                )
            elif batch_id.number == 0:
                declare_result_schema(
                    compute_results(due_df, lookup_df.limit(0)), output
                )
            cutoff_s = None
            if (
                max_times.is_released is not None
                and max_times.is_released - retention_s >= LONG_MIN
            ):
                cutoff_s = max_times.is_released - retention_s
            history.add(lookup_df, batch_id, max_times.is_evidence, cutoff_s)

    return job.each_batch(rows, publish_batch)
