"""Replay a stored table through a streaming job, using scratch output and checkpoint paths."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from viewtide.sources.replay import Replay
from viewtide.storage.results import read_result
from viewtide.storage.scratch import scratch_paths, scratch_scope
from viewtide.streaming.job import StreamJob

# Builds a job from its input stream, output path and checkpoint path.
JobBuilder = Callable[[DataFrame, str, str], StreamJob]


def reprocess(
    df: DataFrame,
    order_by: Sequence[str],
    build_job: JobBuilder,
    *,
    as_text: bool = False,
    restart: bool = False,
    leave_open: bool = False,
) -> DataFrame:
    """Replay ``df`` through a job, sorted ascending by ``order_by``, and return the job's output.

    With ``restart``, the job is stopped partway and resumed from its checkpoint. With
    ``leave_open``, the input is not marked complete, so open windows remain unpublished.
    """
    output, checkpoint = scratch_paths(df.sparkSession, "output", "checkpoint")
    with scratch_scope():
        source = Replay(df, order_by, as_text=as_text)
        if restart:
            source.deliver(0.5)
            build_job(source.stream, output, checkpoint).sized_for_replay().drain()
        source.deliver()
        job = build_job(source.stream, output, checkpoint).sized_for_replay()
        if leave_open:
            job.drain()
        else:
            job.finish()
    return read_result(df.sparkSession, output)
