"""Scratch space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewtide.session import is_local
from viewtide.storage.folders import UniqueFolder, Location

_scope: ContextVar[list[UniqueFolder]] = ContextVar("scratch_scope")


def scratch_folder(spark: SparkSession, prefix: str) -> UniqueFolder:
    """Return a new scratch directory accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    folder = UniqueFolder(Location(spark, _get_scratch_root(spark)), prefix)
    folder.discard_on_exit()
    _scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so long-running jobs do not leak them."""
    folders: list[UniqueFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.discard()


def scratch_paths(spark: SparkSession, *names: str) -> list[str]:
    """Return one unused path per name, all inside a new scratch directory."""
    folder = scratch_folder(spark, "job")
    return [f"{folder.path}/{name}" for name in names]


class Materialized:
    """A DataFrame computed once and written to scratch space.

    This truncates its lineage and, unlike caching, survives executor loss. ``count`` and any named
    aggregates are collected as observed metrics during the write, without an extra pass.
    """

    def __init__(self, rows: DataFrame, **aggregates: Column) -> None:
        spark = rows.sparkSession
        self._folder = scratch_folder(spark, "rows")
        observation = Observation()
        metric_cols = [aggregate.alias(name) for name, aggregate in aggregates.items()]
        observed_df = rows.observe(
            observation, F.count("*").alias("count"), *metric_cols
        )
        observed_df.write.mode("append").parquet(self._folder.path)
        self.totals = observation.get
        self.count: int = self.totals["count"]
        self.rows: DataFrame = spark.read.schema(rows.schema).parquet(self._folder.path)

    def discard(self) -> None:
        """Delete the scratch files early. ``rows`` cannot be read afterwards."""
        self._folder.discard()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewtide-"))
    return sc.getCheckpointDir()
