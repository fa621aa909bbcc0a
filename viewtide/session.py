"""Spark session helpers."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Capturing the Python call site of every column expression costs more than many small queries do.
_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_settings_lock = threading.RLock()


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource and cluster settings usually come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_DEFAULTS, **(settings or {})}).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of partitions used for skewed groups and streaming state.

    This is ``spark.sql.shuffle.partitions``, capped at the number of cores in local mode.
    """
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sc = spark.sparkContext
    return min(configured, sc.defaultParallelism) if is_local(spark) else configured


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of shuffle tasks that run concurrently."""
    return min(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within a ``with`` block, holding a lock to serialize threads."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in reversed(original_settings.items()):
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
