"""Readers for the corpus tables, each a Parquet file or directory named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read evaluation items that must be excluded from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read labels for a subset of documents: ``doc_id``, and 0/1 ``quality`` and ``toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chat logs, one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")
