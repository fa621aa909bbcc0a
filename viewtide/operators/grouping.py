"""High-cardinality aggregation (nearly one group per row) with bounded task sizes.

A plain ``groupBy`` holds all the groups of a scan split, and then of a shuffle partition, in one
hash table. Spark sizes both by compressed bytes, but an event that compresses to a few bytes takes
hundreds in the hash table. These operators repartition before aggregating and scale the task count
with the input size. The task count affects only load balancing, never the result.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtide.functions.time import LONG_MAX
from viewtide.session import get_shuffle_parallelism, shuffle_partitions

# Target on-disk input size per aggregation task.
INPUT_BYTES_PER_TASK = 4 * 2**20
# Parquet can compress any number of regular rows into that size, so limit the row count as well.
INPUT_ROWS_PER_TASK = 500_000
# Cap the task count to bound the number of shuffle blocks. Beyond it, tasks grow and spill instead.
_MAX_TASKS = 50_000

# An aggregate function that can also merge its own partial results, such as sum, min or max.
Merge = Callable[[str], Column]


def tasks_for(rows: DataFrame) -> int:
    """Estimate the number of tasks needed for ``rows`` without evaluating the DataFrame.

    The estimate uses the byte size of the largest source and the row count of the Parquet inputs.
    """
    spark = rows.sparkSession
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = max(
        sources.apply(i).stats().sizeInBytes() for i in range(sources.size())
    )
    if size_bytes >= LONG_MAX:
        # Spark reports this value when the size of a source is unknown.
        return shuffle_partitions(spark)
    num_tasks = max(
        size_bytes / INPUT_BYTES_PER_TASK,
        _count_parquet_rows(rows) / INPUT_ROWS_PER_TASK,
    )
    return max(get_shuffle_parallelism(spark), min(math.ceil(num_tasks), _MAX_TASKS))


def _count_parquet_rows(rows: DataFrame) -> int:
    """Count the rows in the DataFrame's ``.parquet`` input files without reading any columns."""
    # Spark lists files as escaped URIs, but reads paths as glob patterns.
    paths = [unquote(uri) for uri in rows.inputFiles() if uri.endswith(".parquet")]
    patterns = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    # Skip misnamed or corrupt files here and let the job's own reader handle them.
    reader = rows.sparkSession.read.schema(StructType()).option(
        "ignoreCorruptFiles", True
    )
    return reader.parquet(*patterns).count() if patterns else 0


def spread(
    rows: DataFrame, keys: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, so that grouping by them or a superset needs no further shuffle.

    All rows of a key go to one task, so run ``partial_aggregate`` on raw events first. Pass
    ``num_tasks`` to avoid estimating the input size again.
    """
    return rows.repartition(num_tasks or tasks_for(rows), *keys)


def partial_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    num_tasks: int | None = None,
    **agg_funcs: Merge,
) -> DataFrame:
    """Aggregate to one row per key and input partition.

    Returns the keys, the row count as ``copies`` and the aggregated columns. Salting by input
    partition spreads the rows of a hot key over as many tasks as they came from.
    """
    salted_keys = [*keys, "origin"]
    salted = rows.select(*keys, *agg_funcs, F.spark_partition_id().alias("origin"))
    repartitioned = spread(salted, salted_keys, num_tasks)
    aggs = [fn(name).alias(name) for name, fn in agg_funcs.items()]
    return (
        repartitioned.groupBy(*salted_keys)
        .agg(F.count("*").alias("copies"), *aggs)
        .drop("origin")
    )


def aggregate_by_key(
    rows: DataFrame, keys: Sequence[str], **agg_funcs: Merge
) -> DataFrame:
    """Return one row per key, with the row count as ``copies`` and the aggregated columns."""
    aggs = [fn(name).alias(name) for name, fn in {"copies": F.sum, **agg_funcs}.items()]
    num_tasks = tasks_for(rows)
    return (
        spread(partial_aggregate(rows, keys, num_tasks, **agg_funcs), keys, num_tasks)
        .groupBy(*keys)
        .agg(*aggs)
    )
