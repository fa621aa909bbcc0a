"""Window calculations over ordered groups that are too large for one task.

A window function processes each group in a single task. These operators instead range-partition by
the group and order columns into *chunks* of similar size, using sampled boundaries, so a large
group spans many chunks. Each chunk is processed independently, then adjusted by a carry value from
the group's preceding chunks. Only the first group of a chunk can start in an earlier one, so there
is at most one carry per chunk and the carries are safe to broadcast. Sampling affects only load
balancing, never the result.

Group and order columns must not be null.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from viewtide.session import shuffle_partitions

# Each chunk is sorted by one task, so the chunk count grows to keep chunks within about this size.
ROWS_PER_CHUNK = 2_000_000
_SAMPLES_PER_CHUNK = 50
_PRECEDING = (Window.unboundedPreceding, -1)


class RangePartitioner:
    """Range-partitions by ``keys`` into one chunk per task, with boundaries sampled from ``rows``.

    Chunk ``i`` holds the keys above boundary ``i - 1``, up to and including boundary ``i``. Pass
    the row count as ``size`` to avoid counting ``rows``.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], size: int | None = None
    ) -> None:
        key_rows = rows.select(*keys)
        size = size or key_rows.count()
        num_chunks = max(
            shuffle_partitions(rows.sparkSession), math.ceil(size / ROWS_PER_CHUNK)
        )
        sample_size = num_chunks * _SAMPLES_PER_CHUNK
        sample = (
            key_rows.sample(sample_size / max(size, sample_size), seed=0)
            .orderBy(*keys)
            .limit(2 * sample_size)
            .select(F.to_json(F.struct(*keys)))
            .collect()
        )
        quantiles = (
            sample[i * len(sample) // num_chunks][0]
            for i in range(1, num_chunks)
            if sample
        )
        self._cuts = list(dict.fromkeys(quantiles))
        self._tasks = num_chunks
        self._key = F.struct(*keys)
        self._key_type = key_rows.schema

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``chunk``, the number of boundaries below the row's key.

        A binary search finds one bit of the chunk ID per projection, and each projection holds only
        the boundaries for its level. Spark compiles all the projections into the scan's loop.
        """
        chunk_id = F.col("chunk")
        chunked = rows.withColumns({"chunk": F.lit(0), "sort_key": self._key})
        for bit in reversed(range(len(self._cuts).bit_length())):
            level_boundaries = self._array(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
            is_above = F.when(
                F.get(level_boundaries, chunk_id) < F.col("sort_key"), 1
            ).otherwise(0)
            chunked = chunked.withColumn("chunk", chunk_id * 2 + is_above)
        return chunked.drop("sort_key")

    def deal(self, chunked: DataFrame) -> DataFrame:
        """Repartition to one chunk per task. Hash partitioning would distribute chunks unevenly."""
        return chunked.repartitionById(self._tasks, F.col("chunk"))

    def cut_before(self) -> Column:
        """Return the chunk's exclusive lower boundary as a struct, or null for the first chunk."""
        return F.get(self._array(self._cuts), F.col("chunk") - 1)

    def cuts(self, spark: SparkSession) -> DataFrame:
        """Return the distinct boundary keys as a DataFrame."""
        return spark.range(1, numPartitions=1).select(F.inline(self._array(self._cuts)))

    def _array(self, boundaries: Sequence[str]) -> Column:
        return F.from_json(
            F.lit(f"[{','.join(boundaries)}]"), ArrayType(self._key_type)
        )


def with_preceding_max(
    rows: DataFrame,
    value: str,
    order: Sequence[str],
    name: str,
    group: Sequence[str] = (),
    size: int | None = None,
) -> DataFrame:
    """Add the maximum ``value`` over all preceding rows in the group, or null if there is none."""
    chunked = _with_carry(rows, group, order, F.max(value), F.max, size)
    preceding_window = _chunk_window(group, order).rowsBetween(*_PRECEDING)
    preceding_max = F.greatest(F.max(value).over(preceding_window), "carry")
    return chunked.select(*rows.columns, preceding_max.alias(name))


def with_position(
    rows: DataFrame, order: Sequence[str], name: str, group: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group."""
    chunked = _with_carry(rows, group, order, F.count("*"), F.sum)
    row_number = F.row_number().over(_chunk_window(group, order))
    return chunked.select(
        *rows.columns, (row_number + F.coalesce("carry", F.lit(0))).alias(name)
    )


def with_previous(
    rows: DataFrame, order: Sequence[str], group: Sequence[str]
) -> DataFrame:
    """Return the distinct keys of ``rows``, each with its group's preceding key as ``previous``.

    Each boundary is an actual key, so it directly precedes the first key of the next chunk. A key
    frequent enough to overload a chunk is sampled as a boundary, so boundary keys are deduplicated
    before the shuffle.
    """
    keys = [*group, *order]
    partitioner = RangePartitioner(rows, keys)
    lag_key = F.lag(F.struct(*keys)).over(_chunk_window(group, order))
    boundary = partitioner.cut_before()
    previous = F.coalesce(
        lag_key, F.when(boundary.dropFields(*order) == F.struct(*group), boundary)
    )
    boundaries = partitioner.cuts(rows.sparkSession)
    non_boundary_rows = rows.select(*keys).join(
        F.broadcast(boundaries), keys, "left_anti"
    )
    chunked = partitioner.deal(
        partitioner.assign(non_boundary_rows.unionByName(boundaries))
    )
    lagged = chunked.select(*keys, previous.alias("previous"))
    return lagged.filter(~F.col("previous").eqNullSafe(F.struct(*keys)))


def _chunk_window(group: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group, "chunk").orderBy(*order)


def _with_carry(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    chunk_agg: Column,
    merge: Callable[[str], Column],
    size: int | None = None,
) -> DataFrame:
    """Add ``chunk`` and ``carry``, the merged aggregate of the group's preceding chunks."""
    partitioner = RangePartitioner(rows, [*group, *order], size)
    chunked = partitioner.assign(rows)
    # This window processes one row per chunk and group, regardless of group size. Without group
    # columns Spark warns about a single partition, but it holds only those few aggregate rows.
    preceding_chunks = (
        Window.partitionBy(*group).orderBy("chunk").rowsBetween(*_PRECEDING)
    )
    carries = (
        chunked.groupBy("chunk", *group)
        .agg(chunk_agg.alias("summary"))
        .select("chunk", *group, merge("summary").over(preceding_chunks).alias("carry"))
        .filter(F.col("carry").isNotNull())
    )
    return partitioner.deal(chunked).join(
        F.broadcast(carries), ["chunk", *group], "left"
    )
