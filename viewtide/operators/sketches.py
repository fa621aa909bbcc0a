"""Fixed-size, mergeable sketches based on Spark's built-in DataSketches aggregates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**13 HyperLogLog registers give a standard error of about 1.2% and use at most 8 KB.
_HLL_PRECISION = 13
# A frequent-items sketch with M hash table entries has a maximum error of 3.5 / M times the row
# count, and a maximum load factor of 0.75.
_ERROR_PER_ENTRY = 3.5
_LOAD_FACTOR = 0.75


def distinct_sketch(value_col: str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return F.hll_sketch_agg(value_col, _HLL_PRECISION)


class FrequentItemsSketch:
    """Frequent-items sketches with a count error of at most ``max_error`` times the row count.

    The true count of an unreported value is at most twice that bound.
    """

    def __init__(self, max_error: float) -> None:
        table_size = 2 ** math.ceil(math.log2(_ERROR_PER_ENTRY / max_error))
        self._capacity = F.lit(int(table_size * _LOAD_FACTOR))

    def sketch(self, value_col: str) -> Column:
        return F.call_function(
            "approx_top_k_accumulate", F.col(value_col), self._capacity
        )

    def merge(self, sketch_col: str) -> Column:
        """Merge sketches. Use a grouping key: Spark's ungrouped merge fails on an empty partition."""
        return F.call_function(
            "approx_top_k_combine", F.col(sketch_col), self._capacity
        )

    @staticmethod
    def most_frequent(sketch: Column, n: int) -> Column:
        """Return up to ``n`` most frequent values as an array of (``item``, ``count``) structs."""
        return F.call_function("approx_top_k_estimate", sketch, F.lit(n))
