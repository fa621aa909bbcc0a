"""Helpers for vectorized text processing on size-bounded slices of Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Keep slices small: intermediate arrays are tens of times larger than the input text.
SLICE_BYTES = 2**20
_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def slice_by_size(sizes: pa.Array, max_size: int = SLICE_BYTES) -> list[slice]:
    """Split rows into contiguous slices of at most ``max_size``, not counting each first row."""
    slice_ids = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64) // max_size
    offsets = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(offsets) if start < end]


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with about ``slice_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"]), slice_bytes):
            yield batch[row_slice]


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of a text column in an Arrow UDF. Invalid UTF-8 becomes U+FFFD.

    A task holds several off-heap copies of each Arrow batch, so this lowers the session's batch
    size from Spark's 64 MB default unless it is already set.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_KEY, None) is None:
        conf.set(_BATCH_BYTES_KEY, 4 * SLICE_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts), slice_bytes):
                yield func(texts[row_slice])
            # Python workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    return F.arrow_udf(apply, from_arrow_type(return_type))(F.make_valid_utf8(text))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points, with LF after each text, and the texts' offsets."""
    strings = texts.fill_null("").to_pylist()
    points = np.frombuffer("\n".join([*strings, ""]).encode("utf-32-le"), np.uint32)
    return points, sizes_to_offsets([len(string) + 1 for string in strings])


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def struct_array(
    schema: pa.StructType, *columns: np.ndarray | pa.Array | list
) -> pa.StructArray:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(schema))


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
