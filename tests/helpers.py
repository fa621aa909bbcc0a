"""Helpers for building small test inputs and expected results."""

from __future__ import annotations

import os
import time
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtide.operators.windows import SLIDING_HOUR, Windows
from viewtide.sources.files import stream_lines, stream_parquet
from viewtide.sources.tables import BEHAVIOR_SCHEMA


def make_action(
    behavior: str, item: int, second: int, user: int = 1, category: int = 1
) -> tuple:
    return user, item, category, behavior, second


def view(item: int, second: int, user: int = 1, category: int = 1) -> tuple:
    return make_action("pv", item, second, user, category)


def log(spark: SparkSession, actions: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(actions, BEHAVIOR_SCHEMA))


def make_arrow_table(records: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a DDL schema. Timestamps may be epoch microseconds."""
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, r, strict=True)) for r in records], fields
    )


def make_df(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(records, schema))


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts the rows read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def window_ends_ms(second: int, windows: Windows = SLIDING_HOUR) -> list[int]:
    first_end = (second // windows.slide_s + 1) * windows.slide_s
    return [
        end * 1000
        for end in range(first_end, second + windows.size_s + 1, windows.slide_s)
    ]


def count_views(actions: Iterable[tuple], windows: Windows = SLIDING_HOUR) -> Counter:
    """Count views per (window end, item) in plain Python as a reference result."""
    return Counter(
        (end, item)
        for _, item, _, behavior, second in actions
        if behavior == "pv" and None not in (item, second)
        for end in window_ends_ms(second, windows)
    )


def rank_counts(counts: Counter, top_n: int = 3) -> list[tuple]:
    """Return (window end, rank, item, count) for the ``top_n`` items in each window."""
    ranks, ranked = Counter(), []
    for end, neg_count, item in sorted(
        (end, -n, item) for (end, item), n in counts.items()
    ):
        ranks[end] += 1
        if ranks[end] <= top_n:
            ranked.append((end, ranks[end], item, -neg_count))
    return ranked


class StreamInputDir:
    """Streaming source directory that is read one file per micro-batch, in write order."""

    def __init__(
        self, spark: SparkSession, path: Path, schema: str | None = BEHAVIOR_SCHEMA
    ):
        """Create a Parquet source, or a plain text source if ``schema`` is None."""
        path.mkdir()
        self._folder = path
        self._schema = schema
        self._files = 0
        self._first_second = int(time.time())
        if schema is None:
            self.stream = stream_lines(spark, str(path), max_files=1)
        else:
            self.stream = stream_parquet(spark, str(path), schema, max_files=1)

    def drop(self, *records: tuple | str) -> None:
        self._files += 1
        temp_file = self._folder / "_draft"
        if self._schema is None:
            temp_file.write_bytes("".join(f"{line}\n" for line in records).encode())
        else:
            pq.write_table(make_arrow_table(records, self._schema), temp_file)
        os.utime(temp_file, (self._first_second + self._files,) * 2)
        temp_file.rename(self._folder / f"file-{self._files}")
