"""Replay a stored table as a stream, to backfill history with the live streaming code."""

from __future__ import annotations

import math
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.session import get_shuffle_parallelism
from viewtide.sources.files import (
    ONE_FILE_PER_PARTITION,
    stream_lines,
    stream_parquet,
    write_lines,
)
from viewtide.storage.folders import Location
from viewtide.storage.scratch import scratch_folder

_MIN_ROWS_PER_FILE = 5_000
# Approximate maximum rows per core in a micro-batch. Executors hold the state of all their
# partitions at once, so adding partitions does not allow a larger batch.
_BATCH_ROWS_PER_CORE = 250_000
# Beyond this count, files get larger instead, which bounds shuffle and file listing overhead.
_MAX_FILES = 100_000


class _FileBatchFeeder:
    """Moves batches of staged files into the landing folder that a stream monitors."""

    def __init__(
        self, staging: Location, landing: Location, batches: list[list[str]]
    ) -> None:
        self._waiting = staging
        self._landing = landing
        self._batches = batches
        landing.make_folder()
        self._delivered = 0
        self._newest_ms = (int(time.time()) - len(self._batches)) * 1000

    def deliver(self, share: float = 1.0) -> None:
        """Publish batches in order until the fraction ``share`` is visible to the stream."""
        while self._delivered < math.ceil(share * len(self._batches)):
            self._land(self._batches[self._delivered])
            self._delivered += 1

    def _land(self, file_names: Sequence[str]) -> None:
        """Publish a batch with the latest mtime so far, since streams read oldest files first."""
        target_mtime_ms = self._newest_ms + 1000
        mtimes_ms = set()
        for name in file_names:
            destination = self._landing / name
            (self._waiting / name).move_to(destination)
            destination.set_modified(target_mtime_ms)
            mtimes_ms.add(destination.modified_ms())
        if self._delivered and min(mtimes_ms) <= self._newest_ms:
            raise OSError(
                f"cannot order the files in {self._landing.path} by modification time"
            )
        self._newest_ms = max(mtimes_ms)
        if mtimes_ms != {target_mtime_ms}:
            # Object stores set a moved file's mtime from their own clock, at one-second resolution.
            time.sleep(1)


class Replay(_FileBatchFeeder):
    """Stages ``rows`` as files that ``stream`` reads in ascending ``order``.

    Each file holds one range partition, and each micro-batch reads the next few files. Larger
    tables produce more batches, not larger ones. With ``as_text``, the ``line_text`` column is
    written as plain text. The stream receives no data until ``deliver`` is called.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        min_batches: int = 3,
        as_text: bool = False,
    ) -> None:
        spark = rows.sparkSession
        partitioned, _, files_per_batch = _partition_by_range(rows, order, min_batches)
        folder = scratch_folder(spark, "replay")
        staging = folder / "waiting"
        landing = folder / "landing"
        if as_text:
            write_lines(partitioned, staging.path)
        else:
            partitioned.write.options(**ONE_FILE_PER_PARTITION).parquet(staging.path)
        files = sorted(staging.names("part-"), key=_parse_partition_number)
        batches = [
            files[i : i + files_per_batch]
            for i in range(0, len(files), files_per_batch)
        ]
        super().__init__(staging, landing, batches)
        if as_text:
            self.stream = stream_lines(spark, landing.path, files_per_batch)
        else:
            self.stream = stream_parquet(
                spark, landing.path, rows.schema, files_per_batch
            )


def replay(
    rows: DataFrame, order: Sequence[str], min_batches: int = 3, as_text: bool = False
) -> DataFrame:
    """Replay all of ``rows`` as a stream of micro-batches in ascending ``order``."""
    source = Replay(rows, order, min_batches, as_text)
    source.deliver()
    return source.stream


def replay_pair(
    lagging_df: DataFrame,
    leading_df: DataFrame,
    order: Sequence[str],
    min_batches: int = 3,
) -> list[DataFrame]:
    """Replay two tables as streams in ascending ``order``; ``leading_df`` ends one batch earlier.

    A job buffers in state whatever one source delivers ahead of the other. Both tables therefore
    share the same range boundaries, so the lead grows to only one batch, regardless of their sizes
    and time spans. Columns with the same name must have the same type.
    """
    spark = lagging_df.sparkSession
    sources = [lagging_df, leading_df]
    first_df, second_df = (
        df.withColumn("replayed", F.lit(i)) for i, df in enumerate(sources)
    )
    combined = first_df.unionByName(second_df, allowMissingColumns=True)
    partitioned, num_batches, files_per_batch = _partition_by_range(
        combined, order, max(min_batches, 2)
    )
    folder = scratch_folder(spark, "replay")
    writer = partitioned.write.options(**ONE_FILE_PER_PARTITION).partitionBy("replayed")
    writer.parquet((folder / "waiting").path)
    streams = []
    for i, df in enumerate(sources):
        staging = folder / f"waiting/replayed={i}"
        landing = folder / f"landing-{i}"
        batches = _split_into_equal_batches(
            staging, num_batches * files_per_batch, num_batches - i
        )
        _FileBatchFeeder(staging, landing, batches).deliver()
        streams.append(stream_parquet(spark, landing.path, df.schema, len(batches[0])))
    return streams


def _partition_by_range(
    rows: DataFrame, order: Sequence[str], min_batches: int
) -> tuple[DataFrame, int, int]:
    """Return ``rows`` range-partitioned by ``order``, the batch count, and the files per batch."""
    row_count = rows.count()
    parallelism = get_shuffle_parallelism(rows.sparkSession)
    num_batches = max(
        min_batches, math.ceil(row_count / (parallelism * _BATCH_ROWS_PER_CORE))
    )
    files_per_batch = min(
        parallelism, min(row_count // _MIN_ROWS_PER_FILE, _MAX_FILES) // num_batches + 1
    )
    # The input partition id breaks ties, so rows with equal keys can span several files.
    partitioned = (
        rows.withColumn("origin", F.spark_partition_id())
        .repartitionByRange(num_batches * files_per_batch, *order, "origin")
        .drop("origin")
    )
    return partitioned, num_batches, files_per_batch


def _parse_partition_number(name: str) -> int:
    return int(name.split("-")[1])


def _split_into_equal_batches(
    staging: Location, num_partitions: int, num_batches: int
) -> list[list[str]]:
    """Group staged files into ``num_batches`` batches covering equal shares of the partitions.

    A stream reads a fixed number of files per trigger, so batches are padded with empty files.
    """
    batches: list[list[str]] = [[] for _ in range(num_batches)]
    for name in staging.names("part-"):
        batches[_parse_partition_number(name) * num_batches // num_partitions].append(
            name
        )
    files_per_batch = max(1, *map(len, batches))
    for batch_index, file_names in enumerate(batches):
        while len(file_names) < files_per_batch:
            file_names.append(f"gap-{batch_index}-{len(file_names)}")
            (staging / file_names[-1]).write_note("")
    return batches
