"""Result directories compatible with any Parquet reader.

An in-place overwrite deletes the old data before the new data is written. Instead, new files are
written to a hidden staging directory and committed once complete. Replaced files move to a hidden
``_replaced-*`` directory, and other files are untouched. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager, suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtide.functions.time import utc_date
from viewtide.storage.folders import UniqueFolder, Location
from viewtide.storage.increments import IncrementalTable
from viewtide.storage.table import BatchId, Table

EVENT_DATE = "event_date"
_DRAFT, _REPLACED = "_draft", "_replaced"
_SCHEMA, _OUTDATED = "_schema", "_outdated"
_DATA_FILE_PREFIX = "rows-"


class ResultFolder:
    """A result directory, overwritten in full or by values of the integer column ``partition``.

    Opening it for writing completes any commit that a crash interrupted while moving files.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition: str | None = None
    ) -> None:
        self._root = Location(spark, path)
        self._partition = partition
        self._prefix = f"{partition}=" if partition else _DATA_FILE_PREFIX
        for name in _list_pending_commits(self._root):
            self._move_in(name)

    @property
    def partitions(self) -> list[int]:
        names = self._root.names(self._prefix)
        return sorted(int(name.removeprefix(self._prefix)) for name in names)

    def read(self) -> DataFrame:
        return read_result(self._root.spark, self._root.path)

    def replace(
        self, rows: DataFrame, partitions: Collection[int] | None = None
    ) -> None:
        """Overwrite the whole result with ``rows``, or only ``partitions`` if specified."""
        with self.replacement(partitions) as staging_dir:
            # Rebalance to coalesce small partitions into few files and split large ones over tasks.
            partition_cols = [self._partition] if self._partition else []
            output_df = (
                rows.hint("rebalance", *partition_cols) if partition_cols else rows
            )
            output_df.write.mode("append").partitionBy(*partition_cols).parquet(
                staging_dir.path
            )
            (staging_dir / _SCHEMA).write_note(rows.schema.json())

    @contextmanager
    def replacement(
        self, partitions: Collection[int] | None = None
    ) -> Iterator[Location]:
        """Yield a staging directory for Spark to write to, and commit it if the block succeeds."""
        staging_dir = UniqueFolder(self._root, _DRAFT)
        outdated = set(self._root.names(self._prefix))
        try:
            yield staging_dir
            if partitions is not None:
                allowed = {f"{self._prefix}{value}" for value in partitions}
                if unexpected := set(staging_dir.names(self._prefix)) - allowed:
                    raise ValueError(
                        f"rows fall outside the replaced partitions: {sorted(unexpected)}"
                    )
                outdated &= allowed
        except Exception:
            staging_dir.discard()
            raise
        (staging_dir / _OUTDATED).write_note(
            json.dumps([*self._root.names(_SCHEMA), *outdated])
        )
        self._move_in(staging_dir.name)
        staging_dir.discard()

    def _move_in(self, staging_name: str) -> None:
        """Commit staged files. Each step is idempotent; the outdated-file manifest moves last."""
        staging_dir = self._root / staging_name
        backup_dir = self._root / staging_name.replace(_DRAFT, _REPLACED)
        backup_dir.make_folder()
        already_moved = set(backup_dir.names(""))
        for name in json.loads((staging_dir / _OUTDATED).read_note()):
            if name not in already_moved:
                (self._root / name).move_to(backup_dir / name)
        staged_prefix = self._prefix if self._partition else "part-"
        for name in [*staging_dir.names(staged_prefix), *staging_dir.names(_SCHEMA)]:
            (staging_dir / name).move_to(
                self._root / name.replace(staged_prefix, self._prefix)
            )
        (staging_dir / _OUTDATED).move_to(backup_dir / _OUTDATED)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the result at ``path`` with ``rows`` and read it back."""
    folder = ResultFolder(rows.sparkSession, path)
    folder.replace(rows)
    return folder.read()


def append_once(
    rows: DataFrame, output: str, batch_id: BatchId, event_time_s: Column | None = None
) -> None:
    """Idempotently append a micro-batch, partitioned by the UTC date of ``event_time_s``.

    An already written batch is still computed, because streaming state is only committed when the
    batch is evaluated. Rows without a timestamp go to the null date partition.
    """
    root = declare_result_schema(rows, output)
    staging_dir = UniqueFolder(root, _DRAFT)
    dated_df = rows.withColumn(EVENT_DATE, utc_date(F.lit(event_time_s).cast("long")))
    dated_df.write.mode("append").partitionBy(EVENT_DATE).parquet(staging_dir.path)
    for partition in staging_dir.names(EVENT_DATE):
        (root / partition).make_folder()
        with suppress(FileExistsError):
            (staging_dir / partition).move_to(
                root / f"{partition}/batch={batch_id.stream}-{batch_id.number:08d}"
            )
    staging_dir.discard()


def declare_result_schema(rows: DataFrame, output: str) -> Location:
    """Save the schema of ``rows`` if none exists, so ``output`` is readable while still empty."""
    root = Location(rows.sparkSession, output)
    if not (schema_file := root / _SCHEMA).exists():
        schema_file.write_note(rows.schema.json())
    return root


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's output with its saved schema, falling back to a plain Parquet read."""
    root = Location(spark, path)
    if _list_pending_commits(root):
        raise OSError(f"{path} is being replaced; if its job has died, run that again")
    if (schema_file := root / _SCHEMA).exists():
        schema = StructType.fromJson(json.loads(schema_file.read_note())).toNullable()
        return (
            spark.read.schema(schema)
            .parquet(path, pathGlobFilter="*.parquet")
            .to(schema)
        )
    if (table := Table(spark, path)).exists:
        return IncrementalTable(spark, path, **table.notes).read()
    return spark.read.parquet(path)


def _list_pending_commits(root: Location) -> list[str]:
    return [
        name for name in root.names(_DRAFT) if (root / f"{name}/{_OUTDATED}").exists()
    ]
