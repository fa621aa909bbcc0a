"""Streaming job lifecycle: start, stop, resume and finalize."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewtide.session import (
    get_shuffle_parallelism,
    shuffle_partitions,
    temporary_settings,
)
from viewtide.storage.folders import Location
from viewtide.storage.scratch import scratch_scope
from viewtide.storage.table import BatchId
from viewtide.streaming.clock import with_watermark

# Controls the extra no-data micro-batch that Spark runs only to apply the latest watermark.
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"
DISABLE_NO_DATA_BATCHES = {_NO_DATA_BATCHES_KEY: "false"}
_POLL_INTERVAL_S = 5

_log = logging.getLogger(__name__)


class StreamJob:
    """A group of streaming queries that share a checkpoint directory and run together.

    ``drain`` processes the available input and stops, ``follow`` runs continuously, and ``finish``
    treats the input as complete. A job rebuilt on the same checkpoint resumes from where the
    previous run stopped or failed.
    """

    def __init__(
        self,
        spark: SparkSession,
        checkpoint: str,
        settings: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self._checkpoint = Location(spark, checkpoint)
        self._ended = self._checkpoint / "ended"
        self._settings = {
            _NO_DATA_BATCHES_KEY: "true",
            "spark.sql.shuffle.partitions": str(shuffle_partitions(spark)),
            **(settings or {}),
        }
        self._writers: dict[str, DataStreamWriter] = {}
        self._closing_steps: list[Callable[[], None]] = []
        self.stream_id = self._first_value("stream_id", uuid.uuid4().hex[:12])

    def pin(self, **parameters: object) -> None:
        """Record the parameters that the state depends on, and raise if they differ on resume."""
        current = ", ".join(f"{name}={value}" for name, value in parameters.items())
        if (stored := self._first_value("parameters", current)) != current:
            raise ValueError(
                f"{self._checkpoint.path} was started with {stored}, not {current}"
            )

    def state_path(self, name: str) -> str:
        """Return a path inside the checkpoint for a state table that persists across batches."""
        return (self._checkpoint / name).path

    def timed(self, df: DataFrame, event_time_s: Column, delay_s: int = 0) -> DataFrame:
        """Add a watermark to ``df`` that ``finish`` can advance to close all open windows."""
        signal_dir = self._checkpoint / "end_signal"
        signal_dir.make_folder()

        def signal_end_of_input() -> None:
            if not (signal_dir / "end").exists():
                (signal_dir / "end").write_note("end of input")
            self.catch_up()

        self.on_finish(signal_end_of_input)
        return with_watermark(
            df, event_time_s, delay_s, self.spark.readStream.text(signal_dir.path)
        )

    def append(
        self,
        df: DataFrame,
        output: str,
        name: str = "main",
        partition_by: Sequence[str] = (),
    ) -> StreamJob:
        """Append ``df`` to a Parquet directory using Spark's exactly-once file sink."""
        writer = df.writeStream.format("parquet").option("path", output)
        self._writers[name] = writer.partitionBy(*partition_by)
        return self

    def each_batch(
        self,
        df: DataFrame,
        sink: Callable[[DataFrame, BatchId], None],
        mode: str = "append",
    ) -> StreamJob:
        """Pass each micro-batch to ``sink``, which must handle a retry of the last batch."""

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            with scratch_scope():
                sink(batch_df, BatchId(self.stream_id, batch_number))

        self._writers["main"] = df.writeStream.outputMode(mode).foreachBatch(
            process_batch
        )
        return self

    def on_finish(self, step: Callable[[], None]) -> StreamJob:
        """Register a callback that flushes pending results on finish. It must be idempotent."""
        self._closing_steps.append(step)
        return self

    def sized_for_replay(self) -> StreamJob:
        """Use one state partition per core, which suits replay batches.

        Every batch commits every partition, and a replay never scales out to a larger cluster.
        """
        self._settings["spark.sql.shuffle.partitions"] = str(
            get_shuffle_parallelism(self.spark)
        )
        return self

    def drain(self) -> None:
        """Process all available input, then stop. Open windows remain in the checkpoint."""
        self._require_open()
        self.catch_up()

    def follow(self, interval_s: float = 1) -> None:
        """Poll for new input every ``interval_s`` seconds until stopped."""
        self._require_open()
        self._run(
            self._settings, processingTime=f"{int(interval_s * 1000)} milliseconds"
        )

    def finish(self) -> None:
        """Process all available input and flush pending results.

        This is irreversible: calling it again only completes an interrupted finish.
        """
        if self._ended.exists():
            _log.warning(
                "%s has already ended; newer input is not counted",
                self._checkpoint.path,
            )
        else:
            self._run(self._settings | DISABLE_NO_DATA_BATCHES, availableNow=True)
            self._ended.write_note("")
        for step in self._closing_steps:
            step()

    def catch_up(self) -> None:
        """Like ``drain``, but for finish callbacks, which run after input is marked complete."""
        self._run(self._settings, availableNow=True)

    def _first_value(self, name: str, value: str) -> str:
        """Return the checkpointed value for ``name``, storing ``value`` on the first run."""
        metadata_file = self._checkpoint / name
        if not metadata_file.exists():
            metadata_file.write_note(value)
        return metadata_file.read_note()

    def _require_open(self) -> None:
        if self._ended.exists():
            raise RuntimeError(
                f"{self._checkpoint.path} has ended; start on a new checkpoint"
            )

    def _run(self, settings: Mapping[str, str], **trigger: bool | str) -> None:
        queries = []
        try:
            with temporary_settings(self.spark, settings):
                for name, writer in self._writers.items():
                    checkpoint = self.state_path(name)
                    queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
            # Poll round-robin so that a failure in any query surfaces while the others still run.
            logged_batch_ids, all_terminated = [-1] * len(queries), False
            while not all_terminated:
                all_terminated = all(
                    [query.awaitTermination(_POLL_INTERVAL_S) for query in queries]
                )
                logged_batch_ids = list(map(_log_late_rows, queries, logged_batch_ids))
        finally:
            for query in queries:
                query.stop()


def _log_late_rows(query: StreamingQuery, last_batch_id: int) -> int:
    """Log rows dropped by the watermark since ``last_batch_id``; return the latest batch ID."""
    for progress in query.recentProgress:
        if progress.batchId > last_batch_id and progress.numInputRows:
            last_batch_id = progress.batchId
            if dropped_count := sum(
                op.numRowsDroppedByWatermark for op in progress.stateOperators
            ):
                _log.warning(
                    "batch %d: %d updates came after their time",
                    last_batch_id,
                    dropped_count,
                )
    return last_batch_id
