"""Streaming word count jobs over text lines."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.operators.ranking import top_n
from viewtide.operators.windows import Windows, last_second
from viewtide.plans.words import (
    FORMAT_WORD_COUNT_SQL,
    WORD_WINDOW_S,
    line_words,
    with_formatted_counts,
)
from viewtide.sources import tables
from viewtide.storage.results import append_once
from viewtide.storage.table import BatchId
from viewtide.streaming.clock import count_closed_windows, with_watermark
from viewtide.streaming.job import StreamJob
from viewtide.streaming.reprocess import reprocess


def word_count_job(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    size_s: int = WORD_WINDOW_S,
    delay_s: int = 0,
) -> StreamJob:
    """Append word counts for each event-time window on ``arrival_time`` as it closes."""
    job = StreamJob(lines.sparkSession, checkpoint)
    return job.append(
        with_formatted_counts(_closed_word_counts(job, lines, size_s, delay_s)), output
    )


def top_words_job(
    lines: DataFrame,
    output: str,
    checkpoint: str,
    size_s: int = WORD_WINDOW_S,
    top: int = 3,
    delay_s: int = 0,
) -> StreamJob:
    """Append the most frequent non-empty words of each window as it closes."""

    def write_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        word_counts = batch_df.filter(F.col("word") != "")
        top_words = top_n(word_counts, ["window_end_ms"], "word_count", "word", top)
        append_once(top_words, output, batch_id, last_second("window_end_ms"))

    job = StreamJob(lines.sparkSession, checkpoint)
    return job.each_batch(_closed_word_counts(job, lines, size_s, delay_s), write_batch)


def live_word_count_job(
    lines: DataFrame, output: str, checkpoint: str, size_s: int = WORD_WINDOW_S
) -> StreamJob:
    """Append word counts per processing-time window, for lines without a timestamp.

    The watermark only advances when rows arrive, so each micro-batch includes one heartbeat row
    with a null word. This closes windows on time even when the input stream is idle.
    """
    spark = lines.sparkSession
    heartbeat = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    words = lines.select(F.explode(line_words()).alias("word")).unionByName(
        heartbeat.select(F.lit(None).cast("string").alias("word"))
    )
    watermarked = with_watermark(words, F.unix_seconds(F.current_timestamp()))
    counts = count_closed_windows(
        watermarked, "word", Windows.tumbling(size_s), "word_count"
    )
    job = StreamJob(spark, checkpoint).append(with_formatted_counts(counts), output)
    job.pin(size_s=size_s)

    def wait_for_window_close() -> None:
        time.sleep(size_s - time.time() % size_s)
        job.catch_up()

    return job.on_finish(wait_for_window_close)


def _closed_word_counts(
    job: StreamJob, lines: DataFrame, size_s: int, delay_s: int
) -> DataFrame:
    job.pin(size_s=size_s)
    words = lines.select("arrival_time", F.explode_outer(line_words()).alias("word"))
    watermarked = job.timed(words, F.unix_seconds("arrival_time"), delay_s)
    return count_closed_windows(
        watermarked, "word", Windows.tumbling(size_s), "word_count"
    )


@query
def windowed_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the text lines as a stream, with a job restart, and count words per five-second window."""
    lines = tables.text_lines(spark, data_dir)
    return reprocess(lines, ["arrival_time"], word_count_job, restart=True)


WINDOWED_WORD_COUNT_STREAM_SQL = FORMAT_WORD_COUNT_SQL


@query
def top_words_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent words in each five-second window of the text stream."""
    return reprocess(
        tables.text_lines(spark, data_dir), ["arrival_time"], top_words_job
    )


_NON_EMPTY_COUNTS = f"(FROM {sql.word_counts()} WHERE word <> '')"
TOP_WORDS_STREAM_SQL = f"FROM {sql.top(_NON_EMPTY_COUNTS, 'word_count DESC, word')}"


@query
def windowed_word_count_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in plain text files per processing-time window, then sum the output by word.

    ``window_count``, the number of windows that contain a word, depends on timing.
    """
    lines = tables.text_lines(spark, data_dir)
    windowed_counts = reprocess(lines, ["line_id"], live_word_count_job, as_text=True)
    return windowed_counts.groupBy("word").agg(
        F.sum("word_count").alias("word_count"), F.count("*").alias("window_count")
    )
