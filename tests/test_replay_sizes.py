"""Tests that a replay's in-flight data is bounded by the core count, not the input size."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import log, view
from viewtide import session
from viewtide.sources import replay
from viewtide.streaming import hot_items
from viewtide.streaming.job import StreamJob
from viewtide.streaming.reprocess import reprocess


def test_replay_batch_size_does_not_grow_with_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(session, "is_local", lambda spark: False)
    cores = spark.sparkContext.defaultParallelism
    batch_sizes = []
    partition_counts = set()

    def record_batch_stats(batch_df, _):
        batch_sizes.append(batch_df.count())
        partition_counts.add(session.shuffle_partitions(batch_df.sparkSession))

    def build_job(stream, output, checkpoint):
        spark.range(0).write.parquet(output)
        return StreamJob(spark, checkpoint).each_batch(stream, record_batch_stats)

    events_df = spark.range(cores * 1_250_000).select(F.col("id").alias("ts_s"))
    with session.temporary_settings(
        spark, {"spark.sql.shuffle.partitions": str(5 * cores)}
    ):
        reprocess(events_df, ["ts_s"], build_job)
    assert sum(batch_sizes) == cores * 1_250_000
    assert max(batch_sizes) < cores * 330_000
    assert partition_counts == {cores}


@pytest.mark.parametrize("feed_times", [range(0, 600, 6), range(450, 550), range(0)])
def test_archive_event_time_lag_behind_feed_is_bounded(
    spark, tmp_path, monkeypatch, feed_times
):
    monkeypatch.setattr(replay, "_BATCH_ROWS_PER_CORE", 34)
    timestamps_by_table = {"user_behavior": range(600), "behavior_feed": feed_times}
    batches = []
    for item, (table, timestamps) in enumerate(timestamps_by_table.items()):
        events_df = log(spark, [view(item, ts_s) for ts_s in timestamps])
        events_df.write.parquet(f"{tmp_path}/{table}.parquet")

    def build_recording_job(streams, output, checkpoint):
        spark.range(0).write.parquet(output)
        archive_df, feed_df = (stream.select("item_id", "ts_s") for stream in streams)
        job = StreamJob(spark, checkpoint)
        return job.each_batch(
            archive_df.union(feed_df), lambda df, _: batches.append(df.collect())
        )

    monkeypatch.setattr(hot_items, "merged_sources_job", build_recording_job)
    hot_items.hot_items_merged_sources_stream(spark, str(tmp_path))
    delivered, archive_lags = [[], []], []
    for batch in batches:
        for item, ts_s in sorted(batch):
            delivered[item].append(ts_s)
        archive_lags.append(max(delivered[1], default=0) - max(delivered[0]))
    assert delivered == [
        list(timestamps) for timestamps in timestamps_by_table.values()
    ]
    assert max(archive_lags) <= 110
