"""Check that streaming jobs keep write amplification low across many micro-batches."""

import random

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, connect
from tests.helpers import StreamInputDir, make_action, make_arrow_table
from viewtide.sources.tables import FEED_SCHEMA
from viewtide.storage.results import read_result
from viewtide.storage.table import Table
from viewtide.streaming import purchases, surges, upserts

BATCHES, BATCH_ROWS, BATCH_S = 30, 40, 150
JOBS = {
    upserts.item_totals_job: upserts.ITEM_TOTALS_STREAM_SQL,
    upserts.slot_counts_job: upserts.SLOT_COUNTS_UPSERT_SQL.replace(
        "user_behavior", "behavior_feed WHERE false"
    ),
    upserts.current_leaderboard_job: upserts.CURRENT_LEADERBOARD_STREAM_SQL,
    surges.surge_alerts_job: surges.VIEW_SURGE_ALERTS_STREAM_SQL.replace(
        "user_behavior", "behavior_feed"
    ),
    purchases.view_to_buy_job: purchases.VIEW_TO_BUY_STREAM_SQL,
    purchases.abandoned_carts_job: purchases.ABANDONED_CARTS_STREAM_SQL,
}


@pytest.mark.parametrize("build", JOBS)
def test_stored_rows_are_not_rewritten_by_every_batch(
    spark, tmp_path, output, checkpoint, monkeypatch, build
):
    rng = random.Random(4)
    landing = StreamInputDir(spark, tmp_path / "input", FEED_SCHEMA)
    feed = []
    for start_s in range(0, BATCHES * BATCH_S, BATCH_S):
        for _ in range(BATCH_ROWS):
            item = rng.choice(
                [start_s // 2_000, rng.randrange(30), rng.randrange(5_000)]
            )
            behavior = rng.choice(["pv"] * 6 + ["cart", "buy"])
            ts_s = start_s + rng.randrange(BATCH_S)
            user = rng.randrange(4)
            feed.append(
                (len(feed), 0, "a", *make_action(behavior, item, ts_s, user, item % 3))
            )
        landing.drop(*feed[-BATCH_ROWS:])
    pq.write_table(
        make_arrow_table(feed, FEED_SCHEMA), tmp_path / "behavior_feed.parquet"
    )
    original_put, rows_written = Table.put, []

    def put_and_count(table, df, part, *args, **kwargs):
        original_put(table, df, part, *args, **kwargs)
        rows_written.extend(
            pq.read_metadata(path).num_rows for path in table.read([part]).inputFiles()
        )

    monkeypatch.setattr(Table, "put", put_and_count)
    job = build(landing.stream, output, checkpoint)
    if build is purchases.abandoned_carts_job:
        job.drain()
    else:
        job.finish()

    expected = (
        connect(str(tmp_path), ["behavior_feed"]).sql(JOBS[build]).to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_rows_equal(read_result(spark, output).toArrow(), expected)
    assert 0 < sum(rows_written) < 2 * len(feed)
