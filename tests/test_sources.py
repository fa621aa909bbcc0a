from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, log, rows, view
from tests.odd_tables import INVALID_CSV, LINE_WORDS, VALID_CSV
from viewtide.plans.hot_items import rank_hot_items
from viewtide.session import temporary_settings
from viewtide.sources.behavior_csv import (
    FIELDS,
    invalid_lines,
    parse_lines,
    valid_records,
)
from viewtide.sources.files import read_lines, read_numbered_lines, unpack_lines
from viewtide.sources.replay import replay
from viewtide.storage.folders import Location
from viewtide.streaming.job import StreamJob


def make_lines_df(spark, texts):
    return make_df(
        spark, [("a.csv", text) for text in texts], "file_name string, line_text string"
    )


def test_parser_separates_valid_and_invalid_lines(spark):
    lines_df = make_lines_df(spark, [*VALID_CSV, *INVALID_CSV])
    parsed = parse_lines(lines_df).select("line_text", "is_valid", *FIELDS).collect()
    assert {row[0]: row[2:] for row in parsed if row.is_valid} == VALID_CSV
    assert {row[2:] for row in parsed if not row.is_valid} == {(None,) * 5}
    assert rows(invalid_lines(lines_df)) == sorted(
        ("a.csv", text) for text in INVALID_CSV
    )


@pytest.mark.parametrize("bad_line", ["x,2,3,pv,5", "1,2,2147483648,buy,5", ""])
def test_strict_mode_validates_unused_fields_and_filtered_rows(
    spark, tmp_path, bad_line
):
    (tmp_path / "a.csv").write_text(f"1,2,3,pv,5\n{bad_line}\n")
    rankings_df = rank_hot_items(
        valid_records(read_lines(spark, str(tmp_path)), strict=True)
    )
    with pytest.raises(Exception, match=f"malformed line in a.csv: {bad_line}"):
        rankings_df.collect()


def test_lines_round_trip_through_files(spark):
    texts = ["\ufeffmarked", *LINE_WORDS, "\ufeff", *VALID_CSV, *INVALID_CSV]
    result_df = read_lines(spark, unpack_lines(make_lines_df(spark, texts)))
    assert sorted(row.line_text for row in result_df.collect()) == sorted(texts)


def test_line_ids_preserve_order_across_file_splits(spark, tmp_path):
    texts = [f"line {number}" for number in range(500)]
    (tmp_path / "long.txt").write_text("\n".join(texts))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        numbered_df = read_numbered_lines(spark, str(tmp_path))
    assert len(numbered_df.inputFiles()) > 3
    assert [row.line_text for row in numbered_df.orderBy("line_id").collect()] == texts


@pytest.mark.parametrize("can_set_dates", [True, False])
def test_replay_batches_are_ordered_with_skewed_timestamps(
    spark, checkpoint, monkeypatch, can_set_dates
):
    if not can_set_dates:
        monkeypatch.setattr(
            Location, "set_modified", lambda file, _: Path(file.path).touch()
        )
    events_df = log(spark, [view(1, ts_s) for ts_s in [*range(-20, 20), *[7] * 200]])
    batch_stats = []

    def record_batch_stats(batch_df, _):
        batch_stats.append(
            batch_df.agg(F.min("ts_s"), F.max("ts_s"), F.count("*")).first()
        )

    stream = replay(events_df.repartition(12), ["ts_s"])
    StreamJob(spark, checkpoint).each_batch(stream, record_batch_stats).drain()
    bounds = [
        ts_s for min_ts_s, max_ts_s, _ in batch_stats for ts_s in (min_ts_s, max_ts_s)
    ]
    assert len(batch_stats) == 3
    assert bounds == sorted(bounds)
    assert sum(count for *_, count in batch_stats) == 240
