from pathlib import Path

import pytest

from tests.helpers import StreamInputDir, rows, view
from viewtide import cli
from viewtide.sources.tables import (
    CORRECTIONS_SCHEMA,
    CSV_LINES_SCHEMA,
    FEED_SCHEMA,
    TEXT_LINES_SCHEMA,
)
from viewtide.storage.results import read_result


@pytest.fixture
def run(spark, tmp_path, output, checkpoint):
    """Provide a function that runs a CLI command on the input directory and returns its output."""

    def run_command(command: str):
        placeholders = {
            "side": tmp_path / "side",
            "stream": f"--checkpoint {checkpoint} --mode finish",
        }
        path_args = ["--input", str(tmp_path / "input"), "--output", output]
        cli.main([*command.format(**placeholders).split(), *path_args])
        return read_result(spark, output)

    return run_command


@pytest.fixture
def csv_files(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "input", schema=None)
    input_dir.drop("1,7,1,pv,10", "1,8,1,pv,30", "1,8,1,pv,20")
    # The last line is intentionally malformed.
    input_dir.drop("1,9,1,buy,70", "1,9,1,buy")


@pytest.fixture
def actions(spark, tmp_path):
    input_dir = StreamInputDir(spark, tmp_path / "input")
    input_dir.drop(view(7, 10), view(8, 90_000))
    return input_dir


@pytest.fixture
def timed_lines(spark, tmp_path):
    StreamInputDir(spark, tmp_path / "input", TEXT_LINES_SCHEMA).drop(
        (1, 0, "a b"), (2, 59_000_000, "b")
    )


def read_side_table(spark, tmp_path):
    return rows(read_result(spark, str(tmp_path / "side")))


def with_file_names(report):
    return [(Path(path).name, *values) for path, *values in report]


def test_hot_items_can_be_rerun_with_other_options(
    spark, run, csv_files, tmp_path, output
):
    command = "hot-items --quarantine {side} --window 2m --slide 60 --top 1"
    assert rows(run(command)) == [(60_000, 1, 8, 2), (120_000, 1, 8, 2)]
    purchases = [(120_000, 1, 9, 1), (180_000, 1, 9, 1)]
    assert rows(run(f"{command} --behavior buy")) == purchases
    assert read_side_table(spark, tmp_path) == [("file-2", "1,9,1,buy")]
    with pytest.raises(Exception, match="malformed line in file-2"):
        run("hot-items --strict")
    assert rows(spark.read.parquet(output)) == purchases


def test_nanosecond_timestamp_is_quarantined(spark, run, tmp_path):
    line = "1,7,1,pv,1742000000000000000"
    StreamInputDir(spark, tmp_path / "input", schema=None).drop("1,7,1,pv,10", line)
    assert run("hot-items --quarantine {side}").count() == 12
    assert read_side_table(spark, tmp_path) == [("file-1", line)]


def test_reports_are_streamed_and_shown(run, csv_files, output, capsys):
    run("hot-items-report --quarantine {side} --window 1h --slide 1h --top 1 {stream}")
    cli.main(["show", output])
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines[1:3] == [
        "时间: 1970-01-01 01:00:00.0",
        "No0:   商品ID=8   浏览量=2",
    ]


@pytest.mark.parametrize("command", ["load-csv", "ingest-csv {stream}"])
def test_load_quarantines_malformed_lines(spark, run, csv_files, tmp_path, command):
    assert run(command + " --quarantine {side}").count() == 4
    assert read_side_table(spark, tmp_path) == [("file-2", "1,9,1,buy")]


def test_strict_load(spark, run, csv_files, tmp_path):
    assert run("load-csv --strict-report {side}").count() == 3
    report = with_file_names(read_side_table(spark, tmp_path))
    assert report == [("file-1", 3, 0, None, 3), ("file-2", 2, 1, 2, 0)]


def test_strict_load_validates_same_named_files_independently(spark, run, tmp_path):
    Path(tmp_path, "input").mkdir()
    # The second line is intentionally malformed.
    for day, line in enumerate(["1,7,1,pv,10", "1,7,1,pv"]):
        StreamInputDir(spark, tmp_path / "input" / f"day={day}", schema=None).drop(line)
    assert rows(run("load-csv --strict-report {side}").select("ts_s")) == [(10,)]


def test_audit(run, csv_files):
    report = with_file_names(rows(run("audit-csv")))
    assert report == [("file-1", 3, 10, 30, 1, 10), ("file-2", 1, 70, 70, 0, 0)]


def test_backfill_with_and_without_date_range(run, actions):
    second_day_df = run("backfill --window 1h --slide 1h --days 1970-01-02 1970-01-02")
    assert rows(second_day_df) == [(86_400, 93_600_000, 1, 8, 1)]
    assert run("backfill --window 1h --slide 1h").count() == 2


def test_repair_after_late_arriving_view(spark, run, actions, tmp_path):
    run("backfill --window 1h --slide 1h")
    actions.drop(view(7, 20))
    repaired_df = run("repair --window 1h --slide 1h --report {side}")
    assert rows(repaired_df.select("item_id", "view_count")) == [(7, 2), (8, 1)]
    assert [row[-1] for row in read_side_table(spark, tmp_path)] == ["updated", "kept"]


def test_rank_people_excludes_crawlers(spark, run, actions, tmp_path):
    actions.drop(*[view(9, 10, user=2)] * 31)
    assert rows(run("rank-people --crawlers {side}").select("item_id").distinct()) == [
        (7,),
        (8,),
    ]
    assert read_side_table(spark, tmp_path) == [(2, 31)]


def test_reach(run, actions):
    assert rows(run("reach --summaries {side}")) == [
        (1, 0, 1, 1, 1),
        (1, 86_400, 1, 1, 1),
    ]


def test_stream_merges_into_seeded_slot_counts(run, actions):
    run("seed-slot-counts")
    assert rows(run("watch-feed slot-counts {stream}")) == [
        (300_000, 7, 2),
        (90_300_000, 8, 2),
    ]


def test_rank_feed(run, actions, checkpoint):
    ranked_df = run("rank-feed --window 1d --slide 1d --delay 10m {stream}")
    assert rows(ranked_df) == [(86_400_000, 1, 7, 1), (172_800_000, 1, 8, 1)]
    assert "RocksDB" in Path(checkpoint, "main/offsets/0").read_text()


def test_rank_collectors(spark, run, tmp_path):
    StreamInputDir(spark, tmp_path / "input", FEED_SCHEMA).drop(
        (1, 0, "a", *view(7, 10))
    )
    ranked_df = run("rank-collectors --window 1h --slide 1h --idle 1m {stream}")
    assert rows(ranked_df) == [(3_600_000, 1, 7, 1, None)]


def test_archive_commands(spark, run, actions, tmp_path):
    assert run("clean-archive --quarantine {side}-rows --report {side}").count() == 2
    assert read_side_table(spark, tmp_path) == [
        (0, "clean", 1, 1.0),
        (86_400, "clean", 1, 1.0),
    ]
    assert rows(run("category-history")) == [
        (7, 1, 1, 10, None),
        (8, 1, 1, 90_000, None),
    ]
    paths = {name: str(tmp_path / name) for name in ("input", "csv", "unfit")}
    command = "export-csv --input {input} --output {csv} --quarantine {unfit}"
    cli.main(command.format(**paths).split())
    assert [path.read_text() for path in tmp_path.glob("csv/*=0/part-*")] == [
        "1,7,1,pv,10\n"
    ]


def test_load_log_then_apply_corrections(spark, output, tmp_path):
    # The line is intentionally malformed.
    StreamInputDir(spark, tmp_path / "load-log", CSV_LINES_SCHEMA).drop(
        (1, "a", "1;7;1;pv;10")
    )
    StreamInputDir(spark, tmp_path / "reload-log", CORRECTIONS_SCHEMA).drop(
        (1, 1, "1,7,1,pv,10")
    )
    for command in ("load-log", "reload-log"):
        cli.main([command, "--input", str(tmp_path / command), "--output", output])
    assert spark.read.parquet(f"{output}/history").count() == 12


def test_rank_merged(spark, run, actions, tmp_path):
    StreamInputDir(spark, tmp_path / "side").drop(view(7, 20))
    ranked_df = run(
        "rank-merged --other-input {side} --window 2d --slide 2d --top 1 {stream}"
    )
    assert rows(ranked_df) == [(172_800_000, 1, 7, 2)]


def test_watch_feed_and_snapshot(spark, run, actions, output):
    totals = [(7, 1, 10, 10), (8, 1, 90_000, 90_000)]
    assert rows(run("watch-feed item-totals {stream}")) == totals
    cli.main(["snapshot", "--input", output, "--output", f"{output}-plain"])
    assert rows(spark.read.parquet(f"{output}-plain")) == totals


def test_watch_feed_with_watermark_delay(run, actions):
    sessions_df = run("watch-feed sessions --delay 1m {stream}")
    assert rows(sessions_df.select("start_s")) == [(10,), (90_000,)]


@pytest.mark.parametrize(
    "command, expected",
    [
        ("word-count", [("a", 1), ("b", 2)]),
        ("word-count-stream {stream}", [("a", 1), ("b", 2)]),
        ("word-count-stream --top 1 {stream}", [("b", 2)]),
    ],
)
def test_word_counts(run, timed_lines, command, expected):
    assert rows(run(f"{command} --window 1m").select("word", "word_count")) == expected


def test_live_word_count(spark, run, tmp_path):
    StreamInputDir(spark, tmp_path / "input", schema=None).drop("a a")
    assert rows(run("word-count-live --window 1 {stream}").select("rendered")) == [
        ("(a,2)",)
    ]


def test_named_query(spark, run, tmp_path):
    Path(tmp_path, "input").mkdir()
    StreamInputDir(spark, tmp_path / "input" / "user_behavior.parquet").drop(
        view(7, 10), view(7, 11)
    )
    assert rows(run("query keyed_count")) == [(7, 2)]


@pytest.mark.parametrize(
    "options", ["", "--strict --window soon", "--strict --quarantine q"]
)
def test_rejects_invalid_options(run, options):
    with pytest.raises(SystemExit):
        run(f"hot-items {options}")
