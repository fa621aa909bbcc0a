"""Command-line interface. Run with ``python -m viewtide COMMAND`` or through spark-submit."""

from __future__ import annotations

import argparse
import re
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from viewtide.catalog import named_queries
from viewtide.functions.time import DAY_S, HOUR_S, MINUTE_S
from viewtide.operators.actions import VIEW
from viewtide.operators.windows import SLIDING_HOUR, Windows
from viewtide.plans.archive import (
    build_category_history,
    clean_archive,
    export_for_replay,
)
from viewtide.plans.csv_loads import (
    audit_time_order,
    load_clean_files,
    load_with_quarantine,
)
from viewtide.plans.estimates import estimate_cumulative_reach, update_viewer_sketches
from viewtide.plans.history import RankingHistory
from viewtide.plans.hot_items import DEFAULT_TOP_N, write_hot_items
from viewtide.plans.leaderboards import rank_without_crawlers
from viewtide.plans.reload import CorrectableLog
from viewtide.plans.words import WORD_WINDOW_S, word_counts
from viewtide.session import build_session, temporary_settings
from viewtide.sources.files import (
    read_lines,
    read_numbered_lines,
    stream_lines,
    stream_parquet,
)
from viewtide.sources.splits import read_in_small_splits
from viewtide.sources.tables import FEED_SCHEMA, TEXT_LINES_SCHEMA
from viewtide.storage.results import read_result, write_table
from viewtide.streaming import hot_items, purchases, sessions, surges, upserts, words
from viewtide.streaming.idle_sources import IDLE_TIMEOUT_S, idle_sources_job
from viewtide.streaming.ingest import ingest_job
from viewtide.streaming.job import StreamJob
from viewtide.streaming.leaderboard import RankingConfig
from viewtide.streaming.repair import repair_rankings

Command = argparse.ArgumentParser
Options = argparse.Namespace
Runner = Callable[[SparkSession, Options], None]

_QUARANTINE_HELP = "folder in which to set invalid lines aside"
_SECONDS_PER_UNIT = {"": 1, "s": 1, "m": MINUTE_S, "h": HOUR_S, "d": DAY_S}
# Maximum files per micro-batch. Bounds batch size when catching up on a first start or restart.
_MAX_FILES = 1_000
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_PROVIDER_PACKAGE = "org.apache.spark.sql.execution.streaming.state"
# RocksDB keeps state off-heap, and changelog checkpointing writes only each batch's changes.
_STATE_STORES = {
    "rocksdb": {
        f"{_STATE_STORE_PREFIX}.providerClass": f"{_PROVIDER_PACKAGE}.RocksDBStateStoreProvider",
        f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    },
    "session": {},
}

# Ranking jobs for a stream of typed actions.
_RANKING_JOBS = {
    "event-time": hot_items.hot_items_job,
    "arrival-time": hot_items.arrival_time_job,
    "deduplicated": hot_items.deduplicated_job,
    "early-results": hot_items.early_results_job,
}
# Other jobs on the action stream that emit results as the watermark advances.
_WATERMARKED_JOBS = {
    "abandoned-carts": purchases.abandoned_carts_job,
    "sessions": sessions.sessions_job,
    "surge-alerts": surges.surge_alerts_job,
    "view-to-buy": purchases.view_to_buy_job,
    "window-counts": hot_items.closed_counts_job,
}
# Jobs that upsert the stream into a table. They accept late rows, so need no watermark delay.
_UPSERT_JOBS = {
    "category-leaders": upserts.current_leaderboard_job,
    "item-totals": upserts.item_totals_job,
    "slot-counts": upserts.slot_counts_job,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    options.run(build_session(f"viewtide {options.command}"), options)


def duration(text: str) -> int:
    """Parse a duration such as ``300``, ``5m``, ``1h`` or ``1d`` into seconds."""
    match = re.fullmatch(r"([0-9]+)([smhd]?)", text)
    if not match:
        raise ValueError(text)
    return int(match[1]) * _SECONDS_PER_UNIT[match[2]]


def day(text: str) -> int:
    """Parse an ISO date such as ``2025-03-14`` into epoch seconds at UTC midnight."""
    return (date.fromisoformat(text) - date(1970, 1, 1)).days * DAY_S


def _hot_items(spark: SparkSession, options: Options) -> None:
    """Rank the items in a batch of behavior CSV files and overwrite the result table."""
    paths = options.input, options.output, options.quarantine
    write_hot_items(spark, *paths, _windows(options), options.top, options.behavior)


def _hot_items_report(spark: SparkSession, options: Options) -> None:
    """Stream behavior CSV files and append a text report per window."""
    lines = stream_lines(spark, options.input, options.max_files)
    paths = options.output, options.checkpoint, options.quarantine
    _run(hot_items.report_job(lines, *paths, _ranking(options)), options)


def _rank_feed(spark: SparkSession, options: Options) -> None:
    """Stream Parquet files of actions and append a ranking per window."""
    feed = stream_parquet(spark, options.input, FEED_SCHEMA, options.max_files)
    job = _RANKING_JOBS[options.by](
        feed, options.output, options.checkpoint, _ranking(options)
    )
    _run(job, options)


def _rank_guarded(spark: SparkSession, options: Options) -> None:
    """Like "rank-feed", but quarantine rows whose event time is too far ahead of arrival time."""
    feed = stream_parquet(spark, options.input, FEED_SCHEMA, options.max_files)
    paths = options.output, options.checkpoint, options.quarantine
    _run(
        hot_items.build_clock_skew_guarded_job(
            feed, *paths, _ranking(options), options.max_ahead
        ),
        options,
    )


def _rank_merged(spark: SparkSession, options: Options) -> None:
    """Rank the union of several action streams, using the watermark of the slowest."""
    input_dirs = [options.input, *options.other_input]
    feeds = [
        stream_parquet(spark, path, FEED_SCHEMA, options.max_files)
        for path in input_dirs
    ]
    job = hot_items.merged_sources_job(
        feeds, options.output, options.checkpoint, _ranking(options)
    )
    _run(job, options)


def _rank_collectors(spark: SparkSession, options: Options) -> None:
    """Rank a feed from several collectors without waiting for idle ones."""
    feed = stream_parquet(spark, options.input, FEED_SCHEMA, options.max_files)
    settings = _windows(options), options.top, options.idle, options.missed
    _run(idle_sources_job(feed, options.output, options.checkpoint, *settings), options)


def _watch_feed(spark: SparkSession, options: Options) -> None:
    """Stream Parquet files of actions into sessions, alerts, totals or other outputs."""
    feed = stream_parquet(spark, options.input, FEED_SCHEMA, options.max_files)
    job_args = feed, options.output, options.checkpoint
    if options.job in _UPSERT_JOBS:
        _run(_UPSERT_JOBS[options.job](*job_args), options)
    else:
        _run(_WATERMARKED_JOBS[options.job](*job_args, delay_s=options.delay), options)


def _word_count(spark: SparkSession, options: Options) -> None:
    """Count words per window in a table of timestamped lines and overwrite the result table."""
    write_table(
        word_counts(read_result(spark, options.input), options.window), options.output
    )


def _word_count_stream(spark: SparkSession, options: Options) -> None:
    """Stream Parquet files of timestamped lines and append each window's word counts."""
    lines = stream_parquet(spark, options.input, TEXT_LINES_SCHEMA, options.max_files)
    job_args = lines, options.output, options.checkpoint, options.window
    if options.top is None:
        _run(words.word_count_job(*job_args, options.delay), options)
    else:
        _run(words.top_words_job(*job_args, options.top, options.delay), options)


def _word_count_live(spark: SparkSession, options: Options) -> None:
    """Stream plain text files and append word counts per processing-time window."""
    lines = stream_lines(spark, options.input, options.max_files)
    job = words.live_word_count_job(
        lines, options.output, options.checkpoint, options.window
    )
    _run(job, options)


def _load_csv(spark: SparkSession, options: Options) -> None:
    """Load a batch of behavior CSV files into a typed table."""
    if options.quarantine is not None:
        load_with_quarantine(
            read_lines(spark, options.input), options.output, options.quarantine
        )
    else:
        report = load_clean_files(
            read_numbered_lines(spark, options.input), options.output
        )
        write_table(report, options.strict_report)


def _ingest_csv(spark: SparkSession, options: Options) -> None:
    """Stream behavior CSV files into a typed table partitioned by date."""
    lines = stream_lines(spark, options.input, options.max_files)
    _run(
        ingest_job(lines, options.output, options.checkpoint, options.quarantine),
        options,
    )


def _audit_csv(spark: SparkSession, options: Options) -> None:
    """Report how far out of order the timestamps in each behavior CSV file are."""
    write_table(
        audit_time_order(read_numbered_lines(spark, options.input)), options.output
    )


def _load_log(spark: SparkSession, options: Options) -> None:
    """Load a table of numbered CSV lines into record, quarantine and ranking history tables."""
    log = CorrectableLog(spark, options.output, _windows(options), options.top)
    log.load(read_result(spark, options.input))


def _reload_log(spark: SparkSession, options: Options) -> None:
    """Apply a table of corrections to the "load-log" output and print the rebuilt days."""
    log = CorrectableLog(spark, options.output, _windows(options), options.top)
    print("rebuilt day_start_s:", *log.reload(read_result(spark, options.input)))


def _clean_archive(spark: SparkSession, options: Options) -> None:
    """Validate and deduplicate a table of actions, and write a daily data quality report."""
    report = clean_archive(
        read_result(spark, options.input), options.output, options.quarantine
    )
    write_table(report, options.report)


def _export_csv(spark: SparkSession, options: Options) -> None:
    """Export a table of actions as time-ordered behavior CSV, partitioned by day."""
    export_for_replay(
        read_result(spark, options.input), options.output, options.quarantine
    )


def _category_history(spark: SparkSession, options: Options) -> None:
    """Build each item's category history from a table of actions."""
    write_table(
        build_category_history(read_result(spark, options.input)), options.output
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Build the ranking history from a table of actions, or rebuild a date range."""
    history = RankingHistory(spark, options.output, _windows(options), options.top)
    events = read_in_small_splits(read_result(spark, options.input))
    if options.days is None:
        history.build(events)
    else:
        history.rebuild(events, *options.days)


def _repair(spark: SparkSession, options: Options) -> None:
    """Correct a stored ranking history from a table of all actions, including late arrivals."""
    history = RankingHistory(spark, options.output, _windows(options), options.top)
    write_table(history.repair(read_result(spark, options.input)), options.report)


def _repair_missed(spark: SparkSession, options: Options) -> None:
    """Copy the rankings published by "rank-feed", correcting windows that missed late views."""
    input_dirs = options.published, options.missed, options.input
    input_dfs = (read_result(spark, path) for path in input_dirs)
    write_table(
        repair_rankings(*input_dfs, _windows(options), options.top), options.output
    )


def _rank_without_crawlers(spark: SparkSession, options: Options) -> None:
    """Rank items in a table of actions, excluding crawler views, and list the crawlers."""
    events = read_result(spark, options.input)
    rankings = rank_without_crawlers(
        events, options.crawlers, _windows(options), options.top
    )
    write_table(rankings, options.output)


def _reach(spark: SparkSession, options: Options) -> None:
    """Update the stored viewer sketches with new actions and estimate each category's reach."""
    events = read_result(spark, options.input)
    sketches = update_viewer_sketches(events, options.summaries, options.load_id)
    write_table(estimate_cumulative_reach(sketches), options.output)


def _seed_slot_counts(spark: SparkSession, options: Options) -> None:
    """Seed the "watch-feed slot-counts" table with a one-time load of historical actions."""
    upserts.SlotCounts(spark, options.output).start_from(
        read_result(spark, options.input)
    )


def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query on a folder of the standard tables and overwrite the result table."""
    write_table(named_queries()[options.name](spark, options.input), options.output)


def _snapshot(spark: SparkSession, options: Options) -> None:
    """Write a compacted snapshot of a stream's appended or upserted output as plain Parquet."""
    write_table(read_result(spark, options.input).hint("rebalance"), options.output)


def _show(spark: SparkSession, options: Options) -> None:
    """Print the first rows of a result, using their rendered text if available."""
    result_df = read_result(spark, options.path)
    preview_df = result_df.orderBy(*result_df.columns).limit(options.rows)
    text_columns = [
        name for name in ("report", "rendered") if name in preview_df.columns
    ]
    if text_columns:
        for (text,) in preview_df.select(*text_columns).collect():
            print(text)
    else:
        preview_df.show(options.rows, truncate=False)


def _windows(options: Options) -> Windows:
    return Windows(options.window, options.slide)


def _ranking(options: Options) -> RankingConfig:
    return RankingConfig(_windows(options), options.top, options.delay, options.missed)


def _run(job: StreamJob, options: Options) -> None:
    with temporary_settings(job.spark, _STATE_STORES[options.state_store]):
        if options.mode == "follow":
            job.follow(options.interval)
        elif options.mode == "drain":
            job.drain()
        else:
            job.finish()


def _add_path_args(command: Command) -> None:
    command.add_argument("--input", required=True, help="folder to read")
    command.add_argument("--output", required=True, help="folder of the result")


def _add_ranking_args(command: Command) -> None:
    command.add_argument(
        "--window", type=duration, default=SLIDING_HOUR.size_s, help="default 1h"
    )
    command.add_argument(
        "--slide", type=duration, default=SLIDING_HOUR.slide_s, help="default 5m"
    )
    command.add_argument(
        "--top", type=int, default=DEFAULT_TOP_N, help="places per window, default 3"
    )


def _add_tumbling_window_args(command: Command) -> None:
    command.add_argument(
        "--window", type=duration, default=WORD_WINDOW_S, help="default 5s"
    )


def _waiting(command: Command) -> None:
    command.add_argument(
        "--delay", type=duration, default=0, help="wait for late rows, default 0"
    )


def _add_validation_args(command: Command) -> None:
    on_invalid = command.add_mutually_exclusive_group(required=True)
    on_invalid.add_argument("--quarantine", help=_QUARANTINE_HELP)
    on_invalid.add_argument(
        "--strict", action="store_true", help="fail on an invalid line"
    )


def _add_streaming_args(command: Command) -> None:
    command.add_argument(
        "--checkpoint", required=True, help="shared folder for the job's state"
    )
    command.add_argument(
        "--max-files",
        type=int,
        default=_MAX_FILES,
        help="per micro-batch, default %(default)s",
    )
    command.add_argument(
        "--state-store",
        choices=_STATE_STORES,
        default="rocksdb",
        help="keep state in RocksDB (default), or where the session's settings say",
    )
    command.add_argument(
        "--interval", type=duration, default=1, help="between micro-batches"
    )
    command.add_argument(
        "--mode",
        choices=["follow", "drain", "finish"],
        default="follow",
        help="keep running (default), stop when idle, or close all windows and end for good",
    )


def _add_streaming_ranking_args(command: Command) -> None:
    _add_ranking_args(command)
    _add_streaming_args(command)
    command.add_argument(
        "--missed", help="folder for late views, default inside the checkpoint"
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="viewtide")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(
        name: str, run: Runner, *option_groups: Callable[[Command], None]
    ) -> Command:
        command = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for add_options in option_groups:
            add_options(command)
        return command

    command = add_command(
        "hot-items", _hot_items, _add_path_args, _add_ranking_args, _add_validation_args
    )
    command.add_argument(
        "--behavior", default=VIEW, help="the behavior to count, default pv"
    )
    add_command(
        "hot-items-report",
        _hot_items_report,
        _add_path_args,
        _add_streaming_ranking_args,
        _add_validation_args,
        _waiting,
    )
    command = add_command(
        "rank-feed", _rank_feed, _add_path_args, _add_streaming_ranking_args, _waiting
    )
    command.add_argument("--by", choices=_RANKING_JOBS, default="event-time")
    command = add_command(
        "rank-guarded",
        _rank_guarded,
        _add_path_args,
        _add_streaming_ranking_args,
        _waiting,
    )
    command.add_argument(
        "--quarantine", required=True, help="folder of the rows from the future"
    )
    command.add_argument(
        "--max-ahead", type=duration, default=hot_items.MAX_AHEAD_S, help="default 1m"
    )
    command = add_command(
        "rank-merged",
        _rank_merged,
        _add_path_args,
        _add_streaming_ranking_args,
        _waiting,
    )
    command.add_argument(
        "--other-input", nargs="+", required=True, help="further folders to read"
    )
    command = add_command(
        "rank-collectors", _rank_collectors, _add_path_args, _add_streaming_ranking_args
    )
    command.add_argument(
        "--idle", type=duration, default=IDLE_TIMEOUT_S, help="default 10m"
    )
    command = add_command(
        "rank-people", _rank_without_crawlers, _add_path_args, _add_ranking_args
    )
    command.add_argument(
        "--crawlers", required=True, help="folder of the list of crawlers"
    )
    command = add_command("backfill", _backfill, _add_path_args, _add_ranking_args)
    command.add_argument(
        "--days", nargs=2, type=day, metavar=("FIRST", "LAST"), help="UTC dates"
    )
    command = add_command("repair", _repair, _add_path_args, _add_ranking_args)
    command.add_argument(
        "--report", required=True, help="folder of the list of changes"
    )
    command = add_command(
        "repair-missed", _repair_missed, _add_path_args, _add_ranking_args
    )
    command.add_argument(
        "--published", required=True, help="output folder of the live job"
    )
    command.add_argument("--missed", required=True, help="its folder of missed views")

    command = add_command(
        "watch-feed", _watch_feed, _add_path_args, _waiting, _add_streaming_args
    )
    command.add_argument("job", choices=[*_WATERMARKED_JOBS, *_UPSERT_JOBS])
    add_command("seed-slot-counts", _seed_slot_counts, _add_path_args)
    command = add_command("reach", _reach, _add_path_args)
    command.add_argument(
        "--summaries", required=True, help="folder of the daily summaries"
    )
    command.add_argument(
        "--load-id", help="names this load; by default a checksum of its views"
    )

    add_command("word-count", _word_count, _add_path_args, _add_tumbling_window_args)
    command = add_command(
        "word-count-stream",
        _word_count_stream,
        _add_path_args,
        _add_tumbling_window_args,
        _waiting,
        _add_streaming_args,
    )
    command.add_argument(
        "--top", type=int, help="publish only each window's most frequent words"
    )
    add_command(
        "word-count-live",
        _word_count_live,
        _add_path_args,
        _add_tumbling_window_args,
        _add_streaming_args,
    )

    on_invalid = add_command(
        "load-csv", _load_csv, _add_path_args
    ).add_mutually_exclusive_group(required=True)
    on_invalid.add_argument("--quarantine", help=_QUARANTINE_HELP)
    on_invalid.add_argument(
        "--strict-report", help="skip files with an invalid line; report here"
    )
    command = add_command(
        "ingest-csv", _ingest_csv, _add_path_args, _add_streaming_args
    )
    command.add_argument("--quarantine", required=True, help=_QUARANTINE_HELP)
    add_command("audit-csv", _audit_csv, _add_path_args)
    add_command("load-log", _load_log, _add_path_args, _add_ranking_args)
    add_command("reload-log", _reload_log, _add_path_args, _add_ranking_args)

    command = add_command("clean-archive", _clean_archive, _add_path_args)
    command.add_argument("--quarantine", required=True, help="folder of the other rows")
    command.add_argument("--report", required=True, help="folder of the daily report")
    command = add_command("export-csv", _export_csv, _add_path_args)
    command.add_argument(
        "--quarantine", required=True, help="folder of rows that CSV cannot hold"
    )
    add_command("category-history", _category_history, _add_path_args)

    add_command("query", _query, _add_path_args).add_argument(
        "name", choices=named_queries(), metavar="NAME"
    )
    add_command("snapshot", _snapshot, _add_path_args)
    command = add_command("show", _show)
    command.add_argument("path")
    command.add_argument("--rows", type=int, default=20)
    return parser
