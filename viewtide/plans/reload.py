"""Apply corrections to quarantined CSV lines and update the stored rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.functions.time import DAY_S, day_start
from viewtide.operators.actions import VIEW, is_action, item_views
from viewtide.operators.joins import lookup_join
from viewtide.operators.ranking import top_n
from viewtide.operators.windows import SLIDING_HOUR, Windows
from viewtide.plans.history import RankingHistory
from viewtide.plans.hot_items import DEFAULT_TOP_N
from viewtide.sources import tables
from viewtide.sources.behavior_csv import FIELDS, parse_lines, split_lines
from viewtide.storage.results import ResultFolder
from viewtide.storage.scratch import Materialized, scratch_paths, scratch_scope


class CorrectableLog:
    """A behavior log stored under ``base_path`` as ``records``, ``quarantine`` and ``history``.

    Records are partitioned by day, and ``line_id`` is unique across the log. Lines are quarantined
    if they are malformed or their timestamp is out of range for computing a day or window.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        windows: Windows = SLIDING_HOUR,
        top: int = DEFAULT_TOP_N,
    ) -> None:
        self.records = ResultFolder(spark, f"{base_path}/records", "day_start_s")
        self.quarantine = ResultFolder(spark, f"{base_path}/quarantine")
        self.history = RankingHistory(spark, f"{base_path}/history", windows, top)
        self._day = day_start(F.col("ts_s"))
        self._usable = self._day.isNotNull() & (
            ~is_action(VIEW) | windows.can_name(F.col("ts_s"))
        )
        self._reach_s = windows.size_s

    def load(self, lines: DataFrame) -> None:
        """Overwrite all three tables from rows of ``line_id`` and ``line_text``."""
        with split_lines(lines, self._usable, keep=["line_id"]) as (records, rejects):
            self.records.replace(records.select("*", self._day))
            self.quarantine.replace(rejects)
        self.history.build(self.records.read())

    def reload(self, corrections: DataFrame) -> list[int]:
        """Upsert each quarantined line's first valid correction and return the re-ranked days.

        Corrections to other lines are ignored. The quarantine is updated last, so the reload is
        idempotent: a retry completes an interrupted run and is a no-op after a successful one.
        """
        with scratch_scope():
            corrected = Materialized(
                self._first_fixes(corrections), days=F.collect_set("day_start_s")
            )
            if not corrected.count:
                return []
            existing = self._records_of(corrected.totals["days"])
            unchanged = lookup_join(existing, corrected, ["line_id"], "left_anti")
            self.records.replace(
                corrected.rows.unionByName(unchanged), corrected.totals["days"]
            )

            affected_days = self.history.days_holding(item_views(corrected.rows))
            lookback_offsets_s = range(0, self._reach_s + DAY_S, DAY_S)
            source_days = {
                day - offset_s
                for day in affected_days
                for offset_s in lookback_offsets_s
            }
            self.history.rebuild_days(
                self._records_of(sorted(source_days)), affected_days
            )
            remaining_rejects = lookup_join(
                self.quarantine.read(), corrected, ["line_id"], "left_anti"
            )
            self.quarantine.replace(remaining_rejects)
            return affected_days

    def _first_fixes(self, corrections: DataFrame) -> DataFrame:
        quarantined_ids = self.quarantine.read().select("line_id")
        matched_corrections = lookup_join(
            corrections, quarantined_ids, ["line_id"], "left_semi"
        )
        valid_corrections = parse_lines(matched_corrections).filter(
            F.col("is_valid") & self._usable
        )
        first_corrections = top_n(
            valid_corrections, ["line_id"], "is_valid", "correction_id", 1
        )
        return first_corrections.select("line_id", *FIELDS, self._day)

    def _records_of(self, days: list[int]) -> DataFrame:
        return self.records.read().filter(F.col("day_start_s").isin(days))


@query
def quarantine_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV lines, apply corrections, and return the rankings with rebuilt days flagged."""
    behavior_log = CorrectableLog(spark, *scratch_paths(spark, "log"))
    behavior_log.load(tables.behavior_csv(spark, data_dir))
    rebuilt_days = behavior_log.reload(tables.csv_corrections(spark, data_dir))
    return behavior_log.history.table.read().withColumn(
        "day_rebuilt", F.col("day_start_s").isin(rebuilt_days)
    )


_WINDOW_DAY = sql.floor_to("window_end_ms // 1000 - 1", DAY_S)
QUARANTINE_RELOAD_SQL = f"""
    WITH reloaded AS (
        FROM {sql.parsed_lines("csv_corrections", "line_id, correction_id")}
        WHERE is_valid AND line_id IN (SELECT line_id FROM {sql.CSV_LINES} WHERE NOT is_valid)
        QUALIFY correction_id = min(correction_id) OVER (PARTITION BY line_id)
    )
    SELECT {_WINDOW_DAY} AS day_start_s, *,
           {_WINDOW_DAY} IN (SELECT {_WINDOW_DAY} FROM {sql.windowed(sql.views("reloaded"))})
           AS day_rebuilt
    FROM {sql.hot_items(sql.views(f"(FROM {sql.CSV_RECORDS} UNION ALL BY NAME FROM reloaded)"))}"""
