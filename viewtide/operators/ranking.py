"""Top-N per group, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.operators.grouping import spread, tasks_for
from viewtide.session import shuffle_partitions

# Maximum score thresholds to broadcast: a few megabytes, or about a year of five-minute steps.
MAX_ENTRY_SCORES = 100_000
# Possible score thresholds in descending order. Few rows in any group exceed the highest.
_BARS = [2**power for power in range(16, 0, -1)]
# A group with more candidates than this is first ranked in salt buckets of about this size.
SHARE_CONTENDERS = 100_000
# To estimate group size, sample one in this many of the rows below the lowest threshold.
_TAIL_STEP = 16


def top_n(
    rows: DataFrame, group: Sequence[str], score: str, tiebreaker: str, n: int
) -> DataFrame:
    """Return the ``n`` highest-scoring rows per group, breaking ties by ascending ``tiebreaker``.

    The output has the group columns, a 1-based ``rank``, then the other columns. Each task keeps
    only its local top ``n`` per group before the shuffle. Spark does this automatically up to its
    window group limit threshold; for larger ``n``, hash buckets of each group are ranked first.
    """
    if n < 1:
        raise ValueError("a ranking needs at least one place")

    def rank_and_limit(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(F.desc(score), tiebreaker)
        return df.withColumn("rank", F.row_number().over(window)).filter(
            F.col("rank") <= n
        )

    spark = rows.sparkSession
    candidates = rows
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        candidates = rank_and_limit(
            rows,
            *group,
            F.pmod(F.xxhash64(tiebreaker), F.lit(shuffle_partitions(spark))),
        )
    other_cols = [name for name in rows.columns if name not in group]
    return rank_and_limit(candidates, *group).select(
        *group, F.col("rank").cast("long"), *other_cols
    )


def leaderboard(
    counts: DataFrame,
    n: int,
    score: str = "view_count",
    tiebreaker: str = "item_id",
    group: Sequence[str] = ("window_end_ms",),
    gather: bool = True,
) -> DataFrame:
    """Compute ``top_n`` for counts in a few large groups, such as all items per window.

    Sorting the long tail dominates the cost of ranking, so the tail is filtered out first. A
    group's score threshold is the highest power of two that at least ``n`` of its rows reach.
    Thresholds for the largest groups are broadcast and other groups are ranked unfiltered, so the
    result is always exact. ``counts`` is read twice and should come from a shuffle, cache or files.

    With ``gather``, the remaining candidates are repartitioned by group, salting large groups.
    Otherwise every upstream task would send ``n`` rows per group to the final sort, which would
    grow with the input. ``gather`` is unnecessary when the counts come from a fixed number of
    tasks, as with streaming state.
    """
    candidates = (
        counts.join(
            F.broadcast(_get_score_thresholds(counts, group, score, tiebreaker, n)),
            list(group),
            "left",
        )
        .filter(f"entry_score IS NULL OR {score} >= entry_score")
        .select(
            *counts.columns,
            F.pmod(F.xxhash64(tiebreaker), F.col("shares")).alias("share"),
        )
    )
    if gather:
        candidates = spread(candidates, [*group, "share"], tasks_for(counts))
    return top_n(candidates.drop("share"), group, score, tiebreaker, n)


def _get_score_thresholds(
    counts: DataFrame, group: Sequence[str], score: str, tiebreaker: str, n: int
) -> DataFrame:
    """Return the threshold (``entry_score``) and bucket count (``shares``) of the largest groups.

    Thresholds are exact, or null if none applies. Group sizes are estimated, which affects only
    load balancing, never the result.
    """
    in_head = F.col(score) >= min(_BARS)
    group_size = F.sum(F.when(in_head, 1).otherwise(_TAIL_STEP))
    count_exprs = {
        threshold: f"sum(if({score} >= {threshold}, 1, 0))" for threshold in _BARS
    }
    threshold_cases = " ".join(
        f"WHEN {expr} >= {n} THEN {threshold}"
        for threshold, expr in count_exprs.items()
    )
    count_cases = " ".join(
        f"WHEN {expr} >= {n} THEN {expr}" for expr in count_exprs.values()
    )
    num_buckets = F.ceil(
        F.coalesce(F.expr(f"CASE {count_cases} END"), group_size) / SHARE_CONTENDERS
    )
    return (
        counts.filter(in_head | (F.xxhash64(tiebreaker) % _TAIL_STEP == 0))
        .groupBy(*group)
        .agg(
            F.expr(f"CASE {threshold_cases} END AS entry_score"),
            num_buckets.alias("shares"),
            group_size.alias("size"),
        )
        .orderBy(F.desc("size"))
        .limit(MAX_ENTRY_SCORES)
    )
