"""Sliding time window aggregations.

Windows are half-open, ``[end - size, end)``, and end at every multiple of the slide. They are
indexed by ``end / slide``, so a row's windows form a *span* of indices, ``first_window`` to
``last_window``. Late data, early results and partial rebuilds only narrow that span.

Grouping by window directly would duplicate each row once per window (12 times for a one-hour window
with a five-minute slide) and shuffle every copy. Instead, consecutive windows form a *block* with
one counter per window. A row overlaps two blocks, so a sixth as many rows are hashed, shuffled or
held in streaming state. Identical spans are pre-aggregated to reduce skew from hot keys.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtide.functions.time import HOUR_S, LONG_MAX, MINUTE_S, floor_div
from viewtide.operators.grouping import partial_aggregate, spread, tasks_for

# Wider rows would disable Spark's whole-stage code generation.
_MAX_BLOCK_WIDTH = 24
_SPAN_COLUMNS = ("first_window", "last_window")

# A *measure* is a SQL template for a row's contribution to window {window}. This one counts rows.
IN_SPAN = "if(first_window <= {window} AND {window} <= last_window, 1, 0)"


@dataclass(frozen=True)
class Windows:
    """Epoch-aligned windows of ``size_s`` seconds that slide every ``slide_s`` seconds."""

    size_s: int
    slide_s: int

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.size_s:
            raise ValueError("the slide must be positive and no longer than the window")

    @classmethod
    def tumbling(cls, size_s: int) -> Windows:
        return cls(size_s, size_s)

    @property
    def overlap(self) -> int:
        """The maximum number of windows that contain the same timestamp."""
        return -(-self.size_s // self.slide_s)

    @property
    def block_width(self) -> int:
        return min(self.overlap, _MAX_BLOCK_WIDTH)

    @property
    def farthest_s(self) -> int:
        """The largest absolute epoch second whose ``window_end_ms`` values fit in 64 bits."""
        return LONG_MAX // 1000 - self.size_s

    def can_name(self, seconds: Column) -> Column:
        return seconds.between(-self.farthest_s, self.farthest_s)

    def first(self, seconds: Column) -> Column:
        """Return the index of the first window that ends after ``seconds``.

        An out-of-range timestamp (see ``can_name``) fails the job, so no row is silently dropped.
        """
        message = F.format_string(
            "the windows of ts_s %d end beyond 64-bit milliseconds", seconds
        )
        index = floor_div(seconds, self.slide_s) + 1
        return F.when(~self.can_name(seconds), F.raise_error(message)).otherwise(index)

    def last(self, seconds: Column) -> Column:
        """Return the index of the last window that contains ``seconds``."""
        return floor_div(seconds + self.size_s, self.slide_s)

    def end_ms(self, index: Column) -> Column:
        return index * (self.slide_s * 1000)

    def first_end_ms(self, seconds: Column) -> Column:
        """Return the end of the first window containing ``seconds`` (the only one, if tumbling)."""
        return self.end_ms(self.first(seconds))


class NumberedWindows(Windows):
    """Windows that use the index as their end to avoid overflow, for results that omit the end."""

    def can_name(self, seconds: Column) -> Column:
        return F.lit(True)

    def last(self, seconds: Column) -> Column:
        end_offset_s = F.pmod(seconds, F.lit(self.slide_s)) + self.size_s
        return floor_div(seconds, self.slide_s) + floor_div(end_offset_s, self.slide_s)

    def end_ms(self, index: Column) -> Column:
        return index


SLIDING_HOUR = Windows(HOUR_S, 5 * MINUTE_S)
NUMBERED_HOUR = NumberedWindows(HOUR_S, 5 * MINUTE_S)
FIVE_MINUTES = Windows.tumbling(5 * MINUTE_S)


def last_second(end_ms_col: str) -> Column:
    """Return the last epoch second of the window whose end is in column ``end_ms_col``."""
    return floor_div(F.col(end_ms_col), 1000) - 1


def with_window_span(df: DataFrame, windows: Windows) -> DataFrame:
    """Add ``first_window`` and ``last_window``, the range of windows containing ``ts_s``."""
    first = windows.first(F.col("ts_s"))
    last = windows.last(F.col("ts_s"))
    return df.withColumns({"first_window": first, "last_window": last})


def trim_spans_before(spans: DataFrame, min_window: Column) -> DataFrame:
    """Trim each span to start no earlier than index ``min_window``, and drop empty spans.

    A null ``min_window`` leaves the span unchanged.
    """
    trimmed = spans.withColumn("first_window", F.greatest("first_window", min_window))
    return trimmed.filter("first_window <= last_window")


def window_counts(
    events: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    output_col: str = "view_count",
    together: Sequence[str] = (),
) -> DataFrame:
    """Count events per window and key, returning ``window_end_ms``, the keys and ``output_col``."""
    return sum_by_window(
        with_window_span(events, windows),
        keys,
        windows,
        {output_col: IN_SPAN},
        together=together,
    )


def sum_by_window(
    spans: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    measures: Mapping[str, str],
    combined: bool = False,
    together: Sequence[str] = (),
) -> DataFrame:
    """Sum each measure per window and key, keeping rows where the first sum is positive.

    Set ``combined`` if the spans are already pre-aggregated and weighted by ``copies``. Pass a
    subset of the keys as ``together`` to co-locate each window's sums that share those keys.
    """
    num_tasks = tasks_for(spans)
    if not combined:
        measure_tokens = re.findall(r"\w+", " ".join(measures.values()).lower())
        referenced_cols = [
            name for name in spans.columns if name.lower() in measure_tokens
        ]
        spans = partial_aggregate(
            spans,
            list(dict.fromkeys([*keys, *_SPAN_COLUMNS, *referenced_cols])),
            num_tasks,
        )
    sums = [
        block_sums(f"({sql}) * copies", windows).alias(name)
        for name, sql in measures.items()
    ]
    partitioned = spread(
        explode_to_blocks(spans, windows), ["block", *(together or keys)], num_tasks
    )
    blocks = partitioned.groupBy("block", *keys).agg(*sums)
    return explode_blocks_to_windows(blocks, keys, windows, list(measures))


def window_distinct_counts(
    events: DataFrame,
    keys: Sequence[str],
    distinct_col: str,
    windows: Windows,
    output_col: str,
) -> DataFrame:
    """Compute ``view_count`` and an exact distinct count (``output_col``) per window and key.

    Each non-null value of ``distinct_col`` is counted only in windows that its previous span did
    not cover, so the distinct count is a plain sum. This step partitions by value as well as key,
    which spreads a hot key across tasks.
    """
    partition_cols = [*keys, distinct_col]
    spans = spread(
        partial_aggregate(
            with_window_span(events, windows), [*partition_cols, *_SPAN_COLUMNS]
        ),
        partition_cols,
    )
    prev_last_window = F.lag("last_window").over(
        Window.partitionBy(*partition_cols).orderBy(*_SPAN_COLUMNS)
    )
    new_after = F.when(
        F.col(distinct_col).isNotNull(),
        F.greatest(prev_last_window, F.col("first_window") - 1),
    )
    annotated_spans = spans.withColumn("new_after", new_after).withColumnRenamed(
        "copies", "repeats"
    )
    measures = {
        "view_count": f"{IN_SPAN} * repeats",
        output_col: "if(new_after < {window} AND {window} <= last_window, 1, 0)",
    }
    return sum_by_window(annotated_spans, keys, windows, measures)


def explode_to_blocks(spans: DataFrame, windows: Windows) -> DataFrame:
    """Explode each span into one row per overlapping ``block``, identified by its first window."""
    first = F.col("first_window")
    width = F.lit(windows.block_width)
    blocks = F.sequence(first - F.pmod(first, width), "last_window", width)
    return spans.withColumn("block", F.explode(blocks))


def block_sums(measure: str, windows: Windows) -> Column:
    """Build an array aggregate that sums the measure for each window in a block.

    Besides ``{window}``, the measure may use ``{offset}``, the window's position in the block.
    """
    terms = (
        measure.format(window=f"(block + {n})", offset=n)
        for n in range(windows.block_width)
    )
    return F.array(*[F.expr(f"sum({term})") for term in terms])


def explode_blocks_to_windows(
    blocks: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    measure_cols: Sequence[str],
) -> DataFrame:
    """Explode aggregated blocks into one row per window where the first measure is positive."""
    first_col, *other_cols = measure_cols
    offset = F.col("offset")
    return (
        blocks.select(
            "block",
            *keys,
            *other_cols,
            F.posexplode(first_col).alias("offset", first_col),
        )
        .filter(F.col(first_col) > 0)
        .select(
            windows.end_ms(F.col("block") + offset).alias("window_end_ms"),
            *keys,
            first_col,
            *[F.col(name)[offset].alias(name) for name in other_cols],
        )
    )


def explode_spans_to_windows(spans: DataFrame, windows: Windows) -> DataFrame:
    """Explode each span into one row per window. Intended for pre-aggregated rows."""
    window_indices = F.explode(F.sequence("first_window", "last_window"))
    return (
        spans.withColumn("window_end_ms", window_indices)
        .withColumn("window_end_ms", windows.end_ms(F.col("window_end_ms")))
        .drop("first_window", "last_window")
    )
