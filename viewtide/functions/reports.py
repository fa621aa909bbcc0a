"""Text formatting for rankings and word counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtide.functions.time import floor_div, utc_text

# Line templates for ranking reports. The Chinese labels mean time, item ID and views.
SEPARATOR_LINE = "=" * 41 + "\n"
TIME_LINE = "时间: %s\n"
ITEM_LINE = "No%d:   商品ID=%d   浏览量=%d\n"
# Template for a (word, count) pair.
WORD_COUNT = "(%s,%d)"


def window_time(window_end_ms: Column) -> Column:
    """Format a window's end time as a UTC string for reports."""
    return utc_text(floor_div(window_end_ms, 1000))


def format_ranking_report(window_end_ms: Column, ranked_items: Column) -> Column:
    """Format a window's report from an ordered array of (``item_id``, ``view_count``) structs.

    Ranks in the report are zero-based.
    """
    item_lines = F.transform(
        ranked_items,
        lambda item, rank: F.format_string(
            ITEM_LINE, rank, item.item_id, item.view_count
        ),
    )
    return F.concat(
        F.lit(SEPARATOR_LINE),
        F.format_string(TIME_LINE, window_time(window_end_ms)),
        F.array_join(item_lines, ""),
        F.lit(SEPARATOR_LINE),
    )


def word_count_text(word: Column, count: Column) -> Column:
    return F.format_string(WORD_COUNT, word, count)
