"""Whitespace tokenization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators: space, tab, LF, VT, FF and CR. Other Unicode whitespace does not split words.
SEPARATORS = " \t\n\x0b\f\r"


def split_words(line: Column) -> Column:
    """Split a line on each separator character, preserving case and punctuation.

    Trailing empty tokens are dropped; other empty tokens count as words. An empty line yields one
    empty word, while a line containing only separators yields none.
    """
    trimmed = F.rtrim(line, F.lit(SEPARATORS))
    has_words = (trimmed != "") | (line == "")
    empty_array = F.array().cast("array<string>")
    return F.when(has_words, F.split(trimmed, f"[{SEPARATORS}]")).otherwise(empty_array)
