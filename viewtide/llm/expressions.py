"""Column expressions shared across operators."""

from __future__ import annotations

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def matches(text: Column | str, pattern: str) -> Column:
    """Return all matches of ``pattern`` in order, or an empty array if ``text`` is null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def to_code_points(text: Column | str) -> Column:
    """Convert text to an array of integer code points."""
    return F.transform(
        F.slice(F.split(text, ""), 1, F.length(text)), lambda char: F.ascii(char)
    )


def encode_fixed_width(text: Column | str) -> Column:
    """Encode text as UTF-32, whose four bytes per code point allow random access."""
    return F.encode(text, "UTF-32")


def slice_fixed_width(encoded: Column, start: Column, length: Column | int) -> Column:
    """Return the bytes of ``length`` code points from the zero-based index ``start``."""
    return F.substring(encoded, 4 * start + 1, 4 * length)


def decode_fixed_width(encoded: Column) -> Column:
    """Decode UTF-32. The decoder strips a leading BOM, so prepend one to keep any in the text."""
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), encoded), "UTF-32")


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def bit_mask(position: Column) -> Column:
    """Return a long with only the bit at ``position`` modulo 64 set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas.
    """
    return F.transform(F.array(value), body)[0]
