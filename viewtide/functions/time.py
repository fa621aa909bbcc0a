"""Epoch time arithmetic, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_S = 60
HOUR_S = 3_600
DAY_S = 86_400
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1

# Inclusive bounds of Spark's supported date range (years 1 to 9999), in epoch seconds.
_DATE_RANGE_S = (-62_135_596_800, 253_402_300_799)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def floor_to(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step``, returning null on 64-bit overflow."""
    return F.try_subtract(value, F.pmod(value, F.lit(step)))


def day_start(seconds: Column) -> Column:
    """Round epoch ``seconds`` down to UTC midnight, aliased as ``day_start_s``."""
    return floor_to(seconds, DAY_S).alias("day_start_s")


def ntz_to_epoch_seconds(timestamp_ntz: Column) -> Column:
    """Convert a timestamp without time zone, interpreted as UTC, to whole epoch seconds."""
    since_epoch = timestamp_ntz - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.floor(since_epoch.cast("decimal(20, 6)")).cast("long")


def event_time(seconds: Column) -> Column:
    """Convert epoch ``seconds`` to a timestamp, or null if outside the supported date range."""
    return F.when(seconds.between(*_DATE_RANGE_S), F.timestamp_seconds(seconds))


def utc_date(seconds: Column) -> Column:
    """Convert epoch ``seconds`` to a UTC date, or null if outside the supported date range."""
    return F.when(seconds.between(*_DATE_RANGE_S), _epoch_seconds_to_date(seconds))


def utc_text(seconds: Column) -> Column:
    """Format epoch ``seconds`` as a UTC string, such as ``2025-03-14 01:05:00.0``."""
    second_of_day = F.pmod(seconds, F.lit(DAY_S))
    return F.format_string(
        "%s %02d:%02d:%02d.0",
        _epoch_seconds_to_date(seconds).cast("string"),
        floor_div(second_of_day, HOUR_S),
        floor_div(second_of_day % HOUR_S, MINUTE_S),
        second_of_day % MINUTE_S,
    )


def _epoch_seconds_to_date(seconds: Column) -> Column:
    return F.date_from_unix_date(floor_div(seconds, DAY_S).try_cast("int"))
