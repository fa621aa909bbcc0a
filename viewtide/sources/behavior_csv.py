"""Parse headerless behavior CSV lines into typed records.

A valid line has exactly five comma-separated fields, ``user_id,item_id,category_id,behavior,ts_s``,
and may end in one CR. ``behavior`` is any text. The other fields are ASCII digits with an optional
leading minus and must fit the column's type. Fields are not unquoted or trimmed.

Spark's CSV reader cannot enforce this: it accepts empty, plus-signed and non-ASCII numbers, skips
blank lines, and ignores errors in the columns that a query does not select.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.session import cached, shuffle_partitions

# Field names and types, in file order.
FIELDS = {
    "user_id": "bigint",
    "item_id": "bigint",
    "category_id": "int",
    "behavior": "string",
    "ts_s": "bigint",
}
# The full line format, and a fast path for the common case where numbers are too short to overflow.
_LINE_PATTERN = r"\A-?[0-9]++,-?[0-9]++,-?[0-9]++,[^,]*+,-?[0-9]++\r?\z"
_FAST_PATH_PATTERN = r"\A[0-9]{1,18}+,[0-9]{1,18}+,[0-9]{1,9}+,[^,]*+,[0-9]{1,18}+\r?\z"


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``is_valid`` and the five parsed fields to rows with ``file_name`` and ``line_text``.

    An invalid line gets null fields. In strict mode it fails the job, reporting its file and text.
    """
    line, tokens = F.col("line_text"), F.col("pieces")
    values = {
        name: F.get(tokens, i).try_cast(FIELDS[name]) for i, name in enumerate(FIELDS)
    }
    is_valid = line.rlike(_LINE_PATTERN)
    for value in values.values():
        is_valid &= value.isNotNull()
    record = F.when(
        is_valid, F.struct(*[value.alias(name) for name, value in values.items()])
    )
    if strict:
        error_message = F.format_string("malformed line in %s: %s", "file_name", line)
        record = record.otherwise(F.raise_error(error_message))
    # Generators block predicate pushdown, so each line is split once and fully validated,
    # regardless of which fields are used downstream.
    return (
        lines.withColumn("pieces", F.explode(F.array(F.split(line, ","))))
        .select(*lines.columns, F.inline(F.array(record)))
        .withColumn("is_valid", F.col("ts_s").isNotNull())
    )


def valid_records(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return the five parsed fields of each valid line."""
    return parse_lines(lines, strict).filter("is_valid").select(*FIELDS)


@contextmanager
def split_lines(
    lines: DataFrame, condition: Column | None = None, keep: Sequence[str] = ()
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield records and rejects that share one cached scan of ``lines`` within the ``with`` block.

    Records have the ``keep`` columns and the five parsed fields. Lines that are invalid or whose
    fields do not satisfy ``condition`` are returned unchanged as rejects.
    """
    is_valid = F.col("is_valid") if condition is None else F.col("is_valid") & condition
    with cached(
        parse_lines(lines).select(*keep, *FIELDS, _rejected_struct(lines, is_valid))
    ) as parsed:
        yield _split_records_and_rejects(parsed)


def split_line_stream(
    lines: DataFrame, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return records and rejects that share one scan of ``lines`` within a single streaming query.

    A stream cannot be cached, but its branches can reuse a shuffle. Wrapping each row in an array
    stops Spark from pushing a branch's filter below the shuffle, which would prevent that reuse.
    """
    row = F.struct(*FIELDS, _rejected_struct(lines, F.col("is_valid")))
    packed = parse_lines(lines, strict).select(F.array(row).alias("packed"))
    shuffled = packed.repartition(shuffle_partitions(lines.sparkSession))
    return _split_records_and_rejects(shuffled.select(F.inline("packed")))


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged."""
    candidates = lines.filter(~F.col("line_text").rlike(_FAST_PATH_PATTERN))
    return parse_lines(candidates).filter(~F.col("is_valid")).select(*lines.columns)


def _rejected_struct(lines: DataFrame, is_valid: Column) -> Column:
    return F.when(~is_valid, F.struct(*lines.columns)).alias("rejected")


def _split_records_and_rejects(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_valid = F.col("rejected").isNull()
    return parsed.filter(is_valid).drop("rejected"), parsed.filter(~is_valid).select(
        "rejected.*"
    )
