import itertools
import re

from pyspark.sql import functions as F

from tests.helpers import make_df
from tests.odd_tables import JSON_ITEMS, LINE_WORDS, LONG_MAX, LONG_MIN
from viewtide.functions.json_fields import extract_integer_field
from viewtide.functions.text import split_words
from viewtide.functions.time import event_time, floor_div, floor_to, utc_date, utc_text


def evaluate(spark, column_fn, values, data_type):
    input_df = make_df(spark, [(value,) for value in values], f"value {data_type}")
    return dict(input_df.select("value", column_fn(F.col("value"))).collect())


def test_split_words_handles_edge_cases(spark):
    assert evaluate(spark, split_words, LINE_WORDS, "string") == LINE_WORDS


def test_split_words_matches_reference_on_all_short_lines(spark):
    def reference_split(line):
        tokens = re.split("[ \t\n\x0b\f\r]", line)
        while line and tokens and not tokens[-1]:
            tokens.pop()
        return tokens

    lines = [
        "".join(chars)
        for n in range(5)
        for chars in itertools.product("a \t\r\xa0", repeat=n)
    ]
    assert evaluate(spark, split_words, lines, "string") == {
        line: reference_split(line) for line in lines
    }


def test_extracts_only_integer_literals_from_valid_json_objects(spark):
    actual = evaluate(
        spark,
        lambda json_col: extract_integer_field(json_col, "k"),
        JSON_ITEMS,
        "string",
    )
    assert actual == JSON_ITEMS


def test_floor_division_across_bigint_range(spark):
    values = [LONG_MIN, -301, -300, -1, 0, 299, 300, 2**53 + 1, LONG_MAX]
    quotients = evaluate(spark, lambda value: floor_div(value, 300), values, "bigint")
    assert quotients == {value: value // 300 for value in values}
    multiples = evaluate(spark, lambda value: floor_to(value, 300), values, "bigint")
    assert multiples == {value: value // 300 * 300 for value in values} | {
        LONG_MIN: None
    }


def test_timestamps_are_formatted_in_utc(spark):
    expected = {-1: "1969-12-31 23:59:59.0", 1_741_487_400: "2025-03-09 02:30:00.0"}
    assert evaluate(spark, utc_text, expected, "bigint") == expected
    dates = evaluate(
        spark, lambda ts_s: utc_date(ts_s).cast("string"), expected, "bigint"
    )
    assert dates == {ts_s: text[:10] for ts_s, text in expected.items()}


def test_out_of_range_timestamps_return_null(spark):
    for column_fn in (event_time, utc_date):
        assert set(
            evaluate(spark, column_fn, [LONG_MIN, LONG_MAX], "bigint").values()
        ) == {None}
