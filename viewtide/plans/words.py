"""Word counts from stored text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide import sql
from viewtide.catalog import query
from viewtide.functions.reports import word_count_text
from viewtide.functions.text import split_words
from viewtide.functions.time import MINUTE_S
from viewtide.operators.ranking import top_n
from viewtide.operators.windows import Windows
from viewtide.sources import tables
from viewtide.storage.results import write_table
from viewtide.storage.scratch import scratch_paths

WORD_WINDOW_S = 5


def line_words() -> Column:
    """Tokenize ``line_text`` into an array of words."""
    return split_words(F.col("line_text"))


def word_counts(lines: DataFrame, size_s: int = WORD_WINDOW_S) -> DataFrame:
    """Count occurrences of each word per tumbling window on ``arrival_time``."""
    window_end_ms = Windows.tumbling(size_s).first_end_ms(
        F.unix_seconds("arrival_time")
    )
    return (
        lines.withColumn("window_end_ms", window_end_ms)
        .select("window_end_ms", F.explode(line_words()).alias("word"))
        .groupBy("window_end_ms", "word")
        .agg(F.count("*").alias("word_count"))
    )


def with_formatted_counts(counts: DataFrame) -> DataFrame:
    """Add a ``rendered`` column formatted as ``(word,count)``."""
    return counts.withColumn(
        "rendered", word_count_text(F.col("word"), F.col("word_count"))
    )


def explode_words_with_position(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per word, with its 1-based position in ``word_no``."""
    words = lines.select("line_id", F.posexplode(line_words()).alias("word_no", "word"))
    return words.withColumn("word_no", F.col("word_no").cast("long") + 1)


def build_vocabulary(lines: DataFrame) -> DataFrame:
    """Compute each word's total count, distinct line count, and first and last seen times.

    Each line's distinct words are appended to its word array, so both counts come from a single
    aggregation by word, without shuffling line ids.
    """
    words = F.col("words")
    is_occurrence = F.col("position") < F.col("length")
    return (
        lines.select(
            F.unix_millis("arrival_time").alias("seen_ms"), line_words().alias("words")
        )
        .withColumn("length", F.size(words))
        .select(
            "seen_ms",
            "length",
            F.posexplode(F.concat(words, F.array_distinct(words))).alias(
                "position", "word"
            ),
        )
        .groupBy("word")
        .agg(
            F.count_if(is_occurrence).alias("word_count"),
            F.count_if(~is_occurrence).alias("line_count"),
            F.min("seen_ms").alias("first_seen_ms"),
            F.max("seen_ms").alias("last_seen_ms"),
        )
    )


def rank_by_growth(
    lines: DataFrame, size_s: int = MINUTE_S, limit: int = 5
) -> DataFrame:
    """Return the top non-empty words per window by growth, ``count / (previous count + 1)``.

    Windows are compared after aggregation, so even frequent words have only one row per window.
    """
    word_window = Window.partitionBy("word").orderBy("window_end_ms")
    size_ms = size_s * 1000
    previous_window = word_window.rangeBetween(-size_ms, -size_ms)
    trending = (
        word_counts(lines, size_s)
        .filter(F.col("word") != "")
        .withColumn(
            "previous_count", F.zeroifnull(F.max("word_count").over(previous_window))
        )
        .withColumn("growth", F.col("word_count") / (F.col("previous_count") + 1))
        .filter(F.col("growth") > 1)
    )
    return top_n(trending, ["window_end_ms"], "growth", "word", limit)


@query
def split_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line and return its word count and its words joined by single spaces."""
    tokenized = tables.text_lines(spark, data_dir).select(
        "line_id", line_words().alias("words")
    )
    return tokenized.select(
        "line_id",
        F.size("words").cast("long").alias("word_count"),
        F.array_join("words", " ").alias("words"),
    )


SPLIT_WHITESPACE_SQL = f"""
    SELECT line_id, len(words) AS word_count, coalesce(array_to_string(words, ' '), '') AS words
    FROM {sql.LINE_WORDS}"""


@query
def tokenize_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode lines into timestamped ``(word, 1)`` rows for windowed aggregation."""
    return tables.text_lines(spark, data_dir).select(
        "arrival_time",
        F.explode(line_words()).alias("word"),
        F.lit(1).cast("long").alias("n"),
    )


TOKENIZE_EXPLODE_SQL = f"""
    SELECT arrival_time, unnest(words) AS word, CAST(1 AS BIGINT) AS n FROM {sql.LINE_WORDS}"""


@query
def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words of each line with their positions."""
    return explode_words_with_position(tables.text_lines(spark, data_dir))


LINE_TOKENS_SQL = f"SELECT line_id, word_no, word FROM {sql.WORDS}"


@query
def keyed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word across all stored lines."""
    return (
        tokenize_explode(spark, data_dir)
        .groupBy("word")
        .agg(F.sum("n").alias("word_count"))
    )


KEYED_SUM_SQL = f"SELECT word, count(*) AS word_count FROM {sql.WORDS} GROUP BY ALL"


@query
def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the vocabulary of the stored lines, with counts and first and last seen times."""
    return build_vocabulary(tables.text_lines(spark, data_dir))


WORD_TOTALS_SQL = f"""
    SELECT word, count(*) AS word_count, count(DISTINCT line_id) AS line_count,
           min(arrival_ms) AS first_seen_ms, max(arrival_ms) AS last_seen_ms
    FROM {sql.WORDS} GROUP BY ALL"""


@query
def tumbling_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per five-second tumbling window on arrival time, without writing the result."""
    return word_counts(tables.text_lines(spark, data_dir))


TUMBLING_WINDOW_SUM_SQL = f"FROM {sql.word_counts()}"


@query
def windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the five-second word counts from stored lines and write them as a table."""
    (output_path,) = scratch_paths(spark, "word_counts")
    return write_table(word_counts(tables.text_lines(spark, data_dir)), output_path)


WINDOWED_WORD_COUNT_SQL = TUMBLING_WINDOW_SUM_SQL


@query
def format_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-second word counts, each also formatted as ``(word,count)``."""
    return with_formatted_counts(word_counts(tables.text_lines(spark, data_dir)))


FORMAT_WORD_COUNT_SQL = f"""
    SELECT *, '(' || word || ',' || word_count || ')' AS rendered FROM {sql.word_counts()}"""


@query
def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each minute's top five words by growth over the previous minute."""
    return rank_by_growth(tables.text_lines(spark, data_dir))


_WORD_GROWTH = f"""(
    WITH counts AS (FROM {sql.word_counts(60000)} WHERE word <> '')
    SELECT now.*, coalesce(before.word_count, 0) AS previous_count,
           now.word_count / (previous_count + 1) AS growth
    FROM counts now LEFT JOIN counts before
      ON before.word = now.word AND before.window_end_ms = now.window_end_ms - 60000
    WHERE growth > 1)"""
TRENDING_WORDS_SQL = f"FROM {sql.top(_WORD_GROWTH, 'growth DESC, word', n=5)}"
