"""Quality filters with label-calibrated cutoffs, implemented with built-in Spark functions.

Text is scanned once and never shuffled. Downstream steps use only a few statistics per document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm import tables
from viewtide.llm.expressions import WORD_PATTERN, index_range, matches, null_to_empty
from viewtide.llm.findings import join_materialized
from viewtide.llm.risk_control import Guarantee, calibrate, exceeds_cutoffs
from viewtide.storage.scratch import Materialized


class Rule(NamedTuple):
    """A quality rule whose ``measure`` is a SQL expression over the text statistics.

    The measure ranges from 0 to 1, and higher is worse. ``min_spread`` is a lower bound on its
    interquartile range, so small differences are not flagged in low-variance strata.
    """

    measure: str
    min_spread: float


RULES = {
    "symbols": Rule("n_symbols / word_chars", 0.01),
    "non_letters": Rule("n_non_letters / word_chars", 0.03),
    "capitals": Rule("n_capitals / word_chars", 0.05),
    "repeated_lines": Rule("n_dup_lines / n_lines", 0.15),
    "repeated_words": Rule("n_repeat_words / n_words", 0.1),
    "short_words": Rule("n_words / word_chars", 0.03),
    "long_words": Rule("1 - n_words / word_chars", 0.03),
}
# Base rules that apply regardless of calibration.
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
# One in N labelled documents is excluded from the holdout and used to help estimate quartiles.
_POPULATION_SAMPLE_ONE_IN = 10

TEXT_STATISTICS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS id, doc_id, coalesce(text, '') AS text FROM documents
), split AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')]
            AS lines
    FROM texts
), windows AS (
    SELECT id, unnest(range(1, len(words) - 1)) AS start,
        unnest([words[n:n + 2] FOR n IN range(1, len(words) - 1)]) AS gram
    FROM split
), covered AS (
    SELECT id, unnest([start, start + 1, start + 2]) AS word
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY id, gram) > 1)
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeats, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split
LEFT JOIN (SELECT id, count(DISTINCT word) AS repeats FROM covered GROUP BY id) USING (id)
"""


def compute_text_statistics(docs: DataFrame, strata: Sequence[str] = ()) -> DataFrame:
    """Return each row's ``doc_id``, the counts used by the rules, and ``strata`` as ``stratum``.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines
    that duplicate an earlier line. ``n_repeat_words`` counts words covered by a repeated trigram.
    """
    stratum = F.to_json(F.struct(*strata)) if strata else F.lit("{}")
    words, lines = F.col("words"), F.col("lines")
    num_trigrams = F.greatest(F.size(words) - 2, F.lit(0))
    slices = (F.slice(words, start, num_trigrams) for start in (1, 2, 3))
    trigrams = F.arrays_zip(
        F.arrays_zip(*slices).alias("gram"), index_range(num_trigrams).alias("start")
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": _count("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_ngram_words(F.col("grams")),
        "n_lines": F.size(lines),
        "n_capitals": _count(r"\p{Lu}"),
        "n_non_letters": _count(r"[^a-z\x20\x09-\x0D\p{L}\p{M}]"),
    }
    return (
        docs.select(
            "doc_id", stratum.alias("stratum"), null_to_empty("text").alias("text")
        )
        .withColumn("words", matches("text", WORD_PATTERN))
        .withColumn(
            "lines",
            F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)),
        )
        .withColumn("grams", F.sort_array(trigrams))
        .select(
            "doc_id",
            *(n.cast("long").alias(name) for name, n in counts.items()),
            "stratum",
        )
    )


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    guarantee: Guarantee = Guarantee(),
    rules: Mapping[str, Rule] = RULES,
) -> DataFrame:
    """Return each row's ``doc_id``, base counts, ``base_failed``, ``kept`` and ``failed_rules``.

    A document is good if its id has ``quality`` 1 in ``labels`` and never 0. Null labels and null
    ids are ignored, and each id counts once. The guarantee covers good documents that pass the
    base rules. ``fence`` is the IQR multiplier selected for the row's stratum. If there are too few
    labels to validate any multiplier, it is null and only the base rules apply. Null is treated as
    its own stratum. Null or empty text has zero counts and fails.
    """
    stats = Materialized(compute_text_statistics(docs, strata)).rows
    formulas, min_spreads = zip(*rules.values())
    measures = F.when(~F.col("base_failed"), F.array(*map(F.expr, formulas)))
    measured = stats.withColumn("base_failed", F.expr(BASE_FAILURE_CONDITION))
    measured = measured.withColumn("measures", measures)

    labels_by_doc = labels.filter(F.col("quality").isNotNull()).groupBy("doc_id")
    holdout_labels = labels_by_doc.agg((F.min("quality") == 1).alias("good")).filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(_POPULATION_SAMPLE_ONE_IN)) != 0
    )
    passed = measured.filter("NOT base_failed")
    passed = join_materialized(passed, Materialized(holdout_labels), "doc_id", "left")
    max_measures = F.max("measures").alias("measures")
    holdout = passed.filter("good").groupBy("stratum", "doc_id").agg(max_measures)
    cutoffs = Materialized(
        calibrate(passed.filter("good IS NULL"), holdout, min_spreads, guarantee)
    )

    exceeded = exceeds_cutoffs("measures", "cutoffs")
    failed_rules = F.filter(F.lit(list(rules)), lambda _, index: exceeded[index])
    return (
        join_materialized(measured, cutoffs, "stratum", "left")
        .withColumn("failed_rules", failed_rules)
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
        .select(
            *(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            ),
            *("base_failed", "kept", "failed_rules", "fence"),
        )
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess every document, limiting the false rejection rate to 3% per language."""
    return assess_quality(
        tables.documents(spark, data_dir), tables.labels(spark, data_dir)
    )


def _count(character_class: str) -> Column:
    return F.length("text") - F.length(F.regexp_replace("text", character_class, ""))


def _count_repeated_ngram_words(ngrams: Column) -> Column:
    """Count the words covered by repeated trigrams. ``ngrams`` must be sorted."""

    def is_repeated(ngram: Column, index: Column) -> Column:
        prev_gram, next_gram = (
            F.get(ngrams, index + offset)["gram"] for offset in (-1, 1)
        )
        return (ngram["gram"] == prev_gram) | (ngram["gram"] == next_gram)

    def get_positions(ngram: Column) -> Column:
        return F.array(*(ngram["start"] + offset for offset in range(3)))

    return F.size(
        F.array_distinct(
            F.flatten(F.transform(F.filter(ngrams, is_repeated), get_positions))
        )
    )
