import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.helpers import make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    random_text,
    run_sql,
)
from viewtide.llm.quality import TEXT_STATISTICS_SQL, assess_quality
from viewtide.llm.risk_control import Guarantee, binomial_cdf, calibrate

LABELS_SCHEMA = "doc_id long, quality int"
MEASURES_SCHEMA = "stratum long, measures array<double>"


def exact_cdf(successes, trials, p):
    outcomes = range(successes + 1)
    terms = (math.comb(trials, n) * p**n * (1 - p) ** (trials - n) for n in outcomes)
    return float(sum(terms))


def test_text_statistics_match_reference_sql(spark, rng, sample_texts):
    repetitive_texts = [
        " ".join(rng.choices("abc", k=word_count)) for word_count in range(1, 70)
    ]
    docs = corpus(
        spark,
        [*EDGE_CASE_TEXTS, *repetitive_texts, *(text[:3_000] for text in sample_texts)],
    )
    expected = run_sql(TEXT_STATISTICS_SQL, docs)
    assessed_df = assess_quality(docs, make_df(spark, [], LABELS_SCHEMA), strata=[])
    assert_rows_equal(assessed_df.select(expected.column_names).toArrow(), expected)
    assert assessed_df.filter("kept = base_failed OR fence IS NOT NULL").isEmpty()


def test_binomial_cdf_is_accurate_even_when_terms_underflow(spark):
    cases = [(0, 0), (0, 50), (3, 50), (50, 50), (1_200, 5_000)]
    cdf_col = binomial_cdf(F.col("k"), F.col("n"), 0.25)
    cdf_df = make_df(spark, cases, "k long, n long").select("*", cdf_col)
    for successes, trials, cdf in cdf_df.collect():
        assert cdf == pytest.approx(
            exact_cdf(successes, trials, Fraction(1, 4)), rel=1e-9
        )


def test_calibrate_selects_tightest_valid_threshold_per_stratum(spark):
    np_rng = np.random.default_rng(5)
    sizes = [20, 50, 70, 400, 400, 3_000]
    holdout = [
        (n, [x]) for n, size in enumerate(sizes) for x in np_rng.exponential(0.02, size)
    ]
    population = [(n, [0.0]) for n in range(len(sizes))]
    guarantee = Guarantee(max_false_rejection=0.08, confidence=0.95)
    input_dfs = (
        make_df(spark, values, MEASURES_SCHEMA) for values in (population, holdout)
    )
    calibrated_df = calibrate(*input_dfs, [0.01], guarantee)

    def meets_guarantee(stratum, fence):
        rejected = sum(n == stratum and x > fence * 0.01 for n, [x] in holdout)
        return exact_cdf(rejected, sizes[stratum], Fraction(8, 100)) <= 0.05 / len(
            sizes
        )

    # Fifty good documents suffice for a single stratum, but not with a Bonferroni correction for six.
    expected = [
        (n, min(f for f in guarantee.fences if meets_guarantee(n, f)))
        for n in (2, 3, 4, 5)
    ]
    assert rows(calibrated_df.select("stratum", "fence")) == expected
    assert all(math.exp(-fence * 0.01 / 0.02) <= 0.08 for _, fence in expected)


def test_quality_thresholds_depend_on_stratum(spark, rng):
    def make_text(lang):
        return random_text(rng, 60).replace(" ", "# " if lang == "code" else " ")

    good_docs = [
        (lang, make_text(lang)) for lang in ["code", None] * 200 + ["rare"] * 30
    ]
    cases = [
        (None, make_text("code")),
        ("code", make_text("code")),
        ("rare", make_text("code")),
        (None, "short"),
    ]
    values = [(n, *row) for n, row in enumerate(cases + good_docs)]
    docs = make_df(spark, values, "doc_id long, lang string, text string")
    labels = [(n, 1) for n in range(len(values))] * 2 + [(0, 0), (1, None), (None, 1)]
    decisions = collect_by_doc_id(
        assess_quality(docs, make_df(spark, labels, LABELS_SCHEMA)),
        "kept",
        "failed_rules",
    )
    assert decisions[0] == (False, ["symbols", "non_letters"])
    assert decisions[1:4] == [(True, []), (True, []), (False, [])]
    assert all(kept for kept, _ in decisions[4:])


def test_duplicate_rows_do_not_inflate_calibration_sample(spark, rng):
    docs = make_df(
        spark,
        [(n, random_text(rng, 60)) for n in range(40)] * 9,
        "doc_id long, text string",
    )
    assessed_df = assess_quality(
        docs, make_df(spark, [(n, 1) for n in range(30)], LABELS_SCHEMA), strata=[]
    )
    assert collect_by_doc_id(assessed_df, "fence") == [None] * 360
