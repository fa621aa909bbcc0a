"""Edge-case tests for all operators and stages: nulls, duplicates, long texts and extra columns."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from viewtide.llm.cross_entropy import score_documents
from viewtide.llm.decontamination import flag_contaminated
from viewtide.llm.language_id import fit_language_model, identify_languages
from viewtide.llm.licenses import find_notices, summarize_notices
from viewtide.llm.line_dedup import dedup_lines
from viewtide.llm.piece_coding import encode_texts
from viewtide.llm.quality import assess_quality
from viewtide.llm.simhash import group_near_duplicates
from viewtide.llm.substring_dedup import dedup_passages
from viewtide.operators import joins

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = """row doc start value digest words tokens hash key score labels spans ids kept stratum
    fingerprint removed_lines matched_tokens leads target rank a.b""".split()
REPORTS = {
    "leaks": lambda docs: flag_contaminated(
        docs, docs.filter("doc_id = 100").selectExpr("1 AS item_id", "text")
    ),
    "languages": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "lines": dedup_lines,
    "pieces": encode_texts,
    "quality": lambda docs: assess_quality(
        docs, docs.selectExpr("doc_id", "1 AS quality")
    ),
    "scores": lambda docs: score_documents(docs, F.col("lang") == "en"),
    "groups": group_near_duplicates,
    "passages": dedup_passages,
    "licenses": lambda docs: summarize_notices(find_notices(docs)),
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    dup_text = random_text(rng, 80)
    long_text = " ".join(rng.choices(random_text(rng, 500).split(), k=80_000))
    texts = [*EDGE_CASE_TEXTS, long_text, "x" * 200_000]
    records = [(doc_id, text, "en", "a", 1) for doc_id, text in enumerate(texts)]
    records += [(100, dup_text, "en", "a", 1)] * 3 + [
        (100, random_text(rng, 80), None, None, None)
    ]
    records += [
        (None, dup_text, "en", "a", 1),
        (-(2**63), dup_text + "!", "en", "a", 1),
        (None,) * 5,
    ]
    return make_df(spark, records, SCHEMA)


def add_conflicting_columns(docs):
    return docs.withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    ).repartition(4)


@pytest.mark.parametrize("name", REPORTS)
def test_reports_are_independent_of_extra_columns_and_query_plan(
    docs, monkeypatch, name
):
    baseline = REPORTS[name](docs).collect()
    assert Counter(row.doc_id for row in baseline) == Counter(
        row.doc_id for row in docs.collect()
    )
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    assert sorted(
        map(repr, REPORTS[name](add_conflicting_columns(docs)).collect())
    ) == sorted(map(repr, baseline))


@pytest.mark.parametrize("name", REPORTS)
def test_empty_input_produces_empty_report(spark, name):
    assert REPORTS[name](make_df(spark, [], SCHEMA)).collect() == []


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_preserve_extra_columns(spark, docs, small_dir, name, stage):
    result_df = stage(spark, add_conflicting_columns(docs), small_dir)
    assert result_df.dtypes == add_conflicting_columns(docs).dtypes
    assert {
        row[name] for row in result_df.collect() for name in CONFLICTING_COLUMNS
    } == {"mine"}
