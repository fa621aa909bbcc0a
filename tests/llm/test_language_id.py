import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.helpers import make_df
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, corpus, random_text
from viewtide.llm import tables
from viewtide.llm.language_id import (
    find_best_spans,
    drop_unidentified,
    fit_language_model,
    identify_languages,
    language_id,
)

# Alphabet for each synthetic language.
ALPHABETS = {"aa": "abcdefgh", "bb": "efklmnop", "cy": "абвгдежз"}


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    valid_rows = [
        (lang, random_text(rng, 300, alphabet)) for lang, alphabet in ALPHABETS.items()
    ]
    invalid_rows = [(None, "xyz"), ("digits", "123"), ("nothing", None), ("und", "xyz")]
    return fit_language_model(
        make_df(spark, valid_rows + invalid_rows, "lang string, text string")
    )


def test_trains_only_on_labeled_texts_with_letters(model):
    assert model.languages == list(ALPHABETS)


def test_viterbi_matches_brute_force():
    rng, penalty = np.random.default_rng(3), 3.0
    word_counts = rng.integers(0, 7, 60)
    scores = rng.integers(-9, 0, (word_counts.sum(), 3)).astype(np.float32)
    starts, languages = find_best_spans(scores, word_counts, penalty)
    labels = np.repeat(languages, np.diff(starts, append=len(scores)))

    def score_path(word_scores, path):
        switches = sum(a != b for a, b in pairwise(path))
        return (
            sum(row[lang] for row, lang in zip(word_scores, path)) - penalty * switches
        )

    doc_offsets = np.cumsum(word_counts)[:-1]
    for word_scores, path in zip(
        np.split(scores, doc_offsets), np.split(labels, doc_offsets)
    ):
        all_paths = product(range(3), repeat=len(word_scores))
        assert score_path(word_scores, path) == max(
            score_path(word_scores, p) for p in all_paths
        )


def test_splits_multilingual_text_at_language_boundaries(spark, model, rng):
    sizes = [("aa", 10), ("bb", 40), ("cy", 1), ("aa", 10)]
    parts = [
        (lang, random_text(rng, n_words, ALPHABETS[lang])) for lang, n_words in sizes
    ]
    text = "😀 " + ". ".join(part for _, part in parts)
    prediction = identify_languages(corpus(spark, [text]), model).first()
    assert [
        (span.lang, text[span.start : span.end]) for span in prediction.spans
    ] == parts
    assert prediction.lang_pred == "bb" and 0.5 < prediction.score < 0.8


def test_switch_penalty_suppresses_single_word_span_unless_script_differs(
    spark, model, rng
):
    context = random_text(rng, 10, ALPHABETS["aa"])
    docs = corpus(
        spark, [f"{context} {foreign_word} {context}" for foreign_word in ("mo", "да")]
    )
    for penalty, span_counts in [(40.0, [1, 3]), (0.5, [3, 3])]:
        assert (
            list(
                map(
                    len,
                    collect_by_doc_id(
                        identify_languages(docs, model, penalty), "spans"
                    ),
                )
            )
            == span_counts
        )


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_doc_id(
        identify_languages(corpus(spark, EDGE_CASE_TEXTS), model), "lang_pred", "score"
    )
    for text, (lang, score) in zip(EDGE_CASE_TEXTS, predictions, strict=True):
        has_letter = any(map(str.isalpha, text or ""))
        assert (lang in ALPHABETS) == has_letter == (lang != "und")
        assert 0 <= score <= has_letter


def test_filter_drops_unknown_scripts_and_texts_without_letters(spark, model, rng):
    docs = corpus(
        spark, [random_text(rng, 9, ALPHABETS["cy"]), "ελληνικά γράμματα", "123", None]
    )
    assert collect_by_doc_id(drop_unidentified(docs, model), "doc_id") == [0]
    empty_model = fit_language_model(make_df(spark, [], "lang string, text string"))
    assert (
        collect_by_doc_id(identify_languages(docs, empty_model), "lang_pred")
        == ["und"] * 4
    )
    assert collect_by_doc_id(drop_unidentified(docs, empty_model), "doc_id") == [0, 1]


def test_breaks_ties_by_language_name(spark):
    tied_model = fit_language_model(
        make_df(spark, [("b", "same"), ("a", "same")], "lang string, text string")
    )
    predictions = identify_languages(corpus(spark, ["same"]), tied_model)
    assert collect_by_doc_id(predictions, "lang_pred", "score") == [("a", 0.5)]


def test_held_out_accuracy(spark, medium_dir):
    labels = collect_by_doc_id(tables.documents(spark, medium_dir), "doc_id", "lang")
    predictions = collect_by_doc_id(
        language_id(spark, medium_dir), "held_out", "lang_pred"
    )
    assert [row[0] for row in predictions] == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id, _ in labels
    ]
    correct = [
        pred == lang
        for (held_out, pred), (_, lang) in zip(predictions, labels)
        if held_out
    ]
    assert np.mean(correct) > 0.98
