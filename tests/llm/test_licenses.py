"""Tests for license detection. The notices are synthetic and the misspellings are intentional."""

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    apply_random_edits,
    levenshtein,
    random_text,
    run_sql,
)
from viewtide.llm.licenses import (
    BASE_NOTICES,
    BASE_NOTICES_SQL,
    Notice,
    find_notices,
    summarize_notices,
)


def test_exact_matches_agree_with_reference_sql(spark, rng, sample_texts):
    words = ["GNU general", *"Public license License apache cc BY mit émit mİt".split()]
    separators = [" ", " ", "-", "_\n", "\x00", "\xa0", ""]
    random_texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(40))
        for _ in range(200)
    ]
    suffixes = [text[-300:] for text in sample_texts]
    docs = corpus(
        spark, [*random_texts, *suffixes, *EDGE_CASE_TEXTS, "cc by", "cc by cc by"]
    )
    expected = run_sql(BASE_NOTICES_SQL, docs)
    result_df = summarize_notices(find_notices(docs)).select(expected.column_names)
    assert_rows_equal(result_df.toArrow(), expected)


def test_match_offsets_refer_to_original_text(spark):
    text = "😀 Under the  GNU Genral--Public Licence; all rights\nreserved"
    (matches,) = collect_by_doc_id(find_notices(corpus(spark, [text])), "matches")
    assert [
        (text[m["start"] : m["end"]], m["word"], m["label"], m["edits"])
        for m in matches
    ] == [
        ("GNU Genral--Public Licence", 3, "gpl", 2),
        ("all rights\nreserved", 7, "all-rights-reserved", 0),
    ]


def test_fuzzy_matches_add_labels_but_not_base_labels(spark):
    texts = [
        "MIT licence",
        "CC BY-NC",
        "submit licenses",
        "GNU Lesser General Public License",
    ]
    result_df = summarize_notices(find_notices(corpus(spark, texts)))
    assert collect_by_doc_id(result_df, "base_labels", "labels", "score") == [
        ("", "mit", pytest.approx(10 / 11)),
        ("cc-by", "cc-by,cc-by-nc", 1.0),
        ("", "", 0.0),
        ("", "lgpl", 1.0),
    ]


def test_seed_based_search_matches_brute_force(spark, rng):
    notices = BASE_NOTICES * 100
    variants = [
        apply_random_edits(rng, n.phrase, rng.randint(0, n.max_edits + 1), "eil ")
        for n in notices
    ]
    padding = [random_text(rng, rng.randint(0, 1)) for _ in range(len(variants) + 1)]
    texts = list(map(" ".join, zip(padding, variants, padding[1:])))
    actual = collect_by_doc_id(
        find_notices(corpus(spark, texts), BASE_NOTICES), "matches"
    )
    for notice, text, matches in zip(notices, texts, actual, strict=True):
        words = text.split()
        spans = (
            " ".join(words[i : j + 1]) for j in range(len(words)) for i in range(j + 1)
        )
        min_distance = min(levenshtein(span, notice.phrase) for span in spans)
        edits = [
            match["edits"] for match in matches if match["phrase"] == notice.phrase
        ]
        assert edits == (
            [min_distance] if min_distance <= notice.max_edits else []
        ), text


@pytest.mark.parametrize("notices", [[], [Notice("cc", "cc", 1)]])
def test_rejects_empty_or_overly_broad_notices(spark, notices):
    with pytest.raises(ValueError):
        find_notices(corpus(spark, []), notices)
