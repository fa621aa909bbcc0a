"""Tests for benchmark decontamination. The questions in this module are synthetic."""

from tests.helpers import make_df
from tests.llm.corpus import collect_by_doc_id, corpus, random_text
from viewtide.llm import tables
from viewtide.llm.decontamination import benchmark_decontamination, flag_contaminated

QUESTION = (
    "{0} walks {2} {4} to the market, and {1} walks {3} {4} to the same market. "
    "How much further does {0} walk than {5} on the way there?"
)
ITEM = QUESTION.format("Alice", "Bob", 12, 7, "miles", "Bob")
NUMBERS = "Continue the series " + " ".join(map(str, range(100, 120)))


def collect_contamination_flags(spark, texts, items, *columns):
    benchmark = make_df(spark, items, "item_id long, text string")
    return collect_by_doc_id(
        flag_contaminated(corpus(spark, texts), benchmark), *columns
    )


def test_detects_items_with_substituted_numbers_names_and_units(spark, rng):
    variant = QUESTION.format("Chidi", "Dora", "1,250.5", "three", "km", "Dora")
    texts = [
        f"{random_text(rng, 30)} {leak} {random_text(rng, 30)}"
        for leak in (ITEM, variant, "")
    ]
    assert collect_contamination_flags(
        spark, texts, [(7, ITEM)], "item_ids", "reparameterized", "matched_tokens"
    ) == [
        ([7], False, 28),
        ([7], True, 28),
        ([], False, 0),
    ]


def test_requires_consistent_slot_substitutions(spark):
    template = "{} gives {} the red ball, then {} gives {} the blue kite, and {} thanks {} for it."
    item = template.format("Ann", "Ben", "Ben", "Ann", "Ann", "Ben")
    consistent = template.format("Cy", "Di", "Di", "Cy", "Cy", "Di")
    inconsistent = template.format("Cy", "Di", "Ed", "Flo", "Gus", "Hal")
    two_variants = (
        f"{consistent} {template.format('Ed', 'Flo', 'Flo', 'Ed', 'Ed', 'Flo')}"
    )
    single_name = template.format(*["Cy"] * 6)
    mostly_verbatim = template.format("Ann", "Ben", "Ben", "Ann", "Ann", "Cy")
    texts = [consistent, two_variants, mostly_verbatim, inconsistent, single_name]
    assert collect_contamination_flags(spark, texts, [(1, item)], "contaminated") == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    texts = [ITEM.upper(), ITEM.lower(), ITEM.title(), ITEM.replace(" ", " ##\n")]
    assert (
        collect_contamination_flags(spark, texts, [(7, ITEM)], "matched_tokens")
        == [28] * 4
    )


def test_overlap_threshold_is_thirteen_tokens(spark, rng):
    words = random_text(rng, 40).split()
    excerpts = [" ".join(words[5 : 5 + size]) for size in (13, 12)]
    assert collect_contamination_flags(
        spark, excerpts, [(1, " ".join(words))], "contaminated"
    ) == [True, False]


def test_numeric_sequences_match_only_by_value(spark):
    other_series = "Continue the series " + " ".join(map(str, range(500, 520)))
    assert collect_contamination_flags(
        spark, [NUMBERS, other_series], [(1, NUMBERS)], "contaminated"
    ) == [True, False]


def test_short_items_require_full_match_and_minimum_length(spark):
    items = [
        (1, "which bird cannot fly at all"),
        (2, "why not"),
        (3, "鳥は空を飛ぶことができますか"),
    ]
    texts = [
        "so which bird cannot fly at all?",
        "which bird cannot fly at",
        "why not",
        items[2][1],
    ]
    assert collect_contamination_flags(spark, texts, items, "item_ids") == [
        [1],
        [],
        [],
        [3],
    ]


def test_handles_null_empty_and_duplicate_items(spark):
    items = [(1, None), (2, ""), (3, ITEM), (3, ITEM), (4, ITEM), (None, NUMBERS)]
    actual = collect_contamination_flags(
        spark, [None, "", ITEM, NUMBERS], items, "contaminated", "item_ids"
    )
    assert actual == [(False, []), (False, []), (True, [3, 4]), (True, [])]


def test_empty_benchmark_flags_no_documents(spark):
    assert collect_contamination_flags(spark, [ITEM], [], "contaminated") == [False]


def test_sample_corpus_results_match_substring_search(spark, small_dir, sample_texts):
    items = tables.benchmark(spark, small_dir).orderBy("item_id").collect()
    expected = [
        [item_id for item_id, item in items if item.lower() in text.lower()]
        for text in sample_texts
    ]
    assert any(expected)
    assert (
        collect_by_doc_id(benchmark_decontamination(spark, small_dir), "item_ids")
        == expected
    )
