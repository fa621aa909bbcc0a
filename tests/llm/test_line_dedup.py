import pytest
from pyspark.sql import functions as F

from tests.helpers import make_df, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    apply_random_edits,
    levenshtein,
    random_text,
)
from viewtide.llm import edit_join
from viewtide.llm.edit_distance import banded_distance
from viewtide.llm.line_dedup import dedup_lines, drop_repeated_lines


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5, 30])
def test_banded_distance_matches_capped_levenshtein(spark, rng, max_edits):
    texts = [
        "".join(rng.choices("abé😀", k=rng.choice([0, 1, 2, 9, 80])))
        for _ in range(300)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, 2 * max_edits + 1)))
        for text in texts
    ]
    pairs_df = make_df(spark, pairs, "a string, b string")
    result_df = pairs_df.withColumn("edits", banded_distance("a", "b", max_edits))
    assert rows(result_df) == sorted(
        (a, b, min(levenshtein(a, b), max_edits + 1)) for a, b in pairs
    )


@pytest.mark.parametrize(
    "max_edits, per_char", [(1, 128), (2, 128), (3, 128), (1, 0.1), (2, 0.4)]
)
def test_edit_distance_join_matches_brute_force(spark, rng, max_edits, per_char):
    seeds = ["", "abab" * 4, random_text(rng, 2), random_text(rng, 5)]
    variants = [
        apply_random_edits(rng, seed, rng.randint(0, 2 * max_edits))
        for seed in seeds * 45
    ]
    values = list(dict.fromkeys(variants))
    strings_df = make_df(spark, enumerate(values), "place long, value string")
    actual = rows(edit_join.find_earlier_neighbors(strings_df, max_edits, per_char))
    assert [pos for pos, _, _ in actual] == [
        pos
        for pos, value in enumerate(values)
        if any(levenshtein(value, other) <= max_edits for other in values[:pos])
    ]
    for pos, neighbor_pos, edits in actual:
        assert (
            neighbor_pos < pos
            and levenshtein(values[pos], values[neighbor_pos]) == edits
        )


def test_templated_lines_avoid_quadratic_comparisons(spark, rng, monkeypatch):
    template = "Your order was sent and has the number {:016x}"
    values = [template.format(rng.getrandbits(64)) for _ in range(20_000)]
    original_candidates = edit_join._candidates
    pair_counts = []

    def candidates_spy(cells, max_edits):
        sizes = cells.groupBy("bucket").agg(
            F.count_if("indexed") * F.count_if(~F.col("indexed"))
        )
        pair_counts.append(sum(size for _, size in sizes.collect()))
        return original_candidates(cells, max_edits)

    monkeypatch.setattr(edit_join, "_candidates", candidates_spy)
    strings_df = make_df(
        spark, enumerate([*values, values[5][:-1]]), "place long, value string"
    )
    assert rows(edit_join.find_earlier_neighbors(strings_df, 2)) == [(20_000, 5, 1)]
    assert max(pair_counts) < 20 * len(values)


def test_line_dedup_matches_brute_force(spark, rng):
    base_lines = [random_text(rng, n_words) for n_words in (1, 3, 4, 8, 12, 20)] + [
        "",
        " ",
    ]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.choice([0, 0, 1, 2, 3]))
        for _ in range(160)
    ]
    texts = [
        "\n".join(lines[i : i + 5]) for i in range(0, len(lines), 5)
    ] + EDGE_CASE_TEXTS
    seen, expected = [], []

    def is_duplicate(a, b):
        comparable = min(len(a), len(b)) >= 20 and abs(len(a) - len(b)) <= 2
        return a == b or comparable and levenshtein(a, b) <= 2

    for text in texts:
        retained_lines, removed_indices = [], []
        for index, line in enumerate((text or "").split("\n")):
            if line.strip(" \t\r\x0b\x0c") and any(
                is_duplicate(line, other) for other in seen
            ):
                removed_indices.append(index)
            else:
                retained_lines.append(line)
            seen.append(line)
        expected.append((text and "\n".join(retained_lines), removed_indices))
    assert (
        collect_by_doc_id(dedup_lines(corpus(spark, texts)), "text", "removed_lines")
        == expected
    )


def test_counts_exact_and_near_duplicates_separately_and_drops_emptied_documents(
    spark, rng
):
    line = random_text(rng, 9)
    unique_line = random_text(rng, 9)
    docs = corpus(
        spark, [line, f"{line}\n\n{line}!", f"{line}!\n{unique_line}", "", None]
    )
    assert collect_by_doc_id(dedup_lines(docs), "n_exact", "n_near")[:3] == [
        (0, 0),
        (1, 1),
        (1, 0),
    ]
    assert rows(drop_repeated_lines(docs)) == [
        (0, line),
        (2, unique_line),
        (3, ""),
        (4, None),
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    docs = make_df(
        spark, [(None, "line"), (5, "line"), (5, "line")], "doc_id long, text string"
    )
    assert rows(drop_repeated_lines(docs)) == [(5, "line")] * 2
