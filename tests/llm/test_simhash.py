import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.helpers import make_df, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_doc_id, corpus, random_text
from viewtide.llm import golay
from viewtide.llm.simhash import drop_near_duplicates, group_near_duplicates


def simhash(text):
    words = re.findall(rb"\S+", (text or "").encode().lower())
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def flip_bits(value, bits):
    return ((value ^ sum(1 << bit for bit in bits)) + 2**63) % 2**64 - 2**63


def collect_near_links(spark, values, *options):
    fingerprints_df = make_df(spark, [(value,) for value in values], "fingerprint long")
    return set(rows(golay.find_near_links(fingerprints_df, *options)))


def test_nearby_codewords_cover_all_single_bit_flips(spark, rng):
    words = [rng.getrandbits(23) for _ in range(200)]
    words_df = make_df(
        spark, [(word ^ 1 << n >> 1,) for word in words for n in range(24)], "word long"
    )
    nearby = dict(
        words_df.select("word", golay.nearby_codewords(F.col("word"))).collect()
    )
    assert {len(codewords) for codewords in nearby.values()} == {1, 6}
    for word in words:
        assert {nearby[word ^ 1 << n >> 1][0] for n in range(24)} == set(nearby[word])


def test_finds_all_pairs_within_hamming_distance_three(spark, rng):
    bit_combinations = [
        bits for size in (1, 2, 3) for bits in combinations(range(64), size)
    ]
    pairs = [
        (value := flip_bits(rng.getrandbits(64), ()), flip_bits(value, bits))
        for bits in bit_combinations
    ]
    actual_edges = collect_near_links(
        spark, [value for pair in pairs for value in pair]
    )
    assert set(map(frozenset, actual_edges)) == set(map(frozenset, pairs))


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(3, 2048), (3, 4), (2, 4), (1, 4)]
)
def test_connected_components_match_brute_force(spark, rng, max_distance, bucket_size):
    variable_bits = rng.sample(range(64), 20)
    center = rng.getrandbits(64)
    values = {
        flip_bits(center, rng.sample(variable_bits, rng.randint(0, 9)))
        for _ in range(400)
    }
    expected_edges = [
        (a, b) for a, b in combinations(values, 2) if distance(a, b) <= max_distance
    ]
    actual_edges = collect_near_links(spark, values, max_distance, bucket_size)
    assert all(0 < distance(*edge) <= max_distance for edge in actual_edges)
    assert reference_components(values, actual_edges) == reference_components(
        values, expected_edges
    )


def test_document_deduplication_matches_brute_force(spark, rng, sample_texts):
    words = random_text(rng, 1_500).split()
    revisions = []
    for i in range(0, 600, 20):
        words[i] = "changed"
        revisions.append(" ".join(words))
    case_variants = ["TWO\tWords", "àé İstanbul ǅ ß strasse straße"]
    texts = [*sample_texts[:60], *revisions, *EDGE_CASE_TEXTS, *case_variants]
    fingerprints = list(map(simhash, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    groups = list(reference_components(ids, edges).values())
    assert any(distance(fingerprints[n], fingerprints[groups[n]]) > 3 for n in ids)

    docs = corpus(spark, texts)
    actual = collect_by_doc_id(
        group_near_duplicates(docs), "fingerprint", "component_id", "group_size"
    )
    assert actual == [
        (f"{fingerprints[n]:016x}", groups[n], groups.count(groups[n])) for n in ids
    ]
    assert collect_by_doc_id(drop_near_duplicates(docs), "doc_id") == sorted(
        set(groups)
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    values = [
        (None, "a b", "w"),
        (4, "a b", "y"),
        *[(4, "a b", "x")] * 2,
        (None, "c", "z"),
    ]
    docs = make_df(spark, values, "doc_id long, text string, source string")
    assert rows(drop_near_duplicates(docs)) == [(None, "c", "z"), (4, "a b", "x")]
    components = rows(group_near_duplicates(docs).select("doc_id", "component_id"))
    assert components == [(None, None), (None, 4), (4, 4), (4, 4), (4, 4)]
