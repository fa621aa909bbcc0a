import string

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    apply_random_edits,
    random_text,
)
from viewtide.llm.substring_dedup import (
    ChunkingConfig,
    chunk_text,
    dedup_passages,
    gear_hashes,
    substring_dedup,
)


def collect_chunk_texts(docs):
    """Return the list of chunk texts for each document."""
    chunked = collect_by_doc_id(
        docs.withColumn("chunks", chunk_text("text")), "text", "chunks"
    )
    return [
        [text[c["start"] :][: c["length"]] for c in chunks] for text, chunks in chunked
    ]


def test_gear_hashes_match_sequential_rolling_hash(rng):
    code_points = np.array([rng.randrange(0x110000) for _ in range(100)], np.uint32)
    expected = [0]
    for code_point in code_points:
        expected.append(
            (2 * expected[-1] + int(gear_hashes(code_point[None])[0])) % 2**16
        )
    assert gear_hashes(code_points).tolist() == expected[1:]


def test_chunking_is_lossless_and_independent_of_partitioning(spark, rng):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 1_000,
        *(random_text(rng, word_count) for word_count in range(1, 60)),
    ]
    docs = corpus(spark, texts)
    chunks = collect_chunk_texts(docs)
    assert list(map("".join, chunks)) == [text or "" for text in texts]
    assert all(
        0 < len(chunk) <= ChunkingConfig().longest
        for doc_chunks in chunks
        for chunk in doc_chunks
    )
    assert (
        collect_chunk_texts(docs.repartition(1).sortWithinPartitions("text")) == chunks
    )


@pytest.mark.parametrize("space", [" ", ""])
def test_insertion_changes_only_nearby_chunks(spark, rng, space):
    text = random_text(rng, 800, "abc日本語😀").replace(" ", space)
    before, after = collect_chunk_texts(
        corpus(spark, [text, f"{text[:2_000]}new{text[2_000:]}"])
    )
    assert len(before) > 80 and len(set(after) - set(before)) <= 3


def test_keeps_only_first_occurrence_of_duplicate_passage(spark, rng):
    passages = [random_text(rng, 51) for _ in range(100)]
    phrase = random_text(rng, 12)
    parts = [
        (
            random_text(rng, rng.randint(1, 50)),
            passage,
            f"{random_text(rng, 20)} {phrase}",
        )
        for passage in passages * 2
    ]
    actual = collect_by_doc_id(
        dedup_passages(corpus(spark, map(" ".join, parts))), "text", "removed_chars"
    )
    assert actual[:100] == [(" ".join(part), 0) for part in parts[:100]]
    for (prefix, passage, suffix), (text, removed_chars) in zip(
        parts[100:], actual[100:]
    ):
        assert (text, removed_chars) == (f"{prefix} {suffix}", len(passage) + 1)


def test_near_duplicate_retains_only_new_words(spark, rng):
    first = random_text(rng, 120)
    second = random_text(rng, 120)
    texts = [
        f"{first} old {second}",
        f"{first} older words {second}",
        f"{first} {second}",
    ]
    actual = collect_by_doc_id(
        dedup_passages(corpus(spark, texts)), "text", "removed_spans"
    )
    assert [text for text, _ in actual] == [texts[0], "older words ", ""]
    assert actual[2][1] == [{"start": 0, "end": len(texts[2])}]


def test_minimum_match_length_is_exact(spark, rng):
    sizes = [127, 128, 130, 160, 200] * 20
    passages = [f"{random_text(rng, 60)[: size - 3]}x" for size in sizes]
    texts = [f"{n:03}< {passage} >" for n, passage in enumerate(passages)]
    texts += [
        f"{random_text(rng, rng.randint(1, 30))} {passage} end" for passage in passages
    ]
    removed_chars = collect_by_doc_id(
        dedup_passages(corpus(spark, texts)), "removed_chars"
    )
    assert removed_chars == [0] * 100 + [
        size - 1 if size >= 128 else 0 for size in sizes
    ]


def test_deduplicates_periodic_text_regardless_of_offset(spark):
    runs = [unit * (140 // len(unit)) for unit in ("=", "ab", "la ", "1234567")]
    texts = [f"< {run} >" for run in runs] + [
        f"some other words {run} end" for run in runs
    ]
    actual = collect_by_doc_id(
        dedup_passages(corpus(spark, texts), within_documents=False), "text"
    )
    assert actual == texts[:4] + ["some other words end"] * 4


def test_job_removes_and_reports_within_document_duplicates(spark, rng, tmp_path):
    shared = random_text(rng, 60)
    intra_doc = random_text(rng, 70)
    texts = [
        f"1 {shared} 2 {shared} 3",
        f"4 {shared} 5 {intra_doc} 6 {shared} 7 {intra_doc} 8",
        None,
    ]
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    deduped_df = substring_dedup(spark, str(tmp_path))
    assert collect_by_doc_id(deduped_df, "text") == [
        f"1 {shared} 2 3",
        f"4 5 {intra_doc} 6 7 8",
        None,
    ]
    assert collect_by_doc_id(deduped_df, "removed_chars", "self_repeat_chars") == [
        (len(shared) + 1, len(shared) + 1),
        (2 * len(shared) + len(intra_doc) + 3, len(intra_doc) + 1),
        (0, 0),
    ]


def reference_repeated_spans(texts, window_size, within_documents):
    """Return each text's spans covered by previously seen windows, trimmed to word boundaries."""
    first_seen, spans_by_doc = {}, []
    for doc_id, text in enumerate(texts):
        covered = np.zeros(len(text), bool)
        for pos in range(len(text) - window_size + 1):
            if first_seen.setdefault(text[pos : pos + window_size], (doc_id, pos)) < (
                doc_id,
                pos if within_documents else 0,
            ):
                covered[pos : pos + window_size] = True
        bounds = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(
            -1, 2
        )
        spans = (trim_to_word_boundaries(text, *span) for span in bounds.tolist())
        spans_by_doc.append(
            [{"start": start, "end": end} for start, end in spans if start < end]
        )
    return spans_by_doc


def trim_to_word_boundaries(text, start, end):
    def find_whitespace(first, last):
        positions = range(max(first, 0), min(last + 1, len(text)))
        return [pos for pos in positions if text[pos] in string.whitespace]

    if start and (start_spaces := find_whitespace(start - 1, start + 32)):
        start = next(pos + 1 for pos in start_spaces if pos + 1 not in start_spaces)
    if end < len(text) and (end_spaces := find_whitespace(end - 33, end)):
        end = min(end, end_spaces[-1] + 1)
    return start, end


def without(text, spans):
    for span in reversed(spans):
        text = text[: span["start"]] + text[span["end"] :]
    return text


@pytest.mark.parametrize("size", [24, 128])
@pytest.mark.parametrize("within", [False, True])
def test_sample_corpus_deduplication_matches_brute_force(
    spark, rng, sample_texts, within, size
):
    bom_text = f"\ufeff😀 {max(sample_texts, key=len)}"
    # Synthetic data: a repeated passage whose copies are corrupted at different positions.
    repeated_passage = f"{random_text(rng, 45)} " * 4
    variants = [apply_random_edits(rng, repeated_passage, 6) for _ in range(20)]
    variants += [variant.replace(" ", "") for variant in variants]
    texts = [*sample_texts, *EDGE_CASE_TEXTS[1:], "😀é " * 500, bom_text, *variants]
    spans = reference_repeated_spans(texts, size, within)
    deduped_df = dedup_passages(corpus(spark, texts), size, within_documents=within)
    assert collect_by_doc_id(deduped_df, "text", "removed_spans") == list(
        zip(map(without, texts, spans), spans)
    )
    removed_chars, cross_doc_chars = (
        np.array(
            [
                sum(span["end"] - span["start"] for span in doc_spans)
                for doc_spans in spans_by_doc
            ]
        )
        for spans_by_doc in (spans, reference_repeated_spans(texts, size, False))
    )
    char_counts = collect_by_doc_id(deduped_df, "removed_chars", "self_repeat_chars")
    assert char_counts == list(zip(removed_chars, removed_chars - cross_doc_chars))
