import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import collect_by_doc_id, corpus
from viewtide.llm import cross_entropy, gram_counts, tables
from viewtide.llm.cross_entropy import lm_scoring, score_documents


def reference_token_losses(doc_tokens, train_docs, vocab_size, scale, order, prior):
    """Compute per-token losses with a reference n-gram model fit on tokenized ``train_docs``."""

    def get_ngrams(tokens):
        padded = ["<start>"] * order + tokens
        ends = range(order + 1, len(padded) + 1)
        return [
            [tuple(padded[end - n : end]) for n in range(1, order + 1)] for end in ends
        ]

    counts = Counter(
        ngram for doc in train_docs for ngrams in get_ngrams(doc) for ngram in ngrams
    )
    context_counts = Counter(ngram[:-1] for ngram in counts.elements())
    losses = []
    for ngrams in get_ngrams(doc_tokens):
        prob, weight = 1 / vocab_size, vocab_size
        for ngram in ngrams:
            ngram_count = scale * counts[ngram]
            context_count = scale * context_counts[ngram[:-1]]
            prob = (ngram_count + weight * prob) / (context_count + weight)
            weight = prior
        losses.append(-math.log2(prob))
    return np.array(losses)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_leave_one_out_reference(spark, rng, monkeypatch, order):
    monkeypatch.setattr(cross_entropy, "BLOCK_BYTES", 300)
    monkeypatch.setattr(gram_counts, "KEYS_PER_SHARD", 150)
    words = ["a", "A", "b", "c", "é", "😀"] * 9 + [f"rare{n}" for n in range(25)]
    texts = ["  ".join(rng.choices(words, k=rng.randint(1, 40))) for _ in range(40)]
    texts += [None, "", " \n", texts[0], texts[1]]
    doc_words = [(text or "").lower().split() for text in texts]
    train_ids = [i for i in range(len(texts)) if i % 3 == 0], [
        i for i in range(len(texts)) if i % 5
    ]
    vocab = {
        word
        for word, n in Counter(w for i in train_ids[0] for w in doc_words[i]).items()
        if n > 1
    }
    tokens = [
        [w if w in vocab else "<unknown>" for w in doc] + ["<end>"] for doc in doc_words
    ]
    train_sizes = [sum(len(tokens[i]) for i in ids) for ids in train_ids]

    filters = F.col("doc_id") % 3 == 0, F.col("doc_id") % 5 != 0
    scored = score_documents(
        corpus(spark, texts), *filters, order=order, prior=5, per_token=True
    )
    actual = collect_by_doc_id(
        scored, "n_tokens", "target_loss", "background_loss", "score", "token_scores"
    )
    assert len(actual) == len(texts)
    for doc_id, (*doc_metrics, token_scores) in enumerate(actual):
        train_sets = ([tokens[i] for i in ids if i != doc_id] for ids in train_ids)
        target, background = (
            reference_token_losses(
                tokens[doc_id],
                train_docs,
                len(vocab) + 2,
                train_sizes[0] / size,
                order,
                5,
            )
            for train_docs, size in zip(train_sets, train_sizes)
        )
        means = target.mean(), background.mean(), (target - background).mean()
        assert doc_metrics == pytest.approx([len(target), *means])
        assert token_scores == pytest.approx(target - background)


@pytest.mark.parametrize(
    "word, filler", [("rare", 2**21), ("long" * 20, 32)], ids=["rare", "long"]
)
def test_word_seen_twice_is_in_vocabulary_for_any_word_length_or_target_size(
    spark, word, filler
):
    texts = [
        word,
        "unseen",
        "once",
        f"{word} {word} once",
        *["a " * (filler // 32)] * 32,
    ]
    scored = score_documents(corpus(spark, texts), F.col("doc_id") > 2, order=1)
    probs = np.array([2 + 1, 1 + 1, 1 + 1, 33 + 1]) / (filler + 3 + 33 + 4)
    losses = -(np.log2(probs[:3]) + np.log2(probs[3])) / 2
    assert collect_by_doc_id(scored, "target_loss")[:3] == pytest.approx(losses)


def test_vocabulary_supports_over_a_million_words(spark):
    size = 2**20 + 2**10
    texts = [" ".join(f"w{n}" for n in range(offset, size, 8)) for offset in range(8)]
    scored = score_documents(
        corpus(spark, ["w0", *texts, *texts]), F.col("doc_id") > 0, order=1
    )
    probs = np.array([2 + 1, 16 + 1]) / (2 * size + 16 + size + 2)
    assert collect_by_doc_id(scored, "target_loss")[0] == pytest.approx(
        -np.log2(probs).mean(), rel=1e-12
    )


def test_scores_all_documents_when_target_set_is_empty(spark):
    scored = score_documents(corpus(spark, ["a b", "a", None]), F.lit(None))
    assert np.isfinite(collect_by_doc_id(scored, "score")).sum() == 3


def test_pack_unpack_round_trip():
    values = np.array([0, 1, -1, 2**63 - 1, -(2**63)])
    assert gram_counts.unpack(gram_counts.pack(values)).tolist() == values.tolist()


def test_low_quality_text_scores_higher_than_high_quality_text(spark, medium_dir):
    scored = lm_scoring(spark, medium_dir).join(
        tables.labels(spark, medium_dir), "doc_id"
    )
    score, quality = np.array(collect_by_doc_id(scored, "score", "quality")).T
    assert np.greater.outer(score[quality == 0], score[quality == 1]).mean() > 0.75


def test_split_words_strips_trailing_space_regardless_of_buffer_padding(monkeypatch):
    # Pad the buffer with synthetic bytes. Stub out lowercasing, since a copy would discard them.
    buffers = [
        None,
        pa.py_buffer(np.array([0, 2], np.int32)),
        pa.py_buffer(b"a " + b"\xff" * 8),
    ]
    monkeypatch.setattr(cross_entropy.pc, "utf8_lower", lambda texts: texts)
    words, _ = cross_entropy._split_words(
        pa.Array.from_buffers(pa.string(), 1, buffers)
    )
    assert words.to_pylist() == ["a"]
