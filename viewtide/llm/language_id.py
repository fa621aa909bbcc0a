"""Language identification that labels each span of a mixed-language text.

A word's script narrows its candidates to the languages written in it. Each candidate scores the
word by its character n-grams, and Viterbi finds the best labeling of all words, with a penalty for
each language switch. Labeling is one pass over the texts, without a shuffle.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm import tables
from viewtide.llm.batches import (
    SLICE_BYTES,
    list_array,
    map_texts,
    sizes_to_offsets,
    struct_array,
    iter_text_slices,
)
from viewtide.llm.scripts import (
    NUM_SCRIPT_CODES,
    ScriptRanges,
    Words,
    split_words,
    script_ranges,
)

UNDETERMINED = "und"
# Penalty for a language switch, in nats. About three distinctive words outweigh it.
SWITCH_PENALTY = 12.0
# At half a megabyte per language, this bounds the size of the model sent to the executors.
MAX_LANGUAGES = 256

_ORDERS = 4
_BUCKET_BITS = 17
_BUCKETS = 2**_BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
# Share of each language's n-gram probability mass that is spread uniformly, for unseen n-grams.
_SMOOTHING = 0.02
# Minimum share of a language's letters in a script for the language to count as written in it.
_MIN_SCRIPT_SHARE = 0.02
_EXCLUDED_SCORE = -1e6

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64(), "lang": pa.string()})
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)


class LanguageModel(NamedTuple):
    """Per-language hashed n-gram ``weights`` and a mask of the scripts used (``written_in``)."""

    languages: list[str]
    weights: np.ndarray
    written_in: np.ndarray
    ranges: ScriptRanges


def fit_language_model(
    labeled_df: DataFrame, texts_per_language: int = 10_000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with no language or no letters.

    Larger languages are downsampled to about ``texts_per_language`` rows by a hash of the text,
    and duplicate texts count once.
    """
    train_df = labeled_df.select("lang", "text").filter(F.col("lang") != UNDETERMINED)
    lang_counts = train_df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    count_by_lang = F.from_json(
        F.lit(json.dumps(dict(lang_counts))), "map<string, long>"
    )
    is_sampled = (
        F.pmod(F.xxhash64("text"), count_by_lang[F.col("lang")]) < texts_per_language
    )
    sample_df = (
        train_df.filter(is_sampled)
        .select("lang", F.make_valid_utf8("text").alias("text"))
        .distinct()
    )
    ranges = script_ranges()
    feature_counts = (
        sample_df.mapInArrow(
            partial(_count_features, ranges), "lang string, feature long, n long"
        )
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    languages = sorted(feature_counts["lang"].unique().to_pylist())
    lang_idx = pc.index_in(
        feature_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts = np.zeros((len(languages), _BUCKETS + NUM_SCRIPT_CODES), np.float32)
    counts[lang_idx, feature_counts["feature"].to_numpy()] = feature_counts[
        "n"
    ].to_numpy()
    ngram_probs, script_shares = (
        part / part.sum(1, keepdims=True) for part in np.hsplit(counts, [_BUCKETS])
    )
    weights = np.log((1 - _SMOOTHING) * ngram_probs + _SMOOTHING / _BUCKETS) / _ORDERS
    return LanguageModel(languages, weights, script_shares >= _MIN_SCRIPT_SHARE, ranges)


def detect_language(
    text: Column | str, model: LanguageModel, penalty: float = SWITCH_PENALTY
) -> Column:
    """Return a struct of ``lang_pred``, ``score`` and ``spans`` (``start``, ``end``, ``lang``).

    ``lang_pred`` is the language whose spans contain the most letters, with ties broken by name.
    ``score`` is its share of all letters, weighted by span confidence. Letters in a script that no
    language uses count toward no language. Spans are 0-based, end-exclusive code point offsets.
    A null text, a text without letters or a model without languages gives ``und`` and score 0.
    """
    max_slice_bytes = 8 * SLICE_BYTES // max(len(model.languages), 16)
    return map_texts(
        text,
        partial(_predict_languages, model, penalty),
        _PREDICTION_TYPE,
        max_slice_bytes,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Return ``doc_id`` and the fields of ``detect_language`` for each row."""
    labeled_df = docs.select(
        "doc_id", detect_language("text", model, penalty).alias("labels")
    )
    return labeled_df.select("doc_id", "labels.*")


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep only the rows identified as a known language with at least ``min_score``.

    Texts without letters are always dropped. A model without languages drops nothing else.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = detect_language("text", model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on three quarters of the corpus and label every document."""
    docs = tables.documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    prediction = detect_language("text", fit_language_model(docs.filter(~is_held_out)))
    labeled_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("labels")
    )
    return labeled_df.select("doc_id", "held_out", "labels.*")


def find_best_spans(
    scores: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Run Viterbi over ``scores`` and return each span's first word index and language index.

    ``scores`` has a row per word and a column per language, for consecutive texts whose lengths
    are ``word_counts``. Each Viterbi step is vectorized across all texts.
    """
    longest_first = np.argsort(-word_counts)[: np.count_nonzero(word_counts)]
    first_word = sizes_to_offsets(word_counts)[longest_first]
    word_counts = word_counts[longest_first]
    relative_scores = np.empty_like(scores)
    state = np.zeros_like(scores[first_word])
    for step, num_active in enumerate(
        np.searchsorted(-word_counts, -np.arange(word_counts[0])).tolist()
    ):
        word_idx = first_word[:num_active] + step
        state = np.maximum(state[:num_active], -penalty) + scores[word_idx]
        state -= state.max(axis=1, keepdims=True)
        relative_scores[word_idx] = state

    is_span_start = np.roll(relative_scores, 1, axis=0) < -penalty
    is_span_start[first_word] = True
    backpointers = np.maximum.accumulate(
        is_span_start * np.arange(len(scores), dtype=np.int32)[:, None]
    )
    labels = np.full(len(scores), -1)
    last_word = first_word + word_counts - 1
    while len(last_word):
        lang_idx = relative_scores[last_word].argmax(axis=1)
        start = backpointers[last_word, lang_idx]
        labels[start] = lang_idx
        last_word = start[start > first_word] - 1
        first_word = first_word[start > first_word]
    span_starts = np.flatnonzero(labels >= 0)
    return span_starts, labels[span_starts]


def _ngram_buckets(words: Words) -> Iterator[np.ndarray]:
    """Yield, for each order, the hash bucket of the within-word n-gram ending at each symbol."""
    context = np.zeros_like(words.symbols)
    for order in range(1, _ORDERS + 1):
        ngram_hash = (context + words.symbols + np.uint32(order << 24)) * _MULTIPLIER
        yield (ngram_hash >> (32 - _BUCKET_BITS)).astype(np.intp)
        context = np.roll(ngram_hash * (words.symbols != 0), 1)


def _count_features(
    ranges: ScriptRanges, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts_by_lang = defaultdict(
        lambda: np.zeros(_BUCKETS + NUM_SCRIPT_CODES, np.int64)
    )
    for batch in iter_text_slices(batches):
        for lang in batch["lang"].unique().to_pylist():
            words = split_words(
                batch["text"].filter(pc.equal(batch["lang"], lang)), ranges
            )
            np.add.at(counts_by_lang[lang][_BUCKETS:], words.script, words.length)
            for buckets in _ngram_buckets(words):
                counts_by_lang[lang][:_BUCKETS] += np.bincount(
                    buckets, minlength=_BUCKETS
                )
    for lang, counts in counts_by_lang.items():
        feature_ids = np.flatnonzero(counts)
        langs = pa.repeat(lang, len(feature_ids))
        yield pa.record_batch(
            {"lang": langs, "feature": feature_ids, "n": counts[feature_ids]}
        )


def _score_words(model: LanguageModel, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log-likelihood per language, and whether any language uses its script."""
    has_known_script = model.written_in.any(axis=0)[words.script]
    scores = np.zeros((len(has_known_script), len(model.languages)), np.float32)
    scores[has_known_script] = _EXCLUDED_SCORE
    buckets = list(_ngram_buckets(words))
    for lang_idx, (weights, scripts) in enumerate(zip(model.weights, model.written_in)):
        if (is_candidate := scripts[words.script]).any():
            log_likelihood = np.add.reduceat(
                sum(map(weights.take, buckets)), words.first_symbol
            )
            np.copyto(
                scores[:, lang_idx],
                np.maximum(log_likelihood, _EXCLUDED_SCORE / 2),
                where=is_candidate,
            )
    return scores, has_known_script


def _predict_languages(
    model: LanguageModel, penalty: float, texts: pa.Array
) -> pa.StructArray:
    words = split_words(texts, model.ranges)
    num_texts = len(texts)
    if not model.languages or not len(words.text):
        return struct_array(
            _PREDICTION_TYPE,
            [UNDETERMINED] * num_texts,
            [0.0] * num_texts,
            [[]] * num_texts,
        )
    scores, has_known_script = _score_words(model, words)
    first_word, lang_idx = find_best_spans(scores, np.bincount(words.text), penalty)
    text_idx = words.text[first_word]
    last_word = np.append(first_word[1:], len(scores)) - 1

    span_scores = np.add.reduceat(scores, first_word, dtype=np.float64)
    odds = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = odds[np.arange(len(first_word)), lang_idx] / odds.sum(axis=1)
    support = np.zeros((num_texts, len(model.languages)))
    np.add.at(
        support,
        (text_idx, lang_idx),
        confidence * np.add.reduceat(words.length * has_known_script, first_word),
    )
    letter_counts = np.bincount(words.text, words.length, num_texts)

    lang_names = np.array(model.languages, object)
    span_ends = words.start[last_word] + words.length[last_word]
    spans = struct_array(
        _SPAN_TYPE, words.start[first_word], span_ends, lang_names[lang_idx]
    )
    return struct_array(
        _PREDICTION_TYPE,
        np.where(letter_counts > 0, lang_names[support.argmax(axis=1)], UNDETERMINED),
        support.max(axis=1) / np.maximum(letter_counts, 1),
        list_array(sizes_to_offsets(np.bincount(text_idx, minlength=num_texts)), spans),
    )
