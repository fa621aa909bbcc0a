"""Score documents by the cross-entropy difference between a target and a background model.

This is the selection criterion of Moore and Lewis, "Intelligent selection of language model
training data" (2010). The two n-gram models share the target vocabulary, n-gram order and
smoothing, and the background counts are scaled to the size of the target corpus. Both models are
trained without sampling and stay distributed, as does the vocabulary, which has no size limit.
Words and n-grams are identified by 64-bit keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm import gram_counts, tables
from viewtide.llm.batches import list_array, sizes_to_offsets, iter_text_slices
from viewtide.llm.expressions import null_to_empty
from viewtide.llm.findings import join_materialized
from viewtide.storage.scratch import Materialized

# Bytes of text per block, the unit of work for counting and scoring.
BLOCK_BYTES = 3 * 2**20

_MAX_ORDER = 3
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_MODELS = ("target", "background")
_ROWS = "doc_id array<long>, n_tokens array<long>, target array<long>, background array<long>"
# ``words`` holds the hashes of the block's distinct words, and ``tokens`` holds indices into it.
_SPLIT_BLOCKS = f"{_ROWS}, n_words long, words binary, tokens binary"
# Each vocabulary word counts toward ``n_known`` in exactly one block.
_BLOCKS = f"{_ROWS}, block long, n_known long, last_id long, ids binary"
_SCORES = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"


class _ModelMetadata(NamedTuple):
    """Model metadata sent to tasks. ``documents`` and ``tokens`` hold one count per model."""

    order: int
    prior: float
    outcomes: int
    last_id: int
    shards: int
    documents: list[int]
    tokens: list[int]


def score_documents(
    docs: DataFrame,
    target: Column,
    background: Column | None = None,
    order: int = 2,
    prior: float = 500.0,
    min_count: int = 2,
    per_token: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    The ``target`` and ``background`` predicates select each model's training rows; the background
    defaults to all rows. Losses are in bits per token. The score is target loss minus background
    loss, so lower is closer to the target. ``per_token`` adds the differences as ``token_scores``.

    Tokens are lowercased, whitespace-delimited words plus an end marker, which is the only token
    of a null or empty text. Each order is smoothed toward the next lower one with ``prior``
    pseudocounts, and unigrams use add-one smoothing. Scoring is leave-one-out: a row's own counts
    are excluded, but its duplicates still count. Words that occur fewer than ``min_count`` times
    in the target map to a single unknown token, as do all words if there are no target rows.
    """
    if not 1 <= order <= _MAX_ORDER:
        raise ValueError(f"order must lie between 1 and {_MAX_ORDER}")
    flags = zip(_MODELS, (target, F.lit(True) if background is None else background))
    labeled_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(null_to_empty("text")).alias("text"),
        *(flag.eqNullSafe(True).cast("long").alias(name) for name, flag in flags),
    )
    tokenized = labeled_docs.mapInArrow(
        partial(_split_blocks, BLOCK_BYTES), _SPLIT_BLOCKS
    )
    token_blocks = Materialized(
        tokenized.withColumn("block", F.monotonically_increasing_id()),
        **{f"{name}_documents": _sum_arrays(F.col(name)) for name in _MODELS},
        **{
            f"{name}_tokens": _sum_arrays(F.zip_with(name, "n_tokens", mul))
            for name in _MODELS
        },
        tokens=_sum_arrays(F.col("n_tokens")),
        words=F.sum("n_words"),
    )
    blocks = _encode_blocks(token_blocks, max(min_count, 1))
    token_blocks.discard()
    vocab_size, last_id = (blocks.totals[name] or 0 for name in ("known", "last_id"))
    corpus_sizes = (
        [token_blocks.totals[f"{m}_{unit}"] for m in _MODELS]
        for unit in ("documents", "tokens")
    )
    num_shards = _num_shards(order * token_blocks.totals["tokens"])
    metadata = _ModelMetadata(
        order, prior, vocab_size + 2, last_id, num_shards, *corpus_sizes
    )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        scores = _score_block(metadata, block.to_pylist()[0], responses)
        return scores if per_token else scores.drop_columns("token_scores")

    requests = blocks.rows.mapInArrow(
        partial(_request_counts, metadata), gram_counts.MESSAGES
    )
    responses = gram_counts.aggregate_requests(requests, len(_MODELS)).groupBy("block")
    schema = f"{_SCORES}, token_scores array<double>" if per_token else _SCORES
    return (
        blocks.rows.groupBy("block")
        .cogroup(responses)
        .applyInArrow(score_block, schema)
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document by its similarity to those labeled high quality and non-toxic."""
    labels_by_doc = tables.labels(spark, data_dir).groupBy("doc_id")
    is_target = (F.min("quality") == 1) & ~F.max("toxic").eqNullSafe(1)
    targets = Materialized(
        labels_by_doc.agg(is_target.alias("wanted")).filter("wanted")
    )
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return score_documents(
        join_materialized(docs, targets, "doc_id", "left"), F.col("wanted")
    )


def _sum_arrays(array_col: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.coalesce(F.sum(F.aggregate(array_col, zero, lambda acc, x: acc + x)), zero)


def _num_shards(keys: int) -> int:
    return max(1, math.ceil(keys / gram_counts.KEYS_PER_SHARD))


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercased words and the word count of each text."""
    # Trim first: with trailing whitespace, Arrow reads one byte too far and may miss that split.
    word_lists = pc.utf8_split_whitespace(
        pc.utf8_rtrim_whitespace(pc.utf8_lower(texts))
    )
    non_empty = pc.not_equal(word_lists.flatten(), "")
    row_indices = word_lists.value_parent_indices().filter(non_empty).to_numpy()
    return word_lists.flatten().filter(non_empty), np.bincount(
        row_indices, minlength=len(texts)
    )


def _split_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_text_slices(batches, block_bytes):
        words, word_counts = _split_words(batch["text"])
        encoded = words.dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), "<u8")
        columns = {"doc_id": batch["doc_id"], "n_tokens": word_counts + 1}
        columns |= {name: batch[name] for name in _MODELS}
        list_columns = {
            name: list_array(sizes_to_offsets([len(batch)]), values)
            for name, values in columns.items()
        }
        tokens = gram_counts.pack(encoded.indices.to_numpy())
        yield pa.record_batch(
            {
                **list_columns,
                "n_words": [len(hashes)],
                "words": [hashes.tobytes()],
                "tokens": [tokens],
            }
        )


def _word_keys(block: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's distinct word hashes in ascending order and each word's index into them."""
    keys, key_indices = np.unique(
        np.frombuffer(block["words"], "<i8"), return_inverse=True
    )
    return keys, key_indices[gram_counts.unpack(block["tokens"])]


def _encode_blocks(token_blocks: Materialized, min_count: int) -> Materialized:
    """Encode tokens as vocabulary ids. Each block looks up only the words it contains."""
    num_shards = _num_shards(token_blocks.totals["words"] or 0)

    def request_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            keys, word_indices = _word_keys(block)
            in_target = np.repeat(
                np.array(block["target"], bool), np.array(block["n_tokens"]) - 1
            )
            counts = np.bincount(word_indices[in_target], minlength=len(keys))
            yield gram_counts.build_requests(
                block["block"], keys, counts[None], num_shards
            )

    def encode_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        block = block_table.to_pylist()[0]
        keys, word_indices = _word_keys(block)
        vocab_ids, counted_in_block = (
            gram_counts.totals(keys, responses, num_shards, 2)
            if len(keys)
            else (keys, keys)
        )
        ids = np.where(vocab_ids > 0, vocab_ids - 1 + _FIRST_WORD, _UNKNOWN)[
            word_indices
        ]
        ids = np.insert(ids, np.cumsum(np.array(block["n_tokens"]) - 1), _BOUNDARY)
        passthrough = {
            name: block_table[name]
            for name in ("doc_id", "n_tokens", *_MODELS, "block")
        }
        packed = gram_counts.pack(ids)
        return pa.table(
            {
                **passthrough,
                "n_known": [counted_in_block.sum()],
                "last_id": [ids.max()],
                "ids": [packed],
            }
        )

    requests = token_blocks.rows.filter("n_words > 0").mapInArrow(
        request_ids, gram_counts.MESSAGES
    )
    responses = gram_counts.number(requests, min_count, num_shards).groupBy("block")
    blocks = (
        token_blocks.rows.groupBy("block")
        .cogroup(responses)
        .applyInArrow(encode_block, _BLOCKS)
    )
    return Materialized(blocks, known=F.sum("n_known"), last_id=F.max("last_id"))


def _build_ngram_keys(
    block: dict, order: int, last_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return distinct n-gram keys, key indices per order and token, and each token's row index.

    Token ids form the digits of a key. The base is odd, so a key that overflows 64 bits wraps
    around into a hash of all its digits. Trigram keys can overflow from 2.6 million ids onward.
    """
    ids = gram_counts.unpack(block["ids"])
    starts = sizes_to_offsets(block["n_tokens"])[:-1]
    ngrams = [ids]
    padding = 0
    base = (last_id + 1) | 1
    while len(ngrams) < order:
        context = np.roll(ngrams[-1], 1)
        padding = padding * base + _BOUNDARY
        context[starts] = padding
        ngrams.append(context * base + ids)
    keys, key_indices = np.unique(np.concatenate(ngrams), return_inverse=True)
    return (
        keys,
        key_indices.reshape(order, -1),
        np.repeat(np.arange(len(starts)), block["n_tokens"]),
    )


def _request_counts(
    metadata: _ModelMetadata, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        keys, ngram_indices, row_indices = _build_ngram_keys(
            block, metadata.order, metadata.last_id
        )
        training_masks = (np.array(block[name], bool)[row_indices] for name in _MODELS)
        counts = [
            np.bincount(ngram_indices[:, mask].ravel(), minlength=len(keys))
            for mask in training_masks
        ]
        yield gram_counts.build_requests(
            block["block"], keys, np.stack(counts), metadata.shards
        )


def _score_block(
    metadata: _ModelMetadata, block: dict, responses: pa.Table
) -> pa.Table:
    keys, ngram_indices, row_indices = _build_ngram_keys(
        block, metadata.order, metadata.last_id
    )
    totals = gram_counts.totals(keys, responses, metadata.shards, len(_MODELS))
    doc_lengths = np.array(block["n_tokens"])
    offsets = sizes_to_offsets(doc_lengths)
    in_doc_counts = []
    for indices in ngram_indices:
        _, inverse, count = np.unique(
            row_indices * len(keys) + indices, return_inverse=True, return_counts=True
        )
        in_doc_counts.append(count[inverse])

    losses = []
    for name, model_counts, num_docs, num_tokens in zip(
        _MODELS, totals, metadata.documents, metadata.tokens
    ):
        in_training = np.array(block[name])
        scale = metadata.tokens[0] / num_tokens if all(metadata.tokens) else 1.0
        probability = 1 / metadata.outcomes
        prior = metadata.outcomes
        context_count = (num_tokens - in_training * doc_lengths)[row_indices]
        for indices, in_doc_count in zip(ngram_indices, in_doc_counts):
            count = model_counts[indices] - in_doc_count * in_training[row_indices]
            probability = (scale * count + prior * probability) / (
                scale * context_count + prior
            )
            # The context of the next order is the n-gram that ends one token earlier.
            prior = metadata.prior
            context_count = np.roll(count, 1)
            context_count[offsets[:-1]] = num_docs - in_training
        losses.append(-np.log2(probability))

    target_loss, background_loss = (
        np.add.reduceat(loss, offsets[:-1]) / doc_lengths for loss in losses
    )
    return pa.table(
        {
            "doc_id": pa.array(block["doc_id"], pa.int64()),
            "n_tokens": doc_lengths,
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
            "token_scores": list_array(offsets, losses[0] - losses[1]),
        }
    )
