"""Exact substring deduplication using content-defined chunking.

A duplicate passage consists of *windows*: minimum-length substrings that also occur earlier in the
corpus. A rolling gear hash is computed over each text, and each window selects the position of its
minimum hash as a cut point, taking the leftmost on ties (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Identical windows select the same cut point wherever they occur, even in
periodic text, so comparing only chunks with the same ending misses no duplicates. Chunks whose
digests also match are deduplicated as a whole; the rest are compared window by window.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.llm import tables
from viewtide.llm.batches import (
    code_points,
    list_array,
    map_texts,
    sizes_to_offsets,
    struct_array,
)
from viewtide.llm.expressions import (
    decode_fixed_width,
    slice_fixed_width,
    encode_fixed_width,
    let,
)
from viewtide.llm.findings import (
    document_key,
    join_materialized,
    find_later_duplicates,
    shuffle_join,
    with_findings,
)
from viewtide.storage.scratch import Materialized

# Shorter matches are treated as common phrases rather than duplicate passages.
MIN_PASSAGE_CHARS = 128
# A word is kept intact if it overlaps a passage by at most this many characters. Text without
# spaces is cut at the exact character position.
_WORD_CHARS = 32

# Hash width. The hash shifts one bit per character, so this is also the rolling window size.
_HASH_BITS = 16
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(str(n).encode()) for n in range(4096)]
).astype(np.uint16)
_CHUNK_TYPE = pa.struct(
    dict.fromkeys(["start", "length", "first_window", "windows"], pa.int32())
    | dict.fromkeys(["ending", "digest"], pa.int64())
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunk size settings: about ``2 * radius`` characters on average, and at most ``longest``."""

    radius: int = 16
    longest: int = 120

    def __post_init__(self) -> None:
        if not 0 < self.radius < self.longest:
            raise ValueError("radius must lie between 0 and longest")


def chunk_text(
    text: Column | str,
    chunking: ChunkingConfig = ChunkingConfig(),
    min_chars: int = MIN_PASSAGE_CHARS,
) -> Column:
    """Split text into chunks, with ``start`` and ``length`` in code points.

    ``windows`` counts the consecutive ``min_chars`` windows, starting at ``first_window``, that
    selected the chunk's end as their cut point. ``digest`` hashes all the text they cover, and
    ``ending`` hashes the suffix before the cut point that they all contain. Both are undefined for
    a chunk with no windows.
    """
    return map_texts(
        text, partial(_chunk_batch, chunking, min_chars), pa.list_(_CHUNK_TYPE)
    )


def dedup_passages(
    docs: DataFrame,
    min_chars: int = MIN_PASSAGE_CHARS,
    chunking: ChunkingConfig = ChunkingConfig(),
    within_documents: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text`` and details of the removed passages.

    Substrings of at least ``min_chars`` characters that occur in an earlier document are removed,
    keeping the first occurrence. Leading whitespace and partially covered words are preserved.
    ``chunking`` affects only performance, never the result.
    Duplicates within a document, such as a refrain, are removed only with ``within_documents``.

    ``removed_spans`` are zero-based, half-open (``start``, ``end``) code point ranges in the
    original text, and their lengths sum to ``removed_chars``. Of those, ``self_repeat_chars`` are
    duplicated only within the document; the rest occur in earlier documents. Null and empty texts
    are returned unchanged.
    """
    if min_chars < 1:
        raise ValueError("min_chars must be positive")
    duplicates = _find_repeated_spans(docs, min_chars, chunking)
    if not within_documents:
        duplicates = duplicates.filter("copied")
    passages = (
        _merge_spans(duplicates)
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.flatten(F.collect_list("copies")).alias("copies"),
        )
    )
    findings = Materialized(passages, entries=F.sum(F.size("spans") + F.size("copies")))
    annotated = with_findings(docs, findings)
    text = F.col("row.text")
    cross_doc_chars = _total_span_length(
        _trim_to_word_boundaries(text, F.col("copies"))
    )
    return annotated.withColumn(
        "spans", _trim_to_word_boundaries(text, F.col("spans"))
    ).select(
        "row.doc_id",
        _remove_spans(text, F.col("spans")).alias("text"),
        _total_span_length(F.col("spans")).alias("removed_chars"),
        F.coalesce("spans", F.array()).alias("removed_spans"),
        (_total_span_length(F.col("spans")) - cross_doc_chars).alias(
            "self_repeat_chars"
        ),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages within and across documents, keeping the first occurrence."""
    return dedup_passages(tables.documents(spark, data_dir), within_documents=True)


def gear_hashes(chars: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[character]`` at each position by recursive doubling."""
    hashes = _GEAR_TABLE[chars % len(_GEAR_TABLE)]
    stride = 1
    while stride < _HASH_BITS:
        hashes[stride:] += hashes[:-stride] << stride
        stride *= 2
    return hashes


def _sliding_argmin(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``window_size`` values."""
    minima = values.astype(np.int64) << 32 | np.arange(len(values))
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return minima.astype(np.int32)


def _cuts(
    chars: np.ndarray, offsets: np.ndarray, radius: int, min_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Return the cut points, the first window and window count of each, and the ending length."""
    # Prefer whitespace so that cut points fall on word boundaries where possible.
    ranks = (
        gear_hashes(chars) >> 1 | (chars > ord(" ")).astype(np.uint16) << _HASH_BITS - 1
    )
    # Candidates are a window's last positions, where the hash is independent of preceding text.
    num_candidates = max(1, min(4 * radius, min_chars // 2, min_chars - _HASH_BITS))
    ending_len = min_chars - num_candidates + 1
    counts = np.maximum(np.diff(offsets) - min_chars, 0)
    windows = np.arange(counts.sum()) + np.repeat(
        offsets[:-1] - sizes_to_offsets(counts)[:-1], counts
    )
    argmins = _sliding_argmin(ranks[ending_len - 1 :], num_candidates)[windows]
    run_starts = np.flatnonzero(np.diff(argmins, prepend=-1))
    return (
        argmins[run_starts] + ending_len,
        windows[run_starts],
        np.diff(run_starts, append=len(windows)),
        ending_len,
    )


def _chunk_batch(
    chunking: ChunkingConfig, min_chars: int, texts: pa.Array
) -> pa.ListArray:
    chars, offsets = code_points(texts)
    cuts, *window_ranges, ending_len = _cuts(chars, offsets, chunking.radius, min_chars)
    starts = np.sort(np.concatenate([offsets[:-1], cuts]))
    ends = np.sort(np.concatenate([offsets[1:] - 1, cuts]))

    num_splits = -((starts - ends) // chunking.longest)
    split_idx = np.arange(num_splits.sum()) - np.repeat(
        sizes_to_offsets(num_splits)[:-1], num_splits
    )
    starts = np.repeat(starts, num_splits) + split_idx * chunking.longest
    ends = np.minimum(np.repeat(ends, num_splits), starts + chunking.longest)

    first_window = starts.copy()
    num_windows = np.zeros_like(starts)
    cut_idx = np.searchsorted(ends, cuts)
    first_window[cut_idx], num_windows[cut_idx] = window_ranges
    encoded = chars.tobytes()
    endings = _digests(encoded, np.maximum(ends - ending_len, 0), ends)
    digests = _digests(
        encoded, first_window, first_window + num_windows + min_chars - 1
    )
    chunk_offsets = np.searchsorted(starts, offsets)
    text_start = np.repeat(offsets[:-1], np.diff(chunk_offsets))
    columns = (
        starts - text_start,
        ends - starts,
        first_window - text_start,
        num_windows,
        endings,
        digests,
    )
    return list_array(chunk_offsets, struct_array(_CHUNK_TYPE, *columns))


def _digests(encoded: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hash_fn = xxhash.xxh3_64_intdigest
    spans = zip((4 * starts).tolist(), (4 * ends).tolist())
    return np.array(
        [hash_fn(encoded[start:end]) for start, end in spans], np.uint64
    ).view(np.int64)


def _find_repeated_spans(
    docs: DataFrame, min_chars: int, chunking: ChunkingConfig
) -> DataFrame:
    """Return the exact spans of previously seen windows; ``copied`` flags cross-document ones."""
    chunks, first_occurrences = _find_duplicate_endings(docs, min_chars, chunking)
    is_duplicate = F.struct("doc", "start") > F.col("first")
    is_cross_doc = F.col("doc") != F.col("first.doc")
    endings = first_occurrences.rows.groupBy("ending")
    endings = endings.agg(
        F.count("*").alias("variants"), F.min("first.doc").alias("oldest")
    )
    ambiguous_endings = Materialized(endings.filter("variants > 1").drop("variants"))
    first_occurrences.discard()
    # Chunks with the same ending but different digests may still share windows. Check duplicates
    # within a document too, since their windows may also occur in an earlier document.
    candidates = shuffle_join(
        chunks.rows.filter(~is_cross_doc), ambiguous_endings, "ending"
    )
    candidates = candidates.filter(~is_duplicate | (F.col("doc") > F.col("oldest")))
    windows = _windows(docs, candidates, min_chars)
    ambiguous_endings.discard()
    dup_windows = find_later_duplicates(windows.rows).withColumn("windows", F.lit(1))
    windows.discard()
    duplicates = chunks.rows.filter(is_duplicate).unionByName(
        dup_windows, allowMissingColumns=True
    )
    end = F.col("start") + F.col("windows") + min_chars - 1
    return duplicates.select(
        "doc", "start", end.alias("end"), is_cross_doc.alias("copied")
    )


def _find_duplicate_endings(
    docs: DataFrame, min_chars: int, chunking: ChunkingConfig
) -> tuple[Materialized, Materialized]:
    """Return the chunks with a duplicate ``ending`` and a table of their first occurrences.

    Each chunk includes its ``first`` occurrence. From here on, a chunk's ``start`` is the start of
    its first window.
    """
    chunked = docs.select(
        document_key(), chunk_text("text", chunking, min_chars).alias("chunks")
    )
    chunks = Materialized(
        chunked.select("doc", F.inline_outer("chunks"))
        .filter("windows > 0")
        .select(
            "doc", F.col("first_window").alias("start"), "windows", "ending", "digest"
        )
    )
    dup_endings = Materialized(
        chunks.rows.groupBy("ending").count().filter("count > 1").drop("count")
    )
    candidates = Materialized(
        shuffle_join(chunks.rows, dup_endings, "ending", "left_semi")
    )
    chunks.discard()
    dup_endings.discard()
    join_keys = ["ending", "digest"]
    first = F.min(F.struct("doc", "start")).alias("first")
    first_occurrences = Materialized(candidates.rows.groupBy(*join_keys).agg(first))
    joined = Materialized(
        shuffle_join(candidates.rows, first_occurrences, join_keys).drop("digest")
    )
    candidates.discard()
    return joined, first_occurrences


def _windows(docs: DataFrame, chunks: DataFrame, min_chars: int) -> Materialized:
    """Explode ``chunks`` into one row per window, with ``doc``, ``start`` and ``digest``."""
    ranges = chunks.groupBy("doc").agg(
        F.collect_set(F.struct("start", "windows")).alias("asked")
    )
    materialized_ranges = Materialized(ranges, entries=F.sum(F.size("asked") / 4))

    def attach_text(encoded: Column, chunk: Column) -> Column:
        size = chunk["windows"] + min_chars - 1
        return chunk.withField(
            "fixed", slice_fixed_width(encoded, chunk["start"], size)
        )

    text = encode_fixed_width(F.make_valid_utf8("text"))
    slices = let(
        text,
        lambda encoded: F.transform("asked", lambda chunk: attach_text(encoded, chunk)),
    )
    offsets = F.explode(F.sequence(F.lit(0), F.col("windows") - 1)).alias("step")
    digest = F.xxhash64(slice_fixed_width(F.col("fixed"), F.col("step"), min_chars))
    return Materialized(
        join_materialized(
            docs.select(document_key(), "text"), materialized_ranges, "doc"
        )
        .select("doc", F.inline(slices))
        .select("doc", "start", "fixed", offsets)
        .select(
            "doc",
            (F.col("start") + F.col("step")).alias("start"),
            digest.alias("digest"),
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans per ``doc``, listing ``copied`` parts in ``copies``."""
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    by_origin = _group_overlapping_spans(spans.repartition("doc"), "doc", "copied").agg(
        *bounds
    )
    copies = F.collect_list(F.when(F.col("copied"), F.struct("start", "end")))
    return _group_overlapping_spans(by_origin, "doc").agg(
        *bounds, copies.alias("copies")
    )


def _group_overlapping_spans(spans: DataFrame, *keys: str) -> GroupedData:
    """Group adjacent or overlapping spans with the same ``keys`` (gaps and islands)."""
    window_spec = Window.partitionBy(*keys).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > prev_max_end)
        .withColumn("gaps", F.count_if("after_gap").over(window_spec))
        .groupBy(*keys, "gaps")
    )


def _trim_to_word_boundaries(text: Column, spans: Column) -> Column:
    """Trim partial words and leading whitespace from ``spans``."""

    def trim_span(encoded: Column, span: Column) -> Column:
        start, end = span["start"], span["end"]
        # Scan inward from both ends, starting at the first character outside the span.
        head = decode_fixed_width(
            slice_fixed_width(encoded, start - 1, _WORD_CHARS + 2)
        )
        lookback = F.least(end, F.lit(_WORD_CHARS + 1))
        tail = F.reverse(
            decode_fixed_width(slice_fixed_width(encoded, end - lookback, lookback + 1))
        )
        left_trim = F.greatest(
            F.length(F.regexp_extract(head, r"^\S*\s+", 0)) - 1, F.lit(0)
        )
        right_trim = F.length(F.regexp_extract(tail, r"^\S(\S*)\s", 1))
        return F.struct(
            F.when(start > 0, start + left_trim).otherwise(start).alias("start"),
            F.when(4 * end < F.length(encoded), end - right_trim)
            .otherwise(end)
            .alias("end"),
        )

    trimmed = let(
        encode_fixed_width(text),
        lambda encoded: F.transform(spans, lambda span: trim_span(encoded, span)),
    )
    return F.when(
        spans.isNotNull(), F.filter(trimmed, lambda span: span["start"] < span["end"])
    )


def _total_span_length(spans: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.coalesce(
        F.aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"]),
        zero,
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.length(text))

    def extract_remaining(encoded: Column) -> Column:
        return F.zip_with(
            starts,
            ends,
            lambda start, end: decode_fixed_width(
                slice_fixed_width(encoded, start, end - start)
            ),
        )

    return F.when(spans.isNull(), text).otherwise(
        F.array_join(let(encode_fixed_width(text), extract_remaining), "")
    )
