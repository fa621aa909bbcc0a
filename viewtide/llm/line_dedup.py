"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Each line is first reduced to a digest and its segment keys. Exact duplicates are found from the
digests alone. Only lines that share a segment with a different line go through the edit-distance
join, once per distinct line. Everything uses built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm import tables
from viewtide.llm.edit_join import find_earlier_neighbors, segment_keys
from viewtide.llm.expressions import WORD_PATTERN, index_range, let
from viewtide.llm.findings import (
    document_key,
    join_materialized,
    find_later_duplicates,
    with_findings,
)
from viewtide.storage.scratch import Materialized

MAX_EDITS = 2
# Minimum length for near-duplicate matching. In a shorter line, a few edits change the meaning.
MIN_NEAR_LENGTH = 20


def dedup_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_near_length: int = MIN_NEAR_LENGTH
) -> DataFrame:
    """Return ``doc_id``, ``text`` without duplicate lines, and removal details for each row.

    Lines are split on LF. A line is removed if it equals an earlier line in any document, including
    its own, or if both have at least ``min_near_length`` code points and are within ``max_edits``.
    No two remaining lines are duplicates, except for blank lines, which are always kept. A null
    text stays null. ``removed_lines`` holds 0-based line numbers, of which ``n_exact`` were exact
    duplicates and ``n_near`` were near duplicates.
    """
    findings_df = with_findings(
        docs, _find_lines_to_remove(docs, max_edits, min_near_length)
    )
    return findings_df.select(
        "row.doc_id",
        _remaining_text().alias("text"),
        F.coalesce("removed_lines", F.array()).alias("removed_lines"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("n_exact", "n_near")),
    )


def drop_repeated_lines(
    docs: DataFrame, max_edits: int = MAX_EDITS, min_near_length: int = MIN_NEAR_LENGTH
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, dropping documents that lose all their words."""
    findings_df = with_findings(
        docs, _find_lines_to_remove(docs, max_edits, min_near_length)
    )
    num_nonblank = F.size(
        F.filter(F.split("row.text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    )
    retained_df = findings_df.filter(
        F.col("removed_lines").isNull() | (F.size("removed_lines") < num_nonblank)
    )
    updated_row = F.col("row").withField("text", _remaining_text())
    return retained_df.select(updated_row.alias("row")).select("row.*")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from every document the lines that duplicate an earlier line within two edits."""
    return dedup_lines(tables.documents(spark, data_dir))


def _digest(line_col: str) -> Column:
    hashes = F.xxhash64(line_col).alias("low"), F.xxhash64(F.lit(1), line_col).alias(
        "high"
    )
    return F.struct(*hashes).alias("digest")


def _find_lines_to_remove(
    docs: DataFrame, max_edits: int, min_near_length: int
) -> Materialized:
    lines_df = (
        docs.select(document_key(), "text")
        .select("doc", F.posexplode(F.split("text", "\n")).alias("start", "value"))
        .filter(F.col("value").rlike(WORD_PATTERN))
        .select("*", _digest("value"), F.length("value").alias("length"))
    )
    keys = segment_keys(F.col("value"), F.col("length"), max_edits)
    keys = F.when(F.col("length") >= min_near_length, keys).alias("keys")
    signatures = Materialized(lines_df.select("doc", "start", "digest", keys))
    digests_df = signatures.rows.select("doc", "start", "digest")

    candidate_digests = _find_candidate_digests(signatures.rows, max_edits)
    candidates_df = join_materialized(
        lines_df, candidate_digests, "digest", "left_semi"
    )
    first_position = F.min(F.struct("doc", "start")).alias("place")
    first_occurrences = Materialized(candidates_df.groupBy("value").agg(first_position))
    near_dups_df = find_earlier_neighbors(first_occurrences.rows, max_edits).select(
        "place.*", F.lit(False).alias("exact")
    )
    exact_dups_df = find_later_duplicates(digests_df).select(
        "doc", "start", F.lit(True).alias("exact")
    )
    removals_df = (
        exact_dups_df.unionByName(near_dups_df)
        .distinct()
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_list("start")).alias("removed_lines"),
            F.count_if("exact").alias("n_exact"),
            F.count_if(~F.col("exact")).alias("n_near"),
        )
    )
    removals = Materialized(removals_df, entries=F.sum(F.size("removed_lines") / 16))
    signatures.discard()
    return removals


def _find_candidate_digests(signatures_df: DataFrame, max_edits: int) -> Materialized:
    """Return the digests of lines that share a key with a different line.

    The key must be an actual segment of at least one of the lines.
    """
    keys_df = signatures_df.select(
        "digest", F.posexplode("keys").alias("number", "key")
    )
    shared_keys_df = (
        keys_df.groupBy("key")
        .agg(
            F.bool_or(F.col("number") <= max_edits).alias("is_segment"),
            (F.min("digest.low") != F.max("digest.low")).alias("lines_differ"),
        )
        .filter("is_segment AND lines_differ")
    )
    candidates_df = join_materialized(
        keys_df, Materialized(shared_keys_df.select("key")), "key", "left_semi"
    )
    return Materialized(candidates_df.select("digest").distinct())


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(index_range(F.size(lines)), "removed_lines")
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    deduped_text = let(F.split("row.text", "\n"), join_remaining_lines)
    return F.when(F.col("removed_lines").isNull(), F.col("row.text")).otherwise(
        deduped_text
    )
