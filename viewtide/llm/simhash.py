"""Near-duplicate document clustering using SimHash over word shingles.

Text is reduced to fingerprints during the scan. Exact duplicates share a fingerprint, so they add
no cost to the similarity search.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm import tables
from viewtide.llm.expressions import WORD_PATTERN, index_range, matches
from viewtide.llm.findings import document_key, shuffle_join, with_findings
from viewtide.llm.golay import MAX_DISTANCE, find_near_links
from viewtide.operators.graph import connected_components
from viewtide.storage.scratch import Materialized

SHINGLE_WORDS = 3


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, document key ``doc`` and SimHash ``fingerprint``.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 of more than half of the shingles, including duplicates. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    text, start = F.col("text"), F.col("start")
    lowered = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    num_shingles = F.greatest(
        F.size("words") - shingle_words + 1, F.least(F.size("words"), F.lit(1))
    )
    shingle = F.concat_ws(
        " ", *(F.get("words", start + offset) for offset in range(shingle_words))
    )
    # Pack two 32-bit counters into each long so that one sum covers two bit positions.
    bit_pairs = (F.shiftright("hash", n).bitwiseAND(2**32 + 1) for n in range(32))
    lanes = [F.sum(pair).alias(f"lane{n}") for n, pair in enumerate(bit_pairs)]
    bit_counts = (
        f"shiftright(lane{n % 32}, {n // 32 * 32}) & {2**32 - 1}" for n in range(64)
    )
    votes = (f"2 * ({count}) > shingles" for count in bit_counts)
    bits = (
        F.expr(f"shiftleft(CAST({vote} AS LONG), {n})") for n, vote in enumerate(votes)
    )
    # Duplicate rows within a partition are aggregated together, which preserves each majority vote.
    is_row_start = start.isNull() | (start == 0)
    return (
        docs.select(
            "doc_id", document_key(), matches(lowered, WORD_PATTERN).alias("words")
        )
        .select("doc_id", "doc.*", "words", F.spark_partition_id().alias("origin"))
        .withColumn("start", F.explode_outer(index_range(num_shingles)))
        .withColumn("hash", F.when(start.isNotNull(), F.xxhash64(shingle)).otherwise(0))
        .groupBy("doc_id", "rank", "version", "origin")
        .agg(
            F.count(start).alias("shingles"),
            F.count_if(is_row_start).alias("rows"),
            *lanes,
        )
        .select(
            "doc_id",
            F.struct("rank", "version").alias("doc"),
            reduce(Column.bitwiseOR, bits).alias("fingerprint"),
            "rows",
        )
        .withColumn("rows", F.explode(index_range(F.col("rows"))))
        .drop("rows")
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint``, ``component_id`` and ``group_size``.

    Groups are connected components, with edges between fingerprints within Hamming distance
    ``max_distance``. ``component_id`` is the group's smallest id, or null if all its ids are null.
    Null, empty and blank texts share fingerprint zero, which is matched like any other fingerprint.
    """
    return _group_fingerprints(docs, shingle_words, max_distance).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the first document's row, unchanged, for each ``group_near_duplicates`` group.

    If several rows share that id and text, keep the one whose JSON representation sorts first.
    """
    duplicates = _group_fingerprints(docs, shingle_words, max_distance).filter(
        "group_size > 1"
    )
    row_counts = duplicates.groupBy("doc", F.expr("doc = first.doc AS leads")).count()
    docs_to_dedup = row_counts.filter("NOT leads OR count > 1").drop("count")
    decisions = Materialized(docs_to_dedup, repeated_leaders=F.count_if("leads"))
    annotated = with_findings(docs, decisions)
    deduplicated = annotated.filter("leads IS NULL").select("row")
    if decisions.totals["repeated_leaders"]:
        first_row = F.min_by("row", F.to_json("row")).alias("row")
        canonical_rows = annotated.filter("leads").groupBy("doc").agg(first_row)
        deduplicated = deduplicated.union(canonical_rows.select("row"))
    return deduplicated.select("row.*")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fingerprint and near-duplicate group of every document."""
    return group_near_duplicates(tables.documents(spark, data_dir))


def _group_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Add each group's ``first`` document and ``group_size`` to ``compute_fingerprints`` output."""
    fingerprints = Materialized(compute_fingerprints(docs, shingle_words)).rows
    first_doc = F.min(F.struct("doc", "doc_id")).alias("first")
    vertices = fingerprints.groupBy("fingerprint").agg(
        first_doc, F.count("*").alias("rows")
    )
    vertices = Materialized(vertices).rows

    edges = Materialized(find_near_links(vertices, max_distance).distinct()).rows
    components = connected_components(edges.union(edges.select("target", "source")))
    labels = Materialized(components.toDF("fingerprint", "group"))
    labelled = shuffle_join(vertices, labels, "fingerprint", "left")
    members = Materialized(
        labelled.withColumn("group", F.coalesce("group", "fingerprint"))
    ).rows
    groups = members.groupBy("group").agg(
        F.min("first").alias("first"), F.sum("rows").alias("group_size")
    )
    grouped = shuffle_join(
        members.select("fingerprint", "group"), Materialized(groups), "group"
    )
    return shuffle_join(fingerprints, Materialized(grouped), "fingerprint")
