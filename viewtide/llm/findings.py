"""Helpers for processing compact document summaries and joining the results back to documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.operators import joins
from viewtide.storage.scratch import Materialized

_MAX_ID = 2**63 - 1


def document_key() -> Column:
    """Build the ``doc`` key, which identifies and orders documents despite duplicate or null ids."""
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return F.struct(rank.alias("rank"), F.xxhash64("text").alias("version")).alias(
        "doc"
    )


def shuffle_join(
    df: DataFrame,
    materialized: Materialized,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Sort-merge join ``df`` to a materialized table whose size grows with the corpus.

    Both sides are shuffled directly into the join, which is the plan shape that adaptive query
    execution needs to split a skewed key across tasks.
    """
    return df.join(materialized.rows.hint("merge"), on, how)


def join_materialized(
    df: DataFrame,
    materialized: Materialized,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if the materialized row count is small enough, else ``shuffle_join``.

    Tables with arrays or text report their extra size, in row equivalents, as the ``entries`` total.
    """
    if (
        materialized.count + (materialized.totals.get("entries") or 0)
        > joins.BROADCAST_ROWS
    ):
        return shuffle_join(df, materialized, on, how)
    return df.join(F.broadcast(materialized.rows), on, how)


def with_findings(docs: DataFrame, findings: Materialized) -> DataFrame:
    """Wrap each input row in a ``row`` struct and left join ``findings`` on ``doc``."""
    keyed_docs = docs.select(F.struct("*").alias("row"), document_key())
    return join_materialized(keyed_docs, findings, "doc", "left")


def find_later_duplicates(parts: DataFrame) -> DataFrame:
    """Return the rows of ``parts`` whose ``digest`` also occurs at an earlier (``doc``, ``start``).

    The position of the first occurrence is added as ``first``. Most parts are unique, so digests
    are counted on their own first and positions are compared only for the duplicates.
    """
    position = F.struct("doc", "start")
    duplicate_digests = Materialized(
        parts.groupBy("digest").count().filter("count > 1").select("digest")
    )
    duplicates = Materialized(
        shuffle_join(parts, duplicate_digests, "digest", "left_semi")
    ).rows
    duplicate_digests.discard()
    first_occurrences = Materialized(
        duplicates.groupBy("digest").agg(F.min(position).alias("first"))
    )
    return shuffle_join(duplicates, first_occurrences, "digest").filter(
        position > F.col("first")
    )
