"""Join strategies for skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.operators import grouping
from viewtide.session import shuffle_partitions
from viewtide.storage.scratch import Materialized

# Lookup tables have a few narrow columns, so this row limit caps a broadcast at about 100 MB.
BROADCAST_ROWS = 1_000_000
# A key with more rows than this is split into salt buckets of about this size.
SHARE_ROWS = 250_000
# A key that produces more joined pairs than this is split into salt buckets of about this size.
SHARE_PAIRS = 2_000_000
_SAMPLES_PER_SHARE = 100


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame | Materialized,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join skewed ``rows`` to a lookup table that has few rows per key.

    The lookup is materialized once and counted. Small lookups are broadcast, and larger ones use
    ``salted_join``. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    stored_lookup = lookup if isinstance(lookup, Materialized) else Materialized(lookup)
    if stored_lookup.count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(stored_lookup.rows), list(on), how)
    return salted_join(rows, stored_lookup.rows, on, how)


def salted_join(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting hot keys to distribute their rows across tasks.

    The most frequent keys, up to the broadcast limit, get salt buckets in proportion to their row
    counts, and their lookup rows are replicated to each bucket. Other keys are not split. The salt
    comes from the input partition ID rather than a row hash, so duplicate rows are distributed too.

    Counting every key would take as much memory as the join, so hot keys are detected by sampling,
    which affects only load balancing. All rows are joined, with the task count scaled to the input.
    """
    key = F.struct(*on)
    fraction = min(1.0, _SAMPLES_PER_SHARE / SHARE_ROWS)
    hot_keys = Materialized(
        rows.select(*on)
        .sample(fraction, seed=0)
        .groupBy(*on)
        .agg((F.count("*") / fraction).alias("count"))
        .filter(F.col("count") > SHARE_ROWS)
        .orderBy(F.desc("count"))
        .limit(BROADCAST_ROWS)
        .select(
            key.alias("heavy_key"), F.ceil(F.col("count") / SHARE_ROWS).alias("ways")
        )
    ).rows

    def with_bucket_count(df: DataFrame) -> DataFrame:
        # Struct equality treats null fields as equal, so a hot null key is salted too.
        return df.join(F.broadcast(hot_keys), key == F.col("heavy_key"), "left").drop(
            "heavy_key"
        )

    num_buckets = F.coalesce("ways", F.lit(1))
    salted = with_bucket_count(rows).withColumn(
        "salt", F.spark_partition_id() % num_buckets
    )
    replicated = with_bucket_count(lookup).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    salted_keys = [*on, "salt"]
    num_tasks = max(
        shuffle_partitions(rows.sparkSession), *map(grouping.tasks_for, (rows, lookup))
    )
    left, right = (
        grouping.spread(df.drop("ways"), salted_keys, num_tasks)
        for df in (salted, replicated)
    )
    return left.join(right.hint("merge"), salted_keys, how).drop("salt")


def many_to_many_join(
    rows: DataFrame, other: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Run a salted inner join for keys with many rows on both sides, where fan-out drives the cost.

    Each key gets salt buckets in proportion to its output size. ``rows`` is salted by a hash of
    ``salt_by``, and ``other`` is replicated to each bucket. Both inputs are read twice.
    """
    key_counts = (
        rows.groupBy(key)
        .count()
        .toDF(key, "size")
        .join(other.groupBy(key).count(), key)
    )
    num_tasks = shuffle_partitions(rows.sparkSession)
    required_buckets = F.least(
        F.ceil(F.col("size") * F.col("count") / SHARE_PAIRS),
        "size",
        F.lit(8 * num_tasks),
    )
    hot_keys = Materialized(
        key_counts.select(key, required_buckets.alias("shares")).filter("shares > 1")
    )
    num_buckets = F.coalesce("shares", F.lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = (
            lookup_join(df, hot_keys, [key], "left")
            .withColumn("share", salt)
            .drop("shares")
        )
        # An explicit partition count stops Spark from coalescing buckets whose input looks small.
        return salted.repartition(num_tasks, key, "share").hint("merge")

    left = salt_and_repartition(rows, F.pmod(F.xxhash64(salt_by), num_buckets))
    right = salt_and_repartition(
        other, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return left.join(right, [key, "share"]).drop("share")
