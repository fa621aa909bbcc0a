"""Exact edit-distance self-join using segment partitioning and built-in Spark functions.

If a string is split into ``k + 1`` segments, ``k`` edits leave at least one intact. Each string is
therefore indexed by its segments, and probes the indexes of strings up to ``k`` characters shorter
with the few substrings that could match a segment (Li, Deng, Wang and Feng, "Pass-Join", 2011).

Strings generated from one template share most segments, which skews the buckets. Instead of
comparing all pairs, the join removes the shared text, which keeps neighbors within ``k`` edits, and
partitions the remainder until every bucket is small. Probe cost is thus at most linear in length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.llm.edit_distance import (
    banded_distance,
    common_prefix_length,
    ngram_parity_mask,
)
from viewtide.llm.expressions import (
    bit_mask,
    slice_fixed_width,
    encode_fixed_width,
    let,
)
from viewtide.llm.findings import join_materialized
from viewtide.operators.joins import many_to_many_join
from viewtide.storage.scratch import Materialized

# Split a bucket again if it has more than this many indexed strings per remaining character.
# Longer strings take more passes, and below this threshold comparing two parity masks is cheaper.
STRINGS_PER_CHAR = 128
_PARITIES = {"char_parities": 1, "pair_parities": 2}


def segment_keys(value: Column, length: Column, max_edits: int) -> Column:
    """Return the keys of a string's ``max_edits`` + 1 segments, followed by its other probe keys.

    Two strings can be neighbors only if they share a key that is a segment key of one of them.
    """
    index_specs = [(0, segment, 0) for segment in range(max_edits + 1)]
    specs = dict.fromkeys(index_specs + _probe_shifts(max_edits))

    def build_keys(encoded: Column, length_diff: int) -> Column:
        def hash_segment(width: Column, spec: Column) -> Column:
            start = (
                _segment_start(length - length_diff, width, spec["segment"], max_edits)
                + spec["shift"]
            )
            return F.xxhash64(spec["segment"], slice_fixed_width(encoded, start, width))

        # A loop keeps the generated code small enough for the JVM to compile.
        spec_array = _segment_spec_array(
            [spec for spec in specs if spec[0] == length_diff]
        )
        return let(
            _segment_width(length - length_diff, max_edits),
            lambda width: F.transform(
                spec_array, lambda spec: hash_segment(width, spec)
            ),
        )

    return let(
        encode_fixed_width(value),
        lambda encoded: F.array_distinct(
            F.concat(*(build_keys(encoded, n) for n in range(max_edits + 1)))
        ),
    )


def find_earlier_neighbors(
    strings: DataFrame, max_edits: int, strings_per_char: float = STRINGS_PER_CHAR
) -> DataFrame:
    """Return one earlier neighbor within ``max_edits`` for each string that has one.

    ``strings`` must have distinct non-null ``value``s and a unique ``place`` of any sortable type.
    The result has ``place``, ``neighbor`` (the neighbor's place) and ``edits`` (their distance).
    """
    records = Materialized(
        strings.orderBy("place")
        .select("place", "value", F.monotonically_increasing_id().alias("id"))
        .withColumns(
            {name: ngram_parity_mask("value", n) for name, n in _PARITIES.items()}
        )
    ).rows
    bucketed = _build_candidate_buckets(records, max_edits, strings_per_char)

    # In a dense cluster, checking only the best candidate resolves nearly every string.
    candidates = _candidates(bucketed.withColumn("open", F.lit(True)), max_edits)
    best_candidates = candidates.groupBy("later").agg(
        F.min_by("earlier", "flips").alias("earlier")
    )
    distances = Materialized(
        _compute_pair_distances(best_candidates, records, max_edits)
    ).rows
    unmatched = Materialized(
        distances.filter(F.col("edits") > max_edits).selectExpr(
            "later AS id", "true AS open"
        )
    )
    if unmatched.count:
        fallback_pairs = _candidates(
            join_materialized(bucketed, unmatched, "id", "left"), max_edits
        )
        fallback_distances = _compute_pair_distances(
            fallback_pairs.select("later", "earlier").distinct(), records, max_edits
        )
        distances = distances.unionByName(Materialized(fallback_distances).rows)
    closest = F.min(F.struct("edits", "neighbor")).alias("closest")
    neighbors = (
        distances.filter(F.col("edits") <= max_edits).groupBy("place").agg(closest)
    )
    return neighbors.select("place", "closest.neighbor", "closest.edits")


def _probe_shifts(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the (length difference, segment, shift) combinations to probe.

    At least one intact segment has no more edits than segments on either side, bounding its shift.
    """
    edit_range = range(max_edits + 1)
    return [
        (length_diff, segment, shift)
        for length_diff in edit_range
        for segment in edit_range
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _segment_spec_array(specs: list[tuple[int, int, int]]) -> Column:
    structs = F.array(*(F.struct(*map(F.lit, spec)) for spec in specs))
    return structs.cast("array<struct<for_surplus: int, segment: int, shift: int>>")


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return the segment width for a string of the given ``length``.

    The width is rounded down to three significant bits and the last segment is aligned to the end
    of the string, so one substring can usually serve as the probe for several lengths.
    """
    base_width = (length / (max_edits + 1)).cast("int")
    return base_width - base_width % bit_mask(
        F.log2(F.greatest(base_width, F.lit(4))) - 2
    ).cast("int")


def _segment_start(
    length: Column, width: Column, segment: Column, max_edits: int
) -> Column:
    return F.when(segment < max_edits, segment * width).otherwise(length - width)


def _bucket_by_segment(df: DataFrame, max_edits: int) -> DataFrame:
    """Assign each row to one bucket per segment or probe, removing that substring from ``rest``."""
    width, start = F.col("width"), F.col("start")
    bucket = F.xxhash64(
        "bucket", "length", "segment", F.substring("rest", start + 1, width)
    )
    return (
        df.withColumn("length", F.length("rest") - F.col("surplus"))
        .withColumn("width", _segment_width(F.col("length"), max_edits))
        .select("*", F.inline(_segment_spec_array(_probe_shifts(max_edits))))
        .filter("for_surplus = surplus AND (shift = 0 OR NOT indexed)")
        .withColumn(
            "start", _segment_start(F.col("length"), width, F.col("segment"), max_edits)
        )
        .withColumn("start", start + F.col("shift"))
        .filter((start >= 0) & (start + width <= F.col("length") + F.col("surplus")))
        .withColumns(
            {"bucket": bucket, "rest": F.overlay("rest", F.lit(""), start + 1, width)}
        )
        .select(df.columns)
    )


def _trim_common_affixes(bucketed: DataFrame) -> DataFrame:
    """Remove the prefix and suffix shared by all strings in each bucket."""
    reversed_rest = F.reverse("rest")
    affixes = bucketed.groupBy("bucket").agg(
        common_prefix_length(F.min("rest"), F.max("rest")).alias("head"),
        common_prefix_length(F.min(reversed_rest), F.max(reversed_rest)).alias("tail"),
        F.min(F.length("rest")).alias("shortest"),
    )
    affix_length = F.least(F.col("head") + F.col("tail"), "shortest")
    remainder = F.substring("rest", F.col("head") + 1, F.length("rest") - affix_length)
    trimmed = join_materialized(bucketed, Materialized(affixes), "bucket").withColumn(
        "rest", remainder
    )
    return trimmed.select(bucketed.columns)


def _build_candidate_buckets(
    strings: DataFrame, max_edits: int, strings_per_char: float
) -> DataFrame:
    """Return the ``bucket`` assignments of each ``id``, as an ``indexed`` entry or as a probe."""
    role = F.explode(
        F.sequence(F.lit(-1), F.least(F.lit(max_edits), F.length("value")))
    )
    pending = strings.withColumn("role", role).select(
        "id",
        *_PARITIES,
        (F.col("role") < 0).alias("indexed"),
        F.greatest("role", F.lit(0)).alias("surplus"),
        F.lit(0).cast("long").alias("bucket"),
        F.col("value").alias("rest"),
    )
    finished = []
    while True:
        bucketed = _bucket_by_segment(pending, max_edits)
        splittable = bucketed.filter(F.col("indexed") & (F.length("rest") > max_edits))
        limit = (strings_per_char * F.length("rest")).alias("limit")
        bucket_sizes = splittable.groupBy("bucket", limit).count()
        hot_buckets = Materialized(
            bucket_sizes.filter("count > limit").select("bucket")
        )
        if not hot_buckets.count:
            bucketed = reduce(DataFrame.unionByName, finished, bucketed)
            return Materialized(bucketed.drop("rest", "surplus")).rows
        finished.append(join_materialized(bucketed, hot_buckets, "bucket", "left_anti"))
        hot_entries = Materialized(
            join_materialized(bucketed, hot_buckets, "bucket", "left_semi")
        )
        pending = Materialized(_trim_common_affixes(hot_entries.rows)).rows
        hot_entries.discard()


def _candidates(bucketed: DataFrame, max_edits: int) -> DataFrame:
    """Return ``later``/``earlier`` id pairs that share a bucket, where ``later`` is ``open``."""
    columns = ["id", "open", *_PARITIES]
    index, probes = (
        bucketed.filter(predicate).select(
            "bucket", *(F.col(name).alias(prefix + name) for name in columns)
        )
        for prefix, predicate in (("a_", "indexed"), ("b_", "NOT indexed"))
    )
    pairs = many_to_many_join(probes, index, "bucket", "b_id")
    parity_distances = {
        n: F.expr(f"bit_count(a_{name} ^ b_{name})") for name, n in _PARITIES.items()
    }
    for ngram_size, distance in parity_distances.items():
        pairs = pairs.filter(distance <= 2 * ngram_size * max_edits)
    return pairs.filter("a_id > b_id AND a_open OR b_id > a_id AND b_open").select(
        F.greatest("a_id", "b_id").alias("later"),
        F.least("a_id", "b_id").alias("earlier"),
        sum(parity_distances.values()).alias("flips"),
    )


def _compute_pair_distances(
    pairs: DataFrame, strings: DataFrame, max_edits: int
) -> DataFrame:
    lookup = strings.select("id", "place", "value").hint("merge")
    edits = banded_distance("value", "other", max_edits).alias("edits")
    return (
        pairs.join(lookup.toDF("earlier", "neighbor", "other"), "earlier")
        .join(lookup.toDF("later", "place", "value"), "later")
        .select("later", "place", "neighbor", edits)
    )
