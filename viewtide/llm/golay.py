"""Link 64-bit fingerprints within Hamming distance 3 using Golay-code fuzzy hashing.

In the perfect (23, 12) Golay code, every 23-bit word is within three bits of exactly one codeword.
Decoding a word and its one-bit neighbors yields at most six codewords, including the codeword of
any word one bit away. Each fingerprint is split into three segments that are decoded this way.

A codeword index alone has too low a cardinality for a large join, so each join key adds about 21
exact bits from the other segments. By the pigeonhole principle, three differing bits either leave
one segment equal and another within one bit, or fall one in each segment and leave half of each
equal. The ten ``TABLES`` cover these cases, so there are no false negatives.
"""

from __future__ import annotations

import json
from functools import cache
from itertools import combinations, permutations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.llm.findings import join_materialized
from viewtide.storage.scratch import Materialized

MAX_DISTANCE = 3
# Fingerprints in a bucket larger than this are linked without pairwise comparison.
BUCKET_SIZE = 2048

_LENGTH, _CHECK_BITS = 23, 11
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_SEGMENTS = (range(0, 22), range(22, 43), range(43, 64))
_HALVES = [(segment[::2], segment[1::2]) for segment in _SEGMENTS[1:]]
# Each table specifies the segment to decode and the bits that must match exactly.
TABLES = [
    *permutations(_SEGMENTS, 2),
    *((_SEGMENTS[0], [*second, *third]) for second, third in product(*_HALVES)),
]


def nearby_codewords(word: Column) -> Column:
    """Return the codeword index of ``word``, followed by those of its one-bit neighbors."""
    parity_checks = (
        [n for n in range(_LENGTH) if _syndrome(1 << n) >> c & 1]
        for c in range(_CHECK_BITS)
    )
    parities = (F.bit_count(word.bitwiseAND(_mask(bits))) % 2 for bits in parity_checks)
    syndrome = sum(
        F.shiftleft(parity, position) for position, parity in enumerate(parities)
    )
    corrections = _json_literal(_index_corrections(), "array<array<long>>")[syndrome]
    return F.transform(
        corrections, lambda mask: F.shiftright(word, _CHECK_BITS).bitwiseXOR(mask)
    )


def find_near_links(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return ``source``-``target`` links between distinct ``fingerprint`` values.

    Linked fingerprints differ in at most ``max_distance`` bits. Every pair within that distance is
    connected, though in an oversized bucket the path may go through a third fingerprint.
    """
    if not 1 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must lie between 1 and {MAX_DISTANCE}")
    keys = _keys(fingerprints)
    key_counts = keys.filter("home").groupBy("key").count()
    hot_keys = Materialized(
        key_counts.filter(F.col("count") > bucket_size).select("key")
    )
    if not hot_keys.count:
        return _compare_candidates(keys, max_distance)
    dense_fingerprints = (
        join_materialized(keys, hot_keys, "key", "left_semi")
        .select("fingerprint")
        .distinct()
    )
    pairwise_links = _compare_candidates(
        join_materialized(keys, hot_keys, "key", "left_anti"), max_distance
    )
    return pairwise_links.union(_link_dense_cluster(dense_fingerprints, max_distance))


def _mask(bits: range | list[int] | tuple[int, ...]) -> int:
    """Return a signed long with the given bits set."""
    return sum(-(1 << n) if n == 63 else 1 << n for n in bits)


def _hamming_ball(width: int, radius: int) -> list[int]:
    return [
        _mask(bits) for n in range(radius + 1) for bits in combinations(range(width), n)
    ]


def _json_literal(values: list, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), schema)


def _syndrome(word: int) -> int:
    while word >> _CHECK_BITS:
        word ^= _GENERATOR_POLYNOMIAL << word.bit_length() - _CHECK_BITS - 1
    return word


@cache
def _index_corrections() -> list[list[int]]:
    """Return, per syndrome, XOR masks from a word's upper 12 bits to each nearby codeword index."""
    errors = {_syndrome(error): error for error in _hamming_ball(_LENGTH, 3)}
    neighbor_masks = [(mask, _syndrome(mask)) for mask in _hamming_ball(_LENGTH, 1)]
    return [
        [
            *dict.fromkeys(
                (mask ^ errors[syndrome ^ mask_syndrome]) >> _CHECK_BITS
                for mask, mask_syndrome in neighbor_masks
            )
        ]
        for syndrome in range(2**_CHECK_BITS)
    ]


def _keys(fingerprints: DataFrame) -> DataFrame:
    """Build each fingerprint's join keys. ``home`` marks its own codewords; the rest are probes.

    Two close words generate each other's codeword, so only the one with the lower index must probe.
    """
    fingerprint = F.col("fingerprint")
    tables = [
        F.struct(
            F.lit(table_id).alias("table"),
            F.shiftrightunsigned(
                fingerprint.bitwiseAND(_mask(fuzzy_bits)), fuzzy_bits.start
            ).alias("word"),
            fingerprint.bitwiseAND(_mask(exact_bits)).alias("exact"),
        )
        for table_id, (fuzzy_bits, exact_bits) in enumerate(TABLES)
    ]
    own_codeword = F.col("codewords")[0]
    return (
        fingerprints.select(fingerprint, F.inline(F.array(*tables)))
        .withColumn("codewords", nearby_codewords(F.col("word")))
        .withColumn("codeword", F.explode_outer("codewords"))
        .filter(F.col("codeword") >= own_codeword)
        .withColumn("home", F.col("codeword") == own_codeword)
        .select(
            fingerprint, F.xxhash64("table", "exact", "codeword").alias("key"), "home"
        )
    )


def _compare_candidates(keys: DataFrame, max_distance: int) -> DataFrame:
    index = keys.filter("home").select("key", F.col("fingerprint").alias("target"))
    pairs = keys.withColumnRenamed("fingerprint", "source").join(
        index.hint("merge"), "key"
    )
    within_distance = F.expr("bit_count(source ^ target)") <= max_distance
    return pairs.filter(within_distance & F.expr("NOT home OR source < target")).select(
        "source", "target"
    )


def _link_dense_cluster(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link a dense cluster in linear time.

    Any two close fingerprints have an intermediate point within one bit of the first and within the
    remaining distance of the second. Both link to the smallest fingerprint within one bit of it.
    """

    def expand_neighborhood(radius: int) -> DataFrame:
        exploded = fingerprints.withColumn(
            "flips", F.explode(_json_literal(_hamming_ball(64, radius), "array<long>"))
        )
        return exploded.select(
            F.expr("fingerprint ^ flips").alias("point"), "fingerprint"
        )

    inner_radius = max_distance // 2
    representatives = (
        expand_neighborhood(inner_radius)
        .groupBy("point")
        .agg(F.min("fingerprint").alias("target"))
    )
    links = expand_neighborhood(max_distance - inner_radius).join(
        representatives.hint("merge"), "point"
    )
    return links.select(F.col("fingerprint").alias("source"), "target").filter(
        "source <> target"
    )
