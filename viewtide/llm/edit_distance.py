"""Bounded edit distance as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtide.llm.expressions import (
    bit_mask,
    to_code_points,
    slice_fixed_width,
    encode_fixed_width,
    index_range,
    let,
)

# The band has 2 * edits + 1 bits and must leave room for a carry in a long.
MAX_EDITS = 30


def banded_distance(left: Column | str, right: Column | str, max_edits: int) -> Column:
    """Return the Levenshtein distance in code points, capped at ``max_edits`` + 1.

    Only diagonals within ``max_edits`` of the main diagonal matter. Two longs hold the positive and
    negative deltas between cells in that band, and a few bit operations update them per character
    (Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003).
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must lie between 0 and {MAX_EDITS}")
    width = 2 * max_edits + 1
    band_mask, upper_band_mask = (
        F.lit(2**bits - 1).cast("long") for bits in (width, max_edits)
    )
    length_diff = F.length(left) - F.length(right)
    padding = F.array_repeat(F.lit(-1), max_edits)
    inputs = F.struct(
        F.concat(padding, to_code_points(left), padding, padding).alias("rows"),
        to_code_points(right).alias("columns"),
        bit_mask(length_diff + max_edits).alias("goal"),
    )

    def make_state(vert_pos: Column, vert_neg: Column, distance: Column) -> Column:
        return F.struct(
            vert_pos.alias("rises"), vert_neg.alias("falls"), distance.alias("distance")
        )

    def bitwise_nor(a: Column, b: Column) -> Column:
        return a.bitwiseOR(b).bitwiseXOR(band_mask)

    def advance(target_mask: Column, state: Column, match_mask: Column) -> Column:
        vert_pos = state["rises"]
        vert_neg = state["falls"]

        def compute_next_state(diag_zero: Column) -> Column:
            horiz_pos = vert_neg.bitwiseOR(bitwise_nor(diag_zero, vert_pos))
            horiz_neg = diag_zero.bitwiseAND(vert_pos)
            shifted_diag = F.shiftright(diag_zero, 1)
            distance = state["distance"] + (
                diag_zero.bitwiseAND(target_mask) == 0
            ).cast("int")
            return make_state(
                horiz_neg.bitwiseOR(bitwise_nor(shifted_diag, horiz_pos)),
                shifted_diag.bitwiseAND(horiz_pos),
                distance,
            )

        carry_bits = (match_mask.bitwiseAND(vert_pos) + vert_pos).bitwiseXOR(vert_pos)
        return let(
            carry_bits.bitwiseOR(match_mask).bitwiseOR(vert_neg).bitwiseAND(band_mask),
            compute_next_state,
        )

    def compute_distance(operands: Column) -> Column:
        def build_match_mask(char: Column, position: Column) -> Column:
            match_bits = (
                F.when(operands["rows"][position + n] == char, 2**n).otherwise(0)
                for n in range(width)
            )
            return sum(match_bits, F.lit(0).cast("long"))

        return F.aggregate(
            F.transform(operands["columns"], build_match_mask),
            make_state(
                band_mask.bitwiseXOR(upper_band_mask),
                upper_band_mask,
                F.abs(length_diff),
            ),
            lambda state, match_mask: advance(operands["goal"], state, match_mask),
        )["distance"]

    in_band = F.abs(length_diff) <= max_edits
    return F.least(F.when(in_band, let(inputs, compute_distance)), F.lit(max_edits + 1))


def ngram_parity_mask(text: Column | str, size: int) -> Column:
    """Hash the n-grams of ``text`` into 64 buckets and set a bit for each bucket with an odd count.

    An edit removes and adds at most ``size`` n-grams each, so it flips at most 2 * ``size`` bits.
    """

    def compute_mask(encoded: Column) -> Column:
        def toggle_bit(mask: Column, position: Column) -> Column:
            return mask.bitwiseXOR(
                bit_mask(F.hash(slice_fixed_width(encoded, position, size)))
            )

        return F.aggregate(
            index_range(F.length(text) - size + 1), F.lit(0).cast("long"), toggle_bit
        )

    return let(encode_fixed_width(text), compute_mask)


def common_prefix_length(left: Column, right: Column) -> Column:
    """Return the length of the longest common prefix of two strings, in code points."""
    char_matches = F.zip_with(
        to_code_points(left), to_code_points(right), lambda a, b: a.eqNullSafe(b)
    )
    return (F.array_position(F.array_append(char_matches, False), False) - 1).cast(
        "int"
    )
