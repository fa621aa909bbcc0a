"""Unicode script ranges and script-aware word tokenization."""

from __future__ import annotations

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from viewtide.llm.batches import code_points

# Scripts with their own code. Letters from all other scripts share the _OTHER code.
SCRIPTS = """Arabic Armenian Bengali Cyrillic Devanagari Ethiopic Georgian Greek Gujarati Gurmukhi
    Han Hangul Hebrew Hiragana Kannada Katakana Khmer Lao Latin Malayalam Mongolian Myanmar Oriya
    Sinhala Tamil Telugu Thaana Thai Tibetan""".split()
_NO_LETTER, _MARK, _OTHER, _FIRST_SCRIPT = range(4)
NUM_SCRIPT_CODES = _FIRST_SCRIPT + len(SCRIPTS)


class ScriptRanges(NamedTuple):
    """Run-length encoded script codes for all Unicode code points."""

    codes: np.ndarray
    lengths: np.ndarray


class Words(NamedTuple):
    """Words in a batch of texts: runs of same-script letters, including combining marks.

    ``text``, ``start``, ``length`` and ``script`` have one entry per word. ``symbols`` holds the
    lowercase code points of all words, with each gap collapsed to a single zero. ``first_symbol``
    is each word's offset into ``symbols``.
    """

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    symbols: np.ndarray
    first_symbol: np.ndarray


@cache
def script_ranges() -> ScriptRanges:
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    char_classes = [
        r"\p{M}",
        r"\p{L}",
        *(rf"[\p{{L}}&&\p{{Script={name}}}]" for name in SCRIPTS),
    ]
    codes = np.zeros(len(all_chars), np.uint8)
    for code, char_class in enumerate(char_classes, _MARK):
        for run in regex.finditer(f"(?V1){char_class}+", all_chars):
            codes[run.start() : run.end()] = code
    starts = np.concatenate([[0], np.flatnonzero(np.diff(codes)) + 1])
    return ScriptRanges(codes[starts], np.diff(starts, append=len(codes)))


def split_words(texts: pa.Array, ranges: ScriptRanges) -> Words:
    chars, offsets = code_points(pc.utf8_lower(texts))
    script = np.repeat(ranges.codes, ranges.lengths)[chars]
    if (is_mark := script == _MARK).any():
        base_indices = np.maximum.accumulate(
            np.where(is_mark, -1, np.arange(len(script)))
        )
        script = script[base_indices]
    prev_script = np.roll(script, 1)
    in_word = script != _NO_LETTER
    after_word = prev_script != _NO_LETTER
    is_boundary = script != prev_script
    starts = np.flatnonzero(is_boundary & in_word)
    ends = np.flatnonzero(is_boundary & after_word)
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )
    mask = in_word | after_word
    symbols = (chars * in_word)[mask]
    first_symbol = np.flatnonzero((is_boundary & in_word)[mask])
    return Words(
        text_idx,
        starts - offsets[text_idx],
        ends - starts,
        script[starts],
        symbols,
        first_symbol,
    )
