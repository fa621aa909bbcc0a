"""Detect license notices in texts, including misspelled ones.

If a phrase is split into ``k + 1`` seeds, ``k`` edits leave at least one intact. One Aho-Corasick
pass searches for the seeds of all phrases, and fuzzy matching runs only on the few characters
around each hit. The scan needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm import tables
from viewtide.llm.batches import code_points, map_texts, struct_array


class Notice(NamedTuple):
    """A lowercase ``phrase`` that identifies license ``label``, matched within ``max_edits``."""

    phrase: str
    label: str
    max_edits: int


# Standard names of the most common licenses.
BASE_NOTICES = (
    Notice("gnu general public license", "gpl", 3),
    Notice("apache license", "apache", 2),
    Notice("cc by", "cc-by", 0),
    Notice("mit license", "mit", 1),
)
# Additional licenses and rights statements. Short names must match exactly, because a single edit
# can turn one into another.
NOTICES = (
    *BASE_NOTICES,
    Notice("all rights reserved", "all-rights-reserved", 2),
    Notice("boost software license", "bsl", 2),
    Notice("bsd license", "bsd", 1),
    Notice("cc by nc", "cc-by-nc", 0),
    Notice("cc by nd", "cc-by-nd", 0),
    Notice("cc by sa", "cc-by-sa", 0),
    Notice("cc0", "cc0", 0),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("eclipse public license", "epl", 2),
    Notice("gnu affero general public license", "agpl", 3),
    Notice("gnu free documentation license", "gfdl", 3),
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("mozilla public license", "mpl", 2),
    Notice("permission is hereby granted free of charge", "mit", 4),
    Notice("redistribution and use in source and binary forms", "bsd", 4),
    Notice("released into the public domain", "public-domain", 3),
)

# Normalizes ASCII for matching: letters are lowercased, digits are kept, the rest become spaces.
_ASCII_FOLD_TABLE = np.array(
    [ord(char.lower() if char.isalnum() else " ") for char in map(chr, range(128))],
    np.uint32,
)
_MATCH_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "word": pa.int64(),
        "phrase": pa.string(),
        "label": pa.string(),
        "edits": pa.int32(),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})

BASE_NOTICES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), labelled AS (
    SELECT doc_id, len(words) AS n_words, [
        CASE WHEN words[n + 1:n + 4] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
            WHEN words[n + 1:n + 2] = ['apache', 'license'] THEN 'apache'
            WHEN words[n + 1:n + 2] = ['cc', 'by'] THEN 'cc-by'
            WHEN words[n + 1:n + 2] = ['mit', 'license'] THEN 'mit' END
        FOR n IN range(len(words))] AS labels
    FROM split
), placed AS (
    SELECT *, [n FOR n IN range(n_words) IF labels[n + 1] IS NOT NULL] AS places FROM labelled
)
SELECT doc_id, n_words, len(places) AS n_base, list_min(places) AS first_word,
    list_max(places) AS last_word,
    coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
FROM placed
"""


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``matches`` in text order for each row.

    A-Z are lowercased, and any run of non-alphanumeric ASCII characters is treated as one space.
    A match covers whole words. It has ``start`` and ``end`` code point offsets into the original
    text and the index of its first ``word``, all 0-based, plus its ``phrase``, ``label`` and
    ``edits``. When matches of one phrase overlap, the exact ones are reported, or the closest if
    none is exact. Null and empty texts have no words and no matches.
    """
    scan = map_texts("text", _Scanner(notices), _SCAN_RESULT_TYPE)
    return docs.select("doc_id", scan.alias("scan")).select("doc_id", "scan.*")


def summarize_notices(matches_df: DataFrame) -> DataFrame:
    """Add summary columns for license filtering to the output of ``find_notices``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the exact matches of
    ``BASE_NOTICES``. ``labels`` covers all matches, and ``score`` is the highest match similarity
    (1 - edits / phrase length), or 0 if there are no matches.
    """

    def join_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    base_phrases = [notice.phrase for notice in BASE_NOTICES]
    base_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(base_phrases),
    )
    similarities = F.transform(
        "matches", lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )
    return matches_df.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["word"]).alias("first_word"),
        F.array_max(base_matches["word"]).alias("last_word"),
        join_labels(base_matches).alias("base_labels"),
        join_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        "matches",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact and misspelled license notices in every document, with their positions."""
    return summarize_notices(find_notices(tables.documents(spark, data_dir)))


class _Scanner:
    def __init__(self, notices: Sequence[Notice]) -> None:
        if not notices or any(
            not 0 <= 2 * n.max_edits < len(n.phrase) for n in notices
        ):
            raise ValueError(
                "give at least one notice, with edits for less than half its phrase"
            )
        seeds = defaultdict(list)
        for notice in notices:
            # The padding spaces are never edited, and they make the outer seeds more selective.
            padded, num_seeds = f" {notice.phrase} ", notice.max_edits + 1
            for start, end in pairwise(
                len(padded) * i // num_seeds for i in range(num_seeds + 1)
            ):
                seeds[padded[start:end]].append((notice, end))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seeds.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()
        self._patterns = {
            notice: [
                regex.compile(f"(?:{regex.escape(notice.phrase)}){{e<={edits}}}")
                for edits in range(notice.max_edits + 1)
            ]
            for notice in notices
        }

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        codepoints, offsets = code_points(texts)
        folded = np.where(
            codepoints < len(_ASCII_FOLD_TABLE),
            _ASCII_FOLD_TABLE.take(codepoints, mode="clip"),
            codepoints,
        )
        in_word = folded != ord(" ")
        source_positions = np.flatnonzero(in_word | np.roll(in_word, 1))
        normalized = folded[source_positions].tobytes().decode("utf-32-le")
        word_counts, matches = [], []
        for text_offset, (start, end) in zip(
            offsets, pairwise(np.searchsorted(source_positions, offsets))
        ):
            text = " " + normalized[start:end]
            word_counts.append(text.count(" ") - 1)
            matches.append(
                list(self._matches(text, source_positions[start:end], text_offset))
            )
        return struct_array(_SCAN_RESULT_TYPE, word_counts, matches)

    def _matches(
        self, text: str, source_positions: np.ndarray, text_offset: int
    ) -> Iterator[tuple]:
        """Yield the matches in the normalized ``text``, with offsets into the original text.

        ``source_positions`` maps each character after the leading space to its batch position.
        """
        hits = self._seeds.iter(text)
        candidates = {
            (notice, hit_end - end + 2)
            for hit_end, entries in hits
            for notice, end in entries
        }
        verified = {
            match
            for candidate in candidates
            for match in self._verify(text, *candidate)
        }
        covered, selected = set(), []
        for edits, start, end, notice in sorted(verified):
            match_positions = {(notice, pos) for pos in range(start, end)}
            if not edits or covered.isdisjoint(match_positions):
                covered |= match_positions
                selected.append((start, end, notice, edits))
        word_idx, prev_start = -1, 0
        for start, end, notice, edits in sorted(selected):
            word_idx = word_idx + text.count(" ", prev_start, start)
            prev_start = start
            span = (
                source_positions[start - 1] - text_offset,
                source_positions[end - 2] - text_offset + 1,
            )
            yield *span, word_idx, notice.phrase, notice.label, edits

    def _verify(
        self, text: str, notice: Notice, expected_start: int
    ) -> Iterator[tuple[int, int, int, Notice]]:
        """Yield the whole-word matches of ``notice`` near the position implied by a seed hit."""
        max_edits = notice.max_edits
        patterns = self._patterns[notice]

        def find_spaces_near(center: int) -> list[int]:
            window = range(
                max(center - max_edits, 0), min(center + max_edits + 1, len(text))
            )
            return [pos for pos in window if text[pos] == " "]

        for space_pos in find_spaces_near(expected_start - 1):
            for end in find_spaces_near(expected_start + len(notice.phrase)):
                if patterns[-1].fullmatch(candidate := text[space_pos + 1 : end]):
                    edits = next(
                        n
                        for n, pattern in enumerate(patterns)
                        if pattern.fullmatch(candidate)
                    )
                    yield edits, space_pos + 1, end, notice
