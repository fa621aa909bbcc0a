"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "two words",
    "12 345 !?",
    "ÀÉ İstanbul ǅ ß STRASSE Straße",
    "a\x00b \x1c\x85\xa0  c\\d",
    "😀 𝒳 日本語のテキスト é",
    "́",
    "same same same same same same\nsame\nsame",
]


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition DataFrame of documents with sequential IDs starting at 0."""
    return make_df(spark, enumerate(texts), "doc_id long, text string").repartition(3)


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` in ``doc_id`` order, as values for one column or tuples for several."""
    records = df.toArrow().sort_by("doc_id").select(columns).to_pylist()
    return [
        row[columns[0]] if len(columns) == 1 else tuple(row.values()) for row in records
    ]


def random_text(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def apply_random_edits(
    rng: random.Random, text: str, n_edits: int, alphabet: str = "abé😀"
) -> str:
    """Apply random single-character insertions, deletions and substitutions to ``text``."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        char = rng.choice(alphabet)
        inserted, n_deleted = rng.choice([(char, 0), (char, 1), ("", 1)])
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(row[-1] + 1, prev[j + 1] + 1, prev[j] + (left_char != right_char))
            )
    return row[-1]


def run_sql(sql: str, docs: DataFrame):
    """Run ``sql`` in DuckDB with ``docs`` registered as the ``documents`` table."""
    conn = duckdb.connect()
    conn.register("documents", docs.toArrow())
    return conn.sql(sql).to_arrow_table()
