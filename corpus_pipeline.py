"""Pipeline that cleans and tokenizes raw documents for language model training.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm import tables
from viewtide.llm.decontamination import drop_contaminated
from viewtide.llm.language_id import drop_unidentified, fit_language_model
from viewtide.llm.line_dedup import drop_repeated_lines
from viewtide.llm.piece_coding import encode_texts
from viewtide.llm.simhash import drop_near_duplicates
from viewtide.session import build_session
from viewtide.storage.results import write_table
from viewtide.storage.scratch import scratch_folder, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``.

    Filtering uses only the text, so a document with a null or incorrect ``lang`` may be retained.
    """
    return drop_unidentified(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, drop documents left empty and recompute ``n_chars``.

    The first occurrence of each line is kept. Documents with null or blank text are retained.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def keep_one_near_duplicate(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID row per near-duplicate group. Texts with no words form a single group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match a ``benchmark`` item. Null and empty texts are retained."""
    return drop_contaminated(docs, tables.benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``ids`` (null for null text) and ``round_trip`` per row."""
    return encode_texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_near_duplicate),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output in shared scratch storage.

    This limits recomputation after an executor failure to part of one stage. At most two stage
    outputs are stored at a time.
    """
    docs = tables.documents(spark, sf_dir)
    previous_dir = None
    for name, stage in STAGES:
        stage_dir = scratch_folder(spark, name)
        with scratch_scope():
            stage_df = stage(spark, docs, sf_dir)
            stage_df.write.mode("append").parquet(stage_dir.path)
        if previous_dir is not None:
            previous_dir.discard()
        docs = spark.read.schema(stage_df.schema).parquet(stage_dir.path)
        previous_dir = stage_dir
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("--input", required=True, help="folder of the corpus tables")
    parser.add_argument("--output", required=True, help="folder of the result")
    args = parser.parse_args(argv)
    write_table(run(build_session("corpus pipeline"), args.input), args.output)


if __name__ == "__main__":
    main()
