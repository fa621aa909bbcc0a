import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import make_arrow_table
from tests.llm.corpus import collect_by_doc_id, random_text
from viewtide.llm import tables
from viewtide.llm.__main__ import main
from viewtide.llm.piece_coding import decode_ids

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def write_tables(tmp_path):
    def write(texts, items):
        docs = [
            (doc_id, text, "en", "web", text and len(text))
            for doc_id, text in enumerate(texts)
        ]
        pq.write_table(make_arrow_table(docs, SCHEMA), tmp_path / "documents.parquet")
        benchmark = make_arrow_table(enumerate(items), "item_id long, text string")
        pq.write_table(benchmark, tmp_path / "benchmark.parquet")
        return str(tmp_path)

    return write


def test_each_stage_removes_expected_content(spark, rng, write_tables):
    first, second, third, footer, item = (random_text(rng, 60) for _ in range(5))
    texts = [
        f"{first}\n{footer}",
        f"{second}\n{footer}.",
        "12345",
        None,
        f"{first}\n{footer}",
        f"{first} {footer}".upper(),
        f"{third} {item}",
    ]
    input_dir = write_tables(texts, [item])
    docs = tables.documents(spark, input_dir)
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, input_dir).toArrow())
        ids_by_stage.append(collect_by_doc_id(docs, "doc_id"))
    assert ids_by_stage == [[0, 1, 4, 5, 6], [0, 1, 5, 6], [0, 1, 6], [0, 1]]
    assert collect_by_doc_id(docs, "n_chars") == [len(texts[0]), len(second)]
    assert collect_by_doc_id(
        decode_ids(corpus_pipeline.run(spark, input_dir)), "text"
    ) == [texts[0], second]


def test_empty_input_produces_empty_output(spark, write_tables, output):
    corpus_pipeline.main(["--input", write_tables([], []), "--output", output])
    assert spark.read.parquet(output).collect() == []


def test_cli_runs_single_operator(spark, write_tables, output):
    main(
        [
            "scan-licenses",
            "--input",
            write_tables(["MIT License"], []),
            "--output",
            output,
        ]
    )
    assert collect_by_doc_id(spark.read.parquet(output), "labels") == ["mit"]
