import random

import pytest

from viewtide.llm import tables


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(spark, small_dir) -> list[str]:
    return [
        row.text
        for row in tables.documents(spark, small_dir).orderBy("doc_id").collect()
    ]
