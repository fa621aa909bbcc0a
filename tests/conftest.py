from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_empty_tables, write_edge_case_tables
from viewtide.session import build_session


@pytest.fixture(scope="session")
def spark():
    """Spark session in a DST time zone. Results must not depend on the session time zone."""
    session = build_session(
        "viewtide tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables for all scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory) -> str:
    """Directory containing the smallest sample tables with edge-case rows added."""
    return write_edge_case_tables(data_root / "sf0.001", tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(data_root, tmp_path_factory) -> str:
    return write_empty_tables(data_root / "sf0.001", tmp_path_factory.mktemp("empty"))


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")
