"""Helpers for comparing Spark results with DuckDB reference queries on the same tables."""

from __future__ import annotations

import sys
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from viewtide.catalog import Query

TABLES = (
    "user_behavior behavior_feed behavior_csv csv_corrections text_lines events".split()
)


def connect(data_dir: str, tables: list[str] = TABLES) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for table in tables:
        path = Path(data_dir, f"{table}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        conn.sql(f"CREATE VIEW {table} AS FROM '{files}'")
    return conn


def sql_of(query: Query) -> str | None:
    """Return the ``<QUERY_NAME>_SQL`` constant from the query's module, or None if undefined."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def assert_rows_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in exact_cols:
        assert actual[name].equals(expected[name]), f"{name} differs"
    for name in float_cols:
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, err_msg=name
        )
