"""Registry of named queries: end-to-end jobs that run on a directory of standard input tables."""

from __future__ import annotations

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("viewtide.plans", "viewtide.streaming", "viewtide.models")
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a ``(spark, data_dir)`` function as a CLI query under its function name."""
    _queries[function.__name__] = function
    return function


def named_queries() -> dict[str, Query]:
    """Import all job modules and return the registered queries, keyed and sorted by name."""
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))
