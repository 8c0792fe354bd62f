"""Named queries: functions of ``(spark, data_dir)`` that read the input tables and return one DataFrame.

Each ``*_sql`` module holds DuckDB SQL equivalents of its topic module's queries, used as references in the tests.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "ingestion",
    "profiles",
    "indicators",
    "features",
    "splits",
    "trees",
    "logistic",
    "evaluation",
    "streams",
)


def get_named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
