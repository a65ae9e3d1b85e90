"""Predefined queries. Each takes a SparkSession and a folder of Parquet tables, and returns a DataFrame.

Queries that publish reports or models write them to the cluster's shared folder. Companion `_sql` modules
contain the DuckDB reference SQL that the tests compare results against.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "quality",
    "uploads",
    "dashboard",
    "fraud",
    "forecast",
    "consumption",
    "streams",
    "end_to_end",
)


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries by name. A query is any public function defined in a topic module."""
    modules = (importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS)
    return {
        name: value
        for module in modules
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }
