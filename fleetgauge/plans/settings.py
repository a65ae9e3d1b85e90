"""Spark session configuration scoped to a single step."""

import contextlib
from collections.abc import Iterator, Mapping

from pyspark.sql import SparkSession


@contextlib.contextmanager
def default_settings(
    spark: SparkSession, wanted: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply the settings in `wanted` that are not already set on the session."""
    missing_keys = [key for key in wanted if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, wanted[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
