"""Limit Python worker memory usage. Workers are reused, so memory retained by one job affects the next."""

import contextlib
import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20
# The Parquet reader also holds whole batches, in buffers that grow by doubling.
# Its default of 4,096 rows assumes short values.
SMALL_TEXT_BATCHES = {
    BATCH_BYTES_SETTING: BATCH_BYTES,
    "spark.sql.parquet.columnarReaderBatchSize": 64,
}


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, as each batch is buffered several times in transit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


@contextlib.contextmanager
def releasing_memory() -> Iterator[None]:
    """On normal exit, release unused memory held by the Arrow and libc allocators to the OS."""
    yield
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)
