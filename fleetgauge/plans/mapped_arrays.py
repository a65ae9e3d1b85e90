"""Read-only, memory-mapped arrays shared across tasks.

Spark copies cached data into a Python worker for every task. Memory-mapping a file avoids that copy.
"""

import contextlib
import os
import shutil
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import unquote, urlsplit

import numpy as np
from pyspark.sql import SparkSession

from fleetgauge.plans.staging import new_scratch_path
from fleetgauge.sources.folders import Folder


class MappedArray(NamedTuple):
    """The location and layout of an array in a file accessible to every executor."""

    path: str
    offset: int
    dtype: str
    shape: tuple[int, ...]

    @classmethod
    def append_to(cls, file: BinaryIO, array: np.ndarray) -> "MappedArray":
        file.write(bytes(-file.tell() % array.dtype.alignment))
        offset = file.tell()
        file.write(np.ascontiguousarray(array).data)
        file.flush()
        return cls(file.name, offset, array.dtype.str, array.shape)


@contextlib.contextmanager
def mounted_folder(spark: SparkSession, purpose: str) -> Iterator[str | None]:
    """Yield the local path of a temporary folder on shared storage, or None if it is not mounted (e.g. HDFS, S3)."""
    uri = urlsplit(Folder(spark, new_scratch_path(spark, purpose)).create())
    if uri.scheme != "file":
        yield None
        return
    os.mkdir(folder := os.path.join(unquote(uri.path), "arrays"))
    try:
        yield folder
    finally:
        shutil.rmtree(folder, ignore_errors=True)


def create_array_file(folder: str) -> BinaryIO:
    """Create a unique file per task attempt, so a retry never overwrites a file that is being read."""
    os.makedirs(folder, exist_ok=True)
    return open(os.path.join(folder, uuid.uuid4().hex), "xb")


def opened(array: np.ndarray | MappedArray) -> np.ndarray:
    if isinstance(array, MappedArray):
        return np.asarray(
            np.memmap(array.path, array.dtype, "r", array.offset, array.shape)
        )
    return array
