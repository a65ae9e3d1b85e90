"""Direct file I/O from tasks, for formats that Spark has no writer or streaming reader for.

Uses Arrow's file systems (shared mounts, HDFS, S3, GCS, Azure), which read their credentials from the
executor's environment.
"""

import contextlib
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

# Hadoop URI schemes mapped to their Arrow equivalents, where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def partition_file_name(suffix: str) -> str:
    """Return the current task's output file name. It is stable across attempts, so retries create no duplicates."""
    return f"part-{TaskContext.get().partitionId():08d}{suffix}"


@contextlib.contextmanager
def writing(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically. A lost executor leaves behind only a hidden temporary file."""
    fs, folder = _locate(folder_uri)
    temp_path = posixpath.join(folder, f".{name}.{uuid.uuid4().hex}.draft")
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, posixpath.join(folder, name))


def open_input_file(path: str) -> pa.NativeFile:
    """Open a file by its fully qualified path as listed by Spark. Unlike a URI, the path is not percent-encoded."""
    scheme, _, rest = path.partition(":")
    host, _, relative_path = (
        rest[2:].partition("/") if rest.startswith("//") else ("", "", rest[1:])
    )
    fs, root = _locate(f"{scheme}://{host}/")
    return fs.open_input_file(posixpath.join(root, relative_path))


def _locate(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
