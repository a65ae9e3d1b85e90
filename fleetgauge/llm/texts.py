"""Helpers for vectorised text processing in size-bounded blocks, with byte- and character-level access."""

import itertools
import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.llm.arrays import lengths_to_offsets
from fleetgauge.llm.worker_memory import limit_arrow_batches, releasing_memory

# Small enough for a block's temporary arrays to fit in the CPU cache.
BLOCK_BYTES = 2**19


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only `id` and sanitised `text`, so other columns cannot collide with an operator's internal ones."""
    return documents.select(
        F.col(id_column).cast("long").alias("id"),
        sanitize_text(text_column).alias("text"),
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has fewer partitions than the default parallelism. Otherwise it is not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def block_slices(values: pa.Array, block_bytes: int) -> Iterator[slice]:
    """Return consecutive slices, each of at most `block_bytes` excluding its last text. Texts are never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[
        :-1
    ]
    _, block_starts = np.unique(byte_offsets // block_bytes, return_index=True)
    return itertools.starmap(
        slice, itertools.pairwise([*block_starts.tolist(), len(values)])
    )


def text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into blocks bounded by the byte size of their `text` column."""
    with releasing_memory():
        yield from (
            batch[rows]
            for batch in batches
            for rows in block_slices(batch["text"], block_bytes)
        )


def map_text_blocks(
    df: DataFrame,
    block_fn: Callable[[pa.RecordBatch], list],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each block of rows to the output columns returned by `block_fn`, which may change the row count."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, block_bytes):
            yield pa.record_batch(block_fn(block), arrow_schema.names).cast(
                arrow_schema
            )

    limit_arrow_batches(df.sparkSession)
    return df.mapInArrow(map_blocks, schema)


def blockwise_udf(
    block_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create a scalar Arrow UDF that applies `block_fn` to a string or binary column one block at a time."""

    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with releasing_memory():
            yield from (
                block_fn(values[rows])
                for values in batches
                for rows in block_slices(values, block_bytes)
            )

    limit_arrow_batches(SparkSession.active())
    # Mark as nondeterministic, or the optimiser would re-evaluate the UDF in every filter and projection using it.
    return F.arrow_udf(map_blocks, return_type).asNondeterministic()


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of all string or binary values as one read-only array, along with their offsets."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build a zero-copy large string or large binary array from `data` and its byte offsets."""
    return pa.Array.from_buffers(
        arrow_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def serialize_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence of token ids into one binary value of little-endian unsigned 32-bit integers."""
    return from_byte_buffer(
        ids.astype("<u4", copy=False), 4 * offsets, pa.large_binary()
    ).cast(pa.binary())


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


class CharacterTable:
    """Lookup table from characters to positive integers, filled lazily by calling `classify` once per character."""

    def __init__(self, classify: Callable[[str], int], dtype: type = np.uint8):
        self._describe = classify
        self._known = np.zeros(sys.maxunicode + 1, dtype)

    def of_points(self, points: np.ndarray) -> np.ndarray:
        values = self._known.take(points)
        if values.all():
            return values
        for code_point in np.unique(points[values == 0]).tolist():
            self._known[code_point] = self._describe(chr(code_point))
        return self._known.take(points)

    def of_bytes(self, data: np.ndarray) -> np.ndarray:
        """Map each UTF-8 byte to the table value of the character it belongs to."""
        values = self.of_points(np.arange(256)).take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        char_idx = np.cumsum(data[non_ascii] >= 0xC0) - 1
        values[non_ascii] = self.of_points(code_points(data[non_ascii]))[char_idx]
        return values
