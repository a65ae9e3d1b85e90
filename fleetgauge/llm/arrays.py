"""NumPy helpers for ragged arrays, stored as a flat array of values with `offsets` marking segment boundaries."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# SplitMix64 constants: the increment and the two finaliser multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to boundary offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:], dtype=np.int64)
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. The last offset must equal `len(values)`."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_to_numpy(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def find_sorted(keys: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Binary search sorted `keys` for `queries`, returning a match mask and the matching indices into `keys`."""
    indices = np.searchsorted(keys, queries)
    found = (
        keys.take(indices, mode="clip") == queries
        if len(keys)
        else np.zeros(len(queries), bool)
    )
    return found, indices[found]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values with full avalanche."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing it in eight-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_chunks(chunk_starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        chunks = uint64_view[chunk_starts] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        return mix64(chunks + remaining.astype(np.uint64) * GOLDEN_GAMMA)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) // 8
    chunk_starts = np.repeat(
        starts[long_spans], extra_chunk_counts
    ) + 8 * concat_ranges(1, extra_chunk_counts)
    hashes[long_spans] += segment_sums(
        hash_chunks(
            chunk_starts, np.repeat(ends[long_spans], extra_chunk_counts) - chunk_starts
        ),
        lengths_to_offsets(extra_chunk_counts),
        np.uint64,
    )
    return hashes


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """Compute an order-sensitive 64-bit hash of each row of an unsigned integer matrix."""
    hashes = np.ones(len(rows), np.uint64)
    for column in rows.T:
        hashes += column
        hashes *= GOLDEN_GAMMA
    return hashes


def sliding_windows(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return a view with one row per sliding window of `window_size` values."""
    if len(values) < window_size:
        return np.empty((0, window_size), values.dtype)
    return np.lib.stride_tricks.sliding_window_view(values, window_size)
