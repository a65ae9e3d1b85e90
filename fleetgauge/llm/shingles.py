"""Convert texts to sets of word shingles, represented as 64-bit hashes."""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetgauge.llm.arrays import mix64, hash_rows, hash_spans, sliding_windows
from fleetgauge.llm.texts import to_byte_buffer


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's `width`-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words produces a
    single shingle of all its words, and a text with no words produces none.
    """
    data, offsets = to_byte_buffer(
        pc.ascii_lower(
            pc.binary_join_element_wise(" ", texts.cast(pa.string()), " ", "")
        )
    )
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    bounds = np.flatnonzero(is_whitespace[:-1] != is_whitespace[1:]) + 1
    word_hashes = hash_spans(data, bounds[::2], bounds[1::2])
    shingles = mix64(hash_rows(sliding_windows(word_hashes, width))).view(np.int64)

    def build_set(start: int, end: int) -> np.ndarray:
        if end - start < width:
            return mix64(hash_rows(word_hashes[None, start:end])).view(np.int64)[
                : end - start
            ]
        sorted_shingles = np.sort(shingles[start : end - width + 1])
        return sorted_shingles[
            np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
        ]

    return list(
        itertools.starmap(
            build_set,
            itertools.pairwise(np.searchsorted(bounds[::2], offsets).tolist()),
        )
    )
