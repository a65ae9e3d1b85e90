"""Simple-8b encoding of unsigned integers (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a word select the count and bit width of the values in its 60-bit payload. Selector 0 marks
an escape word, which stores the high bits of a value that overflows the next word. Every block of `BLOCK_IDS`
values starts a new word, so encoding is vectorised across blocks and any range of blocks decodes independently.
"""

import numpy as np

from fleetgauge.llm.arrays import lengths_to_offsets

BLOCK_IDS = 1024
PAYLOAD_BITS = 60
ESCAPE = 0
# Values per word and bits per value, indexed by selector.
COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
SINGLE = len(COUNTS) - 1
_NO_VALUE = 255


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values`, returning the packed words and the number of words in each block."""
    values = values.astype(np.uint64)
    selectors = _densest_selectors(values)
    starts = _word_starts(selectors)
    selectors = selectors[starts]

    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for word_indices, count, width in _group_by_selector(selectors):
        value_offsets = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(count):
            payload |= values[value_offsets + slot] << (slot * width)
        words[word_indices] |= payload & (2**PAYLOAD_BITS - 1)

    overflows = np.flatnonzero(values[starts] >> PAYLOAD_BITS)
    words = np.insert(words, overflows, values[starts[overflows]] >> PAYLOAD_BITS)
    return words, np.bincount(np.concatenate([starts, starts[overflows]]) // BLOCK_IDS)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode `words`, which must consist of complete blocks."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(starts[-1], np.uint64)
    for word_indices, count, width in _group_by_selector(selectors):
        value_offsets = starts[word_indices]
        payload = words[word_indices]
        for slot in range(count):
            values[value_offsets + slot] = (payload >> (slot * width)) & (2**width - 1)
    escapes = np.flatnonzero(selectors == ESCAPE)
    values[starts[escapes]] |= words[escapes] << PAYLOAD_BITS
    return values


def _group_by_selector(selectors: np.ndarray) -> list[tuple[np.ndarray, int, int]]:
    """Return (word indices, values per word, bit width) for each selector in use."""
    used = np.flatnonzero(np.bincount(selectors))
    return [
        (np.flatnonzero(selectors == sel), int(COUNTS[sel]), int(WIDTHS[sel]))
        for sel in used.tolist()
    ]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values from each position without crossing a block boundary."""
    num_blocks = -(-len(values) // BLOCK_IDS)
    widths = np.full(num_blocks * BLOCK_IDS, _NO_VALUE, np.uint8)
    widths[: len(values)] = np.frexp(values)[1]
    widths = np.pad(
        widths.reshape(num_blocks, BLOCK_IDS),
        ((0, 0), (0, COUNTS.max())),
        constant_values=_NO_VALUE,
    )

    # If a selector fits, so does every selector with fewer values, so counting those that fit gives the densest.
    selectors = np.full((num_blocks, BLOCK_IDS), SINGLE, np.uint8)
    max_widths = widths[:, :BLOCK_IDS].copy()
    for selector in range(SINGLE - 1, ESCAPE, -1):
        for lookahead in range(COUNTS[selector + 1], COUNTS[selector]):
            np.maximum(
                max_widths, widths[:, lookahead : lookahead + BLOCK_IDS], out=max_widths
            )
        fits = max_widths <= int(WIDTHS[selector])
        if not fits.any():
            break
        selectors -= fits
    return selectors.ravel()[: len(values)]


def _word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the positions where greedy packing starts a word. Each iteration advances all blocks by one word."""
    is_start = np.zeros(len(selectors), bool)
    cursors = np.arange(0, len(selectors), BLOCK_IDS)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + COUNTS[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_IDS != 0) & (cursors < len(selectors))]
    return np.flatnonzero(is_start)
