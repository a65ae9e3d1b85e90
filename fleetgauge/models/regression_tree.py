"""A regression tree over binned features, grown level by level from residual histograms.

Histograms have shape (nodes, features, bins). Cells are complex numbers: the real part is the residual sum and
the imaginary part is the row count, so both are accumulated in a single pass over the rows.
"""

import functools
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Above this fraction of non-zero bytes, it is faster to unpack the whole bitmap.
DENSE_BYTE_FRACTION = 0.6
# (node index within its level, feature index, highest bin sent left, reduction in squared error)
Split = tuple[int, int, int, float]
Levels = Sequence[Sequence[Split]]
# Maps a feature and a bin to a bitmap of the rows above that bin.
Comparisons = Callable[[int, int], np.ndarray]


class Tree(NamedTuple):
    """A tree in which node i has children 2i and 2i + 1 on the next level. Unsplit nodes send all rows left."""

    levels: Levels
    leaves: Sequence[float]

    def predict(
        self, bins: np.ndarray, rows_above: Comparisons | None = None
    ) -> np.ndarray:
        return np.take(self.leaves, get_node_indices(self.levels, bins, rows_above))


def comparisons(bins: np.ndarray) -> Comparisons:
    """Return comparisons cached across splits and trees, since comparing is the only step needing a byte per row."""
    return functools.cache(
        lambda feature, split_bin: np.packbits(
            bins[feature] > split_bin, bitorder="little"
        )
    )


def to_bit_planes(bins: np.ndarray) -> np.ndarray:
    """Decompose bin indices into packed bit planes with axes feature, bit (least significant first) and row."""
    bit_masks = [1 << bit for bit in range(int(bins.max()).bit_length() or 1)]
    return np.array(
        [
            [np.packbits(feature_bins & mask, bitorder="little") for mask in bit_masks]
            for feature_bins in bins
        ]
    )


def plane_comparisons(planes: np.ndarray) -> Comparisons:
    """Build comparisons from `to_bit_planes` output without repacking. The highest differing bit sets the result."""

    def rows_above(feature: int, split_bin: int) -> np.ndarray:
        bitmap = np.zeros(planes.shape[2], np.uint8)
        split_bin = min(split_bin, 2 ** planes.shape[1] - 1)
        for bit, plane in enumerate(planes[feature]):
            (np.bitwise_and if split_bin >> bit & 1 else np.bitwise_or)(
                bitmap, plane, out=bitmap
            )
        return bitmap

    return rows_above


def get_node_indices(
    levels: Levels, bins: np.ndarray, rows_above: Comparisons | None = None
) -> np.ndarray:
    """Return the index of the node each row reaches after `levels`. `bins` has shape (features, rows)."""
    return node_indices_from_comparisons(
        levels, rows_above or comparisons(bins), bins.shape[1]
    )


def node_indices_from_comparisons(
    levels: Levels, rows_above: Comparisons, row_count: int
) -> np.ndarray:
    by_level = _iter_node_bitmaps(levels, rows_above)
    return _numbers(
        [
            [bitmap for node, bitmap in bitmaps.items() if node % 2]
            for bitmaps in by_level
        ],
        row_count,
    )


def find_rows_in_nodes(
    nodes: Sequence[int], levels: Levels, bins: np.ndarray, row_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of rows in the `row_mask` bitmap that reach `nodes`, and each row's position in `nodes`."""
    *_, node_bitmaps = _iter_node_bitmaps(levels, comparisons(bins))
    masked_bitmaps = [node_bitmaps[node] & row_mask for node in nodes]
    row_indices = np.flatnonzero(_numbers([masked_bitmaps], bins.shape[1]).view(bool))
    bit_positions = reversed(range((len(masked_bitmaps) - 1).bit_length()))
    bitmaps_by_bit = [
        [bitmap for idx, bitmap in enumerate(masked_bitmaps) if idx >> bit & 1]
        for bit in bit_positions
    ]
    return row_indices, _numbers(bitmaps_by_bit, bins.shape[1]).take(row_indices)


def iter_rows_per_node(
    nodes: Sequence[int], levels: Levels, rows_above: Comparisons, row_mask: np.ndarray
) -> Iterator[np.ndarray]:
    """For each node in `nodes`, yield the indices of the rows in the `row_mask` bitmap that reach it."""
    *_, node_bitmaps = _iter_node_bitmaps(levels, rows_above)
    return (_set_bit_indices(node_bitmaps[node] & row_mask) for node in nodes)


def _set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    """Return the indices of the set bits. For a sparse bitmap, only the non-zero bytes are unpacked."""
    is_nonzero = bitmap != 0
    if np.count_nonzero(is_nonzero) > DENSE_BYTE_FRACTION * len(bitmap):
        return np.flatnonzero(np.unpackbits(bitmap, bitorder="little").view(bool))
    byte_indices = np.flatnonzero(is_nonzero)
    set_bits = np.flatnonzero(
        np.unpackbits(bitmap.take(byte_indices), bitorder="little").view(bool)
    )
    return byte_indices.take(set_bits >> 3) << 3 | set_bits & 7


def _iter_node_bitmaps(
    levels: Levels, rows_above: Comparisons
) -> Iterator[dict[int, np.ndarray]]:
    """Yield a mapping from node index to row bitmap after applying each level's splits."""
    bitmaps = {0: np.uint8(0xFF)}
    for splits in levels:
        bitmaps = {2 * node: bitmap for node, bitmap in bitmaps.items()}
        for node, feature, split_bin, _ in splits:
            right = rows_above(feature, split_bin) & bitmaps[2 * node]
            bitmaps[2 * node], bitmaps[2 * node + 1] = bitmaps[2 * node] ^ right, right
        yield bitmaps


def _numbers(
    bitmaps_by_bit: Sequence[Sequence[np.ndarray]], row_count: int
) -> np.ndarray:
    """Decode one integer per row, most significant bit first. Each bit is the bitwise OR of a group of bitmaps."""
    decoded = np.zeros(row_count, np.min_scalar_type(2 ** len(bitmaps_by_bit) - 1))
    for bitmaps in bitmaps_by_bit:
        decoded += decoded
        decoded += np.unpackbits(
            functools.reduce(np.bitwise_or, bitmaps), count=row_count, bitorder="little"
        )
    return decoded


def grow_tree(
    compute_histograms: Callable[[Levels, list[int]], np.ndarray],
    sample_features: Callable[[int, int], np.ndarray],
    max_depth: int,
    min_leaf_rows: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree whose leaves predict their mean residual scaled by `learning_rate`.

    `compute_histograms` builds histograms for the given nodes below the current levels. Only the smaller child of
    each split is computed; its sibling comes from histogram subtraction. `sample_features` gives per-node feature masks.
    """
    levels = []
    nodes = np.zeros(1, int)
    histograms = compute_histograms([], [0])
    leaves = _mean_residual(histograms[:, 0].sum(axis=1))
    for depth in range(1, max_depth + 1):
        left = histograms.cumsum(axis=2)
        right = left[:, :, -1:] - left
        gains = (
            (_mean_residual(left) - _mean_residual(right)) ** 2
            * left.imag
            * right.imag
            / np.maximum(left.imag + right.imag, 1)
        )
        gains *= np.minimum(left.imag, right.imag) >= min_leaf_rows
        gains *= sample_features(*gains.shape[:2])[:, :, None]
        splittable = np.flatnonzero(gains.max(axis=(1, 2)) > 0)
        if not len(splittable):
            break
        features, split_bins = np.divmod(
            gains.reshape(len(gains), -1).argmax(axis=1)[splittable], gains.shape[2]
        )
        best = (splittable, features, split_bins)
        parents = nodes[splittable]
        error_reduction = gains[best] * learning_rate * (2 - learning_rate)
        levels.append(
            list(
                zip(
                    parents.tolist(),
                    features.tolist(),
                    split_bins.tolist(),
                    error_reduction.tolist(),
                )
            )
        )
        leaves = leaves.repeat(2)
        leaves[2 * parents], leaves[2 * parents + 1] = _mean_residual(
            left[best]
        ), _mean_residual(right[best])
        if depth < max_depth:
            smaller_children = 2 * parents + (right[best].imag < left[best].imag)
            child_hists = compute_histograms(levels, smaller_children.tolist())
            sibling_hists = histograms[splittable] - child_hists
            nodes = np.append(smaller_children, smaller_children ^ 1)
            histograms = np.concatenate(
                [child_hists, sibling_hists * (sibling_hists.imag > 0)]
            )
    return Tree(levels, (leaves * learning_rate).tolist())


def _mean_residual(cells: np.ndarray) -> np.ndarray:
    return cells.real / np.maximum(cells.imag, 1)
