"""Histograms of multiple features, computed in a single pass over the rows.

Updating a cell is far more expensive than computing its index. Features are therefore accumulated in a joint
histogram with one cell per combination of bins, and each feature's histogram is recovered as a marginal.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np

# A joint histogram with this many cells fits in the CPU cache.
MAX_CELLS = 2**15


def bundle_features(
    sizes: Sequence[int], max_combinations: int
) -> list[dict[int, int]]:
    """Pack features into {feature: bin count} bundles by first-fit decreasing. Oversized features get their own."""
    bundles = []
    for feature, size in sorted(enumerate(sizes), key=lambda pair: -pair[1]):
        if bundle := next(
            (b for b in bundles if math.prod(b.values()) * size <= max_combinations),
            None,
        ):
            bundle[feature] = size
        else:
            bundles.append({feature: size})
    return bundles


class JointHistogram:
    """Complex-valued joint histogram of one feature bundle for multiple tree nodes."""

    def __init__(self, sizes: dict[int, int], num_nodes: int):
        self._sizes = sizes
        self._cells = np.zeros((num_nodes, *sizes.values()), complex)

    def add(
        self, node_indices: np.ndarray, bins: np.ndarray, weights: np.ndarray
    ) -> None:
        """Accumulate `weights`. `bins` has shape (features, rows) and includes features outside this bundle."""
        cell_indices = node_indices.astype(np.min_scalar_type(self._cells.size))
        for feature, size in self._sizes.items():
            cell_indices *= size
            np.add(cell_indices, bins[feature], out=cell_indices, casting="unsafe")
        np.add.at(self._cells.reshape(-1), cell_indices.astype(np.intp), weights)

    def margins(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each feature index with its marginal histogram of shape (nodes, bins)."""
        remaining = self._cells
        for feature, size in self._sizes.items():
            remaining = remaining.reshape(len(remaining), size, -1)
            yield feature, remaining.sum(axis=2)
            remaining = remaining.sum(axis=1)
