"""Dictionary encoding of the feature bin combinations observed in a dataset.

Features are correlated (e.g. city and state), so most bin combinations never occur. Encoding only the observed
ones fits more features into each joint histogram, and a row's cell indices are computed once for all trees.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

from fleetgauge.models.joint_histograms import MAX_CELLS


class Combinations(NamedTuple):
    """Dictionary-encoded bin combinations. `groups` holds each group's features and number of combinations.

    `numbers` holds the codes, indexed by (row, group). `meanings` decodes them to bins, indexed by (feature, code).
    """

    groups: Sequence[tuple[Sequence[int], int]]
    numbers: np.ndarray
    meanings: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray) -> "Combinations":
        """Group features greedily in descending order of bin count, and encode each group's combinations.

        Each feature is added to the group that yields the fewest combinations, or starts a new group if none
        stays within `MAX_CELLS`.
        """
        n_bins = [int(feature_bins.max()) + 1 for feature_bins in bins]
        empty_group, groups = _Group(1, (), np.zeros(bins.shape[1], np.uint8)), []
        for feature in sorted(range(len(bins)), key=lambda i: -n_bins[i]):
            candidates = (
                group.joined_by(feature, bins[feature], n_bins[feature])
                for group in groups
            )
            best = min(
                (group for group in candidates if group.size <= MAX_CELLS), default=None
            )
            best = best or empty_group.joined_by(
                feature, bins[feature], n_bins[feature]
            )
            groups = [
                group for group in groups if group.features != best.features[:-1]
            ] + [best]
        code_to_bin = np.zeros(
            (len(bins), max(group.size for group in groups)), bins.dtype
        )
        for group in groups:
            for feature in group.features:
                code_to_bin[feature, group.numbers] = bins[feature]
        codes = np.stack([group.numbers for group in groups], axis=1)
        return cls(
            [(group.features, group.size) for group in groups], codes, code_to_bin
        )

    def bins_of(self, rows: np.ndarray) -> np.ndarray:
        """Decode the bins of the given rows into an array indexed by (feature, row)."""
        bins = np.empty((len(self.meanings), len(rows)), np.intp)
        for (features, _), codes in zip(
            self.groups, self.numbers.take(rows, axis=0).T.astype(np.intp, order="C")
        ):
            for feature in features:
                bins[feature] = self.meanings[feature].take(codes)
        return bins

    def add_to(
        self, histograms: np.ndarray, batches: Iterable[tuple[np.ndarray, np.ndarray]]
    ) -> None:
        """Accumulate batches of (codes, complex weights) into `histograms`, indexed by (feature, bin)."""
        joint_histograms = [np.zeros(size, complex) for _, size in self.groups]
        for codes, weights in batches:
            for joint_histogram, group_codes in zip(joint_histograms, codes.T):
                np.add.at(joint_histogram, group_codes.astype(np.intp), weights)
        for joint_histogram, (features, size) in zip(joint_histograms, self.groups):
            for feature in features:
                np.add.at(
                    histograms[feature],
                    self.meanings[feature, :size].astype(np.intp),
                    joint_histogram,
                )


class _Group(NamedTuple):
    size: int
    features: tuple[int, ...]
    numbers: np.ndarray

    def joined_by(self, feature: int, bins: np.ndarray, n_bins: int) -> "_Group":
        pair_indices = self.numbers.astype(np.intp)
        pair_indices *= n_bins
        pair_indices += bins
        is_observed = np.zeros(self.size * n_bins, bool)
        is_observed[pair_indices] = True
        n_combinations = int(is_observed.sum())
        codes = (is_observed.cumsum() - is_observed).astype(
            np.min_scalar_type(n_combinations)
        )
        return _Group(
            n_combinations, (*self.features, feature), codes.take(pair_indices)
        )
