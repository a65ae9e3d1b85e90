"""Size-aware set similarity join within one tile (Deng, Tao and Li, "Overlap set similarity joins with theoretical
guarantees", 2018), applied to Jaccard similarity.

All sets order their shingles the same way. Two similar sets must then share at least two shingles in their short
prefixes, which reduces the problem to an overlap join with a threshold of two. Small sets are matched on the
two-element subsets of their prefixes. Pairs involving a large set are found by scanning posting lists and counting
overlaps. The boundary between small and large minimises the estimated total cost. Candidates are verified exactly.
"""

import functools
from collections.abc import Sequence

import numpy as np

from fleetgauge.llm.arrays import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sums,
)


class InvertedIndex:
    """Index from each key to the ids of the sets that contain it."""

    def __init__(self, keys_by_set: dict[int, np.ndarray]):
        keys = np.concatenate([np.empty(0, np.int64), *keys_by_set.values()])
        set_ids = np.repeat(
            np.array(list(keys_by_set), np.int64),
            [len(set_keys) for set_keys in keys_by_set.values()],
        )
        order = np.argsort(keys)
        self._keys = keys[order]
        self._holders = set_ids[order]

    def holders(self, keys: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of `keys`. A set id appears once per matching key."""
        starts = np.searchsorted(self._keys, keys)
        return self._holders[
            concat_ranges(
                starts, np.searchsorted(self._keys, keys, side="right") - starts
            )
        ]


class Tile:
    """One join tile. The first `num_indexed` sets are indexed; sets from `first_probe` on probe earlier indexed sets."""

    def __init__(
        self,
        shingles: np.ndarray,
        sizes: np.ndarray,
        num_indexed: int,
        first_probe: int,
        percent: int,
        boundary: int | None = None,
    ):
        self.probes = range(first_probe, len(sizes))
        distinct, self._shingles = np.unique(shingles, return_inverse=True)
        self._sizes = sizes.astype(np.int64)
        self._offsets = lengths_to_offsets(sizes)
        self._residents = num_indexed
        self._percent = percent
        self._is_marked = np.zeros(len(distinct), bool)
        self._prefixes, posting_counts = self._shared_prefixes(filler=len(distinct))

        self.boundary = (
            self._cheapest_boundary(posting_counts) if boundary is None else boundary
        )
        self._is_small = self._sizes < self.boundary
        indexed = dict(enumerate(self._prefixes[:num_indexed]))
        self._of_all = InvertedIndex(indexed)
        self._of_large = InvertedIndex(
            {i: prefix for i, prefix in indexed.items() if not self._is_small[i]}
        )
        self._of_small = InvertedIndex(
            {
                i: _pair_keys(prefix)
                for i, prefix in indexed.items()
                if self._is_small[i]
            }
        )

    def partners(self, probe: int) -> np.ndarray:
        """Return all earlier indexed sets that are similar to the set `probe`."""
        return self._verified(probe, self._candidates(probe))

    def spanning_links(self, labels: Sequence[int]) -> list[tuple[int, int]]:
        """Return the edges of a spanning forest of the similarity graph.

        Sets with equal labels start in the same connected component. Pairs already in the same component skip
        verification, so a cluster of near-duplicates costs about one comparison per member.
        """
        labels, edges = np.array(labels), []
        for probe in self.probes:
            pending, batch_size = self._candidates(probe), 1
            while len(pending := pending[labels[pending] != labels[probe]]):
                for match in self._verified(probe, pending[:batch_size]).tolist():
                    if labels[match] != labels[probe]:
                        edges.append((match, probe))
                        labels[labels == labels[probe]] = labels[match]
                pending = pending[batch_size:]
                batch_size = 4 * batch_size
        return edges

    def _shared_prefixes(self, filler: int) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each set's sorted prefix, minus shingles that cannot match, and each shingle's posting list length.

        Every set implicitly ends with the sentinel `filler`, so sets sharing just one shingle still overlap by two.
        """
        min_overlap = (self._sizes * self._percent + 99) // 100
        lengths = self._sizes - min_overlap + 2
        set_ids = lengths_to_segment_ids(lengths)
        positions = concat_ranges(self._offsets[:-1], lengths)
        shingles = np.where(
            positions < self._offsets[set_ids + 1],
            self._shingles.take(positions, mode="clip"),
            filler,
        )
        posting_counts = np.bincount(
            shingles[set_ids < self._residents], minlength=filler + 1
        )
        is_shared = (
            (np.bincount(shingles, minlength=filler + 1) > 1) & (posting_counts > 0)
        )[shingles]
        split_points = np.searchsorted(set_ids[is_shared], np.arange(1, len(lengths)))
        return [
            np.sort(prefix) for prefix in np.split(shingles[is_shared], split_points)
        ], posting_counts

    def _cheapest_boundary(self, posting_counts: np.ndarray) -> int:
        """Return the minimum size of a large set, chosen to minimise the estimated cost.

        A large set's cost is the total length of the posting lists it scans. A small set's cost is its number of
        two-element subsets plus their expected matches, assuming shingles are independent.
        """
        lengths = np.array([len(prefix) for prefix in self._prefixes])
        scan_lengths = posting_counts[np.concatenate(self._prefixes)]
        offsets = lengths_to_offsets(lengths)
        large_cost = segment_sums(scan_lengths, offsets, np.float64)
        expected_matches = (
            large_cost**2 - segment_sums(scan_lengths**2, offsets, np.float64)
        ) / (2 * self._residents)
        small_cost = lengths * (lengths - 1) / 2 + expected_matches
        sizes, size_idx = np.unique(self._sizes, return_inverse=True)
        extra_cost = np.append(
            0, np.cumsum(np.bincount(size_idx, small_cost - large_cost))
        )
        return int(np.append(sizes, sizes[-1] + 1)[extra_cost.argmin()])

    def _candidates(self, probe: int) -> np.ndarray:
        """Return earlier indexed sets that pass the size filter and have a prefix overlap >= 2, highest score first."""
        prefix = self._prefixes[probe]
        size = self._sizes[probe]
        if len(prefix) < 2:
            return np.empty(0, np.int64)
        postings = (self._of_large if self._is_small[probe] else self._of_all).holders(
            prefix
        )
        scores = np.bincount(postings, minlength=self._residents)
        if self._is_small[probe]:
            scores += 2 * np.bincount(
                self._of_small.holders(_pair_keys(prefix)), minlength=self._residents
            )
        candidates = np.flatnonzero(scores[:probe] >= 2)
        sizes = self._sizes[candidates]
        candidates = candidates[
            100 * np.minimum(sizes, size) >= self._percent * np.maximum(sizes, size)
        ]
        return candidates[np.argsort(-scores[candidates], kind="stable")]

    def _verified(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_shingles = self._shingles[self._offsets[probe] : self._offsets[probe + 1]]
        sizes = self._sizes[candidates]
        self._is_marked[probe_shingles] = True
        is_shared = self._is_marked[
            self._shingles[concat_ranges(self._offsets[candidates], sizes)]
        ]
        self._is_marked[probe_shingles] = False
        overlap = segment_sums(is_shared, lengths_to_offsets(sizes), np.int64)
        return candidates[
            100 * overlap >= self._percent * (sizes + len(probe_shingles) - overlap)
        ]


def _pair_keys(prefix: np.ndarray) -> np.ndarray:
    """Pack each two-element subset of a sorted prefix into a 64-bit key."""
    first, second = _pair_indices(len(prefix))
    return prefix[first] << 32 | prefix[second]


@functools.lru_cache(maxsize=128)
def _pair_indices(count: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(count, 1)
