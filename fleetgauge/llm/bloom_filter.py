"""A size-capped Bloom filter over any number of hashes. It allows false positives but no false negatives."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MB. The false positive rate is about 4% with 30 million hashes and about 25% with 100 million.
MAX_BITS = 2**28


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter in which each 32-bit half of a 64-bit hash sets one bit of `bitmap`."""

    bitmap: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame, bits_per_hash: int) -> "BloomFilter":
        """Build a filter of at most `MAX_BITS` bits from the `hash` column.

        The input is scanned twice, so it should be cheap to read.
        """
        n_bits = min(
            2 ** max(bits_per_hash * hashes.count(), 64).bit_length(), MAX_BITS
        )
        hash_halves = F.array(
            *(F.shiftright("hash", shift).bitwiseAND(n_bits - 1) for shift in (0, 32))
        )
        bit_indices = hashes.select(F.explode(hash_halves).alias("bit"))
        bitmap_words = (
            bit_indices.groupBy(F.shiftright("bit", 6))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))"))
            .toArrow()
        )
        bitmap = np.zeros(n_bits // 64, "<i8")
        bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
        return cls(bitmap.view(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that the filter might contain."""
        candidates = np.flatnonzero(self._is_set(hashes))
        return candidates[self._is_set(hashes[candidates] >> 32)]

    def _is_set(self, hash_halves: np.ndarray) -> np.ndarray:
        bit_indices = (hash_halves & (8 * len(self.bitmap) - 1)).view(np.int64)
        return (
            self.bitmap.take(bit_indices >> 3) >> (bit_indices.astype(np.uint8) & 7) & 1
        ).view(bool)
