"""Deterministic per-row random values.

Each value is derived from a hash of the seed, a stream name and the row id. Unlike `rand()`, this guarantees
the same value for a row across task retries, repartitioning and reruns.
"""

import itertools
import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


@dataclass(frozen=True)
class RandomDraws:
    """Random value generator keyed by the `row_id` column. Streams with different names are independent."""

    row_id: str = "entry_id"
    seed: int = DEFAULT_SEED

    def bits(self, stream: str, *salt_cols: Column | str) -> Column:
        """Return 64 random bits. Use `salt_cols` to get multiple independent values per row."""
        return F.xxhash64(F.lit(f"{stream}/{self.seed}"), self.row_id, *salt_cols)

    def uniform(
        self, stream: str, low: Column | float = 0.0, high: Column | float = 1.0
    ) -> Column:
        """Sample uniformly from [`low`, `high`)."""
        return (
            F.shiftrightunsigned(self.bits(stream), 11) / 2.0**53 * (high - low) + low
        )

    def normal(self, stream: str, mean: Column | float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(-2 * F.log1p(-self.uniform(f"{stream} radius")))
        return (
            radius * F.cos(self.uniform(f"{stream} angle", high=math.tau)) * stddev
            + mean
        )

    def choice(
        self, stream: str, options: Iterable[str] | Mapping[str, float]
    ) -> Column:
        """Sample one of `options`, uniformly unless given a mapping of options to weights."""
        weights = (
            options if isinstance(options, Mapping) else dict.fromkeys(options, 1.0)
        )
        *thresholds, (last_option, total_weight) = zip(
            weights, itertools.accumulate(weights.values())
        )
        sample = self.uniform(stream, high=total_weight)
        return F.coalesce(
            *(F.when(sample < threshold, option) for option, threshold in thresholds),
            F.lit(last_option),
        )
