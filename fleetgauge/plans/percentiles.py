"""Exact percentiles by iterative histogram refinement.

Spark's `percentile` collects every distinct value in one task. Here each pass counts values in equal-width
buckets, and the next pass refines only the buckets that contain a target rank. Each pass narrows the search
about 2,000-fold, so a trillion values need about five passes, none of which sorts or shuffles the input rows.
"""

import bisect
import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 2048


class _RankRange(NamedTuple):
    """A contiguous range of sorted values: its first and last 0-based ranks and the values at those ranks."""

    first_rank: int
    last_rank: int
    least: float
    greatest: float

    def value_at(self, rank: int) -> float | None:
        """Return the value at a rank in this range, or None if the range needs further refinement."""
        if rank == self.first_rank or self.least == self.greatest:
            return self.least
        return self.greatest if rank == self.last_rank else None

    def bucket(self, value: Column) -> Column:
        """Return the bucket index. Endpoints get their own buckets to guarantee progress, even with infinities."""
        share = F.nanvl((value - self.least) / (self.greatest - self.least), F.lit(1.0))
        endpoint_bucket = F.when(value == self.least, -1).when(
            value == self.greatest, BUCKETS + 1
        )
        return endpoint_bucket.otherwise(F.floor(share * BUCKETS))


def exact_percentiles(
    df: DataFrame, column: str, percents: Sequence[float]
) -> list[float | None]:
    """Return linearly interpolated percentiles of a column's non-null values, or None for each if it has none.

    The column is scanned several times, so it should be materialized or cheap to compute.
    """
    count, min_value, max_value = df.agg(
        F.count(column), F.min(column), F.max(column)
    ).first()
    if not count:
        return [None] * len(percents)
    positions = [Fraction(str(percent)) / 100 * (count - 1) for percent in percents]
    ranks = {round_fn(pos) for pos in positions for round_fn in (math.floor, math.ceil)}

    ranges = dict.fromkeys(ranks, _RankRange(0, count - 1, min_value, max_value))
    while unresolved := {
        rank: bounds for rank, bounds in ranges.items() if bounds.value_at(rank) is None
    }:
        subranges = _split_into_buckets(
            df, F.col(column), sorted(set(unresolved.values()))
        )
        for rank in unresolved:
            ranges[rank] = subranges[
                bisect.bisect_left(subranges, rank, key=lambda bounds: bounds.last_rank)
            ]

    values = {rank: bounds.value_at(rank) for rank, bounds in ranges.items()}
    return [
        _interpolate(values[math.floor(pos)], values[math.ceil(pos)], float(pos % 1))
        for pos in positions
    ]


def _interpolate(lower: float, upper: float, share: float) -> float:
    """Interpolate between adjacent values. If they differ, the result must stay below `upper` despite rounding."""
    return (
        lower
        if lower == upper
        else min(lower + (upper - lower) * share, math.nextafter(upper, lower))
    )


def _split_into_buckets(
    df: DataFrame, value: Column, ranges: Sequence[_RankRange]
) -> list[_RankRange]:
    """Split each of the sorted ranges into its non-empty buckets in a single pass."""
    in_range = [value.between(bounds.least, bounds.greatest) for bounds in ranges]
    range_id = F.coalesce(
        *(F.when(condition, index) for index, condition in enumerate(in_range))
    )
    bucket = F.coalesce(
        *(
            F.when(condition, bounds.bucket(value))
            for bounds, condition in zip(ranges, in_range)
        )
    )
    stats_df = (
        df.filter(range_id.isNotNull())
        .groupBy(range_id, bucket)
        .agg(F.count("*"), F.min(value), F.max(value))
    )

    subranges = []
    next_rank = [bounds.first_rank for bounds in ranges]
    for index, _, count, min_value, max_value in sorted(stats_df.collect()):
        subranges.append(
            _RankRange(
                next_rank[index], next_rank[index] + count - 1, min_value, max_value
            )
        )
        next_rank[index] += count
    return subranges
