"""Filters and joins for large DataFrames that avoid sorting and, where possible, shuffling."""

import itertools
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.bloom_filter import BloomFilter
from fleetgauge.plans.lookups import Lookup

LEVELS_PER_DOUBLING = 16
FILTER_BITS_PER_KEY = 16


def most_frequent(
    df: DataFrame, limit: int, frequency_column: str = "occurrences"
) -> DataFrame:
    """Return up to `limit` of the most frequent rows of a materialised table. Only positive frequencies qualify.

    The cutoff comes from a log-scale histogram with at most about a thousand bins.
    """
    log_bin = F.floor(F.log2(frequency_column) * LEVELS_PER_DOUBLING)
    histogram = sorted(df.groupBy(log_bin).count().collect(), reverse=True)
    running_totals = itertools.accumulate(count for _, count in histogram)
    cutoff = next(
        (
            bin_id
            for (bin_id, _), total in zip(histogram, running_totals)
            if total > limit
        ),
        -math.inf,
    )
    return df.filter(log_bin > cutoff)


def semi_join(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose `key` is in the single-column DataFrame `keys`, which is broadcast if small enough."""
    key_lookup = Lookup.compute(keys.toDF("key").distinct())
    candidates, _ = _split_join_candidates(_to_keyed_rows(df, key), key_lookup, ["key"])
    return candidates.join(key_lookup.hinted, "key", "left_semi").select("row.*")


def anti_join(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose `key` is null or not in `keys`."""
    key_lookup = Lookup.compute(keys.toDF("key").distinct())
    candidates, unmatched = _split_join_candidates(
        _to_keyed_rows(df, key), key_lookup, ["key"]
    )
    return (
        candidates.join(key_lookup.hinted, "key", "left_anti")
        .unionByName(unmatched)
        .select("row.*")
    )


def join_sparse(
    df: DataFrame, lookup: Lookup, on: Sequence[str], row_id: str
) -> DataFrame:
    """Left join via `Lookup.join`, optimised for wide rows that mostly have no match and can skip the shuffle."""
    candidates, unmatched = _split_join_candidates(df, lookup, on)
    return lookup.join(candidates, on, row_id).unionByName(
        unmatched, allowMissingColumns=True
    )


def _to_keyed_rows(df: DataFrame, key: Column) -> DataFrame:
    return df.select(F.struct("*").alias("row"), key.alias("key"))


def _split_join_candidates(
    df: DataFrame, lookup: Lookup, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into join candidates and rows known to have no match in the lookup.

    If the lookup is too large to broadcast, a Bloom filter of its join keys is broadcast instead. Rows rejected
    by the filter cost a second scan rather than a shuffle, so `df` must be deterministic.
    """
    if lookup.is_small:
        return df, df.filter(F.lit(False))
    # Cast to the lookup's key types, because equal values of different types hash differently.
    key_hash = F.xxhash64(
        *(F.col(name).cast(lookup.table.schema[name].dataType) for name in on)
    )
    bloom_filter = BloomFilter.of(
        lookup.table.select(key_hash.alias("hash")), FILTER_BITS_PER_KEY
    )
    broadcast_filter = df.sparkSession.sparkContext.broadcast(bloom_filter)

    @F.arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        is_candidate = np.zeros(len(hashes), bool)
        is_candidate[
            broadcast_filter.value.passing(hashes.to_numpy().view(np.uint64))
        ] = True
        return pa.array(is_candidate)

    # Mark as nondeterministic, or the optimiser would copy the predicate to the lookup side and compute the keys twice.
    may_match = might_contain.asNondeterministic()(key_hash)
    return df.filter(may_match), df.filter(~may_match)
