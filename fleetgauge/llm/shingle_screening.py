"""Count the shingles that are unique to each distinct shingle set in a corpus.

Shingles are shuffled into buckets by hash, and the partial counts are then shuffled by owner. Both shuffles
pack their values into arrays, because one row per value would take several times the space.
"""

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from fleetgauge.llm.arrays import flatten_to_numpy, to_list_array
from fleetgauge.llm.shingles import shingle_sets
from fleetgauge.llm.texts import BLOCK_BYTES, block_slices, map_text_blocks

POSTINGS_PER_BUCKET = 250_000
BUCKETS_PER_REPLY = 8
POSTING_BLOCK_BYTES = 8 * 2**20
_MULTIPLE_OWNERS = -1


def tag_of(shingles: np.ndarray) -> int:
    """Return a non-negative hash of an entire shingle set."""
    return xxhash.xxh3_64_intdigest(shingles) >> 1


def count_unique_shingles(
    texts: DataFrame, width: int, share: float, total_shingles: int, owners: int
) -> DataFrame:
    """Count the `unique` shingles per `owner`, sampling the lowest `share` of the hash range.

    A text's owner is its shingle set's hash modulo `owners`, so duplicate texts do not count as sharing shingles.
    """
    buckets = int(share * total_shingles) // POSTINGS_PER_BUCKET + 1
    build_postings = functools.partial(
        _build_shingle_postings, width, share, buckets, owners
    )
    schema = "bucket long, shingles array<long>, owners array<long>"
    postings = map_text_blocks(
        texts.select("text"), build_postings, schema, POSTING_BLOCK_BYTES
    )

    def count_bucket(bucket: pa.Table) -> pa.Table:
        return _count_unique(bucket, buckets // BUCKETS_PER_REPLY + 1, owners)

    partial_counts = postings.groupBy("bucket").applyInArrow(
        count_bucket, "reply long, owners array<long>, unique array<int>"
    )
    return partial_counts.groupBy("reply").applyInArrow(
        _sum_unique, "owner long, unique long"
    )


def _build_shingle_postings(
    width: int, share: float, buckets: int, owners: int, block: pa.RecordBatch
) -> list:
    """Build postings by bucket, deduplicating within the block so that frequent shingles do not cause skew."""
    texts = block["text"]
    hash_range = int(share * 2**64)
    sampled, owner_ids = [], []
    for rows in block_slices(texts, BLOCK_BYTES):
        for shingles in shingle_sets(texts[rows], width):
            sampled.append(
                shingles[
                    : np.searchsorted(shingles, hash_range - 2**63 - 1, side="right")
                ].copy()
            )
            owner_ids.append(tag_of(shingles) % owners)
    shingles, sole_owners = _resolve_shingle_owners(
        np.concatenate(sampled), np.repeat(owner_ids, list(map(len, sampled)))
    )
    bucket_ids, offsets = _run_length_encode(
        (shingles.view(np.uint64) ^ 2**63) // ((hash_range - 1) // buckets)
    )
    return [
        bucket_ids,
        to_list_array(shingles, offsets),
        to_list_array(sole_owners, offsets),
    ]


def _count_unique(bucket: pa.Table, num_groups: int, owners: int) -> pa.Table:
    _, sole_owners = _resolve_shingle_owners(
        flatten_to_numpy(bucket["shingles"]), flatten_to_numpy(bucket["owners"])
    )
    owner_ids, counts = np.unique(
        sole_owners[sole_owners != _MULTIPLE_OWNERS], return_counts=True
    )
    group_ids, offsets = _run_length_encode(owner_ids // -(-owners // num_groups))
    list_columns = (
        to_list_array(values, offsets)
        for values in (owner_ids, counts.astype(np.int32))
    )
    return pa.table([group_ids, *list_columns], ["reply", "owners", "unique"])


def _sum_unique(reply: pa.Table) -> pa.Table:
    owners, owner_idx = np.unique(
        flatten_to_numpy(reply["owners"]), return_inverse=True
    )
    return pa.table(
        {
            "owner": owners,
            "unique": np.bincount(owner_idx, flatten_to_numpy(reply["unique"])).astype(
                np.int64
            ),
        }
    )


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and the sole owner of each, or `_MULTIPLE_OWNERS` if it is shared."""
    order = np.argsort(shingles)
    distinct, offsets = _run_length_encode(shingles[order])
    min_owner, max_owner = (
        ufunc.reduceat(owners[order], offsets[:-1])
        for ufunc in (np.minimum, np.maximum)
    )
    return distinct, np.where(min_owner == max_owner, min_owner, _MULTIPLE_OWNERS)


def _run_length_encode(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values of a sorted array and the offsets of their runs."""
    run_starts = np.flatnonzero(
        np.append(len(sorted_values) > 0, sorted_values[1:] != sorted_values[:-1])
    )
    return sorted_values[run_starts], np.append(run_starts, len(sorted_values))
