"""Row fingerprinting and skew-resistant deduplication."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FINGERPRINT_COLUMNS = ("fingerprint_a", "fingerprint_b")


def fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Return the `FINGERPRINT_COLUMNS` expressions: a 128-bit hash of `columns` used as a shuffle and state key.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    """
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"isnull(`{column}`), `{column}`" for column in columns)
    return {
        name: F.expr(f"xxhash64('{name}', {hash_args})") for name in FINGERPRINT_COLUMNS
    }


def deduplicate_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame on `keys`.

    Streaming `dropDuplicates` has no map-side aggregation, so every duplicate of a row would be shuffled to the
    same task. To limit this skew, streams are first deduplicated within each Arrow batch.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_rows = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].to_numpy())

    return (
        df.mapInArrow(deduplicate_batches, df.schema) if df.isStreaming else df
    ).dropDuplicates(keys)
