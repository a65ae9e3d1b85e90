"""Distributed row numbering without a window over an entire table or group.

`row_number()` processes each group in a single task. Here the rows are sorted into evenly sized range
partitions, so a large group spans many tasks. A row's number is its position within its partition plus the
row count of the preceding partitions.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.plans.staging import checkpointed

SLICE = "_slice"
POSITION = "_position"
SHIFT = "_shift"


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number for each group of the non-null columns `within`.

    `order_by` must not produce ties. Without `within`, the result stays sorted by `order_by`, so it can be
    written without another sort.
    """
    # Range partition boundaries are sampled, so checkpoint to make them stable before counting rows.
    sorted_df = checkpointed(
        df.orderBy(*within, *order_by).withColumns(
            {SLICE: F.spark_partition_id(), POSITION: F.monotonically_increasing_id()}
        )
    )
    if within:
        offset_df = sorted_df.join(
            partition_offsets(sorted_df, within), [*within, SLICE]
        )
    else:
        offset_df = sorted_df.withColumn(SHIFT, _global_offset(sorted_df))
    return offset_df.select(*df.columns, (F.col(POSITION) + F.col(SHIFT)).alias(name))


def partition_offsets(df: DataFrame, within: Sequence[str], *aggs: Column) -> DataFrame:
    """Return the offset per group and partition that maps consecutive positions to 1-based group row numbers."""
    stats_df = df.groupBy(*within, SLICE).agg(
        F.count("*").alias("_rows"), F.min(POSITION).alias("_first"), *aggs
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*within).orderBy(SLICE)
    ) - F.col("_rows")
    return stats_df.withColumn(SHIFT, preceding_rows + 1 - F.col("_first")).drop(
        "_rows", "_first"
    )


def _global_offset(df: DataFrame) -> Column:
    """Return the row number offset for ungrouped data. There is one per partition, so no join is needed."""
    partition_stats = sorted(
        df.groupBy(SLICE).agg(F.count("*"), F.min(POSITION)).collect()
    )
    offsets = [0] * (partition_stats[-1][SLICE] + 1 if partition_stats else 1)
    preceding_rows = 0
    for partition_id, row_count, first_position in partition_stats:
        offsets[partition_id] = preceding_rows + 1 - first_position
        preceding_rows += row_count
    return lookup_by_partition(offsets)


def lookup_by_partition(values: Iterable[int]) -> Column:
    """Index `values` by each row's partition ID. One JSON string reaches the JVM faster than many literals."""
    return F.from_json(F.lit(str(list(values))), "array<bigint>")[F.col(SLICE)]


def top_n_rows(
    df: DataFrame, count: int, name: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the top `count` rows, numbered from 1. Each task emits only its local top rows."""
    top_df = df.orderBy(*order_by).limit(count).coalesce(1)
    return top_df.withColumn(name, F.monotonically_increasing_id() + 1)
