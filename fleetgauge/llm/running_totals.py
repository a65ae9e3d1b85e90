"""Global running totals that avoid a single-partition window."""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.plans.numbering import SLICE, lookup_by_partition
from fleetgauge.plans.staging import checkpointed


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_column: str,
    value_column: Column | str,
    order_by: Sequence[str],
) -> DataFrame:
    """Add the sum of the integer `value_column` over all preceding rows. `order_by` must have no ties.

    Rows are range-partitioned evenly, and only one total per partition is collected to the driver.
    """
    partitioned = checkpointed(
        df.repartitionByRange(*order_by).withColumn(SLICE, F.spark_partition_id())
    )
    totals = dict(partitioned.groupBy(SLICE).agg(F.sum(value_column)).collect())
    offsets = itertools.accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    partition_offset = lookup_by_partition(offsets)
    preceding_rows = (
        Window.partitionBy(SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return partitioned.withColumn(
        output_column,
        partition_offset
        + F.coalesce(F.sum(value_column).over(preceding_rows), F.lit(0)),
    ).drop(SLICE)
