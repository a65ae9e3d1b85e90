"""Remove incomplete, duplicate and implausible entries, and report what was dropped."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import stable_sum
from fleetgauge.operators.selection import all_not_null
from fleetgauge.schema import COST, DISTANCE, LITERS, MILEAGE

# Target row count per deduplication task. Each task holds all of its distinct rows in memory.
ROWS_PER_TASK = 250_000
# Hot key threshold: the expected count in the sample for a key with ROWS_PER_TASK duplicates.
HOT_KEY_MIN_OCCURRENCES = 50


def value_columns(entries: DataFrame) -> list[str]:
    """Return the deduplication key: all columns except `entry_id`."""
    return [name for name in entries.columns if name != "entry_id"]


def _is_plausible() -> Column:
    return (F.col(MILEAGE) > 0) & (F.col(DISTANCE) > 0) & (F.col(LITERS) > 0)


def null_profile(entries: DataFrame) -> DataFrame:
    """Count the nulls in each value column in a single pass."""
    columns = value_columns(entries)
    counts_df = entries.selectExpr(
        "count(*) AS total_rows",
        *(f"count(*) - count(`{c}`) AS `{c}`" for c in columns),
    )
    return counts_df.unpivot(
        "total_rows", columns, "column_name", "missing_rows"
    ).select("column_name", "missing_rows", "total_rows")


def drop_incomplete(entries: DataFrame) -> DataFrame:
    """Drop entries with a null in any column."""
    return entries.filter(all_not_null(entries.columns))


def deduplicate_entries(entries: DataFrame, rows: int = 0) -> DataFrame:
    """Deduplicate entries, keeping the lowest `entry_id`. Pass an estimated count as `rows` to bound task memory.

    Most entries are unique, so map-side aggregation would hold a whole input partition in memory for no benefit.
    On large inputs it is applied only to hot keys. These are detected by sampling, which affects load balancing
    but never the result.
    """
    columns = value_columns(entries)

    def deduplicate(df: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            df.groupBy(*extra_keys, *columns)
            .agg(F.min("entry_id").alias("entry_id"))
            .select(*entries.columns)
        )

    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    if rows <= 2 * ROWS_PER_TASK:
        return deduplicate(entries)
    row_hash = F.xxhash64(*columns)
    key_counts = (
        entries.sample(HOT_KEY_MIN_OCCURRENCES / ROWS_PER_TASK, seed=0)
        .groupBy(row_hash)
        .count()
    )
    is_hot_key = row_hash.isin(
        [
            k
            for k, _ in key_counts.filter(
                F.col("count") >= HOT_KEY_MIN_OCCURRENCES
            ).collect()
        ]
    )
    num_partitions = max(math.ceil(rows / ROWS_PER_TASK), parallelism)
    repartitioned_df = (
        entries.filter(~is_hot_key)
        .withColumn("_key", row_hash)
        .repartition(num_partitions, "_key")
    )
    return deduplicate(repartitioned_df, "_key").union(
        deduplicate(entries.filter(is_hot_key))
    )


def filter_plausible(entries: DataFrame) -> DataFrame:
    """Keep entries with positive mileage, distance and litres."""
    return entries.filter(_is_plausible())


def clean_entries(entries: DataFrame, rows: int = 0) -> DataFrame:
    """Apply all three cleaning steps. Both filters treat duplicates identically, so they run before the shuffle."""
    return deduplicate_entries(filter_plausible(drop_incomplete(entries)), rows)


def cleaning_losses(entries: DataFrame, by: str = "city") -> DataFrame:
    """Count each group's dropped rows by first failed check (incomplete, duplicate, implausible) and sum their cost."""
    columns = value_columns(entries)
    is_complete = all_not_null(columns)
    row_count = F.col("count")
    count_exprs = {
        "raw_rows": row_count,
        "incomplete_rows": F.when(is_complete, 0).otherwise(row_count),
        "duplicate_rows": F.when(is_complete, row_count - 1).otherwise(0),
        "implausible_rows": (is_complete & ~_is_plausible()).cast("bigint"),
        "kept_rows": (is_complete & _is_plausible()).cast("bigint"),
    }
    return (
        entries.groupBy(*columns)
        .count()
        .withColumns(count_exprs)
        .groupBy(by)
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            stable_sum(f"{COST} * (raw_rows - kept_rows)").alias("dropped_cost_inr"),
        )
    )
