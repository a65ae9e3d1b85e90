"""Fleet KPI aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.formats import format_compact, format_inr, format_measure
from fleetgauge.functions.numeric import decimal_mean, decimal_total, ratio_or_zero
from fleetgauge.operators.selection import all_not_null, filter_entries
from fleetgauge.operators.totals import (
    avg_mileage,
    entry_total_aggs,
    fraud_label_count,
    merge_total_aggs,
)
from fleetgauge.schema import COST, DISTANCE, LITERS, MAINTENANCE, MILEAGE

OVERVIEW_COLUMNS = ("records", "vehicles", "first_date", "last_date")
FILTER_DIMENSIONS = ("entry_year", "city", "fuel_type")


def select_kpi_columns(totals_df: DataFrame, *leading_columns: str) -> DataFrame:
    """Select `leading_columns` followed by the KPIs derived from `totals_df`."""
    return totals_df.select(
        *leading_columns,
        "total_fuel_cost_inr",
        "total_fuel_liters",
        "total_distance_km",
        "total_maint_cost_inr",
        "fraud_labels",
        avg_mileage().alias("avg_mileage_kmpl"),
        ratio_or_zero("total_fuel_cost_inr", "total_distance_km").alias(
            "cost_per_km_inr"
        ),
    )


def fleet_kpis(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute counts, date range, totals, mean mileage and cost per km, fleet-wide or per group."""
    totals_df = (
        entries.filter(all_not_null(by))
        .groupBy(*by)
        .agg(
            *entry_total_aggs(),
            F.count_distinct("vehicle_id").alias("vehicles"),
            *_date_range(),
            fraud_label_count(entries).alias("fraud_labels"),
        )
    )
    return select_kpi_columns(totals_df, *by, *OVERVIEW_COLUMNS)


def _date_range(
    start_col: str = "entry_date", end_col: str = "entry_date"
) -> list[Column]:
    return [F.min(start_col).alias("first_date"), F.max(end_col).alias("last_date")]


def _with_filter_dimensions(entries: DataFrame) -> DataFrame:
    return filter_entries(entries).withColumn("entry_year", F.year("entry_date"))


def kpi_cube(entries: DataFrame) -> DataFrame:
    """Compute a KPI cube over year, city and fuel type. A null dimension means all values.

    The cube expands its input eightfold, so entries are first pre-aggregated by the three dimensions.
    """
    filtered_df = _with_filter_dimensions(entries)
    totals_df = (
        filtered_df.groupBy(*FILTER_DIMENSIONS)
        .agg(
            *entry_total_aggs(),
            *_date_range(),
            fraud_label_count(entries).alias("fraud_labels"),
        )
        .cube(*FILTER_DIMENSIONS)
        .agg(
            *merge_total_aggs(),
            *_date_range("first_date", "last_date"),
            F.sum("fraud_labels").alias("fraud_labels"),
        )
    )
    # Use a struct as a null-safe join key: null fields compare as equal.
    join_key = F.struct(*FILTER_DIMENSIONS).alias("choice")
    cube_df = totals_df.select("*", join_key).join(
        _vehicle_cube(filtered_df).select(join_key, "vehicles"), "choice"
    )
    return select_kpi_columns(cube_df, *FILTER_DIMENSIONS, *OVERVIEW_COLUMNS)


def _vehicle_cube(df: DataFrame) -> DataFrame:
    """Count exact distinct vehicles per cube cell. Partitioning by vehicle avoids shuffling the exploded rows."""
    vehicles_df = (
        df.select(*FILTER_DIMENSIONS, "vehicle_id").distinct().repartition("vehicle_id")
    )
    for dimension in FILTER_DIMENSIONS:
        vehicles_df = vehicles_df.withColumn(
            dimension, F.explode(F.array(dimension, F.lit(None)))
        )
    return (
        vehicles_df.distinct()
        .groupBy(*FILTER_DIMENSIONS)
        .agg(F.count("vehicle_id").alias("vehicles"))
    )


def approx_active_cube(entries: DataFrame, sketch_bits: int = 13) -> DataFrame:
    """Estimate distinct vehicle and driver counts for the same grouping sets as `kpi_cube`.

    Entries are aggregated into one HyperLogLog sketch per id column, and only sketches are shuffled and merged.
    The standard error is 1.04 / sqrt(2^`sketch_bits`), about 1.1% by default.
    """
    id_columns = {"approx_vehicles": "vehicle_id", "approx_drivers": "driver_id"}
    # Hash the ids first, because sketches ignore empty strings.
    hashes = {
        name: F.when(F.isnotnull(source), F.xxhash64(source))
        for name, source in id_columns.items()
    }
    sketches = (
        F.hll_sketch_agg(hashed, sketch_bits).alias(name)
        for name, hashed in hashes.items()
    )
    # An unmerged sketch's estimate depends on input order. A self-union makes it deterministic.
    merged = {name: F.hll_union_agg(name) for name in id_columns}
    estimates = (
        F.hll_sketch_estimate(F.hll_union(sketch, sketch)).alias(name)
        for name, sketch in merged.items()
    )
    return (
        _with_filter_dimensions(entries)
        .groupBy(*FILTER_DIMENSIONS)
        .agg(F.count("*").alias("records"), *sketches)
        .cube(*FILTER_DIMENSIONS)
        .agg(F.sum("records").alias("records"), *estimates)
    )


def kpi_cards(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the KPIs as display strings, computed as exact decimals and rounded only when formatted."""
    kpis_df = (
        entries.filter(all_not_null(by))
        .groupBy(*by)
        .agg(
            *(
                decimal_total(name).alias(name)
                for name in (COST, MAINTENANCE, LITERS, DISTANCE)
            ),
            decimal_mean(MILEAGE).alias(MILEAGE),
        )
    )
    return kpis_df.select(
        *by,
        format_inr(F.col(COST)).alias("fuel_cost_text"),
        format_inr(F.col(MAINTENANCE)).alias("maintenance_text"),
        format_measure(F.col(LITERS), "L").alias("liters_text"),
        format_measure(F.col(DISTANCE), "KM").alias("distance_text"),
        format_measure(F.col(MILEAGE), "KMPL", decimals=2).alias("mileage_text"),
        format_compact(F.col(COST)).alias("compact_cost_text"),
    )
