"""The sums and counts from which KPIs and rankings are derived.

All are additive, so totals support rollups, incremental updates and retractions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import stable_sum
from fleetgauge.schema import COST, DISTANCE, LABEL, LITERS, MAINTENANCE, MILEAGE

SUM_COLUMNS = {
    "total_distance_km": DISTANCE,
    "total_fuel_liters": LITERS,
    "total_fuel_cost_inr": COST,
    "total_maint_cost_inr": MAINTENANCE,
    "mileage_sum": MILEAGE,
}
COUNT_COLUMNS = {"records": "*", "num_trips": DISTANCE, "mileage_count": MILEAGE}
TOTALLED_MEASURES = tuple(SUM_COLUMNS.values())


def entry_total_aggs() -> list[Column]:
    """Return the aggregate expressions that compute totals from entries."""
    sums = [stable_sum(source).alias(name) for name, source in SUM_COLUMNS.items()]
    return sums + [
        F.count(source).alias(name) for name, source in COUNT_COLUMNS.items()
    ]


def merge_total_aggs() -> list[Column]:
    """Return the aggregate expressions that merge partial totals."""
    return [stable_sum(name).alias(name) for name in SUM_COLUMNS] + [
        F.sum(name).alias(name) for name in COUNT_COLUMNS
    ]


def negate_totals(totals_df: DataFrame) -> DataFrame:
    """Negate all sums and counts, so that merging the result retracts the underlying entries."""
    return totals_df.withColumns(
        {name: -F.col(name) for name in (*SUM_COLUMNS, *COUNT_COLUMNS)}
    )


def avg_mileage() -> Column:
    """Return the unweighted mean mileage from totals. Operands are scaled by 1e9 to integers to round only once."""
    return F.expr("try_divide(rint(mileage_sum * 1e9), mileage_count * 1e9)")


def fraud_label_count(entries: DataFrame) -> Column:
    """Return an aggregate that counts fraud labels. It is null, not 0, if the label column is missing."""
    return (
        F.coalesce(F.sum(LABEL), F.lit(0))
        if LABEL in entries.columns
        else F.lit(None).cast("bigint")
    )
