"""Fleet dashboard metrics as a single long-format DataFrame."""

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import stable_sum
from fleetgauge.operators.breakdowns import monthly_cost
from fleetgauge.operators.distributions import correlation_matrix
from fleetgauge.operators.kpis import fleet_kpis
from fleetgauge.operators.selection import filter_entries
from fleetgauge.plans.staging import checkpointed
from fleetgauge.schema import COST, LITERS, MEASURES, InputError, require_columns

REQUIRED_COLUMNS = (
    "entry_date",
    "vehicle_id",
    "vehicle_type",
    "city",
    "state_name",
    "fuel_type",
    *MEASURES,
)
KPI_LABELS = {
    "records": "records",
    "vehicles": "vehicles",
    "total_fuel_cost_inr": "fuel_cost",
    "total_fuel_liters": "liters",
    "total_distance_km": "distance",
    "total_maint_cost_inr": "maintenance",
    "avg_mileage_kmpl": "avg_mileage",
    "fraud_labels": "fraud_labels",
    "cost_per_km_inr": "cost_per_km",
}


def dashboard_panels(
    entries: DataFrame,
    years: Sequence[int] | None = None,
    cities: Sequence[str] | None = None,
    fuel_types: Sequence[str] | None = None,
) -> DataFrame:
    """Return one (panel, label, amount) row per metric for the given filters, which default to all values."""
    require_columns(entries, REQUIRED_COLUMNS)
    filtered = filter_entries(entries, years, cities, fuel_types)
    # Pre-aggregate once for all three breakdowns. The sums keep their source column names.
    totals = checkpointed(
        filtered.groupBy(
            F.last_day("entry_date").alias("entry_date"), "state_name", "vehicle_type"
        ).agg(stable_sum(COST).alias(COST), stable_sum(LITERS).alias(LITERS))
    )
    if totals.isEmpty():
        raise InputError(
            f"No entries match the selection: years={years}, cities={cities}, fuel_types={fuel_types}"
        )

    kpis = fleet_kpis(filtered).selectExpr(
        *(f"double({name}) AS {label}" for name, label in KPI_LABELS.items())
    )
    panels = [
        _panel(
            "kpi",
            kpis.unpivot([], list(KPI_LABELS.values()), "label", "amount"),
            F.col("label"),
            "amount",
        ),
        _panel("monthly_cost", monthly_cost(totals), F.col("month_end"), "cost_inr"),
        _sum_panel("state_cost", totals, "state_name", COST),
        _sum_panel("type_liters", totals, "vehicle_type", LITERS),
        _panel(
            "correlation",
            correlation_matrix(filtered),
            F.concat_ws("|", "measure_a", "measure_b"),
            "correlation",
        ),
    ]
    return functools.reduce(DataFrame.unionByName, panels)


def _panel(name: str, df: DataFrame, label: Column, amount_col: str) -> DataFrame:
    return df.select(F.lit(name), label.cast("string"), amount_col).toDF(
        "panel", "label", "amount"
    )


def _sum_panel(name: str, totals: DataFrame, key: str, measure: str) -> DataFrame:
    aggregated_df = (
        totals.filter(F.isnotnull(key))
        .groupBy(key)
        .agg(stable_sum(measure).alias("amount"))
    )
    return _panel(name, aggregated_df, F.col(key), "amount")
