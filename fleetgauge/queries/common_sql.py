"""DuckDB SQL fragments shared by the reference queries."""

from fleetgauge.schema import ENTRY_FIELDS, MEASURES

ENTRY_COLUMNS_SQL = ", ".join(ENTRY_FIELDS)
_FINITE_MEASURES = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}" for name in MEASURES
)

LOG = f"(SELECT * REPLACE ({_FINITE_MEASURES}) FROM fuel_log)"
FILTERED_LOG = f"(SELECT * FROM {LOG} WHERE entry_date IS NOT NULL AND city IS NOT NULL AND fuel_type IS NOT NULL)"
LATEST_VERSIONS = f"""(
    SELECT * REPLACE ({_FINITE_MEASURES}) FROM fuel_feed
    QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY sent_at DESC, message_id DESC) = 1)"""
IS_COMPLETE = " AND ".join(
    f"{name} IS NOT NULL" for name in (*ENTRY_FIELDS, "is_fraud")
)
IS_PLAUSIBLE = "mileage_kmpl > 0 AND distance_km > 0 AND fuel_quantity_liters > 0"


def exact_sum_sql(expr: str) -> str:
    """Return SQL for an exact decimal sum that defaults to 0 when there are no values."""
    return f"coalesce(sum(CAST({expr} AS DECIMAL(38, 6))), 0)::DOUBLE"


def round_sql(expr: str, decimals: int) -> str:
    return f"round_even(({expr}) * 1e{decimals}, 0) / 1e{decimals}"


KPI_SUMS = f"""
    {exact_sum_sql("total_fuel_cost_inr")} AS total_fuel_cost_inr,
    {exact_sum_sql("fuel_quantity_liters")} AS total_fuel_liters,
    {exact_sum_sql("distance_km")} AS total_distance_km,
    {exact_sum_sql("maintenance_cost_inr")} AS total_maint_cost_inr"""
KPI_RATIOS = f"""
    avg(mileage_kmpl) AS avg_mileage_kmpl,
    coalesce({exact_sum_sql("total_fuel_cost_inr")} / nullif({exact_sum_sql("distance_km")}, 0), 0) AS cost_per_km_inr"""
KPIS = f"{KPI_SUMS}, coalesce(sum(is_fraud), 0)::BIGINT AS fraud_labels, {KPI_RATIOS}"
COUNTS = "count(*) AS records, count(DISTINCT vehicle_id) AS vehicles"
OVERVIEW = f"{COUNTS}, min(entry_date) AS first_date, max(entry_date) AS last_date"
