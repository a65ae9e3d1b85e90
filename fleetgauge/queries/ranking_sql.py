"""DuckDB SQL equivalents of the ranking queries."""

from fleetgauge.queries.common_sql import KPI_SUMS, LOG, round_sql
from fleetgauge.queries.quality_sql import CLEAN_FUEL_LOG, MERGE_FEED_INTO_LOG


def _min_max_scale_sql(metric: str) -> str:
    return f"({metric} - min({metric}) OVER fleet) / (max({metric}) OVER fleet - min({metric}) OVER fleet + 1e-9)"


def _ranking_sql(entries: str, *keys: str, within: str = "true") -> str:
    """Build a subquery that aggregates, scores and ranks `keys`, partitioned by the expression `within`."""
    keys_sql = ", ".join(keys)
    weighted_score = "0.35e0 * score_mileage + 0.35e0 * score_cost_per_km + 0.15e0 * score_maint + 0.15e0 * score_distance"
    return f"""(
    WITH totals AS (
        SELECT {within} AS league, {keys_sql}, {KPI_SUMS}, avg(mileage_kmpl) AS avg_mileage_kmpl,
            count(*) AS entries, count(distance_km) AS num_trips, count(DISTINCT vehicle_id) AS vehicles,
            coalesce(sum(is_fraud), 0)::BIGINT AS fraud_flags
        FROM {entries} WHERE {" AND ".join(f"{key} IS NOT NULL" for key in (within, *keys))}
        GROUP BY league, {keys_sql}),
    ratios AS (
        SELECT *, total_fuel_cost_inr / nullif(total_distance_km, 0) AS cost_per_km_inr,
            total_fuel_cost_inr + total_maint_cost_inr AS total_cost_inr,
            total_cost_inr / nullif(total_distance_km, 0) AS overall_cost_per_km
        FROM totals),
    parts AS (
        SELECT *, count(*) OVER fleet AS peers,
            {_min_max_scale_sql("avg_mileage_kmpl")} AS score_mileage, 1 - {_min_max_scale_sql("cost_per_km_inr")} AS score_cost_per_km,
            1 - {_min_max_scale_sql("total_maint_cost_inr")} AS score_maint, {_min_max_scale_sql("total_distance_km")} AS score_distance
        FROM ratios WINDOW fleet AS (PARTITION BY league))
    SELECT *, row_number() OVER (PARTITION BY league ORDER BY efficiency_score DESC NULLS LAST, {keys_sql})
        AS efficiency_rank
    FROM (SELECT *, {round_sql(weighted_score, 4)} AS efficiency_score FROM parts))"""


_VEHICLE_RANKING = _ranking_sql(LOG, "vehicle_id")
_VEHICLE_AND_TYPE_RANKING = _ranking_sql(LOG, "vehicle_id", "vehicle_type")
_TOTAL_COLUMNS = "total_distance_km, total_fuel_liters, total_fuel_cost_inr, total_maint_cost_inr, avg_mileage_kmpl, num_trips"
_SCORE_COLUMNS = """cost_per_km_inr, total_cost_inr, overall_cost_per_km, score_mileage, score_cost_per_km, score_maint,
    score_distance, efficiency_score, efficiency_rank"""
_DISPLAY_COLUMNS = (
    "avg_mileage_kmpl, cost_per_km_inr, total_distance_km, efficiency_score"
)

RANK_VEHICLES = (
    f"SELECT vehicle_id, {_TOTAL_COLUMNS}, {_SCORE_COLUMNS} FROM {_VEHICLE_RANKING}"
)

RANK_VEHICLES_BY_TYPE = f"SELECT vehicle_id, vehicle_type, {_TOTAL_COLUMNS}, fraud_flags, {_SCORE_COLUMNS} FROM {_VEHICLE_AND_TYPE_RANKING}"

BEST_AND_WORST_VEHICLES = f"""
WITH ranked AS {_VEHICLE_RANKING}
SELECT 'best' AS list_name, efficiency_rank, vehicle_id, {_DISPLAY_COLUMNS} FROM ranked WHERE efficiency_rank <= 10
UNION ALL SELECT 'worst', efficiency_rank, vehicle_id, {_DISPLAY_COLUMNS} FROM ranked WHERE efficiency_rank > peers - 10
"""

RANK_WITHIN_VEHICLE_TYPE = f"""
SELECT league AS vehicle_type, vehicle_id, efficiency_score, efficiency_rank AS type_rank, peers
FROM {_ranking_sql(LOG, "vehicle_id", within="vehicle_type")}
"""

YEARLY_RANK_CHANGES = f"""
WITH ranked AS {_ranking_sql(LOG, "vehicle_id", within="year(entry_date)")}
SELECT later.league::INT AS entry_year, later.vehicle_id, later.efficiency_score, later.efficiency_rank,
    earlier.efficiency_rank AS previous_rank, earlier.efficiency_rank - later.efficiency_rank AS places_gained
FROM ranked later
LEFT JOIN ranked earlier ON earlier.vehicle_id = later.vehicle_id AND earlier.league = later.league - 1
"""

RANK_DRIVERS = f"""
SELECT driver_id, num_trips, vehicles, fraud_flags, efficiency_score, efficiency_rank
FROM {_ranking_sql(f"({CLEAN_FUEL_LOG})", "driver_id")}
"""

REFRESH_RANKING_FROM_FEED = f"""
SELECT vehicle_id, entries, total_fuel_cost_inr, total_distance_km, efficiency_score, efficiency_rank
FROM {_ranking_sql(f"({MERGE_FEED_INTO_LOG})", "vehicle_id")}
"""

SAVED_RANKING_VIEW = f"""
SELECT 'short' AS source_report, efficiency_rank, vehicle_id, NULL::VARCHAR AS vehicle_type, {_DISPLAY_COLUMNS}
FROM {_VEHICLE_RANKING} WHERE efficiency_rank <= 30
UNION ALL SELECT 'full', efficiency_rank, vehicle_id, vehicle_type, {_DISPLAY_COLUMNS} FROM {_VEHICLE_AND_TYPE_RANKING} WHERE efficiency_rank <= 30
"""
