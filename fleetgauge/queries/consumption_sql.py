"""DuckDB reference SQL for the consumption queries that do not require a model."""

from fleetgauge.queries.common_sql import LOG
from fleetgauge.schema import CATEGORIES


def _code(name: str) -> str:
    return f"(dense_rank() OVER (ORDER BY coalesce({name}, 'nan')) - 1)::INT"


CATEGORY_CODES = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, category, {_code("category")} AS code, entries
    FROM (SELECT coalesce({name}, 'nan') AS category, count(*) AS entries FROM fuel_log GROUP BY 1)"""
    for name in CATEGORIES
)

CONSUMPTION_MODEL_INPUTS = f"""
SELECT entry_id, month(entry_date)::INT AS month_no, (isodow(entry_date) - 1)::INT AS day_of_week,
    quarter(entry_date)::INT AS quarter_no, {_code("vehicle_type")} AS vehicle_type_code,
    {_code("fuel_type")} AS fuel_type_code, {_code("city")} AS city_code, {_code("state_name")} AS state_code,
    fuel_price_per_liter_inr, distance_km, mileage_kmpl, maintenance_cost_inr,
    {_code("department")} AS department_code, {_code("route_type")} AS route_type_code, fuel_quantity_liters
FROM {LOG}
"""

EXPECTED_FUEL_ERRORS = f"""
SELECT vehicle_type, route_type, count(*) AS entries, sqrt(avg(miss * miss)) AS rmse, avg(abs(miss)) AS mae,
    CASE WHEN count(DISTINCT liters) > 1 THEN 1 - sum(miss * miss) / (var_pop(liters) * count(*)) END AS r2
FROM (SELECT *, fuel_quantity_liters AS liters, liters - distance_km / nullif(mileage_kmpl, 0) AS miss FROM {LOG})
WHERE vehicle_type IS NOT NULL AND route_type IS NOT NULL AND miss IS NOT NULL
GROUP BY 1, 2
"""

COMPLETE_PLANNED_TRIPS = """
SELECT DISTINCT trip_id, city, entry_id IS NOT NULL AS city_known, state_name,
    (SELECT department FROM fuel_log ORDER BY entry_id LIMIT 1) AS department
FROM planned_trips LEFT JOIN (
    SELECT entry_id, city, state_name FROM fuel_log QUALIFY row_number() OVER (PARTITION BY city ORDER BY entry_id) = 1
) USING (city)
"""

_CATEGORICAL_CHECKS = [
    f"""SELECT trip_id, '{name}' AS column_name, if({name} IS NULL, 'missing', 'unknown') AS problem
    FROM planned_trips ANTI JOIN fuel_log USING ({name})"""
    for name in ("vehicle_type", "fuel_type", "city", "route_type")
]
_NUMERIC_CHECKS = [
    f"""SELECT trip_id, '{name}', if(isfinite({name}), 'out_of_range', 'missing')
    FROM planned_trips WHERE (isfinite({name}) AND {name} BETWEEN {low} AND {high}) IS NOT TRUE"""
    for name, low, high in (
        ("distance_km", 10, 1000),
        ("fuel_price_per_liter_inr", 70, 120),
        ("mileage_kmpl", 3, 30),
        ("maintenance_cost_inr", 0, 10000),
    )
]
VALIDATE_PLANNED_TRIPS = " UNION ".join(_CATEGORICAL_CHECKS + _NUMERIC_CHECKS)
