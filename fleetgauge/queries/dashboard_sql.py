"""DuckDB reference SQL for the dashboard queries."""

from fleetgauge.queries.common_sql import (
    KPIS,
    LOG,
    OVERVIEW,
    FILTERED_LOG,
    round_sql,
    exact_sum_sql,
)
from fleetgauge.schema import MEASURES

FILTER_ENTRIES = f"""
SELECT * FROM {LOG}
WHERE year(entry_date) IN (2023, 2025)
    AND city IN ('Velmapur', 'Keshtval', 'Brenjavur', 'Port Ilvane, East') AND fuel_type IN ('Diesel', 'CNG')
"""

FILTER_OPTIONS = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, {value}::VARCHAR AS option_value,
        row_number() OVER (ORDER BY {order_by})::INT AS sort_order
    FROM fuel_log WHERE {value} IS NOT NULL GROUP BY {value}"""
    for dimension, value, order_by in (
        ("year", "year(entry_date)", "year(entry_date)"),
        ("city", "city", "city"),
        ("fuel_type", "fuel_type", "fuel_type"),
        ("vehicle_type", "vehicle_type", "min(entry_id)"),
        ("route_type", "route_type", "min(entry_id)"),
    )
)

FLEET_KPIS = f"SELECT {OVERVIEW}, {KPIS} FROM {LOG}"

KPI_FILTER_CUBE = f"""
SELECT year(entry_date)::INT AS entry_year, city, fuel_type, {OVERVIEW}, {KPIS}
FROM {FILTERED_LOG} GROUP BY CUBE (entry_year, city, fuel_type) HAVING count(*) > 0
"""


def _monthly_cost_sql(source: str, group_key: str) -> str:
    return f"""(
    WITH booked AS (
        SELECT {group_key} AS series, date_trunc('month', entry_date) AS month, count(*) AS entries,
            {exact_sum_sql("total_fuel_cost_inr")} AS cost_inr
        FROM {source} WHERE entry_date IS NOT NULL AND {group_key} IS NOT NULL GROUP BY 1, 2),
    months AS (
        SELECT series, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
        FROM booked GROUP BY series)
    SELECT series, last_day(month) AS month_end, coalesce(entries, 0) AS entries, coalesce(cost_inr, 0) AS cost_inr
    FROM months LEFT JOIN booked USING (series, month))"""


MONTHLY_COST = f"SELECT * EXCLUDE series FROM {_monthly_cost_sql(LOG, 'true')}"
VEHICLE_MONTHLY_COST = f"SELECT series AS vehicle_id, * EXCLUDE series FROM {_monthly_cost_sql(LOG, 'vehicle_id')}"

SPEND_BY_PLACE = " UNION ALL ".join(
    f"""SELECT '{kind}' AS place_kind, place, cost_inr, cost_inr / 1e6 AS cost_millions,
        row_number() OVER (ORDER BY round(cost_inr, 2) DESC, place)::INT AS sort_order
    FROM (SELECT {name} AS place, {exact_sum_sql("total_fuel_cost_inr")} AS cost_inr FROM {LOG} GROUP BY 1)
    WHERE place IS NOT NULL"""
    for kind, name in (("state", "state_name"), ("city", "city"))
)

FUEL_BY_VEHICLE_TYPE = f"""
SELECT vehicle_type, total_liters, total_liters / nullif(sum(total_liters) OVER (), 0) AS liters_share, avg_liters
FROM (
    SELECT vehicle_type, {exact_sum_sql("fuel_quantity_liters")} AS total_liters, avg(fuel_quantity_liters) AS avg_liters
    FROM {LOG} WHERE vehicle_type IS NOT NULL GROUP BY 1)
"""

FUEL_TYPE_MIX = """
SELECT fuel_type, count(*) AS entries, round_even(1000 * count(*) / sum(count(*)) OVER (), 0) / 10 AS share_pct,
    row_number() OVER (ORDER BY count(*) DESC, fuel_type)::INT AS sort_order
FROM fuel_log WHERE fuel_type IS NOT NULL GROUP BY 1
"""


def _correlations_sql(source: str, group_key: str) -> str:
    pairs_sql = " UNION ALL ".join(
        f"""SELECT series, '{a}' AS measure_a, '{b}' AS measure_b, count({a} + {b}) AS pair_rows,
            CASE WHEN count(DISTINCT {a} + 0 * {b}) > 1 AND count(DISTINCT {b} + 0 * {a}) > 1
                THEN {round_sql(f"corr({a}, {b})", 2)} END AS correlation
        FROM measured GROUP BY series"""
        for a in MEASURES
        for b in MEASURES
    )
    return f"(WITH measured AS (SELECT {group_key} AS series, * FROM {source} WHERE {group_key} IS NOT NULL) {pairs_sql})"


CORRELATION_MATRIX = f"SELECT * EXCLUDE series FROM {_correlations_sql(LOG, 'true')}"
CORRELATIONS_BY_VEHICLE_TYPE = f"""
SELECT series AS vehicle_type, * EXCLUDE series FROM {_correlations_sql(LOG, "vehicle_type")}
"""

REFRESH_DASHBOARD = f"""
SELECT 'kpi' AS panel,
    unnest(['records', 'vehicles', 'fuel_cost', 'liters', 'distance', 'maintenance', 'avg_mileage', 'fraud_labels',
        'cost_per_km']) AS label,
    unnest([records, vehicles, total_fuel_cost_inr, total_fuel_liters, total_distance_km, total_maint_cost_inr,
        avg_mileage_kmpl, fraud_labels, cost_per_km_inr]) AS amount
FROM (SELECT {OVERVIEW}, {KPIS} FROM {FILTERED_LOG})
UNION ALL SELECT 'monthly_cost', month_end::VARCHAR, cost_inr FROM {_monthly_cost_sql(FILTERED_LOG, "true")}
UNION ALL SELECT 'state_cost', state_name, {exact_sum_sql("total_fuel_cost_inr")} FROM {FILTERED_LOG}
    WHERE state_name IS NOT NULL GROUP BY state_name
UNION ALL SELECT 'type_liters', vehicle_type, {exact_sum_sql("fuel_quantity_liters")} FROM {FILTERED_LOG}
    WHERE vehicle_type IS NOT NULL GROUP BY vehicle_type
UNION ALL SELECT 'correlation', measure_a || '|' || measure_b, correlation FROM {_correlations_sql(FILTERED_LOG, "true")}
"""

MILEAGE_HISTOGRAM = f"""
WITH mileages AS (
    SELECT mileage_kmpl AS x, min(x) OVER () AS least, max(x) OVER () AS greatest FROM {LOG} WHERE x IS NOT NULL),
ranged AS (
    SELECT x, least - if(least = greatest, 0.5e0, 0) AS lo, greatest + if(least = greatest, 0.5e0, 0) AS hi
    FROM mileages),
bins AS (SELECT unnest(range(40))::INT AS bin_no, lo, hi FROM (SELECT DISTINCT lo, hi FROM ranged)),
counts AS (
    SELECT least(floor((x - lo) / (hi - lo) * 40), 39)::INT AS bin_no, count(*) AS entries FROM ranged GROUP BY 1)
SELECT bin_no, lo + bin_no * (hi - lo) / 40 AS bin_start, lo + (bin_no + 1) * (hi - lo) / 40 AS bin_end,
    coalesce(entries, 0) AS entries
FROM bins LEFT JOIN counts USING (bin_no)
"""
