"""DuckDB SQL equivalents of the fraud queries that do not require a model."""

from fleetgauge.queries.common_sql import LOG

_FEATURES = f"""(
    SELECT *, total_fuel_cost_inr / nullif(distance_km, 0) AS cost_per_km,
        fuel_quantity_liters / nullif(distance_km, 0) AS fuel_per_km,
        distance_km / nullif(mileage_kmpl, 0) AS expected_fuel,
        fuel_quantity_liters - expected_fuel AS fuel_excess,
        CASE WHEN fuel_type IS NOT NULL
            THEN fuel_price_per_liter_inr - avg(fuel_price_per_liter_inr) OVER (PARTITION BY fuel_type)
        END AS price_deviation
    FROM {LOG})"""

FRAUD_FEATURES = f"""
SELECT entry_id, cost_per_km, fuel_per_km, expected_fuel, fuel_excess, price_deviation FROM {_FEATURES}
"""


def _standardize_sql(feature: str) -> str:
    value = f"coalesce({feature}, 0)"
    return f"coalesce(({value} - avg({value}) OVER ()) / nullif(stddev_pop({value}) OVER (), 0), 0)"


STANDARDIZED_FRAUD_FEATURES = f"""
SELECT entry_id, {_standardize_sql("fuel_quantity_liters")} AS z_liters, {_standardize_sql("total_fuel_cost_inr")} AS z_cost,
    {_standardize_sql("distance_km")} AS z_distance, {_standardize_sql("mileage_kmpl")} AS z_mileage,
    {_standardize_sql("cost_per_km")} AS z_cost_per_km, {_standardize_sql("fuel_per_km")} AS z_fuel_per_km,
    {_standardize_sql("fuel_excess")} AS z_fuel_excess, {_standardize_sql("price_deviation")} AS z_price_deviation
FROM {_FEATURES}
"""

_ENTRIES_WITH_THRESHOLD = f"""(
    SELECT *, quantile_cont(fuel_per_km, 0.95) OVER () AS threshold
    FROM (SELECT *, coalesce(fuel_quantity_liters / nullif(distance_km, 0), 0) AS fuel_per_km FROM {LOG}))"""

FUEL_PER_KM_ALERTS = f"""
SELECT entry_id, entry_date, vehicle_id, city, fuel_type, fuel_quantity_liters, total_fuel_cost_inr, distance_km,
    mileage_kmpl, fuel_per_km, threshold, row_number() OVER (ORDER BY fuel_per_km DESC, entry_id) AS sort_order
FROM {_ENTRIES_WITH_THRESHOLD} WHERE fuel_per_km > threshold
"""

FUEL_PER_KM_RULE_REPORT = f"""
WITH audited AS (SELECT is_fraud, (fuel_per_km > threshold)::INT AS flag FROM {_ENTRIES_WITH_THRESHOLD} WHERE is_fraud IN (0, 1)),
counts AS (
    SELECT report_row,
        (SELECT count(*) FROM audited WHERE is_fraud = label AND flag = label) AS hits,
        (SELECT count(*) FROM audited WHERE flag = label) AS calls,
        (SELECT count(*) FROM audited WHERE is_fraud = label) AS support
    FROM (VALUES ('Normal', 0), ('Fraud', 1)) classes (report_row, label)),
classes AS (
    SELECT *, coalesce(hits / nullif(calls, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, coalesce(support / nullif(sum(support) OVER (), 0), 0) AS weight
    FROM counts)
SELECT report_row, p AS precision_value, r AS recall_value, f AS f1_value, support FROM classes
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(sum(hits) / nullif(sum(support), 0), 0), sum(support)::BIGINT
    FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f * weight), sum(support)::BIGINT FROM classes
"""
