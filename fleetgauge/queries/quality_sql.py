"""DuckDB SQL equivalents of the data quality queries."""

from fleetgauge.queries.common_sql import (
    LATEST_VERSIONS,
    ENTRY_COLUMNS_SQL,
    IS_COMPLETE,
    IS_PLAUSIBLE,
    LOG,
    exact_sum_sql,
)
from fleetgauge.schema import ENTRY_FIELDS

NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, count(*) - count({name}) AS missing_rows, count(*) AS total_rows FROM {LOG}"
    for name in (*ENTRY_FIELDS, "is_fraud")
)

CLEAN_FUEL_LOG = f"""
SELECT * FROM {LOG}
WHERE {IS_COMPLETE} AND {IS_PLAUSIBLE}
QUALIFY row_number() OVER (PARTITION BY {ENTRY_COLUMNS_SQL}, is_fraud ORDER BY entry_id) = 1
"""

CLEANING_LOSSES = f"""
WITH fates AS (
    SELECT city, total_fuel_cost_inr, CASE
        WHEN NOT ({IS_COMPLETE}) THEN 'incomplete'
        WHEN row_number() OVER (PARTITION BY {ENTRY_COLUMNS_SQL}, is_fraud ORDER BY entry_id) > 1 THEN 'duplicate'
        WHEN NOT ({IS_PLAUSIBLE}) THEN 'implausible'
        ELSE 'kept' END AS fate
    FROM {LOG})
SELECT city, count(*) AS raw_rows,
    count(*) FILTER (fate = 'incomplete') AS incomplete_rows,
    count(*) FILTER (fate = 'duplicate') AS duplicate_rows,
    count(*) FILTER (fate = 'implausible') AS implausible_rows,
    count(*) FILTER (fate = 'kept') AS kept_rows,
    {exact_sum_sql("CASE WHEN fate <> 'kept' THEN total_fuel_cost_inr END")} AS dropped_cost_inr
FROM fates GROUP BY city
"""

DUPLICATE_CLAIMS = f"""
SELECT entry_id, first(entry_id) OVER claim AS first_entry_id, row_number() OVER claim - 1 AS copy_no,
    vehicle_id, total_fuel_cost_inr
FROM {LOG}
WINDOW claim AS (PARTITION BY {ENTRY_COLUMNS_SQL} ORDER BY entry_id)
QUALIFY copy_no > 0
"""

AUDIT_ENTRY_VALUES = f"""
WITH entries AS {LOG}
SELECT entry_id, 'unknown_city' AS broken_rule FROM entries ANTI JOIN city_states USING (city) WHERE city IS NOT NULL
UNION ALL SELECT entry_id, 'unknown_fuel_type' FROM entries ANTI JOIN price_bands USING (fuel_type)
    WHERE fuel_type IS NOT NULL
UNION ALL SELECT entry_id, 'unknown_vehicle_type' FROM entries ANTI JOIN mileage_bands USING (vehicle_type)
    WHERE vehicle_type IS NOT NULL
UNION ALL SELECT entry_id, 'wrong_state' FROM entries JOIN city_states USING (city)
    WHERE entries.state_name <> city_states.state_name
UNION ALL SELECT entry_id, 'price_out_of_band' FROM entries JOIN price_bands USING (fuel_type)
    WHERE fuel_price_per_liter_inr < min_price_inr OR fuel_price_per_liter_inr > max_price_inr
UNION ALL SELECT entry_id, 'mileage_out_of_band' FROM entries JOIN mileage_bands USING (vehicle_type)
    WHERE mileage_kmpl < min_kmpl OR mileage_kmpl > max_kmpl
UNION ALL SELECT entry_id, 'bill_mismatch' FROM entries
    WHERE abs(total_fuel_cost_inr - fuel_quantity_liters * fuel_price_per_liter_inr) > 0.01e0
"""

MERGE_FEED_INTO_LOG = f"""
SELECT entry_id, {ENTRY_COLUMNS_SQL}, is_fraud, NULL::BIGINT AS message_id FROM {LOG} ANTI JOIN fuel_feed USING (entry_id)
UNION ALL
SELECT entry_id, {ENTRY_COLUMNS_SQL}, is_fraud, message_id
FROM {LATEST_VERSIONS} LEFT JOIN (SELECT entry_id, is_fraud FROM fuel_log) USING (entry_id)
"""
