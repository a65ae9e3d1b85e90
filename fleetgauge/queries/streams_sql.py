"""DuckDB SQL for the final output of the streaming queries that do not require a model."""

from fleetgauge.queries.common_sql import (
    COUNTS,
    LATEST_VERSIONS,
    ENTRY_COLUMNS_SQL,
    KPIS,
    LOG,
    exact_sum_sql,
)
from fleetgauge.queries.quality_sql import CLEAN_FUEL_LOG
from fleetgauge.queries.ranking_sql import RANK_VEHICLES
from fleetgauge.queries.uploads_sql import INGEST_FUEL_UPLOADS

STREAM_INGEST_UPLOADS = f"""
SELECT upload_id, count(*) AS accepted_lines, count(is_fraud) AS labelled_lines,
    {exact_sum_sql("total_fuel_cost_inr")} AS total_fuel_cost_inr, max(entry_date) AS last_date
FROM ({INGEST_FUEL_UPLOADS}) GROUP BY upload_id
"""

STREAM_CLEAN_ENTRIES = f"SELECT {ENTRY_COLUMNS_SQL}, is_fraud FROM ({CLEAN_FUEL_LOG})"

STREAM_UPSERT_ENTRIES = (
    f"SELECT entry_id, message_id, {ENTRY_COLUMNS_SQL} FROM {LATEST_VERSIONS}"
)

STREAM_DAILY_COST = f"""
SELECT entry_date, count(*) AS entries, {exact_sum_sql("total_fuel_cost_inr")} AS cost_inr,
    count(*) FILTER (is_late) AS late_entries, {exact_sum_sql("if(is_late, total_fuel_cost_inr, 0)")} AS late_cost_inr
FROM (SELECT *, sent_at::DATE - entry_date > 7 AS is_late FROM {LATEST_VERSIONS})
WHERE entry_date IS NOT NULL GROUP BY entry_date
"""

STREAM_FLEET_KPIS = f"""
SELECT last_day(entry_date) AS month_end, city, {COUNTS}, {KPIS} FROM {LOG}
WHERE entry_date IS NOT NULL AND city IS NOT NULL GROUP BY 1, 2
"""

STREAM_VEHICLE_RANKING = f"""
SELECT vehicle_id, num_trips, total_distance_km, total_fuel_cost_inr, efficiency_score, efficiency_rank
FROM ({RANK_VEHICLES})
"""
