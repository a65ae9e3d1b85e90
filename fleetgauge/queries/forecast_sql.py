"""DuckDB reference SQL for the forecast queries that do not require a fitted model."""

from fleetgauge.queries.common_sql import LOG, exact_sum_sql

DAILY_COST = f"""
SELECT entry_date AS cost_date, {exact_sum_sql("total_fuel_cost_inr")} AS cost_inr FROM {LOG}
WHERE entry_date IS NOT NULL GROUP BY 1
"""

_CITY_DAILY_COST = f"""(
    SELECT city, entry_date AS cost_date, {exact_sum_sql("total_fuel_cost_inr")} AS cost_inr FROM {LOG}
    WHERE city IS NOT NULL AND entry_date IS NOT NULL GROUP BY 1, 2)"""

FUTURE_CALENDAR = f"""
SELECT city, cost_date, false AS is_future FROM {_CITY_DAILY_COST}
UNION ALL SELECT city, max(cost_date) + unnest(generate_series(1, 360))::INT, true FROM {_CITY_DAILY_COST} GROUP BY city
"""

WEEKDAY_BASELINE_FORECAST = f"""
WITH weekdays AS (
    SELECT city, isodow(cost_date) AS weekday, avg(cost_inr) AS mean, min(cost_inr) AS low, max(cost_inr) AS high
    FROM {_CITY_DAILY_COST} GROUP BY 1, 2),
future AS (
    SELECT *, isodow(cost_date) AS weekday, date_diff('month', last_date, cost_date)::INT AS months_ahead
    FROM (
        SELECT city, max(cost_date) AS last_date, max(cost_date) + unnest(generate_series(1, 365))::INT AS cost_date
        FROM {_CITY_DAILY_COST} GROUP BY city))
SELECT city, strftime(cost_date, '%Y-%m') AS forecast_month, months_ahead, count(*)::INT AS days_covered,
    sum(mean) AS forecasted_cost_inr, sum(low) AS lower_bound_inr, sum(high) AS upper_bound_inr
FROM future JOIN weekdays USING (city, weekday) WHERE months_ahead BETWEEN 1 AND 12 GROUP BY 1, 2, 3
"""
