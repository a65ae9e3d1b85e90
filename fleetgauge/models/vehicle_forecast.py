"""Monthly fuel cost forecasts per vehicle.

A vehicle refuels once or twice a month, too rarely to estimate its own seasonality, and a curve fitted to its
fills would predict one every day. Instead, a single aggregation gives each vehicle's fill rate, cost per fill
and probability of still being in service, while trend and seasonality come from the fleet-level forecast.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import mean
from fleetgauge.models.cost_forecast import INTERVAL_Z_SCORE, CostForecast
from fleetgauge.operators.breakdowns import daily_cost
from fleetgauge.operators.forecasts import monthly_forecast
from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.staging import checkpointed
from fleetgauge.schema import COST, require_columns

# When estimating the retirement rate, a vehicle counts as retired after this many consecutive missed fills.
MISSED_FILLS_THRESHOLD = 7
# Priors for the number of days between fills and the number of days in service.
PRIOR_GAP_DAYS, PRIOR_SERVICE_DAYS = 14, 3650
# Relative error of the monthly fleet forecast. It dominates the prediction interval of the busiest vehicles.
FLEET_ERROR = 0.05


def forecast_vehicles(entries: DataFrame, months: int = 12) -> DataFrame:
    """Forecast each vehicle's cost, with an 80% prediction interval, for `months` full months after the last entry.

    `in_service` is the probability that the vehicle is still active in that month; it is near 0 after long
    inactivity. A vehicle with only undated entries has zero fills and null amounts.
    """
    require_columns(entries, ["vehicle_id", "entry_date", COST])
    fleet_model = CostForecast.fit(daily_cost(entries))
    fleet_forecast = monthly_forecast(
        fleet_model.predict(days_ahead=31 * (months + 1)), ["last_date"], months
    )
    calendar = fleet_forecast.selectExpr(
        "forecast_month",
        "days_covered",
        "forecasted_cost_inr AS fleet_cost",
        "last_date AS log_end",
        "datediff(to_date(forecast_month), last_date) + days_covered / 2 AS days_ahead",
    )
    vehicles = _with_fleet_trend(_vehicle_fill_stats(entries), fleet_model)
    vehicles_with_months = vehicles.withColumn(
        "months", calendar.agg(F.collect_list(F.struct("*"))).scalar()
    )
    return _predict(vehicles_with_months.select(*vehicles.columns, F.inline("months")))


def _vehicle_fill_stats(entries: DataFrame) -> DataFrame:
    """Compute each vehicle's fill cost mean and variance and daily fill rate, plus the fleet's daily retirement rate."""
    vehicles = checkpointed(
        entries.filter(F.isnotnull("vehicle_id"))
        .withColumn(
            COST, F.when(F.isnotnull("entry_date"), F.coalesce(COST, F.lit(0.0)))
        )
        .groupBy("vehicle_id")
        .agg(
            F.count("entry_date").alias("fills"),
            F.min("entry_date").alias("first_fill"),
            F.max("entry_date").alias("last_fill"),
            mean(COST).alias("bill"),
            F.var_pop(COST).alias("bill_variance"),
        )
    )
    service_days = F.datediff("last_fill", "first_fill")
    vehicles_with_fills = vehicles.filter("fills > 0")
    total_days, gap_count, log_end = vehicles_with_fills.agg(
        F.sum(service_days), F.sum(F.col("fills") - 1), F.max("last_fill")
    ).first()
    # Add the fleet's mean gap between fills to each vehicle's service days to smooth rates for short histories.
    mean_gap_days = ((total_days or 0) + PRIOR_GAP_DAYS) / ((gap_count or 0) + 1)
    fill_stats = vehicles.withColumn(
        "pace",
        F.greatest(F.col("fills") - 1, F.lit(1)) / (service_days + mean_gap_days),
    )
    return fill_stats.withColumn(
        "retirement_rate", F.lit(_retirement_rate(fill_stats, log_end))
    )


def _retirement_rate(fill_stats: DataFrame, log_end: datetime.date | None) -> float:
    """Estimate retirements per service day, counting only days on which a retirement is detectable by `log_end`."""
    detection_lag_days = MISSED_FILLS_THRESHOLD / F.col("pace")
    days_to_detection = detection_lag_days - F.datediff(F.lit(log_end), "last_fill")
    exposure_days = (
        F.datediff("last_fill", "first_fill")
        - detection_lag_days
        - F.greatest(days_to_detection, F.lit(0))
    )
    observed_vehicles = fill_stats.filter(exposure_days > 0)
    retirements, total_exposure_days = observed_vehicles.agg(
        F.count_if(days_to_detection < 0), F.sum(exposure_days)
    ).first()
    return (retirements + 1) / ((total_exposure_days or 0) + PRIOR_SERVICE_DAYS)


def _with_fleet_trend(vehicles: DataFrame, fleet_model: CostForecast) -> DataFrame:
    """Add the fleet's trend level at each vehicle's first and last fill, as the baseline for its fill rate."""
    trend = Lookup.compute(
        fleet_model.predict_on(F.col("observed_dates")).select("cost_date", "trend_inr")
    )
    level = F.col("trend_inr")
    for date_column in ("first_fill", "last_fill"):
        levels = trend.part(
            level > 0,
            F.col("cost_date").alias(date_column),
            level.alias(f"{date_column}_level"),
        )
        vehicles = levels.join(vehicles, [date_column], "vehicle_id")
    return vehicles


def _predict(vehicle_months: DataFrame) -> DataFrame:
    """Forecast monthly cost with fills and retirement as Poisson processes, using a normal prediction interval."""
    fill_rate = F.col("pace")
    retirement_rate = F.col("retirement_rate")
    mean_fill_cost = F.col("bill")
    # Inactivity since the last fill means the vehicle is either idle or retired before its next fill.
    p_idle = F.exp(-(fill_rate + retirement_rate) * F.datediff("log_end", "last_fill"))
    p_retired = (1 - p_idle) * retirement_rate / (fill_rate + retirement_rate)
    in_service = (
        p_idle / (p_idle + p_retired) * F.exp(-retirement_rate * F.col("days_ahead"))
    )

    # Convert the fleet's monthly forecast to an equivalent number of days at the vehicle's baseline trend level.
    effective_days = F.expr(
        "coalesce(2 * fleet_cost / (first_fill_level + last_fill_level), days_covered)"
    )
    expected_fills = fill_rate * F.greatest(effective_days, F.lit(0.0))
    estimates = vehicle_months.withColumns(
        {
            "in_service": in_service,
            "month_fills": expected_fills,
            "cost": expected_fills * mean_fill_cost,
        }
    )

    p_in_service = F.col("in_service")
    cost = F.col("cost")
    estimation_variance = cost**2 * (F.try_divide(F.lit(1), "fills") + FLEET_ERROR**2)
    variance = (
        F.col("month_fills") * (F.col("bill_variance") + mean_fill_cost**2)
        + estimation_variance
    )
    forecast = p_in_service * cost
    margin = INTERVAL_Z_SCORE * F.sqrt(
        p_in_service * (variance + (1 - p_in_service) * cost**2)
    )
    return estimates.select(
        "vehicle_id",
        "forecast_month",
        F.col("fills").alias("history_fills"),
        "in_service",
        forecast.alias("forecasted_cost_inr"),
        F.greatest(
            forecast - margin, F.when(forecast > 0, 0.0).otherwise(forecast)
        ).alias("lower_bound_inr"),
        (forecast + margin).alias("upper_bound_inr"),
    )
