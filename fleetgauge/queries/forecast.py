"""Queries for forecast and expected fuel cost."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.forecast import (
    ensure_forecast,
    forecast_cost,
    read_forecast,
    load_or_train_cost_forecast,
)
from fleetgauge.models import seasonal_factors
from fleetgauge.models.cost_forecast import EFFECTS, CostForecast, backtest
from fleetgauge.models.vehicle_forecast import forecast_vehicles
from fleetgauge.operators import breakdowns, forecasts
from fleetgauge.operators.feed import get_latest_versions
from fleetgauge.operators.forecasts import BAND_COLUMNS, MONTHLY_AMOUNTS
from fleetgauge.plans.staging import checkpointed
from fleetgauge.sources.tables import get_output_folder, read_feed, read_log


def daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's total daily fuel cost, the time series used to fit the forecast."""
    return breakdowns.daily_cost(read_log(spark, data_dir))


def _daily_cost_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdowns.daily_cost(read_log(spark, data_dir), ["city"])


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's forecast calendar: its observed dates plus the 360 days after the last one."""
    return forecasts.future_calendar(_daily_cost_by_city(spark, data_dir), by=["city"])


def forecast_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the fleet's cost for 3, 6 and 12 months with bounds, and publish the report and the model."""
    model = forecast_cost(read_log(spark, data_dir), get_output_folder(spark, data_dir))
    return forecasts.monthly_forecast_by_horizon(model.predict())


def saved_forecast_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the next six months from the saved forecast report, building it only if it does not exist."""
    folder = get_output_folder(spark, data_dir)
    ensure_forecast(read_log(spark, data_dir), folder)
    return read_forecast(spark, folder, months=6)


def forecast_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's actual daily cost with the fitted and forecast values and their prediction interval."""
    daily_df = checkpointed(daily_cost(spark, data_dir))
    comparison_df = forecasts.with_actuals(
        CostForecast.fit(daily_df).predict(with_history=True), daily_df
    )
    return comparison_df.select(
        "cost_date", "is_future", "actual_cost_inr", *BAND_COLUMNS
    )


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the daily forecast into trend and yearly, weekly and monthly seasonality."""
    predictions_df = CostForecast.fit(daily_cost(spark, data_dir)).predict(
        with_history=True
    )
    return predictions_df.select(
        "cost_date", "is_future", "trend_inr", *EFFECTS, "predicted_cost_inr"
    )


def cost_trend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend changepoints of the fleet's daily cost and the change in slope at each."""
    return CostForecast.fit(daily_cost(spark, data_dir)).trend_changes()


def forecast_cost_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months of cost per city, fitting each city on its own history."""
    predictions_df = CostForecast.fit(
        _daily_cost_by_city(spark, data_dir), ["city"]
    ).predict()
    monthly_df = forecasts.monthly_forecast(predictions_df, ["city", "history_days"])
    return monthly_df.select(
        "city", "forecast_month", "history_days", "days_covered", *MONTHLY_AMOUNTS
    )


def forecast_cost_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast twelve months of cost per vehicle, with bounds."""
    return forecast_vehicles(read_log(spark, data_dir))


def weekday_baseline_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's cost from its day-of-week averages, as a baseline for the fitted model."""
    predictions_df = forecasts.weekday_baseline(
        _daily_cost_by_city(spark, data_dir), ["city"]
    )
    return forecasts.monthly_forecast(predictions_df, ["city"])


def forecast_vs_feed_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first 90 days of the saved forecast with actual costs from the feed."""
    model = load_or_train_cost_forecast(
        read_log(spark, data_dir), get_output_folder(spark, data_dir)
    )
    actuals_df = breakdowns.daily_cost(get_latest_versions(read_feed(spark, data_dir)))
    comparison_df = forecasts.with_actuals(model.predict(days_ahead=90), actuals_df)
    return comparison_df.select(
        "cost_date", "actual_cost_inr", *BAND_COLUMNS, "outside_band"
    )


def backtest_cost_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 3, 6 and 12-month forecasts on the most recent history."""
    return backtest(daily_cost(spark, data_dir))


def seasonal_expected_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's daily cost with the cost expected from city, year, month and weekday factors."""
    return seasonal_factors.seasonal_expected_cost(read_log(spark, data_dir))
