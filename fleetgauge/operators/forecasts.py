"""Forecast calendars, monthly rollups and a naive weekday baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.dates import month_index
from fleetgauge.functions.numeric import mean, stable_sum

# Supported forecast horizons, and the number of days per horizon month.
HORIZON_MONTHS = (3, 6, 12)
DAYS_PER_MONTH = 30
BAND_COLUMNS = ("predicted_cost_inr", "lower_bound_inr", "upper_bound_inr")
MONTHLY_AMOUNTS = ("forecasted_cost_inr", "lower_bound_inr", "upper_bound_inr")


def days_after(date: Column | str, num_days: int) -> Column:
    """Return an array of the `num_days` dates after `date`."""
    return F.slice(F.sequence(date, F.date_add(date, num_days)), 2, num_days)


def collect_daily_series(daily_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Collect each `daily_cost` series into one row of date-ordered arrays. Row size is bounded by the date range."""
    return (
        daily_df.groupBy(*by)
        .agg(
            F.sort_array(F.collect_list(F.struct("cost_date", "cost_inr"))).alias(
                "days"
            )
        )
        .filter("size(days) > 0")
        .selectExpr(
            *by,
            "days.cost_date AS observed_dates",
            "days.cost_inr AS observed_costs",
            "element_at(days, 1).cost_date AS first_date",
            "element_at(days, -1).cost_date AS last_date",
            "size(days) AS history_days",
        )
    )


def future_calendar(
    daily_df: DataFrame, days_ahead: int = 12 * DAYS_PER_MONTH, by: Sequence[str] = ()
) -> DataFrame:
    """Return the forecast dates for each series: its observed dates plus the next `days_ahead` days."""
    dates = F.explode(F.concat("observed_dates", days_after("last_date", days_ahead)))
    calendar_df = collect_daily_series(daily_df, by).select(
        *by, "last_date", dates.alias("cost_date")
    )
    return calendar_df.selectExpr(
        *by, "cost_date", "cost_date > last_date AS is_future"
    )


def with_actuals(
    predictions_df: DataFrame, daily_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join actual costs to daily predictions and flag those outside the prediction interval."""
    actuals_df = daily_df.select(
        *by, "cost_date", F.col("cost_inr").alias("actual_cost_inr")
    )
    is_outside_band = ~F.col("actual_cost_inr").between(
        F.col("lower_bound_inr"), F.col("upper_bound_inr")
    )
    return predictions_df.join(actuals_df, [*by, "cost_date"], "left").withColumn(
        "outside_band", is_outside_band
    )


def monthly_forecast(
    predictions_df: DataFrame, by: Sequence[str] = (), months: int = 12
) -> DataFrame:
    """Sum daily predictions by month for the `months` calendar months after each series' last observed month.

    `days_covered` identifies partially covered months. The bounds are sums of daily bounds, so they are
    wider than a true 80% prediction interval for the month.
    """
    sums = (
        F.when(F.count(col) > 0, stable_sum(col)).alias(name)
        for col, name in zip(BAND_COLUMNS, MONTHLY_AMOUNTS)
    )
    return (
        predictions_df.withColumn(
            "months_ahead", month_index("cost_date") - month_index("last_date")
        )
        .filter(F.col("months_ahead").between(1, months))
        .groupBy(
            *by,
            F.date_format("cost_date", "yyyy-MM").alias("forecast_month"),
            "months_ahead",
        )
        .agg(F.count("*").cast("int").alias("days_covered"), *sums)
    )


def monthly_forecast_by_horizon(
    predictions_df: DataFrame,
    by: Sequence[str] = (),
    horizons: Sequence[int] = HORIZON_MONTHS,
) -> DataFrame:
    """Compute the monthly forecast for each horizon from one daily forecast, which must cover the longest."""
    exploded_df = predictions_df.withColumn(
        "horizon_months", F.explode(F.lit(list(horizons)))
    )
    within_horizon_df = exploded_df.filter(
        F.col("days_ahead") <= F.col("horizon_months") * DAYS_PER_MONTH
    )
    return monthly_forecast(
        within_horizon_df, [*by, "horizon_months"], max(horizons)
    ).drop("months_ahead")


def weekday_baseline(
    daily_df: DataFrame, by: Sequence[str] = (), days_ahead: int = 365
) -> DataFrame:
    """Predict each future day as the series' mean cost for that weekday, with the min and max as bounds."""
    weekday_stats_df = daily_df.groupBy(
        *by, F.weekday("cost_date").alias("weekday")
    ).agg(
        mean("cost_inr").alias("predicted_cost_inr"),
        F.min("cost_inr").alias("lower_bound_inr"),
        F.max("cost_inr").alias("upper_bound_inr"),
        F.max("cost_date").alias("last_date"),
    )
    days_to_first = F.pmod(F.col("weekday") - F.weekday("last_date") - 1, 7) + 1
    return (
        weekday_stats_df.withColumn(
            "last_date", F.max("last_date").over(Window.partitionBy(*by))
        )
        .withColumn(
            "days_ahead",
            F.explode(F.sequence(days_to_first, F.lit(days_ahead + 7), F.lit(7))),
        )
        .filter(F.col("days_ahead") <= days_ahead)
        .withColumn("cost_date", F.date_add("last_date", "days_ahead"))
        .drop("weekday")
    )
