"""Fit the fleet cost forecast and publish it with its monthly report."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.models.cost_forecast import CostForecast
from fleetgauge.operators.breakdowns import daily_cost
from fleetgauge.operators.forecasts import (
    DAYS_PER_MONTH,
    MONTHLY_AMOUNTS,
    monthly_forecast,
)
from fleetgauge.schema import COST, InputError, require_columns
from fleetgauge.sources.outputs import Edition, VersionedOutput
from fleetgauge.sources.reports import read_report, write_report

OUTPUT = "monthly_forecast"
REPORT_SCHEMA = ", ".join(
    [
        "forecast_month string",
        "months_ahead int",
        "days_covered int",
        *(f"{name} double" for name in MONTHLY_AMOUNTS),
    ]
)


def forecast_cost(
    entries: DataFrame, folder: str, days_ahead: int = 12 * DAYS_PER_MONTH
) -> CostForecast:
    """Fit a model to daily fleet cost and publish it with a CSV report for the next twelve months."""
    require_columns(entries, ["entry_date", COST])
    model = CostForecast.fit(daily_cost(entries))
    history = model.series.select("history_days", "first_date", "last_date").first()
    if history is None or history.history_days < 2:
        raise InputError("A forecast needs entries on at least two dates.")
    draft = VersionedOutput(entries.sparkSession, folder, OUTPUT).draft()
    model.save(draft / "model")
    write_report(
        monthly_forecast(model.predict(days_ahead)), draft / "report", ["months_ahead"]
    )
    draft.publish(
        input_rows=history.history_days, days_ahead=days_ahead, **history.asDict()
    )
    return model


def ensure_forecast(entries: DataFrame, folder: str) -> Edition:
    """Return the published edition of the model and report, building it from `entries` only if none exists."""
    output = VersionedOutput(entries.sparkSession, folder, OUTPUT)
    if output.current() is None:
        forecast_cost(entries, folder)
    return output.require()


def load_or_train_cost_forecast(entries: DataFrame, folder: str) -> CostForecast:
    """Load the published forecast model, training it first if none exists."""
    return CostForecast.load(
        entries.sparkSession, ensure_forecast(entries, folder) / "model"
    )


def read_forecast(spark: SparkSession, folder: str, months: int = 12) -> DataFrame:
    """Read the first `months` months of the published report."""
    report = read_report(
        spark,
        VersionedOutput(spark, folder, OUTPUT).require() / "report",
        REPORT_SCHEMA,
    )
    return report.filter(report.months_ahead <= months)
