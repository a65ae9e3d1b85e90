"""Export saved reports as CSV downloads with the standard column names.

Each download is a separate output, `downloads/NAME`, so republishing replaces it without modifying any report.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs import forecast, fraud, ranking
from fleetgauge.operators import alerts
from fleetgauge.operators.forecasts import HORIZON_MONTHS
from fleetgauge.operators.ranking import RANK, SCORE
from fleetgauge.plans.concurrency import run_concurrently
from fleetgauge.plans.numbering import with_row_number
from fleetgauge.schema import CSV_NAMES, InputError
from fleetgauge.sources.outputs import Edition, VersionedOutput
from fleetgauge.sources.reports import read_report, write_csv
from fleetgauge.sources.text_files import read_records

# Column name to CSV header mappings for each download, in output order.
ALERT_HEADER = {
    **{name: CSV_NAMES[name] for name in alerts.ALERT_DETAILS},
    alerts.SCORE: "Anomaly_Score",
}
FORECAST_HEADER = {
    "forecast_month": "Month",
    "forecasted_cost_inr": "Forecasted_Cost_INR",
    "lower_bound_inr": "Lower_Bound_INR",
    "upper_bound_inr": "Upper_Bound_INR",
}
RANKING_HEADER = {
    "vehicle_id": "Vehicle_ID",
    "vehicle_type": "Vehicle_Type",
    "total_distance_km": "Total_Distance_KM",
    "total_fuel_liters": "Total_Fuel_Liters",
    "total_fuel_cost_inr": "Total_Fuel_Cost_INR",
    "total_maint_cost_inr": "Total_Maint_Cost_INR",
    "avg_mileage_kmpl": "Avg_Mileage_KMPL",
    "num_trips": "Num_Trips",
    "fraud_flags": "Fraud_Flags",
    "cost_per_km_inr": "Cost_Per_KM_INR",
    "total_cost_inr": "Total_Cost_INR",
    "overall_cost_per_km": "Overall_Cost_Per_KM",
    "score_mileage": "Score_Mileage",
    "score_cost_per_km": "Score_CostPerKM",
    "score_maint": "Score_Maint",
    "score_distance": "Score_Distance",
    SCORE: "Efficiency_Score",
    RANK: "Rank",
}


def publish_alerts(spark: SparkSession, folder: str) -> Edition:
    """Publish the full saved alert report as the `alerts` download, sorted by descending score."""
    sorted_df = fraud.read_alerts(spark, folder).orderBy(
        F.desc(alerts.SCORE), "entry_id"
    )
    return _publish(sorted_df, ALERT_HEADER, folder, "alerts")


def publish_forecast(spark: SparkSession, folder: str, months: int) -> Edition:
    """Publish the first 3, 6 or 12 months of the saved forecast as the `forecast_N` download, without refitting."""
    if months not in HORIZON_MONTHS:
        raise InputError(
            f"The horizon must be one of {HORIZON_MONTHS} months, not {months}."
        )
    sorted_df = forecast.read_forecast(spark, folder, months).orderBy("months_ahead")
    return _publish(sorted_df, FORECAST_HEADER, folder, f"forecast_{months}")


def publish_ranking(spark: SparkSession, folder: str) -> Edition:
    """Publish the full saved ranking by vehicle and type as the `ranking` download, best first."""
    string_schema = ", ".join(f"{name} string" for name in RANKING_HEADER)
    report = read_report(
        spark,
        ranking.ranking_output(spark, folder, "full").require() / "report",
        string_schema,
    )
    return _publish(
        report.orderBy(F.col(RANK).cast("bigint")), RANKING_HEADER, folder, "ranking"
    )


def publish_downloads(
    entries: DataFrame, folder: str, horizons: Sequence[int] = HORIZON_MONTHS
) -> list[Edition]:
    """Publish all downloads, first building any missing reports from `entries`."""
    spark = entries.sparkSession

    def export_alerts() -> list[Edition]:
        fraud.ensure_alerts(entries, folder)
        return [publish_alerts(spark, folder)]

    def export_forecasts() -> list[Edition]:
        forecast.ensure_forecast(entries, folder)
        return [publish_forecast(spark, folder, months) for months in horizons]

    def export_ranking() -> list[Edition]:
        if ranking.ranking_output(spark, folder, "full").current() is None:
            ranking.rank_fleet(entries, folder, by_type=True)
        return [publish_ranking(spark, folder)]

    return [
        edition
        for editions in run_concurrently(
            spark, export_alerts, export_forecasts, export_ranking
        )
        for edition in editions
    ]


def download_records(download: Edition) -> DataFrame:
    """Read a download's raw CSV records as `export_name`, `record_no` (0 for the header) and `record_text`."""
    records = read_records(download.spark, download / "csv")
    header = records.filter("line_no = 1").limit(1).withColumn("record_no", F.lit(0))
    numbered = with_row_number(
        records.filter("line_no > 1"), "record_no", ["file_path", "line_no"]
    ).unionByName(header)
    export_name = F.lit(download.facts["name"]).alias("export_name")
    return numbered.select(
        export_name, "record_no", F.col("line_text").alias("record_text")
    )


def _publish(
    sorted_df: DataFrame, header: Mapping[str, str], folder: str, name: str
) -> Edition:
    draft = VersionedOutput(sorted_df.sparkSession, folder, f"downloads/{name}").draft()
    write_csv(sorted_df, header, draft / "csv")
    return draft.publish(name=name, files=draft / "csv")
