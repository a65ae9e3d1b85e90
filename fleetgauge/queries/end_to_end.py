"""Queries that span several models and reports."""

import functools

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs import consumption, downloads, forecast, missing_reports
from fleetgauge.jobs.missing_reports import OUTPUT_NAMES
from fleetgauge.jobs.study import run_fleet_study
from fleetgauge.models.cost_forecast import CostForecast
from fleetgauge.operators.breakdowns import daily_cost
from fleetgauge.plans.concurrency import run_concurrently
from fleetgauge.plans.staging import new_scratch_path, create_small_dataframe
from fleetgauge.sources.outputs import VersionedOutput
from fleetgauge.sources.reports import count_report_rows
from fleetgauge.sources.tables import get_output_folder, read_log

RESTART_CHECK_SCHEMA = "step_no int, output_name string, on_restart string, on_rerun string, input_rows bigint, saved_rows bigint"


def build_missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the standard outputs with a simulated failure, and return each one's status on restart and rerun.

    The first run stops during the forecast step, after saving the model but before writing the report. The
    restart must resume without repeating completed work, and the rerun must be a no-op.
    """
    log_df = read_log(spark, data_dir)
    folder = new_scratch_path(spark, "reports")
    missing_reports.build_missing_reports(
        log_df, folder, OUTPUT_NAMES[: OUTPUT_NAMES.index(forecast.OUTPUT)]
    )
    CostForecast.fit(daily_cost(log_df)).save(
        VersionedOutput(spark, folder, forecast.OUTPUT).draft() / "model"
    )
    restart_status = missing_reports.build_missing_reports(log_df, folder)
    rerun_status = missing_reports.build_missing_reports(log_df, folder)

    rows = []
    for step_no, name in enumerate(OUTPUT_NAMES, 1):
        version = VersionedOutput(spark, folder, name).require()
        saved_rows = (
            None
            if name == consumption.OUTPUT
            else count_report_rows(spark, version / "report")
        )
        rows.append(
            (
                step_no,
                name,
                restart_status[name],
                rerun_status[name],
                version.facts["input_rows"],
                saved_rows,
            )
        )
    return create_small_dataframe(spark, rows, RESTART_CHECK_SCHEMA)


def cleaned_fleet_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and explore the log, run the four models on the cleaned entries, and return a one-row summary."""
    return run_fleet_study(
        read_log(spark, data_dir), f"{get_output_folder(spark, data_dir)}/cleaned_study"
    )


def export_standard_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the alerts, each forecast horizon and the full ranking as CSV downloads, and return their records."""
    exports = downloads.publish_downloads(
        read_log(spark, data_dir), get_output_folder(spark, data_dir)
    )
    record_dfs = run_concurrently(
        spark,
        *(functools.partial(downloads.download_records, export) for export in exports),
    )
    return functools.reduce(DataFrame.union, record_dfs)
