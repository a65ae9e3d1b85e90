"""End-to-end study: clean the log, then run exploratory analysis and all four models on the cleaned entries."""

from pyspark.sql import DataFrame

from fleetgauge.functions.numeric import stable_sum
from fleetgauge.jobs import cleaning, consumption, forecast, fraud, ranking
from fleetgauge.models.consumption import (
    DEFAULT_BOOSTING_SETTINGS,
    BoostingSettings,
    importance_table,
)
from fleetgauge.operators import breakdowns, distributions
from fleetgauge.operators.metrics import classification_report
from fleetgauge.operators.ranking import RANK, best_and_worst, rank_vehicles
from fleetgauge.plans.concurrency import run_concurrently
from fleetgauge.plans.staging import create_small_dataframe
from fleetgauge.schema import COST, ENTRY_FIELDS, LABEL, MILEAGE, require_columns
from fleetgauge.sources.outputs import Edition, VersionedOutput
from fleetgauge.sources.reports import write_report

OUTPUT = "study"
SUMMARY_SCHEMA = (
    "raw_rows bigint, clean_rows bigint, clean_cost_inr double, ranked_vehicles bigint, best_vehicle_id string, "
    "worst_vehicle_id string, rmse double, mae double, r2 double, alerts bigint, fraud_recall double, "
    "forecast_cost_inr double"
)


def run_fleet_study(
    entries: DataFrame,
    folder: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
) -> DataFrame:
    """Publish the cleaned table, the four models with their reports, and the study's tables as CSV.

    Returns a one-row summary. The steps after cleaning are independent, so they run concurrently.
    """
    require_columns(entries, ["entry_id", *ENTRY_FIELDS])
    spark = entries.sparkSession
    cleaned = cleaning.clean_log(entries, folder)
    draft = VersionedOutput(spark, folder, OUTPUT).draft()

    def run_consumption_model() -> None:
        consumption.train_consumption(cleaned, folder, settings)
        importances = consumption.ensure_model(cleaned, folder).facts["importances"]
        write_report(
            importance_table(spark, importances),
            draft / "feature_importance",
            ["sort_order"],
        )

    def run_fraud_detection() -> None:
        scored = fraud.detect_fraud(cleaned, folder)
        if LABEL in cleaned.columns:
            write_report(classification_report(scored), draft / "classification_report")

    def run_forecast() -> None:
        forecast.forecast_cost(cleaned, folder, days_ahead=365)
        write_report(
            forecast.read_forecast(spark, folder),
            draft / "monthly_forecast",
            ["months_ahead"],
        )

    def run_ranking() -> None:
        ranked = rank_vehicles(cleaned)
        ranking.publish_ranking(ranked, ranking.ranking_output(spark, folder))
        write_report(
            best_and_worst(ranked),
            draft / "best_and_worst_vehicles",
            ["list_name", RANK],
        )

    run_concurrently(
        spark,
        run_consumption_model,
        run_fraud_detection,
        run_forecast,
        run_ranking,
        lambda: _write_exploratory_reports(cleaned, draft),
    )
    summary = _build_summary(cleaned, folder)
    draft.publish(**summary)
    return create_small_dataframe(spark, [summary.values()], SUMMARY_SCHEMA)


def _write_exploratory_reports(cleaned: DataFrame, draft: Edition) -> None:
    write_report(
        breakdowns.monthly_cost(cleaned), draft / "monthly_cost", ["month_end"]
    )
    write_report(
        breakdowns.spend_by_place(cleaned),
        draft / "spend_by_place",
        ["place_kind", "sort_order"],
    )
    write_report(
        breakdowns.fuel_by_vehicle_type(cleaned),
        draft / "fuel_by_vehicle_type",
        ["avg_liters"],
    )
    write_report(
        breakdowns.fuel_type_mix(cleaned), draft / "fuel_type_mix", ["sort_order"]
    )
    write_report(
        distributions.histogram(cleaned, MILEAGE, bins=40),
        draft / "mileage_histogram",
        ["bin_no"],
    )
    write_report(
        distributions.correlation_matrix(cleaned),
        draft / "correlations",
        ["measure_a", "measure_b"],
    )


def _build_summary(cleaned: DataFrame, folder: str) -> dict:
    spark = cleaned.sparkSession
    cleaning_stats, model_stats, alert_stats, ranking_stats = (
        VersionedOutput(spark, folder, name).require().facts
        for name in (
            cleaning.OUTPUT,
            consumption.OUTPUT,
            fraud.OUTPUT,
            ranking.OUTPUTS["short"],
        )
    )
    return {
        "raw_rows": cleaning_stats["raw_rows"],
        "clean_rows": cleaning_stats["clean_rows"],
        "clean_cost_inr": cleaned.agg(stable_sum(COST)).first()[0],
        "ranked_vehicles": ranking_stats["ranked_rows"],
        "best_vehicle_id": ranking_stats["best"][0]["vehicle_id"],
        "worst_vehicle_id": ranking_stats["worst"][-1]["vehicle_id"],
        **{name: model_stats["held_out"][name] for name in ("rmse", "mae", "r2")},
        "alerts": alert_stats["alerts"],
        "fraud_recall": alert_stats["alert_recall"],
        "forecast_cost_inr": forecast.read_forecast(spark, folder)
        .agg(stable_sum("forecasted_cost_inr"))
        .first()[0],
    }
