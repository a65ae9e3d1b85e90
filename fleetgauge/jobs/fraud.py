"""Fit the anomaly detection model and publish it with its alert report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.models.fraud import FraudModel
from fleetgauge.models.fraud_features import FraudScaling
from fleetgauge.operators.alerts import (
    ALERT_DETAILS,
    ALERT_PCT,
    SCORE,
    fraud_alerts,
    summarise_thresholds,
)
from fleetgauge.schema import LABEL, fields_to_ddl
from fleetgauge.sources.outputs import Edition, VersionedOutput
from fleetgauge.sources.reports import read_report, write_report

OUTPUT = "fraud_alerts"
SCALING_OUTPUT = "fraud_scaling"
REPORT_SCHEMA = f"entry_id bigint, {fields_to_ddl(*ALERT_DETAILS)}, {SCORE} double"


def publish_scaling(entries: DataFrame, folder: str) -> FraudScaling:
    """Compute the mean prices, feature means and standard deviations, and publish them separately from the model."""
    scaling = FraudScaling.fit(entries)
    draft = VersionedOutput(entries.sparkSession, folder, SCALING_OUTPUT).draft()
    scaling.save(draft / "scaling")
    draft.publish(input_rows=scaling.entry_count)
    return scaling


def detect_fraud(
    entries: DataFrame, folder: str, alert_pct: float = ALERT_PCT
) -> DataFrame:
    """Fit the model and publish it with a CSV alert report, sorted by descending score.

    Records the alert count and date range, plus precision and recall if labels are available.
    Returns every entry with its score and flag.
    """
    label_columns = [LABEL] if LABEL in entries.columns else []
    model, scored = FraudModel.fit_and_score(
        entries, [*ALERT_DETAILS, *label_columns], alert_pct
    )
    draft = VersionedOutput(entries.sparkSession, folder, OUTPUT).draft()
    model.save(draft / "model")
    write_report(fraud_alerts(scored), draft / "report", [F.desc(SCORE), "entry_id"])
    summary = summarise_thresholds(
        scored, {alert_pct: model.threshold}
    ).withColumnRenamed("entries", "input_rows")
    draft.publish(**summary.first().asDict())
    return scored


def ensure_alerts(entries: DataFrame, folder: str) -> Edition:
    """Return the published edition of the model and alerts, building it from `entries` only if none exists."""
    output = VersionedOutput(entries.sparkSession, folder, OUTPUT)
    if output.current() is None:
        detect_fraud(entries, folder)
    return output.require()


def load_or_train_fraud_model(entries: DataFrame, folder: str) -> FraudModel:
    """Load the published fraud model, training it first if none exists."""
    return FraudModel.load(
        entries.sparkSession, ensure_alerts(entries, folder) / "model"
    )


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the published alert report with typed date and numeric columns."""
    return read_report(
        spark,
        VersionedOutput(spark, folder, OUTPUT).require() / "report",
        REPORT_SCHEMA,
    )
