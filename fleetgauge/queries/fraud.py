"""Fraud detection queries. They load the anomaly model saved for this log, and train it only if none exists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs import downloads, fraud
from fleetgauge.models import alert_causes
from fleetgauge.models.fraud import FraudModel
from fleetgauge.models.fraud_features import (
    SCALED_FEATURES,
    mean_prices,
    with_fraud_features,
)
from fleetgauge.operators import alerts
from fleetgauge.operators.alerts import FLAG, SCORE
from fleetgauge.operators.distributions import smoothed_histogram
from fleetgauge.operators.feed import get_latest_versions
from fleetgauge.operators.metrics import classification_report
from fleetgauge.operators.totals import TOTALLED_MEASURES
from fleetgauge.schema import COST, DISTANCE, LABEL
from fleetgauge.sources.tables import get_output_folder, read_feed, read_log


def _get_or_train_model(spark: SparkSession, data_dir: str) -> FraudModel:
    return fraud.load_or_train_fraud_model(
        read_log(spark, data_dir), get_output_folder(spark, data_dir)
    )


def _scored_log(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return _get_or_train_model(spark, data_dir).stored_scores(
        read_log(spark, data_dir), extra_columns
    )


def fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each entry's cost and fuel per km, expected and excess fuel, and price deviation."""
    entries = read_log(spark, data_dir)
    features = with_fraud_features(entries, mean_prices(entries))
    return features.select(
        "entry_id",
        "cost_per_km",
        "fuel_per_km",
        "expected_fuel",
        "fuel_excess",
        "price_deviation",
    )


def standardized_fraud_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the anomaly model's eight features and save the scaling parameters."""
    entries = read_log(spark, data_dir)
    scaler = fraud.publish_scaling(entries, get_output_folder(spark, data_dir))
    return scaler.transform(entries).select("entry_id", *SCALED_FEATURES)


def detect_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most anomalous 5% of the entries, and publish the alert report and the model."""
    return alerts.fraud_alerts(
        fraud.detect_fraud(
            read_log(spark, data_dir), get_output_folder(spark, data_dir)
        )
    )


def score_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's anomaly score and flag, with its distance and cost for plotting."""
    return _scored_log(spark, data_dir, DISTANCE, COST)


def top_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 alerts from the saved alert report, and publish the full report for download."""
    folder = get_output_folder(spark, data_dir)
    fraud.ensure_alerts(read_log(spark, data_dir), folder)
    downloads.publish_alerts(spark, folder)
    return alerts.top_alerts(fraud.read_alerts(spark, folder))


def fraud_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert count, threshold, precision and recall at alert rates of 1, 2, 5 and 10%."""
    return alerts.alert_summary(_scored_log(spark, data_dir, "entry_date", LABEL))


def fraud_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model's flags against the audit labels."""
    return classification_report(_scored_log(spark, data_dir, LABEL))


def anomaly_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 60-bin histogram of anomaly scores, with alert counts and a smoothed curve."""
    return smoothed_histogram(
        _scored_log(spark, data_dir), SCORE, bins=60, alerts=F.col(FLAG)
    )


def explain_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each alert was caused by a high cost, excess fuel for a short trip or an unusual price."""
    model = _get_or_train_model(spark, data_dir)
    scored = model.stored_scores(
        read_log(spark, data_dir), alert_causes.REQUIRED_COLUMNS
    )
    return alert_causes.explain_alerts(scored, model)


def vehicle_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vehicle's alerts and efficiency rank, to help select vehicles for an audit."""
    return alerts.vehicle_risk(
        _scored_log(spark, data_dir, "vehicle_id", *TOTALLED_MEASURES, LABEL)
    )


def score_feed_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest version of each feed entry with the model trained on the log."""
    scored = _get_or_train_model(spark, data_dir).score(
        get_latest_versions(read_feed(spark, data_dir))
    )
    return scored.select("entry_id", "price_deviation", SCORE, FLAG)


def fuel_per_km_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the top 5% of entries by fuel per km, as a rule-based baseline for the model."""
    return alerts.fuel_per_km_alerts(read_log(spark, data_dir))


def fuel_per_km_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fuel-per-km baseline against the audit labels."""
    return classification_report(alerts.flag_fuel_per_km(read_log(spark, data_dir)))


def approx_alert_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vehicle type's 95th percentiles of cost per km, fuel per km and excess fuel in one pass."""
    return alerts.approx_thresholds(read_log(spark, data_dir))
