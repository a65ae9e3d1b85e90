"""Queries for the consumption model and planned trips.

Queries that apply or describe the model load the one saved for this log, and train it only if none exists.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs.consumption import (
    ensure_model,
    publish_codes,
    load_or_train_consumption_model,
    train_consumption,
)
from fleetgauge.models import consumption
from fleetgauge.models.category_codes import CategoryCodes
from fleetgauge.models.consumption import (
    INPUT_COLUMNS,
    QUICK,
    ConsumptionModel,
    TrainingSet,
)
from fleetgauge.models.trips import TripHistory, estimate_trips, validate_trips
from fleetgauge.operators import metrics
from fleetgauge.operators.feed import get_latest_versions
from fleetgauge.plans.concurrency import run_concurrently
from fleetgauge.schema import LITERS
from fleetgauge.sources.tables import get_output_folder, read_feed, read_log, read_trips


def _get_or_train_model(spark: SparkSession, data_dir: str) -> ConsumptionModel:
    return load_or_train_consumption_model(
        read_log(spark, data_dir), get_output_folder(spark, data_dir)
    )


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the label encodings for the model's six categorical features."""
    return publish_codes(
        read_log(spark, data_dir), get_output_folder(spark, data_dir)
    ).table


def consumption_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's 13 features and its target for every entry."""
    log_df = read_log(spark, data_dir)
    return consumption.with_model_inputs(log_df, CategoryCodes.fit(log_df)).select(
        "entry_id", *INPUT_COLUMNS, LITERS
    )


def split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign entries to a reproducible, random 80/20 train/test split."""
    split_df = consumption.with_train_test_split(read_log(spark, data_dir))
    return split_df.selectExpr("entry_id", "if(is_test, 'test', 'train') AS split_name")


def train_consumption_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and publish the model, and return predictions for all entries with a fuel quantity."""
    _, predictions_df = train_consumption(
        read_log(spark, data_dir), get_output_folder(spark, data_dir)
    )
    return predictions_df.drop("vehicle_type")


def consumption_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on the holdout set, fleet-wide and per vehicle type."""
    return consumption.holdout_metrics(
        _get_or_train_model(spark, data_dir).check(read_log(spark, data_dir))
    )


def consumption_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model's top ten features by importance."""
    version = ensure_model(
        read_log(spark, data_dir), get_output_folder(spark, data_dir)
    )
    return consumption.importance_table(spark, version.facts["importances"])


def consumption_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and holdout error after each tree, for the full and quick settings."""
    log_df = read_log(spark, data_dir)
    folder = get_output_folder(spark, data_dir)

    def build_curve(setting: str, model: ConsumptionModel) -> DataFrame:
        return model.learning_curve(log_df).select(F.lit(setting).alias("setting"), "*")

    with TrainingSet.of(log_df) as training_set:
        full_df, quick_df = run_concurrently(
            spark,
            lambda: build_curve(
                "full", load_or_train_consumption_model(log_df, folder, training_set)
            ),
            lambda: build_curve(
                "quick", ConsumptionModel.fit(log_df, QUICK, training_set)
            ),
        )
    return full_df.union(quick_df)


def expected_fuel_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the distance / mileage baseline per vehicle type and route type."""
    return metrics.expected_fuel_errors(read_log(spark, data_dir))


def predict_feed_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fuel consumption for feed entries using the model trained on the log."""
    predictions_df = _get_or_train_model(spark, data_dir).predict(
        get_latest_versions(read_feed(spark, data_dir))
    )
    status_expr = "if(predicted_liters IS NULL, 'unknown_category', 'ok') AS status"
    return predictions_df.selectExpr(
        "entry_id", status_expr, f"{LITERS} AS actual_liters", "predicted_liters"
    )


def validate_planned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level validation errors that prevent trips from being estimated."""
    return validate_trips(
        read_trips(spark, data_dir), TripHistory.of(read_log(spark, data_dir))
    )


def complete_planned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with a state and department from the entry history."""
    enriched_df = TripHistory.of(read_log(spark, data_dir)).complete(
        read_trips(spark, data_dir), ["city"]
    )
    return enriched_df.select(
        "trip_id", "city", "city_known", "state_name", "department"
    )


def estimate_planned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fuel consumption and cost for valid trips, and return a status for invalid ones."""
    history = TripHistory.of(read_log(spark, data_dir))
    return estimate_trips(
        read_trips(spark, data_dir), history, _get_or_train_model(spark, data_dir)
    ).drop("problems")
