"""Train and publish the consumption model."""

import dataclasses

from pyspark.sql import DataFrame

from fleetgauge.models.category_codes import CategoryCodes
from fleetgauge.models.consumption import (
    DEFAULT_BOOSTING_SETTINGS,
    BoostingSettings,
    ConsumptionModel,
    TrainingSet,
    holdout_metrics,
)
from fleetgauge.plans.concurrency import run_concurrently
from fleetgauge.plans.staging import materialize_as_parquet
from fleetgauge.sources.outputs import Edition, VersionedOutput

OUTPUT = "consumption_model"
CODES_OUTPUT = "category_codes"


def publish_codes(entries: DataFrame, folder: str) -> CategoryCodes:
    """Fit and publish the category encodings separately, for jobs that need them without the model."""
    codes = CategoryCodes.fit(entries)
    draft = VersionedOutput(entries.sparkSession, folder, CODES_OUTPUT).draft()
    codes.save(draft / "codes")
    draft.publish()
    return codes


def train_consumption(
    entries: DataFrame,
    folder: str,
    settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
    prepared: TrainingSet | None = None,
) -> tuple[ConsumptionModel, DataFrame]:
    """Train the model and publish it with its category encodings, holdout metrics and top ten feature importances.

    Returns the model and its predictions for all entries that have a litres value.
    """
    spark = entries.sparkSession
    model = ConsumptionModel.fit(entries, settings, prepared)
    draft = VersionedOutput(spark, folder, OUTPUT).draft()

    def write_predictions() -> DataFrame:
        columns = (
            "entry_id",
            "vehicle_type",
            "is_test",
            "actual_liters",
            "predicted_liters",
        )
        return materialize_as_parquet(
            model.check(entries).select(*columns), draft / "predictions"
        )

    _, predictions = run_concurrently(
        spark, lambda: model.save(draft / "model"), write_predictions
    )
    overall_metrics = (
        holdout_metrics(predictions)
        .filter("vehicle_type IS NULL")
        .drop("vehicle_type")
        .first()
    )
    draft.publish(
        input_rows=overall_metrics.usable_rows,
        settings=dataclasses.asdict(settings),
        held_out=overall_metrics.asDict(),
        importances=model.importances(),
    )
    return model, predictions


def ensure_model(
    entries: DataFrame, folder: str, prepared: TrainingSet | None = None
) -> Edition:
    """Return the published edition of the model and its metrics, training on `entries` only if none exists."""
    output = VersionedOutput(entries.sparkSession, folder, OUTPUT)
    if output.current() is None:
        train_consumption(entries, folder, prepared=prepared)
    return output.require()


def load_or_train_consumption_model(
    entries: DataFrame, folder: str, prepared: TrainingSet | None = None
) -> ConsumptionModel:
    """Load the published consumption model, training it first if none exists."""
    return ConsumptionModel.load(
        entries.sparkSession, ensure_model(entries, folder, prepared) / "model"
    )
