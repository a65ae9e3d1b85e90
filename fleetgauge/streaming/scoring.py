"""Streaming jobs that score incoming rows with a saved model."""

from pyspark.sql import DataFrame

from fleetgauge.models.consumption import ConsumptionModel
from fleetgauge.models.fraud import FraudModel
from fleetgauge.models.trips import TripHistory, estimate_trips
from fleetgauge.operators.alerts import ALERT_DETAILS, FLAG, SCORE
from fleetgauge.plans.copies import deduplicate_by_keys
from fleetgauge.streaming.runner import append_to_table


def fraud_alerts(
    messages: DataFrame, model: FraudModel, folder: str, every: str | None = None
) -> DataFrame:
    """Append one alert per suspicious message, even if the message is delivered more than once.

    Duplicates get the same score, so deduplication runs after scoring and only flagged message IDs are kept in state.
    """
    alerts = (
        model.score(messages)
        .filter(FLAG)
        .select("message_id", "entry_id", *ALERT_DETAILS, SCORE)
    )
    return append_to_table(
        deduplicate_by_keys(alerts, ["message_id"]), folder, "message_alerts", every
    )


def trip_estimates(
    trips: DataFrame,
    history: TripHistory,
    model: ConsumptionModel,
    folder: str,
    every: str | None = None,
) -> DataFrame:
    """Append one estimate per trip request. The table is partitioned by status to separate invalid requests."""
    return append_to_table(
        estimate_trips(trips, history, model), folder, "trip_estimates", every, "status"
    )
