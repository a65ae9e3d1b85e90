"""Queries that replay a table through a streaming job in several micro-batches and return its stored output.

If interrupted, each query resumes from its checkpoint on the next call.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import stable_sum
from fleetgauge.jobs.consumption import load_or_train_consumption_model
from fleetgauge.jobs.fraud import load_or_train_fraud_model
from fleetgauge.models.trips import TripHistory
from fleetgauge.schema import COST, ENTRY_FIELDS, LABEL
from fleetgauge.sources.tables import (
    UPLOAD_TABLES,
    ensure_landing_folder,
    get_output_folder,
    read_log,
    read_uploads,
    resumable_run,
    table_path,
)
from fleetgauge.sources.upload_files import count_upload_files, write_upload_files
from fleetgauge.streaming import aggregates, entries, scoring
from fleetgauge.streaming.runner import compute_files_per_batch, replay_as_stream
from fleetgauge.streaming.uploads import load_upload_stream, read_inbox_stream

NUM_MICRO_BATCHES = 3


def _replay_as_stream(
    spark: SparkSession, data_dir: str, table_name: str, folder: str
) -> DataFrame:
    return replay_as_stream(
        spark, table_path(data_dir, table_name), folder, NUM_MICRO_BATCHES
    )


def stream_ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads as a file stream from a landing folder, and summarize the stored entries per upload."""
    with resumable_run(spark, data_dir, "upload_stream", *UPLOAD_TABLES) as folder:
        inbox, (uploads, lines) = ensure_landing_folder(spark, folder), read_uploads(
            spark, data_dir
        )
        upload_stream = read_inbox_stream(
            spark,
            inbox,
            compute_files_per_batch(
                count_upload_files(uploads, lines), NUM_MICRO_BATCHES
            ),
        )
        write_upload_files(uploads, lines, inbox)
        loaded = load_upload_stream(upload_stream, folder).entries()
    return loaded.groupBy("upload_id").agg(
        F.count("*").alias("accepted_lines"),
        F.count(LABEL).alias("labelled_lines"),
        stable_sum(COST).alias(COST),
        F.max("entry_date").alias("last_date"),
    )


def stream_clean_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean entries as they arrive, deduplicating across all micro-batches."""
    with resumable_run(spark, data_dir, "cleaning_stream", "fuel_log") as folder:
        return entries.clean_entries(
            _replay_as_stream(spark, data_dir, "fuel_log", folder), folder
        )


def stream_upsert_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each entry, handling late, duplicate and out-of-order messages."""
    with resumable_run(spark, data_dir, "upsert_stream", "fuel_feed") as folder:
        table = entries.upsert_entries(
            _replay_as_stream(spark, data_dir, "fuel_feed", folder), folder
        )
    return table.select("entry_id", "message_id", *ENTRY_FIELDS)


def stream_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily cost series from the feed, tracking the late-arriving portion of each day."""
    with resumable_run(spark, data_dir, "daily_cost_stream", "fuel_feed") as folder:
        return aggregates.daily_cost(
            _replay_as_stream(spark, data_dir, "fuel_feed", folder), folder
        )


def stream_fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the KPIs per month and city as entries arrive."""
    with resumable_run(spark, data_dir, "kpi_stream", "fuel_log") as folder:
        return aggregates.fleet_kpis(
            _replay_as_stream(spark, data_dir, "fuel_log", folder), folder
        )


def stream_vehicle_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the vehicle totals and ranking as entries arrive."""
    with resumable_run(spark, data_dir, "ranking_stream", "fuel_log") as folder:
        return aggregates.vehicle_ranking(
            _replay_as_stream(spark, data_dir, "fuel_log", folder), folder
        )


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert for each anomalous message as it arrives, using the model saved for the log."""
    model = load_or_train_fraud_model(
        read_log(spark, data_dir), get_output_folder(spark, data_dir)
    )
    with resumable_run(
        spark, data_dir, "alert_stream", "fuel_log", "fuel_feed"
    ) as folder:
        return scoring.fraud_alerts(
            _replay_as_stream(spark, data_dir, "fuel_feed", folder), model, folder
        )


def stream_trip_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute estimates for trip requests as they arrive, using the model saved for the log."""
    log = read_log(spark, data_dir)
    history = TripHistory.of(log)
    model = load_or_train_consumption_model(log, get_output_folder(spark, data_dir))
    with resumable_run(
        spark, data_dir, "trip_stream", "fuel_log", "planned_trips"
    ) as folder:
        estimates = scoring.trip_estimates(
            _replay_as_stream(spark, data_dir, "planned_trips", folder),
            history,
            model,
            folder,
        )
    return estimates.filter("status = 'ok'").drop("status", "problems")
