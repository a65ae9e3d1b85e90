"""Data quality queries for the fuel log."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.cleaning import clean_log
from fleetgauge.jobs.entry_table import (
    SOURCE_LINE_COLUMNS,
    merge_feed,
    init_entry_table,
)
from fleetgauge.operators import auditing, cleaning, synthetic
from fleetgauge.sources.tables import get_output_folder, read_feed, read_log, read_table


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the raw log."""
    return cleaning.null_profile(read_log(spark, data_dir))


def clean_fuel_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the log with incomplete, duplicate and implausible entries removed."""
    return clean_log(read_log(spark, data_dir), get_output_folder(spark, data_dir))


def cleaning_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per city, the rows dropped by each cleaning step and their total fuel cost."""
    return cleaning.cleaning_losses(read_log(spark, data_dir))


def duplicate_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that duplicate an earlier fuel claim."""
    return auditing.find_duplicate_claims(read_log(spark, data_dir))


def audit_entry_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate entries against the city, price and mileage reference tables, and check cost against quantity * price."""
    reference_tables = (
        read_table(spark, data_dir, name)
        for name in ("city_states", "price_bands", "mileage_bands")
    )
    return auditing.find_rule_violations(read_log(spark, data_dir), *reference_tables)


def merge_feed_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new and corrected entries into the stored entry table, and return the table."""
    table = init_entry_table(
        read_log(spark, data_dir), get_output_folder(spark, data_dir)
    )
    merge_feed(table, read_feed(spark, data_dir))
    return table.read().drop("sent_at", *SOURCE_LINE_COLUMNS)


def inject_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject labelled synthetic fraud into 5% of the log, to test a detector or an audit on known cases."""
    return synthetic.inject_anomalies(read_log(spark, data_dir))


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inject duplicate claims, each tagged with its source entry, to test duplicate detection on known cases."""
    return synthetic.inject_duplicates(read_log(spark, data_dir))
