"""Resolve late, duplicate and out-of-order feed messages into entry versions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Versions are ordered by send time, with the message id breaking ties within the same second.
VERSION_COLUMNS = ("sent_at", "message_id")


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Return the latest message per entry. Map-side aggregation collapses resent messages before the shuffle."""
    latest = F.max_by(
        F.struct(*messages.drop("entry_id").columns), F.struct(*VERSION_COLUMNS)
    )
    return (
        messages.groupBy("entry_id")
        .agg(latest.alias("latest"))
        .select("entry_id", "latest.*")
    )


def filter_newer_versions(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the rows of `incoming_df` that are new entries or newer than their version in `existing_df`.

    Both inputs must have one row per entry. An existing row without a version is treated as older than any
    message. Columns found only in `existing_df`, such as the audit label, are carried over.
    """
    preserved_columns = [
        name for name in existing_df.columns if name not in incoming_df.columns
    ]
    existing_versions = existing_df.select(
        "entry_id", F.struct(*VERSION_COLUMNS).alias("held_version"), *preserved_columns
    )
    is_newer = F.isnull("held_version.sent_at") | (
        F.struct(*VERSION_COLUMNS) > F.col("held_version")
    )
    return (
        incoming_df.join(existing_versions, "entry_id", "left")
        .filter(is_newer)
        .drop("held_version")
    )
