"""Maintain the entry table by upserting changes from the feed."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.feed import (
    VERSION_COLUMNS,
    get_latest_versions,
    filter_newer_versions,
)
from fleetgauge.plans.staging import checkpointed
from fleetgauge.schema import ENTRY_FIELDS, require_columns
from fleetgauge.sources.keyed_table import KeyedTable
from fleetgauge.sources.outputs import VersionedOutput

SOURCE_LINE_COLUMNS = ("upload_id", "line_no")
# Lineage columns identify the source feed message or upload line. They are null for rows from the log.
_LINEAGE_COLUMN_TYPES = {
    "sent_at": "timestamp_ntz",
    "message_id": "bigint",
    "upload_id": "bigint",
    "line_no": "int",
}


def get_entry_table(
    spark: SparkSession, folder: str, name: str = "entries"
) -> KeyedTable:
    """Return the entry table, which has one row per entry, versioned by `sent_at` and `message_id`."""
    return KeyedTable(VersionedOutput(spark, folder, name), ["entry_id"])


def init_entry_table(entries: DataFrame, folder: str) -> KeyedTable:
    """Create the entry table from the log if it does not exist. Feed messages always supersede log rows."""
    require_columns(entries, ["entry_id", *ENTRY_FIELDS])
    table = get_entry_table(entries.sparkSession, folder)
    if not table.exists():
        table.create(
            entries.withColumns(
                {
                    name: F.lit(None).cast(data_type)
                    for name, data_type in _LINEAGE_COLUMN_TYPES.items()
                }
            )
        )
    return table


def get_pending_changes(
    table: KeyedTable, messages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to upsert from `messages` and the existing rows they would replace."""
    require_columns(messages, ["entry_id", *VERSION_COLUMNS])
    latest_versions = checkpointed(get_latest_versions(messages))
    if not table.exists():
        return latest_versions, latest_versions.limit(0)
    existing = table.matching(latest_versions)
    changes = checkpointed(filter_newer_versions(latest_versions, existing))
    return changes, existing.join(changes, "entry_id", "left_semi")


def merge_feed(table: KeyedTable, messages: DataFrame, **metadata: Any) -> None:
    """Upsert feed messages into the table, ignoring stale or previously merged messages."""
    changes, _ = get_pending_changes(table, messages)
    table.upsert(changes, **metadata)
