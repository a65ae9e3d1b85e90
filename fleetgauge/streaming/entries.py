"""Streaming jobs that maintain entry tables."""

from pyspark.sql import DataFrame

from fleetgauge.jobs.entry_table import get_entry_table, merge_feed
from fleetgauge.operators.cleaning import (
    drop_incomplete,
    filter_plausible,
    value_columns,
)
from fleetgauge.plans.copies import (
    FINGERPRINT_COLUMNS,
    deduplicate_by_keys,
    fingerprint,
)
from fleetgauge.streaming.runner import append_to_table, publish_batches


def clean_entries(
    entries: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Deduplicate complete, plausible entries by value and append them to a table without their IDs.

    The state store holds only the fingerprint of each emitted entry.
    """
    columns = value_columns(entries)
    valid_df = filter_plausible(drop_incomplete(entries)).select(*columns)
    deduped_df = deduplicate_by_keys(
        valid_df.withColumns(fingerprint(columns)), FINGERPRINT_COLUMNS
    ).select(*columns)
    return append_to_table(deduped_df, folder, "clean_entry_stream", every)


def upsert_entries(
    messages: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Upsert the latest version of each entry into the entry table. The table itself is the only state."""
    table = get_entry_table(messages.sparkSession, folder)
    publish_batches(
        messages,
        table.output,
        lambda batch, batch_id: merge_feed(table, batch, batch_id=batch_id),
        every,
    )
    return table.read()
