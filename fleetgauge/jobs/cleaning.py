"""Publish the cleaned entry table."""

from pyspark.sql import DataFrame

from fleetgauge.operators.cleaning import clean_entries, null_profile
from fleetgauge.plans.staging import materialize_as_parquet
from fleetgauge.schema import DISTANCE, LITERS, MILEAGE, require_columns
from fleetgauge.sources.outputs import VersionedOutput

OUTPUT = "clean_entries"


def clean_log(entries: DataFrame, folder: str) -> DataFrame:
    """Write and return the cleaned entries, recording missing-value counts and row counts before and after."""
    require_columns(entries, ["entry_id", MILEAGE, DISTANCE, LITERS])
    profile = null_profile(entries).collect()
    draft = VersionedOutput(entries.sparkSession, folder, OUTPUT).draft()
    cleaned = materialize_as_parquet(
        clean_entries(entries, profile[0].total_rows), draft / "rows"
    )
    draft.publish(
        raw_rows=profile[0].total_rows,
        missing_values={row.column_name: row.missing_rows for row in profile},
        clean_rows=cleaned.count(),
    )
    return cleaned
