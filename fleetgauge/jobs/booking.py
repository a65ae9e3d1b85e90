"""Ingest CSV entries into the tables used by models and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs.entry_table import SOURCE_LINE_COLUMNS
from fleetgauge.operators.uploads import parse_uploads, find_duplicate_uploads
from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.numbering import with_row_number
from fleetgauge.plans.staging import new_scratch_path, materialize_as_parquet
from fleetgauge.schema import ENTRY_FIELDS, LABEL
from fleetgauge.sources.entry_csv import read_entry_csv, with_header_layout
from fleetgauge.sources.keyed_table import KeyedTable
from fleetgauge.sources.outputs import Edition, VersionedOutput

LOG_OUTPUT = "loaded_log"
BOOKING_OUTPUT = "upload_bookings"


def load_log(
    spark: SparkSession, path: str, folder: str, skip_bad_lines: bool = False
) -> DataFrame:
    """Publish a CSV log as a typed table, with a sequential `entry_id` starting at 1 in file and record order."""
    return VersionedOutput(spark, folder, LOG_OUTPUT).publish_table(
        read_entry_csv(spark, path, skip_bad_lines, gapless=True)
    )


def ingest_uploads(
    table: KeyedTable,
    uploads: DataFrame,
    lines: DataFrame,
    reserved: DataFrame | None = None,
) -> Edition:
    """Insert valid upload lines into the entry table, deduplicating files by content.

    New ids start after the maximum `entry_id` in the table and `reserved`, in upload and line order. Each entry
    records its source line, so the table itself tracks what has been ingested and the job is safe to interrupt or
    rerun. The returned edition contains the `rejected_files`, `rejected_lines` and `skipped_repeats` tables.
    """
    spark = uploads.sparkSession
    entries = table.read()
    report = VersionedOutput(spark, table.output.folder, BOOKING_OUTPUT).draft()
    duplicates = materialize_as_parquet(
        find_duplicate_uploads(uploads, lines), report / "skipped_repeats"
    )
    rejected_files = with_header_layout(uploads).filter("NOT is_valid")
    rejected_files = rejected_files.select(
        "upload_id", F.lit("bad_header").alias("reason"), "missing_columns"
    )
    rejected_files.write.parquet(report / "rejected_files")

    is_rejected = F.isnotnull("reason")
    parsed = parse_uploads(uploads, lines).withColumn(
        "line_text", F.when(is_rejected, F.col("line_text"))
    )
    parsed = materialize_as_parquet(parsed, new_scratch_path(spark, "parsed-uploads"))
    rejected_lines = parsed.filter(is_rejected).select(
        "line_id", *SOURCE_LINE_COLUMNS, "reason", "line_text"
    )
    rejected_lines.write.parquet(report / "rejected_lines")

    pending_uploads = Lookup.compute(_get_pending_uploads(uploads, duplicates, entries))
    valid_lines = parsed.filter(~is_rejected).select(
        "line_id", *SOURCE_LINE_COLUMNS, *ENTRY_FIELDS, LABEL
    )
    sort_columns = ["uploaded_at", *SOURCE_LINE_COLUMNS, "line_id"]
    numbered = with_row_number(
        pending_uploads.join(valid_lines, ["upload_id"], "line_id", "inner"),
        "place",
        sort_columns,
    )

    used_ids = (
        entries
        if reserved is None
        else entries.select("entry_id").union(reserved.select("entry_id"))
    )
    max_entry_id = used_ids.agg(F.max("entry_id")).first()[0] or 0
    new_entries = numbered.withColumn("entry_id", F.col("place") + max_entry_id)
    table.upsert(entries.limit(0).unionByName(new_entries, allowMissingColumns=True))
    return report.publish(
        booked_entries=new_entries.count(), skipped_repeats=duplicates.count()
    )


def _get_pending_uploads(
    uploads: DataFrame, duplicates: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return non-duplicate uploads that have not been ingested under their own id or a duplicate's id."""
    ingested_ids = entries.select("upload_id").dropna().distinct()
    ingested_via_duplicate = duplicates.join(
        ingested_ids, "upload_id", "left_semi"
    ).select("original_upload_id")
    excluded_ids = ingested_ids.union(duplicates.select("upload_id")).union(
        ingested_via_duplicate
    )
    return uploads.join(excluded_ids, "upload_id", "left_anti").select(
        "upload_id", "uploaded_at"
    )
