"""Queries that validate, ingest and export CSV files of fuel entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.jobs.booking import ingest_uploads
from fleetgauge.jobs.entry_table import init_entry_table
from fleetgauge.operators import uploads
from fleetgauge.operators.feed import VERSION_COLUMNS
from fleetgauge.sources.entry_csv import read_entry_csv, write_entry_csv
from fleetgauge.sources.outputs import VersionedOutput
from fleetgauge.sources.tables import (
    UPLOAD_TABLES,
    ensure_landing_folder,
    get_output_folder,
    read_feed,
    read_log,
    read_uploads,
    resumable_run,
)
from fleetgauge.sources.upload_files import write_upload_files
from fleetgauge.streaming.uploads import load_upload_stream, read_inbox_stream


def ingest_fuel_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the uploads to a landing folder and ingest them into a typed table, quarantining bad files and lines."""
    with resumable_run(spark, data_dir, "upload_load", *UPLOAD_TABLES) as folder:
        inbox = ensure_landing_folder(spark, folder)
        upload_stream = read_inbox_stream(spark, inbox)
        write_upload_files(*read_uploads(spark, data_dir), inbox)
        return (
            load_upload_stream(upload_stream, folder)
            .entries()
            .drop("file_path", "line_no")
        )


def validate_upload_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload's header against the entry schema and report any missing columns."""
    return uploads.validate_headers(*read_uploads(spark, data_dir))


def rejected_upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rejected lines to a quarantine table, each with a rejection reason for the depot that sent it."""
    rejected = uploads.parse_uploads(*read_uploads(spark, data_dir)).filter(
        F.isnotnull("reason")
    )
    quarantine = rejected.select(
        "line_id", "upload_id", "line_no", "reason", "line_text"
    )
    return VersionedOutput(
        spark, get_output_folder(spark, data_dir, UPLOAD_TABLES), "quarantine"
    ).publish_table(quarantine)


def upload_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each upload's KPIs directly from its raw CSV text."""
    return uploads.upload_kpis(*read_uploads(spark, data_dir))


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the uploads whose content duplicates an earlier upload."""
    return uploads.find_duplicate_uploads(*read_uploads(spark, data_dir))


def book_uploads_into_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the log, append the uploaded entries with ids not used by the log or feed, and return the table."""
    folder = get_output_folder(
        spark, data_dir, ("fuel_log", "fuel_feed", *UPLOAD_TABLES)
    )
    table = init_entry_table(read_log(spark, data_dir), folder)
    ingest_uploads(
        table, *read_uploads(spark, data_dir), reserved=read_feed(spark, data_dir)
    )
    return table.read().drop(*VERSION_COLUMNS)


def export_fuel_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log as standard CSV, which omits ids, and return the entries read back from the export."""
    draft = VersionedOutput(
        spark, get_output_folder(spark, data_dir), "downloads/log"
    ).draft()
    write_entry_csv(read_log(spark, data_dir), draft / "csv")
    return read_entry_csv(spark, draft.publish() / "csv").drop("entry_id")
