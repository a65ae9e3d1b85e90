"""Exactly-once ingestion of CSV files from a landing folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.plans.settings import default_settings
from fleetgauge.schema import ENTRY_FIELDS, LABEL, fields_to_ddl
from fleetgauge.sources.entry_csv import parse_files
from fleetgauge.sources.outputs import VersionedOutput
from fleetgauge.sources.text_files import read_lines
from fleetgauge.sources.upload_files import extract_upload_id
from fleetgauge.streaming.runner import (
    FILES_PER_BATCH,
    create_file_reader,
    publish_batches,
)

OUTPUT = "loaded_uploads"
# Each task reads hundreds of uploads, so block locations give no locality benefit and only inflate file listings.
_LISTING_SETTINGS = {"spark.sql.sources.ignoreDataLocality": "true"}


@dataclass(frozen=True)
class LoadedUploads:
    """The typed table and the quarantine. Each load commits to both in one edition, so they stay consistent."""

    output: VersionedOutput

    def entries(self) -> DataFrame:
        """Return the accepted lines as typed entries, with their upload ID, file path and line number."""
        return self._read(
            "lines/verdict=accepted",
            f"line_no bigint, {fields_to_ddl(*ENTRY_FIELDS, LABEL)}",
        )

    def rejected_lines(self) -> DataFrame:
        """Return the rejected non-blank lines, with their raw text and rejection reason."""
        return self._read(
            "lines/verdict=rejected", "line_no bigint, reason string, line_text string"
        )

    def rejected_files(self) -> DataFrame:
        """Return the files with an invalid header, along with their missing columns."""
        return self._read("rejected_files", "reason string, missing_columns string")

    def _read(self, subpath: str, columns: str) -> DataFrame:
        return self.output.read_all(
            subpath, f"upload_id bigint, file_path string, {columns}"
        )


def load_uploads(
    spark: SparkSession,
    inbox: str,
    folder: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> LoadedUploads:
    """Incrementally load new files under `inbox`, resolving each file's columns from its own header."""
    return load_upload_stream(
        read_inbox_stream(spark, inbox, files_per_batch), folder, every
    )


def read_inbox_stream(
    spark: SparkSession, inbox: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the lines of the files under `inbox`. Calling this before the files land avoids one full listing."""
    with default_settings(spark, _LISTING_SETTINGS):
        return read_lines(create_file_reader(spark, files_per_batch), inbox)


def load_upload_stream(
    stream: DataFrame, folder: str, every: str | None = None
) -> LoadedUploads:
    """Load uploads from a stream created by `read_inbox_stream`. See `load_uploads`."""
    output = VersionedOutput(stream.sparkSession, folder, OUTPUT)
    upload_id = extract_upload_id(F.col("file_path"))
    is_rejected = F.isnotnull("reason")
    audit_columns = {
        "upload_id": upload_id,
        "verdict": F.when(is_rejected, "rejected").otherwise("accepted"),
        "line_text": F.when(is_rejected, F.col("line_text")),
    }

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        files, lines = parse_files(batch)
        draft = output.draft()
        # A single write populates both the table and the quarantine, so each line is parsed only once.
        lines.withColumns(audit_columns).write.partitionBy("verdict").parquet(
            draft / "lines"
        )
        invalid_files = files.filter("NOT is_valid").withColumns(
            {"upload_id": upload_id, "reason": F.lit("bad_header")}
        )
        invalid_files.write.parquet(draft / "rejected_files")
        draft.publish(batch_id=batch_id)

    with default_settings(stream.sparkSession, _LISTING_SETTINGS):
        publish_batches(stream, output, load_batch, every)
    return LoadedUploads(output)
