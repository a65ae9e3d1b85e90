"""Validate the CSV files uploaded by depots.

`uploads` has one row per file (upload_id, uploaded_at, header_line) and `lines` has one row per non-header line
(line_id, upload_id, line_no, line_text). No operator collects a whole file's lines into a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.csv_text import is_blank
from fleetgauge.operators.kpis import fleet_kpis
from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.numbering import with_row_number
from fleetgauge.plans.staging import checkpointed
from fleetgauge.sources.entry_csv import LAYOUT_COLUMNS, parse_lines, with_header_layout


def parse_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Parse each line using its upload's header. Lines with no matching upload are treated as having a bad header."""
    layout_lookup = Lookup.compute(
        with_header_layout(uploads).select("upload_id", *LAYOUT_COLUMNS)
    )
    return parse_lines(layout_lookup.join(lines, ["upload_id"], "line_id"))


def validate_headers(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Report header validity, missing and extra columns, and the non-blank line count for each upload."""
    counts_df = (
        lines.filter(~is_blank(F.col("line_text")))
        .groupBy("upload_id")
        .agg(F.count("*").alias("data_lines"))
    )
    validation_df = with_header_layout(uploads).select(
        "upload_id", "is_valid", "has_label", "missing_columns", "other_columns"
    )
    return validation_df.join(counts_df, "upload_id", "left").fillna(0, "data_lines")


def upload_kpis(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute KPIs over each upload's valid lines. The fraud count is null for uploads without a label column."""
    kpis = fleet_kpis(
        parse_uploads(uploads, lines).filter(F.isnull("reason")),
        by=["upload_id", "has_label"],
    )
    fraud_labels = F.when(F.col("has_label"), F.col("fraud_labels")).alias(
        "fraud_labels"
    )
    return kpis.select(*kpis.drop("has_label", "fraud_labels").columns, fraud_labels)


def find_duplicate_uploads(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return uploads whose header and lines match an earlier upload, along with the original's id."""
    digests = _line_digests(lines)
    checksum = F.unhex(
        F.sha2(
            F.to_json(F.struct("header_line", *digests.drop("upload_id").columns)), 256
        )
    )
    checksums_df = checkpointed(
        uploads.join(digests, "upload_id").select(
            "upload_id", "uploaded_at", "line_count", checksum.alias("content")
        )
    )
    earliest_upload_id = F.min_by("upload_id", F.struct("uploaded_at", "upload_id"))
    original_lookup = Lookup.compute(
        checksums_df.groupBy("content")
        .agg(
            earliest_upload_id.alias("original_upload_id"),
            F.count("*").alias("uploads"),
        )
        .filter("uploads > 1")
    )
    return (
        original_lookup.join(checksums_df, ["content"], "upload_id", "inner")
        .filter("upload_id != original_upload_id")
        .select("upload_id", "original_upload_id", "line_count")
    )


def _line_digests(lines: DataFrame) -> DataFrame:
    """Compute each upload's line count and an order-sensitive 180-bit digest of its lines.

    Each line is hashed with its position in the file, so the hashes can be XORed in any order and
    across any number of tasks.
    """
    hashed_df = lines.select(
        "upload_id",
        "line_no",
        "line_id",
        F.unhex(F.sha2("line_text", 256)).alias("text_hash"),
    )
    numbered_df = with_row_number(
        hashed_df, "place", ["line_no", "line_id"], within=["upload_id"]
    )
    hash_chunks = (
        F.conv(F.substring("line_hash", start, 15), 16, 10).cast("bigint")
        for start in (1, 16, 31)
    )
    return (
        numbered_df.withColumn(
            "line_hash", F.expr("sha2(text_hash || binary(string(place)), 256)")
        )
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("line_count"),
            F.array(*map(F.bit_xor, hash_chunks)).alias("digest"),
        )
    )
