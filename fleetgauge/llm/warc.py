"""Spark source and sink for WARC web archives. Each task streams whole `.warc.gz` files, one record at a time."""

import datetime
import io
import itertools
import string
import urllib.parse
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.llm.output_folders import create_output_folder
from fleetgauge.llm.selections import join_sparse
from fleetgauge.llm.task_files import partition_file_name, open_input_file, writing
from fleetgauge.llm.texts import ensure_min_partitions, text_blocks, sanitize_text
from fleetgauge.llm.warc_records import (
    CorruptArchiveError,
    Record,
    compress_record,
    labelled_digest,
    read_records,
)
from fleetgauge.plans.lookups import Lookup
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.outputs import Edition

SUFFIX = ".warc.gz"
# The profile that the WARC standard defines for a revisit with an unchanged payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_URN = "urn:fleetgauge:page:"
BATCH_BYTES = 4 * 2**20
RECORD_OVERHEAD_BYTES = 1024
RECORD_SCHEMA = (
    "path string, offset long, headers map<string, string>, http_headers string, payload binary, "
    "payload_digest string, damage string"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime.datetime | None = None,
    compression_level: int = 4,
) -> Edition:
    """Write `pages` (`page_id`, `url`, `html`) to a new `folder`, one record per row and one file per partition.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is stored as a
    response record, and its duplicates as revisit records that refer to it. Only digests are shuffled to find them.

    Null html becomes an empty payload, and a null url becomes `about:blank`. Duplicate rows produce duplicate
    records, and a page with a null id is always a response. Other columns are ignored. An empty DataFrame
    produces no WARC files.
    """
    df = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        sanitize_text("html").alias("text"),
    )
    can_deduplicate = (F.octet_length("text") >= min_revisit_bytes) & F.col(
        "page_id"
    ).isNotNull()
    # Deduplicate on SHA-256, because the SHA-1 digest used by WARC is vulnerable to collision attacks.
    df = ensure_min_partitions(df).withColumn(
        "content", F.when(can_deduplicate, F.unhex(F.sha2("text", 256)))
    )
    responses = Lookup.compute(
        df.groupBy("content")
        .agg(F.max("page_id").alias("response_id"), F.count("content").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    folder_uri = create_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.datetime.now())
        .astimezone(datetime.UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, n_records = text_blocks(batches), 0
        if (first_block := next(blocks, None)) is None:
            return
        with writing(folder_uri, partition_file_name(SUFFIX)) as stream:
            for block in itertools.chain([first_block], blocks):
                stream.write(
                    b"".join(
                        _build_page_record(page, date, compression_level)
                        for page in block.to_pylist()
                    )
                )
                n_records += len(block)
        yield pa.record_batch({"records": [n_records]})

    joined = join_sparse(df, responses, ["content"], "page_id").drop("content")
    n_files, n_records = (
        joined.mapInArrow(write_partition, "records long")
        .agg(F.count("*"), F.sum("records"))
        .first()
    )
    return Edition(pages.sparkSession, folder).publish(
        files=n_files, records=n_records or 0
    )


def read_warc(
    spark: SparkSession, folder: str, report_damage: bool = False
) -> DataFrame:
    """Recursively read the `.warc.gz` files in `folder`, including third-party archives, as one row per record.

    Returns the `RECORD_SCHEMA` columns, plus `record_type`, `record_id`, `url` and `refers_to` from the headers.
    `payload_digest` is hex-encoded. A revisit record has an empty payload and the original payload's digest.

    Declared digests are verified. A corrupt record fails the job unless `report_damage` is set, in which case
    the error is reported in the row's `damage` column and reading resumes at the next gzip member.
    """
    paths = (
        Folder(spark, folder)
        .files()
        .where(F.col("path").endswith(SUFFIX))
        .select("path")
    )
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with open_input_file(path) as file:
                for record in read_records(io.BufferedReader(file, BATCH_BYTES)):
                    if record.damage and not report_damage:
                        raise CorruptArchiveError(
                            f"{path}, offset {record.offset}: {record.damage}"
                        )
                    rows.append(_record_to_row(path, record))
                    buffered_bytes += len(record.payload or b"") + RECORD_OVERHEAD_BYTES
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    records = paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_partition, RECORD_SCHEMA
    )
    fields = {
        "record_type": "type",
        "record_id": "record-id",
        "url": "target-uri",
        "refers_to": "refers-to",
    }
    return records.withColumns(
        {name: F.col("headers")[f"warc-{field}"] for name, field in fields.items()}
    )


def parse_page_id(record_id_column: str) -> Column:
    """Extract the page id from a record id generated by `write_warc`. Returns null for other record ids."""
    return F.regexp_extract(record_id_column, rf"^<{PAGE_URN}(-?\d+):", 1).try_cast(
        "long"
    )


def full_payload_bytes() -> Column:
    """Return the payload size in bytes, using the HTTP Content-Length header for revisit records."""
    content_length = F.regexp_extract(
        "http_headers", r"(?im)^content-length:\s*(\d+)", 1
    ).try_cast("long")
    return F.when(F.col("record_type") == "revisit", content_length).otherwise(
        F.octet_length("payload")
    )


def _build_page_record(page: dict, date: str, compression_level: int) -> bytes:
    payload = page["text"].encode()
    http_head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{PAGE_URN}{page['page_id']}:{date}>",
        "WARC-Date": date,
        "WARC-Target-URI": urllib.parse.quote(
            page["url"] or "about:blank", safe=string.punctuation
        ),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if page["response_id"] in (None, page["page_id"]):
        return compress_record(headers, http_head.encode() + payload, compression_level)
    headers |= {
        "WARC-Type": "revisit",
        "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": f"<{PAGE_URN}{page['response_id']}:{date}>",
    }
    return compress_record(headers, http_head.encode(), compression_level)


def _record_to_row(path: str, record: Record) -> dict:
    http_headers = (
        None if record.http_headers is None else record.http_headers.decode("latin-1")
    )
    return vars(record) | {"path": path, "http_headers": http_headers}
