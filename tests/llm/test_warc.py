"""Tests for WARC reading and writing. The archives are synthetic, and some are intentionally corrupted."""

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from fleetgauge.llm import queries, queries_sql
from fleetgauge.llm.warc import full_payload_bytes, parse_page_id, read_warc, write_warc
from fleetgauge.llm.warc_records import compress_record, read_records
from fleetgauge.plans import lookups
from fleetgauge.plans.staging import create_small_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support import run_duckdb_sql

PAGE_SCHEMA = "page_id long, url string, html string"
VALID_RECORD = compress_record({"WARC-Type": "resource"}, b"sound", 6)


def make_gzip_member(block: bytes, *headers: str, length: object = None) -> bytes:
    lines = [
        "WARC/1.0",
        *headers,
        f"Content-Length: {len(block) if length is None else length}",
        "",
        "",
    ]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n")


def test_records_are_framed_by_content_length_for_any_payload():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.0\r\n",
        VALID_RECORD,
        random.Random(0).randbytes(300_000),
        b"z" * 5_000_000,
    ]
    members = [
        make_gzip_member(
            block, f"warc-block-digest: sha256:{hashlib.sha256(block).hexdigest()}"
        )
        for block in blocks
    ]
    records = list(read_records(io.BytesIO(b"".join(members))))
    assert [(record.payload, record.damage) for record in records] == [
        (block, None) for block in blocks
    ]
    assert [record.offset for record in records] == [
        sum(map(len, members[:count])) for count in range(5)
    ]
    (folded_header_record,) = read_records(
        io.BytesIO(make_gzip_member(b"", "X-Note: one", "\ttwo"))
    )
    assert folded_header_record.headers["x-note"] == "one two"


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (
            make_gzip_member(b"abc", "WARC-Block-Digest: sha1:" + "A" * 32),
            "warc-block-digest does not match",
        ),
        (
            make_gzip_member(b"abc", "WARC-Payload-Digest: sha1:" + "0" * 40),
            "warc-payload-digest does not match",
        ),
        (make_gzip_member(b"abc", "WARC-Block-Digest: rot13:nop"), "unknown algorithm"),
        (make_gzip_member(b"abc", length=2), "Content-Length"),
        (make_gzip_member(b"abc", length=10**15), "Content-Length"),
        (make_gzip_member(b"abc", length="many"), "Content-Length"),
        (make_gzip_member(b"abc")[:-8] + bytes(8), "incorrect data check"),
        (gzip.compress(b"<html>"), "WARC version"),
        (b"no gzip at all", "incorrect header check"),
    ],
)
def test_reports_corruption_and_resumes_at_next_record(damaged, reason):
    first, corrupt, last = read_records(
        io.BytesIO(VALID_RECORD + damaged + VALID_RECORD)
    )
    assert reason in corrupt.damage and corrupt.offset == len(VALID_RECORD)
    assert first.payload == last.payload == b"sound" and last.offset == len(
        VALID_RECORD + damaged
    )


def test_detects_truncated_file():
    assert [
        record.damage
        for record in read_records(io.BytesIO(VALID_RECORD + VALID_RECORD[:-3]))
    ] == [
        None,
        "the file ends inside a gzip member",
    ]


def test_archive_pages_matches_reference_sql(spark, small_dir):
    columns, rows = run_duckdb_sql(small_dir, queries_sql.ARCHIVED_PAGES)
    records_df = queries.archive_pages(spark, small_dir)
    assert records_df.columns == columns and sorted(records_df.collect()) == sorted(
        rows
    )


def test_edge_case_pages_round_trip_and_large_duplicates_become_revisits(spark, folder):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "<p>\r\n\r\n" * 500_000
    pages = [
        *((page_id, large_html) for page_id in (1, 3, 2, 2, None)),
        (4, small_html),
        (5, small_html),
        (6, None),
        (-7, ""),
        (8, huge_html),
    ]
    pages_df = create_small_dataframe(
        spark,
        [
            (page_id, page_id and "http://a.example/\r\nX: é", html)
            for page_id, html in pages
        ],
        PAGE_SCHEMA,
    )
    assert write_warc(with_conflicting_columns(pages_df), folder).facts[
        "records"
    ] == len(pages)

    records_df = read_warc(spark, folder)
    actual_df = records_df.select(
        parse_page_id("record_id"),
        full_payload_bytes(),
        "payload_digest",
        parse_page_id("refers_to"),
        "payload",
    )
    payloads = ((page_id, (html or "").encode()) for page_id, html in pages)
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *((3, b"") if page_id in (1, 2) else (None, payload)),
        )
        for page_id, payload in payloads
    ]
    assert sorted(map(tuple, actual_df.collect()), key=str) == sorted(expected, key=str)
    assert {row.url for row in records_df.select("url").collect()} == {
        "about:blank",
        "http://a.example/%0D%0AX:%20%C3%A9",
    }
    assert {
        gzip.decompress(file.read_bytes())[:10]
        for file in Path(folder).glob("*.warc.gz")
    } == {b"WARC/1.1\r\n"}


def test_corrupt_record_fails_job_unless_report_damage_is_set(spark, tmp_path):
    (tmp_path / "crawl 1%20.warc.gz").write_bytes(
        VALID_RECORD + make_gzip_member(b"abc", length=2)
    )
    with pytest.raises(PythonException, match="Content-Length"):
        read_warc(spark, str(tmp_path)).collect()
    valid, corrupt = read_warc(spark, str(tmp_path), report_damage=True).collect()
    assert valid.damage is None and "Content-Length" in corrupt.damage


def test_empty_dataframe_writes_empty_archive(spark, folder):
    assert write_warc(create_small_dataframe(spark, [], PAGE_SCHEMA), folder).facts == {
        "files": 0,
        "records": 0,
    }
    assert read_warc(spark, folder).collect() == []


def test_detects_revisits_when_digests_exceed_broadcast_threshold(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    rows = [
        (page_id, None, html)
        for page_id, html in enumerate(["twice", "once", "twice", None])
    ]
    write_warc(
        create_small_dataframe(spark, rows, PAGE_SCHEMA), folder, min_revisit_bytes=1
    )
    records_df = read_warc(spark, folder).select(
        parse_page_id("record_id"), parse_page_id("refers_to")
    )
    assert sorted(records_df.collect()) == [(0, 2), (1, None), (2, None), (3, None)]
