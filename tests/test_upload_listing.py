from pathlib import Path

from fleetgauge.queries import streams, uploads
from fleetgauge.sources.text_files import read_lines
from fleetgauge.streaming import uploads as upload_stream


def record_file_listings_on_open(query, spark, data_dir, monkeypatch) -> list[int]:
    file_counts = []

    def read_lines_spy(reader, inbox):
        file_counts.append(len(list(Path(inbox).rglob("*.csv"))))
        return read_lines(reader, inbox)

    monkeypatch.setattr(upload_stream, "read_lines", read_lines_spy)
    assert not query(spark, data_dir).isEmpty()
    return file_counts


def test_ingestion_opens_inbox_before_files_are_written(spark, odd_dir, monkeypatch):
    assert record_file_listings_on_open(
        uploads.ingest_fuel_uploads, spark, odd_dir, monkeypatch
    ) == [0]


def test_streaming_opens_inbox_before_files_are_written(spark, odd_dir, monkeypatch):
    assert record_file_listings_on_open(
        streams.stream_ingest_uploads, spark, odd_dir, monkeypatch
    ) == [0]
