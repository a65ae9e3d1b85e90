import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs.booking import load_log
from fleetgauge.operators.uploads import parse_uploads
from fleetgauge.plans import lookups
from fleetgauge.plans.staging import create_small_dataframe
from fleetgauge.schema import ENTRY_FIELDS, ENTRY_SCHEMA, InputError
from fleetgauge.sources.entry_csv import parse_files, read_entry_csv, write_entry_csv
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.keyed_table import KeyedTable
from fleetgauge.sources.outputs import MissingOutputError, VersionedOutput
from fleetgauge.sources.reports import export_report, read_report, write_report
from fleetgauge.sources.tables import (
    OUTPUT_FOLDER_SETTING,
    get_output_folder,
    read_uploads,
)
from fleetgauge.sources.text_files import read_lines
from fleetgauge.sources.upload_files import extract_upload_id, write_upload_files
from tests import odd_tables
from tests.odd_tables import HEADER, make_csv_line, write_parquet
from tests.support import assert_same_rows, day, entries, make_entry, read_csv_report

EDGE_CASE_TEXTS = [
    None,
    "",
    " padded ",
    'a, "b"',
    "#",
    "back\\",
    "two\nlines",
    "cr\r\nlf",
    "NA",
    "null",
    "झेल्वारा",
]


def test_report_and_export_round_trip(spark, tmp_path):
    schema = "text string, number bigint, amount double, date date"
    rows = [
        (text, n, n and 1e-9 / n, n and day("2024-02-29"))
        for n, text in zip([None, *range(1, 99)], EDGE_CASE_TEXTS)
    ]
    write_report(create_small_dataframe(spark, rows, schema), f"{tmp_path}/report")
    export_report(spark, f"{tmp_path}/report", f"{tmp_path}/export", [F.col("number")])
    for name in ("report", "export"):
        assert set(
            map(tuple, read_report(spark, f"{tmp_path}/{name}", schema).collect())
        ) == set(rows)


@pytest.mark.usefixtures("many_partitions")
def test_multi_file_report_preserves_order_and_resolves_columns_by_name(spark, folder):
    write_report(
        spark.range(500).withColumn("twice", F.col("id") * 2), folder, [F.desc("id")]
    )
    assert len(list(Path(folder).glob("part-*"))) > 1
    assert read_csv_report(folder).id.tolist() == list(range(499, -1, -1))
    schema = "twice int, absent string, id int"
    assert (998, None, 499) in map(
        tuple, read_report(spark, folder, schema, optional=["absent"]).collect()
    )
    with pytest.raises(InputError, match="absent"):
        read_report(spark, folder, schema)


def test_empty_report_round_trips(spark, folder):
    write_report(spark.range(0), folder, ["id"])
    assert read_report(spark, folder, "id bigint").collect() == []


def test_only_published_version_replaces_previous_version(spark, folder):
    output = VersionedOutput(spark, folder, "report")
    with pytest.raises(MissingOutputError, match="report"):
        output.require()
    output.draft().publish(run=1)
    spark.range(3).write.parquet(output.draft() / "rows")
    assert output.require().facts == {"run": 1}
    output.draft().publish(run=3, since=day("2024-01-01"))
    assert [version.facts for version in output.editions()] == [
        {"run": 3, "since": "2024-01-01"},
        {"run": 1},
    ]


def test_output_detects_other_writers_without_relisting_versions(
    spark, folder, monkeypatch
):
    first = VersionedOutput(spark, folder, "report")
    second = VersionedOutput(spark, folder, "report")
    first.draft().publish(run=1)
    assert first.require().facts == second.require().facts == {"run": 1}
    monkeypatch.delattr(Folder, "names")
    for run, (writer, reader) in enumerate([(first, second), (second, first)] * 2):
        writer.draft().publish(run=run)
        assert reader.require().facts == {"run": run}


def test_output_folder_changes_when_log_is_modified(spark, tmp_path):
    write_parquet(tmp_path / "fuel_log.parquet", ENTRY_SCHEMA, [make_entry(1)])
    original_folder = get_output_folder(spark, str(tmp_path))
    assert get_output_folder(spark, str(tmp_path)) == original_folder
    os.utime(tmp_path / "fuel_log.parquet", (0, 0))
    assert get_output_folder(spark, str(tmp_path)) != original_folder
    spark.conf.set(OUTPUT_FOLDER_SETTING, "/kept")
    try:
        assert get_output_folder(spark, str(tmp_path)).startswith("/kept/")
    finally:
        spark.conf.unset(OUTPUT_FOLDER_SETTING)


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_sparse_upserts_have_low_write_amplification(
    spark, folder, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    table = KeyedTable(VersionedOutput(spark, folder, "table"), ["id"])
    expected = dict.fromkeys(range(1000), "old")
    table.create(
        spark.range(0, 1000, numPartitions=10).withColumn("value", F.lit("old"))
    )

    def upsert_and_verify(ids, value):
        expected.update(dict.fromkeys(ids, value))
        metadata = table.upsert(
            create_small_dataframe(
                spark, [(value, key) for key in ids], "value string, id bigint"
            )
        ).facts
        assert_same_rows(table.read(), expected.items())
        return metadata["written_rows"], len(metadata["folders"])

    assert upsert_and_verify(range(5, 2000, 100), "first") == (20, 2)
    assert upsert_and_verify([5, 6], None) == (2, 3)
    assert upsert_and_verify([], "nothing") == (0, 4)
    assert upsert_and_verify([6, 105], "third") == (3, 3)
    assert upsert_and_verify(range(500), "most") == (len(expected), 1)


def test_parse_uploads_assigns_first_matching_rejection_reason(spark, odd_dir):
    parsed_rows = parse_uploads(*read_uploads(spark, odd_dir)).collect()
    rows_by_line = {row.line_text: row for row in parsed_rows if row.upload_id == 1}
    valid_rows = [
        rows_by_line[make_csv_line("1", cost=text)] for text in odd_tables.VALID_NUMBERS
    ]
    assert [row.total_fuel_cost_inr for row in valid_rows] == [
        1.5,
        2.0,
        1000.0,
        -0.5,
        5.0,
        7.0,
        0.01,
        *[None] * 5,
    ]
    assert {row.reason for row in valid_rows} == {None}
    assert {
        rows_by_line[make_csv_line("1", cost=text)].reason
        for text in odd_tables.INVALID_NUMBERS
    } == {"bad_number"}
    assert {
        rows_by_line[make_csv_line("yes", date=text, km="x")].reason
        for text in odd_tables.INVALID_DATES
    } == {"bad_date"}
    assert {
        rows_by_line[make_csv_line("0", department=text)].reason
        for text in odd_tables.INVALID_QUOTING
    } == {"bad_shape"}
    assert rows_by_line[make_csv_line("1.0")].reason == "bad_label"
    departments = [
        rows_by_line[make_csv_line("0", department=text)].department
        for text in odd_tables.VALID_TEXTS
    ]
    assert departments == [
        'a, "b"',
        " padded ",
        None,
        '"',
        "#note",
        "back\\slash",
        'x,"' * 20_000,
    ]
    assert {row.upload_id for row in parsed_rows if row.reason == "bad_header"} == {
        4,
        5,
        6,
        8,
        9,
        10,
        99,
    }


def test_large_upload_split_across_files_parses_same_as_original(
    spark, odd_dir, folder
):
    uploads_df, lines_df = read_uploads(spark, odd_dir)
    file_counts = [
        write_upload_files(uploads_df, lines_df, folder, lines_per_file=20)
        for _ in range(2)
    ]
    assert file_counts == [len(list(Path(folder).glob("*/*")))] * 2
    assert len(list(Path(folder).glob("*/upload_id=1_*"))) > 2
    parsed = parse_files(read_lines(spark.read, folder))
    actual_df = parsed.lines.withColumn(
        "upload_id", extract_upload_id(F.col("file_path"))
    )
    columns = ["upload_id", "line_text", "reason", *ENTRY_FIELDS]
    assert_same_rows(
        actual_df.select(*columns), parse_uploads(uploads_df, lines_df).select(*columns)
    )


def test_large_multiline_value_round_trips(spark, folder):
    notes = ["before", 'a "note",\r\n\n' * 35_000, "after"]
    write_entry_csv(
        entries(
            spark, *(make_entry(n, department=note) for n, note in enumerate(notes))
        ),
        folder,
    )
    assert [
        row.department
        for row in read_entry_csv(spark, folder).orderBy("entry_id").collect()
    ] == notes


def test_entries_between_unmatched_quotes_are_preserved(spark, tmp_path):
    # The malformed quoting is synthetic test data.
    short_span = ['5" pipe', "kept", '3" pipe']
    long_span = ['"open', *['"kept"'] * 10_001, 'pipe 3"']
    path = tmp_path / "fuel.csv"
    path.write_text(
        "\n".join(
            [
                HEADER,
                *(make_csv_line(department=text) for text in short_span + long_span),
            ]
        )
    )
    loaded_df = read_entry_csv(spark, str(path), skip_bad_lines=True)
    assert loaded_df.groupBy("department").count().collect() == [("kept", 10_002)]


def test_csv_split_across_partitions_preserves_header_and_order(spark, tmp_path):
    path = tmp_path / "fuel.csv"
    path.write_text(
        "\r\n".join(
            [
                "\ufeff" + HEADER,
                *(make_csv_line(km=str(entry_id)) for entry_id in range(1, 1001)),
            ]
        )
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        loaded_df = read_entry_csv(spark, str(path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(loaded_df.inputFiles()) > 5
    assert_same_rows(
        loaded_df,
        [make_entry(entry_id, km=float(entry_id))[:-1] for entry_id in range(1, 1001)],
    )


def test_entries_round_trip_through_csv(spark, folder):
    edge_case_rows = (
        make_entry(entry_id, city=text, route=text)
        for entry_id, text in enumerate([*EDGE_CASE_TEXTS, '"\n\n"\r'], 4)
    )
    base_rows = (
        make_entry(1, city='Port, "East" '),
        make_entry(2, label=None, date=None, km=1e-7),
        make_entry(3, label=1),
    )
    log_df = entries(spark, *base_rows, *edge_case_rows)
    write_entry_csv(log_df, folder)
    assert read_csv_report(folder).columns.tolist() == [
        *odd_tables.CSV_COLUMN_NAMES,
        "Is_Fraud",
    ]
    assert [row[1:] for row in sorted(read_entry_csv(spark, folder).collect())] == [
        row[1:] for row in log_df.collect()
    ]


def test_load_log_preserves_order_when_partition_starts_inside_quoted_field(
    spark, tmp_path, folder
):
    (tmp_path / "log").mkdir()
    note = 'a, "b"\n\n2024-01-01,\r\n' * 20
    entry_ids = range(1, 61)
    department = '"' + note.replace('"', '""') + '"'
    field_overrides = {
        "date": "2024-01-15 23:30:00",
        "cost": "inf",
        "city": "NA",
        "department": department,
    }
    lines = [make_csv_line("1.0", km=str(n), **field_overrides) for n in entry_ids]
    (tmp_path / "log" / "a.csv").write_text(
        "\r\n".join([f"{HEADER},Is_Fraud", *lines, ""])
    )
    (tmp_path / "log" / "b.csv").write_text(
        "\n".join(",".join(line.split(",")[::-1]) for line in (HEADER, make_csv_line()))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    try:
        loaded_df = load_log(spark, f"{tmp_path}/log", folder)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        make_entry(n, label=1, km=float(n), cost=None, city=None, department=note)
        for n in entry_ids
    ]
    assert_same_rows(loaded_df, [*expected, make_entry(61, label=None)])


def test_malformed_csv_raises_with_location_unless_skipped(spark, tmp_path):
    # Both files are intentionally malformed.
    (tmp_path / "lines.csv").write_text(
        "\n".join([HEADER, make_csv_line(), make_csv_line(km="far"), make_csv_line()])
    )
    (tmp_path / "header.csv").write_text(HEADER.replace("City,State,", ""))
    with pytest.raises(InputError, match="line 3 of .*lines.csv: bad_number"):
        read_entry_csv(spark, f"{tmp_path}/lines.csv")
    assert (
        read_entry_csv(spark, f"{tmp_path}/lines.csv", skip_bad_lines=True).count() == 2
    )
    with pytest.raises(InputError, match="City,State"):
        read_entry_csv(spark, f"{tmp_path}/header.csv")
