import random

import pytest

from fleetgauge.jobs.booking import load_log
from fleetgauge.plans import numbering
from fleetgauge.plans.staging import checkpointed
from fleetgauge.sources import text_files
from fleetgauge.sources.text_files import read_records
from tests.odd_tables import HEADER, make_csv_line
from tests.support import assert_same_rows


@pytest.mark.parametrize("lines_per_slice", [1, 3, 1000])
def test_records_are_independent_of_slice_boundaries(
    spark, tmp_path, monkeypatch, lines_per_slice
):
    monkeypatch.setattr(text_files, "LINES_PER_SLICE", lines_per_slice)
    # The malformed quoting is intentional.
    record_groups = [
        ["a,b"],
        [""],
        ['"a",b'],
        ['a,"b\nc"'],
        ['"\n\n""x""\r\n\n",y'],
        ['5" pipe', "kept", '3" pipe'],
    ]
    record_groups.append(['"open', '"kept"', 'pipe 3"'])
    expected = []
    for file_name, trailing_records in (
        ("a.csv", []),
        ("b.csv", ['"never closed', "x", "y", "z"]),
        ("c.csv", ['"last\nline"']),
    ):
        records = [
            text
            for group in random.Random(file_name).choices(record_groups, k=40)
            for text in group
        ] + trailing_records
        (tmp_path / file_name).write_text("".join(f"{text}\r\n" for text in records))
        line_no = 1
        for text in records:
            expected.append((file_name, line_no, text))
            line_no += 1 + text.count("\n")
    actual_df = read_records(spark, str(tmp_path))
    assert_same_rows(
        actual_df.selectExpr("right(file_path, 5)", "line_no", "line_text"), expected
    )


def test_load_log_assigns_ids_without_checkpointing_all_lines(
    spark, tmp_path, folder, monkeypatch
):
    checkpointed_dfs = []

    def checkpoint_spy(df):
        checkpointed_dfs.append(checkpointed(df))
        return checkpointed_dfs[-1]

    for module in (text_files, numbering):
        monkeypatch.setattr(module, "checkpointed", checkpoint_spy)
    monkeypatch.setattr(text_files, "LINES_PER_SLICE", 100)
    lines = [
        make_csv_line(km=str(n), department='"two\nlines"') + ",x\n"
        for n in range(1, 301)
    ]
    (tmp_path / "log.csv").write_text(
        "\n".join([HEADER + ',"further\nremarks"', *lines])
    )
    loaded_df = load_log(spark, f"{tmp_path}/log.csv", folder).select(
        "entry_id", "distance_km", "department"
    )
    assert_same_rows(loaded_df, [(n, float(n), "two\nlines") for n in range(1, 301)])
    assert sum(df.count() for df in checkpointed_dfs) < 50


def test_entry_ids_are_contiguous_when_bad_lines_are_skipped(spark, tmp_path, folder):
    # The second entry is intentionally malformed.
    (tmp_path / "log.csv").write_text(
        "\n".join([HEADER, *(make_csv_line(km=km) for km in ("1", "far", "2"))])
    )
    loaded_df = load_log(spark, f"{tmp_path}/log.csv", folder, skip_bad_lines=True)
    assert_same_rows(loaded_df.select("entry_id", "distance_km"), [(1, 1.0), (2, 2.0)])
