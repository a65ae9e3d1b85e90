"""Read and write entries as CSV files with the standard column names.

Each file's columns are resolved from its own header, each line is accepted or rejected with a reason, and large
files are read in parallel. Uploads are parsed strictly, one record per line. Logs are parsed leniently, to accept
the output of other tools.
"""

import functools
import logging
import operator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions import csv_text
from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.numbering import (
    POSITION,
    SHIFT,
    SLICE,
    partition_offsets,
    with_row_number,
)
from fleetgauge.plans.staging import (
    checkpointed,
    new_scratch_path,
    materialize_as_parquet,
)
from fleetgauge.schema import (
    ALL_FIELDS,
    CSV_NAMES,
    ENTRY_FIELDS,
    LABEL,
    LABEL_FIELD,
    MEASURES,
    REQUIRED_FIELDS,
    InputError,
)
from fleetgauge.sources.reports import write_csv
from fleetgauge.sources.text_files import (
    SEGMENT_COLUMN,
    number_lines,
    open_records,
    with_line_positions,
)

log = logging.getLogger(__name__)

# Header metadata required to parse a file's data lines.
LAYOUT_COLUMNS = ("is_valid", "has_label", "field_count", "field_positions")
# Each file's entry ids are offset by a multiple of this, so they can be assigned without a global sort.
IDS_PER_FILE = 10**12


def _with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, which prevents Spark from inlining it into downstream filters."""
    return df.withColumn(name, F.explode(F.array(value)))


def with_header_layout(files: DataFrame) -> DataFrame:
    """Replace `header_line` with its schema validation results and the position of each field."""
    required_headers = F.lit([field.csv_name for field in REQUIRED_FIELDS])
    known_headers = F.array_append(required_headers, LABEL_FIELD.csv_name)
    missing_headers = F.array_except(required_headers, "names")
    layout = {
        "is_valid": F.size(missing_headers) == 0,
        "has_label": F.array_contains("names", LABEL_FIELD.csv_name),
        "missing_columns": F.nullif(F.array_join(missing_headers, ","), F.lit("")),
        "other_columns": F.size(
            F.filter("names", lambda name: ~F.array_contains(known_headers, name))
        ),
        "field_count": F.size("names"),
        "field_positions": F.transform(
            known_headers, lambda name: F.array_position("names", name).cast("int") - 1
        ),
    }
    parsed_headers = _with_column_computed_once(
        files, "names", csv_text.header_names(F.col("header_line"))
    )
    return parsed_headers.withColumns(layout).drop("header_line", "names")


def parse_lines(
    lines: DataFrame, dialect: csv_text.Dialect = csv_text.STRICT
) -> DataFrame:
    """Add the typed entry fields and a rejection `reason` (null if valid) to lines joined with their header layout.

    Blank lines are dropped. Strings and numbers are processed as arrays, because per-field expressions make the
    generated code too large for the JVM to compile.
    """
    raw_columns = {
        field.name: F.expr(f"texts[{index}]") for index, field in enumerate(ALL_FIELDS)
    }

    def has_parse_error(*names: str) -> Column:
        """Check whether any field parsed to null despite having a raw value. Raw text is rechecked only for nulls."""
        errors = (
            F.isnull(name) & dialect.typed_text(raw_columns[name]).isNotNull()
            for name in names
        )
        return functools.reduce(operator.or_, errors)

    parsed = (
        lines.filter(~csv_text.is_blank(F.col("line_text")))
        .withColumn("fields", dialect.fields(F.col("line_text")))
        .withColumn(
            "texts",
            F.transform(
                "field_positions", lambda index: dialect.text(F.get("fields", index))
            ),
        )
        .withColumn(
            "numbers",
            F.transform(
                F.array(*(raw_columns[name] for name in MEASURES)),
                csv_text.parse_decimal,
            ),
        )
    )
    typed_columns = {
        **raw_columns,
        **{
            name: csv_text.null_if_infinite(F.expr(f"numbers[{index}]"))
            for index, name in enumerate(MEASURES)
        },
        "entry_date": dialect.date(raw_columns["entry_date"]),
        LABEL: dialect.label(raw_columns[LABEL]),
    }
    reason = (
        F.when(F.expr("is_valid IS NOT TRUE"), "bad_header")
        .when(F.expr("array_size(fields) IS DISTINCT FROM field_count"), "bad_shape")
        .when(has_parse_error("entry_date"), "bad_date")
        .when(has_parse_error(*MEASURES), "bad_number")
        .when(has_parse_error(LABEL), "bad_label")
    )
    return _with_column_computed_once(
        parsed.withColumns(typed_columns), "reason", reason
    ).select(*lines.columns, *typed_columns, "reason")


class ParsedFiles(NamedTuple):
    files: DataFrame  # file_path, is_valid, has_label, missing_columns
    lines: DataFrame  # file_path, line_no, line_text, the typed fields, reason


def parse_files(lines: DataFrame) -> ParsedFiles:
    """Validate each file's header and parse its data lines. `lines` must come directly from `read_lines`."""
    positioned_lines, slices = with_line_positions(lines)
    layouts = Lookup.compute(with_header_layout(slices))
    numbered_lines = number_lines(positioned_lines, layouts)
    data_lines = numbered_lines.filter("line_no > 1").select(
        "file_path", "line_no", "line_text", *LAYOUT_COLUMNS
    )
    return ParsedFiles(
        files=layouts.table.filter(F.col(SLICE) == 0).select(
            "file_path", "is_valid", "has_label", "missing_columns"
        ),
        lines=parse_lines(data_lines).drop(*LAYOUT_COLUMNS),
    )


def read_entry_csv(
    spark: SparkSession, path: str, skip_bad_lines: bool = False, gapless: bool = False
) -> DataFrame:
    """Read entries from a CSV file or folder, assigning an `entry_id` that increases from 1 in file and line order.

    Quoted strings may contain line breaks and are never null, dates may include a time, and labels may be written
    as 1.0. The text is parsed once and materialized as Parquet in the shared folder. The label column is included
    if any file has it. A missing required column raises `InputError`, as does a malformed line unless
    `skip_bad_lines` is set. With `gapless`, the ids are consecutive.
    """
    with open_records(spark, path) as (headers, records):
        headers = checkpointed(
            headers.select("file_path", F.col("line_text").alias("header_line"))
        )
        files = with_row_number(with_header_layout(headers), "file_no", ["file_path"])
        if invalid_file := files.filter("NOT is_valid").first():
            raise InputError(
                f"{invalid_file.file_path} lacks required columns: {invalid_file.missing_columns}"
            )
        layouts = Lookup.measure(files.select("file_path", "file_no", *LAYOUT_COLUMNS))
        records = records.filter("line_no > 1")
        if gapless:
            records = records.filter(~csv_text.is_blank(F.col("line_text")))
            records = records.withColumn(POSITION, F.monotonically_increasing_id())
        lines = parse_lines(
            layouts.join(records, ["file_path"], "line_no"), csv_text.LENIENT
        )
        lines = materialize_as_parquet(
            lines.drop("line_text", *LAYOUT_COLUMNS),
            new_scratch_path(spark, "parsed-csv"),
        )

    rejected = lines.filter(F.isnotnull("reason"))
    rejected_count, first_error = rejected.agg(
        F.count("*"), F.min(F.struct("file_path", "line_no", "reason"))
    ).first()
    if rejected_count:
        message = f"{rejected_count} unreadable lines, the first being line {first_error.line_no} of {first_error.file_path}: {first_error.reason}"
        if not skip_bad_lines:
            raise InputError(message)
        log.warning("Skipping %s", message)

    fields = (
        ENTRY_FIELDS if files.filter("has_label").isEmpty() else (*ENTRY_FIELDS, LABEL)
    )
    accepted = lines.filter(F.isnull("reason"))
    if not gapless:
        accepted = accepted.withColumn("entry_id", _entry_id_from_line("line_no"))
    elif rejected_count:
        # Skipped lines leave gaps within segments, so consecutive ids require a sort.
        accepted = with_row_number(
            accepted.select("file_no", "line_no", *fields),
            "entry_id",
            ["file_no", "line_no"],
        )
    else:
        accepted = _with_gapless_entry_ids(accepted)
    return accepted.select("entry_id", *fields)


def _entry_id_from_line(line_no_column: str) -> Column:
    return (F.col("file_no") - 1) * IDS_PER_FILE + F.col(line_no_column) - 1


def _with_gapless_entry_ids(entries: DataFrame) -> DataFrame:
    """Add a consecutive `entry_id` without shuffling the entries.

    Each id is the row's position within its segment, offset by the row count of all earlier segments.
    """
    segmented = entries.withColumn(SLICE, _entry_id_from_line(SEGMENT_COLUMN))
    with_offsets = Lookup.compute(partition_offsets(segmented, [])).join(
        segmented, [SLICE], POSITION
    )
    return with_offsets.withColumn("entry_id", F.col(POSITION) + F.col(SHIFT))


def write_entry_csv(entries: DataFrame, path: str) -> None:
    """Write entries in `entry_id` order to the new folder `path`. Values round-trip through `read_entry_csv`."""
    header = {
        name: csv_name
        for name, csv_name in CSV_NAMES.items()
        if name in entries.columns
    }
    write_csv(entries.orderBy("entry_id"), header, path)
