"""Read text and CSV files as numbered lines and records, splitting large files across tasks."""

import contextlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from fleetgauge.functions.csv_text import has_valid_quoting
from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.numbering import POSITION, SHIFT, SLICE, partition_offsets
from fleetgauge.plans.settings import default_settings
from fleetgauge.plans.staging import checkpointed, create_small_dataframe
from fleetgauge.sources.folders import Folder

# Within a file, records in the same segment are contiguous in one task. Segment IDs increase with line number.
SEGMENT_COLUMN = "_run"
# Records are assembled without a shuffle within splits of at most this many lines, which bounds how much a task
# buffers between two stray quotes.
LINES_PER_SLICE = 2**18
_RECORD_COLUMNS = ("file_path", "line_no", SEGMENT_COLUMN, "line_text")
# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_ROWS_PER_PARTITION = 2**33


def read_lines(reader: DataFrameReader | DataStreamReader, path: str) -> DataFrame:
    """Read the lines of all files under `path`, each with its file path and the start offset of its file split."""
    return reader.text(path, recursiveFileLookup=True).select(
        "_metadata.file_path",
        F.col("_metadata.file_block_start").alias(SLICE),
        F.col("value").alias("line_text"),
    )


def with_line_positions(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lines with their positions, and the split offsets with each file's `header_line`.

    `lines` must come directly from `read_lines`.
    """
    indexed_df = checkpointed(
        lines.withColumn(POSITION, F.monotonically_increasing_id())
    )
    splits = partition_offsets(
        indexed_df, ["file_path"], F.min_by("line_text", POSITION).alias("header_line")
    )
    first_line = F.first("header_line").over(
        Window.partitionBy("file_path").orderBy(SLICE)
    )
    return indexed_df, splits.withColumn("header_line", first_line)


def number_lines(indexed_df: DataFrame, splits: Lookup) -> DataFrame:
    """Convert line positions to a 1-based `line_no` per file, and add the remaining columns of `splits`."""
    joined_df = splits.join(indexed_df, ["file_path", SLICE], POSITION)
    return joined_df.withColumn("line_no", F.col(POSITION) + F.col(SHIFT)).drop(
        SLICE, POSITION, SHIFT
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV records under `path`, including headers, as `file_path`, starting `line_no` and `line_text`."""
    with open_records(spark, path) as (_, records):
        return checkpointed(records.drop(SEGMENT_COLUMN))


@contextlib.contextmanager
def open_records(
    spark: SparkSession, path: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield DataFrames of the headers and of all records, with the `read_records` columns plus `SEGMENT_COLUMN`.

    Both must be evaluated inside this context.

    A line with an odd number of quotes is a quote boundary. Boundaries alternately open and close multiline records.
    An initial scan counts them per split, so later scans can assemble records locally and shuffle only those that
    cross splits. Lines between stray quotes remain separate records if joining them would give invalid quoting.
    """
    # Every scan must split the files identically, even if executors are added or removed between scans.
    with default_settings(
        spark,
        {"spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism},
    ):
        lines, splits = _lines_with_spans(
            read_lines(spark.read.option("lineSep", "\n"), path)
        )
        num_boundaries, num_crossings = splits.agg(
            F.sum("turns"), F.count("leaving_span")
        ).first()
        span_df = (
            _assemble_records_by_span(checkpointed(lines.filter(F.isnotnull("span"))))
            if num_crossings
            else None
        )

        def build_records(condition: Column) -> DataFrame:
            local_df = lines.filter(condition & F.isnull("span"))
            records = (
                _assemble_records_in_partition(local_df)
                if num_boundaries
                else local_df.select(*_RECORD_COLUMNS)
            )
            records = records.unionByName(span_df) if num_crossings else records
            return records.withColumn("line_text", _trimmed_line())

        is_header_candidate = (F.col("line_no") == 1) | (F.col("first_turn") == 1)
        yield build_records(is_header_candidate).filter("line_no = 1"), build_records(
            F.lit(True)
        )


def _trimmed_line() -> Column:
    return F.rtrim("line_text", F.lit("\r"))


def _lines_with_spans(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the numbered lines and their split metadata.

    For lines between quote boundaries in different splits, `span` is the ordinal of the opening boundary.
    """
    text = F.col("line_text")
    position = F.col(POSITION)
    line_no = F.col("line_no")
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    indexed_df = lines.withColumn(
        POSITION, F.monotonically_increasing_id()
    ).withColumns(
        {
            SLICE: F.struct(
                F.col(SLICE).alias("start"),
                F.expr(f"{POSITION} DIV {LINES_PER_SLICE}").alias("part"),
            ),
            "is_turn": text.contains('"') & (quote_count % 2 == 1),
        }
    )
    splits = checkpointed(_partition_quote_boundaries(indexed_df))
    number = position + F.col(SHIFT)
    input_changed_error = F.raise_error(
        "The files or their division into tasks changed while they were being read."
    )
    # Only a broadcast join preserves line order. The broadcast table has roughly one row per Spark file split.
    numbered_df = indexed_df.join(
        F.broadcast(splits), ["file_path", SLICE], "left"
    ).withColumn(
        "line_no",
        F.when(
            number.between(F.col("first_line"), F.col("last_line")), number
        ).otherwise(input_changed_error),
    )
    is_continuation = line_no < F.col(SEGMENT_COLUMN)
    span = F.when(is_continuation, F.col("arriving_span")).when(
        line_no >= F.col("last_turn"), F.col("leaving_span")
    )
    is_boundary = F.col("is_turn") & ~line_no.eqNullSafe(F.col("unpaired_turn"))
    span_columns = {
        "span": span,
        "is_turn": is_boundary,
        "is_arriving": is_continuation,
    }
    return (
        numbered_df.withColumns(span_columns).select(
            *_RECORD_COLUMNS, "first_turn", *span_columns
        ),
        splits,
    )


def _partition_quote_boundaries(indexed_df: DataFrame) -> DataFrame:
    """Find each split's first and last line and quote boundary, and the spans open at its start and end."""
    boundary_position = F.when(F.col("is_turn"), F.col(POSITION))
    bounds = {
        "first_line": F.min(POSITION),
        "last_line": F.max(POSITION),
        "first_turn": F.min(boundary_position),
        "last_turn": F.max(boundary_position),
    }
    aggs = F.count(boundary_position).alias("turns"), *(
        bound.alias(name) for name, bound in bounds.items()
    )
    file_window = Window.partitionBy("file_path")
    splits = partition_offsets(indexed_df, ["file_path"], *aggs).withColumns(
        {
            **{name: F.col(name) + F.col(SHIFT) for name in bounds},
            "turns_so_far": F.sum("turns").over(file_window.orderBy(SLICE)),
            "all_turns": F.sum("turns").over(file_window),
        }
    )

    def get_open_span(boundary_count: Column) -> Column:
        return F.when(
            (boundary_count % 2 == 1) & (boundary_count < F.col("all_turns")),
            boundary_count,
        )

    running_count = F.col("turns_so_far")
    span_at_start = get_open_span(running_count - F.col("turns"))
    span_at_end = get_open_span(running_count)
    line_after_span = F.when(
        span_at_start.isNotNull(), F.coalesce("first_turn", "last_line") + 1
    )
    return splits.withColumns(
        {
            "arriving_span": span_at_start,
            "leaving_span": span_at_end,
            "unpaired_turn": F.when(
                (running_count % 2 == 1) & span_at_end.isNull(), F.col("last_turn")
            ),
            SEGMENT_COLUMN: F.coalesce(line_after_span, "first_line"),
        }
    )


def _assemble_records_in_partition(lines: DataFrame) -> DataFrame:
    """Assemble records without a shuffle. Lines must be in read order, with quote boundaries paired within a split."""

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            (buffer,) = (
                pa.Table.from_batches([*pending, batch]).combine_chunks().to_batches()
            )
            in_quotes = np.logical_xor.accumulate(
                buffer["is_turn"].to_numpy(zero_copy_only=False)
            )
            offsets = np.append(0, np.flatnonzero(~in_quotes) + 1).astype(np.int32)
            pending = [buffer.slice(offsets[-1])]
            texts = buffer["line_text"]
            joined = pc.binary_join(
                pa.ListArray.from_arrays(offsets, texts), pa.scalar("\n", texts.type)
            )
            yield buffer.select(_RECORD_COLUMNS[:-1]).take(offsets[:-1]).append_column(
                "line_text", joined
            )

    candidates = lines.select(*_RECORD_COLUMNS, "is_turn").mapInArrow(
        join_lines,
        f"file_path string, line_no bigint, {SEGMENT_COLUMN} bigint, line_text string",
    )
    is_record = ~F.col("line_text").contains("\n") | has_valid_quoting(_trimmed_line())
    record_texts = F.when(is_record, F.array("line_text")).otherwise(
        F.split("line_text", "\n")
    )
    records = candidates.select(
        *_RECORD_COLUMNS[:-1], F.posexplode(record_texts).alias("offset", "line_text")
    )
    return records.withColumn("line_no", F.col("line_no") + F.col("offset")).drop(
        "offset"
    )


def _assemble_records_by_span(lines: DataFrame) -> DataFrame:
    """Assemble records that cross splits, validating the quoting of each `span` before aggregating its lines."""
    # Line breaks in a record are always quoted, so each line must be valid once its open quotes are balanced.
    is_boundary = F.col("is_turn")
    is_continuation = F.col("is_arriving")
    span_keys = ["file_path", "span"]
    prefix = F.when(is_boundary & ~is_continuation, "").otherwise('"')
    closed_line = F.when(is_boundary & is_continuation, _trimmed_line()).otherwise(
        F.concat("line_text", F.lit('"'))
    )
    invalid_df = F.broadcast(
        lines.filter(~has_valid_quoting(F.concat(prefix, closed_line)))
        .select(*span_keys)
        .distinct()
    )

    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "line_text")))["line_text"],
        "\n",
    )
    valid_df = lines.join(invalid_df, span_keys, "left_anti")
    assembled_df = valid_df.groupBy(*span_keys).agg(
        F.min("line_no").alias("line_no"), text.alias("line_text")
    )
    records = assembled_df.union(
        lines.join(invalid_df, span_keys, "left_semi").select(*assembled_df.columns)
    )
    return records.withColumn(SEGMENT_COLUMN, F.col("line_no")).select(*_RECORD_COLUMNS)


def write_records(df: DataFrame, record: Column, header: str, path: str) -> None:
    """Write the `record` text of each row to CSV files in the new folder `path`, each starting with `header`."""
    is_first_row = F.monotonically_increasing_id() % _ROWS_PER_PARTITION == 0
    text_df = df.select(
        F.concat(F.when(is_first_row, f"{header}\n").otherwise(""), record)
    )
    if df.isEmpty():
        text_df = create_small_dataframe(df.sparkSession, [[header]], "text string")
    text_df.write.options(maxRecordsPerFile=0).text(path)
    folder = Folder(df.sparkSession, path)
    for name in folder.names("part-*.txt"):
        folder.rename(name, name.removesuffix(".txt") + ".csv")
