"""Reconstruct uploaded CSV files from the upload tables."""

import itertools
import posixpath
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.sources.folders import Folder

LINES_PER_FILE = 100_000
# Files are sharded across this many folders so that Spark can list them in parallel.
NUM_SHARDS = 64


def write_upload_files(
    uploads: DataFrame,
    lines: DataFrame,
    inbox: str,
    lines_per_file: int = LINES_PER_FILE,
) -> int:
    """Write each upload to `inbox` as `SHARD/upload_id=ID_PIECE.csv` files and return the file count.

    Writes are atomic and existing files are skipped, so task retries and reruns are idempotent.
    Tasks write through the Arrow filesystem API because Spark's writers cannot set file names.
    """
    uri = Folder(uploads.sparkSession, inbox).create().replace("s3a://", "s3://")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        num_files = 0
        for file, chunks in itertools.groupby(
            _iter_file_chunks(batches), lambda chunk: chunk[0]
        ):
            num_files += 1
            if filesystem.get_file_info(f"{root}/{file}").type != fs.FileType.NotFound:
                continue
            shard_dir = posixpath.dirname(f"{root}/{file}")
            temp_path = f"{shard_dir}/.{uuid.uuid4().hex}"
            filesystem.create_dir(shard_dir)
            with filesystem.open_output_stream(temp_path) as stream:
                stream.writelines(content for _, content in chunks)
            filesystem.move(temp_path, f"{root}/{file}")
        yield pa.record_batch({"files": [num_files]})

    counts = _file_lines(uploads, lines, lines_per_file).mapInArrow(
        write_files, "files bigint"
    )
    return counts.agg(F.sum("files")).first()[0] or 0


def count_upload_files(
    uploads: DataFrame, lines: DataFrame, lines_per_file: int = LINES_PER_FILE
) -> int:
    """Return the number of files that `write_upload_files` produces."""
    return _pieces(uploads, lines, lines_per_file)[1].count()


def _pieces(
    uploads: DataFrame, lines: DataFrame, lines_per_file: int
) -> tuple[DataFrame, DataFrame]:
    """Return the lines with their part number (`piece`), and the distinct parts of all uploads."""
    body = lines.withColumn("piece", F.floor(F.col("line_no") / lines_per_file))
    return (
        body,
        body.select("upload_id", "piece")
        .union(uploads.select("upload_id", F.lit(0)))
        .distinct(),
    )


def _iter_file_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """For each file in each batch, yield the file name and the buffer slice containing its lines."""
    for batch in batches:
        files = pc.run_end_encode(batch["file"])
        lines = batch["line"].cast(pa.large_binary())
        _, offsets, content = lines.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            lines.offset + np.append(0, files.run_ends)
        ].tolist()
        yield from zip(
            files.values.to_pylist(),
            (content[start:end] for start, end in itertools.pairwise(bounds)),
        )


def _file_lines(uploads: DataFrame, lines: DataFrame, lines_per_file: int) -> DataFrame:
    """Return the encoded lines, partitioned by output file and sorted within each file.

    Large uploads are split into parts that each repeat the header, so no single task writes the whole upload.
    A missing header, such as for lines with no matching upload, becomes an empty line.
    """
    body, parts = _pieces(uploads, lines, lines_per_file)
    headers = parts.join(uploads, "upload_id", "left").select(
        "upload_id", "piece", F.coalesce("header_line", F.lit("")).alias("line_text")
    )
    shard = F.pmod(F.xxhash64("upload_id", "piece"), NUM_SHARDS)
    return (
        body.unionByName(headers, allowMissingColumns=True)
        .repartition("upload_id", "piece")
        .sortWithinPartitions(
            "upload_id", "piece", F.asc_nulls_first("line_no"), "line_id"
        )
        .select(
            F.format_string(
                "%02d/upload_id=%d_%d.csv", shard, "upload_id", "piece"
            ).alias("file"),
            F.concat("line_text", F.lit("\n")).cast("binary").alias("line"),
        )
    )


def extract_upload_id(file_path: Column) -> Column:
    """Extract the number after `upload_id=` from a file path, or null if there is none."""
    return F.regexp_extract(file_path, r".*/upload_id=(-?\d+)", 1).try_cast("bigint")
