"""Readers for the Parquet tables in a data folder, and default locations for derived outputs."""

import contextlib
import functools
import hashlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import __version__
from fleetgauge.functions.numeric import finite_or_null
from fleetgauge.plans.staging import get_shared_folder
from fleetgauge.sources.folders import Folder
from fleetgauge.sources.outputs import VersionedOutput

UPLOAD_TABLES = ("fuel_uploads", "upload_lines")
OUTPUT_FOLDER_SETTING = "spark.fleetgauge.output.dir"


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, the only missing-value marker the operators support.

    All readers in this package do this. Apply it to DataFrames from other sources before passing them to operators.
    """
    return df.withColumns(
        {
            name: finite_or_null(name)
            for name, sql_type in df.dtypes
            if sql_type == "double"
        }
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return nullify_non_finite(spark.read.parquet(table_path(data_dir, name)))


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entries recorded in the fuel log."""
    return read_table(spark, data_dir, "fuel_log")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of new and corrected entries sent since the log snapshot."""
    return read_table(spark, data_dir, "fuel_feed")


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the planned trips that need a fuel estimate."""
    return read_table(spark, data_dir, "planned_trips")


def read_uploads(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the two upload tables: the CSV files with their headers, and their data lines."""
    uploads, lines = (read_table(spark, data_dir, name) for name in UPLOAD_TABLES)
    return uploads, lines


def get_output_folder(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = ("fuel_log",)
) -> str:
    """Return the default folder for outputs derived from `tables`.

    The folder is under `spark.fleetgauge.output.dir` if set, otherwise under the shared folder. Its name includes
    a fingerprint of the input files' paths, sizes and modification times, so a model is never reused for a log
    that has changed since training.
    """
    files = functools.reduce(
        DataFrame.union,
        (Folder(spark, table_path(data_dir, name)).files() for name in tables),
    )
    fingerprint = files.agg(F.hex(F.bit_xor(F.xxhash64(*files.columns)))).first()[0]
    return f"{_output_root(spark)}/outputs-{__version__}-{fingerprint}"


def _output_root(spark: SparkSession) -> str:
    return (
        spark.conf.get(OUTPUT_FOLDER_SETTING, None)
        or f"{get_shared_folder(spark)}/fleetgauge"
    )


def ensure_landing_folder(spark: SparkSession, run_folder: str) -> str:
    """Return a run's landing folder, creating it if needed. The path is short because listings repeat it per file."""
    inbox = Folder(
        spark,
        f"{_output_root(spark)}/in-{hashlib.sha256(run_folder.encode()).hexdigest()[:12]}",
    )
    inbox.create()
    return inbox.path


@contextlib.contextmanager
def resumable_run(
    spark: SparkSession, data_dir: str, job: str, *tables: str
) -> Iterator[str]:
    """Yield the run folder for a job over `tables`, resuming the last run if interrupted or starting a new one."""
    runs = VersionedOutput(
        spark, get_output_folder(spark, data_dir, tables), f"runs/{job}"
    )
    run = runs.unfinished() or runs.draft()
    yield run.path
    run.publish()
