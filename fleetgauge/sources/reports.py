"""Read and write CSV reports that round-trip losslessly."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.csv_text import NULL_VALUES, to_csv_record
from fleetgauge.schema import InputError
from fleetgauge.sources.text_files import write_records

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark also reads quoted empty strings as null unless `nullValue` is set to a value that never occurs.
_NULL_SENTINEL = "\uffff"


def write_report(
    df: DataFrame, path: str, order_by: Sequence[Column | str] = ()
) -> None:
    """Write CSV files with headers to the new folder `path`. Reading them in filename order preserves row order."""
    (df.orderBy(*order_by) if order_by else df).write.csv(path, **_CSV_OPTIONS)


def write_csv(df: DataFrame, column_mapping: Mapping[str, str], path: str) -> None:
    """Export the columns in `column_mapping`, under their mapped names, to the new folder `path` for external tools.

    Strings that match a null marker are quoted to distinguish them from nulls, which Spark's writer cannot do.
    """
    write_records(
        df,
        to_csv_record(df, column_mapping, NULL_VALUES),
        ",".join(column_mapping.values()),
        path,
    )


def _read_csv_as_strings(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(
        path, multiLine=True, nullValue=_NULL_SENTINEL, **_CSV_OPTIONS
    )


def read_report(
    spark: SparkSession, path: str, schema: str, optional: Sequence[str] = ()
) -> DataFrame:
    """Read a report and cast it to `schema`, matching columns by name. Only `optional` columns may be missing."""
    raw_df = _read_csv_as_strings(spark, path)
    if missing := [
        name
        for name in StructType.fromDDL(schema).names
        if name not in (*raw_df.columns, *optional)
    ]:
        raise InputError(
            f"The report {path} lacks required columns: {', '.join(missing)}"
        )
    return raw_df.select(
        *(
            (F.col(field.name) if field.name in raw_df.columns else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        )
    )


def count_report_rows(spark: SparkSession, path: str) -> int:
    return _read_csv_as_strings(spark, path).count()


def export_report(
    spark: SparkSession, path: str, destination: str, order_by: Sequence[Column]
) -> None:
    """Copy a full report to the new folder `destination`. All columns are strings when `order_by` is applied."""
    write_report(_read_csv_as_strings(spark, path), destination, order_by)
