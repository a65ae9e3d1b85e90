"""Test data builders and result comparison helpers. All values are synthetic."""

import datetime
import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession

from fleetgauge.plans.staging import create_small_dataframe
from fleetgauge.schema import ENTRY_FIELDS, ENTRY_SCHEMA, MESSAGE_SCHEMA, TRIP_SCHEMA
from fleetgauge.sources.tables import nullify_non_finite

NAN, INF = math.nan, math.inf
day = datetime.date.fromisoformat

VALID_ENTRY = {
    "date": "2024-01-15",
    "vehicle": "VH1",
    "vehicle_type": "Car",
    "driver": "DR1",
    "city": "Velmapur",
    "state": "Orvashta",
    "fuel": "Diesel",
    "liters": 10.0,
    "price": 90.0,
    "cost": 900.0,
    "km": 150.0,
    "mileage": 15.0,
    "maintenance": 100.0,
    "department": "Sales",
    "route": "Urban",
}
VALID_TRIP = {
    "vehicle_type": "Car",
    "fuel": "Diesel",
    "city": "Velmapur",
    "route": "Urban",
    "km": 150.0,
    "price": 90.0,
    "mileage": 15.0,
    "maintenance": 100.0,
}


def _with_overrides(defaults: dict, overrides: dict) -> dict:
    assert overrides.keys() <= defaults.keys()
    return defaults | overrides


def make_entry(entry_id: int, label: int | None = 0, **overrides) -> tuple:
    """Build an entry row from `VALID_ENTRY` with `overrides` applied."""
    date, *other_values = _with_overrides(VALID_ENTRY, overrides).values()
    return entry_id, date and day(date), *other_values, label


def make_message(message_id: int, sent_at: str, entry_id: int, **overrides) -> tuple:
    return (
        message_id,
        datetime.datetime.fromisoformat(sent_at),
        *make_entry(entry_id, **overrides)[: 1 + len(ENTRY_FIELDS)],
    )


def make_trip(trip_id: int, **overrides) -> tuple:
    return (
        trip_id,
        datetime.datetime(2026, 1, 1, minute=trip_id % 60),
        *_with_overrides(VALID_TRIP, overrides).values(),
    )


def entries(spark: SparkSession, *rows: tuple) -> DataFrame:
    return nullify_non_finite(create_small_dataframe(spark, rows, ENTRY_SCHEMA))


def make_messages_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return nullify_non_finite(create_small_dataframe(spark, rows, MESSAGE_SCHEMA))


def make_trips_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return nullify_non_finite(create_small_dataframe(spark, rows, TRIP_SCHEMA))


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: Sequence) -> tuple:
        exact_values = [
            repr(value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return exact_values, [
            f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, comparing doubles with a relative or absolute tolerance of 1e-9."""
    actual_rows, expected_rows = (
        _sort_rows(rows.collect() if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or actual_row == tuple(
            map(_approx_if_float, expected_row)
        )


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def to_indexed_pandas(df: DataFrame, *index_cols: str) -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, indexed and sorted by `index_cols` if given."""
    pdf = df.toArrow().to_pandas()
    return pdf.set_index(list(index_cols)).sort_index() if index_cols else pdf


def run_duckdb_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB against the Parquet tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def read_csv_report(path: str) -> pd.DataFrame:
    """Read a report's CSV part files in filename order, as a non-Spark consumer would."""
    return pd.concat(
        map(pd.read_csv, sorted(Path(path).glob("part-*.csv"))), ignore_index=True
    )


def exact_density(values: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute the exact Gaussian kernel density estimate at `points` by summing over all `values`."""
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    return (
        np.exp(-0.5 * ((points[:, None] - values) / bandwidth) ** 2).mean(axis=1)
        / bandwidth
        / np.sqrt(2 * np.pi)
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
