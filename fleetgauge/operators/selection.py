"""Filter entries and list the available filter values."""

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.dates import in_years
from fleetgauge.plans.numbering import with_row_number


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that all `columns` are non-null. Unlike `dropna`, it is pushed down to Parquet scans."""
    return functools.reduce(
        operator.and_, (F.isnotnull(column) for column in columns), F.lit(True)
    )


def filter_entries(
    entries: DataFrame,
    years: Sequence[int] | None = None,
    cities: Sequence[str] | None = None,
    fuel_types: Sequence[str] | None = None,
) -> DataFrame:
    """Filter entries by year, city and fuel type. A filter of None allows any value; nulls never match."""
    filtered_df = entries.filter(all_not_null(["entry_date", "city", "fuel_type"]))
    if years is not None:
        filtered_df = filtered_df.filter(in_years(F.col("entry_date"), years))
    for column, values in (("city", cities), ("fuel_type", fuel_types)):
        if values is not None:
            filtered_df = filtered_df.filter(F.col(column).isin(*values))
    return filtered_df


def filter_options(entries: DataFrame) -> DataFrame:
    """List distinct values per dimension. Years, cities and fuel types sort by value, the rest by first entry id."""
    string_columns = ["city", "fuel_type", "vehicle_type", "route_type"]
    options_df = (
        entries.groupBy(F.year("entry_date").alias("year"), *string_columns)
        .agg(F.min("entry_id").alias("entry_id"))
        .withColumn("year", F.col("year").cast("string"))
        .unpivot("entry_id", ["year", *string_columns], "dimension", "option_value")
        .filter(F.isnotnull("option_value"))
        .groupBy("dimension", "option_value")
        .agg(F.min("entry_id").alias("first_entry_id"))
    )
    dimension = F.col("dimension")
    numeric_order = F.when(
        dimension == "year", F.col("option_value").try_cast("bigint")
    ).when(dimension.isin("vehicle_type", "route_type"), F.col("first_entry_id"))
    ranked_df = with_row_number(
        options_df, "sort_order", [numeric_order, "option_value"], within=["dimension"]
    )
    return ranked_df.select(
        "dimension", "option_value", F.col("sort_order").cast("int")
    )
