"""Column expressions for dates."""

import datetime
import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Return month (1 to 12), weekday (Monday is 0) and quarter expressions, keyed by column name."""
    return {
        "month_no": F.month(date),
        "day_of_week": F.weekday(date),
        "quarter_no": F.quarter(date),
    }


def month_index(date: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(date) * 12 + F.month(date) - 1


def month_start(index: Column) -> Column:
    """Convert a `month_index` to the first day of that month."""
    return F.make_date(F.floor(index / 12).cast("int"), F.pmod(index, 12) + 1, F.lit(1))


def in_years(date: Column, years: Iterable[int]) -> Column:
    """Check whether `date` falls in one of `years`, using date ranges to allow Parquet predicate pushdown."""
    predicates = (
        date.between(datetime.date(year, 1, 1), datetime.date(year, 12, 31))
        for year in years
    )
    return functools.reduce(operator.or_, predicates, F.lit(False))
