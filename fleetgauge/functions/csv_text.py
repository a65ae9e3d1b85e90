"""Column expressions for parsing and serializing CSV text.

Spark's CSV source assumes one column order for all files and silently repairs malformed quoting. Uploads need
per-file header mapping and a report of every invalid line, so their lines are split and cast here instead.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, NumericType

# Strings that are parsed as null.
NULL_VALUES = ("", "NA", "N/A", "NaN", "null")

_DATE_PREFIX = r"\A(?!0000)\d{4}-\d\d-\d\d"
_DATE = rf"{_DATE_PREFIX}\z"
_DATETIME = rf"{_DATE_PREFIX}(?:[ T]\d\d?:\d\d(?::\d\d(?:\.\d+)?)? ?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"
_INFINITY = r"(?i)\A *[+-]?inf(inity)? *\z"
_NUMBER = r"\A *+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *+\z"
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def has_valid_quoting(line: Column) -> Column:
    """Check that every quote in a line opens a field, closes a field or is escaped by doubling."""
    return line.rlike(_LINE)


def _split_raw_fields(line: Column) -> Column:
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        has_valid_quoting(line), fields
    )


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    return F.when(
        line.contains('"'), F.transform(_split_raw_fields(line), _unquote)
    ).otherwise(F.split(line, ","))


def quote_field(text: Column, force_quote_values: Sequence[str] = ()) -> Column:
    """Format a string as a CSV field, writing null as an empty field.

    Only values that contain a comma, quote or line break, or are in `force_quote_values`, are quoted.
    """
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(
        text.rlike(r'[",\r\n]') | text.isin(*force_quote_values), quoted
    ).otherwise(F.coalesce(text, F.lit("")))


def to_csv_record(
    df: DataFrame, columns: Iterable[str], force_quote_values: Sequence[str] = ()
) -> Column:
    """Serialize columns as a CSV record. Dates and numbers are formatted once and skip the special-character check."""

    def format_field(name: str) -> Column:
        data_type = df.schema[name].dataType
        text = F.col(name).cast("string")
        if not isinstance(data_type, NumericType | DateType):
            return quote_field(text, force_quote_values)
        if (
            isinstance(data_type, DoubleType | FloatType)
            and "NaN" in force_quote_values
        ):
            text = F.when(F.isnan(name), '"NaN"').otherwise(text)
        return F.coalesce(text, F.lit(""))

    return F.concat_ws(",", *map(format_field, columns))


def header_names(header: Column) -> Column:
    """Parse column names from a header, stripping any leading BOM. An empty or malformed header gives an empty array."""
    line = F.regexp_replace(header, "\\A\ufeff", "")
    return F.coalesce(F.when(line != "", split_fields(line)), F.array())


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def unless_missing(text: Column) -> Column:
    """Replace strings in `NULL_VALUES` with null."""
    return F.when(~text.isin(*NULL_VALUES), text)


def parse_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null for invalid input."""
    return F.when(text.rlike(_DATE), text.try_cast("date"))


def _parse_datetime_as_date(text: Column) -> Column:
    return F.when(
        text.rlike(_DATETIME), F.substring(text, 1, len("yyyy-MM-dd")).try_cast("date")
    )


def parse_decimal(text: Column) -> Column:
    """Parse like `parse_number`, but return infinity if the value overflows a double."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def null_if_infinite(number: Column) -> Column:
    return F.when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces. Return null if invalid."""
    return null_if_infinite(parse_decimal(text))


def parse_label(text: Column) -> Column:
    """Parse a binary label (0 or 1), returning null for any other input."""
    return F.when(text == "0", 0).when(text == "1", 1)


def parse_whole_number(text: Column) -> Column:
    """Parse an integer, accepting forms such as 1.0. Return null if invalid."""
    number = parse_number(text)
    fast_path = F.when(text.isin("0", "0.0"), 0).when(text.isin("1", "1.0"), 1)
    return fast_path.when(number % 1 == 0, number.try_cast("int"))


class Dialect(NamedTuple):
    """CSV parsing rules for splitting records, handling nulls and converting typed fields."""

    fields: Callable[[Column], Column]
    text: Callable[[Column], Column]
    typed_text: Callable[[Column], Column]
    date: Callable[[Column], Column]
    label: Callable[[Column], Column]


# The format required for depot uploads.
STRICT = Dialect(
    split_fields, unless_missing, lambda text: text, parse_date, parse_label
)
# For CSV from other tools: quoted strings are never null, infinite numbers are null, and dates may include a time.
LENIENT = Dialect(
    _split_raw_fields,
    lambda field: F.when(~field.isin(*NULL_VALUES), _unquote(field)),
    lambda text: F.when(~text.rlike(_INFINITY), unless_missing(text)),
    _parse_datetime_as_date,
    parse_whole_number,
)
