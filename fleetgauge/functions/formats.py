"""Display formatting for amounts and measurements. Values are rounded half to even and never show negative zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Display units for rupee amounts, as base-10 exponents.
THOUSAND, LAKH, MILLION, CRORE = 3, 5, 6, 7


def _scale_to_unit(value: Column, exponent: int, decimals: int) -> Column:
    """Format `value` in units of 10^`exponent`, rounding first so that the division is exact."""
    return (
        (F.bround(value, decimals - exponent) / 10**exponent)
        .cast(f"decimal(38, {decimals})")
        .cast("string")
    )


def _format_with_commas(value: Column) -> Column:
    return F.format_number(F.bround(value).cast("decimal(38, 0)"), 0)


def _format_rupees(number: Column, suffix: str = "") -> Column:
    return F.concat(F.lit("₹"), number, F.lit(suffix))


def format_inr(amount: Column) -> Column:
    """Format rupees in Indian units, e.g. '₹1.25 Cr', '₹12.0 L' or '₹98,765'."""
    return (
        F.when(
            amount >= 10**CRORE, _format_rupees(_scale_to_unit(amount, CRORE, 2), " Cr")
        )
        .when(amount >= 10**LAKH, _format_rupees(_scale_to_unit(amount, LAKH, 1), " L"))
        .otherwise(_format_rupees(_format_with_commas(amount)))
    )


def format_compact(amount: Column) -> Column:
    """Format rupees for a chart axis, e.g. '₹1.2M' or '₹987K'."""
    millions = _format_rupees(_scale_to_unit(amount, MILLION, 1), "M")
    thousands = _format_rupees(_scale_to_unit(amount, THOUSAND, 0), "K")
    return F.when(amount >= 10**MILLION, millions).otherwise(thousands)


def format_measure(value: Column, unit: str, decimals: int = 0) -> Column:
    """Format a value with its unit, e.g. '1,234 KM' or, with `decimals`, '10.90 KMPL'."""
    return F.concat(
        _scale_to_unit(value, 0, decimals) if decimals else _format_with_commas(value),
        F.lit(f" {unit}"),
    )
