"""Numeric expressions that are deterministic regardless of row order or partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to the min-max denominator so that a constant column scales to 0.
RANGE_EPSILON = 1e-9


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.expr(f"if(abs(`{col_name}`) < double('inf'), `{col_name}`, null)")


def _split_sums(expr: str, decimals: int) -> tuple[str, str]:
    """Build separate SQL sums for the integer parts of `expr` and its fractional parts scaled by 10^`decimals`."""
    return f"sum(rint({expr}))", f"sum(rint((({expr}) - rint({expr})) * 1e{decimals}))"


def stable_sum(expr: str) -> Column:
    """Sum a column or SQL expression to nine decimal places, returning 0 if there are no values.

    A plain sum of doubles depends on row order and leaves floating-point error when refunds cancel charges,
    which blows up any ratio that divides by it. Integer parts and billionths are summed separately instead.
    Both are integers, which doubles add exactly up to 9e15, at a fraction of the cost of decimal arithmetic.
    """
    integer_sum, fraction_sum = _split_sums(expr, 9)
    return F.expr(f"coalesce(({integer_sum} * 1e9 + {fraction_sum}) / 1e9, 0d)")


def decimal_total(expr: str) -> Column:
    """Return the exact decimal sum of values rounded to six places: 0 if there are none, null on overflow at 1e18."""
    integer_sum, fraction_sum = _split_sums(expr, 6)
    return F.expr(
        f"try_cast(try_cast(coalesce({integer_sum}, 0d) AS decimal(20, 0))"
        f" + cast(coalesce({fraction_sum}, 0d) AS decimal(20, 0)) * 0.000001 AS decimal(24, 6))"
    )


def decimal_mean(col_name: str) -> Column:
    """Return the mean with enough precision that display rounding always matches exact arithmetic."""
    return F.try_divide(
        decimal_total(col_name), F.count(col_name).cast("decimal(14, 0)")
    )


def mean(col_name: str) -> Column:
    """Return the column mean, or null if there are no values. The result is exact for a constant column."""
    return F.when(F.min(col_name) == F.max(col_name), F.min(col_name)).otherwise(
        F.try_divide(stable_sum(col_name), F.count(col_name))
    )


def ratio_or_zero(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide two columns, returning 0 if the divisor is zero or either value is null."""
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def round_even(value: Column, decimals: int) -> Column:
    """Round half to even after scaling, as NumPy does. Negative zero is normalized to 0.0."""
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0


def min_max_scale(value: Column, min_value: Column, max_value: Column) -> Column:
    """Min-max scale `value` to [0, 1)."""
    return (value - min_value) / (max_value - min_value + RANGE_EPSILON)
