"""Row-level features derived from each entry."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.schema import COST, DISTANCE, LITERS, MILEAGE


def consumption_features() -> dict[str, Column]:
    """Return fuel consumption feature expressions by column name. A null operand or zero divisor yields null."""
    expected_fuel = F.try_divide(DISTANCE, MILEAGE)
    return {
        "cost_per_km": F.try_divide(COST, DISTANCE),
        "fuel_per_km": F.try_divide(LITERS, DISTANCE),
        "expected_fuel": expected_fuel,
        "fuel_excess": F.col(LITERS) - expected_fuel,
    }
