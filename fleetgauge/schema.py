"""Fuel entry schema definitions and required-column validation."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

LITERS = "fuel_quantity_liters"
PRICE = "fuel_price_per_liter_inr"
COST = "total_fuel_cost_inr"
DISTANCE = "distance_km"
MILEAGE = "mileage_kmpl"
MAINTENANCE = "maintenance_cost_inr"
LABEL = "is_fraud"


class Field(NamedTuple):
    name: str
    sql_type: str
    csv_name: str


# Entry fields and their CSV header names, in standard column order.
REQUIRED_FIELDS = (
    Field("entry_date", "date", "Date"),
    Field("vehicle_id", "string", "Vehicle_ID"),
    Field("vehicle_type", "string", "Vehicle_Type"),
    Field("driver_id", "string", "Driver_ID"),
    Field("city", "string", "City"),
    Field("state_name", "string", "State"),
    Field("fuel_type", "string", "Fuel_Type"),
    Field(LITERS, "double", "Fuel_Quantity_Liters"),
    Field(PRICE, "double", "Fuel_Price_Per_Liter_INR"),
    Field(COST, "double", "Total_Fuel_Cost_INR"),
    Field(DISTANCE, "double", "Distance_KM"),
    Field(MILEAGE, "double", "Mileage_KMPL"),
    Field(MAINTENANCE, "double", "Maintenance_Cost_INR"),
    Field("department", "string", "Department"),
    Field("route_type", "string", "Route_Type"),
)
LABEL_FIELD = Field(LABEL, "int", "Is_Fraud")
ALL_FIELDS = (*REQUIRED_FIELDS, LABEL_FIELD)
CSV_NAMES = {field.name: field.csv_name for field in ALL_FIELDS}

ENTRY_FIELDS = tuple(field.name for field in REQUIRED_FIELDS)
MEASURES = (LITERS, PRICE, COST, DISTANCE, MILEAGE, MAINTENANCE)
CATEGORIES = (
    "vehicle_type",
    "fuel_type",
    "city",
    "state_name",
    "department",
    "route_type",
)
TRIP_FIELDS = (
    "vehicle_type",
    "fuel_type",
    "city",
    "route_type",
    DISTANCE,
    PRICE,
    MILEAGE,
    MAINTENANCE,
)


def fields_to_ddl(*names: str) -> str:
    """Return a DDL schema fragment for the given entry fields."""
    types = {field.name: field.sql_type for field in ALL_FIELDS}
    return ", ".join(f"{name} {types[name]}" for name in names)


ENTRY_SCHEMA = f"entry_id bigint, {fields_to_ddl(*ENTRY_FIELDS, LABEL)}"
MESSAGE_SCHEMA = f"message_id bigint, sent_at timestamp_ntz, entry_id bigint, {fields_to_ddl(*ENTRY_FIELDS)}"
TRIP_SCHEMA = (
    f"trip_id bigint, requested_at timestamp_ntz, {fields_to_ddl(*TRIP_FIELDS)}"
)


class InputError(ValueError):
    """Raised when the input cannot be processed; the message explains what to fix."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Fail fast with an `InputError` listing every required column missing from `df`."""
    present = set(df.columns)
    missing = [name for name in dict.fromkeys(names) if name not in present]
    if missing:
        raise InputError(f"The input lacks required columns: {', '.join(missing)}")
