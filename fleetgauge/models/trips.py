"""Validate planned trips against historical entries and estimate their fuel consumption."""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.models.consumption import ConsumptionModel
from fleetgauge.plans.copies import deduplicate_by_keys
from fleetgauge.plans.lookups import Lookup
from fleetgauge.schema import DISTANCE, MAINTENANCE, MILEAGE, PRICE, require_columns

# Planner inputs: four categorical fields, and four numeric fields with their valid ranges (inclusive).
TRIP_CATEGORICAL_FIELDS = ("vehicle_type", "fuel_type", "city", "route_type")
TRIP_RANGES = {
    DISTANCE: (10, 1000),
    PRICE: (70, 120),
    MILEAGE: (3, 30),
    MAINTENANCE: (0, 10000),
}
# Trips without a date default to this Tuesday in January, for which month, weekday and quarter are all 1.
DEFAULT_TRIP_DATE = datetime.date(2024, 1, 2)


@dataclass(frozen=True)
class TripHistory:
    """Known category values and the default state and department, derived from historical entries."""

    choices: Lookup
    department: str | None

    @classmethod
    def of(cls, entries: DataFrame) -> "TripHistory":
        """Build the history, using each city's first entry for its state and the overall first for the department."""
        categories = (
            entries.groupBy(*TRIP_CATEGORICAL_FIELDS, "department", "state_name")
            .agg(F.min("entry_id").alias("entry_id"))
            .unpivot(
                ["entry_id", "state_name"],
                [*TRIP_CATEGORICAL_FIELDS, "department"],
                "column_name",
                "choice",
            )
            .groupBy("column_name", "choice")
            .agg(
                F.min_by("state_name", "entry_id").alias("first_state"),
                F.min("entry_id").alias("first_entry"),
            )
        )
        lookup = Lookup.compute(categories)
        department_row = (
            lookup.table.filter("column_name = 'department'")
            .orderBy("first_entry")
            .first()
        )
        return cls(lookup, department_row and department_row.choice)

    def complete(
        self,
        trips: DataFrame,
        categorical_fields: Sequence[str] = TRIP_CATEGORICAL_FIELDS,
    ) -> DataFrame:
        """Deduplicate trips, add `<field>_known` flags, and fill in any missing date, state and department.

        `categorical_fields` lists the fields to flag and must include `city`.
        """
        require_columns(trips, ["trip_id", *categorical_fields])
        trips = deduplicate_by_keys(trips, ["trip_id"])
        for name in categorical_fields:
            columns = [F.col("choice").alias(name), F.lit(True).alias(f"{name}_known")]
            if name == "city":
                columns.append(F.col("first_state"))
            known_values = self.choices.part(F.col("column_name") == name, *columns)
            trips = known_values.join(trips, [name], "trip_id").fillna(
                False, f"{name}_known"
            )
        defaults = {
            "entry_date": F.lit(DEFAULT_TRIP_DATE),
            "state_name": F.col("first_state"),
            "department": F.lit(self.department).cast("string"),
        }
        existing_columns = defaults.keys() & trips.columns
        return trips.withColumns(
            defaults | {c: F.coalesce(c, defaults[c]) for c in existing_columns}
        ).drop("first_state")


def _validation_errors() -> Column:
    """Map each invalid field to 'missing', 'unknown' or 'out_of_range'. Requires `TripHistory.complete` output."""
    checks = {
        name: f"NOT {name}_known THEN 'unknown'" for name in TRIP_CATEGORICAL_FIELDS
    }
    checks |= {
        c: f"{c} NOT BETWEEN {low} AND {high} THEN 'out_of_range'"
        for c, (low, high) in TRIP_RANGES.items()
    }
    map_args = ", ".join(
        f"'{c}', CASE WHEN {c} IS NULL THEN 'missing' WHEN {check} END"
        for c, check in checks.items()
    )
    return F.expr(
        f"map_filter(map({map_args}), (field, problem) -> problem IS NOT NULL)"
    )


def validate_trips(trips: DataFrame, history: TripHistory) -> DataFrame:
    """Return one row per trip and field that fails validation."""
    require_columns(trips, TRIP_RANGES)
    return history.complete(trips).select(
        "trip_id", F.explode(_validation_errors()).alias("column_name", "problem")
    )


def estimate_trips(
    trips: DataFrame, history: TripHistory, model: ConsumptionModel
) -> DataFrame:
    """Estimate litres and cost for each trip in a batch or stream, alongside a distance / mileage baseline.

    The status is 'invalid' if a numeric field is missing or out of range, otherwise 'unknown_category' if a
    category is unseen by the history or the model. Such trips report their `problems` and have null estimates.
    """
    require_columns(trips, TRIP_RANGES)
    constant_features = (
        {} if "department" in trips.columns else {"department": history.department}
    )
    predictions = model.predict(
        history.complete(trips), "trip_id", **constant_features
    ).withColumn("problems", _validation_errors())
    status = (
        F.when(
            F.arrays_overlap(F.map_keys("problems"), F.lit(list(TRIP_RANGES))),
            "invalid",
        )
        .when(
            (F.size("problems") > 0) | F.isnull("predicted_liters"), "unknown_category"
        )
        .otherwise("ok")
    )
    estimates = {
        "expected_liters": F.try_divide(DISTANCE, MILEAGE),
        "predicted_liters": F.col("predicted_liters"),
        "estimated_cost_inr": F.col("predicted_liters") * F.col(PRICE),
    }
    is_ok = F.col("status") == "ok"
    return predictions.withColumn("status", status).select(
        "trip_id",
        "status",
        "problems",
        *(F.when(is_ok, value).alias(name) for name, value in estimates.items()),
    )
