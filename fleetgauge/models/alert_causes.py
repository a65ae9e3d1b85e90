"""Counterfactual explanations for fraud alerts: rescore each flagged entry with one repair applied at a time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import mean
from fleetgauge.models.fraud import FraudModel
from fleetgauge.operators.alerts import FLAG, SCORE
from fleetgauge.plans.lookups import Lookup
from fleetgauge.schema import COST, DISTANCE, LITERS, MILEAGE, PRICE

SCORED_MEASURES = (LITERS, PRICE, COST, DISTANCE, MILEAGE)
REQUIRED_COLUMNS = ("vehicle_id", "vehicle_type", "fuel_type", *SCORED_MEASURES)

# Maps each cause to a SQL condition for when it applies, and expressions for the values a legitimate entry would have.
REPAIRS = {
    "high_bill": (
        "liters_ratio >= 1.5",
        {
            LITERS: f"{LITERS} / liters_ratio",
            COST: f"coalesce({LITERS} * {PRICE}, {COST}) / liters_ratio",
        },
    ),
    "short_trip_high_fuel": (
        "mileage_ratio <= 0.4",
        {DISTANCE: f"{DISTANCE} / mileage_ratio", MILEAGE: "usual_mileage"},
    ),
    "odd_price": (
        "price_ratio NOT BETWEEN 0.9 AND 1.1",
        {PRICE: "mean_price", COST: f"{COST} / price_ratio"},
    ),
}


def explain_alerts(scored: DataFrame, model: FraudModel) -> DataFrame:
    """Return the cause of each alert among the entries scored by `model`.

    - 'high_bill': more litres were billed than distance and mileage account for.
    - 'short_trip_high_fuel': the mileage is far below the mean for the vehicle type.
    - 'odd_price': the price is far from the mean for the fuel type.

    Selects the applicable cause whose repair lowers the score most, and reports that score as `repaired_score`.
    Remaining alerts are labelled 'bad_record' if a measure is null or non-positive, and 'unusual_trip' otherwise
    (e.g. a very long trip). The three actual-to-expected ratios are included as evidence for auditors.
    """
    inliers = scored.filter(~F.col(FLAG) & (F.col(MILEAGE) > 0))
    baseline_mileage = Lookup.compute(
        inliers.groupBy("vehicle_type").agg(mean(MILEAGE).alias("usual_mileage"))
    )
    ratios = {
        "liters_ratio": F.try_divide(F.col(LITERS) * F.col(MILEAGE), DISTANCE),
        "mileage_ratio": F.try_divide(MILEAGE, "usual_mileage"),
        "price_ratio": F.try_divide(PRICE, "mean_price"),
    }
    alerts = baseline_mileage.join(scored.filter(FLAG), ["vehicle_type"], "entry_id")
    alerts = model.scaling.prices.join(alerts, ["fuel_type"], "entry_id")
    alerts = alerts.withColumns(
        {name: F.when(ratio > 0, ratio) for name, ratio in ratios.items()}
    )

    best_repairs = (
        model.score(_apply_candidate_repairs(alerts))
        .filter(F.col(SCORE) < F.col("original_score"))
        .groupBy("entry_id")
        .agg(
            F.min_by("cause", F.struct(SCORE, "cause")).alias("cause"),
            F.min(SCORE).alias("repaired_score"),
        )
    )
    is_valid = " AND ".join(f"{name} > 0" for name in SCORED_MEASURES)
    cause_expr = (
        f"coalesce(cause, if({is_valid}, 'unusual_trip', 'bad_record')) AS cause"
    )
    explained = alerts.join(best_repairs, "entry_id", "left")
    return explained.selectExpr(
        "entry_id", "vehicle_id", SCORE, cause_expr, "repaired_score", *ratios
    )


def _apply_candidate_repairs(alerts: DataFrame) -> DataFrame:
    """Explode each alert into one counterfactual row per applicable repair."""
    candidates = []
    for cause, (condition, replacements) in REPAIRS.items():
        measures = (
            F.expr(replacements.get(name, name)).alias(name) for name in SCORED_MEASURES
        )
        candidates.append(
            F.when(F.expr(condition), F.struct(F.lit(cause).alias("cause"), *measures))
        )
    repaired = F.inline(F.array_compact(F.array(*candidates)))
    return alerts.select(
        "entry_id", "fuel_type", F.col(SCORE).alias("original_score"), repaired
    )
