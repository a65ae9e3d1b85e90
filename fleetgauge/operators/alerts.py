"""Generate alerts from anomaly scores and build alert reports."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import ratio_or_zero, stable_sum
from fleetgauge.operators.features import consumption_features
from fleetgauge.operators.ranking import RANK, VEHICLE, rank_totals, vehicle_totals
from fleetgauge.operators.totals import fraud_label_count
from fleetgauge.plans.numbering import top_n_rows, with_row_number
from fleetgauge.plans.percentiles import exact_percentiles
from fleetgauge.schema import COST, DISTANCE, LABEL, LITERS, MILEAGE

SCORE, FLAG = "anomaly_score", "is_anomaly"
# The percentage of entries that raise an alert.
ALERT_PCT = 5
# Entry columns included in each alert.
ALERT_DETAILS = (
    "entry_date",
    "vehicle_id",
    "city",
    "fuel_type",
    LITERS,
    COST,
    DISTANCE,
    MILEAGE,
)


def alert_threshold(
    scored_df: DataFrame, score_column: str, alert_pct: float = ALERT_PCT
) -> float | None:
    """Return the threshold that the top `alert_pct` percent of scores strictly exceed, except for ties."""
    return exact_percentiles(scored_df, score_column, [100 - alert_pct])[0]


def approx_thresholds(
    entries: DataFrame,
    group_column: str = "vehicle_type",
    alert_pct: float = ALERT_PCT,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate per-group thresholds for cost per km, fuel per km and excess fuel in a single pass.

    The relative rank error of each threshold is at most 1 / `accuracy`.
    """
    return (
        entries.filter(F.isnotnull(group_column))
        .withColumns(consumption_features())
        .unpivot(
            group_column,
            ["cost_per_km", "fuel_per_km", "fuel_excess"],
            "measure_name",
            "value",
        )
        .filter(F.isnotnull("value"))
        .groupBy(group_column, "measure_name")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", 1 - alert_pct / 100, accuracy).alias(
                "threshold"
            ),
        )
    )


def fraud_alerts(flagged_df: DataFrame) -> DataFrame:
    """Return the flagged entries with the alert report's columns."""
    return flagged_df.filter(FLAG).select("entry_id", *ALERT_DETAILS, SCORE)


def top_alerts(alerts: DataFrame, limit: int = 20) -> DataFrame:
    """Return the highest-scoring alerts, ranked in `sort_order`. Ties are broken by lowest `entry_id`."""
    top_df = top_n_rows(alerts, limit, "sort_order", [F.desc(SCORE), "entry_id"])
    return top_df.withColumn("sort_order", F.col("sort_order").cast("int"))


def alert_summary(
    scored_df: DataFrame, alert_pcts: Sequence[float] = (1, 2, ALERT_PCT, 10)
) -> DataFrame:
    """Summarise the alerts at each alert rate, using one percentile computation for all thresholds."""
    thresholds = exact_percentiles(scored_df, SCORE, [100 - pct for pct in alert_pcts])
    return summarise_thresholds(scored_df, dict(zip(alert_pcts, thresholds)))


def summarise_thresholds(
    scored_df: DataFrame, thresholds: Mapping[float, float | None]
) -> DataFrame:
    """Return the alert count, lowest alert score, precision and recall for each alert rate and its threshold.

    Precision and recall use audited entries only. Like `labelled_fraud`, they are null without a label column.
    """
    has_label = F.lit(LABEL in scored_df.columns)
    label = F.col(LABEL) if LABEL in scored_df.columns else F.lit(None).cast("int")

    def build_metrics(alert_pct: float, threshold: float | None) -> Column:
        is_alert = F.col(SCORE) > threshold
        true_positives = F.count_if(is_alert & (label == 1))
        fraud_count = F.count_if(label == 1)
        return F.struct(
            F.lit(alert_pct).alias("alert_pct"),
            F.count("*").alias("entries"),
            F.when(has_label, fraud_count).alias("labelled_fraud"),
            F.min("entry_date").alias("first_date"),
            F.max("entry_date").alias("last_date"),
            F.count_if(is_alert).alias("alerts"),
            F.min(F.when(is_alert, F.col(SCORE))).alias("threshold"),
            F.when(
                has_label,
                ratio_or_zero(true_positives, F.count_if(is_alert & label.isin(0, 1))),
            ).alias("alert_precision"),
            F.when(has_label, ratio_or_zero(true_positives, fraud_count)).alias(
                "alert_recall"
            ),
        )

    metrics = F.array(*(build_metrics(*pair) for pair in thresholds.items()))
    return scored_df.agg(metrics.alias("outcomes")).select(F.inline("outcomes"))


def flag_fuel_per_km(entries: DataFrame, alert_pct: float = ALERT_PCT) -> DataFrame:
    """Flag the entries with the highest litres per km (0 if undefined), as a rule-based baseline for the model."""
    consumption_df = entries.withColumn("fuel_per_km", ratio_or_zero(LITERS, DISTANCE))
    threshold = F.lit(alert_threshold(consumption_df, "fuel_per_km", alert_pct)).cast(
        "double"
    )
    return consumption_df.withColumns(
        {"threshold": threshold, FLAG: F.col("fuel_per_km") > threshold}
    )


def fuel_per_km_alerts(entries: DataFrame, alert_pct: float = ALERT_PCT) -> DataFrame:
    """Return the entries flagged by the baseline rule, ranked by descending fuel per km."""
    flagged_df = flag_fuel_per_km(entries, alert_pct)
    alerts = flagged_df.filter(FLAG).select(
        "entry_id", *ALERT_DETAILS, "fuel_per_km", "threshold"
    )
    return with_row_number(alerts, "sort_order", [F.desc("fuel_per_km"), "entry_id"])


def vehicle_risk(flagged_df: DataFrame) -> DataFrame:
    """Return each vehicle's alert metrics and efficiency rank, computed from one aggregation to avoid a join."""
    totals = vehicle_totals(
        flagged_df,
        VEHICLE,
        fraud_label_count(flagged_df).alias("labelled_fraud"),
        F.count_if(FLAG).alias("alerts"),
        stable_sum(f"if({FLAG}, {COST}, null)").alias("alert_cost_inr"),
        F.max(F.when(F.col(FLAG), F.col(SCORE))).alias("top_score"),
    )
    return rank_totals(totals).selectExpr(
        "vehicle_id",
        "records AS entries",
        "labelled_fraud",
        RANK,
        "alerts",
        "alerts / records AS alert_rate",
        "alert_cost_inr",
        "top_score",
    )
