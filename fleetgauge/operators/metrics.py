"""Regression and classification metrics for evaluating predictions against ground truth."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import ratio_or_zero
from fleetgauge.operators.features import consumption_features
from fleetgauge.operators.selection import all_not_null
from fleetgauge.schema import LABEL, LITERS

CLASS_SCORES = ("precision_value", "recall_value", "f1_value")


def regression_errors(actual: Column, predicted: Column) -> list[Column]:
    """Return rmse, mae and r2 aggregates over rows with a non-null `actual`; r2 is null if `actual` is constant."""
    error = actual - predicted
    mse = F.avg(error * error)
    return [
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(error)).alias("mae"),
        F.when(
            F.min(actual) < F.max(actual), 1 - F.try_divide(mse, F.var_pop(actual))
        ).alias("r2"),
    ]


def expected_fuel_errors(
    entries: DataFrame, by: Sequence[str] = ("vehicle_type", "route_type")
) -> DataFrame:
    """Evaluate distance / mileage as a predictor of litres filled, the baseline for the consumption model."""
    return (
        entries.withColumns(consumption_features())
        .filter(all_not_null([*by, LITERS, "expected_fuel"]))
        .groupBy(*by)
        .agg(
            F.count("*").alias("entries"),
            *regression_errors(F.col(LITERS), F.col("expected_fuel"))
        )
    )


def classification_report(
    predictions_df: DataFrame, prediction_col: str = "is_anomaly"
) -> DataFrame:
    """Compute per-class precision, recall, F1 and support over labelled entries, plus accuracy and averages.

    Division by zero yields 0. Accuracy is reported in the F1 column.
    """
    is_fraud = F.col(LABEL) == 1
    is_flagged = F.col(prediction_col)
    summary_df = predictions_df.filter(F.col(LABEL).isin(0, 1)).agg(
        _class_scores(~is_fraud, ~is_flagged).alias("normal"),
        _class_scores(is_fraud, is_flagged).alias("fraud"),
        F.count_if(is_fraud == is_flagged).alias("correct"),
        F.count("*").alias("audited"),
    )
    normal = F.col("normal")
    fraud = F.col("fraud")
    total_support = F.col("audited")

    def build_row(
        name: str, support: Column, score_fn: Callable[[str], Column]
    ) -> Column:
        scores = (score_fn(metric).alias(metric) for metric in CLASS_SCORES)
        return F.struct(
            F.lit(name).alias("report_row"), *scores, support.alias("support")
        )

    def compute_accuracy(metric: str) -> Column:
        return (
            ratio_or_zero("correct", total_support)
            if metric == "f1_value"
            else F.lit(None).cast("double")
        )

    def compute_weighted_avg(metric: str) -> Column:
        return ratio_or_zero(
            normal[metric] * normal["support"] + fraud[metric] * fraud["support"],
            total_support,
        )

    rows = F.array(
        build_row("Normal", normal["support"], normal.getField),
        build_row("Fraud", fraud["support"], fraud.getField),
        build_row("accuracy", total_support, compute_accuracy),
        build_row(
            "macro avg",
            total_support,
            lambda metric: (normal[metric] + fraud[metric]) / 2,
        ),
        build_row("weighted avg", total_support, compute_weighted_avg),
    )
    return summary_df.select(F.inline(rows))


def _class_scores(actual: Column, predicted: Column) -> Column:
    tp = F.count_if(actual & predicted)
    num_predicted = F.count_if(predicted)
    support = F.count_if(actual)
    scores = (
        ratio_or_zero(tp, num_predicted),
        ratio_or_zero(tp, support),
        ratio_or_zero(2 * tp, num_predicted + support),
    )
    return F.struct(
        *(score.alias(name) for score, name in zip(scores, CLASS_SCORES)),
        support.alias("support")
    )
