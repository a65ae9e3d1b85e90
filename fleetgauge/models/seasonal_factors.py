"""Multiplicative seasonal model of daily spending per city.

Expected cost is the product of city, year, month and weekday factors. The factors are estimated by iterative
proportional fitting, so that expected and actual totals match for every level of each factor.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.dates import month_index
from fleetgauge.operators.breakdowns import daily_cost
from fleetgauge.plans.staging import checkpointed
from fleetgauge.schema import COST

# Convergence tolerance: the maximum relative difference between a factor level's expected and actual totals.
TOLERANCE = 1e-9
MAX_ITERATIONS = 500
ANDERSON_HISTORY_SIZE = 12


def seasonal_expected_cost(entries: DataFrame, group_column: str = "city") -> DataFrame:
    """Return the actual cost, expected cost and their ratio per group and day, counting only positive costs.

    Group factors are computed on the executors from each group's own days and are never collected. Each iteration
    runs one aggregation that returns a row per calendar cell (year, month, weekday), or 84 per year.
    """
    cell = (month_index("cost_date") * 7 + F.weekday("cost_date")).alias("cell")
    groups = checkpointed(
        daily_cost(entries.filter(F.col(COST) > 0), [group_column])
        .groupBy(group_column)
        .agg(
            F.sum("cost_inr").alias("cost"),
            F.collect_list(F.struct(cell, "cost_date", "cost_inr")).alias("days"),
        )
    )
    return _fit_factors(groups).selectExpr(
        group_column,
        "cost_date AS entry_date",
        "cost_inr AS actual_cost_inr",
        "expected_cost_inr",
        "try_divide(cost_inr, expected_cost_inr) AS cost_ratio",
    )


def _fit_factors(groups: DataFrame) -> DataFrame:
    """Alternately update the group and calendar factors until expected totals converge to the actual totals."""
    daily_estimates = _allocate_cost(groups)
    log_weights, iterates, corrections = 0.0, [], []
    for _ in range(MAX_ITERATIONS):
        cell_totals = sorted(
            daily_estimates.groupBy("cell")
            .sum("cost_inr", "expected_cost_inr")
            .collect()
        )
        if not cell_totals:
            return daily_estimates
        cells, actual, expected = map(np.array, zip(*cell_totals))
        correction = np.log(_calendar_correction(cells, actual, expected))
        if abs(correction).max() < TOLERANCE:
            return daily_estimates
        if corrections and abs(correction).max() > abs(corrections[-1]).max():
            iterates, corrections = [], []
        iterates.append(log_weights + correction)
        corrections.append(correction)
        log_weights = _anderson_extrapolate(
            iterates[-ANDERSON_HISTORY_SIZE:], corrections[-ANDERSON_HISTORY_SIZE:]
        )
        daily_estimates = _allocate_cost(
            groups, dict(zip(cells.tolist(), np.exp(log_weights).tolist()))
        )
    raise ArithmeticError(
        f"The seasonal factors did not balance within {MAX_ITERATIONS} sweeps."
    )


def _allocate_cost(
    groups: DataFrame, weights: dict[int, float] | None = None
) -> DataFrame:
    """Allocate each group's cost across its days in proportion to their cell weights, or evenly without weights."""

    def get_weight(cell: Column) -> Column:
        if weights is None:
            return F.lit(1.0)
        dense_weights = [
            weights.get(cell_id, 0.0)
            for cell_id in range(min(weights), max(weights) + 1)
        ]
        return F.from_json(F.lit(json.dumps(dense_weights)), "array<double>")[
            cell - min(weights)
        ]

    factor = F.col("cost") / F.aggregate(
        "days", F.lit(0.0), lambda acc, day: acc + get_weight(day["cell"])
    )
    days = (
        groups.withColumn("factor", factor).select("*", F.inline("days")).drop("days")
    )
    return days.withColumn(
        "expected_cost_inr", F.col("factor") * get_weight(F.col("cell"))
    )


def _calendar_correction(
    cells: np.ndarray, actual: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Return each cell's product of year, month and weekday factors that scales `expected` to the actual totals."""
    levels = [
        np.unique(level, return_inverse=True)[1]
        for level in (cells // 84, cells // 7 % 12, cells % 7)
    ]
    correction = np.ones(len(cells))
    for level in levels * 50:
        correction *= (
            np.bincount(level, actual) / np.bincount(level, expected * correction)
        )[level]
    return correction


def _anderson_extrapolate(
    iterates: list[np.ndarray], corrections: list[np.ndarray]
) -> np.ndarray:
    """Return the combination of recent iterates that minimises the combined correction (Anderson acceleration).

    Plain iteration converges slowly when cities enter or leave the data, because city and year are then confounded.
    """
    coefficients = np.linalg.lstsq(
        np.diff(corrections, axis=0).T, corrections[-1], rcond=1e-10
    )[0]
    return iterates[-1] - np.diff(iterates, axis=0).T @ coefficients
