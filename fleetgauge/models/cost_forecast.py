"""Forecast daily fuel cost for the whole fleet or for any number of series in parallel.

Spark aggregates the entries to one total per series and day, so a series' size is bounded by its date range.
Each fit produces one row of parameters, from which predictions are computed with native column expressions.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetgauge.functions.numeric import mean, stable_sum
from fleetgauge.models.cost_curve import (
    CHANGEPOINT_PRIOR,
    CURVE_SCHEMA,
    SEASONS,
    fit_curve,
)
from fleetgauge.operators.forecasts import (
    DAYS_PER_MONTH,
    HORIZON_MONTHS,
    days_after,
    collect_daily_series,
)
from fleetgauge.plans.staging import checkpointed, repartition_for_compute

# Nominal coverage of the prediction interval, and the corresponding z-score.
INTERVAL_WIDTH = 0.8
INTERVAL_Z_SCORE = NormalDist().inv_cdf(0.5 + INTERVAL_WIDTH / 2)
EFFECTS = tuple(f"{season}_effect" for season in SEASONS)

_SERIES_COLUMNS = ("observed_dates", "first_date", "last_date", "history_days", "curve")
_TREND_SQL = """aggregate(bends, start_inr + slope_inr * datediff(cost_date, first_date),
    (level, bend) -> level + bend.slope_change * greatest(unix_date(cost_date) - bend.day, 0))"""

log = logging.getLogger(__name__)


def _seasonal_effect_sql(season: str) -> str:
    period, _ = SEASONS[season]
    angle = (
        f"2 * pi() * wave.harmonic * pmod(unix_date(cost_date), {period}d) / {period}d"
    )
    return f"aggregate({season}_waves, 0d, (sum, wave) -> sum + wave.sine * sin({angle}) + wave.cosine * cos({angle}))"


@dataclass(frozen=True)
class CostForecast:
    """A forecast model with one row per series, holding its keys, observed dates and fitted curve."""

    series: DataFrame

    @classmethod
    def fit(
        cls,
        daily_costs: DataFrame,
        group_cols: Sequence[str] = (),
        changepoint_prior: float = CHANGEPOINT_PRIOR,
    ) -> "CostForecast":
        """Fit each series in the output of `daily_cost`. A single-day series gets no curve and null predictions.

        A fit that does not converge keeps its best curve, has `curve.converged` set to false and logs a warning.
        """
        null_curve = dict.fromkeys(StructType.fromDDL(CURVE_SCHEMA).names)

        @F.pandas_udf(CURVE_SCHEMA)
        def fit_curve_udf(days: pd.Series, costs: pd.Series) -> pd.DataFrame:
            curves = (
                fit_curve(d, c, changepoint_prior) if len(d) > 1 else null_curve
                for d, c in zip(days, costs)
            )
            return pd.DataFrame(curves)

        histories = collect_daily_series(
            (
                repartition_for_compute(daily_costs, *group_cols)
                if group_cols
                else daily_costs
            ),
            group_cols,
        )
        curve = fit_curve_udf(
            F.transform("observed_dates", F.unix_date), "observed_costs"
        )
        series = checkpointed(
            histories.withColumn("curve", curve).select(*group_cols, *_SERIES_COLUMNS)
        )
        num_unconverged, first = (
            series.where("NOT curve.converged")
            .agg(F.count("*"), F.min(F.struct(*group_cols, "last_date")))
            .first()
        )
        if num_unconverged:
            log.warning(
                "The fit of %d series did not converge, the first being %s",
                num_unconverged,
                first.asDict(),
            )
        return cls(series)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CostForecast":
        return cls(spark.read.parquet(path))

    @property
    def by(self) -> list[str]:
        return [name for name in self.series.columns if name not in _SERIES_COLUMNS]

    def save(self, path: str) -> None:
        self.series.write.parquet(path)

    def predict(
        self, days_ahead: int = 12 * DAYS_PER_MONTH, with_history: bool = False
    ) -> DataFrame:
        """Forecast `days_ahead` days past each series' last date, optionally including its observed dates."""
        future_dates = days_after("last_date", days_ahead)
        return self.predict_on(
            F.concat("observed_dates", future_dates) if with_history else future_dates
        )

    def predict_on(self, dates: Column) -> DataFrame:
        """Return the trend, seasonal effects, prediction and interval for each series and date in the array `dates`.

        The prediction interval combines daily noise with trend uncertainty, which grows with `days_ahead`.
        """
        passthrough_cols = [*self.by, "history_days", "last_date"]
        exploded_df = self.series.select(
            *passthrough_cols,
            "first_date",
            "curve.*",
            F.explode(dates).alias("cost_date"),
        )
        components = exploded_df.selectExpr(
            *passthrough_cols,
            "cost_date",
            "datediff(cost_date, last_date) AS days_ahead",
            "cost_date > last_date AS is_future",
            f"{_TREND_SQL} AS trend_inr",
            *(
                f"{_seasonal_effect_sql(season)} AS {effect}"
                for season, effect in zip(SEASONS, EFFECTS)
            ),
            "noise_variance",
            "drift_variance",
        )
        seasonality = F.expr(" + ".join(["1", *EFFECTS]))
        trend_variance = (
            F.col("drift_variance") * F.greatest("days_ahead", F.lit(0)) ** 3
        )
        forecast = F.col("trend_inr") * seasonality
        margin = INTERVAL_Z_SCORE * F.sqrt(
            F.col("noise_variance") + trend_variance * seasonality * seasonality
        )
        forecast_cols = {
            "predicted_cost_inr": forecast,
            "lower_bound_inr": forecast - margin,
            "upper_bound_inr": forecast + margin,
        }
        return components.withColumns(forecast_cols).drop(
            "noise_variance", "drift_variance"
        )

    def trend_changes(self) -> DataFrame:
        """Return each changepoint's date, trend level, and slopes before and after, in rupees per day per day."""
        changepoints = self.series.select(
            *self.by, "first_date", "curve.*", F.inline("curve.bends")
        )
        slope_before_sql = "aggregate(bends, slope_inr, (slope, bend) -> slope + if(bend.day < day, bend.slope_change, 0))"
        return changepoints.withColumn(
            "cost_date", F.date_from_unix_date("day")
        ).selectExpr(
            *self.by,
            "cost_date AS change_date",
            f"{_TREND_SQL} AS trend_inr",
            f"{slope_before_sql} AS slope_before_inr",
            f"{slope_before_sql} + slope_change AS slope_after_inr",
            "slope_change AS slope_change_inr",
        )


def backtest(
    daily_costs: DataFrame, horizons: Sequence[int] = HORIZON_MONTHS
) -> DataFrame:
    """For each horizon, hold out that many of the most recent months, forecast them, and compute error metrics.

    The horizons are fitted in parallel as separate series. The baseline predicts the mean daily training cost.
    """
    daily_costs = checkpointed(daily_costs)
    last_date = F.lit(daily_costs.agg(F.max("cost_date")).first()[0]).cast("date")
    folds = daily_costs.withColumn(
        "horizon_months", F.explode(F.lit(list(horizons)))
    ).withColumn(
        "cutoff_date", F.date_sub(last_date, F.col("horizon_months") * DAYS_PER_MONTH)
    )
    train_df = folds.where("cost_date <= cutoff_date")
    baselines = train_df.groupBy("horizon_months").agg(
        mean("cost_inr").alias("baseline")
    )
    predictions = CostForecast.fit(train_df, ["horizon_months"]).predict_on(
        F.sequence("last_date", last_date)
    )
    return (
        folds.where("cost_date > cutoff_date")
        .join(predictions, ["horizon_months", "cost_date"], "left")
        .join(baselines, "horizon_months", "left")
        .groupBy("horizon_months", "cutoff_date")
        .agg(
            F.expr("coalesce(max(history_days), 0) AS train_days"),
            F.expr("int(count(*)) AS test_days"),
            stable_sum("cost_inr").alias("actual_cost_inr"),
            F.expr("avg(abs(cost_inr - baseline)) AS baseline_mae"),
            F.expr("sum(predicted_cost_inr) AS forecast_cost_inr"),
            F.expr("avg(abs(cost_inr - predicted_cost_inr)) AS mae"),
            F.expr(
                "avg(double(cost_inr BETWEEN lower_bound_inr AND upper_bound_inr)) AS band_coverage"
            ),
        )
    )
