import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs import forecast as forecast_job
from fleetgauge.models.cost_forecast import EFFECTS, CostForecast
from fleetgauge.models.seasonal_factors import seasonal_expected_cost
from fleetgauge.models.vehicle_forecast import forecast_vehicles
from fleetgauge.operators.forecasts import BAND_COLUMNS, MONTHLY_AMOUNTS
from fleetgauge.plans.staging import create_small_dataframe
from fleetgauge.queries import forecast
from fleetgauge.queries.streams_sql import STREAM_DAILY_COST
from fleetgauge.schema import COST, InputError
from fleetgauge.sources.tables import get_output_folder, read_log
from tests.support import (
    assert_same_rows,
    day,
    entries,
    make_entry,
    to_indexed_pandas,
    read_csv_report,
    run_duckdb_sql,
)

START_DATE = day("2022-01-01")
SERIES_SCHEMA = "series string, cost_date date, cost_inr double"


def date_from_offset(offset_days: int) -> datetime.date:
    return START_DATE + datetime.timedelta(int(offset_days))


def true_cost(days: np.ndarray) -> np.ndarray:
    """Return the noise-free cost: a trend peaking on day 500 with three multiplicative seasonal components."""
    trend = 1000 + days - 1.5 * np.maximum(days - 500, 0)
    seasonalities = ((0.2, 365.25), (0.1, 7), (0.05, 30.5))
    return trend * (
        1
        + sum(
            amplitude * np.sin(2 * np.pi * days / period)
            for amplitude, period in seasonalities
        )
    )


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(2)
    days = np.arange(1096)
    costs = true_cost(days) + rng.normal(0, 20, len(days))
    rows = [("whole", date_from_offset(n), costs[n]) for n in days]
    rows += [
        ("gapped", date_from_offset(n), costs[n])
        for n in days
        if n % 5 == 0 or not 200 < n < 300 and n % 3
    ]
    rows += [("constant", date_from_offset(n), 50.0) for n in range(400)] + [
        ("zero", date_from_offset(n), 0.0) for n in range(30)
    ]
    rows += [
        ("single", START_DATE, 5.0),
        ("pair", START_DATE, 5.0),
        ("pair", date_from_offset(1), 6.0),
    ]
    return create_small_dataframe(spark, rows, SERIES_SCHEMA)


@pytest.fixture(scope="module")
def planted_model(planted):
    return CostForecast.fit(planted, ["series"])


@pytest.fixture(scope="module")
def daily(spark, medium_dir) -> pd.DataFrame:
    return to_indexed_pandas(
        forecast.forecast_daily_cost(spark, medium_dir), "cost_date"
    )


@pytest.mark.parametrize("series", ["whole", "gapped"])
def test_recovers_and_extrapolates_synthetic_trend_and_seasonality(
    planted_model, series
):
    predicted = to_indexed_pandas(
        planted_model.predict(180).where(F.col("series") == series), "cost_date"
    )
    assert predicted.predicted_cost_inr.to_numpy() == pytest.approx(
        true_cost(np.arange(1096, 1276)), rel=0.015
    )
    margin = (predicted.upper_bound_inr - predicted.lower_bound_inr) / 2
    assert (
        margin.iloc[0] == pytest.approx(1.2816 * 20, rel=0.08)
        and margin.iloc[-1] > margin.iloc[0]
    )

    changepoints = to_indexed_pandas(
        planted_model.trend_changes().where(F.col("series") == series), "change_date"
    )
    assert changepoints.slope_change_inr[
        date_from_offset(440) : date_from_offset(560)
    ].sum() == pytest.approx(-1.5, abs=0.1)
    main_changepoint = changepoints.loc[changepoints.slope_change_inr.idxmin()]
    assert main_changepoint.trend_inr == pytest.approx(
        1000 + (main_changepoint.name - START_DATE).days, rel=0.01
    )
    assert changepoints.slope_after_inr.iloc[-1] == pytest.approx(-0.5, abs=0.05)


def test_handles_short_and_constant_series(planted_model):
    predicted = to_indexed_pandas(planted_model.predict(30), "series")[
        list(BAND_COLUMNS)
    ]
    assert predicted.loc["single"].isna().all(axis=None) and np.isfinite(
        predicted.drop("single")
    ).all(axis=None)
    assert predicted.loc["constant"].to_numpy() == pytest.approx(50, abs=0.1)
    assert predicted.loc["zero"].to_numpy() == pytest.approx(0, abs=0.01)


def test_sparse_and_short_series_keep_all_seasonalities_without_diverging(spark):
    rng = np.random.default_rng(5)
    histories = [
        rng.choice(1080, rng.integers(30, 51), replace=False) for _ in range(40)
    ]
    histories += [np.arange(num_days) for num_days in range(20, 360, 15)]
    rows = [
        (str(series_id), date_from_offset(n), rng.lognormal(7, 0.7))
        for series_id, days in enumerate(histories)
        for n in days
    ]
    series_df = create_small_dataframe(spark, rows, SERIES_SCHEMA)
    model = CostForecast.fit(series_df, ["series"])
    assert model.series.where("curve.converged").count() == len(histories)

    predicted = to_indexed_pandas(model.predict())
    assert (predicted.groupby("series")[list(EFFECTS)].std() > 0).all(axis=None)
    monthly_means = predicted.groupby(
        ["series", (predicted.days_ahead - 1) // 30]
    ).predicted_cost_inr.mean()
    assert (
        (monthly_means / to_indexed_pandas(series_df).groupby("series").cost_inr.mean())
        .between(0.5, 2)
        .all()
    )


def test_reloaded_single_series_model_matches_grouped_model(
    spark, planted, planted_model, folder
):
    CostForecast.fit(planted.where("series = 'gapped'").repartition(5)).save(folder)
    expected_df = planted_model.predict(60).where("series = 'gapped'").drop("series")
    assert_same_rows(CostForecast.load(spark, folder).predict(60), expected_df)


def test_daily_forecast_fits_history(daily):
    past = daily[~daily.is_future]
    future = daily[daily.is_future]
    assert len(future) == 360 and future.actual_cost_inr.isna().all()
    assert past.predicted_cost_inr.sum() == pytest.approx(
        past.actual_cost_inr.sum(), rel=0.01
    )
    assert (
        0.75
        <= past.actual_cost_inr.between(
            past.lower_bound_inr, past.upper_bound_inr
        ).mean()
        <= 0.85
    )
    assert (
        past.actual_cost_inr - past.predicted_cost_inr
    ).std() < 0.8 * past.actual_cost_inr.std()


def test_components_reconstruct_forecast_and_seasonality_is_periodic(
    spark, medium_dir, daily
):
    components = to_indexed_pandas(
        forecast.forecast_components(spark, medium_dir), "cost_date"
    )
    reconstructed = components.trend_inr * (1 + components[list(EFFECTS)].sum(axis=1))
    assert reconstructed.to_numpy() == pytest.approx(daily.predicted_cost_inr)
    future = components[components.is_future]
    assert np.diff(future.trend_inr, 2) == pytest.approx(0, abs=1e-6)
    for effect, window_days in ((future.weekly_effect, 7), (future.monthly_effect, 61)):
        assert effect.rolling(window_days).sum().dropna().to_numpy() == pytest.approx(
            0, abs=1e-9
        )

    changepoints = to_indexed_pandas(
        forecast.cost_trend_changes(spark, medium_dir), "change_date"
    )
    assert changepoints.trend_inr.to_numpy() == pytest.approx(
        components.trend_inr[changepoints.index]
    )
    assert changepoints.slope_after_inr.iloc[-1] == pytest.approx(
        np.diff(future.trend_inr)[0]
    )


def test_monthly_forecasts_aggregate_daily_forecast_and_are_published(
    spark, medium_dir, daily
):
    future, expected = daily[daily.is_future], []
    last_month = f"{daily[~daily.is_future].index.max():%Y-%m}"
    for horizon in (3, 6, 12):
        for month, month_rows in future.head(30 * horizon).groupby(
            lambda date: f"{date:%Y-%m}"
        ):
            expected += [
                (horizon, month, len(month_rows), *month_rows[list(BAND_COLUMNS)].sum())
            ] * (month > last_month)
    assert_same_rows(forecast.forecast_monthly_cost(spark, medium_dir), expected)

    twelve_month_rows = [row[1:] for row in expected if row[0] == 12]
    version = forecast_job.ensure_forecast(
        entries(spark), get_output_folder(spark, medium_dir)
    )
    assert version.facts["history_days"] == len(daily) - 360
    assert read_csv_report(version / "report").forecast_month.tolist() == [
        row[0] for row in twelve_month_rows
    ]
    assert_same_rows(
        forecast.saved_forecast_view(spark, medium_dir).drop("months_ahead"),
        twelve_month_rows[:6],
    )


def test_saved_forecast_tracks_feed_actuals(spark, medium_dir, daily):
    comparison = to_indexed_pandas(
        forecast.forecast_vs_feed_actuals(spark, medium_dir), "cost_date"
    )
    pd.testing.assert_frame_equal(
        comparison[list(BAND_COLUMNS)],
        daily[daily.is_future].head(90)[list(BAND_COLUMNS)],
    )
    actuals = {
        row[0]: row[2]
        for row in run_duckdb_sql(medium_dir, STREAM_DAILY_COST)[1]
        if row[0] in comparison.index
    }
    observed = comparison.dropna()
    assert observed.actual_cost_inr.to_dict() == pytest.approx(actuals)
    assert (
        observed.outside_band
        != observed.actual_cost_inr.between(
            observed.lower_bound_inr, observed.upper_bound_inr
        )
    ).all()
    assert observed.predicted_cost_inr.sum() == pytest.approx(
        observed.actual_cost_inr.sum(), rel=0.1
    )


def test_backtest_outperforms_mean_baseline_on_holdout(spark, medium_dir, daily):
    actual = daily.actual_cost_inr.dropna()
    results = forecast.backtest_cost_forecast(spark, medium_dir).collect()
    assert sorted(result.horizon_months for result in results) == [3, 6, 12]
    for result in results:
        assert result.cutoff_date == actual.index.max() - datetime.timedelta(
            30 * result.horizon_months
        )
        train = actual[actual.index <= result.cutoff_date]
        test = actual[actual.index > result.cutoff_date]
        metrics = (
            result.train_days,
            result.test_days,
            result.actual_cost_inr,
            result.baseline_mae,
        )
        assert metrics == pytest.approx(
            (len(train), len(test), test.sum(), (test - train.mean()).abs().mean())
        )
        assert result.forecast_cost_inr == pytest.approx(test.sum(), rel=0.1)
        assert result.mae < 0.85 * result.baseline_mae and result.band_coverage > 0.65


def test_city_forecasts_are_close_to_trailing_year_mean(spark, medium_dir):
    monthly_forecast = to_indexed_pandas(
        forecast.forecast_cost_by_city(spark, medium_dir), "city", "forecast_month"
    )
    within_tolerance = []
    for city, rows in to_indexed_pandas(read_log(spark, medium_dir)).groupby("city"):
        costs = rows.groupby("entry_date")[COST].sum()
        city_forecast = monthly_forecast.loc[city]
        assert (city_forecast.history_days == len(costs)).all()
        assert city_forecast.index[0] == str(pd.Period(costs.index.max(), "M") + 1)
        assert (city_forecast[list(MONTHLY_AMOUNTS)].notna() == (len(costs) > 1)).all(
            axis=None
        )
        assert (
            (
                city_forecast.forecasted_cost_inr
                / city_forecast.days_covered
                / costs.mean()
            )
            .dropna()
            .between(0.5, 2)
            .all()
        )
        if len(costs) >= 730:
            trailing_mean = costs[
                costs.index > costs.index.max() - datetime.timedelta(365)
            ].mean()
            within_tolerance.append(
                abs(
                    city_forecast.forecasted_cost_inr.sum()
                    / city_forecast.days_covered.sum()
                    / trailing_mean
                    - 1
                )
                < 0.25
            )
    assert np.mean(within_tolerance) >= 2 / 3


@pytest.mark.parametrize(
    "query", [forecast.forecast_cost_by_city, forecast.forecast_cost_by_vehicle]
)
def test_edge_case_forecasts_are_finite_and_within_bounds(spark, odd_dir, query):
    monthly_forecast = to_indexed_pandas(query(spark, odd_dir)).dropna()
    assert np.isfinite(monthly_forecast[list(MONTHLY_AMOUNTS)]).all(axis=None) and len(
        monthly_forecast
    )
    assert monthly_forecast.forecasted_cost_inr.between(
        monthly_forecast.lower_bound_inr, monthly_forecast.upper_bound_inr
    ).all()


def test_vehicle_forecasts_are_accurate_on_holdout_year(spark, medium_dir):
    log_df = read_log(spark, medium_dir)
    train_df = log_df.where("entry_date < date'2025-01-01'")
    # The log ends in mid-December, so only eleven full months can be compared.
    predicted = to_indexed_pandas(
        forecast_vehicles(train_df, months=11), "vehicle_id", "forecast_month"
    )
    assert (
        len(predicted) == 11 * train_df.select("vehicle_id").dropna().distinct().count()
    )

    def get_monthly_cost(lag_months: int) -> pd.Series:
        month = F.date_format(F.add_months("entry_date", lag_months), "yyyy-MM").alias(
            "month"
        )
        costs = to_indexed_pandas(
            log_df.groupBy("vehicle_id", month).agg(F.sum(COST).alias(COST)).dropna(),
            "vehicle_id",
            "month",
        )
        return costs[COST].reindex(predicted.index, fill_value=0.0)

    actual = get_monthly_cost(0)
    prior_year = get_monthly_cost(12)
    assert predicted.forecasted_cost_inr.sum() == pytest.approx(actual.sum(), rel=0.1)
    assert (predicted.forecasted_cost_inr - actual).abs().mean() < 0.8 * (
        prior_year - actual
    ).abs().mean()
    assert (
        0.78
        < actual.between(predicted.lower_bound_inr, predicted.upper_bound_inr).mean()
        < 0.95
    )


def test_inactive_vehicle_is_forecast_as_out_of_service(spark):
    active_rows = [
        make_entry(n, vehicle="running", date=str(date_from_offset(n)))
        for n in range(300)
    ]
    retired_rows = [
        make_entry(-n, vehicle="retired", date=str(date_from_offset(n)), cost=1.0)
        for n in range(1, 100)
    ]
    monthly_forecast = to_indexed_pandas(
        forecast_vehicles(entries(spark, *active_rows, *retired_rows), months=1),
        "vehicle_id",
    )
    assert monthly_forecast.forecasted_cost_inr["running"] == pytest.approx(
        30 * 900, rel=0.05
    )
    assert (
        monthly_forecast.in_service["retired"]
        < 1e-6
        < 0.95
        < monthly_forecast.in_service["running"]
    )


def test_vehicle_with_only_null_dates_has_null_forecast_amounts(spark):
    log_df = entries(
        spark,
        make_entry(1),
        make_entry(2, date="2024-03-01"),
        make_entry(3, date=None),
        make_entry(4, vehicle="VH2", date=None),
    )
    monthly_forecast = to_indexed_pandas(
        forecast_vehicles(log_df, months=2), "vehicle_id"
    )
    assert monthly_forecast.history_fills.tolist() == [2, 2, 0, 0]
    assert monthly_forecast[list(MONTHLY_AMOUNTS)].isna().sum(axis=1).tolist() == [
        0,
        0,
        3,
        3,
    ]


def assert_decomposition_consistent(daily_costs: pd.DataFrame) -> None:
    """Assert that expected cost is a product of the four factors and matches the actual marginal totals."""
    dates = pd.to_datetime(daily_costs.entry_date).dt
    factors = pd.DataFrame(
        {
            "city": daily_costs.city,
            "year": dates.year,
            "month": dates.month,
            "weekday": dates.weekday,
        }
    )
    for factor in factors:
        totals = daily_costs.groupby(factors[factor])[
            ["expected_cost_inr", "actual_cost_inr"]
        ].sum()
        assert totals.expected_cost_inr.to_numpy() == pytest.approx(
            totals.actual_cost_inr, rel=1e-8
        )
    design_matrix = pd.get_dummies(factors.astype(str)).to_numpy(float)
    log_costs = np.log(daily_costs.expected_cost_inr.to_numpy())
    assert design_matrix @ np.linalg.lstsq(design_matrix, log_costs)[
        0
    ] == pytest.approx(log_costs, abs=1e-8)
    assert daily_costs.cost_ratio.to_numpy() == pytest.approx(
        daily_costs.actual_cost_inr / daily_costs.expected_cost_inr
    )


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_seasonal_factors_preserve_marginal_totals(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    daily_costs = to_indexed_pandas(
        forecast.seasonal_expected_cost(spark, data_dir), "city", "entry_date"
    )
    source_totals = (
        to_indexed_pandas(read_log(spark, data_dir).where(F.col(COST) > 0))
        .groupby(["city", "entry_date"])[COST]
        .sum()
    )
    assert daily_costs.actual_cost_inr.to_dict() == pytest.approx(
        source_totals.to_dict()
    )
    assert_decomposition_consistent(daily_costs.reset_index())


def test_seasonal_factors_preserve_marginal_totals_with_minimal_date_overlap(spark):
    day_ranges = {
        "first": range(0, 366),
        "second": range(364, 731),
        "third": range(729, 1090),
    }
    rows = [
        (city, n, 10.0 ** len(city) * (1 + n // 365) ** 3 + n % 11)
        for city in day_ranges
        for n in day_ranges[city]
    ]
    log_rows = [
        make_entry(entry_id, city=city, date=str(date_from_offset(n)), cost=cost)
        for entry_id, (city, n, cost) in enumerate(rows)
    ]
    assert_decomposition_consistent(
        to_indexed_pandas(seasonal_expected_cost(entries(spark, *log_rows)))
    )
    assert seasonal_expected_cost(entries(spark)).isEmpty()


def test_forecast_raises_on_too_few_dates_or_missing_columns(spark, folder):
    for log_df in (
        entries(spark),
        entries(spark, make_entry(1), make_entry(2, date=None)),
    ):
        with pytest.raises(InputError, match="two dates"):
            forecast_job.forecast_cost(log_df, folder)
    with pytest.raises(InputError, match=COST):
        forecast_job.forecast_cost(log_df.drop(COST), folder)
