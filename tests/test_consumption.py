import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs import consumption as consumption_job
from fleetgauge.models.consumption import (
    FEATURES,
    BoostingSettings,
    ConsumptionModel,
    with_model_inputs,
    with_train_test_split,
)
from fleetgauge.models.trips import TRIP_RANGES, TripHistory, estimate_trips
from fleetgauge.queries import consumption, streams
from fleetgauge.queries.consumption_sql import VALIDATE_PLANNED_TRIPS
from fleetgauge.queries.streams_sql import STREAM_UPSERT_ENTRIES
from fleetgauge.schema import (
    CATEGORIES,
    COST,
    DISTANCE,
    LITERS,
    MILEAGE,
    PRICE,
    InputError,
)
from fleetgauge.sources.outputs import VersionedOutput
from fleetgauge.sources.tables import get_output_folder, read_log, read_trips
from tests.support import (
    assert_same_rows,
    day,
    entries,
    make_entry,
    to_indexed_pandas,
    run_duckdb_sql,
    make_trip,
    make_trips_df,
)

SMALL_BOOSTING_SETTINGS = BoostingSettings(trees=5)


@pytest.fixture(scope="module")
def trained(spark, small_dir, small_log) -> pd.DataFrame:
    """Train with the full settings and return the predictions. The model is persisted for queries that load it."""
    predictions = to_indexed_pandas(
        consumption.train_consumption_model(spark, small_dir), "entry_id"
    )
    return predictions.join(to_indexed_pandas(small_log, "entry_id").vehicle_type)


@pytest.fixture
def saved(spark, small_dir, trained, monkeypatch) -> VersionedOutput:
    """Return the versioned output holding the trained model, and make any attempt to retrain fail."""
    monkeypatch.delattr(ConsumptionModel, "fit")
    return VersionedOutput(
        spark, get_output_folder(spark, small_dir), consumption_job.OUTPUT
    )


@pytest.fixture(scope="module")
def odd_model(spark, odd_dir) -> ConsumptionModel:
    return ConsumptionModel.fit(read_log(spark, odd_dir), SMALL_BOOSTING_SETTINGS)


def rmse(predictions: pd.DataFrame) -> float:
    return math.sqrt(
        ((predictions.actual_liters - predictions.predicted_liters) ** 2).mean()
    )


def test_split_holds_out_20_percent_of_large_groups_regardless_of_row_order(
    spark, medium_dir
):
    log_df = read_log(spark, medium_dir)
    is_test = (
        to_indexed_pandas(
            consumption.split_train_test(spark, medium_dir), "entry_id"
        ).split_name
        == "test"
    )
    shuffled = to_indexed_pandas(
        with_train_test_split(log_df.repartition(7, "city")), "entry_id"
    )
    assert (shuffled.is_test == is_test).all()
    for group_keys in (
        shuffled.city,
        shuffled.vehicle_id,
        shuffled.index // 3000,
        shuffled.index > 0,
    ):
        counts = is_test.groupby(group_keys).agg(["size", "sum"]).query("size >= 500")
        assert (
            (counts["sum"] - 0.2 * counts["size"]).abs() < 1.5 * counts["size"] ** 0.5
        ).all()


def test_model_outperforms_mean_baseline_on_holdout(small_log, trained, saved):
    assert (
        trained.actual_liters.to_dict()
        == to_indexed_pandas(small_log, "entry_id")[LITERS].dropna().to_dict()
    )
    assert np.isfinite(trained.predicted_liters).all()
    metadata = saved.require().facts
    assert metadata["held_out"]["rmse"] == pytest.approx(rmse(trained[trained.is_test]))
    assert metadata["held_out"]["mae"] < 0.4 * metadata["held_out"]["baseline_mae"]
    assert (metadata["settings"]["trees"], len(metadata["importances"])) == (300, 10)


def test_small_log_produces_no_large_negative_predictions(trained):
    assert trained.predicted_liters[trained.actual_liters > 0].min() > -5


@pytest.mark.usefixtures("saved")
def test_loaded_model_holdout_metrics_match_pandas_reference(spark, small_dir, trained):
    expected = []
    training_mean = trained.actual_liters[~trained.is_test].mean()
    for vehicle_type, group in [(None, trained), *trained.groupby("vehicle_type")]:
        holdout = group[group.is_test]
        metrics = [None] * 4
        if len(holdout):
            r2 = (
                1 - rmse(holdout) ** 2 / holdout.actual_liters.var(ddof=0)
                if holdout.actual_liters.nunique() > 1
                else None
            )
            residuals = (
                holdout.actual_liters - holdout.predicted_liters,
                holdout.actual_liters - training_mean,
            )
            metrics = (
                rmse(holdout),
                residuals[0].abs().mean(),
                r2,
                residuals[1].abs().mean(),
            )
        expected.append((vehicle_type, len(group), len(holdout), *metrics))
    assert_same_rows(
        consumption.consumption_holdout_metrics(spark, small_dir), expected
    )


@pytest.mark.usefixtures("saved")
def test_distance_and_mileage_have_highest_feature_importance(spark, small_dir):
    importances = to_indexed_pandas(
        consumption.consumption_feature_importance(spark, small_dir), "sort_order"
    )
    assert (
        importances.index.tolist() == list(range(1, 11))
        and importances.feature.isin(FEATURES).all()
    )
    assert (
        importances.importance.is_monotonic_decreasing
        and 10 / 13 <= importances.importance.sum() <= 1
    )
    assert set(importances.feature.head(2)) == {DISTANCE, MILEAGE}


def test_learning_curve_ends_at_full_model_rmse(spark, small_log, trained, saved):
    curve = to_indexed_pandas(
        ConsumptionModel.load(spark, saved.require() / "model").learning_curve(
            small_log
        ),
        "round_no",
    )
    assert (
        curve.index.tolist() == list(range(1, 301))
        and curve.train_rmse[300] < curve.train_rmse[1]
    )
    assert curve.loc[300].tolist() == pytest.approx(
        [rmse(trained[~trained.is_test]), rmse(trained[trained.is_test])]
    )


@pytest.mark.usefixtures("saved")
def test_feed_entries_are_scored_unless_category_is_unknown(
    spark, small_dir, small_log
):
    columns, rows = run_duckdb_sql(small_dir, STREAM_UPSERT_ENTRIES)
    feed = pd.DataFrame(rows, columns=columns).set_index("entry_id").sort_index()
    log = to_indexed_pandas(small_log)
    is_known = np.all(
        [
            feed[column].fillna("nan").isin(log[column].fillna("nan"))
            for column in CATEGORIES
        ],
        axis=0,
    )
    predictions = to_indexed_pandas(
        consumption.predict_feed_consumption(spark, small_dir), "entry_id"
    )
    assert (
        predictions.status.tolist()
        == np.where(is_known, "ok", "unknown_category").tolist()
    )
    assert (
        predictions.predicted_liters.notna() == is_known
    ).all() and not is_known.all()
    actual = predictions.actual_liters[is_known]
    assert (actual - predictions.predicted_liters).abs().mean() < 0.5 * (
        actual - log[LITERS].mean()
    ).abs().mean()


@pytest.mark.usefixtures("saved")
def test_batch_and_streaming_estimates_match_for_valid_trips(spark, small_dir):
    planned_trips = to_indexed_pandas(
        read_trips(spark, small_dir).distinct(), "trip_id"
    ).assign(status="ok")
    _, violations = run_duckdb_sql(small_dir, VALIDATE_PLANNED_TRIPS)
    planned_trips.loc[[trip_id for trip_id, _, _ in violations], "status"] = (
        "unknown_category"
    )
    planned_trips.loc[
        [trip_id for trip_id, column, _ in violations if column in TRIP_RANGES],
        "status",
    ] = "invalid"
    estimates = to_indexed_pandas(
        consumption.estimate_planned_trips(spark, small_dir), "trip_id"
    )
    assert estimates.pop("status").equals(planned_trips.status)

    valid_estimates = estimates.dropna(how="all")
    valid_trips = planned_trips[planned_trips.status == "ok"]
    assert valid_estimates.expected_liters.equals(
        valid_trips[DISTANCE] / valid_trips[MILEAGE]
    )
    assert valid_estimates.estimated_cost_inr.equals(
        valid_estimates.predicted_liters * valid_trips[PRICE]
    )
    assert (valid_estimates.predicted_liters / valid_estimates.expected_liters).between(
        0.75, 1.25
    ).mean() > 0.7
    streaming_estimates = to_indexed_pandas(
        streams.stream_trip_estimates(spark, small_dir), "trip_id"
    )
    pd.testing.assert_frame_equal(
        streaming_estimates, valid_estimates, check_exact=True
    )


def test_training_ignores_row_order_cost_fraud_labels_and_holdout_targets(small_log):
    perturbed_df = with_train_test_split(small_log).withColumn(
        LITERS, F.expr(f"if(is_test, -99 * {LITERS}, {LITERS})")
    )
    perturbed_df = perturbed_df.drop("is_test", COST, "is_fraud").repartition(5, "city")
    expected_df, actual_df = (
        ConsumptionModel.fit(log_df, SMALL_BOOSTING_SETTINGS).predict(small_log)
        for log_df in (small_log, perturbed_df)
    )
    assert_same_rows(actual_df, expected_df)


def test_each_additional_tree_shrinks_residual_by_learning_rate(spark):
    # The first tree's only split is on distance, leaving a residual of +/-1 liter for mileage to explain.
    cases = [(0.0, 0.0), (0.0, 2.0), (100.0, 0.0), (100.0, 2.0)] * 1000
    rows = [
        make_entry(n, km=km, mileage=mileage, liters=km + mileage)
        for n, (km, mileage) in enumerate(cases)
    ]
    log_df = entries(spark, *rows)
    model = ConsumptionModel.fit(
        log_df, BoostingSettings(trees=4, max_depth=1, row_share=1.0, feature_share=1.0)
    )
    train_rmse = to_indexed_pandas(model.learning_curve(log_df), "round_no").train_rmse
    assert train_rmse.tolist() == pytest.approx([1, 0.95, 0.95**2, 0.95**3], abs=0.002)


def test_edge_case_entries_get_finite_predictions_and_trips_get_a_status(
    spark, odd_dir, odd_model
):
    log_df = read_log(spark, odd_dir)
    assert (
        np.isfinite(to_indexed_pandas(odd_model.predict(log_df)).predicted_liters).sum()
        == log_df.count()
    )
    estimates_df = estimate_trips(
        read_trips(spark, odd_dir), TripHistory.of(log_df), odd_model
    )
    expected_statuses = {
        1: "ok",
        2: "ok",
        3: "invalid",
        4: "invalid",
        5: "unknown_category",
        6: "ok",
    }
    assert_same_rows(
        estimates_df.select("trip_id", "status"), expected_statuses.items()
    )


def test_trip_date_and_department_fall_back_to_defaults_only_when_null(
    spark, odd_dir, odd_model
):
    is_second_trip = F.col("trip_id") == 2
    overrides = {
        "entry_date": F.when(is_second_trip, day("2025-08-03")),
        "department": F.when(is_second_trip, "Sales"),
    }
    enriched_df = TripHistory.of(read_log(spark, odd_dir)).complete(
        make_trips_df(spark, make_trip(1), make_trip(2)).withColumns(overrides)
    )
    features_df = with_model_inputs(enriched_df, odd_model.codes, "trip_id")
    assert_same_rows(
        features_df.select(
            "month_no", "day_of_week", "quarter_no", "state_name", "department"
        ),
        [(1, 1, 1, "Orvashta", None), (8, 6, 3, "Orvashta", "Sales")],
    )


def test_training_rejects_all_null_targets_and_missing_columns(spark):
    with pytest.raises(InputError, match="no entries with litres"):
        ConsumptionModel.fit(entries(spark, make_entry(1, liters=None)))
    with pytest.raises(InputError, match="route_type"):
        ConsumptionModel.fit(entries(spark, make_entry(1)).drop("route_type"))
