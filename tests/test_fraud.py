import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs import fraud as fraud_job
from fleetgauge.models import alert_causes
from fleetgauge.models.fraud import FraudModel
from fleetgauge.models.fraud_features import SCALED_FEATURES, FraudScaling
from fleetgauge.models.isolation_forest import (
    LEAF,
    IsolationForest,
    assign_sample_pools,
    expected_path_length,
    grow_tree,
)
from fleetgauge.operators.alerts import ALERT_DETAILS, FLAG, SCORE
from fleetgauge.operators.cleaning import clean_entries
from fleetgauge.operators.metrics import classification_report
from fleetgauge.operators.synthetic import inject_anomalies
from fleetgauge.plans.staging import checkpointed, create_small_dataframe
from fleetgauge.queries import fraud, streams
from fleetgauge.queries.ranking_sql import RANK_VEHICLES
from fleetgauge.schema import (
    COST,
    DISTANCE,
    LITERS,
    MEASURES,
    MILEAGE,
    PRICE,
    InputError,
)
from fleetgauge.sources.tables import get_output_folder, read_feed, read_log
from tests.support import (
    assert_same_rows,
    entries,
    make_entry,
    exact_density,
    to_indexed_pandas,
    read_csv_report,
    run_duckdb_sql,
)


@pytest.fixture(scope="module")
def scored(spark, small_dir, small_log) -> pd.DataFrame:
    """Return the sample log joined with each entry's anomaly score and alert flag."""
    scores = to_indexed_pandas(fraud.score_anomalies(spark, small_dir), "entry_id")
    return to_indexed_pandas(small_log, "entry_id").join(scores[[SCORE, FLAG]])


def reference_path_length(tree: list, row: np.ndarray) -> float:
    """Compute the path length of a single row by evaluating the tree node by node."""
    stack = []
    for feature, value in tree:
        if feature != LEAF:
            right, left = stack.pop(), stack.pop()
            value = right if row[feature] > value else left
        stack.append(value)
    return stack.pop()


@pytest.mark.parametrize("sample_size", [2, 256, 4000])
def test_batch_scoring_matches_row_by_row_reference(spark, sample_size):
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 3)).round(2)
    trees = [grow_tree(rows[:sample_size], rng) for _ in range(4)]
    df = create_small_dataframe(
        spark, rows[:200].tolist(), "a double, b double, c double"
    )
    scores = [
        row[0] for row in df.select(IsolationForest(trees).score(df.columns)).collect()
    ]
    assert scores == pytest.approx(
        [
            2 ** -np.mean([reference_path_length(tree, row) for tree in trees])
            for row in rows[:200]
        ]
    )


def test_tree_adds_expected_path_length_for_unsplittable_rows():
    sample = np.array([[0.0, 5.0]] * 255 + [[1.0, 5.0]])
    tree = grow_tree(sample, np.random.default_rng(0))
    assert expected_path_length(256) == pytest.approx(10.2448, abs=1e-4)
    assert reference_path_length(tree, sample[-1]) == 1 / expected_path_length(256)
    assert reference_path_length(tree, sample[0]) == (
        1 + expected_path_length(255)
    ) / expected_path_length(256)


@pytest.mark.parametrize("rows", [100, 1200, 1_000_000])
def test_sample_pools_have_distinct_rows_and_bounded_size(spark, rows):
    pools_df = assign_sample_pools(
        spark.range(rows).toDF("entry_id"), rows, trees=200, sample_size=256, seed=42
    )
    pool_sizes = (
        to_indexed_pandas(pools_df)
        .groupby("tree_no")
        .entry_id.agg(n="size", ids="nunique")
    )
    assert pool_sizes.index.tolist() == list(range(200))
    assert (
        pool_sizes.n.equals(pool_sizes.ids)
        and pool_sizes.n.between(min(rows, 256), 1200).all()
    )


def test_scores_rank_labelled_fraud_above_normal_entries(scored):
    assert (
        scored[SCORE].between(0, 1, inclusive="right").all()
        and scored[SCORE].median() < 0.5
    )
    assert scored[FLAG].equals(scored[SCORE] > np.percentile(scored[SCORE], 95))
    fraud_scores, normal_scores = (
        scored[SCORE][scored.is_fraud == label].to_numpy() for label in (1, 0)
    )
    assert (fraud_scores[:, None] > normal_scores).mean() > 0.9
    assert (
        scored.groupby(["fuel_type", *MEASURES], dropna=False)[SCORE].nunique().max()
        == 1
    )


def test_scores_are_independent_of_row_order_and_labels(small_log, scored):
    shuffled_df = checkpointed(
        small_log.drop("is_fraud").repartition(11, "city").sortWithinPartitions(COST)
    )
    _, rescored_df = FraudModel.fit_and_score(shuffled_df)
    assert to_indexed_pandas(rescored_df, "entry_id")[SCORE].equals(scored[SCORE])


def test_alert_report_and_saved_model_match_scores(spark, small_dir, small_log, scored):
    flagged = scored[scored[FLAG]]
    alerts = to_indexed_pandas(fraud.detect_fraud(spark, small_dir), "entry_id")
    pd.testing.assert_frame_equal(alerts, flagged[[*ALERT_DETAILS, SCORE]])

    version = fraud_job.ensure_alerts(
        small_log.limit(0), get_output_folder(spark, small_dir)
    )
    sorted_alerts = alerts.sort_values([SCORE, "entry_id"], ascending=[False, True])
    assert (
        read_csv_report(version / "report").entry_id.tolist()
        == sorted_alerts.index.tolist()
    )
    assert (version.facts["alerts"], version.facts["last_date"]) == (
        150,
        str(scored.entry_date.dropna().max()),
    )
    assert (
        version.facts["alert_precision"] == pytest.approx(flagged.is_fraud.mean())
        and flagged.is_fraud.mean() > 0.35
    )
    assert version.facts["alert_recall"] > 0.5

    top_alerts = to_indexed_pandas(
        fraud.top_fraud_alerts(spark, small_dir), "sort_order"
    ).set_index("entry_id")
    pd.testing.assert_frame_equal(top_alerts, sorted_alerts.head(20), check_exact=True)
    rescored = to_indexed_pandas(
        FraudModel.load(spark, version / "model").score(small_log), "entry_id"
    )
    pd.testing.assert_frame_equal(
        rescored[[SCORE, FLAG]], scored[[SCORE, FLAG]], check_exact=True
    )


def test_alert_summary_matches_pandas_reference(spark, small_dir, scored):
    expected = []
    dates = scored.entry_date.dropna()
    fraud_count = int(scored.is_fraud.sum())
    for pct in (1, 2, 5, 10):
        alerts = scored[scored[SCORE] > np.percentile(scored[SCORE], 100 - pct)]
        metrics = (
            alerts[SCORE].min(),
            alerts.is_fraud.mean(),
            alerts.is_fraud.sum() / fraud_count,
        )
        expected.append(
            (
                pct,
                len(scored),
                fraud_count,
                dates.min(),
                dates.max(),
                len(alerts),
                *metrics,
            )
        )
    assert_same_rows(fraud.fraud_alert_summary(spark, small_dir), expected)


def test_classification_report_matches_pandas_reference(spark, small_dir, scored):
    labelled = scored.dropna(subset="is_fraud")
    report = to_indexed_pandas(
        fraud.fraud_classification_report(spark, small_dir), "report_row"
    )
    assert report.precision_value["Fraud"] == pytest.approx(
        labelled.is_fraud[labelled[FLAG]].mean()
    )
    assert report.recall_value["Normal"] == pytest.approx(
        1 - labelled[FLAG][labelled.is_fraud == 0].mean()
    )
    assert report.f1_value["accuracy"] == pytest.approx(
        (labelled[FLAG] == labelled.is_fraud).mean()
    )
    assert report.recall_value["weighted avg"] == pytest.approx(
        report.f1_value["accuracy"]
    )


def test_classification_report_is_all_zeros_without_valid_labels(spark):
    flagged_df = entries(
        spark, make_entry(1, label=None), make_entry(2, label=7)
    ).withColumn(FLAG, F.lit(True))
    assert (
        to_indexed_pandas(classification_report(flagged_df), "report_row").fillna(0)
        == 0
    ).all(axis=None)


def test_score_distribution_matches_reference_histogram_and_density(
    spark, small_dir, scored
):
    bins = to_indexed_pandas(
        fraud.anomaly_score_distribution(spark, small_dir), "bin_no"
    )
    scores = scored[SCORE].to_numpy()
    counts, edges = np.histogram(scores, 60)
    smoothed_counts = (
        exact_density(scores, (edges[1:] + edges[:-1]) / 2)
        * len(scores)
        * np.diff(edges)
    )
    assert bins.entries.tolist() == counts.tolist()
    assert bins.alerts.tolist() == np.histogram(scores[scored[FLAG]], edges)[0].tolist()
    assert [*bins.bin_start, bins.bin_end[59]] == pytest.approx(edges)
    assert bins.smoothed_entries.to_numpy() == pytest.approx(
        smoothed_counts, abs=smoothed_counts.max() / 1000
    )


def test_risk_report_joins_alerts_and_ranks(spark, small_dir, scored):
    ranks = {row[0]: row[-1] for row in run_duckdb_sql(small_dir, RANK_VEHICLES)[1]}
    expected = []
    for vehicle_id, rows in scored.groupby("vehicle_id"):
        alerts = rows[rows[FLAG]]
        metrics = (
            len(alerts),
            len(alerts) / len(rows),
            alerts[COST].sum(),
            max(alerts[SCORE], default=None),
        )
        expected.append(
            (
                vehicle_id,
                len(rows),
                int(rows.is_fraud.sum()),
                ranks[vehicle_id],
                *metrics,
            )
        )
    assert_same_rows(fraud.vehicle_risk_report(spark, small_dir), expected)


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_batch_and_streaming_feed_scoring_use_training_scaling(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    log_df = read_log(spark, data_dir)
    batch_scores = to_indexed_pandas(
        fraud.score_feed_anomalies(spark, data_dir), "entry_id"
    )
    scored_feed_df = fraud_job.load_or_train_fraud_model(
        log_df, get_output_folder(spark, data_dir)
    ).score(read_feed(spark, data_dir))
    latest = (
        to_indexed_pandas(scored_feed_df, "entry_id", "sent_at", "message_id")
        .groupby("entry_id")
        .tail(1)
        .droplevel([1, 2])
    )
    pd.testing.assert_frame_equal(
        batch_scores, latest[batch_scores.columns], check_exact=True
    )
    expected_deviation = latest[PRICE] - latest.fuel_type.map(
        to_indexed_pandas(log_df).groupby("fuel_type")[PRICE].mean()
    )
    assert batch_scores.price_deviation.to_numpy() == pytest.approx(
        expected_deviation, abs=1e-9, nan_ok=True
    )

    stream_alerts_df = streams.stream_fraud_alerts(spark, data_dir)
    assert_same_rows(
        stream_alerts_df,
        scored_feed_df.where(FLAG).select(*stream_alerts_df.columns).distinct(),
    )


def test_alert_causes_match_injected_anomaly_types(spark, medium_dir):
    consistency_filter = f"abs({LITERS} * {MILEAGE} - {DISTANCE}) < 0.05 * {DISTANCE} AND abs({LITERS} * {PRICE} - {COST}) < 1"
    cleaned_df = clean_entries(read_log(spark, medium_dir))
    normal_df = cleaned_df.where(
        f"is_fraud = 0 AND {PRICE} BETWEEN 70 AND 120 AND {consistency_filter}"
    )
    injected_df = inject_anomalies(normal_df, share=0.02)
    is_overpriced = F.isnull("injected_kind") & (F.col("entry_id") % 200 == 0)
    overrides = {
        col_name: F.when(is_overpriced, F.col(col_name) * 1.6).otherwise(
            F.col(col_name)
        )
        for col_name in (PRICE, COST)
    }
    overrides["injected_kind"] = F.when(is_overpriced, "price").otherwise(
        F.col("injected_kind")
    )
    injected_df = checkpointed(injected_df.withColumns(overrides))
    model, scored_df = FraudModel.fit_and_score(
        injected_df, alert_causes.REQUIRED_COLUMNS
    )

    explained = to_indexed_pandas(
        alert_causes.explain_alerts(scored_df, model), "entry_id"
    )
    cause_by_kind = {
        "high_bill": "high_bill",
        "low_km_high_fuel": "short_trip_high_fuel",
        "price": "odd_price",
    }
    expected_causes = (
        to_indexed_pandas(injected_df, "entry_id")
        .injected_kind.map(cause_by_kind)
        .fillna("unusual_trip")[explained.index]
    )
    assert (
        len(explained) == scored_df.where(FLAG).count()
        and expected_causes.nunique() == 4
    )
    assert (explained.cause == expected_causes).groupby(
        expected_causes
    ).mean().min() > 0.9
    assert not (explained.repaired_score >= explained[SCORE]).any()


def test_explanations_cover_all_alerts_and_identified_causes_indicate_fraud(
    spark, small_dir, scored
):
    explained = to_indexed_pandas(
        fraud.explain_fraud_alerts(spark, small_dir), "entry_id"
    )
    assert explained[SCORE].equals(scored[SCORE][scored[FLAG]])
    fraud_rates = (
        scored.is_fraud[explained.index]
        .groupby(explained.repaired_score.notna())
        .mean()
    )
    assert fraud_rates[True] > 0.9 and fraud_rates[False] < 0.1


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approx_thresholds_are_within_rank_error_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    fuel_log = to_indexed_pandas(read_log(spark, data_dir), "vehicle_type")
    km = fuel_log[DISTANCE].replace(0, np.nan)
    mileage = fuel_log[MILEAGE].replace(0, np.nan)
    measures = {
        "cost_per_km": fuel_log[COST] / km,
        "fuel_per_km": fuel_log[LITERS] / km,
    }
    measures["fuel_excess"] = fuel_log[LITERS] - fuel_log[DISTANCE] / mileage
    groups = dict(list(pd.concat(measures).dropna().groupby(level=[1, 0])))
    actual = fraud.approx_alert_thresholds(spark, data_dir).collect()
    assert {row[:3] for row in actual} == {
        (*key, len(values)) for key, values in groups.items()
    }
    for *key, count, threshold in actual:
        values = groups[tuple(key)]
        assert (values < threshold).sum() <= 0.951 * count + 1 and (
            values > threshold
        ).sum() <= 0.051 * count + 1


def test_identical_unlabelled_entries_scale_to_zero_and_produce_no_alerts(
    spark, folder
):
    log_df = entries(
        spark, *(make_entry(entry_id, price=90.1, liters=0.1) for entry_id in range(7))
    ).drop("is_fraud")
    assert (
        to_indexed_pandas(FraudScaling.fit(log_df).transform(log_df))[
            list(SCALED_FEATURES)
        ]
        == 0
    ).all(axis=None)
    assert_same_rows(
        fraud_job.detect_fraud(log_df, folder).select(SCORE, FLAG), [(0.5, False)] * 7
    )
    assert fraud_job.read_alerts(spark, folder).isEmpty()
    assert fraud_job.ensure_alerts(log_df, folder).facts["alert_precision"] is None


def test_detect_fraud_raises_on_too_few_entries_or_missing_columns(spark, folder):
    for log_df in (entries(spark), entries(spark, make_entry(1))):
        with pytest.raises(InputError, match="two entries"):
            fraud_job.detect_fraud(log_df, folder)
    with pytest.raises(InputError, match="fuel_type, city"):
        fraud_job.detect_fraud(log_df.drop("city", "fuel_type"), folder)
