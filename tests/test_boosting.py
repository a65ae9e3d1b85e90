import contextlib
import pickle
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.models import boosting
from fleetgauge.models.boosting import BoostedTrees, BoostingSettings
from fleetgauge.models.joint_histograms import bundle_features
from fleetgauge.models.regression_tree import Tree, get_node_indices, find_rows_in_nodes
from fleetgauge.plans.staging import get_shared_folder
from tests.support import to_indexed_pandas


@pytest.fixture(scope="module")
def examples(spark) -> DataFrame:
    rng = np.random.default_rng(3)
    a, b, c = rng.integers(1, 12, (3, 4000)).astype(float)
    return spark.createDataFrame(
        pd.DataFrame(
            {"label": a / b + c + rng.normal(size=4000), "a": a, "b": b, "c": c}
        )
    )


def test_matches_mllib_without_subsampling_for_any_partition_count(
    examples, monkeypatch
):
    monkeypatch.setattr(boosting, "FAN_IN", 2)
    features = F.array("a", "b", "c")
    train_df = examples.coalesce(1).withColumn("features", array_to_vector(features))
    # MLlib fits each tree to twice the residual, so half the step size gives the same learning rate.
    expected_df = (
        GBTRegressor(maxIter=3, maxDepth=3, stepSize=0.25, minInstancesPerNode=20)
        .fit(train_df)
        .transform(train_df)
    )
    settings = BoostingSettings(
        trees=3, max_depth=3, learning_rate=0.5, row_share=1.0, feature_share=1.0
    )
    for num_partitions in (1, 3):
        model = BoostedTrees.from_json(
            BoostedTrees.fit(examples.repartition(num_partitions), settings).to_json()
        )
        predictions = to_indexed_pandas(
            expected_df.select("prediction", model.predict(features).alias("found"))
        )
        assert predictions.found.tolist() == pytest.approx(
            predictions.prediction.tolist(), abs=1e-4
        )


def test_row_subsample_differs_per_tree_and_is_stable_across_levels():
    bins = np.arange(50_000).reshape(1, -1) % 100
    blocks = [boosting._Block((0, 0), bins, np.ones(50_000, np.float32))]

    def get_bin_counts(tree_index, levels, node_indices):
        return boosting._build_histograms(
            BoostingSettings(), 1, tree_index, levels, node_indices, blocks
        ).imag.reshape(-1, 128)

    root_counts = get_bin_counts(0, [], [0])
    assert (
        root_counts.sum() == pytest.approx(40_000, rel=0.01)
        and (root_counts != get_bin_counts(1, [], [0])).any()
    )
    assert (
        get_bin_counts(0, [[(0, 0, 30, 1.0)]], [0, 1]).sum(axis=0) == root_counts
    ).all()


def test_bins_are_evenly_spaced_and_large_targets_do_not_overflow(spark):
    train_df = spark.range(0, 200_000, numPartitions=2).selectExpr(
        "id * 1e200 AS label", "double(id) AS x"
    )
    model = BoostedTrees.fit(train_df, BoostingSettings(trees=1, max_depth=1))
    assert np.diff(model.thresholds[0]) == pytest.approx(200_000 / 127, rel=0.1)
    assert spark.range(1).select(model.predict(F.array(F.lit(0.0)))).first()[
        0
    ] == pytest.approx(5e204, rel=0.05)


def test_feature_bundling_reduces_passes_and_preserves_per_feature_histograms():
    bins_per_feature = [128, 12, 7, 4, 1, 53, 128]
    rng = np.random.default_rng(5)
    assert len(bundle_features(bins_per_feature, 2048)) == 3
    bins = np.array(
        [rng.integers(num_bins, size=5001) for num_bins in bins_per_feature], np.uint8
    )
    residuals = rng.integers(-9, 9, 5001).astype(np.float32)
    blocks = [boosting._Block((0, 0), bins, residuals)]
    settings = BoostingSettings(row_share=1.0)
    histograms = boosting._build_histograms(
        settings,
        len(bins_per_feature),
        0,
        [[(0, 5, 20, 1.0)]],
        [1, 0],
        blocks,
        bins_per_feature,
    )
    for histogram, feature_bins in zip(histograms, bins, strict=True):
        cell_indices = 128 * (bins[5] <= 20) + feature_bins
        assert (
            histogram
            == np.bincount(cell_indices, residuals, 256)
            + 1j * np.bincount(cell_indices, minlength=256)
        ).all()


def test_unsplit_node_routes_rows_to_left_child():
    levels = [[(0, 0, 4, 1.0)], [(1, 0, 7, 1.0)], [(2, 0, 5, 1.0), (3, 0, 9, 1.0)]]
    assert get_node_indices(levels, np.arange(11).reshape(1, -1)).tolist() == [
        0,
        0,
        0,
        0,
        0,
        4,
        5,
        5,
        6,
        6,
        7,
    ]


def test_rows_are_not_serialized_to_tasks_and_stale_residuals_are_deleted(
    examples, monkeypatch
):
    shared_dir = Path(get_shared_folder(examples.sparkSession))
    serialized_sizes = []
    generation_counts = []
    original_collect = boosting._collected

    def collect_spy(results, merge):
        if results.prev.is_cached:
            serialized_sizes.append(len(pickle.dumps(results.prev.collect())))
            generation_counts.append(
                len(list(shared_dir.glob("fleetgauge/boosting-*/arrays/[0-9]*")))
            )
        return original_collect(results, merge)

    monkeypatch.setattr(boosting, "_collected", collect_spy)
    BoostedTrees.fit(examples.repartition(2), BoostingSettings(trees=6, max_depth=1))
    assert max(serialized_sizes) < examples.count() and max(generation_counts) == 3
    assert not list(shared_dir.glob("fleetgauge/boosting-*/arrays"))


def test_trees_are_identical_after_cache_eviction_and_without_mounted_folder(
    examples, monkeypatch
):
    monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 3)
    train_df = examples.repartition(2, "label").sortWithinPartitions("label")
    settings = BoostingSettings(7, max_depth=2)
    expected = BoostedTrees.fit(train_df, settings)
    original_collect = boosting._collected

    def evict_cache_and_collect(results, merge):
        if results.prev.is_cached:
            storage_level = results.prev.getStorageLevel()
            results.prev.unpersist(blocking=True).persist(storage_level)
        return original_collect(results, merge)

    monkeypatch.setattr(boosting, "_collected", evict_cache_and_collect)
    assert BoostedTrees.fit(train_df, settings) == expected
    monkeypatch.setattr(boosting, "mounted_folder", lambda *_: contextlib.nullcontext())
    assert BoostedTrees.fit(train_df, settings) == expected


def test_predictions_and_errors_stay_aligned_with_rows_across_batches(spark):
    model = BoostedTrees([[0.5]], 2.0, [Tree([[(0, 0, 0, 1.0)]], [1.0, 3.0])] * 2)
    df = spark.range(0, 75_000, numPartitions=1).selectExpr(
        "id % 5 = 0 AS is_test",
        "4D + 8 * (id % 2) AS target",
        "array(double(id % 2)) AS features",
    )
    assert df.where(model.predict("features") == F.col("target")).count() == 75_000
    assert sorted(model.squared_errors(df).collect()) == [
        (1, False, 20 * 60_000, 60_000),
        (1, True, 20 * 15_000, 15_000),
        (2, False, 0, 60_000),
        (2, True, 0, 15_000),
    ]


def test_rows_are_sampled_once_per_tree_not_per_level(monkeypatch):
    seed_keys = []
    original_random = BoostingSettings.random
    monkeypatch.setattr(
        BoostingSettings,
        "random",
        lambda self, *key: seed_keys.append(key) or original_random(self, *key),
    )
    block = boosting._Block(
        (0, 0), np.arange(5000).reshape(1, -1) // 50, np.arange(5000, dtype=np.float32)
    )
    trees = list(
        boosting._boost_within_task(BoostingSettings(trees=2, max_depth=3), 1, [block])
    )
    assert [len(tree.levels) for tree in trees] == [3, 3]
    assert sorted(seed_keys) == [(0,), (0, 0, 0), (1,), (1, 0, 0)]


def test_merged_blocks_sample_same_rows_as_separate_blocks():
    def get_sample_mask(block):
        packed_mask = boosting._subsample_block(BoostingSettings(), 7, block).drawn
        return np.unpackbits(packed_mask, count=len(block.residuals), bitorder="little")

    chunks = [np.ones((2, num_rows)) for num_rows in (101, 64, 3, 77, 50, 9)]
    merged_blocks = list(boosting._build_training_blocks([[0.5]], 1.0, 2, chunks))
    separate_blocks = [
        boosting._Block((2, chunk_index), chunk[1:], chunk[0])
        for chunk_index, chunk in enumerate(chunks)
    ]
    assert len(merged_blocks) < len(separate_blocks)
    assert np.array_equal(
        np.hstack([*map(get_sample_mask, merged_blocks)]),
        np.hstack([*map(get_sample_mask, separate_blocks)]),
    )


def test_selects_only_sampled_rows_in_requested_nodes():
    levels = [[(0, 0, 4, 1.0)], [(1, 0, 7, 1.0)], [(2, 0, 5, 1.0), (3, 0, 9, 1.0)]]
    sample_mask = np.packbits(np.arange(11) != 7, bitorder="little")
    row_indices, node_positions = find_rows_in_nodes(
        [7, 4, 5], levels, np.arange(11).reshape(1, -1), sample_mask
    )
    assert (row_indices.tolist(), node_positions.tolist()) == ([5, 6, 10], [1, 2, 0])


def test_training_data_is_evaluated_once_for_thresholds_and_binning(examples):
    rows_read = examples.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    BoostedTrees.fit(
        examples.repartition(2).mapInArrow(count_rows, examples.schema),
        BoostingSettings(1, max_depth=1),
    )
    assert rows_read.value == examples.count()
