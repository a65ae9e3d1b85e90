import contextlib

import numpy as np
import pandas as pd

from fleetgauge.models import boosting
from fleetgauge.models.bin_combinations import Combinations
from fleetgauge.models.boosting import BoostedTrees, BoostingSettings
from fleetgauge.models.regression_tree import (
    to_bit_planes,
    comparisons,
    plane_comparisons,
)


def test_dependent_features_are_grouped_losslessly():
    a, b, c = np.random.default_rng(1).integers(128, size=(3, 100_003), dtype=np.uint8)
    bins = np.array([a, 127 - a, a // 2, b, b // 3, c, 0 * c])
    combinations = Combinations.of(bins)
    assert len(combinations.groups) == 2
    assert np.array_equal(combinations.bins_of(np.arange(len(a))), bins)


def test_bit_plane_comparisons_match_bin_comparisons_including_out_of_range_thresholds():
    for num_bins in (1, 2, 11, 128, 300):
        bins = np.arange(1001, dtype=np.uint16).reshape(1, -1) % num_bins
        actual, expected = plane_comparisons(to_bit_planes(bins)), comparisons(bins)
        assert all(
            np.array_equal(actual(0, threshold), expected(0, threshold))
            for threshold in range(310)
        )


def test_bin_combinations_produce_identical_trees(spark, monkeypatch):
    rng = np.random.default_rng(4)
    a, b, c = rng.integers(1, 200, (3, 9001)).astype(float)
    train_pdf = pd.DataFrame(
        {
            "label": a / b + c + rng.normal(size=len(a)),
            "a": a,
            "b": b,
            "c": c,
            "d": c % 7,
            "e": 1.0,
        }
    )
    train_df = (
        spark.createDataFrame(train_pdf)
        .repartition(2, "label")
        .sortWithinPartitions("label")
    )
    settings = BoostingSettings(trees=2)
    expected = BoostedTrees.fit(train_df, settings)
    monkeypatch.setattr(boosting, "MIN_COMBINED_BLOCK", 1)
    assert BoostedTrees.fit(train_df, settings) == expected
    monkeypatch.setattr(boosting, "mounted_folder", lambda *_: contextlib.nullcontext())
    assert BoostedTrees.fit(train_df, settings) == expected


def test_combined_block_histograms_match_plain_block_for_large_and_small_nodes():
    values = np.random.default_rng(6).integers(100, size=(4, 160_001)).astype(float)
    (combined_block,) = boosting._build_training_blocks(
        [np.arange(99) + 0.5] * 3, 1.0, 0, [values]
    )
    plain_block = boosting._Block(
        (0, 0), values[1:].astype(np.uint8), values[0].astype(np.float32)
    )
    assert combined_block.groups
    for levels, node_indices in (
        ([], [0]),
        ([[(0, 0, 9, 1.0)], [(0, 1, 5, 1.0), (1, 2, 99, 1.0)]], [2, 0, 3, 1]),
    ):
        actual, expected = (
            boosting._build_histograms(
                BoostingSettings(), 3, 0, levels, node_indices, [block]
            )
            for block in (combined_block, plain_block)
        )
        assert np.array_equal(actual, expected)
