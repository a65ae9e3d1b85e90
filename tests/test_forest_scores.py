import numpy as np
import pandas as pd

from fleetgauge.models import isolation_forest
from fleetgauge.models.isolation_forest import LEAF, IsolationForest, grow_tree
from tests.support import to_indexed_pandas


def test_rank_encoding_uses_one_byte_and_preserves_splits():
    tree = [(LEAF, 1.0), (LEAF, 2.0), (LEAF, 3.0), (0, 2.5), (0, 0.0)]
    thresholds = [0.0, 2.5]
    values = np.array(
        [-np.inf, -0.0, 0.0, 5e-324, 2.5, np.nextafter(2.5, 3), np.inf, np.nan]
    )
    ranks = isolation_forest._ranks(thresholds, values)
    path_lengths = isolation_forest._path_lengths(
        isolation_forest._to_rank_tree(tree, [thresholds]), [ranks]
    )
    assert ranks.itemsize == 1 and path_lengths.tolist() == [1, 1, 1, 2, 2, 3, 3, 1]


def test_scores_stay_aligned_with_rows_across_batches(spark):
    rng = np.random.default_rng(2)
    features = pd.DataFrame(
        {"a": rng.normal(size=75_000), "b": rng.normal(size=75_000), "constant": 1.0}
    )
    trees = [
        grow_tree(features.to_numpy()[:sample_size], rng) for sample_size in (256, 8192)
    ] + [[(LEAF, 1.0)]]
    expected = np.exp2(
        -sum(
            isolation_forest._path_lengths(tree, features.to_numpy().T)
            for tree in trees
        )
        / 3
    )
    df = spark.createDataFrame(features.reset_index()).coalesce(1)
    actual = to_indexed_pandas(
        df.select("index", IsolationForest(trees).score(list(features)).alias("score")),
        "index",
    )
    assert np.array_equal(actual.score, expected)
