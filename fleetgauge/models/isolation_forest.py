"""Isolation forest (Liu, Ting and Zhou, 2008): rows isolated by few random splits are anomalous.

Spark assigns each tree a random sample of rows, and the trees are trained in parallel on the executors. The fitted
forest, whose size depends only on its hyperparameters, scores any number of rows without a shuffle.
"""

import bisect
import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.draws import DEFAULT_SEED, RandomDraws
from fleetgauge.plans.staging import create_small_dataframe
from fleetgauge.schema import InputError

# Nodes are stored in post-order. A split is (feature index, threshold). A leaf is (LEAF, path length
# normalised by the expected path length for the full sample).
Tree = list[tuple[int, float]]
LEAF = -1
TREE_SCHEMA = "tree_no int, features array<int>, values array<double>"
# Values within this relative tolerance differ only by floating-point error and are never split.
ROUNDING_NOISE = 1e-12
# Number of Arrow batches scored together. With a single batch, NumPy call overhead dominates.
BATCHES_PER_BLOCK = 6


@dataclass(frozen=True)
class IsolationForest:
    trees: list[Tree]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        row_count: int,
        trees: int = 200,
        sample_size: int = 256,
        seed: int = DEFAULT_SEED,
    ) -> "IsolationForest":
        """Fit the forest on `columns`, which must be non-null. `df` has `row_count` rows and a unique `entry_id`."""
        if row_count < 2:
            raise InputError(
                "At least two entries are needed to tell which are unusual."
            )

        def fit_tree(key: tuple, pool: pd.DataFrame) -> pd.DataFrame:
            sample = pool[list(columns)].to_numpy()[
                pool["lot"].to_numpy().argsort()[:sample_size]
            ]
            features, values = zip(
                *grow_tree(sample, np.random.default_rng([seed, *key]))
            )
            return pd.DataFrame(
                {"tree_no": key, "features": [features], "values": [values]}
            )

        pools = assign_sample_pools(df, row_count, trees, sample_size, seed).select(
            "tree_no", "lot", *columns
        )
        num_partitions = min(trees, df.sparkSession.sparkContext.defaultParallelism)
        return cls._from_table(
            pools.repartition(num_partitions, "tree_no")
            .groupBy("tree_no")
            .applyInPandas(fit_tree, TREE_SCHEMA)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "IsolationForest":
        return cls._from_table(spark.read.schema(TREE_SCHEMA).parquet(path))

    @classmethod
    def _from_table(cls, trees: DataFrame) -> "IsolationForest":
        return cls(
            [
                list(zip(features, values))
                for _, features, values in sorted(trees.collect())
            ]
        )

    def save(self, spark: SparkSession, path: str) -> None:
        rows = ((tree_no, *zip(*tree)) for tree_no, tree in enumerate(self.trees))
        create_small_dataframe(spark, rows, TREE_SCHEMA).write.parquet(path)

    def score(self, columns: Sequence[str]) -> Column:
        """Return the anomaly score in (0, 1], defined as 2 ** -(mean normalised path length)."""
        nodes = sorted(set(itertools.chain(*self.trees)))
        thresholds = [
            [value for feature, value in nodes if feature == idx]
            for idx in range(len(columns))
        ]
        rank_trees = [_to_rank_tree(tree, thresholds) for tree in self.trees]

        @F.pandas_udf("double")
        def isolation_score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            for block in map(pd.concat, itertools.batched(batches, BATCHES_PER_BLOCK)):
                feature_ranks = list(map(_ranks, thresholds, block.to_numpy(float).T))
                total_lengths = np.zeros(len(block))
                for tree in rank_trees:
                    total_lengths += _path_lengths(tree, feature_ranks)
                yield pd.Series(np.exp2(-total_lengths / len(rank_trees)))

        return isolation_score(F.struct(*columns))


def assign_sample_pools(
    df: DataFrame, row_count: int, trees: int, sample_size: int, seed: int
) -> DataFrame:
    """Assign each `tree_no` a random pool of at least twice `sample_size` rows, with a random sort key `lot`.

    A large table has more pools than trees, so each row is assigned once and most are filtered out. A small table
    is replicated until every tree has a pool. Either way, only about 2 x trees x sample_size rows are shuffled.
    """
    draws = RandomDraws(seed=seed)
    num_pools = max(1, row_count // (2 * sample_size + 64))
    replica_ids = F.explode(
        F.sequence(F.lit(0), F.lit(math.ceil(trees / num_pools) - 1))
    )
    tree_no = F.col("deal") * num_pools + F.pmod(draws.bits("pile", "deal"), num_pools)
    return (
        df.withColumn("deal", replica_ids)
        .withColumns({"tree_no": tree_no, "lot": draws.bits("lot", "deal")})
        .where(F.col("tree_no") < trees)
    )


def expected_path_length(row_count: int) -> float:
    """Return the expected number of additional splits needed to isolate one of `row_count` rows."""
    if row_count <= 2:
        return row_count - 1.0
    return (
        2 * (math.log(row_count - 1) + np.euler_gamma) - 2 * (row_count - 1) / row_count
    )


def grow_tree(sample: np.ndarray, rng: np.random.Generator) -> Tree:
    """Split random non-constant features at random thresholds until rows are isolated or max depth is reached."""
    max_depth = math.ceil(math.log2(len(sample)))

    def build_subtree(rows: np.ndarray, depth: int) -> Tree:
        low, high = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(high - low > ROUNDING_NOISE * abs(high))
        if depth == max_depth or not len(splittable_features):
            return [
                (
                    LEAF,
                    (depth + expected_path_length(len(rows)))
                    / expected_path_length(len(sample)),
                )
            ]
        feature = splittable_features[rng.integers(len(splittable_features))]
        threshold = rng.uniform(low[feature], np.nextafter(high[feature], low[feature]))
        goes_right = rows[:, feature] > threshold
        return [
            *build_subtree(rows[~goes_right], depth + 1),
            *build_subtree(rows[goes_right], depth + 1),
            (feature, threshold),
        ]

    return build_subtree(sample, 0)


def _ranks(thresholds: Sequence[float], values: np.ndarray) -> np.ndarray:
    """Count the sorted `thresholds` each value exceeds. Ranks give the same splits as values in a smaller dtype."""
    ranks = np.searchsorted(thresholds, values) * ~np.isnan(values)
    return ranks.astype(np.min_scalar_type(len(thresholds)))


def _to_rank_tree(tree: Tree, thresholds: Sequence[Sequence[float]]) -> Tree:
    """Convert `tree` to an equivalent tree that splits on `_ranks` instead of raw feature values."""
    return [
        (
            feature,
            (
                value
                if feature == LEAF
                else bisect.bisect_left(thresholds[feature], value)
            ),
        )
        for feature, value in tree
    ]


def _path_lengths(tree: Tree, features: Sequence[np.ndarray]) -> np.ndarray:
    """Return the path length of each row in a batch.

    Each split is a vectorised selection between the leaf indices produced by its two subtrees.
    This needs only byte arithmetic and is over twice as fast as traversing the tree for each row.
    """
    leaf_index_type = np.min_scalar_type(len(tree) // 2).type
    lengths, stack = [], []
    for feature, value in tree:
        if feature == LEAF:
            stack.append(leaf_index_type(len(lengths)))
            lengths.append(value)
        else:
            right, left = stack.pop(), stack.pop()
            leaf_indices = (
                (features[feature] > value)
                .view(np.uint8)
                .astype(leaf_index_type, copy=False)
            )
            leaf_indices *= right - left
            leaf_indices += left
            stack.append(leaf_indices)
    return np.take(lengths, stack.pop())
