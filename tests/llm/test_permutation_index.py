import itertools
import math

import numpy as np
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.permutation_index import PermutationIndex
from fleetgauge.plans.staging import create_small_dataframe
from tests.llm.corpus import read_sample_rows, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(
    vectors: dict[int, np.ndarray], query_ids: list[int], k: int
) -> dict[tuple[int, int], float]:
    neighbours = {}
    for query_id in query_ids:
        candidate_ids = vectors.keys() - {query_id}
        scores = [
            (-(vectors[vec_id] * vectors[query_id]).sum(), vec_id)
            for vec_id in candidate_ids
        ]
        neighbours |= {
            (query_id, vec_id): -score for score, vec_id in sorted(scores)[:k]
        }
    return neighbours


def compute_recall(rows: list, ground_truth: dict) -> float:
    return sum((row.query_id, row.vec_id) in ground_truth for row in rows) / len(
        ground_truth
    )


def test_query_reaches_90_percent_recall_with_exact_scores(spark, medium_dir):
    vectors = {
        row["vec_id"]: np.array(row["embedding"])
        for row in read_sample_rows(medium_dir, "embeddings")
    }
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    rows = sorted(queries.nearest_vectors(spark, medium_dir).collect())
    assert [(row.query_id, row.rank) for row in rows] == list(
        itertools.product(query_ids, range(1, 21))
    )
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score))
    dot_products = [vectors[row.query_id] @ vectors[row.vec_id] for row in rows]
    assert [row.score for row in rows] == pytest.approx(dot_products, abs=1e-14)
    assert compute_recall(rows, brute_force_neighbours(vectors, query_ids, 20)) >= 0.9


@pytest.mark.parametrize("spread_of_lengths", [0.0, 0.5])
def test_recall_holds_across_segments_of_unclustered_vectors(spark, spread_of_lengths):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(8000, 64))
    vectors *= rng.lognormal(0, spread_of_lengths, (8000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    embeddings_df = create_small_dataframe(spark, enumerate(vectors), EMBEDDING_SCHEMA)
    index = PermutationIndex.build(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 200 = 0")
    ground_truth = brute_force_neighbours(
        dict(enumerate(vectors)), list(range(0, 8000, 200)), 20
    )
    recall = compute_recall(index.search(queries_df).collect(), ground_truth)
    assert (
        index.n_segments == 2
        and recall >= 0.9
        and index.recall(queries_df) == pytest.approx(recall)
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_vectors = {1: np.array([9.0, 9.0]), 2: np.array([-1.0, 0.0])} | dict.fromkeys(
        range(100, 400), np.array([1.0, 2.0])
    )
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, valid_vectors[1]),
        (None, [5.0, 5.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    embeddings_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, EMBEDDING_SCHEMA)
    )
    index = PermutationIndex.build(embeddings_df, segment_rows=100)
    result_df = index.search(
        embeddings_df.filter("vec_id <= 101"), neighbours=3, reranked=5
    )
    expected = brute_force_neighbours(valid_vectors, [1, 2, 100, 101], 3)
    assert [
        ((row.query_id, row.vec_id), row.score) for row in sorted(result_df.collect())
    ] == list(expected.items())


def test_handles_empty_index_or_queries(spark):
    empty_df, single_row_df = (
        create_small_dataframe(spark, rows, EMBEDDING_SCHEMA)
        for rows in ([], [(0, [1.0])])
    )
    assert PermutationIndex.build(empty_df).search(single_row_df).collect() == []
    index = PermutationIndex.build(single_row_df)
    assert (
        index.search(empty_df).collect() == index.search(single_row_df).collect() == []
    )


def test_near_zero_vector_does_not_reduce_recall_in_its_segment(spark):
    vectors = {
        0: np.array([1.0, 0.0]),
        1: np.array([1e-200, 1e-200]),
        2: np.array([2.0, 1.0]),
    }
    embeddings_df = create_small_dataframe(spark, vectors.items(), EMBEDDING_SCHEMA)
    rows = PermutationIndex.build(embeddings_df).search(embeddings_df).collect()
    assert {
        (row.query_id, row.vec_id): row.score for row in rows
    } == brute_force_neighbours(vectors, [0, 1, 2], 20)


def test_saved_index_returns_same_results_and_cannot_be_overwritten(spark, folder):
    embeddings_df = create_small_dataframe(
        spark,
        enumerate(np.random.default_rng(1).normal(size=(300, 8))),
        EMBEDDING_SCHEMA,
    )
    indexes = PermutationIndex.build(
        embeddings_df, folder, segment_rows=128
    ), PermutationIndex.load(spark, folder)
    built_results, loaded_results = (
        sorted(index.search(embeddings_df, neighbours=3, reranked=5).collect())
        for index in indexes
    )
    assert len(built_results) == 900 and loaded_results == built_results
    with pytest.raises(FileExistsError):
        PermutationIndex.build(embeddings_df, folder)
