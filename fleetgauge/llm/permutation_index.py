"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino,
"Approximate similarity search in metric spaces using inverted files", 2008).

Each vector is represented by a ranking of its nearest pivots and added to their posting lists with the pivot's
rank. A query scans the posting lists of its own nearest pivots, orders the vectors by Spearman's footrule
distance between the two rankings, and reranks only the top candidates by exact inner product. Vectors are
partitioned into bounded-size segments with separate posting lists, so heavily duplicated vectors cannot produce
oversized lists. Queries run against each segment in bounded-size blocks.
"""

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import flatten_to_numpy, lengths_to_offsets, concat_ranges
from fleetgauge.llm.output_folders import get_completed_output, create_output_folder
from fleetgauge.plans.staging import (
    repartition_for_compute,
    new_scratch_path,
    create_small_dataframe,
    materialize_as_parquet,
)
from fleetgauge.sources.outputs import Edition

PIVOT_SCHEMA = "pivot_no int, direction array<double>"
SEGMENT_SCHEMA = (
    "segment long, vec_ids array<long>, vectors array<double>, "
    "list_offsets array<long>, listed_rows array<int>, listed_positions array<short>"
)
QUERIES_PER_BLOCK = 1024
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class PermutationIndex:
    """An index that represents each vector by its `depth` nearest `pivots`, which are unit vectors.

    `segments` follows `SEGMENT_SCHEMA`. Both indexing and search skip rows with a null id, and rows whose vector
    is null, zero, has a null or non-finite component, or differs from the most common indexed dimension. Rows are
    deduplicated by id. Other columns are ignored, and either input may be empty.
    """

    pivots: np.ndarray
    depth: int
    segments: DataFrame
    n_segments: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        folder: str | None = None,
        max_pivots: int = 2048,
        depth: int = 128,
        segment_rows: int = 4096,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> "PermutationIndex":
        """Index the vectors and save the index to a new `folder`, which defaults to a shared scratch path.

        Pivots are up to `max_pivots` distinct vectors, sampled by hash and normalized. No other vectors are
        collected to the driver.
        """
        spark = embeddings.sparkSession
        output = Edition(spark, folder or new_scratch_path(spark, "vector-index"))
        create_output_folder(spark, output.path)
        vectors = _filter_valid_vectors(embeddings, id_column, vector_column)
        dim_counts = vectors.groupBy(F.size("vector").alias("length")).count()
        dim, n_rows = dim_counts.orderBy(F.desc("count"), "length").first() or (1, 0)
        vectors = vectors.filter(F.size("vector") == dim)

        sample = (
            vectors.select("vector")
            .distinct()
            .orderBy(F.xxhash64("vector"))
            .limit(max_pivots)
            .toArrow()
        )
        pivot_vectors = _normalize_vectors(_to_matrix(sample["vector"], dim))
        depth = min(depth, -(-len(pivot_vectors) // 4))
        broadcast_pivots = spark.sparkContext.broadcast(pivot_vectors)

        def index_segment(segment_table: pa.Table) -> pa.Table:
            return _index_segment(broadcast_pivots.value, depth, segment_table)

        n_segments = n_rows // segment_rows + 1
        partitioned = repartition_for_compute(
            vectors.withColumn("segment", _hash_bucket("id", n_segments)), "segment"
        )
        segments = materialize_as_parquet(
            partitioned.groupBy("segment").applyInArrow(index_segment, SEGMENT_SCHEMA),
            output / "segments",
        )
        create_small_dataframe(
            spark, enumerate(pivot_vectors), PIVOT_SCHEMA
        ).write.parquet(output / "pivots")
        output.publish(dimensions=dim, depth=depth, segments=n_segments)
        return cls(pivot_vectors, depth, segments, n_segments)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PermutationIndex":
        """Load the index that `build` saved to `folder`. Raise `MissingOutputError` if the build did not finish."""
        output = get_completed_output(spark, folder)
        pivots = (
            spark.read.schema(PIVOT_SCHEMA)
            .parquet(output / "pivots")
            .toArrow()
            .sort_by("pivot_no")
        )
        segments = spark.read.schema(SEGMENT_SCHEMA).parquet(output / "segments")
        pivot_vectors = _to_matrix(pivots["direction"], output.facts["dimensions"])
        return cls(
            pivot_vectors, output.facts["depth"], segments, output.facts["segments"]
        )

    def search(
        self,
        queries: DataFrame,
        neighbours: int = 20,
        reranked: int = 400,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return each query's nearest neighbours as `query_id`, `rank`, `vec_id` and `score` (exact inner product).

        In each segment, the top `reranked` candidates by footrule distance, including ties, are scored exactly.
        A vector with the query's own id is excluded, and ties in score go to the smaller id.
        """
        candidate_fn = functools.partial(
            _footrule_candidates, max(reranked, neighbours + 1)
        )
        return self._nearest(
            _filter_valid_vectors(queries, id_column, vector_column),
            neighbours,
            candidate_fn,
        )

    def recall(self, queries: DataFrame, neighbours: int = 20, **settings) -> float:
        """Measure the recall of `search` against brute force, which compares every query with every vector."""
        columns = settings.get("id_column", "vec_id"), settings.get(
            "vector_column", "embedding"
        )
        exact = self._nearest(
            _filter_valid_vectors(queries, *columns),
            neighbours,
            _brute_force_candidates,
        )
        approximate = self.search(queries, neighbours, **settings).select(
            "query_id", "vec_id", F.lit(1).alias("found")
        )
        hits, total = (
            exact.join(approximate, ["query_id", "vec_id"], "left")
            .agg(F.count("found"), F.count("*"))
            .first()
        )
        return hits / total if total else 1.0

    def _nearest(
        self, queries: DataFrame, neighbours: int, candidate_fn: Callable
    ) -> DataFrame:
        spark = queries.sparkSession
        dim = self.pivots.shape[1]
        depth = self.depth
        broadcast_pivots = spark.sparkContext.broadcast(self.pivots)

        @F.arrow_udf("array<int>")
        def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
            return pa.array(
                list(
                    _nearest_pivots(
                        broadcast_pivots.value, depth, _to_matrix(vectors, dim)
                    )
                ),
                pa.list_(pa.int32()),
            )

        queries = (
            queries.filter(F.size("vector") == dim)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        queries = materialize_as_parquet(
            queries.withColumn("pivots", find_nearest_pivots("vector")),
            new_scratch_path(spark, "queries"),
        )
        n_blocks = queries.count() // QUERIES_PER_BLOCK + 1
        replicated_queries = queries.select(
            "*",
            _explode_range(self.n_segments).alias("segment"),
            _hash_bucket("id", n_blocks).alias("block"),
        )
        replicated_segments = self.segments.select(
            "*", _explode_range(n_blocks).alias("block")
        )

        def search_segment(query_block: pa.Table, segment: pa.Table) -> pa.Table:
            return _search_segment(candidate_fn, neighbours, dim, query_block, segment)

        grouped = (
            repartition_for_compute(df, "segment", "block").groupBy("segment", "block")
            for df in (replicated_queries, replicated_segments)
        )
        results = next(grouped).cogroup(next(grouped))
        results = results.applyInArrow(
            search_segment, "query_id long, vec_ids array<long>, scores array<double>"
        )
        candidates = results.select(
            "query_id",
            F.inline(F.arrays_zip("vec_ids", "scores")).alias("vec_id", "score"),
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= neighbours)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector = F.col(vector_column).cast("array<double>")
    rows = df.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    return rows.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )


def _hash_bucket(column: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_buckets))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return flatten_to_numpy(vectors).reshape(-1, dim)


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norms. Scale first so that squaring the components does not underflow or overflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / _norms(vectors)[:, None]


def _nearest_pivots(pivots: np.ndarray, depth: int, vectors: np.ndarray) -> np.ndarray:
    """Return the indices of each vector's `depth` nearest pivots by cosine similarity, nearest first."""
    nearest = np.empty((len(vectors), depth), np.int32)
    for start in range(0, len(vectors) if depth else 0, 256):
        distances = -vectors[start : start + 256] @ pivots.T
        top_indices = np.argpartition(distances, depth - 1)[:, :depth]
        sort_order = np.argsort(np.take_along_axis(distances, top_indices, axis=1))
        nearest[start : start + 256] = np.take_along_axis(
            top_indices, sort_order, axis=1
        )
    return nearest


def _index_segment(pivots: np.ndarray, depth: int, segment_table: pa.Table) -> pa.Table:
    ids = segment_table["id"].to_numpy()
    vectors = _to_matrix(segment_table["vector"], pivots.shape[1])
    sort_order = np.lexsort(vectors.T[::-1])
    ids, first_indices = np.unique(ids[sort_order], return_index=True)
    vectors = vectors[sort_order[first_indices]]
    pivot_ids = _nearest_pivots(pivots, depth, vectors).ravel()
    rows, positions = np.divmod(np.argsort(pivot_ids, kind="stable"), depth)
    arrays = {
        "vec_ids": ids,
        "vectors": vectors.ravel(),
        "list_offsets": lengths_to_offsets(
            np.bincount(pivot_ids, minlength=len(pivots))
        ),
        "listed_rows": rows.astype(np.int32),
        "listed_positions": positions.astype(np.int16),
    }
    return pa.table(
        {
            "segment": segment_table["segment"][:1],
            **{name: [values] for name, values in arrays.items()},
        }
    )


def _search_segment(
    candidate_fn: Callable,
    neighbours: int,
    dim: int,
    queries: pa.Table,
    segment: pa.Table,
) -> pa.Table:
    if not len(queries) or not len(segment):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    ids = flatten_to_numpy(segment["vec_ids"])
    vectors = _to_matrix(segment["vectors"], dim)
    results = []
    query_candidates = zip(
        queries["id"].to_pylist(),
        _to_matrix(queries["vector"], dim),
        candidate_fn(queries, segment, vectors),
    )
    for query_id, query, rows in query_candidates:
        rows = rows[ids[rows] != query_id]
        # Unlike a matrix product, this gives identical vectors identical scores regardless of row position.
        scores = (vectors[rows] * query).sum(axis=1)
        top_indices = np.lexsort([ids[rows], -scores])[:neighbours]
        results.append(
            {
                "query_id": query_id,
                "vec_ids": ids[rows[top_indices]],
                "scores": scores[top_indices],
            }
        )
    return pa.Table.from_pylist(results, _SEARCH_RESULT_SCHEMA)


def _footrule_candidates(
    reranked: int, queries: pa.Table, segment: pa.Table, vectors: np.ndarray
) -> Iterator[np.ndarray]:
    """For each query, yield the segment row indices of the candidates for exact reranking."""
    offsets, rows, positions = (
        flatten_to_numpy(segment[name])
        for name in ("list_offsets", "listed_rows", "listed_positions")
    )
    norms = _norms(vectors)
    cutoff_index = min(reranked, len(vectors)) - 1
    mean_cosines = _normalize_vectors(
        _to_matrix(queries["vector"], vectors.shape[1])
    ) @ _normalize_vectors(vectors).mean(axis=0)
    for pivot_ids, mean_cosine in zip(
        flatten_to_numpy(queries["pivots"]).reshape(len(queries), -1), mean_cosines
    ):
        depth = len(pivot_ids)
        lengths = offsets[pivot_ids + 1] - offsets[pivot_ids]
        posting_indices = concat_ranges(offsets[pivot_ids], lengths)
        # A pivot missing from a ranking is assigned position `depth`. A pivot in both rankings, at p and q, adds
        # |p - q| to the footrule distance instead of (depth - p) + (depth - q).
        reductions = 2 * (
            depth
            - np.maximum(
                positions[posting_indices],
                np.repeat(np.arange(depth, dtype=np.int16), lengths),
            )
        )
        footrule = depth * (depth + 1) - np.bincount(
            rows[posting_indices], reductions, len(vectors)
        )
        # The footrule reflects only direction, but the inner product also scales with the norm. Map the footrule
        # to an estimated cosine: 1 at a footrule of 0, and the segment's mean cosine at the mean footrule.
        distance = norms * ((1 - mean_cosine) * footrule / (footrule.mean() or 1) - 1)
        yield np.flatnonzero(
            distance <= np.partition(distance, cutoff_index)[cutoff_index]
        )


def _brute_force_candidates(
    queries: pa.Table, segment: pa.Table, vectors: np.ndarray
) -> list[np.ndarray]:
    return [np.arange(len(vectors))] * len(queries)
