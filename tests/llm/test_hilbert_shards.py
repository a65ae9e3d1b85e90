import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import queries
from fleetgauge.llm.hilbert_shards import (
    ADDED_COLUMNS,
    read_shards,
    list_shard_files,
    with_curve_index,
    write_shards,
)
from fleetgauge.llm.running_totals import with_exclusive_prefix_sum
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    read_sample_rows,
    with_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(rows: list, n_shards: int) -> None:
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    sizes = Counter(row.shard for row in rows)
    assert (
        set(sizes) == set(range(n_shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )
    assert [row.slot for row in sorted_rows] == [
        slot for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    assert all(
        (a.curve_index, a.doc_id) < (b.curve_index, b.doc_id)
        for a, b in itertools.pairwise(sorted_rows)
    )


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, dimensions, bits):
    coordinates = [
        F.shiftright("id", bits * axis) % 2**bits for axis in range(dimensions)
    ]
    grid_df = with_curve_index(
        spark.range(2 ** (bits * dimensions)),
        coordinates,
        bits,
        F.array(*coordinates).alias("cell"),
    )
    path = sorted(grid_df.select("curve_index", "cell").collect())
    assert [step.curve_index for step in path] == list(range(len(path)))
    assert (
        np.abs(np.diff([step.cell for step in path], axis=0)).sum(axis=1) == 1
    ).all()


def test_prefix_sum_accumulates_across_partitions(spark, many_partitions):
    prefix_sums_df = with_exclusive_prefix_sum(
        spark.range(100).repartition(5), "before", "id", ["id"]
    )
    assert sorted(prefix_sums_df.collect()) == [
        (row_id, sum(range(row_id))) for row_id in range(100)
    ]


def test_query_assigns_all_documents_to_forty_balanced_shards(spark, small_dir):
    rows = queries.shard_documents(spark, small_dir).collect()
    contents = {
        row["doc_id"]: row["text"].encode() for row in read_sample_rows(small_dir)
    }
    assert sorted(
        (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard) for row in rows
    ) == [
        (doc_id, len(content) + 16, zlib.crc32(content), "rows", None)
        for doc_id, content in sorted(contents.items())
    ]
    assert_shards_balanced_and_contiguous(rows, 40)


def test_splits_skewed_cell_and_prunes_most_shards_on_either_dimension(
    spark, folder, many_partitions
):
    points_df = spark.range(6001).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 50, pmod(hash(id), 100)) AS x",
        "if(id % 3 = 0, 0.5d, pmod(hash(-id), 97) / 97d) AS y",
    )
    write_shards(points_df, folder, 37, ["x", "y"])
    assert_shards_balanced_and_contiguous(read_shards(spark, folder).collect(), 37)
    for column, bounds in {"x": (0, 9), "y": (0.9, 1.0)}.items():
        assert (
            list_shard_files(spark, folder, {column: bounds})
            .select("shard")
            .distinct()
            .count()
            <= 12
        )
        assert (
            read_shards(spark, folder, {column: bounds}).count()
            == points_df.filter(F.col(column).between(*bounds)).count()
        )


def test_write_shards_preserves_edge_case_rows_and_extra_columns(spark, folder):
    docs_df = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, "a", "b"], [*range(len(EDGE_CASE_TEXTS)), 4, None]
        )
    )
    write_shards(docs_df, folder, 40, queries.SHARD_DIMENSIONS)
    stored_df = read_shards(spark, folder)
    expected_df = docs_df.drop(*ADDED_COLUMNS)
    assert stored_df.columns == [*expected_df.columns, *ADDED_COLUMNS]
    assert Counter(stored_df.drop(*ADDED_COLUMNS).collect()) == Counter(
        expected_df.collect()
    )
    assert {row.slot for row in stored_df.select("slot").collect()} == {0}


def test_shards_stay_balanced_with_duplicate_and_null_ids(
    spark, folder, many_partitions
):
    points_df = spark.range(1003).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN 7 END AS doc_id",
        "if(id % 3 = 0, id % 10, 5) AS x",
        "id AS copy",
    )
    write_shards(points_df, folder, 12, ["x"])
    rows = sorted(
        read_shards(spark, folder).collect(), key=lambda row: (row.shard, row.slot)
    )
    sizes = Counter(row.shard for row in rows)
    assert sorted(row.copy for row in rows) == list(range(1003)) and set(
        sizes.values()
    ) == {83, 84}
    assert [row.slot for row in rows] == [
        slot for shard in range(12) for slot in range(sizes[shard])
    ]
    sort_keys = [
        (row.curve_index, -1 if row.doc_id is None else row.doc_id) for row in rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_empty_input_produces_no_shards(spark, folder):
    write_shards(documents(spark, []), folder, 40, ["lang"])
    assert read_shards(spark, folder).collect() == []
