import math
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fleetgauge.plans import lookups, percentiles
from fleetgauge.plans.concurrency import run_concurrently
from fleetgauge.plans.copies import FINGERPRINT_COLUMNS, fingerprint
from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.numbering import top_n_rows, with_row_number
from fleetgauge.plans.percentiles import exact_percentiles
from fleetgauge.plans.staging import (
    new_scratch_path,
    get_shared_folder,
    create_small_dataframe,
)
from tests.support import INF, assert_same_rows, physical_plan


@pytest.fixture
def skewed(spark):
    """Return 30,000 skewed rows: a third have the key 'hot' and about a tenth have a null key."""
    key = F.when(F.col("id") % 3 == 0, "hot").when(
        F.col("id") % 7 > 0, (F.col("id") % 500).cast("string")
    )
    return spark.range(30_000).select(
        "id", key.alias("key"), (F.xxhash64("id") % 50).alias("score")
    )


def max_partition_row_count(df) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_numbers_match_window_function(skewed, within):
    df = skewed.dropna()
    order_by = [F.desc("score"), "id"]
    expected_df = df.withColumn(
        "n", F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    )
    assert_same_rows(with_row_number(df, "n", order_by, within), expected_df)


@pytest.mark.usefixtures("many_partitions")
def test_row_number_output_is_sorted_and_stays_partitioned(skewed):
    numbered_df = with_row_number(skewed, "n", ["score", "id"])
    assert [row.n for row in numbered_df.collect()] == list(range(1, 30_001))
    assert max_partition_row_count(numbered_df) < 6000
    assert "Window" not in physical_plan(numbered_df)


def test_row_numbering_handles_small_and_empty_inputs(spark):
    assert with_row_number(spark.range(0), "n", ["id"]).collect() == []
    assert_same_rows(
        top_n_rows(spark.range(3), 10, "n", [F.desc("id")]), [(2, 1), (1, 2), (0, 3)]
    )
    assert_same_rows(
        top_n_rows(spark.range(1000), 2, "n", [F.desc("id")]), [(999, 1), (998, 2)]
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_too_large_to_broadcast_salts_skewed_keys(
    spark, skewed, monkeypatch, how
):
    lookup_df = (
        skewed.filter("key != '7'").groupBy("key").agg(F.min("id").alias("first_id"))
    )
    assert "BroadcastHashJoin" in physical_plan(
        Lookup.compute(lookup_df).join(skewed, ["key"], "id", how)
    )

    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr(lookups, "ROWS_PER_SALT", 200)
    monkeypatch.setattr(lookups, "ESTIMATE_SHARE", 0.1)
    lookup = Lookup.compute(lookup_df)
    joined_df = lookup.join(skewed, ["key"], "id", how)
    assert not lookup.is_small
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert max_partition_row_count(joined_df) < 7000


def test_lookup_size_is_measured_in_bytes_and_recomputed_for_subsets(
    spark, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 1000)
    rows = [(1, "short", [1]), (2, "x" * 2000, None)]
    lookup = Lookup.measure(
        create_small_dataframe(spark, rows, "k int, v string, a array<int>")
    )
    assert not lookup.is_small
    assert lookup.part(F.col("k") == 1, "*").is_small


RNG = np.random.default_rng(5)
SAMPLES = {
    "one value": [3.0],
    "two values": [1.0, 2.0],
    "constant": [7.5] * 100,
    "a third tied at the top": [*RNG.random(2000), *[1.0] * 1000],
    "wild outliers": [
        *RNG.normal(size=3000),
        1e300,
        -1.7e308,
        1.7e308,
        5e-324,
        0.0,
        -0.0,
    ],
    "many magnitudes": np.exp(RNG.normal(0, 6, 3001)),
}


@pytest.mark.parametrize("name", SAMPLES)
def test_percentiles_match_numpy(spark, monkeypatch, name):
    monkeypatch.setattr(percentiles, "BUCKETS", 64)
    values = SAMPLES[name]
    percents = [0, 50, 95, 99.5, 100]
    df = create_small_dataframe(
        spark, [[value] for value in (*values, None)], "x double"
    )
    assert exact_percentiles(df, "x", percents) == pytest.approx(
        np.percentile(values, percents), rel=1e-12
    )


def test_percentiles_handle_nulls_infinities_and_adjacent_doubles(spark):
    def compute_p50_and_p95(*values):
        return exact_percentiles(
            create_small_dataframe(spark, [[value] for value in values], "x double"),
            "x",
            [50, 95],
        )

    assert compute_p50_and_p95(None) == [None, None]
    assert compute_p50_and_p95(-INF, *map(float, range(39)), INF) == [19.0, 37.0]
    assert compute_p50_and_p95(1.0, math.nextafter(1.0, 2)) == [1.0, 1.0]


def test_fingerprints_distinguish_values_by_column_position(spark):
    distinct_rows = [("a", None, 1.0), (None, "a", 1.0), ("a", "", 1.0), ("", "a", 1.0)]
    distinct_rows += [("a", None, 0.0), ("a", None, None)]
    df = create_small_dataframe(
        spark, [*distinct_rows, ("a", None, -0.0)], "a string, b string, c double"
    )
    assert df.withColumns(fingerprint(df.columns)).select(
        *FINGERPRINT_COLUMNS
    ).distinct().count() == len(distinct_rows)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "trial").startswith(checkpoint_dir)
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    stub_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=stub_context, conf={}))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(5).count, spark.range(2).count) == [5, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(5).count, lambda: 1 / 0)
