import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import bloom_filter
from fleetgauge.llm.bloom_filter import BloomFilter
from fleetgauge.llm.selections import join_sparse, semi_join, anti_join
from fleetgauge.plans import lookups
from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.staging import create_small_dataframe
from tests.support import assert_same_rows

ROWS = [(key, f"row {key}") for key in [*range(300), 0, 1, None]]
SELECTED_IDS = range(0, 400, 7)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = np.random.default_rng(0).integers(2**64, size=11_000, dtype=np.uint64)
    hashes_df = create_small_dataframe(
        spark, hashes[:1000, None].view(np.int64).tolist(), "hash long"
    )
    matched_indices = BloomFilter.of(hashes_df, bits_per_hash=16).passing(hashes)
    assert (
        matched_indices[:1000].tolist() == list(range(1000))
        and len(matched_indices) < 1200
    )
    assert (
        len(BloomFilter.of(hashes_df.limit(0), bits_per_hash=16).passing(hashes)) == 0
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    ("broadcast_bytes", "filter_bits"),
    [
        (lookups.BROADCAST_BYTES, bloom_filter.MAX_BITS),
        (0, bloom_filter.MAX_BITS),
        (0, 64),
    ],
    ids=["broadcast", "filtered", "overfull filter"],
)
def test_results_are_independent_of_join_strategy(
    spark, monkeypatch, broadcast_bytes, filter_bits
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(bloom_filter, "MAX_BITS", filter_bits)
    df = create_small_dataframe(spark, ROWS, "key int, row string")
    lookup_df = create_small_dataframe(
        spark,
        [(key, "listed") for key in [*SELECTED_IDS, None]],
        "key long, note string",
    )

    assert_same_rows(
        semi_join(df, F.col("key"), lookup_df.select("key")),
        [row for row in ROWS if row[0] in SELECTED_IDS],
    )
    unmatched_df = anti_join(df, F.col("key"), lookup_df.select("key"))
    assert unmatched_df.dtypes == df.dtypes
    assert_same_rows(unmatched_df, [row for row in ROWS if row[0] not in SELECTED_IDS])
    joined_df = join_sparse(df, Lookup.measure(lookup_df), ["key"], "row")
    assert_same_rows(
        joined_df,
        [(*row, "listed" if row[0] in SELECTED_IDS else None) for row in ROWS],
    )


def test_broadcast_anti_join_uses_single_scan_and_no_python_udf(spark, capsys):
    anti_join(spark.range(100), F.col("id"), spark.range(3)).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Union" not in plan and "Python" not in plan
