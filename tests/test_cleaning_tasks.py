from pyspark.sql import functions as F

from fleetgauge.jobs.cleaning import clean_log
from fleetgauge.operators import cleaning
from tests.support import assert_same_rows, entries, make_entry


def test_large_log_is_deduplicated_with_bounded_partition_size(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(cleaning, "ROWS_PER_TASK", 100)
    originals = [make_entry(n, km=1.0 + n, maintenance=0.0) for n in range(1000)]
    duplicates = [
        make_entry(1000 + n, km=1.0 + n, maintenance=-0.0) for n in range(100)
    ]
    hot_key_duplicates = [
        make_entry(2000 + n, km=7.0, maintenance=0.0) for n in range(500)
    ]
    cleaned_df = clean_log(
        entries(spark, *hot_key_duplicates, *duplicates, *originals), folder
    )
    assert_same_rows(cleaned_df, originals)
    assert (
        cleaned_df.groupBy("_metadata.file_path").count().agg(F.max("count")).first()[0]
        <= 100
    )
