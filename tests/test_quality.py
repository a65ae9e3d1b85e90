import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fleetgauge.jobs import cleaning
from fleetgauge.jobs.booking import ingest_uploads
from fleetgauge.jobs.entry_table import (
    SOURCE_LINE_COLUMNS,
    merge_feed,
    init_entry_table,
)
from fleetgauge.operators import synthetic
from fleetgauge.operators.auditing import find_duplicate_claims
from fleetgauge.operators.cleaning import clean_entries
from fleetgauge.operators.feed import VERSION_COLUMNS
from fleetgauge.plans import lookups
from fleetgauge.queries import quality, uploads_sql
from fleetgauge.schema import COST, DISTANCE, LITERS, MILEAGE, PRICE
from fleetgauge.sources.outputs import Edition, VersionedOutput
from fleetgauge.sources.tables import read_feed, read_log, read_uploads
from tests.support import (
    NAN,
    assert_same_rows,
    entries,
    make_entry,
    to_indexed_pandas,
    make_message,
    make_messages_df,
    run_duckdb_sql,
)


def test_cleaning_reports_metrics_and_is_idempotent(spark, folder):
    dropped_rows = (
        make_entry(7),
        make_entry(4, km=NAN),
        make_entry(5, liters=0.0),
        make_entry(6, label=None),
    )
    log_df = entries(spark, *dropped_rows, make_entry(3), make_entry(8, city=""))
    cleaned_df = cleaning.clean_log(log_df, folder)
    assert_same_rows(cleaned_df, [make_entry(3), make_entry(8, city="")])
    assert_same_rows(clean_entries(cleaned_df), cleaned_df)
    metrics = VersionedOutput(spark, folder, cleaning.OUTPUT).require().facts
    assert (metrics["raw_rows"], metrics["clean_rows"]) == (6, 2)
    assert {name for name, count in metrics["missing_values"].items() if count} == {
        DISTANCE,
        "is_fraud",
    }


@pytest.mark.usefixtures("many_partitions")
def test_duplicate_claims_are_numbered_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    log_df = entries(
        spark,
        *(
            make_entry(entry_id, km=float(entry_id % 3 and entry_id))
            for entry_id in range(3000)
        )
    )
    expected = [
        (entry_id, 0, entry_id // 3, "VH1", 900.0) for entry_id in range(3, 3000, 3)
    ]
    assert_same_rows(find_duplicate_claims(log_df.repartition(5)), expected)


def test_merge_feed_is_atomic_and_idempotent_and_ignores_stale_messages(
    spark, folder, monkeypatch
):
    table = init_entry_table(
        entries(spark, make_entry(1, label=1), make_entry(2)), folder
    )
    feed_df = make_messages_df(
        spark,
        make_message(5, "2026-01-05", 1, date="2025-06-01"),
        make_message(6, "2026-01-05", 3, km=NAN),
    )

    def read_table():
        return table.read().drop("sent_at", *SOURCE_LINE_COLUMNS)

    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Edition, "publish")
        merge_feed(table, feed_df)
    assert_same_rows(
        read_table(), [(*make_entry(1, label=1), None), (*make_entry(2), None)]
    )

    expected = [
        (*make_entry(1, label=1, date="2025-06-01"), 5),
        (*make_entry(2), None),
        (*make_entry(3, label=None, km=None), 6),
    ]
    for batch_df in (
        feed_df,
        feed_df,
        make_messages_df(
            spark, make_message(9, "2026-01-04", 1), make_message(4, "2026-01-05", 3)
        ),
    ):
        merge_feed(table, batch_df)
        assert_same_rows(read_table(), expected)


def test_ingest_uploads_is_atomic_and_idempotent_and_reports_skipped_input(
    spark, odd_dir, folder, monkeypatch
):
    log_df, feed_df, (uploads_df, lines_df) = (
        read_log(spark, odd_dir),
        read_feed(spark, odd_dir),
        read_uploads(spark, odd_dir),
    )
    table = init_entry_table(log_df, folder)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(Edition, "publish")
        ingest_uploads(table, uploads_df, lines_df, feed_df)
    assert_same_rows(table.read().select(*log_df.columns), log_df)

    report = ingest_uploads(table, uploads_df, lines_df, feed_df)
    sql_by_dataset = {
        "skipped_repeats": uploads_sql.REPEATED_UPLOADS,
        "rejected_lines": uploads_sql.REJECTED_UPLOAD_LINES,
    }
    for dataset, sql in sql_by_dataset.items():
        assert_same_rows(
            spark.read.parquet(report / dataset), run_duckdb_sql(odd_dir, sql)[1]
        )
    assert (
        report.facts["skipped_repeats"]
        and not spark.read.parquet(report / "rejected_files").isEmpty()
    )

    duplicate_ids = [
        row.upload_id
        for row in spark.read.parquet(report / "skipped_repeats").collect()
    ]
    years_earlier = F.when(F.col("upload_id").isin(duplicate_ids), 9).otherwise(0)
    backdated = F.col("uploaded_at") - F.make_ym_interval(years_earlier)
    assert (
        ingest_uploads(
            table, uploads_df.withColumn("uploaded_at", backdated), lines_df, feed_df
        ).facts["booked_entries"]
        == 0
    )
    assert_same_rows(
        table.read().drop(*VERSION_COLUMNS),
        run_duckdb_sql(odd_dir, uploads_sql.BOOK_UPLOADS_INTO_LOG)[1],
    )


def test_inject_anomalies_modifies_only_sampled_entries(spark, small_dir, small_log):
    before = to_indexed_pandas(small_log, "entry_id")
    after = to_indexed_pandas(quality.inject_anomalies(spark, small_dir), "entry_id")
    kind = after.pop("injected_kind")
    pd.testing.assert_frame_equal(after[kind.isna()], before[kind.isna()])
    assert kind.notna().mean() == pytest.approx(0.05, abs=0.012)

    injected = after[kind.notna()]
    is_high_bill = kind == "high_bill"
    is_low_km = kind == "low_km_high_fuel"
    assert (injected.is_fraud == 1).all() and injected[COST].equals(
        (injected[LITERS] * injected[PRICE]).round(2)
    )
    assert (after[LITERS] / before[LITERS])[is_high_bill].between(
        2.49, 4.01
    ).all() and is_high_bill.any()
    assert (
        after[LITERS][is_low_km].equals((before[LITERS] * 2)[is_low_km])
        and is_low_km.any()
    )
    assert after[DISTANCE][is_low_km].equals(
        (before[DISTANCE] * 0.2).round(1)[is_low_km]
    )
    assert after[MILEAGE][is_low_km].equals(
        (after[DISTANCE] / np.maximum(after[LITERS], 0.1)).round(2)[is_low_km]
    )


def assert_duplicates_match_previous_entry(
    log_df, injected_df, fraction: float
) -> None:
    before = to_indexed_pandas(log_df, "entry_id")
    after = to_indexed_pandas(injected_df, "entry_id")
    copied_from = after.pop("copied_from")
    source_ids = after.index.to_series().where(copied_from.isna()).ffill().astype(int)
    assert copied_from.notna().mean() == pytest.approx(fraction, rel=0.35)
    assert (copied_from.dropna() == source_ids[copied_from.notna()]).all()
    pd.testing.assert_frame_equal(
        after, before.loc[source_ids].set_axis(before.index), check_dtype=False
    )


def test_inject_duplicates_copies_previous_entry(spark, small_dir, small_log):
    assert_duplicates_match_previous_entry(
        small_log, quality.inject_duplicates(spark, small_dir), 0.05 / 3
    )
    assert synthetic.inject_duplicates(entries(spark)).isEmpty()


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("share", [0.05 / 3, 0.5, 0.999])
def test_inject_duplicates_handles_sparse_ids_across_partitions(small_log, share):
    sparse_df = small_log.withColumn("entry_id", F.col("entry_id") * 5000)
    assert_duplicates_match_previous_entry(
        sparse_df, synthetic.inject_duplicates(sparse_df, share), share
    )
