"""Verify that each stream matches the batch result after failing at critical points and restarting."""

import os
import random
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from fleetgauge.models.consumption import BoostingSettings, ConsumptionModel
from fleetgauge.models.fraud import FraudModel
from fleetgauge.models.trips import TripHistory, estimate_trips
from fleetgauge.operators.alerts import FLAG
from fleetgauge.plans import lookups
from fleetgauge.queries import streams, streams_sql
from fleetgauge.schema import ENTRY_SCHEMA, MESSAGE_SCHEMA, TRIP_SCHEMA
from fleetgauge.sources.outputs import Edition, VersionedOutput
from fleetgauge.sources.tables import (
    get_output_folder,
    read_feed,
    read_log,
    read_trips,
    read_uploads,
)
from fleetgauge.sources.upload_files import write_upload_files
from fleetgauge.streaming import aggregates, entries, scoring
from fleetgauge.streaming.runner import (
    append_to_table,
    publish_batches,
    read_stream,
    replay_as_stream,
)
from fleetgauge.streaming.uploads import load_uploads
from tests.odd_tables import (
    FEED_ROWS,
    HEADER,
    LOG_ROWS,
    TRIP_ROWS,
    make_csv_line,
    write_parquet,
)
from tests.support import assert_same_rows, make_entry, run_duckdb_sql


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_to_inbox(inbox: Path, schema: str, rows: list[tuple], files: int) -> None:
    """Write the rows to the inbox in random order, as Parquet files with modification times backdated by years."""
    shuffled_rows = random.Random(4).sample(rows, len(rows))
    for file_index in range(files):
        path = inbox / f"{len(list(inbox.iterdir()))}.parquet"
        write_parquet(path, schema, shuffled_rows[file_index::files])
        os.utime(path, (0, 10**9 - int(path.stem) * 10**7))


def crash_at_publish(
    run_stream: Callable[[], object], fail_on_call: int, published: bool
) -> None:
    """Run a stream and fail it just before publish call number `fail_on_call`, or just after if `published` is true."""
    original_publish, calls = Edition.publish, []

    def failing_publish(version: Edition, **metadata) -> Edition:
        calls.append(version)
        if len(calls) < fail_on_call or published:
            original_publish(version, **metadata)
        if len(calls) == fail_on_call:
            raise ConnectionError("stopped by the test")
        return version

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(Edition, "publish", failing_publish)
        run_stream()


def delete_last_commit(folder: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(Path(folder).glob("_progress/*/commits/[0-9]"))
    for file in last_commit.parent.glob(f"*{last_commit.name}*"):
        file.unlink()


@pytest.mark.parametrize(
    "job, schema, rows, sql",
    [
        (
            entries.upsert_entries,
            MESSAGE_SCHEMA,
            FEED_ROWS,
            streams_sql.STREAM_UPSERT_ENTRIES,
        ),
        (
            aggregates.daily_cost,
            MESSAGE_SCHEMA,
            FEED_ROWS,
            streams_sql.STREAM_DAILY_COST,
        ),
        (aggregates.fleet_kpis, ENTRY_SCHEMA, LOG_ROWS, streams_sql.STREAM_FLEET_KPIS),
        (
            aggregates.vehicle_ranking,
            ENTRY_SCHEMA,
            LOG_ROWS,
            streams_sql.STREAM_VEHICLE_RANKING,
        ),
    ],
    ids=["upsert", "daily cost", "kpis", "ranking"],
)
def test_stream_recovers_from_crashes_before_and_after_publish(
    spark, odd_dir, inbox, folder, job, schema, rows, sql
):
    def run_stream():
        return job(read_stream(spark, str(inbox), schema, files_per_batch=1), folder)

    write_to_inbox(inbox, schema, rows, files=3)
    crash_at_publish(run_stream, 2, published=False)
    crash_at_publish(run_stream, 2, published=True)
    columns, expected = run_duckdb_sql(odd_dir, sql)
    assert_same_rows(run_stream().select(*columns), expected)


def test_interrupted_query_resumes_and_completed_query_starts_new_run(
    spark, odd_dir, tmp_path
):
    def run_stream():
        return streams.stream_upsert_entries(spark, str(tmp_path))

    write_parquet(tmp_path / "fuel_feed.parquet", MESSAGE_SCHEMA, FEED_ROWS)
    crash_at_publish(run_stream, 3, published=True)
    for result_df in (run_stream(), run_stream()):
        assert_same_rows(
            result_df, run_duckdb_sql(odd_dir, streams_sql.STREAM_UPSERT_ENTRIES)[1]
        )
    run_dirs = Path(get_output_folder(spark, str(tmp_path), ["fuel_feed"])).glob(
        "runs/*/*"
    )
    assert [len(list(run_dir.glob("entries/*"))) for run_dir in run_dirs] == [
        streams.NUM_MICRO_BATCHES
    ] * 2


def run_with_restarts(
    spark,
    inbox: Path,
    folder: str,
    schema: str,
    rows: list[tuple],
    job: Callable,
    *models,
):
    """Stream the rows in two halves, forcing a batch replay when the job restarts for the second half."""
    write_to_inbox(inbox, schema, rows[::2], files=1)
    job(read_stream(spark, str(inbox), schema), *models, folder)
    delete_last_commit(folder)
    write_to_inbox(inbox, schema, rows[1::2], files=1)
    return job(read_stream(spark, str(inbox), schema), *models, folder)


def test_cleaning_deduplicates_across_restarts(spark, odd_dir, inbox, folder):
    cleaned_df = run_with_restarts(
        spark, inbox, folder, ENTRY_SCHEMA, LOG_ROWS, entries.clean_entries
    )
    assert_same_rows(
        cleaned_df, run_duckdb_sql(odd_dir, streams_sql.STREAM_CLEAN_ENTRIES)[1]
    )


def test_redelivered_message_emits_one_alert_across_restarts(
    spark, odd_dir, inbox, folder
):
    fitted_model, _ = FraudModel.fit_and_score(read_log(spark, odd_dir))
    flag_all_model = FraudModel(
        fitted_model.scaling, fitted_model.forest, threshold=0.0
    )
    alerts_df = run_with_restarts(
        spark,
        inbox,
        folder,
        MESSAGE_SCHEMA,
        FEED_ROWS,
        scoring.fraud_alerts,
        flag_all_model,
    )
    assert alerts_df.count() == len(FEED_ROWS) - 1
    assert_same_rows(
        alerts_df,
        flag_all_model.score(read_feed(spark, odd_dir))
        .filter(FLAG)
        .select(*alerts_df.columns)
        .distinct(),
    )


@pytest.mark.parametrize("broadcast_bytes", [lookups.BROADCAST_BYTES, 0])
def test_trips_are_estimated_exactly_once_and_invalid_trips_are_flagged(
    spark, odd_dir, inbox, folder, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", broadcast_bytes)
    log_df = read_log(spark, odd_dir)
    models = TripHistory.of(log_df), ConsumptionModel.fit(
        log_df, BoostingSettings(trees=3)
    )
    estimates_df = run_with_restarts(
        spark, inbox, folder, TRIP_SCHEMA, TRIP_ROWS, scoring.trip_estimates, *models
    )
    assert_same_rows(
        estimates_df,
        estimate_trips(read_trips(spark, odd_dir), *models).select(
            *estimates_df.columns
        ),
    )
    assert estimates_df.filter("status = 'unknown_category'").first().problems == {
        "city": "unknown",
        "fuel_type": "unknown",
    }


@pytest.mark.usefixtures("many_partitions")
def test_non_broadcast_stream_join_spreads_skewed_key_across_partitions(
    spark, inbox, folder
):
    write_to_inbox(
        inbox, ENTRY_SCHEMA, [make_entry(entry_id) for entry_id in range(800)], files=1
    )
    city_lookup = lookups.Lookup(
        spark.read.parquet(str(inbox)).groupBy("city").count(), is_small=False
    )
    joined_df = city_lookup.join(
        read_stream(spark, str(inbox), ENTRY_SCHEMA), ["city"], "entry_id"
    )
    result_df = append_to_table(
        joined_df.withColumn("task", F.spark_partition_id()),
        folder,
        "joined",
        every=None,
    )
    partition_sizes = [
        row_count
        for _, row_count in result_df.filter("count = 800")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 800 and max(partition_sizes) < 400


def test_uploads_are_loaded_exactly_once_and_invalid_input_is_quarantined(
    spark, inbox, folder
):
    def run_stream():
        return load_uploads(spark, str(inbox), folder, files_per_batch=2)

    assert run_stream().entries().isEmpty()
    # Synthetic uploads; the non-numeric distance and the missing header column are intentional.
    (inbox / "north depot.csv").write_text(
        "\n".join(
            [HEADER, make_csv_line(), "", make_csv_line(km="far"), make_csv_line()]
        )
    )
    (inbox / "upload_id=7.csv").write_text(f"Is_Fraud,{HEADER}\n1,{make_csv_line()}\n")
    (inbox / "upload_id=8.csv").write_text(
        f"{HEADER.removeprefix('Date,')}\n{make_csv_line()}\n"
    )
    crash_at_publish(run_stream, 1, published=False)
    crash_at_publish(run_stream, 2, published=True)
    for result in (run_stream(), run_stream()):
        accepted_df = result.entries().select("upload_id", "line_no", "is_fraud")
        assert_same_rows(accepted_df, [(None, 2, None), (None, 5, None), (7, 2, 1)])
        rejected_df = result.rejected_lines().drop("file_path")
        assert_same_rows(
            rejected_df,
            [
                (None, 4, "bad_number", make_csv_line(km="far")),
                (8, 2, "bad_header", make_csv_line()),
            ],
        )
        assert_same_rows(
            result.rejected_files().drop("file_path"), [(8, "bad_header", "Date")]
        )


def test_empty_inbox_loads_no_entries(spark, odd_dir, tmp_path, folder):
    uploads_df, lines_df = read_uploads(spark, odd_dir)
    assert (
        write_upload_files(
            uploads_df.limit(0), lines_df.limit(0), f"{tmp_path}/new inbox"
        )
        == 0
    )
    assert load_uploads(spark, f"{tmp_path}/new inbox", folder).entries().isEmpty()


@pytest.mark.parametrize("files", [1, 6])
def test_replay_emits_all_rows_in_micro_batches_and_restores_spark_conf(
    spark, inbox, folder, files
):
    write_to_inbox(inbox, ENTRY_SCHEMA, LOG_ROWS, files)
    original_conf, batch_sizes = spark.conf.getAll, []
    stream = replay_as_stream(spark, str(inbox), folder, batches=3)
    publish_batches(
        stream,
        VersionedOutput(spark, folder, "sizes"),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        every=None,
    )
    assert (len(batch_sizes), sum(batch_sizes)) == (3, len(LOG_ROWS))
    assert spark.conf.getAll == original_conf
