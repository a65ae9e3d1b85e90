"""Streaming aggregations for daily cost, fleet KPIs and the vehicle ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import stable_sum
from fleetgauge.jobs import ranking
from fleetgauge.jobs.entry_table import get_entry_table, get_pending_changes
from fleetgauge.operators.feed import VERSION_COLUMNS
from fleetgauge.operators.kpis import select_kpi_columns
from fleetgauge.operators.ranking import rank_totals, vehicle_totals
from fleetgauge.operators.selection import all_not_null
from fleetgauge.operators.totals import entry_total_aggs, fraud_label_count
from fleetgauge.plans.copies import deduplicate_by_keys
from fleetgauge.plans.staging import checkpointed
from fleetgauge.schema import COST
from fleetgauge.sources.keyed_table import KeyedTable
from fleetgauge.sources.outputs import VersionedOutput
from fleetgauge.sources.reports import read_report
from fleetgauge.streaming.runner import publish_batches

# An entry is late if it is sent more than this many days after its date.
LATE_AFTER_DAYS = 7
RANKING_SCHEMA = (
    "vehicle_id string, num_trips bigint, total_distance_km double, total_fuel_cost_inr double, "
    "efficiency_score double, efficiency_rank bigint"
)


def daily_cost(messages: DataFrame, folder: str, every: str | None = None) -> DataFrame:
    """Maintain daily entry counts and costs, both total and late-arriving, using each entry's latest version.

    A correction retracts the amounts of the previous version, which is stored in a narrow keyed table.
    """
    spark = messages.sparkSession
    versions = get_entry_table(spark, folder, "daily_cost_versions")
    daily_output = VersionedOutput(spark, folder, "daily_cost")

    def publish(batch: DataFrame, batch_id: int) -> None:
        changes, superseded = get_pending_changes(versions, batch)
        # Publish the totals first: until the versions are upserted, a replayed batch yields the same changes.
        if not daily_output.has_batch(batch_id):
            amounts = _signed_daily_amounts(changes, 1).union(
                _signed_daily_amounts(superseded, -1)
            )
            if previous_edition := daily_output.current():
                amounts = amounts.union(
                    spark.read.schema(amounts.schema).parquet(previous_edition / "rows")
                )
            draft = daily_output.draft()
            _aggregate_by_day(amounts).write.parquet(draft / "rows")
            draft.publish(batch_id=batch_id)
        versions.upsert(changes, batch_id=batch_id)

    publish_batches(
        messages.select("entry_id", *VERSION_COLUMNS, "entry_date", COST),
        versions.output,
        publish,
        every,
    )
    return spark.read.parquet(daily_output.require() / "rows")


def _signed_daily_amounts(versions: DataFrame, sign: int) -> DataFrame:
    is_late = f"datediff(to_date(sent_at), entry_date) > {LATE_AFTER_DAYS}"
    return versions.filter(F.isnotnull("entry_date")).selectExpr(
        "entry_date",
        f"{sign}L AS entries",
        f"{sign} * {COST} AS cost_inr",
        f"if({is_late}, {sign}L, 0) AS late_entries",
        f"if({is_late}, {sign} * {COST}, 0) AS late_cost_inr",
    )


def _aggregate_by_day(amounts: DataFrame) -> DataFrame:
    daily_totals = amounts.groupBy("entry_date").agg(
        F.sum("entries").alias("entries"),
        stable_sum("cost_inr").alias("cost_inr"),
        F.sum("late_entries").alias("late_entries"),
        stable_sum("late_cost_inr").alias("late_cost_inr"),
    )
    return daily_totals.filter("entries > 0")


def fleet_kpis(entries: DataFrame, folder: str, every: str | None = None) -> DataFrame:
    """Maintain KPIs per month and city, upserting only the rows that each micro-batch changes.

    Streaming aggregations do not support exact distinct counts, so one marker row per distinct month, city and
    vehicle is unioned with the entries, and the marker rows are counted instead.
    """
    spark = entries.sparkSession
    keys = ["month_end", "city"]
    keyed_df = entries.withColumn("month_end", F.last_day("entry_date")).filter(
        all_not_null(keys)
    )
    vehicles_df = keyed_df.select(
        *keys, F.col("vehicle_id").alias("new_vehicle")
    ).dropna()
    count_aggs = F.count("new_vehicle").alias("vehicles"), fraud_label_count(
        entries
    ).alias("fraud_labels")
    totals = (
        keyed_df.unionByName(
            deduplicate_by_keys(vehicles_df, vehicles_df.columns),
            allowMissingColumns=True,
        )
        .groupBy(*keys)
        .agg(*entry_total_aggs(), *count_aggs)
        .withColumn("records", F.col("records") - F.col("vehicles"))
    )
    table = KeyedTable(VersionedOutput(spark, folder, "monthly_city_kpis"), keys)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.upsert(checkpointed(batch), batch_id=batch_id)

    publish_batches(
        select_kpi_columns(totals, *keys, "records", "vehicles"),
        table.output,
        publish,
        every,
        mode="update",
    )
    return table.read()


def vehicle_ranking(
    entries: DataFrame, folder: str, every: str | None = None
) -> DataFrame:
    """Maintain running totals per vehicle and publish the ranking report after each micro-batch.

    One entry can change the fleet-wide ranges and therefore every score, so each batch reranks all vehicles.
    """
    output = ranking.ranking_output(entries.sparkSession, folder)

    def publish(totals: DataFrame, batch_id: int) -> None:
        ranking.publish_ranking(rank_totals(totals), output, batch_id=batch_id)

    publish_batches(vehicle_totals(entries), output, publish, every, mode="complete")
    return read_report(output.spark, output.require() / "report", RANKING_SCHEMA)
