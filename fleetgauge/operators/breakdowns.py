"""Fuel cost and volume aggregations by time period, location, vehicle type and fuel type."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.dates import month_index, month_start
from fleetgauge.functions.numeric import mean, stable_sum
from fleetgauge.operators.selection import all_not_null
from fleetgauge.plans.numbering import with_row_number
from fleetgauge.plans.staging import checkpointed
from fleetgauge.schema import COST, LITERS


def daily_cost(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum fuel cost per `cost_date`, fleet-wide or per group. Days without entries are omitted."""
    return (
        entries.filter(all_not_null([*by, "entry_date"]))
        .groupBy(*by, F.col("entry_date").alias("cost_date"))
        .agg(stable_sum(COST).alias("cost_inr"))
    )


def monthly_cost(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return monthly entry counts and fuel cost from each group's first month to its last, filling gaps with 0.

    Gap filling collects each group into one row, whose size is bounded by the number of months, not of entries.
    """
    monthly_df = (
        entries.filter(all_not_null([*by, "entry_date"]))
        .groupBy(*by, month_index("entry_date").alias("month"))
        .agg(
            F.struct(
                F.count("*").alias("entries"), stable_sum(COST).alias("cost_inr")
            ).alias("figures")
        )
        .groupBy(*by)
        .agg(
            F.sequence(F.min("month"), F.max("month")).alias("months"),
            F.map_from_entries(F.collect_list(F.struct("month", "figures"))).alias(
                "by_month"
            ),
        )
    )
    month_totals = F.try_element_at("by_month", "month")
    return monthly_df.withColumn("month", F.explode("months")).select(
        *by,
        F.last_day(month_start(F.col("month"))).alias("month_end"),
        F.coalesce(month_totals["entries"], F.lit(0)).alias("entries"),
        F.coalesce(month_totals["cost_inr"], F.lit(0.0)).alias("cost_inr"),
    )


def spend_by_place(entries: DataFrame) -> DataFrame:
    """Rank states and cities separately by total fuel cost, highest first."""
    spend_df = (
        entries.groupBy(F.col("state_name").alias("state"), "city")
        .agg(stable_sum(COST).alias("cost_inr"))
        .unpivot("cost_inr", ["state", "city"], "place_kind", "place")
        .filter(F.isnotnull("place"))
        .groupBy("place_kind", "place")
        .agg(stable_sum("cost_inr").alias("cost_inr"))
        .withColumn("cost_millions", F.col("cost_inr") / 1e6)
    )
    ranked_df = with_row_number(
        spend_df,
        "sort_order",
        [F.bround("cost_inr", 2).desc(), "place"],
        ["place_kind"],
    )
    return ranked_df.withColumn("sort_order", F.col("sort_order").cast("int"))


def fuel_by_vehicle_type(entries: DataFrame) -> DataFrame:
    """Return total litres, share of the overall total and mean litres per entry for each vehicle type."""
    totals_df = checkpointed(
        entries.filter(F.isnotnull("vehicle_type"))
        .groupBy("vehicle_type")
        .agg(stable_sum(LITERS).alias("total_liters"), mean(LITERS).alias("avg_liters"))
    )
    share = F.try_divide(
        "total_liters", totals_df.agg(stable_sum("total_liters")).scalar()
    )
    return totals_df.select(
        "vehicle_type", "total_liters", share.alias("liters_share"), "avg_liters"
    )


def fuel_type_mix(entries: DataFrame) -> DataFrame:
    """Return each fuel type's entry count and percentage (to one decimal), ranked by descending count."""
    counts_df = (
        entries.filter(F.isnotnull("fuel_type"))
        .groupBy("fuel_type")
        .agg(F.count("*").alias("entries"))
    )
    ranked = with_row_number(counts_df, "sort_order", [F.desc("entries"), "fuel_type"])
    # Divide the integer counts only once so that .5 ties stay exact before rounding.
    per_mille = F.rint(F.col("entries") * 1000 / ranked.agg(F.sum("entries")).scalar())
    return ranked.select(
        "fuel_type",
        "entries",
        (per_mille / 10).alias("share_pct"),
        F.col("sort_order").cast("int"),
    )
