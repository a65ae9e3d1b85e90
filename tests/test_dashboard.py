from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import distributions, kpis
from fleetgauge.operators.breakdowns import monthly_cost
from fleetgauge.operators.dashboard import dashboard_panels
from fleetgauge.operators.selection import filter_entries
from fleetgauge.plans.staging import create_small_dataframe
from fleetgauge.queries import dashboard
from fleetgauge.schema import COST, DISTANCE, LITERS, MAINTENANCE, MILEAGE, InputError
from fleetgauge.sources.tables import read_log
from tests.support import (
    assert_same_rows,
    entries,
    make_entry,
    exact_density,
    to_indexed_pandas,
    physical_plan,
    run_duckdb_sql,
)


def test_filters_are_pushed_down_to_parquet_scan(spark, small_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    pushed_filters = physical_plan(dashboard.filter_entries(spark, small_dir)).split(
        "PushedFilters"
    )[1]
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert all(
        predicate in pushed_filters
        for predicate in (
            "GreaterThanOrEqual(entry_date,2025-01-01)",
            "In(city",
            "In(fuel_type",
        )
    )


@pytest.mark.parametrize("empty", ["years", "cities", "fuel_types"])
def test_empty_filter_list_returns_no_rows(spark, empty):
    assert filter_entries(entries(spark, make_entry(1)), **{empty: []}).isEmpty()


def test_dashboard_applies_filters_without_label_column(spark):
    matching_rows = make_entry(1), make_entry(2, date="2024-03-01", cost=100.0)
    log_df = entries(
        spark, *matching_rows, make_entry(3, city="Keshtval"), make_entry(4, fuel="CNG")
    )
    panels_df = dashboard_panels(
        log_df.drop("is_fraud"), [2024], ["Velmapur"], ["Diesel"]
    )
    amounts = {(panel, label): amount for panel, label, amount in panels_df.collect()}
    assert (amounts["kpi", "fuel_cost"], amounts["kpi", "fraud_labels"]) == (
        1000.0,
        None,
    )
    assert [
        amounts["monthly_cost", f"2024-{month_end}"]
        for month_end in ("01-31", "02-29", "03-31")
    ] == [900.0, 0.0, 100.0]


def test_dashboard_raises_on_empty_selection_or_missing_columns(spark):
    log_df = entries(spark, make_entry(1))
    with pytest.raises(InputError, match="No entries match.*1999"):
        dashboard_panels(log_df, years=[1999])
    with pytest.raises(InputError, match="city, distance_km"):
        dashboard_panels(log_df.drop("city", DISTANCE))


def test_empty_log_has_zero_kpis_and_no_breakdowns(spark):
    log_df = entries(spark)
    assert_same_rows(
        kpis.fleet_kpis(log_df), [(0, 0, None, None, 0.0, 0.0, 0.0, 0.0, 0, None, 0.0)]
    )
    breakdown_dfs = (
        monthly_cost(log_df),
        distributions.histogram(log_df, MILEAGE, 40),
        distributions.density_curve(log_df, MILEAGE),
    )
    assert all(df.isEmpty() for df in (*breakdown_dfs, kpis.kpi_cube(log_df)))


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_kpi_cards_match_exact_arithmetic(spark, request, tables):
    def format_fixed(value, decimals):
        return f"{float(round(value, decimals)) + 0.0:.{decimals}f}"

    def format_rupees(value):
        if value >= 10**5:
            return (
                f"₹{format_fixed(value / 10**7, 2)} Cr"
                if value >= 10**7
                else f"₹{format_fixed(value / 10**5, 1)} L"
            )
        return f"₹{round(value):,}"

    data_dir = request.getfixturevalue(tables)
    expected = []
    for city, rows in to_indexed_pandas(read_log(spark, data_dir)).groupby("city"):
        cost, maintenance, liters, km, mileage = (
            sum(map(Fraction, rows[col_name].dropna().map(repr)), Fraction())
            for col_name in (COST, MAINTENANCE, LITERS, DISTANCE, MILEAGE)
        )
        avg_mileage = f"{format_fixed(mileage / int(rows[MILEAGE].count()), 2)} KMPL"
        compact_cost = (
            f"₹{format_fixed(cost / 10**6, 1)}M"
            if cost >= 10**6
            else f"₹{round(cost / 1000)}K"
        )
        measures = f"{round(liters):,} L", f"{round(km):,} KM", avg_mileage
        expected.append(
            (
                city,
                format_rupees(cost),
                format_rupees(maintenance),
                *measures,
                compact_cost,
            )
        )
    assert_same_rows(dashboard.kpi_cards_by_city(spark, data_dir), expected)


def test_kpi_cards_show_zeros_and_null_mileage_for_null_measures(spark):
    null_entry = make_entry(
        1, cost=None, liters=None, km=None, mileage=None, maintenance=None
    )
    assert_same_rows(
        kpis.kpi_cards(entries(spark, null_entry)),
        [("₹0", "₹0", "0 L", "0 KM", None, "₹0K")],
    )


@pytest.mark.parametrize("tables", ["odd_dir", "medium_dir"])
def test_approx_vehicle_and_driver_counts_are_close_to_exact_counts(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    _, exact_rows = run_duckdb_sql(
        data_dir,
        """SELECT year(entry_date) AS y, city, fuel_type, count(*),
            count(DISTINCT vehicle_id), count(DISTINCT driver_id)
        FROM fuel_log WHERE y IS NOT NULL AND city || fuel_type IS NOT NULL GROUP BY CUBE (y, city, fuel_type)""",
    )
    estimates = {
        row[:4]: row[4:]
        for row in dashboard.approx_active_vehicles(spark, data_dir).collect()
    }
    assert estimates == {
        row[:4]: pytest.approx(row[4:], rel=0.05) for row in exact_rows
    }


def test_high_cardinality_approx_counts_ignore_duplicates(spark):
    log_df = (
        spark.range(0, 90_000, numPartitions=1)
        .selectExpr(
            "date'2024-01-01' AS entry_date",
            "string(id % 3) AS city",
            "'CNG' AS fuel_type",
            "string(id) AS vehicle_id",
        )
        .withColumn("driver_id", F.lit(None).cast("string"))
    )
    baseline_df, duplicated_df = (
        kpis.approx_active_cube(df).drop("records")
        for df in (log_df, log_df.union(log_df).repartition(5))
    )
    assert_same_rows(duplicated_df, baseline_df)
    assert baseline_df.agg(
        F.max("approx_vehicles"), F.max("approx_drivers")
    ).first() == (pytest.approx(90_000, rel=0.05), 0)


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_mileage_curve_matches_exact_density(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    values = to_indexed_pandas(read_log(spark, data_dir))[MILEAGE].dropna().to_numpy()
    curve = to_indexed_pandas(dashboard.mileage_density(spark, data_dir), "point_no")
    grid_points = np.linspace(values.min(), values.max(), 200)
    expected = exact_density(values, grid_points)
    assert curve[MILEAGE].to_numpy() == pytest.approx(grid_points)
    assert curve.density.to_numpy() == pytest.approx(
        expected, abs=expected.max() / 1000
    )
    assert curve.smoothed_entries.to_numpy() == pytest.approx(
        curve.density * len(values) * np.ptp(values) / 40
    )


def test_density_is_accurate_when_outliers_widen_grid_spacing(spark):
    values = np.r_[np.random.default_rng(3).normal(10, 2, 20_000), -2500.0, 1e6]
    df = create_small_dataframe(spark, values[:, None].tolist(), "x double")
    curve = to_indexed_pandas(distributions.density_curve(df, "x"), "point_no")
    expected = exact_density(values, curve.x.to_numpy())
    assert curve.density.to_numpy() == pytest.approx(
        expected, abs=expected.max() / 1000
    )


def test_constant_column_has_unit_range_histogram_and_no_density_curve(spark):
    log_df = entries(spark, make_entry(1), make_entry(2))
    bins = to_indexed_pandas(distributions.histogram(log_df, MILEAGE, 40), "bin_no")
    assert (
        bins.bin_start[0],
        bins.bin_end[39],
        bins.entries[20],
        bins.entries.sum(),
    ) == (14.5, 15.5, 2, 2)
    assert distributions.density_curve(log_df, MILEAGE).isEmpty()


def test_correlation_handles_large_offsets_and_constant_columns_across_partitions(
    spark,
):
    df = spark.range(0, 999, numPartitions=7).selectExpr(
        "1e12 + id AS a", "-double(id) AS b", "0.1d AS c"
    )
    matrix = {
        (row[0], row[1]): row.correlation
        for row in distributions.correlation_matrix(df, "abc").collect()
    }
    assert [matrix["a", "a"], matrix["b", "a"], matrix["a", "c"], matrix["c", "c"]] == [
        1.0,
        -1.0,
        None,
        None,
    ]
