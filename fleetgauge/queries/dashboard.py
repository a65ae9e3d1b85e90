"""Queries for the fleet dashboard and exploratory analysis of the fuel log."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import breakdowns, distributions, kpis, selection
from fleetgauge.operators.dashboard import dashboard_panels
from fleetgauge.schema import MILEAGE
from fleetgauge.sources.tables import read_log

# Filter values used by `filter_entries`.
SELECTED_YEARS = (2023, 2025)
SELECTED_CITIES = ("Velmapur", "Keshtval", "Brenjavur", "Port Ilvane, East")
SELECTED_FUEL_TYPES = ("Diesel", "CNG")


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every dashboard metric with all filter values selected."""
    return dashboard_panels(read_log(spark, data_dir))


def filter_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter entries to the selected years, cities and fuel types."""
    return selection.filter_entries(
        read_log(spark, data_dir), SELECTED_YEARS, SELECTED_CITIES, SELECTED_FUEL_TYPES
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the options for the filters and the trip form, in display order."""
    return selection.filter_options(read_log(spark, data_dir))


def fleet_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts, date range and KPIs of the unfiltered log in a single row."""
    return kpis.fleet_kpis(read_log(spark, data_dir))


def kpi_filter_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a KPI cube over year, city and fuel type."""
    return kpis.kpi_cube(read_log(spark, data_dir))


def approx_active_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vehicle and driver counts over the KPI cube dimensions, without shuffling their IDs."""
    return kpis.approx_active_cube(read_log(spark, data_dir))


def kpi_cards_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the KPI card text for each city, with rupees in crore, lakh and compact notation."""
    return kpis.kpi_cards(read_log(spark, data_dir), by=["city"])


def monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's monthly fuel cost, filling missing months with zero."""
    return breakdowns.monthly_cost(read_log(spark, data_dir))


def vehicle_monthly_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly fuel cost per vehicle, filling missing months with zero."""
    return breakdowns.monthly_cost(read_log(spark, data_dir), by=["vehicle_id"])


def spend_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states and cities by fuel spend."""
    return breakdowns.spend_by_place(read_log(spark, data_dir))


def fuel_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, share and mean of litres per vehicle type."""
    return breakdowns.fuel_by_vehicle_type(read_log(spark, data_dir))


def fuel_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of entries by fuel type."""
    return breakdowns.fuel_type_mix(read_log(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the six measures over the whole log."""
    return distributions.correlation_matrix(read_log(spark, data_dir))


def correlations_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of the six measures per vehicle type."""
    return distributions.correlation_matrix(
        read_log(spark, data_dir), by=["vehicle_type"]
    )


def mileage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of reported mileage with 40 equal-width bins."""
    return distributions.histogram(read_log(spark, data_dir), MILEAGE, bins=40)


def mileage_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density curve of reported mileage, scaled to overlay its histogram."""
    return distributions.density_curve(
        read_log(spark, data_dir), MILEAGE, points=200, bins=40
    )
