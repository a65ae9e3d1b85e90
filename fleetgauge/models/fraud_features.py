"""Feature engineering and standardisation for the fraud model."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.numeric import mean
from fleetgauge.operators.features import consumption_features
from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.staging import create_small_dataframe
from fleetgauge.schema import COST, DISTANCE, LITERS, MILEAGE, PRICE, require_columns

REQUIRED_COLUMNS = ("entry_id", "fuel_type", LITERS, PRICE, COST, DISTANCE, MILEAGE)

# Maps each standardised column to its source feature, in the anomaly model's input order.
SCALED_FEATURES = {
    "z_liters": LITERS,
    "z_cost": COST,
    "z_distance": DISTANCE,
    "z_mileage": MILEAGE,
    "z_cost_per_km": "cost_per_km",
    "z_fuel_per_km": "fuel_per_km",
    "z_fuel_excess": "fuel_excess",
    "z_price_deviation": "price_deviation",
}
_MOMENTS_SCHEMA = "feature string, mean double, deviation double, entries bigint"


def mean_prices(entries: DataFrame) -> Lookup:
    """Compute the mean price per fuel type. Using a lookup instead of a window avoids shuffling the entries."""
    entries_with_fuel_type = entries.filter(F.isnotnull("fuel_type"))
    return Lookup.compute(
        entries_with_fuel_type.groupBy("fuel_type").agg(mean(PRICE).alias("mean_price"))
    )


def with_fraud_features(entries: DataFrame, prices: Lookup) -> DataFrame:
    """Add cost per km, fuel per km, expected fuel, excess fuel and the deviation from the mean price.

    A feature is null if an operand is null or its divisor is zero.
    """
    features = consumption_features() | {
        "price_deviation": F.col(PRICE) - F.col("mean_price")
    }
    return (
        prices.join(entries, ["fuel_type"], "entry_id")
        .withColumns(features)
        .select(*entries.columns, *features)
    )


class Moments(NamedTuple):
    feature: str
    mean: float
    deviation: float
    entries: int


@dataclass(frozen=True)
class FraudScaling:
    """Mean prices and feature statistics from the training data, used to standardise any set of entries."""

    prices: Lookup
    moments: tuple[Moments, ...]

    @classmethod
    def fit(cls, entries: DataFrame) -> "FraudScaling":
        """Compute each feature's mean and population standard deviation, treating missing values as 0."""
        require_columns(entries, REQUIRED_COLUMNS)
        prices = mean_prices(entries)
        features = (
            with_fraud_features(entries, prices)
            .select(*SCALED_FEATURES.values())
            .fillna(0.0)
        )
        moment_exprs = (
            f"struct('{c}', coalesce(avg({c}), 0d), if(min({c}) < max({c}), stddev_pop({c}), 0d), count(*))"
            for c in features.columns
        )
        return cls(
            prices,
            tuple(map(Moments._make, features.selectExpr(*moment_exprs).first())),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudScaling":
        moments = (
            spark.read.schema(_MOMENTS_SCHEMA).parquet(f"{path}/moments").collect()
        )
        return cls(
            Lookup.measure(spark.read.parquet(f"{path}/mean_prices")),
            tuple(map(Moments._make, moments)),
        )

    @property
    def entry_count(self) -> int:
        """The number of rows in the training data."""
        return self.moments[0].entries

    def save(self, path: str) -> None:
        self.prices.table.write.parquet(f"{path}/mean_prices")
        create_small_dataframe(
            self.prices.table.sparkSession, self.moments, _MOMENTS_SCHEMA
        ).write.parquet(f"{path}/moments")

    def transform(self, entries: DataFrame) -> DataFrame:
        """Add the features and their z-scores. Z-scores are never null, and are 0 for a constant feature."""
        z_scores = {
            feature: (
                (F.coalesce(feature, F.lit(0.0)) - feature_mean) / stddev
                if stddev
                else F.lit(0.0)
            )
            for feature, feature_mean, stddev, _ in self.moments
        }
        features = with_fraud_features(entries, self.prices)
        return features.withColumns(
            {name: z_scores[feature] for name, feature in SCALED_FEATURES.items()}
        )
