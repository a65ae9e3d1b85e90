"""Gradient-boosted trees that predict fuel consumption in litres for an entry or a trip."""

import contextlib
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.dates import calendar_parts
from fleetgauge.functions.draws import DEFAULT_SEED, RandomDraws
from fleetgauge.functions.numeric import mean
from fleetgauge.models.boosting import BoostedTrees, BoostingSettings, StoredExamples
from fleetgauge.models.category_codes import CODE_COLUMNS, CategoryCodes
from fleetgauge.operators.metrics import regression_errors
from fleetgauge.operators.selection import all_not_null
from fleetgauge.plans.staging import create_small_dataframe, ensure_parallelism
from fleetgauge.schema import (
    CATEGORIES,
    DISTANCE,
    LITERS,
    MAINTENANCE,
    MILEAGE,
    PRICE,
    InputError,
    require_columns,
)
from fleetgauge.sources.folders import Folder

# The model's features, in order. Fuel cost is excluded to avoid target leakage.
FEATURES = (
    "month_no",
    "day_of_week",
    "quarter_no",
    "vehicle_type",
    "fuel_type",
    "city",
    "state_name",
    PRICE,
    DISTANCE,
    MILEAGE,
    MAINTENANCE,
    "department",
    "route_type",
)
INPUT_COLUMNS = tuple(CODE_COLUMNS.get(feature, feature) for feature in FEATURES)
REQUIRED_COLUMNS = (
    "entry_id",
    "entry_date",
    *CATEGORIES,
    PRICE,
    DISTANCE,
    MILEAGE,
    MAINTENANCE,
    LITERS,
)

TEST_FRACTION = 0.2
# The trees do not support nulls. A sentinel below every real value lets them split off missing values.
MISSING_INPUT = -1e30
# Every level of every tree is a Spark job, so task overhead is incurred thousands of times. The minimum amortises
# that overhead. Tasks outnumber cores only to stay under the maximum, which is about 500 MB to sort.
MIN_ROWS_PER_TASK = 60_000
MAX_ROWS_PER_TASK = 4_000_000
TREES_FILE = "trees.json"

DEFAULT_BOOSTING_SETTINGS = BoostingSettings()
QUICK = BoostingSettings(trees=200, row_share=1.0, feature_share=1.0)


def with_train_test_split(
    entries: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `is_test`. An entry's split depends only on its id, so it is stable as the dataset grows."""
    return entries.withColumn(
        "is_test", RandomDraws(seed=seed).uniform("split") < test_fraction
    )


def with_model_inputs(
    entries: DataFrame,
    codes: CategoryCodes,
    id_col: str = "entry_id",
    **constants: str | None,
) -> DataFrame:
    """Add the date parts and category codes that, with four numeric columns, make up the model's features."""
    return codes.encode(
        entries.withColumns(calendar_parts("entry_date")), id_col, **constants
    )


def _feature_columns() -> list[Column]:
    return [
        F.coalesce(F.col(name).cast("double"), F.lit(MISSING_INPUT)).alias(name)
        for name in INPUT_COLUMNS
    ]


def _get_labelled_examples(entries: DataFrame) -> DataFrame:
    return with_train_test_split(entries.filter(F.isnotnull(LITERS)))


def _num_training_tasks(num_rows: int, num_cores: int) -> int:
    return max(
        math.ceil(num_rows / MAX_ROWS_PER_TASK),
        min(num_cores, math.ceil(num_rows / MIN_ROWS_PER_TASK)),
    )


def importance_table(
    spark: SparkSession, importances: Mapping[str, float]
) -> DataFrame:
    """Convert the result of `ConsumptionModel.importances` to a DataFrame ranked from 1."""
    rows = [(rank, *item) for rank, item in enumerate(importances.items(), 1)]
    return create_small_dataframe(
        spark, rows, "sort_order int, feature string, importance double"
    )


@dataclass(frozen=True)
class TrainingSet:
    """Category codes and encoded training examples, reusable across models with different settings."""

    codes: CategoryCodes
    examples: StoredExamples

    @classmethod
    @contextlib.contextmanager
    def of(cls, entries: DataFrame) -> Iterator["TrainingSet"]:
        require_columns(entries, REQUIRED_COLUMNS)
        train_df = _get_labelled_examples(entries).filter("NOT is_test")
        num_rows = train_df.count()
        if not num_rows:
            raise InputError("There are no entries with litres to train on.")
        codes = CategoryCodes.fit(entries)
        # Rows are sampled by position within a partition, so partition and sort by id for reproducible training.
        num_tasks = _num_training_tasks(
            num_rows, entries.sparkSession.sparkContext.defaultParallelism
        )
        encoded_df = with_model_inputs(train_df, codes).select(
            "entry_id", LITERS, *INPUT_COLUMNS
        )
        encoded_df = encoded_df.repartition(num_tasks, "entry_id").sortWithinPartitions(
            "entry_id"
        )
        with StoredExamples.of(
            encoded_df.select(F.col(LITERS).cast("double"), *_feature_columns())
        ) as examples:
            yield cls(codes, examples)


@dataclass(frozen=True)
class ConsumptionModel:
    codes: CategoryCodes
    booster: BoostedTrees

    @classmethod
    def fit(
        cls,
        entries: DataFrame,
        settings: BoostingSettings = DEFAULT_BOOSTING_SETTINGS,
        training_set: TrainingSet | None = None,
    ) -> "ConsumptionModel":
        """Fit the category codes on all entries, and the trees on the labelled entries in the training split.

        Pass `training_set` to reuse one already built from these entries.
        """
        with (
            contextlib.nullcontext(training_set)
            if training_set
            else TrainingSet.of(entries)
        ) as train_data:
            return cls(
                train_data.codes, BoostedTrees.fit_stored(train_data.examples, settings)
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ConsumptionModel":
        folder = Folder(spark, path)
        if not folder.holds(TREES_FILE):
            raise InputError(
                f"{path} holds no model that this version can read. Train the model again."
            )
        return cls(
            CategoryCodes.load(spark, folder / "codes"),
            BoostedTrees.from_json(folder.read_text(TREES_FILE)),
        )

    def save(self, path: str) -> None:
        self.codes.save(f"{path}/codes")
        Folder(self.codes.table.sparkSession, path).add_text(
            TREES_FILE, self.booster.to_json()
        )

    def importances(self, top_n: int = 10) -> dict[str, float]:
        """Return the `top_n` features by share of total split gain (reduction in squared error)."""
        gains = self.booster.gains()
        gain_shares = {
            name: gain / (sum(gains) or 1.0) for name, gain in zip(FEATURES, gains)
        }
        return dict(
            sorted(gain_shares.items(), key=lambda item: (-item[1], item[0]))[:top_n]
        )

    def predict(
        self, entries: DataFrame, id_col: str = "entry_id", **constants: str | None
    ) -> DataFrame:
        """Add `predicted_liters` to a batch or streaming DataFrame. It is null only for rows with an unseen category.

        `constants` gives the categorical features that have the same value in every row.
        """
        prediction = F.when(
            all_not_null(CODE_COLUMNS.values()),
            self.booster.predict(F.array(*_feature_columns())),
        )
        encoded_df = with_model_inputs(entries, self.codes, id_col, **constants)
        return encoded_df.select(*entries.columns, prediction.alias("predicted_liters"))

    def check(self, entries: DataFrame) -> DataFrame:
        """Score the labelled entries and return them with `is_test`, `actual_liters` and `predicted_liters`."""
        return self.predict(
            _get_labelled_examples(ensure_parallelism(entries, "entry_id"))
        ).withColumnRenamed(LITERS, "actual_liters")

    def learning_curve(self, entries: DataFrame) -> DataFrame:
        """Compute the train and test RMSE after each boosting round in a single pass."""

        def rmse(in_split: Column) -> Column:
            return F.sqrt(
                F.try_divide(
                    *(
                        F.sum(F.when(in_split, F.col(name)))
                        for name in ("squared_error", "rows")
                    )
                )
            )

        is_test = F.col("is_test")
        encoded_df = with_model_inputs(
            _get_labelled_examples(ensure_parallelism(entries, "entry_id")), self.codes
        )
        target = F.col(LITERS).cast("double").alias("target")
        features = F.array(*_feature_columns()).alias("features")
        errors = self.booster.squared_errors(
            encoded_df.select(is_test, target, features)
        )
        rows = errors.groupBy("round_no").agg(rmse(~is_test), rmse(is_test)).collect()
        return create_small_dataframe(
            entries.sparkSession,
            sorted(rows),
            "round_no int, train_rmse double, test_rmse double",
        )


def holdout_metrics(
    predictions: DataFrame, group_col: str = "vehicle_type"
) -> DataFrame:
    """Compute test-set errors from `ConsumptionModel.check` output, per group and overall (the null group).

    `baseline_mae` is the error of always predicting the mean of all training rows.
    """
    training_mean = (
        predictions.filter("NOT is_test").agg(mean("actual_liters")).first()[0]
    )
    test_actuals = F.when(F.col("is_test"), F.col("actual_liters"))
    return (
        predictions.rollup(group_col)
        .agg(
            F.grouping(group_col).alias("is_overall"),
            F.count("*").alias("usable_rows"),
            F.count(test_actuals).alias("test_rows"),
            *regression_errors(test_actuals, F.col("predicted_liters")),
            F.avg(F.abs(test_actuals - training_mean)).alias("baseline_mae"),
        )
        .filter((F.col("is_overall") == 1) | F.isnotnull(group_col))
        .drop("is_overall")
    )
