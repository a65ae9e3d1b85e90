"""Unsupervised anomaly detection model that flags suspicious entries without using audit labels."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.draws import DEFAULT_SEED
from fleetgauge.models.fraud_features import (
    REQUIRED_COLUMNS,
    SCALED_FEATURES,
    FraudScaling,
)
from fleetgauge.models.isolation_forest import IsolationForest
from fleetgauge.operators.alerts import ALERT_PCT, FLAG, SCORE, alert_threshold
from fleetgauge.plans.staging import (
    new_scratch_path,
    ensure_parallelism,
    materialize_as_parquet,
)
from fleetgauge.schema import require_columns
from fleetgauge.sources.folders import Folder

_INPUT_COLUMNS = tuple(SCALED_FEATURES)


@dataclass(frozen=True)
class FraudModel:
    """All fitted state needed for scoring, so an entry's score is independent of the other rows in its batch."""

    scaling: FraudScaling
    forest: IsolationForest
    threshold: float

    @classmethod
    def fit_and_score(
        cls,
        entries: DataFrame,
        extra_columns: Sequence[str] = (),
        alert_pct: float = ALERT_PCT,
        num_trees: int = 200,
        seed: int = DEFAULT_SEED,
    ) -> tuple["FraudModel", DataFrame]:
        """Fit the model and return it with the ID, `extra_columns`, score and flag of each training entry.

        The alert threshold is a percentile of the training scores.
        """
        require_columns(entries, [*REQUIRED_COLUMNS, *extra_columns])
        scaling = FraudScaling.fit(entries)
        forest = IsolationForest.fit(
            scaling.transform(entries),
            _INPUT_COLUMNS,
            scaling.entry_count,
            num_trees,
            seed=seed,
        )
        scores = cls(scaling, forest, math.inf).stored_scores(entries, extra_columns)
        model = cls(scaling, forest, alert_threshold(scores, SCORE, alert_pct))
        return model, model._with_flag(scores)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        threshold = float(Folder(spark, path).read_text("threshold.txt"))
        return cls(
            FraudScaling.load(spark, path),
            IsolationForest.load(spark, f"{path}/trees"),
            threshold,
        )

    def save(self, path: str) -> None:
        spark = self.scaling.prices.table.sparkSession
        self.scaling.save(path)
        self.forest.save(spark, f"{path}/trees")
        Folder(spark, path).add_text("threshold.txt", repr(self.threshold))

    def score(self, entries: DataFrame) -> DataFrame:
        """Add the features, anomaly score and anomaly flag to a batch or streaming DataFrame."""
        require_columns(entries, REQUIRED_COLUMNS)
        scores = self.scaling.transform(entries).withColumn(
            SCORE, self.forest.score(_INPUT_COLUMNS)
        )
        return self._with_flag(scores.drop(*_INPUT_COLUMNS))

    def stored_scores(
        self, entries: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return each entry's ID, `extra_columns`, score and flag, materializing the scores to avoid recomputation."""
        scores = self.score(ensure_parallelism(entries, "entry_id")).select(
            "entry_id", *extra_columns, SCORE
        )
        return self._with_flag(
            materialize_as_parquet(
                scores, new_scratch_path(entries.sparkSession, "anomaly-scores")
            )
        )

    def _with_flag(self, scores: DataFrame) -> DataFrame:
        return scores.withColumn(FLAG, F.col(SCORE) > self.threshold)
