"""Language identification: predict the language whose character model gives a text the lowest cross-entropy.

A text is rejected if even that cross-entropy exceeds the language's threshold. Thresholds are calibrated on
held-out labelled texts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import to_list_array
from fleetgauge.llm.kneser_ney import CharacterModels, Grams
from fleetgauge.llm.output_folders import get_completed_output, create_output_folder
from fleetgauge.llm.texts import (
    block_slices,
    blockwise_udf,
    ensure_min_partitions,
    sanitize_text,
)
from fleetgauge.plans.concurrency import run_concurrently
from fleetgauge.plans.staging import checkpointed
from fleetgauge.sources.outputs import Edition

UNDETERMINED = "und"
CALIBRATION_FOLDS = 10
NGRAM_BLOCK_BYTES = 2**21
# Allow for sampling noise: the cross-entropy of n characters may exceed the threshold by CHANCE_BITS / sqrt(n).
CHANCE_BITS = 8.0
PREDICTION_TYPE = (
    "struct<lang_pred: string, score: double, cross_entropy: double, rejected: boolean>"
)


@dataclass(frozen=True)
class LanguageIdentifier:
    models: CharacterModels
    limits: dict[str, float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        order: int = 4,
        max_grams: int = 2_000_000,
        false_rejection_rate: float = 0.001,
        label_column: str = "lang",
        text_column: str = "text",
    ) -> "LanguageIdentifier":
        """Train on the full text of every labelled document. Rows are not deduplicated.

        `max_grams` caps the number of n-grams collected and broadcast, at up to 32 bytes each. A language's
        rejection threshold is the midpoint between the median cross-entropies of in-language and out-of-language
        texts, raised if needed to reject at most `false_rejection_rate` of the in-language texts. A language with
        too few texts for calibration has no threshold.
        """
        if order < 2:
            raise ValueError("A model needs an order of at least 2.")
        label = F.col(label_column).cast("string")
        text = sanitize_text(text_column)
        labelled = documents.select(label.alias("lang"), text.alias("text"))
        # Split by text hash so that duplicates of a calibration text cannot leak into the training split.
        is_held_out = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
        labelled = ensure_min_partitions(
            labelled.filter(F.col("lang").isNotNull())
        ).withColumn("held_back", is_held_out)
        counts = checkpointed(_count_ngrams(labelled, order))

        def estimate_models(ngram_counts: DataFrame) -> CharacterModels:
            totals = ngram_counts.groupBy("lang", "gram").agg(
                F.sum("count").alias("count")
            )
            return CharacterModels.estimate(totals, order, max_grams)

        def calibrate() -> dict[str, float]:
            return _calibrate_rejection_thresholds(
                estimate_models(counts.filter("not held_back")),
                labelled.filter("held_back"),
                false_rejection_rate,
            )

        return cls(
            *run_concurrently(
                documents.sparkSession, lambda: estimate_models(counts), calibrate
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageIdentifier":
        """Load the identifier that `save` wrote to `folder`. Its predictions match the original's exactly."""
        output = get_completed_output(spark, folder)
        return cls(
            CharacterModels.load(spark, output / "arrays", output.facts["order"]),
            output.facts["limits"],
        )

    def save(self, spark: SparkSession, folder: str) -> Edition:
        """Write the models and their rejection thresholds to a new `folder`, for use on unlabelled corpora."""
        create_output_folder(spark, folder)
        output = Edition(spark, folder)
        self.models.save(spark, output / "arrays")
        return output.publish(order=self.models.order, limits=self.limits)

    def identify(
        self,
        documents: DataFrame,
        text_column: str = "text",
        output_column: str = "language",
    ) -> DataFrame:
        """Add or replace `output_column` with each document's prediction, a `PREDICTION_TYPE` struct.

        `score` is the probability of `lang_pred` among the trained languages; ties are broken by language name.
        Null texts and texts without letters are labelled `und` with score 0 and rejected. If no language was
        trained, every text is `und`, but only null and letterless texts are rejected. Rows are scored
        independently, so duplicates get the same prediction.
        """
        broadcast_identifier = documents.sparkSession.sparkContext.broadcast(self)
        predict_udf = blockwise_udf(
            lambda texts: broadcast_identifier.value.predict(texts),
            PREDICTION_TYPE,
            NGRAM_BLOCK_BYTES,
        )
        return ensure_min_partitions(documents).withColumn(
            output_column, predict_udf(sanitize_text(text_column))
        )

    def drop_rejected(
        self, documents: DataFrame, text_column: str = "text"
    ) -> DataFrame:
        """Filter out rejected documents, returning exactly the input columns."""
        rows = documents.select(F.struct("*").alias("row"))
        return (
            self.identify(rows, f"row.{text_column}")
            .filter("not language.rejected")
            .select("row.*")
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        entropies, char_counts = self.models.cross_entropies(texts)
        languages = self.models.languages
        has_prediction = (char_counts > 0) & bool(languages)
        entropies = entropies if languages else np.zeros((len(texts), 1))
        best_indices = np.where(
            has_prediction, entropies.argmin(axis=1), len(languages)
        )
        min_entropies = entropies.min(axis=1)

        likelihoods = np.exp2(
            (min_entropies[:, None] - entropies) * char_counts[:, None]
        )
        thresholds = np.array(
            [*(self.limits.get(language, math.inf) for language in languages), math.inf]
        )
        exceeds_threshold = min_entropies > thresholds[
            best_indices
        ] + CHANCE_BITS / np.sqrt(np.maximum(char_counts, 1))
        return pa.record_batch(
            {
                "lang_pred": pa.array([*languages, UNDETERMINED]).take(best_indices),
                "score": has_prediction / likelihoods.sum(axis=1),
                "cross_entropy": pa.array(min_entropies, mask=~has_prediction),
                "rejected": exceeds_threshold | (char_counts == 0),
            }
        ).to_struct_array()


def _count_ngrams(labelled: DataFrame, order: int) -> DataFrame:
    """Count each `gram` by `lang` and `held_back`, pre-aggregating per block and task before the shuffle."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group_key in (
                pa.table(batch)
                .group_by(["lang", "held_back"], use_threads=False)
                .aggregate([])
                .to_pylist()
            ):
                in_group = pc.and_(
                    *(pc.equal(batch[name], value) for name, value in group_key.items())
                )
                texts = batch["text"].filter(in_group)
                for block_slice in block_slices(texts, NGRAM_BLOCK_BYTES):
                    ngrams = Grams.of(texts[block_slice], order)
                    events = ngrams.distinct[ngrams.is_event]
                    yield pa.record_batch(
                        {
                            **{
                                name: pa.repeat(value, len(events))
                                for name, value in group_key.items()
                            },
                            "gram": pa.array(
                                np.ascontiguousarray(events).view(f"<U{order}").ravel(),
                                pa.string(),
                            ),
                            "count": np.bincount(ngrams.numbers)[ngrams.is_event],
                        }
                    )

    partial_counts = labelled.mapInArrow(
        count_batches, "lang string, held_back boolean, gram string, count long"
    )
    return partial_counts.groupBy("lang", "held_back", "gram").agg(
        F.sum("count").alias("count")
    )


def _calibrate_rejection_thresholds(
    models: CharacterModels, held_out: DataFrame, false_rejection_rate: float
) -> dict[str, float]:
    broadcast_models = held_out.sparkSession.sparkContext.broadcast(models)

    def compute_entropies(texts: pa.Array) -> pa.ListArray:
        entropies, char_counts = broadcast_models.value.cross_entropies(texts)
        offsets = np.cumsum([0, *(char_counts > 0)]) * entropies.shape[1]
        return to_list_array(entropies[char_counts > 0].ravel(), offsets)

    entropies = blockwise_udf(compute_entropies, "array<double>", NGRAM_BLOCK_BYTES)(
        "text"
    )
    scored = held_out.select("lang", entropies.alias("all")).select(
        "lang", F.posexplode("all").alias("model_no", "bits")
    )
    matches_label = F.lit(list(models.languages)).cast("array<string>")[
        F.col("model_no")
    ] == F.col("lang")
    in_lang_bits = F.when(matches_label, F.col("bits"))
    out_lang_bits = F.when(~matches_label, F.col("bits"))
    quantiles = scored.groupBy("model_no").agg(
        F.percentile_approx(in_lang_bits, 0.5),
        F.percentile_approx(in_lang_bits, 1 - false_rejection_rate),
        F.percentile_approx(out_lang_bits, 0.5),
    )
    return {
        models.languages[model_index]: max(
            min_threshold,
            (in_lang_median + (out_lang_median or 2 * in_lang_median)) / 2,
        )
        for model_index, in_lang_median, min_threshold, out_lang_median in quantiles.collect()
        if in_lang_median is not None
    }
