"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), one per language.

Spark converts n-gram counts into discounted weights. For each order, a model stores two sorted hash arrays:
n-grams with their weights, and contexts with their backoff weights (the probability mass left for lower orders).
"""

import itertools
import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    find_sorted,
    lengths_to_offsets,
    hash_rows,
    segment_sums,
    sliding_windows,
)
from fleetgauge.llm.selections import most_frequent
from fleetgauge.llm.texts import CharacterTable, to_byte_buffer, code_points
from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.staging import checkpointed, create_small_dataframe

WORD_BOUNDARY = ord(" ")
# The lowest order backs off to a uniform distribution. Unicode has about this many letters.
ALPHABET_SIZE = 2**17
ARRAY_SCHEMA = (
    "part string, lang string, length int, hashes array<long>, values array<double>"
)


def _char_to_symbol(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else WORD_BOUNDARY
    )


_SYMBOLS = CharacterTable(_char_to_symbol, np.uint32)


class Grams(NamedTuple):
    """Lowercased character n-grams for a batch of texts, with non-word characters mapped to `WORD_BOUNDARY`."""

    distinct: np.ndarray
    """One row of code points per distinct n-gram."""
    numbers: np.ndarray
    """Index into `distinct` for each text position."""
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Grams":
        padded = pc.binary_join_element_wise(
            " " * (order - 1), texts.cast(pa.string()), " ", ""
        )
        windows = sliding_windows(
            _SYMBOLS.of_points(code_points(to_byte_buffer(padded)[0])), order
        )
        encoded = pa.array(hash_rows(windows)).dictionary_encode()
        indices = encoded.indices.to_numpy().astype(np.intp)
        distinct_positions = np.empty(len(encoded.dictionary), np.intp)
        distinct_positions[indices] = np.arange(len(indices))
        return cls(
            windows[distinct_positions],
            indices,
            np.minimum(
                lengths_to_offsets(pc.utf8_length(padded).to_numpy()), len(indices)
            ),
        )

    @property
    def is_event(self) -> np.ndarray:
        """Mask of the distinct n-grams to score. Excludes consecutive word boundaries, so padding adds no cost."""
        return (self.distinct[:, -2:] != WORD_BOUNDARY).any(axis=1)

    def sums(self, ngram_values: np.ndarray) -> np.ndarray:
        """Sum `ngram_values`, given per distinct n-gram, over the n-grams of each text."""
        return segment_sums(ngram_values.take(self.numbers), self.offsets, np.float64)


class HashLookup(NamedTuple):
    hashes: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        found, indices = find_sorted(self.hashes, keys)
        values = np.full(len(keys), default)
        values[found] = self.values[indices]
        return values


@dataclass(frozen=True)
class CharacterModels:
    order: int
    languages: tuple[str, ...]
    weights: dict[tuple[str, int], HashLookup]
    backoffs: dict[tuple[str, int], HashLookup]

    @classmethod
    def estimate(
        cls, counts: DataFrame, order: int, max_grams: int
    ) -> "CharacterModels":
        """Estimate the models from the `count` of each `gram` of `order` characters in each `lang`.

        The models are pruned to at most `max_grams` n-grams in total, ranked by relative frequency within their
        language and order. Pruned probability mass goes to the next lower order, so every distribution still sums
        to one.
        """
        top_ngrams = most_frequent(
            checkpointed(_discounted_weights(counts, order)), max_grams, "share"
        )
        ngrams_pdf = top_ngrams.toArrow().to_pandas()
        languages = tuple(sorted(set(ngrams_pdf["lang"])))
        empty_lookup = HashLookup(np.empty(0, np.uint64), np.empty(0))
        weights = dict.fromkeys(
            itertools.product(languages, range(1, order + 1)), empty_lookup
        )
        backoffs = dict(weights)
        for (language, length), rows in ngrams_pdf.sort_values("gram").groupby(
            ["lang", "length"]
        ):
            ngrams = (
                rows["gram"].to_numpy(f"<U{length}").view("<u4").reshape(-1, length)
            )
            hashes, first_indices = np.unique(hash_rows(ngrams), return_index=True)
            contexts, context_indices = np.unique(
                hash_rows(ngrams[:, :-1]), return_inverse=True
            )
            weights[language, length] = HashLookup(
                hashes, rows["weight"].to_numpy()[first_indices]
            )
            backoffs[language, length] = HashLookup(
                contexts, 1 - np.bincount(context_indices, rows["weight"])
            )
        return cls(order, languages, weights, backoffs)

    @classmethod
    def load(cls, spark: SparkSession, path: str, order: int) -> "CharacterModels":
        parts = {"weights": {}, "backoffs": {}}
        for row in (
            spark.read.schema(ARRAY_SCHEMA)
            .parquet(path)
            .toArrow()
            .to_pandas()
            .itertuples()
        ):
            parts[row.part][row.lang, row.length] = HashLookup(
                row.hashes.view(np.uint64), row.values
            )
        return cls(
            order,
            tuple(sorted({language for language, _ in parts["weights"]})),
            **parts,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the models to Parquet using `ARRAY_SCHEMA`, with one row per lookup table."""
        rows = [
            (part, language, length, hashes.view(np.int64), values)
            for part, lookups in (
                ("weights", self.weights),
                ("backoffs", self.backoffs),
            )
            for (language, length), (hashes, values) in lookups.items()
        ]
        create_small_dataframe(spark, rows, ARRAY_SCHEMA).write.parquet(path)

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context, for each language."""
        probabilities = np.full((len(self.languages), len(ngrams)), 1 / ALPHABET_SIZE)
        for length in range(1, self.order + 1):
            hashes, first_indices, inverse = np.unique(
                hash_rows(ngrams[:, -length:]), return_index=True, return_inverse=True
            )
            contexts = hash_rows(ngrams[first_indices, -length:-1])
            for row, language in zip(probabilities, self.languages):
                row *= self.backoffs[language, length].get(contexts, 1.0)[inverse]
                row += self.weights[language, length].get(hashes, 0.0)[inverse]
        return probabilities

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character by text and language, and each text's scored length (0 if it has no letters)."""
        ngrams = Grams.of(texts, self.order)
        is_event = ngrams.is_event
        char_counts = ngrams.sums(is_event)
        bits = [
            ngrams.sums(surprisal)
            for surprisal in -np.log2(self.probabilities(ngrams.distinct)) * is_event
        ]
        has_letter = (
            ngrams.sums(np.strings.isalpha(ngrams.distinct[:, -1].copy().view("<U1")))
            > 0
        )
        return (
            np.reshape(bits, (-1, len(texts))) / np.maximum(char_counts, 1)
        ).T, char_counts * has_letter


def _discounted_weights(counts: DataFrame, order: int) -> DataFrame:
    # Lower orders use continuation counts: the number of distinct characters seen before each n-gram.
    suffixes = F.array(
        *(F.right("gram", F.lit(length)) for length in range(2, order + 1))
    )
    extensions = counts.select("lang", F.explode(suffixes).alias("gram")).distinct()
    continuation_counts = extensions.groupBy(
        "lang", F.substring("gram", 2, order).alias("gram")
    ).count()
    ngrams = checkpointed(
        counts.unionByName(continuation_counts).withColumn("length", F.length("gram"))
    )

    # Ney's discount estimate. Adding one to n1 and n2 keeps it strictly between 0 and 1.
    n1, n2 = (F.count_if(F.col("count") == frequency) + 1 for frequency in (1, 2))
    order_stats = ngrams.groupBy("lang", "length").agg(
        (n1 / (n1 + 2 * n2)).alias("discount"), F.sum("count").alias("in_order")
    )
    context_total = F.sum("count").over(
        Window.partitionBy("lang", F.left("gram", F.col("length") - 1))
    )
    weight = (F.col("count") - F.col("discount")) / context_total
    relative_freq = F.col("count") / F.col("in_order")
    discounted = Lookup.compute(order_stats).join(ngrams, ["lang", "length"], "gram")
    return discounted.select(
        "lang", "length", "gram", weight.alias("weight"), relative_freq.alias("share")
    )
