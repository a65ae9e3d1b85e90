import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import queries
from fleetgauge.llm.kneser_ney import ALPHABET_SIZE, CharacterModels
from fleetgauge.llm.language_id import LanguageIdentifier
from fleetgauge.plans.staging import create_small_dataframe
from fleetgauge.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    read_sample_rows,
    with_conflicting_columns,
)

TEXT = "  abracadabra a cab a bad bar barbara "
TRIGRAMS = Counter(TEXT[start : start + 3] for start in range(len(TEXT) - 2))


@pytest.fixture(scope="module")
def identifier(spark, small_dir) -> LanguageIdentifier:
    return LanguageIdentifier.fit(read_table(spark, small_dir, "documents"))


def reference_probability(ngram: str) -> float:
    if not ngram:
        return 1 / ALPHABET_SIZE
    extensions = {trigram[-len(ngram) - 1 :] for trigram in TRIGRAMS}
    counts = (
        TRIGRAMS
        if len(ngram) == 3
        else Counter(extension[1:] for extension in extensions)
    )
    n1, n2 = (list(counts.values()).count(frequency) + 1 for frequency in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    backoff_prob = reference_probability(ngram[1:])
    context_counts = [
        count for candidate, count in counts.items() if candidate[:-1] == ngram[:-1]
    ]
    return (
        (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * backoff_prob
        )
        / sum(context_counts)
        if context_counts
        else backoff_prob
    )


def fit_trigram_models(spark, max_ngrams: int) -> CharacterModels:
    counts_df = create_small_dataframe(
        spark,
        [("x", *pair) for pair in TRIGRAMS.items()],
        "lang string, gram string, count long",
    )
    return CharacterModels.estimate(counts_df, 3, max_ngrams)


def test_probabilities_match_reference_kneser_ney(spark):
    ngrams = ["  c", " ca", "cab", "abz", "bz ", "z a", " a "]
    models = fit_trigram_models(spark, 1000)
    expected = [reference_probability(ngram) for ngram in ngrams]
    assert models.probabilities(np.array(ngrams).view("<u4").reshape(-1, 3))[
        0
    ] == pytest.approx(expected)
    entropies, char_counts = models.cross_entropies(pa.array(["1", "CABZ-a!", ""]))
    assert char_counts.tolist() == [0, 7, 0] and entropies[1, 0] == pytest.approx(
        -np.log2(expected).mean()
    )


def test_pruned_model_respects_size_limit_and_stays_normalized(spark):
    models = fit_trigram_models(spark, 15)
    assert 0 < sum(len(table.hashes) for table in models.weights.values()) <= 15
    for context in ("ab", "a ", "zz"):
        ngrams = np.column_stack(
            [
                np.tile(list(map(ord, context)), (ALPHABET_SIZE, 1)),
                np.arange(ALPHABET_SIZE),
            ]
        )
        assert models.probabilities(ngrams.astype(np.uint32)).sum() == pytest.approx(1)


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(medium_dir)}
    held_out_ids = [
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    masked_label = F.when(F.col("doc_id").isin(held_out_ids), "leaked").otherwise(
        F.col("lang")
    )
    docs_df = read_table(spark, medium_dir, "documents").withColumn(
        "lang", masked_label
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")

    rows = sorted(queries.identify_languages(spark, str(tmp_path)).collect())
    assert [row.doc_id for row in rows] == sorted(labels) and [
        row.doc_id for row in rows if row.held_out
    ] == held_out_ids
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )
    assert {row.lang_pred for row in rows} == set(labels.values()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert np.mean([row.rejected for row in rows]) <= 0.005


def test_unknown_languages_are_rejected_but_assigned_closest_label(spark, identifier):
    rng = random.Random(0)
    unknown_texts = [
        " ".join(random_words(rng, 60, alphabet))
        for alphabet in ("абвгдежзик", "kxwzyqjuv")
    ]
    for row in (
        identifier.identify(documents(spark, unknown_texts))
        .select("language.*")
        .collect()
    ):
        assert row.rejected and row.lang_pred in identifier.models.languages


def test_identifies_and_filters_edge_case_rows(spark, identifier, small_dir):
    training_text = max((row["text"] for row in read_sample_rows(small_dir)), key=len)
    texts = [
        *EDGE_CASE_TEXTS,
        "12 + 3 ́",
        training_text,
        training_text,
        training_text * 200,
    ]
    docs_df = with_conflicting_columns(documents(spark, texts))
    for row in identifier.identify(docs_df).select("doc_id", "language.*").collect():
        has_letter = any(map(str.isalpha, texts[row.doc_id] or ""))
        assert (
            has_letter
            and row.lang_pred != "und"
            or not has_letter
            and row[1:] == ("und", 0.0, None, True)
        )
    accepted_df = identifier.drop_rejected(docs_df)
    assert (
        accepted_df.dtypes == docs_df.dtypes
        and accepted_df.filter(F.col("text").startswith(training_text)).count() == 3
    )


def test_breaks_ties_alphabetically_and_handles_empty_training_data(spark):
    rows = [("b", "same text"), ("a", "same text"), (None, "other"), ("c", None)]
    training_df = create_small_dataframe(spark, rows, "lang string, text string")
    (tied_prediction,) = (
        LanguageIdentifier.fit(training_df).predict(pa.array(["same"])).to_pylist()
    )
    assert (tied_prediction["lang_pred"], tied_prediction["score"]) == ("a", 0.5)

    empty_model = LanguageIdentifier.fit(documents(spark, []))
    assert empty_model.identify(documents(spark, [])).collect() == []
    predictions = [
        (row["lang_pred"], row["rejected"])
        for row in empty_model.predict(pa.array(["word", "1"])).to_pylist()
    ]
    assert predictions == [("und", False), ("und", True)]


def test_save_and_load_preserve_predictions_and_rejection_thresholds(
    spark, identifier, small_dir, folder
):
    texts = pa.array(
        [
            *(row["text"] for row in read_sample_rows(small_dir)),
            "",
            "совсем другой язык " * 20,
        ]
    )
    identifier.save(spark, folder)
    loaded = LanguageIdentifier.load(spark, folder)
    assert loaded.limits == identifier.limits and loaded.predict(
        texts
    ) == identifier.predict(texts)


def test_null_id_documents_are_used_for_training_and_not_held_out(spark, tmp_path):
    docs_df = documents(spark, ["the only language here"] * 3, [None] * 3)
    docs_df.fillna({"lang": "en"}).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.identify_languages(spark, str(tmp_path)).collect()
    assert [(row.doc_id, row.held_out, row.lang_pred) for row in rows] == [
        (None, False, "en")
    ] * 3
