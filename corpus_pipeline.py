"""Five-stage pipeline that converts raw documents into token ids for training.

Each stage takes the session, the previous stage's output, and the data directory. Its result is materialized
to the cluster's shared storage and read back by the next stage, so no stage is recomputed.

Every stage handles empty input, nulls in any column and texts of any length. All stages except the last
return exactly their input columns.

    python corpus_pipeline.py DATA_DIR NEW_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.bpe_lexicon import BpeLexicon
from fleetgauge.llm.decontamination import drop_contaminated
from fleetgauge.llm.jaccard_join import JaccardJoin
from fleetgauge.llm.language_id import LanguageIdentifier
from fleetgauge.llm.queries import BYTE_BPE, get_tokenizer_path
from fleetgauge.llm.secret_ledger import SecretLedger
from fleetgauge.llm.texts import sanitize_text
from fleetgauge.plans.staging import new_scratch_path, materialize_as_parquet
from fleetgauge.session import get_or_create_session
from fleetgauge.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop texts that match no known language.

    Null texts and texts with no letters are also dropped. Unlabelled and duplicate rows get no special handling.
    """
    return LanguageIdentifier.fit(docs).drop_rejected(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group.

    Texts with no words and rows with a null id are never grouped and are always kept.
    """
    return JaccardJoin().keep_one_per_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute `n_chars` from the text. No rows are dropped, and null texts stay null."""
    redacted = SecretLedger(spark, new_scratch_path(spark, "secrets")).redact(docs)
    return redacted.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text, returning `doc_id`, `n_tokens`, `ids` and the round-trip check `is_lossless`.

    Token ids are little-endian 32-bit integers. A null or empty text produces no ids.
    """
    texts = docs.select("doc_id", "text")
    lexicon = BpeLexicon.compile(
        texts, new_scratch_path(spark, "lexicon"), get_tokenizer_path(BYTE_BPE)
    )
    is_lossless = (F.col("decoded") == sanitize_text("text")).alias("is_lossless")
    return lexicon.round_trip(texts).select("doc_id", "n_tokens", "ids", is_lossless)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table."""
    docs = read_table(spark, sf_dir, "documents")
    staging_dir = new_scratch_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = materialize_as_parquet(
            stage(spark, docs, sf_dir), f"{staging_dir}/{name}"
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("destination", help="a new folder for the result, as Parquet")
    args = parser.parse_args()
    run(get_or_create_session(), args.data_dir).write.parquet(args.destination)


if __name__ == "__main__":
    main()
