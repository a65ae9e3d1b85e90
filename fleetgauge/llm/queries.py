"""Predefined corpus queries. Each takes a Spark session and a folder of Parquet tables, and processes a full table.

Tokenizer files are loaded from the folder set in the `TOKENIZER_DIR` environment variable. Any files that a
query writes go to a new scratch path in the cluster's shared folder.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import (
    decontamination,
    hilbert_shards,
    token_counts,
    token_files,
    warc,
)
from fleetgauge.llm.bpe_lexicon import BpeLexicon
from fleetgauge.llm.jaccard_join import JaccardJoin
from fleetgauge.llm.language_id import LanguageIdentifier
from fleetgauge.llm.permutation_index import PermutationIndex
from fleetgauge.llm.secret_ledger import SecretLedger
from fleetgauge.llm.secret_rules import BASE_RULES, REPORT_RULES
from fleetgauge.plans.staging import new_scratch_path
from fleetgauge.sources.tables import read_table

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
CONTEXT_TOKENS = 512
QUERY_EVERY, NEIGHBOURS = 20, 20
SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
ROW_OVERHEAD_BYTES = 16


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as Simple-8b token files and read back each document's offset, token count and checksum."""
    documents = read_table(spark, data_dir, "documents")
    folder = new_scratch_path(spark, "token-files")
    token_files.write_token_files(
        documents, folder, get_tokenizer_path(WORD_BPE), END_OF_DOCUMENT_ID
    )
    tokenized_docs = token_files.read_token_files(spark, folder)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for secrets. Return counts and a digest of the base-rule findings, plus all spans."""
    ledger = SecretLedger(spark, new_scratch_path(spark, "secrets"), REPORT_RULES)

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product of every twentieth embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A third of the documents are marked `held_out` and excluded from training.

    The split is by id hash, so a document with a null id is never held out.
    """
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    ).eqNullSafe(1)
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    identifier = LanguageIdentifier.fit(documents.filter("not held_out"))
    return identifier.identify(documents.drop("lang")).select(
        "doc_id", "held_out", "language.*"
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents contaminated by a benchmark item, with the item and the amount of overlap."""
    return decontamination.find_contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip every document through a corpus BPE lexicon and return digests of the token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = BpeLexicon.compile(
        documents, new_scratch_path(spark, "lexicon"), get_tokenizer_path(BYTE_BPE)
    )
    return lexicon.round_trip(documents).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents that exceed a 512-token context window."""
    counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(BYTE_BPE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, storing duplicate payloads as revisit records, and read the records back."""
    folder = new_scratch_path(spark, "archives")
    warc.write_warc(read_table(spark, data_dir, "pages"), folder)
    return warc.read_warc(spark, folder).select(
        warc.parse_page_id("record_id").alias("page_id"),
        warc.full_payload_bytes().alias("payload_bytes"),
        "payload_digest",
        "record_type",
        warc.parse_page_id("refers_to").alias("refers_to"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 40 shards of equal row count by language, source and length, and return the layout."""
    folder = new_scratch_path(spark, "shards")
    hilbert_shards.write_shards(
        read_table(spark, data_dir, "documents"), folder, SHARDS, SHARD_DIMENSIONS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return hilbert_shards.read_shards(spark, folder).select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those with at least 80% Jaccard similarity on five-word shingles."""
    return JaccardJoin().groups(read_table(spark, data_dir, "documents"))
