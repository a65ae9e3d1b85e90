"""Count tokens without materialising token ids: run BPE once per distinct pre-token, then join the counts back."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import lengths_to_segment_ids, segment_sums
from fleetgauge.llm.byte_bpe import byte_bpe
from fleetgauge.llm.selections import most_frequent
from fleetgauge.llm.texts import (
    select_id_and_text,
    map_text_blocks,
    ensure_min_partitions,
)
from fleetgauge.llm.vocabulary import count_pre_tokens
from fleetgauge.llm.word_encoding import WORD_BLOCK_BYTES
from fleetgauge.plans.staging import new_scratch_path, materialize_as_parquet

MAX_KEY_BYTES = 64


def count_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    common_pre_tokens: int = 400_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, full UTF-8 text size (`n_bytes`) and byte-level BPE token count (`n_tokens`).

    Piece counts for up to `common_pre_tokens` frequent pre-tokens are broadcast and summed map-side. Only rare
    pre-tokens go through the shuffle join, so it has no hot keys.

    Null or empty text has zero bytes and tokens. Rows with duplicate or null ids are counted separately, so
    duplicate rows produce duplicate results. Other columns are ignored, and empty input returns no rows.
    """
    texts = ensure_min_partitions(select_id_and_text(documents, id_column, text_column))
    piece_counts = materialize_as_parquet(
        _count_pieces(texts, tokenizer_path),
        new_scratch_path(documents.sparkSession, "piece-counts"),
    )
    # Salt with the partition id: duplicates are grouped only within a partition, so they cannot all hit one task.
    tagged = texts.withColumn("tag", F.xxhash64(F.spark_partition_id(), "id", "text"))
    frequencies = _count_key_frequencies(
        tagged, tokenizer_path, most_frequent(piece_counts, common_pre_tokens)
    )

    # Salt null join keys with the row's tag so that they do not all land in one partition.
    salted_key = F.coalesce("key", F.col("tag").cast("string"))
    joined = frequencies.join(
        piece_counts.selectExpr("key AS counted", "pieces"),
        salted_key == F.col("counted"),
        "left",
    )
    token_count = F.col("times") * F.when(F.col("key").isNull(), 1).otherwise(
        F.col("pieces")
    )
    totals = joined.groupBy("id", "tag").agg(
        F.count_if(F.isnull("key")).cast("int").alias("repeats"),
        F.max("bytes").alias("n_bytes"),
        F.sum(token_count).alias("tokens"),
    )
    exploded = totals.withColumn("id", F.explode(F.array_repeat("id", "repeats")))
    return exploded.select(
        F.col("id").alias(id_column),
        "n_bytes",
        F.expr("tokens DIV repeats").alias("n_tokens"),
    )


def _keys(pre_tokens: pa.Array) -> pa.Array:
    """Build join keys, replacing long pre-tokens with their SHA-256 digest so that a row limit also bounds size."""
    is_long = pc.greater_equal(pc.binary_length(pre_tokens), MAX_KEY_BYTES)
    digests = [
        hashlib.sha256(pre_token.encode()).hexdigest()
        for pre_token in pre_tokens.filter(is_long).to_pylist()
    ]
    return pc.replace_with_mask(pre_tokens, is_long, pa.array(digests, pre_tokens.type))


def _count_pieces(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the `key`, number of BPE `pieces` and `occurrences` of each distinct pre-token."""

    def count_block(block: pa.RecordBatch) -> list:
        merge = byte_bpe(tokenizer_path).merge
        return [
            _keys(block["text"]),
            [len(merge(text)) for text in block["text"].to_pylist()],
            block["occurrences"],
        ]

    pre_token_counts = count_pre_tokens(texts, tokenizer_path).withColumnRenamed(
        "pre_token", "text"
    )
    return map_text_blocks(
        pre_token_counts, count_block, "key string, pieces int, occurrences long"
    )


def _count_key_frequencies(
    texts: DataFrame, tokenizer_path: str, common_counts: DataFrame
) -> DataFrame:
    """Count the occurrences (`times`) of each `key` missing from `common_counts`, per text (`id` and `tag`).

    Each text also gets a null-key row with its size in `bytes` and its common pre-tokens' total pieces in `times`.
    """
    broadcast = texts.sparkSession.sparkContext.broadcast(
        common_counts.select("key", "pieces").toArrow()
    )

    def count_block(block: pa.RecordBatch) -> list:
        pre_tokens, offsets = byte_bpe(tokenizer_path).pre_tokens(block["text"])
        encoded = pre_tokens.dictionary_encode()
        keys = _keys(encoded.dictionary).cast(pa.string())
        key_idx = encoded.indices.to_numpy()
        piece_counts = (
            broadcast.value["pieces"]
            .take(pc.index_in(keys, broadcast.value["key"]))
            .fill_null(0)
            .to_numpy()[key_idx]
        )

        is_rare = piece_counts == 0
        pairs, counts = np.unique(
            lengths_to_segment_ids(np.diff(offsets))[is_rare] << 32 | key_idx[is_rare],
            return_counts=True,
        )
        row_idx = np.concatenate([np.arange(len(block)), pairs >> 32])
        return [
            block["id"].take(row_idx),
            block["tag"].take(row_idx),
            pa.concat_arrays(
                [pa.nulls(len(block), keys.type), keys.take(pairs & 0xFFFFFFFF)]
            ),
            np.concatenate([segment_sums(piece_counts, offsets, np.int64), counts]),
            np.pad(pc.binary_length(block["text"]).to_numpy(), (0, len(pairs))),
        ]

    schema = "id long, tag long, key string, times long, bytes long"
    return map_text_blocks(texts, count_block, schema, WORD_BLOCK_BYTES)
