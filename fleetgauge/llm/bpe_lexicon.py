"""BPE encoding that looks up frequent words in a transducer and falls back to BPE merges for the rest.

Token ids match the `tokenizers` library exactly, regardless of the lexicon's contents.
"""

import functools
import posixpath
import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.byte_bpe import byte_bpe
from fleetgauge.llm.output_folders import get_completed_output, create_output_folder
from fleetgauge.llm.selections import most_frequent
from fleetgauge.llm.task_files import writing
from fleetgauge.llm.texts import (
    blockwise_udf,
    ensure_min_partitions,
    serialize_token_ids,
    sanitize_text,
)
from fleetgauge.llm.transducer import Transducer, compile_transducer
from fleetgauge.llm.vocabulary import count_pre_tokens
from fleetgauge.llm.word_encoding import (
    ID_LIST_TYPE,
    WORD_BLOCK_BYTES,
    WordCache,
    encode_words,
)
from fleetgauge.plans.staging import new_scratch_path, materialize_as_parquet
from fleetgauge.sources.outputs import Edition

MAX_WORD_BYTES = 64


@dataclass(frozen=True)
class BpeLexicon:
    """A compiled lexicon distributed to the executors. `tokenizer_path` must exist on every executor."""

    tokenizer_path: str
    file_name: str

    @classmethod
    def compile(
        cls,
        documents: DataFrame,
        folder: str,
        tokenizer_path: str,
        words: int = 150_000,
        text_column: str = "text",
    ) -> "BpeLexicon":
        """Compile the most frequent pre-tokens across all documents into a transducer, saved in a new `folder`.

        To bound the data collected to the driver, it keeps at most `words` pre-tokens, each occurring more than
        once and no longer than `MAX_WORD_BYTES`. Empty input produces an empty lexicon, in which case every word
        falls back to BPE merges.
        """
        spark = documents.sparkSession
        folder_uri = create_output_folder(spark, folder)
        counts = count_pre_tokens(
            ensure_min_partitions(
                documents.select(sanitize_text(text_column).alias("text"))
            ),
            tokenizer_path,
        )
        eligible = counts.filter(
            (F.col("occurrences") > 1) & (F.octet_length("pre_token") <= MAX_WORD_BYTES)
        )
        frequent = most_frequent(
            materialize_as_parquet(eligible, new_scratch_path(spark, "pre-tokens")),
            words,
        )
        encode_udf = blockwise_udf(
            lambda block: _bpe_encode_words(tokenizer_path, block.to_pylist()),
            "array<int>",
        )
        entries = (
            frequent.select("pre_token", encode_udf("pre_token").alias("ids"))
            .toArrow()
            .to_pydict()
        )

        arcs = compile_transducer(dict(zip(entries["pre_token"], entries["ids"])))
        # Executors store all SparkFiles in one directory, so each lexicon needs a unique file name.
        file_name = f"lexicon-{uuid.uuid4().hex}.arrow"
        with writing(folder_uri, file_name) as stream, pa.ipc.new_file(
            stream, arcs.schema
        ) as writer:
            writer.write(arcs)
        stats = {"words": len(entries["ids"]), "arcs": len(arcs)}
        Edition(spark, folder).publish(
            file=file_name, tokenizer=tokenizer_path, **stats
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BpeLexicon":
        metadata = get_completed_output(spark, folder).facts
        spark.sparkContext.addFile(posixpath.join(folder, metadata["file"]))
        return cls(metadata["tokenizer"], metadata["file"])

    def encode(self, text_column: str = "text") -> Column:
        """Encode each text, without truncation, as token ids packed into little-endian uint32 values.

        Null or empty text produces no ids. Special tokens in the text map to their ids, and none are added.
        The result is a column expression, so existing rows and other columns are unaffected.
        """
        return blockwise_udf(self._encode_block, "binary", WORD_BLOCK_BYTES)(
            sanitize_text(text_column)
        )

    def decode(self, ids_column: str = "ids") -> Column:
        """Decode packed token ids to text, including special tokens.

        Null decodes to an empty string, and a truncated trailing id is ignored.
        """
        ids = F.coalesce(ids_column, F.lit(b""))
        complete_ids = F.substring(
            ids, 1, F.octet_length(ids) - F.octet_length(ids) % 4
        )
        return blockwise_udf(self._decode_block, "string")(complete_ids)

    def round_trip(self, documents: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `ids`, `n_tokens` and `decoded` columns, replacing any existing columns with those names.

        Equivalent to `encode` followed by `decode`, but uses one Python worker instead of two.
        """

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = self._encode_block(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode_block(ids)], ["ids", "decoded"]
            )

        round_trip_udf = blockwise_udf(
            encode_and_decode, "struct<ids: binary, decoded: string>", WORD_BLOCK_BYTES
        )
        ids = F.col("ids.ids")
        decoded = F.col("ids.decoded")
        output_columns = {
            "ids": ids,
            "n_tokens": (F.octet_length(ids) / 4).cast("long"),
            "decoded": decoded,
        }
        return (
            ensure_min_partitions(documents)
            .withColumn("ids", round_trip_udf(sanitize_text(text_column)))
            .withColumns(output_columns)
        )

    def _decode_block(self, ids: pa.Array) -> pa.Array:
        return byte_bpe(self.tokenizer_path).decode(ids)

    def _encode_block(self, texts: pa.Array) -> pa.Array:
        return serialize_token_ids(
            *encode_words(
                *byte_bpe(self.tokenizer_path).pre_tokens(texts), self._ids_of
            )
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        in_lexicon, lexicon_ids = _load_transducer(self.file_name).look_up(words)
        fallback_ids = _get_bpe_word_cache(self.tokenizer_path).ids_of(
            words.filter(~in_lexicon)
        )
        indices = (
            np.where(
                in_lexicon,
                np.cumsum(in_lexicon),
                len(lexicon_ids) + np.cumsum(~in_lexicon),
            )
            - 1
        )
        return pa.concat_arrays([lexicon_ids, fallback_ids]).take(indices)


def _bpe_encode_words(tokenizer_path: str, words: list[str]) -> pa.ListArray:
    return pa.array(
        map(byte_bpe(tokenizer_path).merge, words), ID_LIST_TYPE, size=len(words)
    )


@functools.lru_cache(maxsize=1)
def _load_transducer(file_name: str) -> Transducer:
    return Transducer.mapped(SparkFiles.get(file_name))


@functools.lru_cache(maxsize=1)
def _get_bpe_word_cache(tokenizer_path: str) -> WordCache:
    return WordCache(functools.partial(_bpe_encode_words, tokenizer_path))
