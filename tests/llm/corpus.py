"""Small test corpora and shared helpers. All texts defined here are synthetic."""

import functools
import random
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow.parquet as pq
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetgauge.llm.queries import get_tokenizer_path
from fleetgauge.plans.staging import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names the operators use internally, which could collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "row",
    "key",
    "content",
    "blob",
    "holder",
    "findings",
    "language",
    "ids",
    "shard",
    "slot",
    "curve_index",
    "axis_0",
    "file_name",
    "row_index",
    "n_shingles",
    "component_id",
    "leader",
    "digest",
    "hash",
    "words",
    "count",
    "pre_token",
    "held_back",
    "n_tokens",
    "response_id",
    "vector",
    "segment",
    "rank",
    "score",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \n\t\r\n  ",
    "a",
    "It's what they'd said: 'twas 'll ''s  we're\n'm",
    "two  spaces  and  wide  blanks\x85\x1c\x0b\x0c ",
    "before<|endoftext|> after <|startoftext|><|endoftext|",
    "Straße İstanbul ΟΔΟΣ é ́ ﬁ 日本語のテキスト 🙂🙂 \x00\x7f﻿￿",
    "3.14159 1,000 ٣٤ Ⅻ x²",
    "ab" * 30_000,
    "a long text, " * 60_000,
)

edge_case_text_strategy = strategies.lists(
    strategies.sampled_from(
        [*" \n\t  \x1c'stmd1.!é日", "  ", "re", "ll", "the", "<|endoftext|>"]
    )
    | strategies.characters(codec="utf-8"),
    max_size=25,
).map("".join)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs are sequential from 0 unless `ids` is given."""
    texts = list(texts)
    id_text_pairs = zip(ids or range(len(texts)), texts)
    rows = [
        (doc_id, text, None, "made-up", len(text) if text else None)
        for doc_id, text in id_text_pairs
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def read_sample_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def random_words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(count)]


@functools.cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def packed(ids: Sequence[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
