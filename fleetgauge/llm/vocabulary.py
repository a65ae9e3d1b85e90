"""Pre-token frequency counts for a corpus."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.byte_bpe import byte_bpe
from fleetgauge.llm.texts import map_text_blocks
from fleetgauge.llm.word_encoding import WORD_BLOCK_BYTES


def count_pre_tokens(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the `occurrences` of each `pre_token` in the `text` column, pre-aggregating before the shuffle."""

    def count_block(block: pa.RecordBatch) -> list:
        pre_tokens, _ = byte_bpe(tokenizer_path).pre_tokens(block["text"])
        return pre_tokens.value_counts().flatten()

    counts = map_text_blocks(
        texts.select("text"),
        count_block,
        "pre_token string, occurrences long",
        WORD_BLOCK_BYTES,
    )
    return counts.groupBy("pre_token").agg(F.sum("occurrences").alias("occurrences"))
