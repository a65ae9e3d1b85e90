"""Store a tokenized corpus in Simple-8b files, with random access by document or token position for data loaders.

File layout, in little-endian 64-bit words:

    encoded token ids of all documents, in blocks of `simple8b.BLOCK_IDS` ids
    block offsets, in words         blocks + 1
    document offsets, in tokens     documents + 1
    document ids                    documents
    trailer: counts of words, blocks, documents and leading null-id documents, followed by `MAGIC`

Files are ordered by name.
"""

import itertools
import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import simple8b
from fleetgauge.llm.arrays import lengths_to_offsets
from fleetgauge.llm.output_folders import get_completed_output, create_output_folder
from fleetgauge.llm.running_totals import with_exclusive_prefix_sum
from fleetgauge.llm.task_files import partition_file_name, open_input_file, writing
from fleetgauge.llm.texts import select_id_and_text, serialize_token_ids, text_blocks
from fleetgauge.llm.word_encoding import WORD_BLOCK_BYTES, wordwise_tokenizer
from fleetgauge.llm.worker_memory import SMALL_TEXT_BATCHES, releasing_memory
from fleetgauge.plans.settings import default_settings
from fleetgauge.plans.staging import checkpointed
from fleetgauge.sources.outputs import Edition

MAGIC = b"S8BIDS01"
SUFFIX = ".s8b"
IDS_PER_STEP = 2**19
_TRAILER = struct.Struct("<4q8s")


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    files: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Edition:
    """Tokenize each text without truncation, append `end_id`, and write to a new `folder` sorted by document id.

    A single shuffle creates `files` range partitions (by default one per input partition or core), and each
    task streams one file. `tokenizer_path` must exist on every executor.

    Null or empty text produces only `end_id`. Duplicate rows are kept. Null document ids sort first, and ties
    are broken by text. Other columns are ignored. An empty DataFrame produces no token files.
    """
    spark = documents.sparkSession
    texts = select_id_and_text(documents, id_column, text_column)
    files = files or max(
        texts.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    folder_uri = create_output_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = text_blocks(batches, WORD_BLOCK_BYTES)
        if (first_block := next(blocks, None)) is None:
            return
        with writing(folder_uri, partition_file_name(SUFFIX)) as stream:
            writer = TokenFileWriter(stream)
            for block in itertools.chain([first_block], blocks):
                token_ids, offsets = wordwise_tokenizer(tokenizer_path).encode(
                    block["text"]
                )
                writer.add(
                    block["id"],
                    np.insert(token_ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                )
            n_documents, n_tokens = writer.finish()
        yield pa.record_batch(
            {"files": [1], "documents": [n_documents], "tokens": [n_tokens]}
        )

    sorted_texts = texts.repartitionByRange(files, "id").sortWithinPartitions(
        "id", "text"
    )
    file_stats = sorted_texts.mapInArrow(
        write_partition, "files long, documents long, tokens long"
    )
    with default_settings(spark, SMALL_TEXT_BATCHES):
        totals = file_stats.agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in file_stats.columns
            )
        ).first()
    return Edition(spark, folder).publish(**totals.asDict(), end_id=end_id)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document with `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `ids` contains little-endian unsigned 32-bit integers. Output from an incomplete job is rejected.
    """
    output = get_completed_output(spark, folder)
    paths = output.files().filter(F.col("path").endswith(SUFFIX)).select("path")
    sizes = checkpointed(paths.mapInArrow(_count_tokens, "path string, n_tokens long"))
    if (n_files := sizes.count()) != output.facts["files"]:
        raise ValueError(
            f"{folder} should hold {output.facts['files']} token files, but holds {n_files}."
        )
    starts = with_exclusive_prefix_sum(
        sizes, "start", "n_tokens", ["path"]
    ).repartitionByRange(max(n_files, 1), "path")
    return starts.mapInArrow(
        _read_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFileWriter:
    """Streaming token file writer. Buffers only the index tables and one partial block."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._unwritten = np.empty(0, np.uint32)
        self._block_words = []
        self._lengths = []
        self._doc_ids = []
        self._without_id = 0

    def add(self, doc_ids: pa.Array, ids: np.ndarray, lengths: np.ndarray) -> None:
        self._without_id += doc_ids.null_count
        self._doc_ids.append(doc_ids.fill_null(0).to_numpy().copy())
        self._lengths.append(lengths)
        ids = np.concatenate([self._unwritten, ids])
        full_blocks, self._unwritten = np.split(
            ids, [len(ids) - len(ids) % simple8b.BLOCK_IDS]
        )
        for start in range(0, len(full_blocks), IDS_PER_STEP):
            self._write_blocks(full_blocks[start : start + IDS_PER_STEP])

    def finish(self) -> tuple[int, int]:
        """Write the last block, index tables and trailer, and return the document and token counts."""
        self._write_blocks(self._unwritten)
        block_offsets = lengths_to_offsets(np.concatenate(self._block_words))
        offsets = lengths_to_offsets(np.concatenate(self._lengths))
        doc_ids = np.concatenate(self._doc_ids)
        for table in (block_offsets, offsets, doc_ids):
            self._stream.write(table.astype("<i8").tobytes())
        counts = (
            block_offsets[-1],
            len(block_offsets) - 1,
            len(doc_ids),
            self._without_id,
        )
        self._stream.write(_TRAILER.pack(*counts, MAGIC))
        return len(doc_ids), int(offsets[-1])

    def _write_blocks(self, ids: np.ndarray) -> None:
        words, words_per_block = simple8b.encode(ids)
        self._stream.write(words.astype("<u8", copy=False).tobytes())
        self._block_words.append(words_per_block)


class TokenFile:
    """Random-access reader. Document `i` has id `doc_ids[i]` and tokens `ids(offsets[i], offsets[i + 1])`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer = file.read_at(_TRAILER.size, max(file.size() - _TRAILER.size, 0))
        if len(trailer) < _TRAILER.size or not trailer.endswith(MAGIC):
            raise ValueError("This is no token file, or it is cut short.")
        n_words, n_blocks, n_documents, n_null_ids, _ = _TRAILER.unpack(trailer)
        tables = np.frombuffer(
            file.read_at(8 * (n_blocks + 2 * n_documents + 2), 8 * n_words), "<i8"
        )
        self._block_offsets, self.offsets, doc_ids = np.split(
            tables, [n_blocks + 1, n_blocks + n_documents + 2]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_documents) < n_null_ids)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions `[start, end)`, reading only the blocks that contain them."""
        first_block, offset_in_block = divmod(start, simple8b.BLOCK_IDS)
        first_word, end_word = self._block_offsets[
            [first_block, -(-end // simple8b.BLOCK_IDS)]
        ]
        words = np.frombuffer(
            self._file.read_at(8 * (end_word - first_word), 8 * first_word), "<u8"
        )
        return simple8b.decode(words)[offset_in_block : offset_in_block + end - start]


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        with open_input_file(path) as file:
            yield pa.record_batch(
                {"path": [path], "n_tokens": TokenFile(file).offsets[-1:]}
            )


def _read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file_info in (row for batch in batches for row in batch.to_pylist()):
        with releasing_memory(), open_input_file(file_info["path"]) as file:
            reader = TokenFile(file)
            _, batch_starts = np.unique(
                reader.offsets[:-1] // IDS_PER_STEP, return_index=True
            )
            for start, end in itertools.pairwise(
                [*batch_starts.tolist(), len(reader.doc_ids)]
            ):
                offsets = reader.offsets[start : end + 1]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[start:end],
                        "start": file_info["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": serialize_token_ids(
                            reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }
                )
