import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from fleetgauge.llm import queries, simple8b, token_files
from fleetgauge.llm.arrays import lengths_to_offsets
from fleetgauge.llm.queries import BYTE_BPE, WORD_BPE, get_tokenizer_path
from fleetgauge.llm.texts import text_blocks
from fleetgauge.llm.token_files import TokenFile, read_token_files, write_token_files
from fleetgauge.llm.word_encoding import ID_LIST_TYPE, WordCache, wordwise_tokenizer
from fleetgauge.llm.worker_memory import BATCH_BYTES, BATCH_BYTES_SETTING
from fleetgauge.sources.outputs import MissingOutputError
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    documents,
    reference_token_ids,
    packed,
    read_sample_rows,
    with_conflicting_columns,
)

widths_and_counts = strategies.tuples(
    strategies.integers(0, 64), strategies.integers(1, 700)
)


@settings(deadline=None)
@given(strategies.lists(widths_and_counts, max_size=8))
def test_simple8b_round_trips_and_blocks_decode_independently(runs):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 2**bits, count, np.uint64) for bits, count in runs]
    values = np.concatenate([np.empty(0, np.uint64), *parts])
    words, words_per_block = simple8b.encode(values)
    assert np.array_equal(simple8b.decode(words), values)
    for block_index, block in enumerate(
        np.split(words, lengths_to_offsets(words_per_block)[1:-1])
    ):
        assert np.array_equal(
            simple8b.decode(block),
            values[block_index * simple8b.BLOCK_IDS :][: simple8b.BLOCK_IDS],
        )


@pytest.mark.parametrize(
    ("value", "words"),
    [
        (0, 1),
        (1, 2),
        (255, 18),
        (2**15 - 1, 30),
        (2**15, 40),
        (2**60 - 1, 120),
        (2**64 - 1, 240),
    ],
)
def test_simple8b_packs_small_values_and_escapes_oversized_values(value, words):
    assert len(simple8b.encode(np.full(120, value, np.uint64))[0]) == words


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(deadline=None, max_examples=300)
@given(texts=strategies.lists(edge_case_text_strategy, min_size=1, max_size=4))
def test_wordwise_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = wordwise_tokenizer(get_tokenizer_path(name)).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(name, text) for text in texts
    ]


def test_word_cache_encodes_each_word_once_until_eviction():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words)
        or pa.array([[ord(word)] for word in words], ID_LIST_TYPE),
        4,
    )
    for words in ("abc", "cad", "ef", "fab"):
        assert cache.ids_of(pa.array(words, pa.large_string())).to_pylist() == [
            [ord(word)] for word in words
        ]
    assert "".join(cache_misses) == "abcdeff"


def test_query_returns_reference_token_ids_in_document_order(spark, small_dir):
    expected, start = [], 0
    for row in sorted(read_sample_rows(small_dir), key=lambda row: row["doc_id"]):
        ids = [*reference_token_ids(WORD_BPE, row["text"]), 1]
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert sorted(queries.pack_token_ids(spark, small_dir).collect()) == expected


def test_token_files_preserve_edge_case_rows_and_support_random_access(spark, tmp_path):
    output_dir = str(tmp_path / "a folder %20 #1")
    rows = [
        (None, "no id"),
        (-5, "b"),
        (-5, "b"),
        (-5, "c"),
        *zip(range(10, 10**13, 10**11), EDGE_CASE_TEXTS),
    ]
    ids, texts = zip(*reversed(rows))
    write_token_files(
        with_conflicting_columns(documents(spark, texts, ids)),
        output_dir,
        get_tokenizer_path(WORD_BPE),
        7,
        files=3,
    )

    expected = [[*reference_token_ids(WORD_BPE, text), 7] for _, text in rows]
    stored = read_token_files(spark, output_dir).toArrow().sort_by("start")
    assert stored["doc_id"].to_pylist() == [doc_id for doc_id, _ in rows]
    assert stored["ids"].to_pylist() == list(map(packed, expected))
    assert (
        stored["start"].to_pylist()
        == lengths_to_offsets(list(map(len, expected)))[:-1].tolist()
    )

    last_file = TokenFile(pa.memory_map(str(max(Path(output_dir).glob("*.s8b")))))
    end = last_file.offsets[-1]
    assert last_file.ids(end - 3000, end - 5).tolist() == expected[-1][-3000:-5]
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ["again"]), output_dir, get_tokenizer_path(WORD_BPE), 7
        )


def test_empty_input_round_trips_and_incomplete_output_raises(spark, folder, tmp_path):
    write_token_files(documents(spark, []), folder, get_tokenizer_path(WORD_BPE), 1)
    assert read_token_files(spark, folder).collect() == []
    with pytest.raises(MissingOutputError):
        read_token_files(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no token file"):
        TokenFile(pa.BufferReader(b"cut short"))


def test_encoder_input_batch_size_is_bounded(spark, folder, monkeypatch):
    def iter_size_checked_blocks(batches, block_bytes):
        for batch in batches:
            if batch.nbytes > 2 * BATCH_BYTES:
                raise MemoryError(f"A batch of {batch.nbytes} bytes")
            yield from text_blocks([batch], block_bytes)

    monkeypatch.setattr(token_files, "text_blocks", iter_size_checked_blocks)
    session = spark.newSession()
    docs_df = session.range(200).selectExpr(
        "id AS doc_id", "repeat('information ', 5000) AS text"
    )
    output = write_token_files(
        docs_df, folder, get_tokenizer_path(WORD_BPE), 1, files=1
    )
    assert output.facts["tokens"] == 200 * 5001
    assert session.conf.get(BATCH_BYTES_SETTING, None) is None
