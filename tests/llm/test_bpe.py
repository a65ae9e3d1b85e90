import hashlib
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F

from fleetgauge.llm import queries
from fleetgauge.llm.bpe_lexicon import BpeLexicon
from fleetgauge.llm.byte_bpe import ByteBpe, byte_bpe
from fleetgauge.llm.queries import BYTE_BPE, WORD_BPE, get_tokenizer_path
from fleetgauge.llm.token_counts import count_tokens
from fleetgauge.llm.transducer import Transducer, compile_transducer
from fleetgauge.sources.outputs import Edition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    documents,
    reference_token_ids,
    library_tokenizer,
    packed,
    read_sample_rows,
    with_conflicting_columns,
)

short_words = strategies.text("abé", max_size=5)
short_id_lists = strategies.lists(strategies.integers(0, 2), max_size=4)


def reference_pre_tokens(text: str) -> list[str]:
    return [
        text[start:end]
        for _, (start, end) in library_tokenizer(
            BYTE_BPE
        ).pre_tokenizer.pre_tokenize_str(text)
    ]


@settings(deadline=None, max_examples=500)
@given(strategies.lists(edge_case_text_strategy, min_size=1, max_size=4))
def test_pre_tokenization_and_merges_match_reference_tokenizer(texts):
    bpe = byte_bpe(get_tokenizer_path(BYTE_BPE))
    pre_tokens, offsets = bpe.pre_tokens(pa.array(texts))
    for text, start, end in zip(texts, offsets, offsets[1:]):
        text_pre_tokens = pre_tokens[start:end].to_pylist()
        assert [
            token_id
            for pre_token in text_pre_tokens
            for token_id in bpe.merge(pre_token)
        ] == reference_token_ids(BYTE_BPE, text)
        assert "<|endoftext|>" in text or text_pre_tokens == reference_pre_tokens(text)


def test_pre_tokenization_matches_reference_across_unicode_range():
    code_points = [*range(0x3100), *range(0xE000, sys.maxunicode, 37)]
    text = "".join(
        f"a{chr(code_point)}1{chr(code_point)}!{chr(code_point)} "
        for code_point in code_points
    )
    assert byte_bpe(get_tokenizer_path(BYTE_BPE)).pre_tokens(pa.array([text]))[
        0
    ].to_pylist() == reference_pre_tokens(text)


@settings(deadline=None, max_examples=300)
@given(
    strategies.lists(
        strategies.integers(90, 260) | strategies.integers(0, 50_300), max_size=12
    )
)
def test_decoding_arbitrary_ids_matches_reference_tokenizer(ids):
    decoded = byte_bpe(get_tokenizer_path(BYTE_BPE)).decode(
        pa.array([b"", packed(ids)])
    )
    assert decoded.to_pylist() == [
        "",
        library_tokenizer(BYTE_BPE).decode(ids, skip_special_tokens=False),
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(get_tokenizer_path(WORD_BPE))


@settings(deadline=None)
@given(
    strategies.dictionaries(short_words, short_id_lists), strategies.lists(short_words)
)
def test_transducer_accepts_exactly_the_compiled_words(ids_by_word, extra_words):
    query_words = [*extra_words, *ids_by_word]
    accepted, ids = Transducer(compile_transducer(ids_by_word)).look_up(
        pa.array(query_words, pa.string())
    )
    assert accepted.tolist() == [word in ids_by_word for word in query_words]
    assert ids.to_pylist() == [
        ids_by_word[word] for word in query_words if word in ids_by_word
    ]


def test_transducer_shares_states_for_common_suffixes():
    suffixes = {"": [], "s": [7], "ing": [8]}
    stems = {"walk": 1, "talk": 2, "balk": 3}
    lexicon = {
        stem + suffix: [stem_id, *ids]
        for stem, stem_id in stems.items()
        for suffix, ids in suffixes.items()
    }
    initial_arcs = 3
    alk_arcs = 3
    branch_arcs = 3
    ng_arcs = 2
    final_arcs = 1
    assert (
        len(compile_transducer(lexicon))
        == initial_arcs + alk_arcs + branch_arcs + ng_arcs + final_arcs
    )


def test_encode_and_decode_query_matches_reference_tokenizer(spark, small_dir):
    expected = []
    for row in read_sample_rows(small_dir):
        ids = reference_token_ids(BYTE_BPE, row["text"])
        payloads = (
            packed(ids),
            library_tokenizer(BYTE_BPE).decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(queries.encode_and_decode(spark, small_dir).collect()) == sorted(
        expected
    )


def test_edge_case_rows_round_trip_through_small_saved_lexicon(spark, folder):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_TEXTS, "a", "a"],
            [*range(len(EDGE_CASE_TEXTS)), None, None],
        )
    )
    BpeLexicon.compile(docs_df, folder, get_tokenizer_path(BYTE_BPE), words=5)
    assert 0 < Edition(spark, folder).facts["words"] <= 5
    rows = BpeLexicon.load(spark, folder).round_trip(docs_df).toArrow().to_pylist()
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for row in rows:
        ids = reference_token_ids(BYTE_BPE, row["text"])
        assert (row["ids"], row["n_tokens"], row["decoded"]) == (
            packed(ids),
            len(ids),
            row["text"] or "",
        )
        assert row["key"] == "key"


def test_lexicon_compiled_from_empty_input_encodes_and_decodes(spark, folder):
    lexicon = BpeLexicon.compile(
        documents(spark, []), folder, get_tokenizer_path(BYTE_BPE)
    )
    assert lexicon.round_trip(documents(spark, [])).collect() == []
    token_id_columns = {
        "none": F.lit(None).cast("binary"),
        "ragged": F.lit(packed([64]) + b"\x01"),
    }
    docs_df = documents(spark, ["Hello there"]).withColumns(token_id_columns)
    ids, *decoded = docs_df.select(
        lexicon.encode(), lexicon.decode("none"), lexicon.decode("ragged")
    ).first()
    assert np.frombuffer(ids, "<u4").tolist() == reference_token_ids(
        BYTE_BPE, "Hello there"
    ) and decoded == ["", "a"]


def test_count_tokens_query_matches_reference_tokenizer(spark, small_dir):
    rows_with_counts = (
        (row, len(reference_token_ids(BYTE_BPE, row["text"])))
        for row in read_sample_rows(small_dir)
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), n_tokens, n_tokens > 512)
        for row, n_tokens in rows_with_counts
    ]
    assert sorted(queries.count_tokens(spark, small_dir).collect()) == sorted(expected)


@pytest.mark.parametrize("common_pre_tokens", [0, 4])
def test_edge_case_token_counts_are_independent_of_broadcast_size(
    spark, many_partitions, common_pre_tokens
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, "50"),
        (50, "same id"),
        (None, "no id"),
        (None, "nor has this one"),
    ]
    rows += [(60, "over and over"), (None, None)] * 7
    expected = [
        (doc_id, len((text or "").encode()), len(reference_token_ids(BYTE_BPE, text)))
        for doc_id, text in rows
    ]
    ids, texts = zip(*rows)
    docs_df = with_conflicting_columns(documents(spark, texts, ids))
    counts_df = count_tokens(docs_df, get_tokenizer_path(BYTE_BPE), common_pre_tokens)
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)


def test_empty_input_produces_no_token_counts(spark):
    assert (
        count_tokens(documents(spark, []), get_tokenizer_path(BYTE_BPE)).collect() == []
    )
