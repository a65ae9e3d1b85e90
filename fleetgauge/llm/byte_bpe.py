"""Byte-level BPE pre-tokenization, merging and decoding, as defined by a `tokenizers` file."""

import functools
import heapq
import itertools
import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from fleetgauge.llm.texts import CharacterTable, to_byte_buffer, from_byte_buffer

# Suffixes that form a single pre-token with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Bytes that map to the same code point in a vocabulary file. All others map to U+0100 and up, in order.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
LETTER, NUMBER, SYMBOL, BLANK = 1, 2, 3, 4
_TOMBSTONE = -1


def _classify_char(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    examples = {LETTER: "a", NUMBER: "1", SYMBOL: "!"}
    matches = (
        char_class
        for char_class, example in examples.items()
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1
    )
    return next(matches, BLANK)


_CHAR_CLASSES = CharacterTable(_classify_char)


class ByteBpe:
    """A plain byte-level BPE tokenizer: no normalizer, no prefix space, and special tokens matched verbatim."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_bytes())
        if not _is_plain_byte_bpe(config):
            raise ValueError(f"{path} does not define a plain byte-level BPE.")
        vocab = config["model"]["vocab"]
        non_printable = sorted(set(range(256)) - set(PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in PRINTABLE_BYTES}
        char_to_byte |= {
            chr(code_point): byte
            for code_point, byte in enumerate(non_printable, start=0x100)
        }

        self._special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        self._byte_ids = [
            vocab[symbol] for symbol in sorted(char_to_byte, key=char_to_byte.get)
        ]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        self._rank_of = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged_ids = [vocab[left + right] for left, right in merges]
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, piece))
            for piece, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: content for content, token_id in self._special_ids.items()
        }
        # Out-of-vocabulary ids map to the trailing empty entry.
        self._pieces = pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.large_binary(),
        )

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of pre-tokens, and return it with each text's offset into it.

        Merges never cross pre-token boundaries. A pre-token is a special token, a contraction, whitespace, or a
        run of letters, numbers or symbols with at most one leading space.
        """
        data, offsets = to_byte_buffer(texts)
        special_spans = self._special_spans(data, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[offsets] = is_hard_boundary[special_spans] = True

        char_classes = _CHAR_CLASSES.of_bytes(data)
        is_split = is_hard_boundary.copy()
        is_split[1:-1] |= char_classes[:-1] != char_classes[1:]

        # Split off the last whitespace character before a word. If it is a space, attach it to the word.
        word_starts = (
            np.flatnonzero(
                (char_classes[:-1] == BLANK)
                & (char_classes[1:] != BLANK)
                & ~is_hard_boundary[1:-1]
            )
            + 1
        )
        last_whitespace = word_starts - 1
        while (is_continuation_byte := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation_byte
        is_split[last_whitespace] = True
        is_split[word_starts] = data[last_whitespace] != ord(" ")

        apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
        for suffix in CONTRACTIONS:
            candidates = apostrophes
            for lookahead, byte in enumerate(suffix, start=1):
                candidates = candidates[~is_hard_boundary[candidates + lookahead]]
                candidates = candidates[data[candidates + lookahead] == byte]
            is_split[candidates + 1], is_split[candidates + 1 + len(suffix)] = (
                False,
                True,
            )

        for start, end in special_spans:
            is_split[start + 1 : end] = False
        split_offsets = np.flatnonzero(is_split)
        return from_byte_buffer(data, split_offsets), np.searchsorted(
            split_offsets, offsets
        )

    def merge(self, pre_token: str) -> list[int]:
        """Encode one pre-token as token ids, merging the lowest-ranked pair first and breaking ties left to right."""
        content = pre_token.encode()
        if content in self._special_ids:
            return [self._special_ids[content]]
        get_rank = self._rank_of.get
        # Doubly linked list whose last element is the sentinel for both ends.
        ids = [*map(self._byte_ids.__getitem__, content), _TOMBSTONE]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids)))
        heap = [
            (rank, pos)
            for pos, pair in enumerate(itertools.pairwise(ids))
            if (rank := get_rank(pair)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            successor = next_pos[pos]
            if get_rank((ids[pos], ids[successor])) != rank:
                continue
            left, right = prev_pos[pos], next_pos[successor]
            ids[pos], ids[successor], next_pos[pos], prev_pos[right] = (
                self._merged_ids[rank],
                _TOMBSTONE,
                right,
                pos,
            )
            if (rank := get_rank((ids[left], ids[pos]))) is not None:
                heapq.heappush(heap, (rank, left))
            if (rank := get_rank((ids[pos], ids[right]))) is not None:
                heapq.heappush(heap, (rank, pos))
        return [token_id for token_id in ids if token_id != _TOMBSTONE]

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed token ids to text, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        data, offsets = to_byte_buffer(packed_ids)
        content, token_offsets = to_byte_buffer(
            self._pieces.take(np.minimum(data.view("<u4"), len(self._pieces) - 1))
        )
        texts = from_byte_buffer(
            content, token_offsets[offsets // 4], pa.large_binary()
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        pattern = re.compile(
            b"|".join(map(re.escape, sorted(self._special_ids, key=len, reverse=True)))
        )
        text_bounds = itertools.pairwise(offsets.tolist()) if self._special_ids else ()
        spans = [
            match.span()
            for start, end in text_bounds
            for match in pattern.finditer(data.data, start, end)
        ]
        return np.array(spans, np.int64).reshape(-1, 2)


def _is_plain_byte_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        == ("BPE", "ByteLevel", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or any(map(model.get, unsupported_options))
        )
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
    )


@functools.lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """Load the tokenizer at `path`, cached per process."""
    return ByteBpe(path)
