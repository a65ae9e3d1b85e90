"""Tokenization with a per-word cache. Most words in a corpus repeat, so encoding each once saves most of the work."""

import functools
import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetgauge.llm.arrays import to_list_array, lengths_to_offsets
from fleetgauge.llm.texts import CharacterTable, to_byte_buffer, from_byte_buffer

# Use larger blocks than usual, because the fraction of duplicate words grows with block size.
WORD_BLOCK_BYTES = 4 * 2**20
# In scripts without spaces a word can be a whole paragraph, so an entry limit alone would not bound memory.
CACHED_WORDS, CACHED_BYTES = 1_000_000, 64 * 2**20
WORDS_PER_CALL = 4096
ID_LIST_TYPE = pa.list_(pa.uint32())

_ASCII_BLANK, _OTHER_BLANK, _VISIBLE = 1, 2, 3
_WHITESPACE_CLASSES = CharacterTable(
    lambda character: (
        _ASCII_BLANK
        if character in " \t\n\r"
        else _OTHER_BLANK if character.isspace() else _VISIBLE
    )
)
_PROBE_TEXT = "It's 12.50,  isn't it?\n\n\tÀ bientôt : we'll see…\n"


class WordCache:
    """Cache of token ids by word, limited to `capacity` words and `max_bytes`, plus the latest call's entries."""

    def __init__(
        self,
        encode: Callable[[list[str]], pa.ListArray],
        capacity: int = CACHED_WORDS,
        max_bytes: int = CACHED_BYTES,
    ):
        self._encode = encode
        self._capacity = capacity
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], ID_LIST_TYPE)

    def ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        while (
            len(self._words) > self._capacity
            or self._words.nbytes + self._ids.nbytes > self._max_bytes
        ):
            # Evict the newer half, since frequent words tend to be cached early.
            half = min(len(self._words), self._capacity) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = distinct_words.take(misses)
        new_ids = [
            self._encode(list(batch))
            for batch in itertools.batched(new_words.to_pylist(), WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)


def encode_words(
    words: pa.Array, offsets: np.ndarray, lookup_ids: Callable[[pa.Array], pa.ListArray]
) -> tuple[np.ndarray, np.ndarray]:
    """Encode word sequences as flat token ids and per-sequence offsets, looking up each distinct word once."""
    dict_encoded = words.dictionary_encode()
    ids = lookup_ids(dict_encoded.dictionary).take(dict_encoded.indices)
    return ids.flatten().to_numpy(), ids.offsets.to_numpy()[offsets].astype(np.int64)


class WordwiseTokenizer:
    """Caching wrapper for a `tokenizers` file. Tokens must not span a word and its trailing whitespace."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_each)
        wordwise_ids, _ = self.encode(pa.array([_PROBE_TEXT]))
        if (
            wordwise_ids.tolist()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"{path} does not encode a text as it encodes its words one by one."
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, without adding special tokens."""
        data, offsets = to_byte_buffer(texts)
        char_classes = _WHITESPACE_CLASSES.of_bytes(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (char_classes[:-1] == _VISIBLE) & (
            char_classes[1:] == _ASCII_BLANK
        )
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return encode_words(
            from_byte_buffer(data, bounds),
            np.searchsorted(bounds, offsets),
            self._cache.ids_of,
        )

    def _encode_each(self, words: list[str]) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_list_array(
            np.array(encoding.ids, np.uint32), lengths_to_offsets(lengths)
        )


@functools.lru_cache(maxsize=1)
def wordwise_tokenizer(path: str) -> WordwiseTokenizer:
    """Return the per-process tokenizer, whose word cache is reused across tasks."""
    return WordwiseTokenizer(path)
