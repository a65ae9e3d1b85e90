import pyarrow as pa

from fleetgauge.llm.word_encoding import ID_LIST_TYPE, WordCache


def test_cache_evicts_long_words_when_max_bytes_is_exceeded():
    encoded_words = []

    def encode(words: list[str]) -> pa.ListArray:
        encoded_words.extend(words)
        return pa.array([[len(word)] for word in words], ID_LIST_TYPE)

    cache = WordCache(encode, max_bytes=1000)
    long_word = "語" * 500
    for _ in range(2):
        assert cache.ids_of(
            pa.array(["the", long_word], pa.large_string())
        ).to_pylist() == [[3], [500]]
    assert encoded_words == ["the", long_word, long_word]
