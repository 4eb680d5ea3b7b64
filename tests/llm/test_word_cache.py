"""Tests for the encoder's word cache: memory usage, size limit and hash collisions."""

import string
import tracemalloc
from itertools import islice, product

import pyarrow as pa

from kerbside.llm import tokenizing


def generate_words(count):
    return [
        "".join(word)
        for word in islice(product(string.ascii_lowercase, repeat=5), count)
    ]


def test_cache_uses_less_than_fifty_bytes_per_word(spark, tokenizer_file):
    encoder = tokenizing.DocumentEncoder(spark, tokenizer_file, 1)
    encoder.encode(pa.array(["the vocabulary is loaded on first use"]))
    texts = pa.array([" ".join(generate_words(50_000))])
    initial_arrow_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        retained_bytes + pa.total_allocated_bytes() - initial_arrow_bytes < 50 * 50_000
    )


def test_full_cache_encodes_new_words_without_caching_them():
    cache = tokenizing.WordCache(10_000)
    words = [word.encode() for word in generate_words(2000)]
    for start in range(0, 2000, 250):
        batch = words[start : start + 500]
        assert cache.ids_of(pa.array(batch), bytes.upper).to_pylist() == [
            *map(bytes.upper, batch)
        ]
        assert cache.nbytes <= 10_000
    actual = cache.ids_of(pa.array([words[-1], words[0]]), lambda _: b"learned anew")
    assert actual.to_pylist() == [b"learned anew", words[0].upper()]


def test_cache_returns_correct_ids_on_hash_collision(monkeypatch):
    monkeypatch.setattr(tokenizing, "hash", len, raising=False)
    cache = tokenizing.WordCache()
    for words in ([b"ab", b"cd"], [], [b"cd", b"ef", b"ab", b"xyz"], [b"ef", b"ab"]):
        actual = cache.ids_of(pa.array(words, pa.binary()), bytes.upper)
        assert actual.to_pylist() == [word.upper() for word in words]
