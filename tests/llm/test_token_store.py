"""Tests that token IDs match the reference tokenizer and round-trip through the token store."""

import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from kerbside.llm.queries import stored_tokens
from kerbside.llm.token_store import TokenStore, write_token_store
from kerbside.llm.tokenizing import DocumentEncoder
from kerbside.llm.wavelet import WaveletMatrix
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    make_corpus,
    sort_expected_rows,
    make_edge_case_rows,
    generate_text,
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(spark, tokenizer_file, name):
    path = str(Path(tokenizer_file).with_name(name))
    rng = random.Random(1)
    # Synthetic texts built from characters that a tokenizer might split on.
    parts = [
        *"ab sZ'.,!<|>_19\n\n  \t\r\0\x1f\x7f\x85\xa0é×÷ɏ\u0301\u2003\u3000中",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)]
    ids, offsets = DocumentEncoder(spark, path, 70_000).encode(pa.array(texts))
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == [[*encoding.ids, 70_000] for encoding in expected]


@pytest.mark.parametrize(
    ("length", "n_tokens"), [(1, 1), (512, 1), (513, 2), (70_000, 3000)]
)
def test_wavelet_matrix_queries_match_source_array(length, n_tokens):
    tokens = 3 * (np.random.default_rng(length).zipf(1.2, length) % n_tokens)
    matrix = WaveletMatrix.of(tokens)
    assert np.array_equal(matrix.tokens(), tokens)
    assert np.array_equal(matrix.access(np.arange(length)), tokens)
    for token in (*tokens[:5], matrix.alphabet[-1], 1):
        positions = matrix.locate(token, np.arange(matrix.count(token)))
        assert np.array_equal(positions, np.flatnonzero(tokens == token))


def test_sharded_store_reads_as_contiguous_stream(
    many_tasks, tmp_path, tokenizer_file, plain_ids
):
    texts = [generate_text(n, 5 * n) for n in range(40)]
    docs_df = make_corpus(many_tasks, list(enumerate(texts))[::-1])
    write_token_store(docs_df, str(tmp_path), tokenizer_file, 2, shard_tokens=400)
    assert len(list(tmp_path.glob("shards/*.parquet"))) > 10

    store = TokenStore(many_tasks, str(tmp_path))
    encoded = [[*plain_ids(text), 2] for text in texts]
    stream = [
        (doc_id, offset, token)
        for doc_id, ids in enumerate(encoded)
        for offset, token in enumerate(ids)
    ]
    starts = [0, *accumulate(map(len, encoded))]
    assert collect_sorted_rows(store.documents()) == [
        (n, starts[n], len(ids), np.array(ids, "<u4").tobytes())
        for n, ids in enumerate(encoded)
    ]
    assert collect_sorted_rows(store.tokens_between(300, 2000)) == [
        (n, stream[n][2]) for n in range(300, 2000)
    ]
    [comma_id] = plain_ids(",")
    commas = [
        (n, doc_id, offset)
        for n, (doc_id, offset, token) in enumerate(stream)
        if token == comma_id
    ]
    assert collect_sorted_rows(store.occurrences(comma_id)) == commas
    assert collect_sorted_rows(store.counts([2, comma_id, 50_000])) == [
        (2, 40),
        (comma_id, len(commas)),
        (50_000, 0),
    ]


def test_edge_case_rows_are_stored_with_contiguous_offsets(spark, tmp_path, plain_ids):
    make_corpus(spark, make_edge_case_rows()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_sorted_rows(
        stored_tokens(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids_crc32"
    )
    encoded = [
        (doc_id, np.array([*plain_ids(text), 2], "<u4"))
        for doc_id, text in make_edge_case_rows()
    ]
    expected = [(doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded]
    assert sort_expected_rows(row[1:] for row in actual) == sort_expected_rows(expected)
    assert [row[0] for row in actual] == [0, *accumulate(row[2] for row in actual[:-1])]
    assert [row[1] for row in actual] == [
        -3,
        900,
        900,
        901,
        902,
        903,
        904,
        904,
        905,
        905,
        None,
    ]


def test_empty_corpus_produces_empty_store(spark, tmp_path, tokenizer_file):
    store = write_token_store(make_corpus(spark, []), str(tmp_path), tokenizer_file, 2)
    assert store.documents().count() == 0
