"""Tests that substring deduplication removes exactly the bytes a brute-force search finds."""

import random
import re
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm.batches import flatten_bytes
from kerbside.llm.prefix_free import PrefixFreeParser
from kerbside.llm.queries import repeated_passages
from kerbside.llm.repeats import remove_duplicate_substrings
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    make_corpus,
    sort_expected_rows,
    make_edge_case_rows,
    generate_text,
)


def compute_reference_removal(rows: list[tuple], length: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                duplicate_mask[i : i + length] = b"x" * length
            seen.add(data[i : i + length])
        retained = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id, text] = (
            len(data),
            [match.span() for match in re.finditer(b"x+", duplicate_mask)],
            retained,
        )
    return sort_expected_rows((row[0], *results[row]) for row in rows)


def test_prefix_free_parse_suffix_order_groups_equal_suffixes():
    data = bytes(random.Random(1).choices(b"\0ab", weights=[1, 6, 1], k=40_000))
    parser = PrefixFreeParser(depth=13, spacing=6)
    chunks = list(parser.parse(*flatten_bytes(pa.array([data]))))
    _, starts, counts, leads, _ = map(np.concatenate, zip(*chunks, strict=True))
    assert counts.sum() == len(data) - 12
    contexts = pa.array(
        data[i : i + n + 12] for i, n in zip(starts, counts, strict=True)
    )
    order = parser.suffix_order(contexts, leads)
    suffixes = [data[i : i + 13] for i in starts[order.phrase] + order.offset]
    assert order.agrees[1:].tolist() == [a == b for a, b in pairwise(suffixes)]
    assert (~order.agrees).sum() == len(set(suffixes))
    all_substrings = [data[i : i + 13] for i in range(len(data) - 12)]
    assert order.agrees.sum() == len(all_substrings) - len(set(all_substrings))


@pytest.mark.parametrize(("length", "bucket_bytes"), [(4, 300), (12, 500), (100, 2000)])
def test_shared_and_periodic_passages_match_brute_force(
    many_tasks, length, bucket_bytes
):
    rng = random.Random(length)
    passages = [
        generate_text(1, 60),
        generate_text(2, 25),
        "a" * 300,
        "to " * 90,
        "\0" * 150,
        "ab\0" * 70,
    ]

    def sample_fragment() -> str:
        passage = rng.choice([*passages, generate_text(rng.randrange(10**6), 9)])
        return passage[rng.randrange(30) : len(passage) - rng.randrange(30)]

    rows = [
        (n, "".join(sample_fragment() for _ in range(n % 5)))
        for n in rng.sample(range(-99, 99), 150)
    ]
    result_df = remove_duplicate_substrings(
        make_corpus(many_tasks, rows), length, bucket_bytes=bucket_bytes
    )
    assert collect_sorted_rows(result_df) == compute_reference_removal(rows, length)


def test_edge_case_rows_and_minimum_length_boundary(spark, tmp_path):
    passage = generate_text(5, 60).encode("ascii", "ignore").decode()
    rows = [
        *make_edge_case_rows(),
        (1, passage),
        (2, f"<{passage[:99]}>"),
        (3, f"({passage[:100]})"),
        (4, passage[:60]),
        (5, passage[60:120]),
        (950, generate_text(903, 30_000)[70_000:]),
        (None, passage + "!"),
    ]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in compute_reference_removal(rows, 100)
    ]
    assert [row[2] for row in expected if row[0] in (2, 3, 4, 5)] == [0, 100, 0, 0]
    assert collect_sorted_rows(repeated_passages(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, generate_text(1, 50))]])
def test_input_without_duplicates_is_unchanged(spark, rows):
    assert collect_sorted_rows(
        remove_duplicate_substrings(make_corpus(spark, rows))
    ) == compute_reference_removal(rows, 100)
