"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import queries
from kerbside.llm.near_duplicates import _BucketEdgeSearch, find_near_duplicates
from kerbside.llm.sketches import SimilarityConfig
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.samples import make_corpus, make_edge_case_rows, generate_text


def compute_reference_groups(texts: list[str]) -> list[tuple]:
    words = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} - {()} for w in words
    ]
    labels = list(range(len(texts)))
    for a, left in enumerate(shingle_sets):
        for b, right in enumerate(shingle_sets[:a]):
            if left and 100 * len(left & right) >= 80 * len(left | right):
                low, high = sorted([labels[a], labels[b]])
                labels = [low if label == high else label for label in labels]
    return [
        (n, len(shingle_sets[n]), label, labels.count(label))
        for n, label in enumerate(labels)
    ]


def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    config = SimilarityConfig(shingle_words=1)

    def compute_hamming_distances(n_shared: int, n_unique: int) -> np.ndarray:
        ranges = range(n_shared + n_unique), range(n_unique, n_shared + 2 * n_unique)
        texts = [
            " ".join(f"{pair}-{n}" for n in word_ids)
            for pair in range(500)
            for word_ids in ranges
        ]
        signatures = config.minhash(*config.shingle_sets(pa.array(texts)))
        sketches = config.odd_sketches(signatures).view(np.uint64)
        return np.bitwise_count(sketches[::2] ^ sketches[1::2]).sum(axis=1)

    assert compute_hamming_distances(80, 10).max() <= config.max_differing_bits
    assert compute_hamming_distances(80, 10).mean() == pytest.approx(
        512 * (1 - np.exp(-96 / 512)), rel=0.03
    )
    assert compute_hamming_distances(44, 28).min() > config.max_differing_bits


def test_large_sparse_cluster_and_chain_match_brute_force(many_tasks):
    rng = random.Random(8)
    base_words = generate_text(1, 90).split()

    def make_variant() -> str:
        edits = {
            i: rng.choice("xy") for i in rng.sample(range(0, 90, 9), rng.randint(1, 4))
        }
        return " ".join(edits.get(i, word) for i, word in enumerate(base_words))

    chain_words = generate_text(2, 400).split()
    texts = [make_variant() for _ in range(150)]
    texts += [" ".join(chain_words[n : n + 94]) for n in range(0, 300, 10)]
    rng.shuffle(texts)
    expected = compute_reference_groups(texts)
    assert {1, 30} < {size for *_, size in expected}
    result = find_near_duplicates(
        make_corpus(many_tasks, enumerate(texts)), block_nodes=8
    )
    assert collect_sorted_rows(result.groups()) == expected


def test_prunes_boilerplate_pages_but_finds_their_near_duplicates(spark, monkeypatch):
    def spy_matched(search, members_df, others_df):
        node_counts.append(members_df.select("node").distinct().count())
        return original_matched(search, members_df, others_df)

    node_counts = []
    original_matched = _BucketEdgeSearch._matched
    monkeypatch.setattr(_BucketEdgeSearch, "_matched", spy_matched)
    texts = [f"{generate_text(0, 160)} {generate_text(n, 30)}" for n in range(1, 300)]
    texts += [text.replace(" ", " x ", 1) for text in texts[:3]]
    result = find_near_duplicates(make_corpus(spark, enumerate(texts)), block_nodes=8)
    assert collect_sorted_rows(result.groups()) == compute_reference_groups(texts)
    assert max(node_counts) < 30


def test_keeps_one_representative_per_group_of_edge_case_rows(spark):
    long_text = generate_text(903, 30_000)
    retained_rows = [row for row in make_edge_case_rows() if row[0] != 904] + [
        (904, generate_text(904, 40)),
        (1, "Two Words"),
    ]
    duplicate_rows = [
        (904, generate_text(904, 40)),
        (950, long_text + " more"),
        (None, long_text),
        (2, " two\twords\n"),
    ]
    result = find_near_duplicates(make_corpus(spark, duplicate_rows + retained_rows))
    assert collect_sorted_rows(result.representatives()) == collect_sorted_rows(
        make_corpus(spark, retained_rows)
    )
    blank_df = result.groups().filter("n_shingles = 0")
    assert collect_sorted_rows(blank_df) == [(n, 0, n, 1) for n in (900, 900, 901, 902)]


def test_groups_match_reference_sql_on_sample_data(spark, data_folder):
    sql_path = Path(queries.__file__).with_name("sql") / "near_duplicate_groups.sql"
    folder = str(data_folder / "sf0.01")
    expected = run_sql(sql_path.read_text(), folder)
    assert_same_rows(queries.near_duplicate_groups(spark, folder).toArrow(), expected)
