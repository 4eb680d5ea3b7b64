"""Tests that sequence packing picks minimum-cost cuts and emits every token once, in order."""

import random
from itertools import accumulate, combinations, groupby, pairwise

import numpy as np

from kerbside.frames import create_local_df
from kerbside.llm.packing import (
    PackingConfig,
    assemble_sequences,
    find_optimal_cuts,
    pack_documents,
)
from tests.comparison import collect_sorted_rows
from tests.llm.samples import (
    make_corpus,
    sort_expected_rows,
    make_edge_case_rows,
    generate_text,
)

SEGMENT_COLUMNS = (
    "sequence_id",
    "offset",
    "length",
    "doc_id",
    "copy",
    "start",
    "doc_tokens",
    "ids",
)


def as_bytes(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def unpacked(segments: list[tuple], max_length: int) -> list[tuple]:
    """Return each document's token IDs in stream order, asserting that segments are contiguous."""
    for expected_id, (sequence_id, group) in enumerate(
        groupby(segments, lambda segment: segment[0])
    ):
        _, offsets, lengths, *_ = zip(*group, strict=True)
        assert sequence_id == expected_id and sum(lengths) <= max_length
        assert offsets == (0, *accumulate(lengths[:-1]))
    documents = []
    for (doc_id, _), group in groupby(segments, lambda segment: segment[3:5]):
        _, _, lengths, _, _, starts, totals, ids = zip(*group, strict=True)
        assert starts == (0, *accumulate(lengths[:-1])) and {*totals} == {sum(lengths)}
        assert [len(segment_ids) for segment_ids in ids] == [
            4 * length for length in lengths
        ]
        documents.append((doc_id, b"".join(ids)))
    return documents


def test_optimal_cuts_match_brute_force_minimum_cost():
    rng = random.Random(9)
    for _ in range(200):
        positions = [0, *accumulate(rng.choices(range(1, 7), k=9))]
        penalties = {position: rng.choice([0, 2, 15]) for position in positions}
        costs = {
            cuts: sum(10 - (b - a) + penalties[b] for a, b in pairwise(cuts))
            for n in range(9)
            for cuts in (
                (0, *inner, positions[-1]) for inner in combinations(positions[1:-1], n)
            )
            if max(np.diff(cuts)) <= 10
        }
        assert costs[
            tuple(find_optimal_cuts(positions, [*penalties.values()], 10))
        ] == min(costs.values())


def test_preserves_document_order_across_blocks(
    spark, many_tasks, tokenizer_file, plain_ids
):
    rows = [(n, generate_text(n, 7 * n % 150)) for n in range(120)]
    config = PackingConfig(max_length=512, block_sequences=20)
    segments = collect_sorted_rows(
        pack_documents(make_corpus(many_tasks, rows), tokenizer_file, 1, config),
        *SEGMENT_COLUMNS
    )
    assert unpacked(segments, 512) == [
        (n, as_bytes([*plain_ids(text), 1])) for n, text in rows
    ]
    assert sum(segment[2] for segment in segments) > 0.9 * 512 * (segments[-1][0] + 1)
    ends_at_boundary = [
        segment[-1][-4:] in (as_bytes(1), as_bytes(plain_ids(".")))
        for segment in segments
    ]
    assert np.mean(ends_at_boundary) > 0.9
    reversed_df = make_corpus(spark, rows[::-1])
    assert (
        collect_sorted_rows(
            pack_documents(reversed_df, tokenizer_file, 1, config), *SEGMENT_COLUMNS
        )
        == segments
    )


def test_packs_all_edge_case_rows_in_shuffled_order(spark, tokenizer_file, plain_ids):
    segments_df = pack_documents(
        make_corpus(spark, make_edge_case_rows()), tokenizer_file, 1, shuffle_seed=3
    )
    actual = unpacked(collect_sorted_rows(segments_df, *SEGMENT_COLUMNS), 2048)
    expected = sort_expected_rows(
        (doc_id, as_bytes([*plain_ids(text), 1]))
        for doc_id, text in make_edge_case_rows()
    )
    assert sort_expected_rows(actual) == expected != actual


def test_pads_sequences_unless_length_is_power_of_two(spark):
    rows = [
        (0, 2, 1, as_bytes([7])),
        (0, 0, 2, as_bytes([5, 6])),
        (1, 0, 4, as_bytes([8] * 4)),
    ]
    segments_df = create_local_df(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert collect_sorted_rows(assemble_sequences(segments_df, 6, pad_id=300)) == [
        (0, 3, [0, 2], as_bytes([5, 6, 7, 300, 300, 300])),
        (1, 4, [0], as_bytes([8] * 4)),
    ]
