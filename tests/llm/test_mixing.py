"""Tests that mixing is deterministic and gives each source its budget share throughout the mix."""

import random
import re
from collections import Counter

import pytest

from kerbside.llm.mixing import mix_sources, weights_by_name, round_robin_weights
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.llm.samples import make_corpus, make_edge_case_rows

WEIGHTS = {"B": 5, "a": 2, "b": 1, "é": 5, None: 2}
N_DOCUMENTS = {"B": 5, "a": 60, "b": 400, "é": 95, None: 100}


def test_schedule_uses_fair_queuing_and_redistributes_unused_budget(many_tasks):
    sources = [source for source, count in N_DOCUMENTS.items() for _ in range(count)]
    rows = [(n, "w " * (8 + n % 5), source) for n, source in enumerate(sources)]
    mix = mix_sources(
        make_corpus(many_tasks, rows, "source string"), round_robin_weights([5, 2, 1])
    )
    # Of the 6,600-word budget, B and then é hit the 3-epoch cap; the others split 3,600 as 2:1:2.
    targets = {"B": 150, "é": 2850, "a": 1440, "b": 720, None: 1440}
    assert dict(collect_sorted_rows(mix.sources, "source", "target")) == pytest.approx(
        targets
    )

    word_counts = Counter()
    finish_times = []
    epochs = {}
    schedule = collect_sorted_rows(
        mix.schedule, "position", "source", "size", "epoch", "finish_time"
    )
    for position, source, size, epoch, finish_time in schedule:
        assert position == word_counts.total() and epoch >= epochs.get(source, 0)
        word_counts[source], epochs[source] = word_counts[source] + size, epoch
        assert finish_time == word_counts[source] / WEIGHTS[source]
        finish_times.append(finish_time)
    assert finish_times == sorted(finish_times) and abs(word_counts.total() - 6600) <= 6
    assert dict(word_counts) == pytest.approx(targets, abs=12)

    assert len(re.findall("Exchange .*identity", get_query_plan(mix.documents()))) == 2
    shares = collect_sorted_rows(mix.shares(), "source", "copies", "taken")
    assert (
        len(shares) == len(rows)
        and sum(taken for *_, taken in shares) == word_counts.total()
    )
    copies = {
        source: {n for row_source, n, _ in shares if row_source == source}
        for source in WEIGHTS
    }
    assert copies == {"B": {3}, "é": {3}, "a": {2, 3}, "b": {0, 1}, None: {1, 2}}


def test_mix_is_independent_of_input_order(spark, many_tasks):
    rows = [(n, "w " * (1 + n % 9), "abc"[n % 3]) for n in range(300)]

    def collect_mix(session) -> list[tuple]:
        docs_df = make_corpus(session, rows, "source string")
        mix = mix_sources(docs_df, weights_by_name({"a": 3, "b": 1}), budget=400)
        return collect_sorted_rows(mix.documents("place"), "place", "doc_id", "source")

    baseline = collect_mix(spark)
    random.Random(1).shuffle(rows)
    assert collect_mix(many_tasks) == baseline
    assert {source for *_, source in baseline} == {"a", "b"}
    assert max(doc_id for _, doc_id, _ in baseline[:20]) > 200


def test_large_budget_includes_every_nonblank_edge_case_row_in_each_epoch(spark):
    docs_df = make_corpus(
        spark, [(*row, None) for row in make_edge_case_rows()], "source string"
    )
    mix = mix_sources(docs_df, weights_by_name({None: 1}), budget=10**6, max_epochs=2)
    nonblank_df = docs_df.filter(r"text RLIKE '\\S'")
    assert collect_sorted_rows(mix.documents()) == collect_sorted_rows(
        nonblank_df.union(nonblank_df)
    )
    blank_df = mix.shares().filter("size = 0")
    assert collect_sorted_rows(blank_df, "doc_id", "taken") == [
        (900, 0),
        (900, 0),
        (901, 0),
        (902, 0),
    ]


def test_short_documents_do_not_starve_source_with_long_document(spark):
    rows = [(n, "w " * 10, "short") for n in range(100)] + [(100, "w " * 1000, "long")]
    mix = mix_sources(
        make_corpus(spark, rows, "source string"),
        weights_by_name({"short": 3, "long": 2}),
    )
    totals_df = mix.shares().groupBy("source", "target").sum("taken")
    assert collect_sorted_rows(totals_df) == [
        ("long", 800, 1000),
        ("short", 1200, 1200),
    ]


def test_preserves_extra_columns_of_otherwise_identical_rows(spark):
    rows = [
        (None, "w w", "a", lang, {"page": n})
        for n, lang in enumerate(["de", "en", None])
    ]
    docs_df = make_corpus(
        spark, rows, "source string, lang string, tags map<string, int>"
    )
    mixed_df = mix_sources(docs_df, weights_by_name({"a": 1})).documents()
    assert collect_sorted_rows(mixed_df, "tags.page", "lang") == [
        (0, "de"),
        (1, "en"),
        (2, None),
    ]
