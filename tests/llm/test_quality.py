"""Tests that quality statistics match a reference and learned rules generalize to held-out data."""

import random
import re
from collections import Counter

import numpy as np

from kerbside.frames import create_local_df
from kerbside.llm.decision_list import Rule, Threshold, learn_rules
from kerbside.llm.quality import drop_low_quality, evaluate_quality, learn_quality_rules
from kerbside.llm.queries import quality_verdicts
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.llm.samples import (
    make_corpus,
    sort_expected_rows,
    make_edge_case_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, quality int"
split_words = re.compile(r"[^\x20\x09-\x0D]+").findall


def compute_reference_quality(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
    )
    return *counts, failed, not failed, None


def test_results_match_reference_without_usable_labels(spark, tmp_path):
    rng = random.Random(4)
    fragments = ["a ", "b ", "a\n", "\n", " \n", "A\r\n", "#é\t", "\N{GRINNING FACE}\v"]
    rows = [
        (n, "".join(rng.choices(fragments[: 2 + n % 7], k=n % 45))) for n in range(300)
    ]
    with_repeated_ngram = "a b c d e {} a b c d e".format
    rows += [
        (400, with_repeated_ngram(generate_text(1, 40))),
        (401, with_repeated_ngram(generate_text(1, 39))),
        *make_edge_case_rows(),
    ]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    create_local_df(spark, [(1, None), (None, 0)], LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    expected = [
        (doc_id, *compute_reference_quality(text or "")) for doc_id, text in rows
    ]
    assert [row[-2] for row in expected[300:302]] == [True, False]
    assert collect_sorted_rows(
        quality_verdicts(spark, str(tmp_path))
    ) == sort_expected_rows(expected)


def test_sequential_covering_recovers_threshold_and_conjunction_from_noisy_labels():
    rng = np.random.default_rng(0)
    train, holdout = ({name: rng.random(3000) for name in "wxyz"} for _ in range(2))

    def get_true_labels(examples):
        return (examples["x"] > 0.8) | (examples["y"] <= 0.3) & (examples["z"] > 0.6)

    rules = learn_rules(train, get_true_labels(train) ^ (rng.random(3000) < 0.02))
    assert [{condition.feature for condition in rule.tests} for rule in rules[:2]] == [
        {"x"},
        {"y", "z"},
    ]
    predicted = np.any([rule.holds(holdout) for rule in rules], axis=0)
    assert (predicted == get_true_labels(holdout)).mean() > 0.99


def test_prefers_two_pure_rules_to_broader_rule_with_false_positives():
    classes = np.repeat([0, 1, 2], [300, 20, 20])
    examples = {
        "blurred": 1.0 * (np.arange(340) > 296),
        "a": 1.0 * (classes == 1),
        "b": classes // 2,
    }
    assert [*map(str, learn_rules(examples, classes > 0))] == ["a > 0.5", "b > 0.5"]


def test_single_class_or_uncorrelated_labels_yield_no_rules():
    examples = {"x": np.repeat([1.0, 2.0], 30)}
    for is_target in (np.zeros(60, bool), np.ones(60, bool), np.arange(60) % 2 == 0):
        assert learn_rules(examples, is_target) == []


def test_learned_rules_generalize_to_holdout_set(spark, data_folder):
    docs_df, labels_df = (
        spark.read.parquet(f"{data_folder}/sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(
        docs_df, labels_df.filter("doc_id % 2 = 0"), max_examples=180
    )
    evaluated_df = evaluate_quality(
        docs_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id"), rules
    )
    confusion_matrix = Counter(
        collect_sorted_rows(
            evaluated_df.filter("NOT base_failed"), "doc.quality", "kept"
        )
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]


def test_first_matching_rule_rejects_in_single_scan_without_python_udfs(spark):
    rules = [
        Rule(
            (
                Threshold("capital_share", True, 0.5),
                Threshold("digit_share", False, 0.1),
            )
        ),
        Rule((Threshold("capital_share", True, 0.2),)),
    ]
    clean_text = generate_text(1, 30)
    docs_df = make_corpus(
        spark,
        [
            (1, clean_text),
            (2, clean_text.upper()),
            (3, clean_text.upper() + " " + "7" * 99),
        ],
    )
    assert collect_sorted_rows(
        evaluate_quality(docs_df, rules), "doc.doc_id", "rejected_by"
    ) == [
        (1, None),
        (2, "capital_share > 0.5 AND digit_share <= 0.1"),
        (3, "capital_share > 0.2"),
    ]
    filtered_df = drop_low_quality(docs_df, rules)
    assert filtered_df.collect() == docs_df.filter("doc_id = 1").collect()
    plan = get_query_plan(filtered_df)
    assert plan.count("regexp_extract_all(coalesce(text") == 1
    assert not re.search("Python|Arrow|Exchange", plan)


def test_empty_input_returns_no_rules_or_results(spark):
    docs_df = make_corpus(spark, [])
    assert (
        learn_quality_rules(
            docs_df, create_local_df(spark, [(1, 0), (2, 1)], LABELS_SCHEMA)
        )
        == []
    )
    assert evaluate_quality(docs_df, []).count() == 0
