"""Tests that license mention counts are exact and the containment join's filters drop no match."""

import random
import re

import numpy as np
import pytest

from kerbside.llm.containment import TemplateIndex
from kerbside.llm.licenses import Catalogue, scan_licenses
from kerbside.llm.queries import license_report
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.llm.samples import (
    make_corpus,
    sort_expected_rows,
    make_edge_case_rows,
    generate_text,
)

REWORDED_MIT = """# Permission is hereby granted, free of charge, to any individual obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction"""


@pytest.mark.parametrize("percent", [1, 50, 80, 100])
def test_containment_join_matches_brute_force(percent):
    rng = random.Random(percent)
    templates = [set(rng.sample(range(25), rng.randint(1, 10))) for _ in range(20)]
    blocks = [set(rng.sample(range(25), rng.randint(0, 20))) for _ in range(300)]
    frequencies = np.array(rng.choices(range(9), k=25))
    index = TemplateIndex(
        [np.array([*tokens]) for tokens in templates], frequencies, percent
    )
    matches = index.join(
        *np.array([(b, t) for b, block in enumerate(blocks) for t in block]).T
    )
    assert list(zip(*matches, strict=True)) == [
        (b, t, len(block & template) / len(template))
        for b, block in enumerate(blocks)
        for t, template in enumerate(templates)
        if 100 * len(block & template) >= percent * len(template)
    ]


def test_report_includes_license_mentions_and_notices(spark, tmp_path):
    rows = [
        (1, "An MIT-License; the Apache\nLICENSE, and cc by cc by-nc"),
        (2, f"{generate_text(1, 50)}\n{REWORDED_MIT}"),
        (3, "submit license, émit license, mit licenses and the mit"),
        (4, "license. All rights are here reserved"),
        (5, None),
    ]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(
        license_report(spark, str(tmp_path)).drop("n_matches")
    ) == [
        (1, 12, 4, 1, 9, "apache,cc-by,mit", "apache,cc-by,cc-by-nc,mit", 1.0),
        (2, 79, 0, None, None, "", "mit", 25 / 27),
        (3, 9, 0, None, None, "", "", 0.0),
        (4, 6, 0, None, None, "", "", 0.0),
        (5, 0, 0, None, None, "", "", 0.0),
    ]


def test_detects_notice_at_any_offset_unless_scattered(spark):
    rows = [
        (n, f"{generate_text(n, n)} {REWORDED_MIT} {generate_text(n, n % 7)}")
        for n in range(80)
    ]
    scattered_row = (
        99,
        generate_text(0, 90).join(f" {line} " for line in REWORDED_MIT.splitlines()),
    )
    result_df = scan_licenses(make_corpus(spark, [*rows, scattered_row]))
    assert collect_sorted_rows(result_df.filter("size(matches) > 0"), "doc_id") == list(
        zip(range(80))
    )
    assert "Exchange" not in get_query_plan(result_df)


def test_scans_edge_case_rows_without_truncation(spark):
    rows = [*make_edge_case_rows(), (1, generate_text(1, 30_000) + " MIT license")]
    find_words = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    expected = [
        (doc_id, len(find_words(text or "")), int(doc_id == 1)) for doc_id, text in rows
    ]
    result_df = scan_licenses(make_corpus(spark, rows))
    assert collect_sorted_rows(
        result_df, "doc_id", "n_words", "size(mentions)"
    ) == sort_expected_rows(expected)


def test_empty_corpus_or_catalogue_returns_no_matches(spark):
    assert scan_licenses(make_corpus(spark, [])).count() == 0
    result_df = scan_licenses(
        make_corpus(spark, [(1, "MIT license")]), Catalogue({}, {})
    )
    assert collect_sorted_rows(result_df) == [(1, 2, [], [])]
