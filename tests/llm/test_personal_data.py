"""Tests for detecting and redacting plain and obfuscated PII. All identifiers are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from kerbside.llm.personal_data import (
    PII_TYPES,
    find_pii,
    find_pii_spans,
    redact_pii,
    redact_text,
)
from kerbside.llm.queries import personal_data_report
from tests.comparison import collect_sorted_rows
from tests.llm.samples import make_corpus, make_edge_case_rows, generate_text


def find_reference_matches(text: str) -> list[tuple]:
    def get_reversed_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)][::-1]

    def is_luhn_valid(match: str) -> bool:
        return (
            sum(
                sum(divmod(d * (1 + n % 2), 10))
                for n, d in enumerate(get_reversed_digits(match))
            )
            % 10
            == 0
        )

    detectors = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(get_reversed_digits(m)) <= 19 and is_luhn_valid(m),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(get_reversed_digits(m)) <= 15),
    ]
    return sorted(
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(PII_TYPES, detectors, strict=True)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    )


def test_plain_spans_match_reference_regexes():
    rng, seen_kinds = random.Random(7), set()
    fragments = [
        *"a_@@..  -+(é",
        "a.b",
        "1.",
        "25.",
        "256",
        "007",
        "4111",
        "+49",
        " at ",
        "\u200b",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(rng.sample(fragments, 8), k=rng.randrange(16)))
        actual = sorted(span[:3] for span in find_pii_spans(text) if not span.disguised)
        assert actual == find_reference_matches(text), text
        seen_kinds.update(kind for kind, *_ in actual)
    assert seen_kinds == set(PII_TYPES)


@pytest.mark.parametrize(
    ("kind", "disguised"),
    [
        ("email", "ann [at] mail (dot) example [DOT] org"),
        ("email", "ann at example dot com"),
        ("email", "ann dot lee at example dot com"),
        ("email", "ann.lee at example.com"),
        ("email", "ann AT example.com"),
        ("email", "ann @ example . com"),
        (
            "email",
            "\N{CYRILLIC SMALL LETTER A}nn\N{FULLWIDTH COMMERCIAL AT}exa\u200bmple.c\u03bfm",
        ),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "one nine two dot zero dot two dot 17"),
        ("card", "four one one one 1111 1111 one one one one"),
        ("card", "４１１１ １１１１ １１１１ １１１１"),
        ("phone", "plus one, two zero two, five five five, zero one four three"),
        ("phone", "null drei null fünf fünf fünf null eins vier drei"),
        ("phone", "+1 202\N{NON-BREAKING HYPHEN}555\N{NO-BREAK SPACE}0143"),
    ],
)
def test_obfuscated_span_offsets_match_original_text(kind, disguised):
    prefix = "\N{GRINNING FACE} so\u200b\u200bme one two three; x [at] y dot net: "
    spans = find_pii_spans(f"{prefix}{disguised}\u200b; thanks")
    assert spans[1:] == [(kind, len(prefix), len(prefix) + len(disguised), True)]


@pytest.mark.parametrize(
    "text",
    [
        "It is sold at example.com now.",
        "Look at the dot com era. We met at noon. It was one or two days ago.",
        "In 1990 1991 1992 it rose by six, seven percent; un deux trois.",
        "Это обычный текст at home.",
    ],
)
def test_ordinary_prose_is_not_redacted(text):
    assert redact_text(text) == text


@pytest.mark.parametrize(
    "unit", ["7", "a", "1.", "a@", " at a", "one ", "+1(", " dot a", "1 "]
)
def test_redacts_pii_after_long_repetitive_input(unit):
    assert redact_text(unit * 50_000 + "; ann@example.com").endswith("; [EMAIL]")


def test_report_counts_plain_pii_and_lists_all_spans(spark, tmp_path):
    rows = [(1, "é 1.2.3.4@a.bc, 4111 1111 1111 1111; x [at] y.org"), (2, None)]
    make_corpus(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    plain_spans = "email:2:14,ip:2:9,card:16:35"
    assert collect_sorted_rows(personal_data_report(spark, str(tmp_path))) == [
        (
            1,
            1,
            1,
            1,
            0,
            sha256(plain_spans.encode()).hexdigest(),
            f"{plain_spans},email:37:49",
        ),
        (2, 0, 0, 0, 0, sha256().hexdigest(), ""),
    ]


def test_redaction_changes_only_pii(spark):
    long_text = generate_text(1, 30_000)
    docs_df = make_corpus(
        spark,
        [
            *make_edge_case_rows(),
            (1, f"{long_text} 1.2.3.4@a.bc or +1 (202) 555-0143."),
        ],
    )
    expected_df = make_corpus(
        spark, [*make_edge_case_rows(), (1, f"{long_text} [EMAIL] or [PHONE].")]
    )
    assert collect_sorted_rows(redact_pii(docs_df)) == collect_sorted_rows(expected_df)


def test_empty_input_returns_no_rows(spark):
    assert find_pii(make_corpus(spark, [])).collect() == []
