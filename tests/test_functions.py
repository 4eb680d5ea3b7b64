"""Tests that column expressions give the same results with ANSI mode on and off, in a DST zone."""

import hashlib
import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from kerbside.frames import aggregate, create_local_df
from kerbside.functions import clock
from kerbside.functions.clock import Month
from kerbside.functions.keys import content_hash
from kerbside.functions.means import merge_mean_states, rounded_mean, mean_state
from kerbside.functions.sql import literal, quoted
from kerbside.functions.text import try_parse, trimmed
from tests.comparison import collect_sorted_rows

# Synthetic field values, many deliberately malformed, mapped to their expected parsed values.
PARSE_CASES = {
    "string": {
        " a ": "a",
        "a\t": "a\t",
        "na": "na",
        " NA ": None,
        "N/A": None,
        "  ": None,
    },
    "int": {
        "03": 3,
        "+2": 2,
        "-3.7": -3,
        " 8.0 ": 8,
        "2147483648": None,
        "1e3": None,
        ".5": None,
    },
    "double": {
        "1.009E3": 1009.0,
        ".5": 0.5,
        "NaN": None,
        "1f": None,
        "12,5": None,
        "1\t": None,
    },
    "date": {
        "2024-02-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
        "2024": None,
    },
    "boolean": {"true": True, "NULL": None, "perhaps": None},
    "decimal(4,2)": {"1.25": Decimal("1.25"), "125": None},
}


@pytest.fixture(scope="module", params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def evaluate_expr(sql: str, schema: str, rows: list[tuple]) -> list:
        return [
            value
            for (value,) in create_local_df(session, rows, schema)
            .selectExpr(sql)
            .collect()
        ]

    return evaluate_expr


@pytest.mark.parametrize("data_type", PARSE_CASES)
def test_strings_are_parsed_strictly(evaluate, data_type):
    cases = PARSE_CASES[data_type] | {None: None}
    parsed = evaluate(try_parse(trimmed("x"), data_type), "x string", list(zip(cases)))
    assert parsed == list(cases.values())


def test_timestamps_in_dst_gap_are_preserved(evaluate):
    dst_gap_hour = datetime(2024, 3, 10, 2)
    rows = [(dst_gap_hour.replace(minute=59),)]
    exprs = [
        clock.truncate_to_hour("x"),
        clock.timestamp_from_components("2024", "3", "10", "2"),
        clock.timestamp_from_text(["date(x)", "'02:00'"], "yyyy-MM-dd HH:mm"),
    ]
    assert evaluate(f"array({', '.join(exprs)})", "x timestamp_ntz", rows) == [
        [dst_gap_hour] * 3
    ]


def test_invalid_timestamps_are_null(evaluate):
    components = [(2024, 2, 30, 0), (2024, 1, 1, 24), (0, 1, 1, 0), (2024, None, 1, 0)]
    constructed = evaluate(
        clock.timestamp_from_components(*"ymdh"),
        "y int, m int, d int, h int",
        components,
    )
    time_strings = [("24:00",), ("7:00",), ("07:00:00",), (None,)]
    parsed = evaluate(
        clock.timestamp_from_text(["'2024-01-01'", "x"], "yyyy-MM-dd HH:mm"),
        "x string",
        time_strings,
    )
    assert constructed == parsed == [None] * 4


def test_whole_seconds_rounds_down_before_and_after_epoch(evaluate):
    timestamps = [
        (datetime(1969, 12, 31, 23, 59, 59, 900_000),),
        (datetime(1970, 1, 2, 0, 0, 1, 9),),
    ]
    assert evaluate(clock.whole_seconds("x"), "x timestamp_ntz", timestamps) == [
        -1,
        86_401,
    ]


def test_within_months_matches_only_given_months(evaluate):
    months = {Month(2023, 12), Month(2024, 1), Month(2024, 3), Month(9999, 12)}
    timestamps = [
        datetime(year, month, 1)
        for year in (2023, 2024, 9999)
        for month in range(1, 13)
    ]
    matches = evaluate(
        clock.within_months("x", months), "x timestamp_ntz", list(zip(timestamps))
    )
    assert matches == [(ts.year, ts.month) in months for ts in timestamps]
    assert clock.within_months("x", []) == "false"


def test_joined_content_hash_uses_documented_serialization(evaluate):
    types = {"a": "int", "b": "double", "c": "timestamp_ntz"}
    rows = [
        (None, -0.0, datetime(2024, 1, 1)),
        (7, 1e7, datetime(2024, 1, 1, 0, 0, 0, 120_000)),
    ]
    payloads = [
        b"<NULL>||0.0||2024-01-01 00:00:00",
        b"7||1.0E7||2024-01-01 00:00:00.12",
    ]
    keys = evaluate(
        content_hash(types, "joined"), "a int, b double, c timestamp_ntz", rows
    )
    assert keys == [hashlib.sha256(payload).hexdigest() for payload in payloads]


def test_json_content_hash_avoids_delimiter_and_null_marker_collisions(evaluate):
    rows = [("a||b", "c"), ("a", "b||c"), (None, "c"), ("<NULL>", "c")]
    keys = evaluate(
        content_hash({"a": "string", "b": "string"}, "json"), "a string, b string", rows
    )
    assert len(set(keys)) == len(rows)


def test_identifiers_and_literals_escape_special_characters(spark):
    special_text = "it's a `name` with \\ and \n"
    df = spark.range(1).selectExpr(f"{literal(special_text)} AS {quoted(special_text)}")
    assert df.first().asDict() == {special_text: special_text}


def test_merged_partial_means_match_decimal_rounding(spark):
    rng = random.Random(1)
    groups = [[rng.randrange(-3000, 9000) / 100 for _ in range(4)] for _ in range(300)]
    groups += [
        [12.10, 13.55],
        [-12.10, -13.55],
        [1.005],
        [0.004, 0.006, None],
        [1e12, 0.01],
    ]
    rows = [
        (n, step % 2, x)
        for n, group in enumerate(groups)
        for step, x in enumerate(group)
    ]
    df = create_local_df(
        spark, [*rows, (len(groups), 0, None)], "n int, step int, x double"
    )
    partial_df = aggregate(df, ["n", "step"], part=mean_state("x"))
    merged_df = aggregate(partial_df, ["n"], total=merge_mean_states("part"))

    def decimal_mean(group: list) -> float:
        values = [Decimal(repr(x)) for x in group if x is not None]
        return float(
            (sum(values) / len(values)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )

    assert collect_sorted_rows(merged_df, "n", rounded_mean("total")) == [
        *enumerate([*map(decimal_mean, groups), None])
    ]
