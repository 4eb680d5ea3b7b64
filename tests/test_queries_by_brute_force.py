"""Tests for queries with no SQL equivalent, checked in plain Python on a small edge-case archive."""

import math
from collections import Counter
from datetime import datetime
from statistics import fmean, pvariance

import pytest

from kerbside.config.feeds import TRIPS
from kerbside.config.model import load_model_spec
from kerbside.queries.catalogue import discover_queries
from kerbside.queries.plain_sql import load_sql_statements
from tests.comparison import run_sql
from tests.odd_archive import build_edge_case_tables, write_archive
from tests.running import started
from tests.samples import SPECS

MODEL_SPEC = load_model_spec()
SQL_STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("archive"), build_edge_case_tables())


@pytest.fixture(scope="module")
def result(spark, archive):
    """Yield a function that returns the rows of a named query as dicts."""
    with started(
        spark, [n for n in discover_queries() if n not in SQL_STATEMENTS], archive
    ) as futures:
        yield lambda name: futures[name].result().to_pylist()


@pytest.fixture(scope="module")
def stated(archive):
    """Return a function that runs a named SQL statement and returns its rows as dicts."""
    return lambda name: run_sql(SQL_STATEMENTS[name], archive).to_pylist()


def split_by_pickup_time(rows: list[dict]) -> dict[str, list[dict]]:
    validation_start = datetime(2024, 5, 1)
    test_start = datetime(2024, 6, 1)
    return {
        "train": [row for row in rows if row["pickup_hour"] < validation_start],
        "validation": [
            row for row in rows if validation_start <= row["pickup_hour"] < test_start
        ],
        "test": [row for row in rows if test_start <= row["pickup_hour"]],
    }


def column(rows: list[dict], name: str) -> list:
    """Return the non-null values of a column."""
    return [row[name] for row in rows if row[name] is not None]


def index_rows_by(rows: list[dict], *key_columns: str) -> dict:
    rows_by_key = {
        (
            tuple(map(row.get, key_columns)) if key_columns[1:] else row[key_columns[0]]
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def root_mean_square(errors) -> float:
    return math.sqrt(fmean(error**2 for error in errors))


def get_median_candidates(values: list[float]) -> list[float]:
    """Return the values that are acceptable as an approximate median."""
    return [
        v
        for rank, v in enumerate(sorted(values), 1)
        if abs(rank - len(values) / 2) <= 1
    ]


def assert_valid_metrics(
    metrics: dict, scored_rows: list[dict], train_rows: list[dict]
) -> None:
    demand = column(scored_rows, "taxi_demand")
    train_mean = fmean(column(train_rows, "taxi_demand"))
    assert metrics["baseline_rmse"] == pytest.approx(
        root_mean_square(d - train_mean for d in demand)
    )
    assert metrics["r2"] == pytest.approx(1 - metrics["rmse"] ** 2 / pvariance(demand))
    assert metrics["mae"] <= metrics["rmse"] < 0.6 * metrics["baseline_rmse"]


def test_feature_importance_is_dominated_by_zone_and_hour(result):
    importances = {
        row["feature"]: row["importance"] for row in result("demand_feature_importance")
    }
    assert importances.keys() == set(MODEL_SPEC.features)
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["pickup_zone"] + importances["hour_of_day"] > 0.8


def build_raw_trips() -> list[dict]:
    column_names = [*SPECS[TRIPS].types, "batch_no", "source_file"]
    return (
        build_edge_case_tables()[TRIPS]
        .rename_columns(column_names)
        .drop_columns("source_file")
        .to_pylist()
    )


def test_sample_contains_about_ten_percent_of_raw_trips(result):
    raw_counts = Counter(tuple(row.items()) for row in build_raw_trips())
    sample_counts = Counter(tuple(row.items()) for row in result("sample_trips"))
    assert sample_counts <= raw_counts
    assert abs(sample_counts.total() - raw_counts.total() / 10) <= 2 * math.sqrt(
        raw_counts.total()
    )
