"""Tests for the demand model on edge-case feature tables and its accuracy on held-out months."""

from dataclasses import replace
from datetime import datetime

import pytest

from kerbside.config.model import load_model_spec
from kerbside.demand.scoring import predict
from kerbside.demand.training import (
    MissingModelError,
    NoTrainRowsError,
    load_model,
    train,
)
from kerbside.frames import create_local_df
from kerbside.queries.demand import demand_model_train
from tests.comparison import collect_sorted_rows

SPEC = replace(
    load_model_spec(), numeric_features=("temp",), categorical_features=("pickup_zone",)
)
SCHEMA = (
    "pickup_hour timestamp_ntz, pu_location_id bigint, pickup_zone string, temp double, "
    "taxi_demand bigint"
)


@pytest.fixture
def table(spark):
    """Return a factory that builds a feature table from (month, zone, temp, demand) tuples."""

    def make_feature_df(*rows: tuple):
        dated_rows = [
            (datetime(2024, month, 1), n, *rest)
            for n, (month, *rest) in enumerate(rows)
        ]
        return create_local_df(spark, dated_rows, SCHEMA)

    return make_feature_df


def test_model_is_unaffected_by_future_rows_and_input_partitioning(table):
    train_rows = [(1, "AB"[n % 2], n % 7 or None, 1 + n % 5) for n in range(60)]
    scoring_df = table((6, "A", None, 0), (6, "B", 3, 0), (6, "C", 99, 0))
    baseline = train(table(*train_rows), SPEC)
    with_future = train(
        table(*train_rows, *[(5, "C", 99, 500)] * 80).repartition(3), SPEC
    )
    assert collect_sorted_rows(
        predict(baseline.model, scoring_df)
    ) == collect_sorted_rows(predict(with_future.model, scoring_df))


@pytest.mark.parametrize(
    "learned", [[(1, None, None, 5)], [(1, "", 1, 5), (2, "A", None, 6)]]
)
def test_predictions_stay_within_label_range_for_tiny_training_sets(table, learned):
    features_df = table(*learned, (6, "New", 20, 9))
    predictions = collect_sorted_rows(
        predict(train(features_df, SPEC).model, features_df), "prediction"
    )
    assert all(5 <= prediction <= learned[-1][-1] for (prediction,) in predictions)


def test_train_raises_without_training_rows(table):
    with pytest.raises(NoTrainRowsError):
        train(table((5, "A", 1, 1)), SPEC)


def test_save_overwrites_existing_model(lake, table):
    with pytest.raises(MissingModelError):
        load_model(lake, SPEC.name)
    for demand in (3, 8):
        training = train(table(*[(1, "A", n, demand) for n in range(40)]), SPEC)
        training.save(lake)
    predictions_df = predict(load_model(lake, SPEC.name), table((6, "A", 1, 0)))
    assert collect_sorted_rows(predictions_df, "prediction") == [(8.0,)]
    assert collect_sorted_rows(training.evaluate(), "split", "rmse", "r2") == [
        ("train", 0.0, None)
    ]
    assert list(training.seconds) == ["preparation", "training", "saving", "evaluation"]


def test_model_beats_mean_baseline_on_held_out_months(spark, data_folder):
    metrics = demand_model_train(spark, str(data_folder / "sf0.01")).collect()
    assert {row.split for row in metrics} == {"train", "validation", "test"}
    assert all(row.rmse < 0.97 * row.baseline_rmse for row in metrics)
