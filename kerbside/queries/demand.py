"""Demand model queries: feature engineering, training, evaluation and scoring."""

from collections.abc import Callable
from contextlib import suppress
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from kerbside.archive.replay import (
    ReplayEnvironment,
    select_historical_batches,
    build_gold_lake,
    select_remaining_batches,
)
from kerbside.archive.tables import Archive
from kerbside.archive.views import ArchiveViews
from kerbside.config.feeds import FEEDS, ZONES
from kerbside.config.model import load_model_spec, load_default_candidates
from kerbside.demand import dataset, evaluation, features
from kerbside.demand.dataset import build_feature_table, filter_train_rows, with_split
from kerbside.demand.scoring import predict, score_requests
from kerbside.demand.selection import select_model
from kerbside.demand.training import (
    METRICS_SCHEMA,
    NoTrainRowsError,
    TrainingResult,
    load_model,
    train,
    train_on_gold,
)
from kerbside.frames import create_local_df, union_with_label
from kerbside.plans.enrichment import with_pickup_zone
from kerbside.plans.gold import refresh_gold
from kerbside.plans.totals import HOUR_AND_LOCATION, zone_hour_totals
from kerbside.storage.lake import Lake, create_scratch_lake
from kerbside.storage.scratch import materialize

Query = Callable[[SparkSession, str], DataFrame]


def empty_without_model(schema: str) -> Callable[[Query], Query]:
    """Decorate a query to return an empty DataFrame with ``schema`` if there is no training data."""

    def decorator(query: Query) -> Query:
        @wraps(query)
        def wrapper(spark: SparkSession, folder: str) -> DataFrame:
            try:
                return query(spark, folder)
            except NoTrainRowsError:
                return create_local_df(spark, [], schema)

        return wrapper

    return decorator


def demand_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table from Gold: hourly zone pickups, calendar, weather and air quality."""
    return build_feature_table(ArchiveViews(spark, folder).zone_hour_totals())


def _build_dataset_without_conditions(spark: SparkSession, folder: str) -> DataFrame:
    views = ArchiveViews(spark, folder)
    return build_feature_table(
        with_pickup_zone(views.totals(*HOUR_AND_LOCATION), views.silver(ZONES))
    )


def demand_dataset_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Build the feature table directly from raw rows, with basic filters and no persisted layers."""
    views = ArchiveViews(spark, folder)
    return dataset.build_feature_table_from_raw(
        {name: views.raw(name) for name in FEEDS}, views.specs
    )


def demand_paths_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the Gold and raw feature tables by month to show the effect of data cleaning."""
    feature_tables = demand_dataset(spark, folder), demand_dataset_from_raw(
        spark, folder
    )
    return dataset.compare_feature_tables(*feature_tables)


def demand_chronological_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each feature table row to the train, validation or test split."""
    features_df = build_feature_table(
        ArchiveViews(spark, folder).totals(*HOUR_AND_LOCATION)
    )
    return with_split(
        features_df.select(*HOUR_AND_LOCATION, "taxi_demand"), load_model_spec()
    )


def demand_history_context(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate historical demand by zone and hour of day."""
    return dataset.aggregate_demand_history(
        _build_dataset_without_conditions(spark, folder)
    )


def demand_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return lagged demand per hour and location: the previous hour and same hour on prior days."""
    features_df = dataset.with_lag_features(
        build_feature_table(ArchiveViews(spark, folder).totals(*HOUR_AND_LOCATION))
    )
    return features_df.select(*HOUR_AND_LOCATION, "taxi_demand", *dataset.LAG_FEATURES)


def demand_feature_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training set medians used to impute missing numeric features."""
    spec = load_model_spec()
    return features.compute_feature_medians(
        filter_train_rows(demand_dataset(spark, folder), spec), spec
    )


def demand_category_index(spark: SparkSession, folder: str) -> DataFrame:
    """Index zone and borough names by their frequency in the training set."""
    spec = load_model_spec()
    return features.build_category_index(
        filter_train_rows(_build_dataset_without_conditions(spark, folder), spec), spec
    )


def demand_feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the model inputs for each feature table row, unpacked from its feature vector."""
    spec = load_model_spec()
    features_df = materialize(demand_dataset(spark, folder))
    transformed_df = features.fit_feature_pipeline(
        filter_train_rows(features_df, spec), spec
    ).transform(features_df)
    return features.unpack_feature_vectors(
        transformed_df, spec, *HOUR_AND_LOCATION
    ).withColumnsRenamed(
        {"pickup_zone_slot": "zone_slot", "pickup_borough_slot": "borough_slot"}
    )


def demand_baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-split metrics for the seasonal baseline (typical demand by zone and hour of day)."""
    spec = load_model_spec()
    features_df = materialize(
        with_split(_build_dataset_without_conditions(spark, folder), spec)
    )
    train_count, train_mean, *_ = evaluation.summarize_train_target(features_df, spec)
    forecast_df = evaluation.predict_seasonal_baseline(features_df, spec, train_mean)
    metrics_df = evaluation.compute_forecast_metrics(forecast_df, spec, train_mean)
    return (
        metrics_df if train_count else create_local_df(spark, [], METRICS_SCHEMA)
    ).drop("baseline_rmse")


def train_and_save(lake: Lake, folder: str) -> TrainingResult:
    """Train the default model on an archive's unpersisted Gold rows and save it to the lake."""
    result = train(demand_dataset(lake.spark, folder), load_model_spec())
    result.save(lake)
    return result


@empty_without_model(METRICS_SCHEMA)
def demand_model_train(spark: SparkSession, folder: str) -> DataFrame:
    """Write Gold, then train and save the demand model; return its metrics per split."""
    return train_on_gold(build_gold_lake(spark, folder), load_model_spec()).evaluate()


@empty_without_model(METRICS_SCHEMA)
def demand_model_train_from_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Train the demand model directly on raw rows; return its metrics per split."""
    return train(demand_dataset_from_raw(spark, folder), load_model_spec()).evaluate()


@empty_without_model(
    "pickup_hour timestamp_ntz, pu_location_id bigint, split string, taxi_demand bigint, "
    "prediction double"
)
def demand_holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload the model; return its prediction for every validation and test row."""
    lake = create_scratch_lake(spark)
    result = train_and_save(lake, folder)
    holdout_df = result.rows.filter("split <> 'train'")
    predictions_df = predict(load_model(lake, result.spec.name), holdout_df)
    return predictions_df.select(
        *HOUR_AND_LOCATION, "split", "taxi_demand", "prediction"
    )


@empty_without_model(
    "request_id bigint, pickup_zone string, hour_of_day int, prediction double, samples bigint, "
    "avg_demand double, min_demand bigint, max_demand bigint"
)
def demand_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Score all forecast requests with the saved model and attach each zone's demand history."""
    lake = create_scratch_lake(spark)
    result = train_and_save(lake, folder)
    requests_df = Archive(spark, folder).table("demand_requests")
    scored_df = score_requests(
        load_model(lake, result.spec.name), requests_df, result.rows
    )
    history_columns = ("samples", "avg_demand", "min_demand", "max_demand")
    return scored_df.select(
        "request_id", "pickup_zone", "hour_of_day", "prediction", *history_columns
    )


@empty_without_model("feature string, importance double")
def demand_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Train the demand model; return its feature importances, including weather and air quality."""
    return train(demand_dataset(spark, folder), load_model_spec()).importances()


@empty_without_model(f"candidate string, {METRICS_SCHEMA}, chosen boolean")
def demand_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Train with and without lag features and save the better model; return metrics for both."""
    return select_model(build_gold_lake(spark, folder), load_default_candidates())


def demand_model_retrain(spark: SparkSession, folder: str) -> DataFrame:
    """Train after the first batch and retrain after the last; evaluate both on the final test set."""
    replay = ReplayEnvironment(spark, folder)
    spec = load_model_spec()
    results = {}
    for model_no, batches in enumerate(
        (select_historical_batches(through=1), select_remaining_batches(after=1)),
        start=1,
    ):
        replay.backfill(batches)
        refresh_gold(replay.lake)
        with suppress(NoTrainRowsError):
            results[model_no] = train_on_gold(replay.lake, spec)
    rows = []
    for model_no, result in results.items():
        metrics = (
            result.evaluate(results[2].rows.filter("split = 'test'"))
            .drop("split")
            .first()
        )
        rows.append(
            (model_no, result.train_count, *(metrics or (0, None, None, None, None)))
        )
    return create_local_df(
        spark,
        rows,
        "model_no int, train_rows bigint, test_rows bigint, baseline_rmse double, rmse double, "
        "mae double, r2 double",
    )


@empty_without_model(
    f"path string, preparation_seconds double, training_seconds double, {METRICS_SCHEMA}"
)
def demand_paths_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Train on raw rows and on a stored Gold table; return timings and metrics for both."""
    feature_tables = {
        "raw": demand_dataset_from_raw(spark, folder),
        "gold": build_feature_table(
            zone_hour_totals(build_gold_lake(spark, folder).gold().read())
        ),
    }

    def benchmark_training(features_df: DataFrame) -> DataFrame:
        result = train(features_df, load_model_spec())
        timing_exprs = [
            f"{seconds}D AS {stage}_seconds"
            for stage, seconds in result.seconds.items()
        ]
        return result.evaluate().selectExpr(*timing_exprs, "*")

    return union_with_label(
        {path: benchmark_training(df) for path, df in feature_tables.items()}, "path"
    )
