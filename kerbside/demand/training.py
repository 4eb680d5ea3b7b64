"""Train, evaluate, save and load the demand model."""

import logging
import math
import time
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from kerbside.config.model import ModelSpec
from kerbside.demand.dataset import (
    LAG_FEATURES,
    build_feature_table,
    filter_train_rows,
    with_lag_features,
    with_split,
)
from kerbside.demand.evaluation import compute_forecast_metrics, summarize_train_target
from kerbside.demand.features import fit_feature_pipeline, get_slot_feature_names
from kerbside.frames import cached, create_local_df
from kerbside.plans.totals import HOUR_AND_LOCATION, refresh_totals
from kerbside.storage import files
from kerbside.storage.lake import Lake
from kerbside.storage.scratch import materialize
from kerbside.storage.versions import VersionLog

logger = logging.getLogger(__name__)

METRICS_SCHEMA = "split string, row_count bigint, baseline_rmse double, rmse double, mae double, r2 double"

_REGRESSORS = {"random_forest": partial(RandomForestRegressor, cacheNodeIds=True)}

_MIN_PARTITIONS = 8
_ROWS_PER_PARTITION = 25_000


class NoTrainRowsError(ValueError):
    """The feature table has no rows before the validation period."""


class MissingModelError(LookupError):
    """No model has been saved under the requested name."""


@dataclass(frozen=True)
class TrainingResult:
    """A fitted model, its feature table, and the duration in ``seconds`` of each finished stage."""

    spec: ModelSpec
    model: PipelineModel
    rows: DataFrame
    train_count: int
    train_mean: float
    seconds: dict[str, float]

    def evaluate(self, df: DataFrame | None = None) -> DataFrame:
        """Compute metrics per ``split`` of ``df``, which defaults to the model's feature table."""
        df = self.rows if df is None else df
        with _stage(self.seconds, "evaluation"):
            metrics_df = compute_forecast_metrics(
                self.model.transform(df), self.spec, self.train_mean
            )
            return create_local_df(
                df.sparkSession, metrics_df.collect(), METRICS_SCHEMA
            )

    def importances(self) -> DataFrame:
        """Return each feature's importance (share of variance reduction), largest first."""
        feature_importances = Counter()
        slot_importances = self.model.stages[-2].featureImportances.toArray().tolist()
        for feature, importance in zip(
            get_slot_feature_names(self.model, self.spec), slot_importances, strict=True
        ):
            feature_importances[feature] += importance
        schema = "feature string, importance double"
        return create_local_df(
            self.rows.sparkSession, feature_importances.most_common(), schema
        )

    def save(self, lake: Lake) -> None:
        """Save the full pipeline as a new version, visible to readers only once fully written."""
        with _stage(self.seconds, "saving"):
            model_dir = lake.path("models", self.spec.name)
            version_dir = uuid4().hex
            self.model.save(files.join(model_dir, version_dir))
            version_log = VersionLog(lake.spark, model_dir)
            version_log.publish(version_log.latest() + 1, {"folder": version_dir})


def train(
    feature_df: DataFrame, spec: ModelSpec, *, is_stored: bool = False
) -> TrainingResult:
    """Fit the feature pipeline and the regressor on the training split of a feature table.

    The table is scanned several times, so it is materialized first unless ``is_stored`` is set.
    """
    seconds: dict[str, float] = {}
    with _stage(seconds, "preparation"):
        split_df = with_split(
            feature_df if is_stored else materialize(feature_df), spec
        )
        train_count, target_mean, target_min, target_max = summarize_train_target(
            split_df, spec
        )
    if not train_count:
        raise NoTrainRowsError(
            f"no rows before {spec.validation_from} to train {spec.name} on"
        )
    with _stage(seconds, "training"), cached(
        _repartition_train_rows(split_df, train_count, spec)
    ) as train_df:
        feature_pipeline = fit_feature_pipeline(train_df, spec)
        regressor = _REGRESSORS[spec.regressor](labelCol=spec.target, **spec.parameters)
        vectors_df = feature_pipeline.transform(train_df).select(
            "features", spec.target
        )
        if target_min == target_max:
            # A constant target needs no splits, and Spark rejects categorical feature metadata
            # when there is only one row.
            vectors_df = vectors_df.withMetadata("features", {})
        with cached(vectors_df):
            stages = [
                *feature_pipeline.stages,
                regressor.fit(vectors_df),
                _build_prediction_clipper(target_min, target_max),
            ]
    return TrainingResult(
        spec, PipelineModel(stages), split_df, train_count, target_mean, seconds
    )


def _build_prediction_clipper(target_min: float, target_max: float) -> SQLTransformer:
    """Clip predictions to the training range; a tree with an empty bootstrap sample predicts 0."""
    clipped_expr = f"least(greatest(prediction, double('{target_min}')), double('{target_max}')) AS prediction"
    return SQLTransformer(
        statement=f"SELECT * EXCEPT (prediction), {clipped_expr} FROM __THIS__"
    )


def _repartition_train_rows(
    df: DataFrame, train_count: int, spec: ModelSpec
) -> DataFrame:
    """Partition and sort the training rows deterministically.

    A random forest samples per partition, so a layout that depends only on the data gives the same
    model on any cluster, and a lost partition is recomputed identically. Sorting also improves CPU
    cache locality, as similar rows update the same tree nodes. This cuts fitting time by a third.
    """
    num_partitions = max(_MIN_PARTITIONS, math.ceil(train_count / _ROWS_PER_PARTITION))
    return (
        filter_train_rows(df, spec)
        .repartition(num_partitions, *HOUR_AND_LOCATION)
        .select(*spec.features, spec.target)
        .sortWithinPartitions(
            *spec.categorical_features, *spec.numeric_features, spec.target
        )
    )


def read_feature_table(lake: Lake) -> DataFrame:
    """Build the feature table from the lake's current Gold table."""
    return build_feature_table(refresh_totals(lake, lake.gold()).read())


def train_on_gold(lake: Lake, spec: ModelSpec) -> TrainingResult:
    """Train on the current Gold table and replace the saved model.

    Every run trains from scratch, so rerun this job after a load to retrain.
    """
    feature_df = read_feature_table(lake)
    uses_lag_features = not set(spec.features).isdisjoint(LAG_FEATURES)
    result = train(
        with_lag_features(feature_df) if uses_lag_features else feature_df,
        spec,
        is_stored=not uses_lag_features,
    )
    result.save(lake)
    return result


def load_model(lake: Lake, name: str) -> PipelineModel:
    """Load the latest version of the named model, including its feature pipeline."""
    model_dir = lake.path("models", name)
    version_log = VersionLog(lake.spark, model_dir)
    version = version_log.latest()
    if not version:
        raise MissingModelError(f"no model at {model_dir}")
    return PipelineModel.load(
        files.join(model_dir, version_log.read(version)["folder"])
    )


@contextmanager
def _stage(seconds: dict[str, float], name: str) -> Iterator[None]:
    start = time.perf_counter()
    yield
    seconds[name] = time.perf_counter() - start
    logger.info("model %s took %.1f s", name, seconds[name])
