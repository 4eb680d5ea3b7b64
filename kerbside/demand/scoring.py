"""Score forecast requests with a saved model."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.config.model import ModelSpec
from kerbside.demand.dataset import aggregate_demand_history
from kerbside.operators.lookup import lookup_join
from kerbside.sources.raw_files import CSV_DIALECT


def read_requests(spark: SparkSession, path: str, spec: ModelSpec) -> DataFrame:
    """Read requests from a ``.csv`` file, a newline-delimited ``.json`` file, or Parquet files."""
    if path.endswith(".csv"):
        df = spark.read.csv(path, **CSV_DIALECT)
        return df.withColumns(
            {n: col(n).try_cast("double") for n in spec.numeric_features}
        )
    return spark.read.json(path) if path.endswith(".json") else spark.read.parquet(path)


def predict(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add a ``prediction`` column to a batch or streaming DataFrame with the model's features."""
    return model.transform(df).select(*df.columns, "prediction")


def score_requests(
    model: PipelineModel, requests_df: DataFrame, feature_df: DataFrame
) -> DataFrame:
    """Score each request and join the historical demand for its zone and hour of day."""
    join_keys = ["pickup_zone", "hour_of_day"]
    return lookup_join(
        predict(model, requests_df), aggregate_demand_history(feature_df), join_keys
    ).fillna({"samples": 0})
