"""Forecast evaluation metrics and a seasonal baseline to compare models against."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from kerbside.config.model import ModelSpec
from kerbside.demand.dataset import filter_train_rows
from kerbside.frames import aggregate
from kerbside.functions.sql import quoted
from kerbside.operators.lookup import lookup_join


def compute_forecast_metrics(
    predictions_df: DataFrame, spec: ModelSpec, train_mean: float
) -> DataFrame:
    """Compute ``rmse``, ``mae`` and ``r2`` of ``prediction`` for each ``split`` in a single pass.

    ``baseline_rmse`` is the RMSE of always predicting ``train_mean``. ``r2`` is null for a split
    whose target has zero variance.
    """
    target = quoted(spec.target)
    mse = f"avg(pow({target} - prediction, 2))"
    return aggregate(
        predictions_df,
        ["split"],
        row_count="count(*)",
        baseline_rmse=f"sqrt(avg(pow({target} - double('{train_mean}'), 2)))",
        rmse=f"sqrt({mse})",
        mae=f"avg(abs({target} - prediction))",
        r2=f"1 - try_divide({mse}, var_pop({target}))",
    )


def summarize_train_target(
    df: DataFrame, spec: ModelSpec
) -> tuple[int, float, float, float]:
    """Return the train split's row count and target mean, min and max; all 0 if it is empty."""
    agg_exprs = (agg_func(spec.target) for agg_func in (avg, F.min, F.max))
    summary = filter_train_rows(df, spec).select(count("*"), *agg_exprs).first()
    return tuple(value or 0 for value in summary)


def predict_seasonal_baseline(
    df: DataFrame, spec: ModelSpec, train_mean: float
) -> DataFrame:
    """Add a ``prediction`` column with the mean training target for each zone and hour of day.

    Rows with no matching training data fall back to the overall ``train_mean``.
    """
    join_keys = ["pickup_zone", "hour_of_day"]
    seasonal_means_df = aggregate(
        filter_train_rows(df, spec), join_keys, prediction=f"avg({quoted(spec.target)})"
    )
    return lookup_join(df, seasonal_means_df, join_keys).fillna(
        {"prediction": train_mean}
    )
