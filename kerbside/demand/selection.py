"""Select the best candidate model by validation error."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.config.model import ModelSpec
from kerbside.demand.dataset import with_lag_features
from kerbside.demand.training import read_feature_table, train
from kerbside.frames import union_with_label
from kerbside.storage.lake import Lake
from kerbside.storage.scratch import materialize


def select_model(lake: Lake, candidates: Mapping[str, ModelSpec]) -> DataFrame:
    """Train each candidate on Gold and save the one with the lowest validation ``rmse``.

    Ties go to the earlier candidate, and the first is selected if there are no validation rows.
    Return each ``candidate``'s metrics on the held-out splits with a ``chosen`` flag. The test
    split does not affect the selection.
    """
    feature_df = materialize(with_lag_features(read_feature_table(lake)))
    results = {
        name: train(feature_df, spec, is_stored=True)
        for name, spec in candidates.items()
    }
    metrics_df = union_with_label(
        {
            name: result.evaluate(result.rows.filter("split <> 'train'"))
            for name, result in results.items()
        },
        "candidate",
    )
    validation_rmse = dict(
        metrics_df.filter("split = 'validation'").select("candidate", "rmse").collect()
    )
    best_candidate = min(
        candidates, key=lambda name: validation_rmse.get(name, math.inf)
    )
    results[best_candidate].save(lake)
    return metrics_df.withColumn("chosen", col("candidate") == best_candidate)
