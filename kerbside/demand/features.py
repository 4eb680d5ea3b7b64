"""Feature preprocessing: fit on the training split and assemble feature vectors.

A vector holds the numeric features, imputed with the training median, followed by a one-hot
encoding of each categorical feature. Each encoding has one slot per training label and a final
slot for unseen or null values.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    OneHotEncoderModel,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt

from kerbside.config.model import ModelSpec
from kerbside.frames import aggregate, unpivot
from kerbside.functions.sql import quoted

# The approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 5_000


def _numeric_feature_expr(feature: str) -> str:
    return f"nanvl(double({quoted(feature)}), NULL)"


def compute_feature_medians(train_df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Return the present and missing row counts and approximate median of each numeric feature."""
    agg_exprs = {
        name: f"struct(count({_numeric_feature_expr(name)}) AS n,"
        f" percentile_approx({_numeric_feature_expr(name)}, 0.5, {MEDIAN_ACCURACY}) AS median)"
        for name in spec.numeric_features
    }
    stat_exprs = {
        name: {
            "present_rows": f"{quoted(name)}.n",
            "missing_rows": f"_rows - {quoted(name)}.n",
            "median": f"{quoted(name)}.median",
        }
        for name in spec.numeric_features
    }
    return unpivot(
        aggregate(train_df, [], _rows="count(*)", **agg_exprs),
        [],
        "feature",
        stat_exprs,
    )


def build_category_index(train_df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Index the labels of each categorical feature in slot order, most frequent first."""
    labels_df = train_df.unpivot(
        [], list(spec.categorical_features), "feature", "label"
    )
    counts_df = aggregate(
        labels_df.dropna(), ["feature", "label"], frequency="count(*)"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY feature ORDER BY frequency DESC, label)"
    )
    return counts_df.selectExpr("*", f"{rank_expr} - 1 AS label_index")


def fit_feature_pipeline(train_df: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Fit the pipeline that adds the ``features`` vector. It never drops or fails on a row."""
    medians = (
        compute_feature_medians(train_df, spec).collect()
        if spec.numeric_features
        else []
    )
    # Spark's Imputer fails on an all-null feature, such as a sensor that was added later.
    imputed_exprs = {
        f"_{row.feature}_filled": f"coalesce({_numeric_feature_expr(row.feature)}, double('{row.median or 0}'))"
        for row in medians
    }
    # The prefix allows '' as a label; the encoder would reject it as a slot name.
    label_exprs = {
        f"_{n}_label": f"concat('=', {quoted(n)})" for n in spec.categorical_features
    }
    index_cols = [f"_{name}_index" for name in spec.categorical_features]
    one_hot_cols = [f"_{name}_block" for name in spec.categorical_features]
    projection = ", ".join(
        f"{expr} AS {quoted(name)}"
        for name, expr in (imputed_exprs | label_exprs).items()
    )
    stages = [SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__")]
    if label_exprs:
        stages += [
            StringIndexer(
                inputCols=list(label_exprs), outputCols=index_cols, handleInvalid="keep"
            ),
            OneHotEncoder(
                inputCols=index_cols, outputCols=one_hot_cols, dropLast=False
            ),
        ]
    stages.append(
        VectorAssembler(inputCols=[*imputed_exprs, *one_hot_cols], outputCol="features")
    )
    return Pipeline(stages=stages).fit(train_df)


def get_slot_feature_names(model: PipelineModel, spec: ModelSpec) -> list[str]:
    """Return the source feature name for each slot of a fitted model's feature vector."""
    encoders = [
        stage for stage in model.stages if isinstance(stage, OneHotEncoderModel)
    ]
    sizes = [size for encoder in encoders for size in encoder.categorySizes]
    feature_sizes = zip(spec.categorical_features, sizes, strict=True)
    return [
        *spec.numeric_features,
        *(name for name, size in feature_sizes for _ in range(size)),
    ]


def unpack_feature_vectors(
    features_df: DataFrame, spec: ModelSpec, *keep_cols: str
) -> DataFrame:
    """Expand the ``features`` vector into columns to inspect the actual model input.

    The result has ``keep_cols``, one column per numeric feature, a ``<feature>_slot`` column with
    the active vector index of each one-hot encoding, and ``vector_size``.
    """
    first_one_hot_slot = len(spec.numeric_features)
    unwrapped_df = features_df.select(*keep_cols, unwrap_udt("features").alias("v"))
    # Sparse vectors store their indices; dense vectors have a value at every index.
    indices_expr = "coalesce(v.indices, sequence(0, size(v.values) - 1))"
    entries_df = unwrapped_df.selectExpr(
        *keep_cols,
        "coalesce(v.size, size(v.values)) AS vector_size",
        f"map_from_arrays({indices_expr}, v.values) AS entries",
    ).selectExpr(
        "*",
        f"map_keys(map_filter(entries, (i, x) -> i >= {first_one_hot_slot} AND x = 1)) AS ones",
    )
    return entries_df.selectExpr(
        *keep_cols,
        *(
            f"coalesce(entries[{i}], 0) AS {quoted(n)}"
            for i, n in enumerate(spec.numeric_features)
        ),
        *(
            f"ones[{i}] AS {quoted(n + '_slot')}"
            for i, n in enumerate(spec.categorical_features)
        ),
        "vector_size",
    )
