"""Row selection: deterministic sampling and filtering by recency."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from kerbside.functions.sql import quoted


def uniform_hash_expr(seed: int, *exprs: str) -> str:
    """Return SQL that hashes the seed and expressions to a uniform value in [0, 1)."""
    return f"(shiftrightunsigned(xxhash64({seed}, {', '.join(exprs)}), 11) / {2**53}D)"


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Deterministically sample each row with probability ``fraction``, without a shuffle.

    ``DataFrame.sample`` returns different rows when the input partitioning changes. This sample
    depends only on the seed and row values, so it is independent of the cluster and file layout.
    Identical rows are included or excluded together.
    """
    # The generator stops the hash from being inlined into the filter, where Spark would infer one
    # constraint for every combination of aliased columns.
    sample_expr = (
        f"explode(array({uniform_hash_expr(seed, *map(quoted, df.columns))})) AS _draw"
    )
    return df.selectExpr("*", sample_expr).filter(col("_draw") < fraction).drop("_draw")


def filter_recent_rows(
    df: DataFrame, column: str, lookback: timedelta = timedelta(0)
) -> DataFrame:
    """Return the rows whose timestamp or date is within ``lookback`` of the column's maximum."""
    latest = df.select(F.max(column)).scalar()
    return df.filter(col(column) >= (latest - lit(lookback) if lookback else latest))
