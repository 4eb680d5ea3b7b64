"""Many-to-one joins against a lookup table that has one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from kerbside.frames import aggregate
from kerbside.functions.sql import quoted
from kerbside.storage import files
from kerbside.storage.scratch import materialize

# Maximum total file size at which a lookup table is broadcast.
BROADCAST_LIMIT_SETTING = "spark.kerbside.lookup.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024
# Files may be highly compressed, so the row count is also checked unless the files are tiny.
MAX_BROADCAST_ROWS = 2_000_000
UNCOUNTED_BYTES = 1024 * 1024

# Target number of rows per salt bucket when the lookup table is too large to broadcast.
ROWS_PER_SALT = 1_000_000
# Only the most frequent keys are salted, which bounds the size of the hot key broadcast.
MAX_SALTED_KEYS = 10_000


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a lookup table; ``how`` is ``left`` or ``inner``.

    A lookup known to be small is broadcast, which avoids shuffling ``rows`` and is unaffected by
    key skew. A lookup derived from a large input, such as hourly averages of all readings, is
    materialized first to measure its actual size. If it is still too large, both sides are
    shuffled and the hot keys are salted.
    """
    if not can_broadcast(lookup_df):
        lookup_df = materialize(lookup_df.hint("rebalance"))
        if not can_broadcast(lookup_df):
            return salted_join(rows, lookup_df, join_keys, how)
    return rows.join(broadcast(lookup_df), list(join_keys), how)


def can_broadcast(lookup_df: DataFrame) -> bool:
    """Return whether a lookup table's file size and row count are within the broadcast limits."""
    limit = lookup_df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    size = files.get_input_size(lookup_df)
    return size <= int(limit) and (
        size <= UNCOUNTED_BYTES or lookup_df.count() <= MAX_BROADCAST_ROWS
    )


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Run a sort-merge join, salting each hot key in proportion to its row count."""
    aliases = {quoted(key): f"_hot_{i}" for i, key in enumerate(join_keys)}
    salt_counts_df = aggregate(
        rows,
        [f"{key} AS {alias}" for key, alias in aliases.items()],
        _salts=f"int(ceil(count(*) / {ROWS_PER_SALT}))",
    )
    hot_keys_df = materialize(
        salt_counts_df.filter("_salts > 1")
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        joined_df = df.join(broadcast(hot_keys_df), join_condition, "left")
        return joined_df.selectExpr(*map(quoted, df.columns), f"{salt_expr} AS _salt")

    # Salting by partition ID spreads even identical rows and is deterministic across task retries.
    salted_df = add_salt(rows, "pmod(spark_partition_id(), coalesce(_salts, 1))")
    replicated_df = add_salt(lookup_df, "explode(sequence(0, coalesce(_salts, 1) - 1))")
    return salted_df.join(replicated_df.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )
