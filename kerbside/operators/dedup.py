"""Deterministic deduplication to one row per key.

Every reduction here runs map-side before the shuffle, so a key with a billion duplicates costs one
shuffled row per task. Rows that are already partitioned by columns their key determines are not
shuffled at all, provided those columns are passed as ``partitioned_by``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.config.spec import INGESTION_ORDER_COLUMNS, DatasetSpec
from kerbside.frames import aggregate
from kerbside.functions.keys import content_hash, null_marked
from kerbside.functions.sql import quoted


def with_surrogate_key(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add the surrogate key to typed rows, if the dataset declares one."""
    if not spec.generated_key:
        return rows
    key_expr = content_hash(spec.typed_like(rows.dtypes).types, spec.generated_key)
    return rows.selectExpr(f"{key_expr} AS {quoted(spec.key[0])}", "*")


def with_partition_columns(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add the partition columns derived from the event time to typed rows."""
    partition_exprs = [
        f"{part}({spec.event_time_sql}) AS {part}" for part in spec.derived_partitions
    ]
    return rows.selectExpr("*", *partition_exprs) if partition_exprs else rows


def key_struct_expr(spec: DatasetSpec) -> str:
    """Return a SQL struct that is equal for two typed rows if and only if they share a key.

    For a surrogate key, the struct holds the hash inputs, because comparing them is much cheaper
    than formatting and hashing them. Spark groups by a single struct faster than by its fields.
    """
    key_columns = spec.key if spec.key and not spec.generated_key else spec.types
    null_marked_exprs = {
        n: f"{null_marked(quoted(n))} AS {quoted(n)}"
        for n in _get_null_ambiguous_columns(spec)
    }
    return f"struct({', '.join(null_marked_exprs.get(name, quoted(name)) for name in key_columns)})"


def _get_null_ambiguous_columns(spec: DatasetSpec) -> list[str]:
    """Return the columns in which the surrogate key cannot distinguish null from its sentinel."""
    is_joined = spec.generated_key == "joined"
    string_types = ("string", "") if spec.format == "csv" else ("string",)
    return [
        column.name
        for column in spec.columns
        if is_joined and column.type in string_types
    ]


def aggregate_by_key(
    rows: DataFrame,
    spec: DatasetSpec,
    partitioned_by: Sequence[str] = (),
    **measures: str,
) -> DataFrame:
    """Compute SQL aggregates of typed rows per key, without generating the surrogate key."""
    ambiguous_columns = _get_null_ambiguous_columns(spec)
    null_flags = {
        f"_no_{name}": f"bool_or({quoted(name)} IS NULL)" for name in ambiguous_columns
    }
    grouped_df = aggregate(
        rows,
        [f"{key_struct_expr(spec)} AS _key", *partitioned_by],
        **null_flags,
        **measures,
    )
    restored_columns = {
        name: expr(f"if(_no_{name}, NULL, {quoted(name)})")
        for name in ambiguous_columns
    }
    return (
        grouped_df.select("_key.*", *null_flags, *measures)
        .withColumns(restored_columns)
        .drop(*null_flags)
    )


def deduplicate_by_key(
    rows: DataFrame,
    spec: DatasetSpec,
    partitioned_by: Sequence[str] = (),
    first_by: Sequence[str] = (),
) -> DataFrame:
    """Keep the last ingested row per key, or the first if the dataset keeps existing rows.

    The SQL sort expressions in ``first_by`` take precedence over ingestion order. Spark plans the
    row number filter as a window group limit, which also runs before the shuffle.
    """
    direction = "DESC" if spec.on_match == "update" else "ASC"
    window_keys = ", ".join(map(quoted, (*(spec.key or spec.types), *partitioned_by)))
    ingestion_order = (
        f"{name} {direction}" for name in (*INGESTION_ORDER_COLUMNS, "source_file")
    )
    order_by = ", ".join((*first_by, *ingestion_order))
    rank_expr = (
        f"row_number() OVER (PARTITION BY {window_keys} ORDER BY {order_by}) AS _rank"
    )
    return rows.selectExpr("*", rank_expr).filter("_rank = 1").drop("_rank")


def deduplicate_with_partitions(
    valid_df: DataFrame, spec: DatasetSpec, partitioned_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key, with ``batch_no`` and partition columns but no surrogate key yet."""
    if spec.generated_key:
        return with_partition_columns(
            aggregate_by_key(valid_df, spec, partitioned_by, batch_no="min(batch_no)"),
            spec,
        )
    return with_partition_columns(
        deduplicate_by_key(valid_df, spec, partitioned_by), spec
    )


def build_silver_snapshot(valid_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return the contents of the Silver table after merging all valid rows.

    The surrogate key is computed last so that Spark can prune it from queries that don't read it.
    """
    return with_surrogate_key(deduplicate_with_partitions(valid_df, spec), spec)
