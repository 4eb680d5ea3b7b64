"""Running totals, group aggregates and joins for skewed data, where one key may hold most rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from kerbside.storage.scratch import materialize

ROW_KEY_TYPE = "struct<id long, content long>"

# Number of salt buckets per key, one for each bit of a long. Adaptive query execution splits a
# bucket further if it is still large.
_NUM_SALTS = 64


def build_row_key(id_column: str, *content_columns: Column | str) -> Column:
    """Build a join key that distinguishes rows even if their ids are null or duplicated."""
    # Match the type a stored key is read back with. Any other type would be cast in the join,
    # which would reshuffle rows that are already partitioned by the key.
    return struct(id_column, xxhash64(*content_columns)).cast(ROW_KEY_TYPE)


def with_running_totals(
    rows: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    /,
    **measures: Column,
) -> DataFrame:
    """Add the sum of each named measure over the preceding rows of the same group.

    A plain window would send a whole group to one task. Instead, rows are range-partitioned, each
    partition is summed independently, and its first group is offset by that group's total from
    earlier partitions. There is at most one offset row per partition, regardless of the number of
    groups, so the offsets can be broadcast.
    """
    partitioned_df = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumns(
            {
                "_range": spark_partition_id(),
                "_group": struct(lit(0).alias("_all"), *group_by),
            }
        )
    )
    group_window = Window.partitionBy("_group").orderBy("_range")
    local_window = Window.partitionBy("_range", "_group").orderBy(*order_by)

    def sum_preceding(measure: Column, window) -> Column:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return coalesce(F.sum(measure).over(frame), lit(0))

    offsets_df = (
        partitioned_df.groupBy("_range", "_group")
        .agg(*(F.sum(measure).alias(name) for name, measure in measures.items()))
        .withColumn("_nth", row_number().over(group_window))
        .withColumn(
            "_carried",
            struct(*(sum_preceding(col(n), group_window).alias(n) for n in measures)),
        )
        .filter("_nth > 1")
        .select("_range", "_group", "_carried")
    )
    running_totals = (
        (
            sum_preceding(measure, local_window)
            + coalesce(col("_carried")[name], lit(0))
        ).alias(name)
        for name, measure in measures.items()
    )
    joined_df = partitioned_df.join(broadcast(offsets_df), ["_range", "_group"], "left")
    return joined_df.select(*rows.columns, *running_totals)


def with_group_totals(
    rows: DataFrame, key: str, salt_by: str, having: str = "true", **aggregates: Column
) -> DataFrame:
    """Add named group-level aggregates to each row, keeping the groups that satisfy ``having``.

    Groups are pre-aggregated, and each result is replicated once per salt present in its group.
    Rows with a null key are dropped.
    """
    salted_df = _with_salt(rows, salt_by)
    totals_df = salted_df.groupBy(key).agg(
        expr("bit_or(shiftleft(1L, _salt)) AS _salts"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    used_salts = expr(
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> bit_get(_salts, salt) = 1)"
    )
    replicated_df = (
        totals_df.filter(having).withColumn("_salt", explode(used_salts)).drop("_salts")
    )
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with one row per key, replicating it only for the salts in use."""
    salted_df = _with_salt(rows, salt_by)
    replicated_df = salted_df.select(key, "_salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn("_salt", pmod(F.hash(salt_by), lit(_NUM_SALTS)))
