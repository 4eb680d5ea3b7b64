"""Reduce rows by key and cluster them for writing, in a single shuffle where the key allows it."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from kerbside.config.spec import MONTH_COLUMNS, DatasetSpec
from kerbside.frames import aggregate, bind_to_session, clone_session, create_local_df
from kerbside.functions.clock import hours_since_epoch
from kerbside.operators.blocks import repartition_in_blocks
from kerbside.storage.table import Partition, Table, cluster_by_columns

# A span is a range of consecutive hours processed by one task, which holds its rows in memory.
MAX_SPAN_ROWS = 300_000
# Fewer rows than this do not justify a separate task and output file.
_MIN_SPAN_ROWS = 20_000
# Row count at which a smaller shuffle outweighs the cost of starting Python workers.
MIN_ROWS_FOR_BLOCKS = 500_000
# Sentinel span id for an hour with too many rows to fit in one span.
_OVERSIZED_SPAN = -1
# On-disk size of a span of highly compressible rows, and the maximum number of files it covers.
_SPAN_BYTES = 2 * 1024 * 1024
_FILES_PER_SPAN = 32

# Returns at most one row per key. Also groups by the given columns, which the key determines.
Reduction = Callable[[DataFrame, Sequence[str]], DataFrame]


def reduced_for_writing(
    rows: DataFrame, spec: DatasetSpec, reduce: Reduction
) -> DataFrame:
    """Reduce typed rows by key and co-locate the rows that belong in the same output file.

    If the key determines the event time, rows are counted by hour and repartitioned into spans of
    bounded size, using compressed blocks for large inputs. All rows of a key fall in one span, so
    each span is reduced and written without another shuffle. An oversized hour may contain a
    heavily duplicated key. Its rows, like those of other datasets, are reduced map-side first,
    shuffled by key, and shuffled again for writing.
    """
    if not spec.key_fixes_time or spec.partition_by[:2] != MONTH_COLUMNS:
        return _cluster_for_write(reduce(rows, ()), spec)
    spark = rows.sparkSession
    with_hour_df = rows.selectExpr(
        "*", f"coalesce({hours_since_epoch(spec.event_time_sql)}, 0) AS _hour"
    )
    hourly_counts = dict(aggregate(with_hour_df, ["_hour"], n="count(*)").collect())
    span_by_hour = _spans(hourly_counts, spark.sparkContext.defaultParallelism)
    lookup_df = broadcast(
        create_local_df(spark, span_by_hour.items(), "_hour bigint, _span int")
    )
    with_span_df = (
        with_hour_df.join(lookup_df, "_hour", "left").drop("_hour").fillna({"_span": 0})
    )
    num_partitions = max([0, *span_by_hour.values()]) + 1
    regular_df = with_span_df.filter(f"_span <> {_OVERSIZED_SPAN}")
    if sum(hourly_counts.values()) >= MIN_ROWS_FOR_BLOCKS:
        repartitioned_df = repartition_in_blocks(regular_df, num_partitions, "_span")
    else:
        repartitioned_df = regular_df.repartitionById(num_partitions, "_span")
    reduced_df = reduce(repartitioned_df, ("_span",)).drop("_span", "source_file")
    if _OVERSIZED_SPAN not in span_by_hour.values():
        return reduced_df
    oversized_df = with_span_df.filter(f"_span = {_OVERSIZED_SPAN}").drop("_span")
    return reduced_df.unionByName(_cluster_for_write(reduce(oversized_df, ()), spec))


def read_for_rewrite(
    table: Table, partition_filter: Callable[[Partition], bool]
) -> DataFrame:
    """Read matching partitions in splits small enough to sort for writing without spilling."""
    # File splits follow the config of the session that opened them, even if another uses the rows.
    session = clone_session(table.spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", _SPAN_BYTES)
    session.conf.set("spark.sql.files.openCostInBytes", _SPAN_BYTES // _FILES_PER_SPAN)
    rows = Table(session, table.path, version=table.version).read_partitions(
        partition_filter
    )
    return bind_to_session(rows, table.spark)


def _spans(hourly_counts: Mapping[int, int], num_cores: int) -> dict[int, int]:
    """Assign each hour a span id based on row counts, spreading small loads across the cores."""
    row_limit = min(
        MAX_SPAN_ROWS, max(_MIN_SPAN_ROWS, sum(hourly_counts.values()) // num_cores)
    )
    span_by_hour, span_id, span_rows = {}, 0, 0
    for hour, count in sorted(hourly_counts.items()):
        if count > MAX_SPAN_ROWS:
            span_by_hour[hour] = _OVERSIZED_SPAN
            continue
        if span_rows and span_rows + count > row_limit:
            span_id, span_rows = span_id + 1, 0
        span_by_hour[hour], span_rows = span_id, span_rows + count
    return span_by_hour


def _cluster_for_write(rows: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Cluster rows by the partition columns, and by week within each partition."""
    rows = rows.drop("source_file")
    if not spec.partition_by:
        return rows
    with_week_df = rows.selectExpr(
        "*", f"unix_date(CAST({spec.event_time_sql} AS date)) DIV 7 AS _week"
    )
    return cluster_by_columns(with_week_df, *spec.partition_by, "_week").drop("_week")
