"""DataFrame and Spark job utilities shared by all layers."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import Any, TypeVar
from uuid import uuid4

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType

from kerbside.functions.sql import literal, quoted

MAX_PARALLEL_JOBS = 8
MAX_OPEN_FILES = 32

T = TypeVar("T")
R = TypeVar("R")


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a log entry, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def aggregate(rows: DataFrame, keys: Iterable[str], /, **measures: str) -> DataFrame:
    """Group by SQL expressions and compute named SQL aggregates."""
    agg_exprs = [expr(f"{sql} AS {quoted(name)}") for name, sql in measures.items()]
    return rows.groupBy(*map(expr, keys)).agg(*agg_exprs)


def unpivot(
    rows: DataFrame,
    id_cols: Sequence[str],
    label: str,
    entries: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Unpivot each row into one row per entry, with its name in ``label`` and its SQL values."""
    structs = [
        f"struct({literal(name)} AS {label}, {', '.join(f'{v} AS {k}' for k, v in values.items())})"
        for name, values in entries.items()
    ]
    return rows.selectExpr(*id_cols, f"inline(array({', '.join(structs)}))")


def with_missing_columns(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Add any missing columns from ``column_types`` as typed nulls."""
    existing_cols = set(rows.columns)
    return rows.withColumns(
        {
            n: lit(None).cast(t)
            for n, t in column_types.items()
            if n not in existing_cols
        }
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Like ``union_all``, but prepend a ``label`` column with each DataFrame's name."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label}", "*") for name, df in dfs.items()
    )


def union_with_type_widening(dfs: Sequence[DataFrame]) -> DataFrame:
    """Like ``union_all``, but widen numeric types and cast other conflicting types to string."""
    if len(dfs) == 1:
        return dfs[0]
    types_by_column = defaultdict(set)
    for df in dfs:
        for field in df.schema:
            types_by_column[field.name].add(field.dataType)
    conflicting_cols = {
        name
        for name, data_types in types_by_column.items()
        if len(data_types) > 1
        and not all(isinstance(data_type, NumericType) for data_type in data_types)
    }
    return union_all(
        df.withColumns(
            {
                name: col(name).cast("string")
                for name in conflicting_cols & {*df.columns}
            }
        )
        for df in dfs
    )


def observe_metrics(
    df: DataFrame, /, **metrics: str
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Collect SQL aggregates during the next action on the returned DataFrame.

    The returned callable gives the metric values after that action. Observe immediately before a
    write: only a job's final stage avoids double-counting retried tasks.
    """
    observation = Observation()
    metric_exprs = [expr(f"{sql} AS {quoted(name)}") for name, sql in metrics.items()]
    return df.observe(observation, *metric_exprs), lambda: observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a new session with a copy of the given session's configuration."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def without_write_sort(rows: DataFrame) -> DataFrame:
    """Skip the sort in a partitioned write where each task writes only a few partitions.

    By default Spark sorts each task's rows by partition, which spills on large splits. With
    concurrent writers, a task keeps one file open per partition and only falls back to sorting
    after ``MAX_OPEN_FILES``. The setting is session-scoped, so the result is bound to a cloned
    session; attach any observations to the returned DataFrame.
    """
    session = clone_session(rows.sparkSession)
    session.conf.set("spark.sql.maxConcurrentOutputFileWriters", MAX_OPEN_FILES)
    return bind_to_session(rows, session)


def bind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Rebind a DataFrame to another session so that it runs with that session's configuration."""
    view_name = f"rows_{uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a partition count that uses all cores, for small but compute-heavy data.

    Adaptive query execution sizes partitions by bytes and would coalesce such data into few tasks.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def run_in_parallel(
    spark: SparkSession, work: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run independent Spark jobs concurrently so that small jobs don't leave the cluster idle.

    Wait for all jobs to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
    return [future.result() for future in futures]
