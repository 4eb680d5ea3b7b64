"""Helper for running a test module's queries concurrently."""

from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from kerbside.queries.catalogue import discover_queries


@contextmanager
def started(
    spark: SparkSession, names: Iterable[str], folder: str
) -> Iterator[dict[str, Future]]:
    """Submit queries to a thread pool and yield their futures, keyed by query name.

    Queries run concurrently because a single query on small tables leaves cores idle.
    """

    @inheritable_thread_target(spark)
    def run_query(name: str) -> pa.Table:
        return discover_queries()[name](spark, folder).toArrow()

    pool = ThreadPoolExecutor(5)
    try:
        yield {name: pool.submit(run_query, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)
