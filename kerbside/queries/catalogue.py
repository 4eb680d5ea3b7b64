"""Registry of the available queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbside.queries import (
    declared,
    demand,
    excerpts,
    files,
    gold,
    ingestion,
    merging,
    monitoring,
    products,
    repairs,
    reports,
    runs,
    streams,
)

_MODULES = (
    files,
    ingestion,
    declared,
    merging,
    gold,
    products,
    runs,
    repairs,
    reports,
    monitoring,
    demand,
    streams,
    excerpts,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions whose first parameters are ``spark, folder``."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
