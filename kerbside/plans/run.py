"""The main job: ingest every dataset, then refresh Gold and the products."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future
from typing import TypeVar

from kerbside.config.feeds import TRIPS
from kerbside.config.spec import DatasetSpec, sort_by_dependencies
from kerbside.frames import run_in_parallel
from kerbside.plans.gold import refresh_gold
from kerbside.plans.ingest import ingest
from kerbside.plans.products import refresh_products
from kerbside.storage.lake import Lake
from kerbside.storage.run_log import LoadCounters

R = TypeVar("R")


def run_load(
    lake: Lake, landing: str, specs: Iterable[DatasetSpec]
) -> dict[str, LoadCounters]:
    """Ingest new files from the landing area and refresh the downstream tables.

    The job keeps no state outside the lake. It can run whenever files arrive and is safe to rerun
    after any failure. Returns each dataset's counters.
    """
    counters = for_each_dataset(lake, specs, lambda spec: ingest(lake, spec, landing))
    refresh_derived(lake)
    return counters


def refresh_derived(lake: Lake) -> None:
    """Refresh Gold and the products from Silver, if the Silver trips table exists."""
    if lake.silver(TRIPS).exists:
        refresh_gold(lake)
        refresh_products(lake)


def for_each_dataset(
    lake: Lake, specs: Iterable[DatasetSpec], task: Callable[[DatasetSpec], R]
) -> dict[str, R]:
    """Run ``task`` for all datasets in parallel, starting each once its dependencies succeed."""
    sorted_specs = sort_by_dependencies(specs)
    futures: dict[str, Future] = {spec.name: Future() for spec in sorted_specs}

    def run_after_dependencies(spec: DatasetSpec) -> None:
        try:
            for name in spec.depends_on & futures.keys():
                futures[name].result()
            futures[spec.name].set_result(task(spec))
        except BaseException as error:
            futures[spec.name].set_exception(error)

    run_in_parallel(lake.spark, run_after_dependencies, sorted_specs)
    return {name: future.result() for name, future in futures.items()}
