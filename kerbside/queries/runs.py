"""End-to-end scenarios for the main job: full load, incremental loads and failure recovery."""

from contextlib import suppress
from dataclasses import dataclass
from typing import NoReturn

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics.audits import reconcile_trips, count_table_rows
from kerbside.archive.replay import (
    ReplayEnvironment,
    select_all_batches,
    select_historical_batches,
    select_remaining_batches,
)
from kerbside.config.feeds import TRIPS
from kerbside.plans.run import run_load
from kerbside.storage.lake import GOLD_NAME, Lake
from kerbside.storage.run_log import read_run_log
from kerbside.storage.table import Table


def full_load_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the main job on an empty lake and return the row count of each table."""
    replay = ReplayEnvironment(spark, folder)
    replay.deliver(select_all_batches())
    replay.run_load()
    return count_table_rows(replay.lake, replay.specs)


def incremental_load_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run a historical load, an incremental load and a no-op load, and return the run log."""
    replay = ReplayEnvironment(spark, folder)
    for batch_filters in (select_historical_batches(), select_remaining_batches(), {}):
        replay.deliver(batch_filters)
        replay.run_load()
    return read_run_log(replay.lake).selectExpr(
        "row_number() OVER (PARTITION BY dataset_name ORDER BY ingestion_timestamp) AS run_no",
        "dataset_name",
        "status",
        "schema_version",
        "processed_records",
        "inserted_records",
        "duplicate_records",
        "rejected_records",
        "validation_failures",
    )


class SimulatedOutageError(OSError):
    """Raised to simulate a write failure when testing job recovery."""


class _UnwritableTable(Table):
    def _refuse(self, *args: object, **kwargs: object) -> NoReturn:
        raise SimulatedOutageError(f"recovery drill: {self.path} takes no writes")

    append = overwrite = replace_months = _refuse


@dataclass(frozen=True)
class FaultInjectingLake(Lake):
    """A view of a lake in which all writes to one table, identified by layer and name, fail."""

    unwritable: tuple[str, str]

    def table(self, layer: str, name: str, **table_options) -> Table:
        table_cls = _UnwritableTable if (layer, name) == self.unwritable else Table
        return table_cls(self.spark, self.location(layer, name), **table_options)


def restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Stop the main job before Silver, then before Gold, then let it finish.

    Returns the trips that each layer holds per month, which are those of an undisturbed run.
    """
    replay = ReplayEnvironment(spark, folder)
    lake = replay.lake
    replay.deliver(select_historical_batches())
    replay.run_load()
    replay.deliver(select_remaining_batches())
    for failing_table in (("silver", TRIPS), ("gold", GOLD_NAME)):
        with suppress(SimulatedOutageError):
            run_load(
                FaultInjectingLake(spark, lake.root, failing_table),
                replay.landing,
                replay.specs.values(),
            )
    replay.run_load()
    return reconcile_trips(lake)
