"""Run the standard jobs with custom specs: new datasets, types, locations and partitioning."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics.audits import reconcile_datasets, diff_partition_keys
from kerbside.archive.replay import (
    ReplayEnvironment,
    select_all_batches,
    select_historical_batches,
    select_remaining_batches,
)
from kerbside.config.documents import DEFAULT_CONFIG_DIR, read_config_file
from kerbside.config.feeds import AIR_QUALITY, TRIPS
from kerbside.config.spec import load_datasets
from kerbside.frames import union_all
from kerbside.plans.gold import refresh_gold
from kerbside.plans.ingest import read_silver
from kerbside.storage import files

EXAMPLES = DEFAULT_CONFIG_DIR / "examples"


def ingest_declared_types(spark: SparkSession, folder: str) -> DataFrame:
    """Load trips with decimal amounts, a boolean flag and narrow numeric types; return Silver."""
    replay = ReplayEnvironment(spark, folder, load_datasets(EXAMPLES / "exact_trips"))
    replay.deliver(select_all_batches(TRIPS))
    replay.ingest(TRIPS)
    return read_silver(replay.lake, replay.specs[TRIPS])


def onboard_new_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Load customers, orders and order lines using only configuration; reconcile the row counts."""
    replay = ReplayEnvironment(spark, folder, load_datasets(EXAMPLES / "sales"))
    replay.deliver(select_all_batches(*replay.specs))
    replay.ingest(*replay.specs)
    return reconcile_datasets(replay.lake, replay.specs.values())


def reference_any_stored_table(spark: SparkSession, folder: str) -> DataFrame:
    """Validate forecast requests against Gold and the archive's zone lookup; return each result."""
    [spec] = load_datasets(EXAMPLES / "requests").values()
    archive_path = files.qualify_path(spark, folder)
    rules = (
        replace(rule, location=rule.location.format(archive=archive_path))
        for rule in spec.rules
    )
    replay = ReplayEnvironment(
        spark, folder, load_datasets() | {spec.name: replace(spec, rules=tuple(rules))}
    )
    replay.backfill(select_all_batches())
    refresh_gold(replay.lake)
    replay.deliver(select_all_batches(spec.name))
    replay.ingest(spec.name)
    request_dfs = (
        replay.lake.silver(spec.name).read(),
        replay.lake.rejected(spec.name).read(),
    )
    return union_all(request_dfs).selectExpr(
        "request_id",
        "pickup_zone",
        "pickup_borough",
        "reject_reasons IS NULL AS accepted",
        "replace(coalesce(reject_reasons, ''), 'unknown_') AS unknown_columns",
    )


def upsert_configured_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Partition air quality by state and qualifier; return each partition's diff after upserts."""
    partition_columns = tuple(
        read_config_file(EXAMPLES / "air_by_state.toml")["partition_by"]
    )
    spec = replace(load_datasets()[AIR_QUALITY], partition_by=partition_columns)
    replay = ReplayEnvironment(spark, folder, {AIR_QUALITY: spec})
    replay.backfill(select_historical_batches(AIR_QUALITY))
    before_df = replay.lake.silver(AIR_QUALITY).read()
    replay.backfill(select_remaining_batches(AIR_QUALITY))
    return diff_partition_keys(before_df, replay.lake.silver(AIR_QUALITY).read(), spec)
