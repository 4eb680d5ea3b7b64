"""Queries that show the effect of merging the latest batches into existing tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.archive.replay import (
    LAST_HISTORICAL_BATCH,
    ReplayEnvironment,
    select_all_batches,
    select_historical_batches,
    select_remaining_batches,
)
from kerbside.archive.views import ArchiveViews
from kerbside.config.feeds import AIR_QUALITY, FEEDS, TRIPS, WEATHER, ZONES
from kerbside.config.spec import MONTH_COLUMNS
from kerbside.frames import aggregate, union_all
from kerbside.functions.clock import time_literal
from kerbside.operators.accounting import measure_lateness
from kerbside.operators.merge import classify_changes
from kerbside.plans.preview import preview_refreshes, get_affected_months


def trips_insert_only_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest trips into Silver and return the inserted rows."""
    replay = ReplayEnvironment(spark, folder)
    replay.backfill(select_historical_batches(ZONES, TRIPS))
    previous_version = replay.lake.silver(TRIPS).version
    replay.backfill(select_remaining_batches(TRIPS))
    inserted_df = replay.lake.silver(TRIPS).written_since(previous_version)
    return inserted_df.select(*replay.specs[TRIPS].silver_types)


def air_quality_upsert_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest air quality rows and label each key as inserted, updated or unchanged."""
    replay = ReplayEnvironment(spark, folder)
    spec = replay.specs[AIR_QUALITY]
    replay.backfill(select_historical_batches(AIR_QUALITY))
    silver_before = replay.lake.silver(AIR_QUALITY)
    replay.backfill(select_remaining_batches(AIR_QUALITY))
    silver_after = replay.lake.silver(AIR_QUALITY)
    changed_months = silver_after.changed_since(silver_before.version)
    incoming_df = silver_after.read(changed_months).filter(
        select_remaining_batches(AIR_QUALITY)[AIR_QUALITY]
    )
    return classify_changes(
        silver_before.read(changed_months), incoming_df, spec
    ).selectExpr(
        *spec.key,
        "change_type",
        "old.sample_measurement AS old_measurement",
        "sample_measurement AS new_measurement",
        "aqi AS new_aqi",
    )


def affected_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months affected by the latest batches, with key counts, for each dataset."""
    views = ArchiveViews(spark, folder)
    is_new = (col("batch_no") > LAST_HISTORICAL_BATCH).cast("int")
    valid_dfs = {
        name: views.valid(name).withColumn("batch_no", is_new)
        for name in (TRIPS, WEATHER, AIR_QUALITY)
    }
    return (
        get_affected_months(valid_dfs, views.specs)
        .filter("batch_no = 1")
        .drop("batch_no")
    )


def refresh_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Preview each batch's Gold refresh scope and whether it would refresh the daily product."""
    views = ArchiveViews(spark, folder)
    batches_df = union_all(
        views.archive.table(name).select("batch_no") for name in FEEDS
    ).distinct()
    affected_months_df = get_affected_months(
        {name: views.valid(name) for name in FEEDS}, views.specs
    )
    return preview_refreshes(batches_df, affected_months_df)


def late_trips_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Count late-arriving trips per batch, relative to the latest pickup time already stored.

    This shows why jobs refresh the months of inserted rows instead of using a high-water mark.
    """
    views = ArchiveViews(spark, folder)
    return measure_lateness(views.silver(TRIPS), views.specs[TRIPS]).selectExpr(
        "batch_no",
        "new_rows AS new_trips",
        "earliest AS first_pickup",
        "latest AS last_pickup",
        "high_water_mark",
        "late_rows AS late_trips",
        "missed_months",
    )


def replace_month_partitions(
    spark: SparkSession, folder: str, keep_from: datetime = datetime(2023, 12, 15)
) -> DataFrame:
    """Delete trips older than ``keep_from`` and return monthly row counts before and after.

    Month partitions through the end of that year are overwritten, and empty ones are dropped.
    """
    replay = ReplayEnvironment(spark, folder)
    replay.backfill(select_all_batches(ZONES, TRIPS))
    trips_table = replay.lake.silver(TRIPS)
    before_df = aggregate(trips_table.read(), MONTH_COLUMNS, rows_before="count(*)")
    months = {month for month in trips_table.months if month.year <= keep_from.year}
    retained_df = trips_table.read(months).filter(
        f"tpep_pickup_datetime >= {time_literal(keep_from)}"
    )
    trips_table.replace_months(retained_df, months)
    after_df = aggregate(trips_table.read(), MONTH_COLUMNS, rows_after="count(*)")
    return before_df.join(after_df, list(MONTH_COLUMNS), "left").selectExpr(
        *MONTH_COLUMNS,
        f"year <= {keep_from.year} AS replaced",
        "rows_before",
        "coalesce(rows_after, 0) AS rows_after",
    )
