"""Queries that build and refresh the Gold table."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics.audits import count_relabeled_trips, enrichment_coverage
from kerbside.archive.replay import (
    ReplayEnvironment,
    select_all_batches,
    select_historical_batches,
    build_gold_lake,
    select_remaining_batches,
)
from kerbside.archive.views import ArchiveViews
from kerbside.config.feeds import AIR_QUALITY, TRIPS, WEATHER, ZONES
from kerbside.plans.enrichment import CONTEXT_COLUMNS
from kerbside.plans.gold import refresh_gold


def gold_integrated_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Build Silver and Gold and return all trips enriched with zones, weather and air quality."""
    return build_gold_lake(spark, folder).gold().read()


def gold_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh Gold with the latest batches and return its trips, flagging ``refreshed`` months."""
    replay = ReplayEnvironment(spark, folder)
    replay.backfill(select_historical_batches())
    refresh_gold(replay.lake)
    replay.backfill(select_remaining_batches())
    refreshed_expr = f"{refresh_gold(replay.lake).covers('pickup_hour')} AS refreshed"
    gold_df = replay.lake.gold().read()
    return gold_df.selectExpr(
        "record_id", "year", "month", *CONTEXT_COLUMNS, refreshed_expr
    )


def gold_zone_change_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build Gold with the initial zone lookup, apply zone updates, and count relabeled trips."""
    replay = ReplayEnvironment(spark, folder)
    # Validate against the full zone lookup, since trips in zones added later are also valid.
    all_zones = ArchiveViews(spark, folder).known(TRIPS)
    replay.backfill(
        {**select_all_batches(TRIPS, WEATHER, AIR_QUALITY), ZONES: "batch_no <= 1"},
        known=all_zones,
    )
    refresh_gold(replay.lake)
    gold_before = replay.lake.gold()
    replay.backfill({ZONES: "batch_no > 1"})
    refresh_gold(replay.lake)
    return count_relabeled_trips(gold_before.read(), replay.lake.gold().read())


def gold_enrichment_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the Gold trips with missing zone, weather or air quality data per month."""
    return enrichment_coverage(ArchiveViews(spark, folder).gold())


def hourly_city_air_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hourly citywide air quality that is joined to trips in Gold."""
    return ArchiveViews(spark, folder).city_air()
