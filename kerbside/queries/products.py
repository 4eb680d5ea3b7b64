"""Queries that build, refresh and read the data products."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import reports
from kerbside.analytics.audits import reconcile_products
from kerbside.archive.replay import (
    ReplayEnvironment,
    select_historical_batches,
    select_remaining_batches,
)
from kerbside.archive.views import ArchiveViews
from kerbside.config.feeds import TRIPS, WEATHER, ZONES
from kerbside.plans import products
from kerbside.plans.enrichment import (
    with_air_quality,
    with_pickup_hour,
    with_pickup_zone,
    with_weather,
)
from kerbside.plans.gold import refresh_gold
from kerbside.plans.products import DAILY_MOBILITY, DataProduct, refresh_products
from kerbside.plans.refresh import RefreshScope
from kerbside.plans.totals import aggregate_trips
from kerbside.storage.lake import Lake, create_scratch_lake


def _stored(product: DataProduct, lake: Lake) -> DataFrame:
    return product.table(lake).read().drop("created_at", "refresh_time")


def _build_product(product: DataProduct, totals_df: DataFrame) -> DataFrame:
    lake = create_scratch_lake(totals_df.sparkSession)
    product.refresh(lake, {}, lambda _: totals_df)
    return _stored(product, lake)


def product_daily_mobility(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the trip count and mean distance, fare and passenger count per day."""
    return _build_product(
        DAILY_MOBILITY, ArchiveViews(spark, folder).totals("pickup_hour")
    )


def product_zone_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return trip counts and averages per pickup zone."""
    views = ArchiveViews(spark, folder)
    totals_df = with_pickup_zone(views.totals("pu_location_id"), views.silver(ZONES))
    return _build_product(products.ZONE_STATISTICS, totals_df)


def product_borough_mobility(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return trip counts and averages per pickup borough."""
    views = ArchiveViews(spark, folder)
    totals_df = with_pickup_zone(views.totals("pu_location_id"), views.silver(ZONES))
    return _build_product(products.BOROUGH_MOBILITY, totals_df)


def product_weather_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return trip counts, trip averages and mean weather conditions per weather code."""
    views = ArchiveViews(spark, folder)
    totals_df = with_weather(views.totals("pickup_hour"), views.silver(WEATHER))
    return _build_product(products.WEATHER_IMPACT, totals_df)


def product_air_quality_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return trip counts and averages per air quality band."""
    views = ArchiveViews(spark, folder)
    totals_df = with_air_quality(views.totals("pickup_hour"), views.city_air())
    return _build_product(products.AIR_QUALITY_IMPACT, totals_df)


def product_daily_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally refresh the daily product and return it, flagging ``refreshed`` months."""
    replay = ReplayEnvironment(spark, folder)
    lake = replay.lake

    def compute_totals(refresh: RefreshScope) -> DataFrame:
        return aggregate_trips(
            with_pickup_hour(lake.silver(TRIPS).read(refresh.scope)), "pickup_hour"
        )

    for batch_filters in (
        select_historical_batches(ZONES, TRIPS),
        select_remaining_batches(TRIPS),
    ):
        replay.backfill(batch_filters)
        last_refresh = DAILY_MOBILITY.refresh(
            lake, {TRIPS: lake.silver(TRIPS)}, compute_totals
        )
    return _stored(DAILY_MOBILITY, lake).selectExpr(
        "*", f"{last_refresh.covers('day')} AS refreshed"
    )


def refresh_data_products(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh all five products with the latest batches and reconcile trip counts against Gold."""
    replay = ReplayEnvironment(spark, folder)
    for batch_filters in (select_historical_batches(), select_remaining_batches()):
        replay.backfill(batch_filters)
        refresh_gold(replay.lake)
        refresh_products(replay.lake)
    return reconcile_products(replay.lake)


def top_fare_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten days with the highest mean fare from the materialized daily product."""
    return reports.top_fare_days(product_daily_mobility(spark, folder))


def weather_impact_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank weather codes by trip count using the materialized weather product."""
    return reports.weather_impact_ranking(product_weather_impact(spark, folder))
