"""Standard reports on trips, weather and air quality, run individually or together."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import reports
from kerbside.analytics.runs import run_analytics
from kerbside.analytics.tuning import benchmark_settings
from kerbside.archive.replay import (
    ReplayEnvironment,
    select_all_batches,
    build_gold_lake,
)
from kerbside.archive.views import ArchiveViews
from kerbside.config.feeds import AIR_QUALITY, TRIPS, WEATHER, ZONES
from kerbside.functions.clock import time_literal
from kerbside.plans.enrichment import (
    with_air_quality,
    with_pickup_hour,
    with_pickup_zone,
    with_weather,
)
from kerbside.plans.totals import aggregate_trips


def analytics_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all ten reports from a single lake and return the row count of each."""
    return run_analytics(build_gold_lake(spark, folder)).select("report", "row_count")


def analytics_tuning_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark the reports with and without caching, AQE, pruning and broadcast joins."""
    return benchmark_settings(build_gold_lake(spark, folder)).drop("plan")


def monthly_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips per month and pickup zone."""
    views = ArchiveViews(spark, folder)
    totals_df = views.totals("pickup_hour", "pu_location_id")
    return reports.monthly_zone_demand(with_pickup_zone(totals_df, views.silver(ZONES)))


def distance_by_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean trip distance per weather code."""
    views = ArchiveViews(spark, folder)
    totals_df = with_weather(views.totals("pickup_hour"), views.silver(WEATHER))
    return reports.distance_by_weather(totals_df)


def demand_by_air_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean hourly trip count for each air quality band."""
    views = ArchiveViews(spark, folder)
    totals_df = with_air_quality(views.totals("pickup_hour"), views.city_air())
    return reports.demand_by_air_quality(totals_df)


def zone_weather_variation(spark: SparkSession, folder: str) -> DataFrame:
    """Rank pickup zones by how much their demand varies with the weather."""
    views = ArchiveViews(spark, folder)
    totals_df = with_pickup_zone(
        views.totals("pickup_hour", "pu_location_id"), views.silver(ZONES)
    )
    return reports.zone_weather_variation(
        with_weather(totals_df, views.silver(WEATHER))
    )


def zone_weather_variation_2024(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most weather-sensitive zones in 2024, using only that year's Silver trips."""
    replay = ReplayEnvironment(spark, folder)
    replay.backfill(select_all_batches(ZONES, TRIPS, WEATHER))
    trips_df, zones_df, weather_df = (
        replay.lake.silver(name).read() for name in (TRIPS, ZONES, WEATHER)
    )
    totals_df = aggregate_trips(
        with_pickup_hour(trips_df), "year", "pickup_hour", "pu_location_id"
    )
    totals_df = with_weather(with_pickup_zone(totals_df, zones_df), weather_df)
    return reports.most_weather_sensitive_zones(totals_df, year=2024)


def peak_hours_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Return the busiest hour of each weekday."""
    return reports.peak_hours_by_weekday(
        ArchiveViews(spark, folder).totals("pickup_hour")
    )


def monthly_demand_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly trip counts for Q1 2024 with the month-over-month change."""
    start, end = map(time_literal, reports.TREND_PERIOD)
    # Filter on the stored column so that predicate pushdown can skip whole row groups.
    period_filter = f"tpep_pickup_datetime >= {start} AND tpep_pickup_datetime < {end}"
    trips_df = ArchiveViews(spark, folder).silver(TRIPS).filter(period_filter)
    return reports.monthly_demand_trend(
        aggregate_trips(with_pickup_hour(trips_df), "pickup_hour")
    )


def zone_weather_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips per zone name and weather code, directly from Silver."""
    silver_dfs = map(ArchiveViews(spark, folder).silver, (TRIPS, ZONES, WEATHER))
    return reports.zone_weather_trip_counts(*silver_dfs)


def borough_trips_and_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trip count and mean fare per pickup borough, directly from Silver."""
    return reports.borough_trips_and_fares(
        *map(ArchiveViews(spark, folder).silver, (TRIPS, ZONES))
    )


def daily_trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean trip duration in seconds per pickup day, directly from Silver."""
    return reports.daily_trip_duration(
        *map(ArchiveViews(spark, folder).silver, (TRIPS, ZONES))
    )


def air_parameter_units(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct parameters and units in the current air quality readings."""
    return (
        ArchiveViews(spark, folder)
        .silver(AIR_QUALITY)
        .select("parameter_name", "units_of_measure")
        .distinct()
    )
