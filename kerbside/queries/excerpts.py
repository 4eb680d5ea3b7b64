"""Queries for subsets of the feeds: a sample of the trips, and the latest readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbside.archive.views import ArchiveViews
from kerbside.config.feeds import AIR_QUALITY, TRIPS, WEATHER
from kerbside.operators.dedup import build_silver_snapshot
from kerbside.operators.selection import filter_recent_rows, sample_rows
from kerbside.plans.enrichment import WEATHER_COLUMNS

SAMPLE_SHARE, SAMPLE_SEED = 0.1, 42


def sample_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic 10% sample of the raw trips."""
    views = ArchiveViews(spark, folder)
    trips_df = views.raw(TRIPS).select(*views.specs[TRIPS].types, "batch_no")
    return sample_rows(trips_df, SAMPLE_SHARE, SAMPLE_SEED)


def weather_last_24_hours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the weather readings for the 24 hours ending with the latest one."""
    weather_df = (
        ArchiveViews(spark, folder)
        .silver(WEATHER)
        .select("observation_timestamp", *WEATHER_COLUMNS)
    )
    return filter_recent_rows(weather_df, "observation_timestamp", timedelta(hours=23))


def air_quality_latest_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return all air quality readings for the most recent local date."""
    views = ArchiveViews(spark, folder)
    spec = views.specs[AIR_QUALITY]
    # Safe to filter before deduplicating: the date is part of the key, so no correction changes it.
    latest_df = build_silver_snapshot(
        filter_recent_rows(views.valid(AIR_QUALITY), "date_local"), spec
    )
    return latest_df.select(*spec.key, "sample_measurement", "aqi")
