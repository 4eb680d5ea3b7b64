"""Enrich trips with their zones and the weather and city air quality at the pickup hour.

The ``with_`` lookups default to a left join against a table with one row per key, so they never
drop or duplicate rows. They work on both individual and aggregated trips. Reports that do not need
trip-level detail should aggregate first and enrich afterwards.
"""

from pyspark.sql import DataFrame

from kerbside.config.spec import INGESTION_ORDER_COLUMNS
from kerbside.frames import aggregate
from kerbside.functions.clock import truncate_to_hour
from kerbside.functions.sql import literal, to_string_literals
from kerbside.operators.lookup import lookup_join

# The city's state and counties, as spelled in the air quality feed.
CITY_STATE = "New York"
CITY_COUNTIES = ("New York", "Kings", "Queens", "Bronx", "Richmond")

IN_CITY = f"state_name = {literal(CITY_STATE)} AND county_name IN ({to_string_literals(CITY_COUNTIES)})"
WEATHER_COLUMNS = ("temp", "rhum", "prcp", "coco", "humidity")
AIR_COLUMNS = ("air_quality_measurement", "air_quality_aqi")
ZONE_COLUMNS = ("pickup_zone", "pickup_borough", "dropoff_zone", "dropoff_borough")
CONTEXT_COLUMNS = ("pickup_hour", *ZONE_COLUMNS, *WEATHER_COLUMNS, *AIR_COLUMNS)


def _optional_column_expr(df: DataFrame, name: str) -> str:
    """Return the column name, or a null double if the table's schema predates the column."""
    return name if name in df.columns else "double(NULL)"


def with_pickup_hour(trips_df: DataFrame) -> DataFrame:
    return trips_df.selectExpr(
        "*", f"{truncate_to_hour('tpep_pickup_datetime')} AS pickup_hour"
    )


def build_zone_lookup(zones_df: DataFrame, join_key: str, prefix: str) -> DataFrame:
    """Return the zone lookup with its columns aliased for a pickup or dropoff join."""
    return zones_df.selectExpr(
        f"location_id AS {join_key}",
        f"zone AS {prefix}_zone",
        f"borough AS {prefix}_borough",
    )


def with_pickup_zone(
    df: DataFrame, zones_df: DataFrame, how: str = "left"
) -> DataFrame:
    return lookup_join(
        df,
        build_zone_lookup(zones_df, "pu_location_id", "pickup"),
        ["pu_location_id"],
        how,
    )


def with_dropoff_zone(df: DataFrame, zones_df: DataFrame) -> DataFrame:
    return lookup_join(
        df, build_zone_lookup(zones_df, "do_location_id", "dropoff"), ["do_location_id"]
    )


def select_hourly_weather(weather_df: DataFrame) -> DataFrame:
    measures = [
        f"{_optional_column_expr(weather_df, name)} AS {name}"
        for name in WEATHER_COLUMNS
    ]
    return weather_df.selectExpr("observation_timestamp AS pickup_hour", *measures)


def with_weather(df: DataFrame, weather_df: DataFrame, how: str = "left") -> DataFrame:
    return lookup_join(df, select_hourly_weather(weather_df), ["pickup_hour"], how)


def aggregate_hourly_city_air(air_df: DataFrame) -> DataFrame:
    """Average the air quality readings from all of the city's monitors by hour."""
    return aggregate(
        air_df.filter(IN_CITY),
        [f"{truncate_to_hour('observation_timestamp')} AS air_quality_hour"],
        readings="count(*)",
        air_quality_measurement="avg(sample_measurement)",
        air_quality_aqi=f"avg({_optional_column_expr(air_df, 'aqi')})",
    )


def with_air_quality(df: DataFrame, city_air_df: DataFrame) -> DataFrame:
    hourly_df = city_air_df.selectExpr("air_quality_hour AS pickup_hour", *AIR_COLUMNS)
    return lookup_join(df, hourly_df, ["pickup_hour"])


def with_pickup_context(
    df: DataFrame, zones_df: DataFrame, weather_df: DataFrame, city_air_df: DataFrame
) -> DataFrame:
    """Join the pickup zone on ``pu_location_id``, and weather and air quality on ``pickup_hour``."""
    return with_air_quality(
        with_weather(with_pickup_zone(df, zones_df), weather_df), city_air_df
    )


def enrich_trips(
    trips_df: DataFrame,
    zones_df: DataFrame,
    weather_df: DataFrame,
    city_air_df: DataFrame,
) -> DataFrame:
    """Build Gold rows by joining Silver trips to zones, weather and hourly city air quality."""
    trips_df = trips_df.drop(*INGESTION_ORDER_COLUMNS)
    enriched_df = with_pickup_context(
        with_pickup_hour(trips_df), zones_df, weather_df, city_air_df
    )
    return with_dropoff_zone(enriched_df, zones_df).selectExpr(
        *trips_df.columns, *CONTEXT_COLUMNS
    )
