"""Feature table for the demand model: one row per pickup hour and location that has trips."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from kerbside.config.feeds import AIR_QUALITY, TRIPS, WEATHER, ZONES
from kerbside.config.model import ModelSpec
from kerbside.config.spec import DatasetSpec
from kerbside.frames import aggregate
from kerbside.functions.clock import time_literal
from kerbside.operators.dedup import deduplicate_by_key
from kerbside.operators.validation import cast_columns
from kerbside.plans.enrichment import (
    IN_CITY,
    aggregate_hourly_city_air,
    with_pickup_context,
    with_pickup_hour,
)
from kerbside.plans.totals import HOUR_AND_LOCATION, aggregate_trips

ENVIRONMENT_FEATURES = (
    "temp",
    "rhum",
    "prcp",
    "coco",
    "air_quality_measurement",
    "air_quality_aqi",
)
LAG_FEATURES = ("prev_hour_demand", "earlier_samples", "same_hour_mean")


def build_feature_table(totals_df: DataFrame) -> DataFrame:
    """Build the feature table from totals per hour and location.

    Zone, weather and air quality columns are included when present.
    """

    def existing_columns(*names: str) -> list[str]:
        return [name for name in names if name in totals_df.columns]

    return totals_df.selectExpr(
        *HOUR_AND_LOCATION,
        *existing_columns("pickup_zone", "pickup_borough"),
        "trips AS taxi_demand",
        *existing_columns(*ENVIRONMENT_FEATURES),
        "hour(pickup_hour) AS hour_of_day",
        "dayofweek(pickup_hour) AS day_of_week",
        "month(pickup_hour) AS month",
    )


def build_feature_table_from_raw(
    raw_dfs: Mapping[str, DataFrame], specs: Mapping[str, DatasetSpec]
) -> DataFrame:
    """Build the feature table directly from the four raw datasets, as a baseline for the lake.

    Only the basic filters of an ad hoc analysis are applied. Trips and air quality readings are
    not deduplicated, zone names are not cleaned, and a value that fails to cast becomes null
    without causing its row to be rejected.
    """
    trips_df = cast_columns(raw_dfs[TRIPS], specs[TRIPS]).filter(
        "tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL"
        " AND trip_distance >= 0"
    )
    zones_df = raw_dfs[ZONES].selectExpr(
        "try_cast(location_id AS bigint) AS location_id", "* EXCEPT (location_id)"
    )
    weather_df = cast_columns(raw_dfs[WEATHER], specs[WEATHER]).filter(
        "rhum BETWEEN 0 AND 100 AND prcp >= 0"
    )
    totals_df = with_pickup_context(
        aggregate_trips(with_pickup_hour(trips_df), *HOUR_AND_LOCATION),
        deduplicate_by_key(zones_df, specs[ZONES]),
        deduplicate_by_key(weather_df, specs[WEATHER]),
        aggregate_hourly_city_air(
            cast_columns(raw_dfs[AIR_QUALITY].filter(IN_CITY), specs[AIR_QUALITY])
        ),
    )
    return build_feature_table(totals_df.drop("coco", "air_quality_aqi"))


def with_lag_features(df: DataFrame) -> DataFrame:
    """Add lagged demand features per location, using only data from before each row's hour.

    ``prev_hour_demand`` is the demand one wall-clock hour earlier, or 0 if there were no trips.
    ``same_hour_mean`` is the mean demand at the same hour on previous days, and
    ``earlier_samples`` is the number of rows in that mean. A location has at most one row per
    hour, so window partitions stay small regardless of trip volume.
    """
    location_window = "OVER (PARTITION BY pu_location_id ORDER BY pickup_hour)"
    prior_days_window = (
        "OVER (PARTITION BY pu_location_id, hour_of_day ORDER BY pickup_hour"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    is_consecutive_hour = (
        f"lag(pickup_hour) {location_window} = pickup_hour - INTERVAL 1 HOUR"
    )
    return df.selectExpr(
        "*",
        f"if({is_consecutive_hour}, lag(taxi_demand) {location_window}, 0) AS prev_hour_demand",
        f"count(*) {prior_days_window} AS earlier_samples",
        f"avg(taxi_demand) {prior_days_window} AS same_hour_mean",
    )


def with_split(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Add a ``split`` column (train, validation or test), assigned by time to avoid data leakage."""
    return df.selectExpr(
        "*",
        f"""CASE WHEN pickup_hour < {time_literal(spec.validation_from)} THEN 'train'
                 WHEN pickup_hour < {time_literal(spec.test_from)} THEN 'validation'
                 ELSE 'test' END AS split""",
    )


def filter_train_rows(df: DataFrame, spec: ModelSpec) -> DataFrame:
    return df.filter(f"pickup_hour < {time_literal(spec.validation_from)}")


def aggregate_demand_history(df: DataFrame) -> DataFrame:
    """Aggregate historical demand by zone name and hour of day, excluding hours without trips."""
    return aggregate(
        df.filter("pickup_zone IS NOT NULL"),
        ["pickup_zone", "hour_of_day"],
        samples="count(*)",
        avg_demand="avg(taxi_demand)",
        min_demand="min(taxi_demand)",
        max_demand="max(taxi_demand)",
    )


def compare_feature_tables(gold_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Reconcile the Gold and raw feature tables, returning totals and mismatch counts per month."""
    join_key = f"struct({', '.join(HOUR_AND_LOCATION)}) AS key"
    joined_df = gold_df.selectExpr(join_key, "struct(*) AS gold").join(
        raw_df.selectExpr(join_key, "struct(*) AS raw"), "key", "full"
    )

    def count_mismatches(match_condition: str) -> str:
        return f"count_if(gold IS NOT NULL AND raw IS NOT NULL AND ({match_condition}) IS NOT TRUE)"

    def null_safe_equal(*names: str) -> str:
        return " AND ".join(f"gold.{name} <=> raw.{name}" for name in names)

    air_column = "air_quality_measurement"
    return aggregate(
        joined_df,
        ["year(key.pickup_hour) AS year", "month(key.pickup_hour) AS month"],
        gold_rows="count(gold)",
        raw_rows="count(raw)",
        gold_demand="coalesce(sum(gold.taxi_demand), 0)",
        raw_demand="coalesce(sum(raw.taxi_demand), 0)",
        demand_differs=count_mismatches(null_safe_equal("taxi_demand")),
        zone_differs=count_mismatches(null_safe_equal("pickup_zone")),
        weather_differs=count_mismatches(null_safe_equal("temp", "rhum", "prcp")),
        air_differs=count_mismatches(
            f"{null_safe_equal(air_column)} OR abs(gold.{air_column} - raw.{air_column}) <= 1E-6"
        ),
    )
