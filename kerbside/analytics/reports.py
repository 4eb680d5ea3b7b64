"""Standard reports on demand, weather and air quality.

Most take pre-aggregated trip totals (see ``kerbside.plans.totals``) at any grain that includes the
columns they use. Window functions and rankings run last, on data already aggregated to one row
per zone, month, hour or weather code.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from kerbside.frames import aggregate
from kerbside.functions.clock import (
    truncate_to_day,
    truncate_to_month,
    time_literal,
    whole_seconds,
)
from kerbside.functions.means import round_half_up, rounded_mean, mean_state
from kerbside.plans.enrichment import with_pickup_hour, with_pickup_zone, with_weather
from kerbside.plans.products import AIR_QUALITY_CATEGORY
from kerbside.plans.totals import roll_up_totals, aggregate_trips

# Default reporting periods.
REPORT_YEAR = 2024
TREND_PERIOD = (datetime(2024, 1, 1), datetime(2024, 4, 1))


def monthly_zone_demand(totals: DataFrame) -> DataFrame:
    """Count trips per month and pickup zone."""
    keys = [f"{truncate_to_month('pickup_hour')} AS trip_month", "pickup_zone"]
    return aggregate(totals, keys, monthly_demand="sum(trips)")


def distance_by_weather(totals: DataFrame) -> DataFrame:
    """Return the mean trip distance per weather code, with null codes as a separate group."""
    avg_distance_expr = f"{rounded_mean('distances')} AS avg_trip_distance"
    return roll_up_totals(totals, "coco").selectExpr("coco", avg_distance_expr)


def demand_by_air_quality(totals: DataFrame) -> DataFrame:
    """Return mean hourly trips per air quality category. Hours with no reading count as Poor."""
    hourly_df = aggregate(
        totals,
        ["pickup_hour"],
        trips="sum(trips)",
        air_quality_measurement="max(air_quality_measurement)",
    )
    category_expr = f"{AIR_QUALITY_CATEGORY} AS air_quality_category"
    return aggregate(hourly_df, [category_expr], demand=mean_state("trips")).selectExpr(
        "air_quality_category", f"{rounded_mean('demand')} AS avg_hourly_demand"
    )


def zone_weather_variation(totals: DataFrame, min_hours: int = 30) -> DataFrame:
    """Rank zones by how much their mean hourly demand varies across weather codes.

    A code qualifies for a zone if the zone had trips in at least ``min_hours`` hours with that
    code. The score is the coefficient of variation across qualifying codes, and a zone needs at
    least two of them to be ranked.
    """
    hourly_df = aggregate(
        totals, ["pickup_zone", "coco", "pickup_hour"], trips="sum(trips)"
    )
    demand_df = aggregate(
        hourly_df, ["pickup_zone", "coco"], demand="avg(trips)", hours="count(*)"
    )
    zone_stats_df = aggregate(
        demand_df.filter(col("hours") >= min_hours),
        ["pickup_zone"],
        distinct_weather_types="count(coco)",
        baseline_avg_trips=round_half_up("avg(demand)", 2),
        min_weather_avg=round_half_up("min(demand)", 2),
        max_weather_avg=round_half_up("max(demand)", 2),
        weather_stddev=round_half_up("stddev(demand)", 2),
        weather_variation_score=round_half_up("stddev(demand) / avg(demand)", 4),
    )
    order_by = "weather_variation_score DESC, pickup_zone NULLS LAST"
    return zone_stats_df.filter("distinct_weather_types > 1").selectExpr(
        "*", f"row_number() OVER (ORDER BY {order_by}) AS zone_rank"
    )


def most_weather_sensitive_zones(
    totals: DataFrame, year: int = REPORT_YEAR, min_hours: int = 5, top: int = 20
) -> DataFrame:
    """Return one year's top zones by ``zone_weather_variation``, using partition pruning."""
    ranked_df = zone_weather_variation(totals.filter(col("year") == year), min_hours)
    return ranked_df.filter(col("zone_rank") <= top)


def peak_hours_by_weekday(totals: DataFrame) -> DataFrame:
    """Return the busiest hour of each weekday (Sunday is 1), including ties."""
    keys = ["dayofweek(pickup_hour) AS day", "hour(pickup_hour) AS peak_hour"]
    hourly_df = aggregate(totals, keys, trips="sum(trips)")
    with_max_df = hourly_df.selectExpr(
        "*", "max(trips) OVER (PARTITION BY day) AS most"
    )
    return with_max_df.filter("trips = most").drop("most").orderBy("day", "peak_hour")


def monthly_demand_trend(
    totals: DataFrame, period: tuple[datetime, datetime] = TREND_PERIOD
) -> DataFrame:
    """Return trips per month and the month-over-month change. ``period`` is end-exclusive."""
    start, end = map(time_literal, period)
    monthly_df = aggregate(
        totals.filter(f"pickup_hour >= {start} AND pickup_hour < {end}"),
        [f"{truncate_to_month('pickup_hour')} AS month"],
        total_trips="sum(trips)",
    )
    lagged_df = monthly_df.selectExpr(
        "*", "lag(total_trips) OVER (ORDER BY month) AS prev_month_trips"
    )
    return lagged_df.selectExpr("*", "total_trips - prev_month_trips AS net_change")


def zone_weather_trip_counts(
    trips: DataFrame, zones: DataFrame, weather: DataFrame
) -> DataFrame:
    """Count Silver trips per zone name and weather code, inner-joining zones and weather."""
    totals = aggregate_trips(with_pickup_hour(trips), "pickup_hour", "pu_location_id")
    joined_df = with_weather(with_pickup_zone(totals, zones, "inner"), weather, "inner")
    return aggregate(
        joined_df, ["pickup_zone AS zone", "coco"], total_trips="sum(trips)"
    )


def borough_trips_and_fares(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the Silver trip count and unrounded mean fare per pickup borough."""
    totals = aggregate_trips(trips, "pu_location_id", fare_sum="sum(fare_amount)")
    return aggregate(
        with_pickup_zone(totals, zones, "inner"),
        ["pickup_borough AS borough"],
        trips="sum(trips)",
        avg_fare="try_divide(sum(fare_sum), sum(fares.n))",
    )


def daily_trip_duration(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the mean wall-clock seconds per pickup day for Silver trips with a pickup zone."""
    start, end = map(whole_seconds, ("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    return aggregate(
        with_pickup_zone(trips, zones, "inner"),
        [f"{truncate_to_day('tpep_pickup_datetime')} AS pickup_day"],
        avg_duration_sec=f"avg({end} - {start})",
    )


def top_fare_days(daily: DataFrame, top: int = 10) -> DataFrame:
    """Return the daily product's top days by mean fare, breaking ties by earliest day."""
    top_days_df = (
        daily.select("day", "avg_fare").orderBy(desc("avg_fare"), "day").limit(top)
    )
    return top_days_df.selectExpr(
        "*", "row_number() OVER (ORDER BY avg_fare DESC, day) AS day_rank"
    )


def weather_impact_ranking(impact: DataFrame) -> DataFrame:
    """Rank the weather codes in the weather impact product by descending trip count."""
    rank_expr = "row_number() OVER (ORDER BY total_trips DESC, coco) AS weather_rank"
    return impact.selectExpr(
        "coco", "total_trips", "avg_trip_distance", "avg_fare", rank_expr
    )
