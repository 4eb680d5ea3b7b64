"""Tests for thresholds, ties and buckets in reports and data products, using hand-computed values."""

from datetime import datetime, timedelta

import pytest

from kerbside.analytics import reports
from kerbside.demand.dataset import LAG_FEATURES, build_feature_table, with_lag_features
from kerbside.frames import create_local_df
from kerbside.plans import products
from kerbside.plans.totals import aggregate_trips
from tests.comparison import collect_sorted_rows

# A Monday.
START_TIME = datetime(2024, 1, 1)
DEFAULT_TRIP_VALUES = {
    "pu_location_id bigint": 1,
    "pickup_zone string": "Harbor",
    "pickup_borough string": "North",
    "coco int": 1,
    "temp double": 4.0,
    "rhum double": 60.0,
    "prcp double": 0.0,
    "air_quality_measurement double": 5.0,
    "trip_distance double": 2.0,
    "fare_amount double": 10.0,
    "passenger_count int": 1,
}


def make_trip_rows(count: int, hours=(0,), **overrides) -> list[tuple]:
    """Return `count` identical trips for each hour offset from START_TIME."""
    values = [
        overrides.get(column.split()[0], default)
        for column, default in DEFAULT_TRIP_VALUES.items()
    ]
    return [(START_TIME + timedelta(hours=hour), *values) for hour in hours] * count


@pytest.fixture
def totals(spark):
    def make_totals_df(*groups: list[tuple]):
        schema = ", ".join(["pickup_hour timestamp_ntz", *DEFAULT_TRIP_VALUES])
        gold_df = create_local_df(
            spark, [row for group in groups for row in group], schema
        )
        return aggregate_trips(
            gold_df, *gold_df.columns[:-3], "year(pickup_hour) AS year"
        )

    return make_totals_df


def test_weather_variation_requires_thirty_hours_per_code_and_omits_null_from_code_count(
    totals,
):
    ranked_df = reports.zone_weather_variation(
        totals(
            make_trip_rows(1, range(30)),
            make_trip_rows(3, range(30, 60), coco=2),
            make_trip_rows(9, range(60, 89), coco=3),
            make_trip_rows(5, range(90, 120), coco=None),
            make_trip_rows(1, range(30), pickup_zone="Hill"),
            make_trip_rows(2, range(90, 120), pickup_zone="Hill", coco=None),
        )
    )
    # The hourly means are 1, 3 and 5, giving a mean of 3 and a standard deviation of 2.
    assert collect_sorted_rows(ranked_df) == [
        ("Harbor", 2, 3.0, 1.0, 5.0, 2.0, 0.6667, 1)
    ]


def test_top_twenty_zones_break_ties_by_name(totals):
    zone_names = [None, *(f"{n:02d}" for n in range(21))]
    tied_groups = [
        make_trip_rows(n, range(5 * n, 5 * n + 5), coco=n, pickup_zone=z)
        for z in zone_names
        for n in (1, 2)
    ]
    previous_year_trips = make_trip_rows(50, range(-5, 0), coco=3, pickup_zone="20")
    top_zones_df = reports.most_weather_sensitive_zones(
        totals(*tied_groups, previous_year_trips)
    )
    assert collect_sorted_rows(top_zones_df, "zone_rank", "pickup_zone") == list(
        enumerate(zone_names[1:21], 1)
    )


def test_top_ten_fare_days_break_ties_by_date(totals):
    trip_groups = make_trip_rows(1, range(0, 24 * 11, 24)), make_trip_rows(
        1, [24 * 20], fare_amount=10.005
    )
    top_days_df = reports.top_fare_days(
        products.DAILY_MOBILITY.rows(totals(*trip_groups))
    )
    expected = [(1, 21, 10.01), *((day + 1, day, 10.0) for day in range(1, 10))]
    assert (
        collect_sorted_rows(top_days_df, "day_rank", "day(day)", "avg_fare") == expected
    )


def test_peak_hours_include_ties(totals):
    monday_trips = make_trip_rows(1, [8, 8 + 168])
    sunday_trips = make_trip_rows(1, [-1])
    peaks_df = reports.peak_hours_by_weekday(
        totals(monday_trips, make_trip_rows(2, [17]), make_trip_rows(1), sunday_trips)
    )
    assert collect_sorted_rows(peaks_df) == [(1, 23, 1), (2, 8, 2), (2, 17, 2)]


def test_air_quality_bucket_boundaries_are_ten_and_twenty_five(totals):
    measurements = [9.99, 10.0, 24.99, 25.0, None]
    hourly_df = totals(
        *(
            make_trip_rows(n, [n], air_quality_measurement=x)
            for n, x in enumerate(measurements, 1)
        )
    )
    demand_rows = collect_sorted_rows(reports.demand_by_air_quality(hourly_df))
    assert demand_rows == [("Good", 1.0), ("Moderate", 2.5), ("Poor", 4.5)]
    product_rows = [
        row[:2]
        for row in collect_sorted_rows(products.AIR_QUALITY_IMPACT.rows(hourly_df))
    ]
    assert product_rows == [("Good", 1), ("Moderate", 5), ("Poor", 4)]


def test_monthly_trend_skips_empty_months_and_ends_before_april(totals):
    march_offset, april_offset = 24 * 60, 24 * 91
    hourly_df = totals(
        make_trip_rows(5, [-1, 0]),
        make_trip_rows(1, [march_offset, april_offset - 1, april_offset]),
    )
    trend_df = reports.monthly_demand_trend(hourly_df)
    assert collect_sorted_rows(trend_df) == [
        (START_TIME, 5, None, None),
        (datetime(2024, 3, 1), 2, 5, -3),
    ]


def test_product_means_are_trip_weighted_and_ignore_nulls(totals):
    hourly_df = totals(
        make_trip_rows(3),
        make_trip_rows(
            1, [1], temp=8.0, fare_amount=10.02, trip_distance=None, passenger_count=2
        ),
        make_trip_rows(
            1, [2], coco=None, pickup_zone=None, pickup_borough=None, fare_amount=None
        ),
    )
    expected_metrics = (4, 2.0, 10.01, 1.25)
    null_key_row = (None, 1, 2.0, None, 1.0)
    assert collect_sorted_rows(products.ZONE_STATISTICS.rows(hourly_df)) == [
        null_key_row,
        ("Harbor", *expected_metrics),
    ]
    assert collect_sorted_rows(products.BOROUGH_MOBILITY.rows(hourly_df)) == [
        null_key_row,
        ("North", *expected_metrics),
    ]
    assert collect_sorted_rows(products.WEATHER_IMPACT.rows(hourly_df)) == [
        (1, *expected_metrics, 5.0, 60.0, 0.0)
    ]


def test_lag_features_use_only_earlier_hours_of_same_location(totals):
    hourly_df = totals(
        make_trip_rows(2, [-1]),
        make_trip_rows(3, [0, 23]),
        make_trip_rows(7, [71]),
        make_trip_rows(9, pu_location_id=None),
    )
    features_df = with_lag_features(build_feature_table(hourly_df))
    assert [
        row[2:]
        for row in collect_sorted_rows(
            features_df, "pu_location_id", "pickup_hour", *LAG_FEATURES
        )
    ] == [
        (0, 0, None),
        (0, 0, None),
        (2, 0, None),
        (0, 1, 2.0),
        (0, 2, 2.5),
    ]
