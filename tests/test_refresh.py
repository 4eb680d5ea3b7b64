"""Tests that Gold and the data products refresh incrementally from Silver with minimal rewrites."""

import pytest

from kerbside.config.feeds import TRIPS
from kerbside.functions.clock import Month
from kerbside.plans.gold import extend_gold, refresh_gold
from kerbside.plans.products import (
    DAILY_MOBILITY,
    WEATHER_IMPACT,
    refresh_daily_mobility,
    refresh_products,
)
from kerbside.plans.refresh import RefreshScope
from kerbside.plans.totals import refresh_totals, zone_hour_totals
from kerbside.storage.lake import Lake
from tests.comparison import collect_sorted_rows
from tests.samples import air, populate_silver, trip, make_weather, make_zone

JANUARY, FEBRUARY = Month(2024, 1), Month(2024, 2)
FEBRUARY_TIMESTAMP = "2024-02-03 09:00"


def months(*refreshed_months: Month) -> RefreshScope:
    return RefreshScope(months=frozenset(refreshed_months))


@pytest.fixture
def lake(lake: Lake) -> Lake:
    """Return a lake whose Gold table has a January trip with weather and a February trip without."""
    populate_silver(
        lake, taxi_trips=[trip(), trip(FEBRUARY_TIMESTAMP)], weather=[make_weather()]
    )
    assert refresh_gold(lake).full
    return lake


def test_late_readings_and_zone_renames_propagate_to_existing_trips(lake):
    def collect_enriched_trips() -> list[tuple]:
        columns = ("month", "pickup_zone", "temp", "air_quality_measurement")
        return collect_sorted_rows(lake.gold().read(), *columns)

    assert not refresh_gold(lake) and lake.gold().version == 1
    assert collect_enriched_trips() == [
        (1, "Harbor", 4.5, None),
        (2, "Harbor", None, None),
    ]

    february_files = lake.gold().read([FEBRUARY]).inputFiles()
    readings = [
        air(),
        air("2024-01-15 08:30", sample_measurement="9"),
        air(poc=2, state_name="X"),
    ]
    populate_silver(
        lake, weather=[make_weather(temp="-1", batch_no=2)], air_quality=readings
    )
    assert refresh_gold(lake) == months(JANUARY)
    assert lake.gold().read([FEBRUARY]).inputFiles() == february_files

    city_air_version = lake.city_air().version
    populate_silver(lake, taxi_zones=[make_zone(1, "Docks", batch_no=2)])
    assert refresh_gold(lake).full
    assert collect_enriched_trips() == [
        (1, "Docks", -1.0, 8.5),
        (2, "Docks", None, None),
    ]
    assert lake.city_air().version == city_air_version


def test_extend_gold_appends_new_trips_but_rewrites_after_correction(lake):
    files_before = set(lake.gold().read().inputFiles())
    populate_silver(lake, taxi_trips=[trip(), trip(fare_amount=7.0)])
    assert extend_gold(lake) == months(JANUARY)
    assert files_before < set(lake.gold().read().inputFiles())
    assert not extend_gold(lake) and not refresh_gold(lake)

    populate_silver(
        lake,
        taxi_trips=[trip(fare_amount=8.0)],
        weather=[make_weather(FEBRUARY_TIMESTAMP, temp="0")],
    )
    assert extend_gold(lake) == months(JANUARY, FEBRUARY)
    actual = collect_sorted_rows(lake.gold().read(), "fare_amount", "temp")
    assert actual == [(7.0, 4.5), (8.0, 4.5), (12.1, 0.0), (12.1, 4.5)]


def test_daily_mobility_refreshes_only_months_with_new_trips(lake):
    def collect_daily_rows() -> list:
        return DAILY_MOBILITY.table(lake).read().orderBy("day").collect()

    assert all(scope.full for scope in refresh_products(lake).values())
    assert not any(refresh_products(lake).values())
    old_january, old_february = collect_daily_rows()

    populate_silver(
        lake,
        taxi_trips=[trip(fare_amount=13.55)],
        weather=[make_weather(FEBRUARY_TIMESTAMP, coco=7)],
    )
    refresh_gold(lake)
    scopes = refresh_products(lake)
    assert scopes.pop(DAILY_MOBILITY.name) == months(JANUARY)
    assert all(scope.full for scope in scopes.values())
    january, february = collect_daily_rows()
    assert (january.total_trips, january.avg_fare, february) == (2, 12.83, old_february)
    assert january.created_at == old_january.refresh_time < january.refresh_time
    assert collect_sorted_rows(
        WEATHER_IMPACT.table(lake).read(), "coco", "total_trips"
    ) == [(2, 2), (7, 1)]


def test_incremental_totals_match_full_rebuild(lake):
    refresh_totals(lake, lake.gold())
    new_trips = [
        trip(fare_amount=None),
        trip(pu_location_id=None),
        trip("2024-03-01 00:00"),
    ]
    populate_silver(lake, taxi_trips=new_trips)
    extend_gold(lake)
    rebuilt_df = zone_hour_totals(lake.gold().read())
    assert collect_sorted_rows(
        refresh_totals(lake, lake.gold()).read()
    ) == collect_sorted_rows(rebuilt_df)


def test_month_deleted_from_silver_is_removed_from_downstream_tables(lake):
    refresh_daily_mobility(lake)
    trips_table = lake.silver(TRIPS)
    trips_table.replace_months(trips_table.read([]), [JANUARY])
    assert extend_gold(lake) == refresh_daily_mobility(lake) == months(JANUARY)
    assert lake.gold().months == DAILY_MOBILITY.table(lake).months == {FEBRUARY}
