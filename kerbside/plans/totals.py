"""Totals of trips: the common input of products, reports and the demand model.

A row of totals stands for all trips that share its keys. It has their number in ``trips`` and a
tally of each measure, so it can be totalled again by coarser keys without loss. Totals per pickup
hour and location answer every standing question, and their size depends on the calendar and the
zone list, not on the number of trips.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbside.config.feeds import TRIPS
from kerbside.config.spec import MONTH_COLUMNS
from kerbside.frames import aggregate
from kerbside.functions.means import merge_mean_states, mean_state
from kerbside.plans.enrichment import AIR_COLUMNS, WEATHER_COLUMNS, with_pickup_hour
from kerbside.plans.refresh import RefreshScope, refresh_table
from kerbside.storage.lake import GOLD_NAME, Lake
from kerbside.storage.table import Table, cluster_by_month

# The tallies of a row of totals, and the trip columns behind them.
MEASURE_COLUMNS = {
    "distances": "trip_distance",
    "fares": "fare_amount",
    "passengers": "passenger_count",
}

# The finest grain of totals.
HOUR_AND_LOCATION = ("pickup_hour", "pu_location_id")

# The keys of stored totals, and the context that those of Gold have as well.
_STORED_KEYS = (*MONTH_COLUMNS, *HOUR_AND_LOCATION)
_ZONE_KEYS = ("pickup_zone", "pickup_borough")
_CONDITION_AGGREGATES = {
    name: f"max({name})" for name in (*WEATHER_COLUMNS, *AIR_COLUMNS)
}


def aggregate_trips(trips: DataFrame, *keys: str, **measures: str) -> DataFrame:
    """Total single trips by SQL keys. Tallies that nobody reads are not computed."""
    tallies = {name: mean_state(column) for name, column in MEASURE_COLUMNS.items()}
    return aggregate(trips, keys, trips="count(*)", **tallies, **measures)


def roll_up_totals(totals: DataFrame, *keys: str, **measures: str) -> DataFrame:
    """Total rows of totals again, by SQL keys."""
    tallies = {name: merge_mean_states(name) for name in MEASURE_COLUMNS}
    return aggregate(totals, keys, trips="sum(trips)", **tallies, **measures)


def zone_hour_totals(gold: DataFrame) -> DataFrame:
    """Totals of Gold rows per pickup hour and location, with the context that the trips share."""
    return aggregate_trips(gold, *_STORED_KEYS, *_ZONE_KEYS, **_CONDITION_AGGREGATES)


def refresh_totals(lake: Lake, gold: Table) -> Table:
    """Bring the stored ``zone_hour_totals`` up to a Gold version."""
    totals = lake.product("zone_hour_totals", monthly=True)
    _update_totals_incrementally(
        totals, GOLD_NAME, gold, zone_hour_totals, *_ZONE_KEYS, **_CONDITION_AGGREGATES
    )
    return totals


def refresh_hourly_demand(lake: Lake) -> Table:
    """Bring the stored totals of Silver trips up to date. They have no context and need no Gold."""

    def total(trips: DataFrame) -> DataFrame:
        return aggregate_trips(with_pickup_hour(trips), *_STORED_KEYS)

    totals = lake.product("hourly_zone_demand", monthly=True)
    _update_totals_incrementally(totals, TRIPS, lake.silver(TRIPS), total)
    return totals


def _update_totals_incrementally(
    totals: Table,
    source_name: str,
    trips: Table,
    total: Callable[[DataFrame], DataFrame],
    *more_keys: str,
    **more_measures: str,
) -> None:
    """Add the totals of appended trips to the stored ones, without reading the earlier trips.

    The totals note the version that they include, so no trip is added twice. If trips were
    replaced rather than appended, the changed months are totalled anew.
    """
    included = totals.notes.get(source_name, 0)

    def compute(refresh: RefreshScope) -> DataFrame:
        if refresh.full or not trips.only_grew_since(included):
            return cluster_by_month(total(trips.read(refresh.scope)))
        both = totals.read(refresh.months).unionByName(
            total(trips.written_since(included))
        )
        return cluster_by_month(
            roll_up_totals(both, *_STORED_KEYS, *more_keys, **more_measures)
        )

    refresh_table(totals, {source_name: trips}, compute)
