"""Incremental refresh of the Gold table from the four Silver tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from kerbside.config.feeds import AIR_QUALITY, FEEDS, TRIPS, WEATHER, ZONES
from kerbside.frames import create_local_df, without_write_sort
from kerbside.plans.enrichment import aggregate_hourly_city_air, enrich_trips
from kerbside.plans.refresh import RefreshScope, get_pending_refresh, refresh_table
from kerbside.storage.lake import Lake
from kerbside.storage.table import Table, cluster_by_month

# Columns Gold requires from each observation feed. Until its first batch, trips get null values.
_WEATHER_COLUMNS = "temp double, rhum double, prcp double, coco int"
_AIR_COLUMNS = "state_name string, county_name string, sample_measurement double"


def refresh_gold(lake: Lake) -> RefreshScope:
    """Refresh the Gold table and return the scope that was rewritten.

    The first run and any zone change trigger a full refresh. Otherwise only the months that
    received trips, weather or air quality readings are rewritten, including for late-arriving
    data. Trips are written from Silver to Gold without a shuffle or a sort.
    """
    silver_tables = _get_silver_tables(lake)

    def compute(refresh: RefreshScope) -> DataFrame:
        return _build_gold_rows(
            lake, silver_tables[TRIPS].read(refresh.scope), silver_tables, refresh
        )

    return refresh_table(lake.gold(), silver_tables, compute)


def extend_gold(lake: Lake) -> RefreshScope:
    """Like ``refresh_gold``, but append instead of rewriting if the only change is new trips."""
    gold_table = lake.gold()
    silver_tables = _get_silver_tables(lake)
    refresh = get_pending_refresh(gold_table, silver_tables)
    trips_table = silver_tables[TRIPS]
    processed_version = gold_table.notes.get(TRIPS, 0)
    lookup_tables = {
        name: table for name, table in silver_tables.items() if name != TRIPS
    }
    if (
        refresh.full
        or get_pending_refresh(gold_table, lookup_tables)
        or not trips_table.only_grew_since(processed_version)
    ):
        return refresh_gold(lake)
    if refresh:
        new_df = _build_gold_rows(
            lake, trips_table.written_since(processed_version), silver_tables, refresh
        )
        gold_table.append(new_df, notes={TRIPS: trips_table.version})
    return refresh


def refresh_city_air(lake: Lake, air_table: Table) -> Table:
    """Refresh the hourly city air quality table from the given version of the Silver readings.

    Gold joins this small aggregate, so new trips or zones never trigger a scan of the readings.
    """

    def compute(refresh: RefreshScope) -> DataFrame:
        hourly_df = aggregate_hourly_city_air(
            _read_observations(air_table, _AIR_COLUMNS, refresh)
        )
        partition_exprs = (
            "year(air_quality_hour) AS year",
            "month(air_quality_hour) AS month",
        )
        return cluster_by_month(hourly_df.selectExpr("*", *partition_exprs))

    city_air_table = lake.city_air()
    refresh_table(city_air_table, {AIR_QUALITY: air_table}, compute)
    return city_air_table


def get_source_silver_table(lake: Lake, gold_table: Table, name: str) -> Table:
    """Return a Silver table at the version that the given Gold version was built from."""
    return lake.silver(name).at(gold_table.notes.get(name, 0))


def _get_silver_tables(lake: Lake) -> dict[str, Table]:
    return {name: lake.silver(name) for name in FEEDS}


def _build_gold_rows(
    lake: Lake,
    trips_df: DataFrame,
    silver_tables: Mapping[str, Table],
    refresh: RefreshScope,
) -> DataFrame:
    weather_df = _read_observations(silver_tables[WEATHER], _WEATHER_COLUMNS, refresh)
    city_air_df = refresh_city_air(lake, silver_tables[AIR_QUALITY]).read(refresh.scope)
    return without_write_sort(
        enrich_trips(trips_df, silver_tables[ZONES].read(), weather_df, city_air_df)
    )


def _read_observations(
    table: Table, fallback_schema: str, refresh: RefreshScope
) -> DataFrame:
    if not table.exists:
        return create_local_df(
            table.spark, [], f"observation_timestamp timestamp_ntz, {fallback_schema}"
        )
    if table.monthly:
        return table.read(refresh.scope)
    return table.read().filter(refresh.covers("observation_timestamp"))
