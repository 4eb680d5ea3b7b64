"""Analytics and monitoring jobs. Both write their reports to the lake's ``reports`` layer."""

import logging
import time
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    monotonically_increasing_id,
)

from kerbside.analytics import monitoring, reports
from kerbside.config.feeds import TRIPS, WEATHER, ZONES
from kerbside.frames import run_in_parallel, create_local_df
from kerbside.plans.gold import get_source_silver_table
from kerbside.plans.products import DAILY_MOBILITY, WEATHER_IMPACT, refresh_products
from kerbside.plans.totals import refresh_totals
from kerbside.storage.lake import Lake
from kerbside.storage.run_log import read_run_log

logger = logging.getLogger(__name__)

# Reports that depend only on the Gold totals.
GOLD_REPORTS = {
    "monthly_zone_demand": reports.monthly_zone_demand,
    "distance_by_weather": reports.distance_by_weather,
    "demand_by_air_quality": reports.demand_by_air_quality,
    "zone_weather_variation": reports.zone_weather_variation,
    "peak_hours_by_weekday": reports.peak_hours_by_weekday,
    "monthly_demand_trend": reports.monthly_demand_trend,
}


def run_analytics(lake: Lake, year: int = reports.REPORT_YEAR) -> DataFrame:
    """Refresh the data products and write the ten standard reports.

    All reports use the same Gold version and the Silver versions it was built from. Seven reuse
    that version's materialized totals to avoid rescanning Gold. Silver and Gold are not modified.
    """
    gold = lake.gold()
    totals = refresh_totals(lake, gold).read()
    refresh_products(lake, gold)
    silver_dfs = [
        get_source_silver_table(lake, gold, name).read()
        for name in (TRIPS, ZONES, WEATHER)
    ]
    daily, impact = (
        product.table(lake).read() for product in (DAILY_MOBILITY, WEATHER_IMPACT)
    )
    build_yearly_ranking = partial(reports.most_weather_sensitive_zones, totals, year)
    builders = {
        **{name: partial(report, totals) for name, report in GOLD_REPORTS.items()},
        f"zone_weather_variation_{year}": build_yearly_ranking,
        "zone_weather_trip_counts": partial(
            reports.zone_weather_trip_counts, *silver_dfs
        ),
        "top_fare_days": partial(reports.top_fare_days, daily),
        "weather_impact_ranking": partial(reports.weather_impact_ranking, impact),
    }
    return deliver(lake, builders)


def run_monitoring(lake: Lake, log: DataFrame | None = None) -> DataFrame:
    """Write the six operational reports for ``log``, which defaults to the lake's run log.

    The log doesn't exist before the first load, in which case the reports are empty.
    """
    log = read_run_log(lake) if log is None else log
    builders = {
        name: partial(report, log) for name, report in monitoring.REPORTS.items()
    }
    return deliver(lake, builders)


def deliver(lake: Lake, builders: Mapping[str, Callable[[], DataFrame]]) -> DataFrame:
    """Write reports in parallel and return the ``row_count`` and ``seconds`` of each ``report``."""

    def write_report(name: str) -> tuple[str, int, float]:
        start = time.perf_counter()
        row_count = lake.report(name).overwrite(builders[name]())
        seconds = time.perf_counter() - start
        logger.info("report %s: %d rows in %.2f s", name, row_count, seconds)
        return name, row_count, seconds

    metrics = run_in_parallel(lake.spark, write_report, builders)
    return create_local_df(
        lake.spark, metrics, "report string, row_count bigint, seconds double"
    )


def read_report(lake: Lake, name: str) -> DataFrame:
    """Read a report, restoring its row order by sorting on file name and position in the file."""
    sort_keys = (
        input_file_name(),
        input_file_block_start(),
        monotonically_increasing_id(),
    )
    return lake.report(name).read().orderBy(*sort_keys)
