"""Benchmarks for caching, adaptive query execution (AQE), partition pruning and broadcast joins.

They run on a lake's stored tables and change Spark settings only in cloned sessions, so the
caller's session is unaffected.
"""

import io
import time
from collections.abc import Iterator
from contextlib import redirect_stdout
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame

from kerbside.analytics import reports
from kerbside.analytics.runs import GOLD_REPORTS
from kerbside.config.feeds import TRIPS, WEATHER, ZONES
from kerbside.frames import aggregate, cached, clone_session, create_local_df
from kerbside.operators.lookup import salted_join
from kerbside.plans.enrichment import (
    select_hourly_weather,
    with_pickup_hour,
    with_pickup_zone,
    with_weather,
    build_zone_lookup,
)
from kerbside.plans.totals import MEASURE_COLUMNS, aggregate_trips
from kerbside.storage.lake import Lake

# The Gold columns that each report groups by.
_REPORT_GRAINS = {
    "monthly_zone_demand": ("pickup_hour", "pickup_zone"),
    "distance_by_weather": ("coco",),
    "demand_by_air_quality": ("pickup_hour", "air_quality_measurement"),
    "zone_weather_variation": ("pickup_hour", "pickup_zone", "coco"),
    "peak_hours_by_weekday": ("pickup_hour",),
    "monthly_demand_trend": ("pickup_hour",),
}
_RESULT_SCHEMA = (
    "experiment string, report string, variant string, seconds double, row_count bigint, "
    "checksum bigint, plan string"
)
_CACHE_WARMUP_LABEL = "filling the cache"


class _BenchmarkCase(NamedTuple):
    experiment: str
    report: str
    variant: str
    result: DataFrame


def benchmark_settings(
    lake: Lake, year: int = reports.REPORT_YEAR, repeats: int = 1
) -> DataFrame:
    """Return the run time and physical ``plan`` per ``experiment``, ``report`` and ``variant``.

    ``seconds`` is the fastest of ``repeats`` runs. With a single run, a report's first variant
    includes codegen overhead, which is significant on a small lake. ``slowdown`` is relative to
    the report's fastest variant. ``same_result`` is true if all variants returned the same rows.
    """
    cases = chain(
        _cache_and_aqe_cases(lake),
        _partition_pruning_cases(lake, year),
        _join_strategy_cases(lake),
    )
    results = [
        _run_benchmark(case, 1 if case.report == _CACHE_WARMUP_LABEL else repeats)
        for case in cases
    ]
    report_window = "OVER (PARTITION BY experiment, report)"
    return create_local_df(lake.spark, results, _RESULT_SCHEMA).selectExpr(
        "* EXCEPT (checksum, plan)",
        f"seconds / min(seconds) {report_window} AS slowdown",
        f"min(checksum) {report_window} <=> max(checksum) {report_window} AS same_result",
        "plan",
    )


def _cache_and_aqe_cases(lake: Lake) -> Iterator[_BenchmarkCase]:
    experiment = "cache_and_adaptive"
    columns = sorted({*chain(*_REPORT_GRAINS.values()), *MEASURE_COLUMNS.values()})

    def build_report_cases(
        gold_df: DataFrame, variant: str
    ) -> Iterator[_BenchmarkCase]:
        for name, report in GOLD_REPORTS.items():
            yield _BenchmarkCase(
                experiment,
                name,
                variant,
                report(aggregate_trips(gold_df, *_REPORT_GRAINS[name])),
            )

    for mode in ("static", "adaptive"):
        session = clone_session(lake.spark)
        session.conf.set("spark.sql.adaptive.enabled", mode == "adaptive")
        gold_df = Lake(session, lake.root).gold().read().select(columns)
        yield from build_report_cases(gold_df, f"{mode}, uncached")
        with cached(gold_df):
            yield _BenchmarkCase(
                experiment, _CACHE_WARMUP_LABEL, f"{mode}, cached", gold_df
            )
            yield from build_report_cases(gold_df, f"{mode}, cached")


def _partition_pruning_cases(lake: Lake, year: int) -> Iterator[_BenchmarkCase]:
    gold_df = lake.gold().read()
    for variant, year_expr in {
        "full scan": "year(pickup_hour) AS year",
        "pruned": "year",
    }.items():
        totals = aggregate_trips(
            gold_df, year_expr, *_REPORT_GRAINS["zone_weather_variation"]
        )
        ranking_df = reports.most_weather_sensitive_zones(totals, year)
        yield _BenchmarkCase(
            "partition_pruning", f"zone_weather_variation_{year}", variant, ranking_df
        )


def _join_strategy_cases(lake: Lake) -> Iterator[_BenchmarkCase]:
    trips, zones, weather = (
        lake.silver(name).read() for name in (TRIPS, ZONES, WEATHER)
    )
    with_hour_df = with_pickup_hour(trips)
    zone_lookup_df = build_zone_lookup(zones, "pu_location_id", "pickup")
    with_zone_df = salted_join(
        with_hour_df, zone_lookup_df, ["pu_location_id"], "inner"
    )
    sort_merge_df = salted_join(
        with_zone_df, select_hourly_weather(weather), ["pickup_hour"], "inner"
    )
    broadcast_df = with_weather(
        with_pickup_zone(with_hour_df, zones, "inner"), weather, "inner"
    )

    def count_trips(joined_df: DataFrame) -> DataFrame:
        return aggregate(
            joined_df, ["pickup_zone AS zone", "coco"], total_trips="count(*)"
        )

    variants = {
        "sort-merge": count_trips(sort_merge_df),
        "broadcast": count_trips(broadcast_df),
        "total first, then broadcast": reports.zone_weather_trip_counts(
            trips, zones, weather
        ),
    }
    for variant, counts_df in variants.items():
        yield _BenchmarkCase(
            "join_strategy", "zone_weather_trip_counts", variant, counts_df
        )


def _run_benchmark(case: _BenchmarkCase, repeats: int) -> tuple:
    """Time a case, forcing full evaluation with a row count and a checksum of all values."""
    durations = []
    for _ in range(repeats):
        checksum_df = case.result.selectExpr("count(*)", "bit_xor(xxhash64(*))")
        start = time.perf_counter()
        [(row_count, checksum)] = checksum_df.collect()
        durations.append(time.perf_counter() - start)
    with redirect_stdout(io.StringIO()) as explain_output:
        checksum_df.explain()
    plan = explain_output.getvalue().partition("+- == Initial Plan ==")[0]
    return (
        case.experiment,
        case.report,
        case.variant,
        min(durations),
        row_count,
        checksum,
        plan,
    )
