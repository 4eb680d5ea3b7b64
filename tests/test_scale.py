"""Tests for the query plan properties that determine behavior at scale."""

import re

import pytest

from kerbside.archive.views import ArchiveViews
from kerbside.config.feeds import AIR_QUALITY, TRIPS, WEATHER, ZONES
from kerbside.functions.clock import Month, within_months
from kerbside.operators import lookup
from kerbside.operators.selection import sample_rows
from kerbside.plans.enrichment import enrich_trips
from kerbside.plans.gold import refresh_city_air
from kerbside.queries import excerpts, repairs, reports
from kerbside.storage.scratch import materialize
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.samples import air, populate_silver, trip, make_weather


@pytest.fixture
def archive(data_folder):
    return str(data_folder / "sf0.001")


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Return a session with broadcast joins disabled and a hot-key threshold of 100 rows."""
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 100)
    session = spark.newSession()
    session.conf.set(lookup.BROADCAST_LIMIT_SETTING, 0)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 31)
    return session


@pytest.mark.parametrize("how", ["left", "inner"])
def test_large_lookup_join_salts_hot_keys_and_preserves_rows(without_broadcasts, how):
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 <> 1 THEN id % 97 END AS key"
    df = without_broadcasts.range(3000, numPartitions=10).selectExpr("id", key_expr)
    lookup_df = without_broadcasts.range(60).selectExpr(
        "id AS key", "string(-id) AS name"
    )
    joined_df = lookup.lookup_join(df, lookup_df, ["key"], how)
    assert "SortMergeJoin" in get_query_plan(joined_df)
    assert collect_sorted_rows(joined_df, "id", "name") == collect_sorted_rows(
        df.join(lookup_df, "key", how), "id", "name"
    )
    key_partitions = collect_sorted_rows(joined_df, "key", "spark_partition_id()")
    assert len({partition_id for key, partition_id in key_partitions if key == 7}) > 5


def test_trip_enrichment_does_not_shuffle(lake):
    populate_silver(
        lake, taxi_trips=[trip()], weather=[make_weather()], air_quality=[air()]
    )
    silver_dfs = (lake.silver(name).read() for name in (TRIPS, ZONES, WEATHER))
    plan = get_query_plan(
        enrich_trips(
            *silver_dfs, refresh_city_air(lake, lake.silver(AIR_QUALITY)).read()
        )
    )
    assert plan.count("BroadcastHashJoin") == 4
    assert not re.search(r"\bExchange", plan)


@pytest.mark.parametrize(
    ("name", "reduction"), [(TRIPS, "partial_min"), (AIR_QUALITY, "1, Partial")]
)
def test_partial_deduplication_runs_before_shuffle(spark, archive, name, reduction):
    plan_lines = get_query_plan(ArchiveViews(spark, archive).silver(name)).splitlines()
    shuffle_index = next(
        i for i, line in enumerate(plan_lines) if "Exchange hashpartitioning" in line
    )
    assert reduction in plan_lines[shuffle_index + 1]


def test_raw_values_are_parsed_in_one_plan_node_without_python_udfs(spark, archive):
    plan = get_query_plan(ArchiveViews(spark, archive).valid(AIR_QUALITY))
    assert sum("RLIKE" in line for line in plan.splitlines()) == 1
    assert "Python" not in plan


@pytest.mark.parametrize("name", [TRIPS, AIR_QUALITY])
def test_type_casting_codegen_for_growing_feeds_fits_jit_limit(spark, archive, name):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    views = ArchiveViews(session, archive)
    for df in (views.checked(name), views.silver(name)):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
        )
        assert max(map(int, method_sizes)) < 8000


def test_reports_do_not_compute_the_trip_key(spark, archive):
    assert "sha2" not in get_query_plan(reports.monthly_zone_demand(spark, archive))


def test_date_range_filter_is_pushed_down(spark, archive):
    plan = get_query_plan(reports.monthly_demand_trend(spark, archive))
    assert re.search(
        r"PushedFilters: [^\]]*LessThan\(tpep_pickup_datetime,2024-04-01", plan
    )


def test_month_filter_is_pushed_down_on_unpartitioned_table(spark, archive):
    trips_df = ArchiveViews(spark, archive).raw(TRIPS)
    plan = get_query_plan(
        trips_df.filter(within_months("tpep_pickup_datetime", [Month(2024, 2)]))
    )
    assert re.search(
        r"PushedFilters: [^\]]*LessThan\(tpep_pickup_datetime,2024-03-01", plan
    )


def test_single_year_report_prunes_partitions_and_columns(spark, archive):
    plan = get_query_plan(reports.zone_weather_variation_2024(spark, archive))
    [scan] = [line for line in plan.splitlines() if "silver/taxi_trips" in line]
    assert re.search(r"PartitionFilters: [^\]]*year#\d+ = 2024", scan)
    assert scan.endswith(
        "struct<tpep_pickup_datetime:timestamp_ntz,pu_location_id:bigint>"
    )


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    def collect_sample(num_partitions: int, seed: int) -> list[tuple]:
        return collect_sorted_rows(
            sample_rows(spark.range(5000, numPartitions=num_partitions), 0.1, seed)
        )

    assert (
        collect_sample(1, seed=42)
        == collect_sample(7, seed=42)
        != collect_sample(7, seed=43)
    )


def test_sample_is_stable_across_renamed_and_repartitioned_files(
    spark, archive, tmp_path
):
    trips_df = spark.read.parquet(f"{archive}/{TRIPS}.parquet")
    trips_df.repartition(3).write.parquet(f"{tmp_path}/{TRIPS}.parquet")
    first_df, second_df = (
        excerpts.sample_trips(spark, folder) for folder in (archive, str(tmp_path))
    )
    assert (
        first_df.intersectAll(second_df).count()
        == first_df.count()
        == second_df.count()
        > 0
    )


def test_lookup_with_small_files_but_many_rows_is_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookup, "UNCOUNTED_BYTES", 0)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_ROWS", 99)
    keys_df = materialize(spark.range(100))
    assert lookup.can_broadcast(keys_df.filter("id > 0")) and not lookup.can_broadcast(
        keys_df
    )


def test_rejected_trip_replay_applies_bloom_filter_to_gold_before_shuffle(
    spark, archive
):
    plan_lines = get_query_plan(
        repairs.replay_rejected_trips(spark, archive)
    ).splitlines()
    scan_index = next(
        i for i, line in enumerate(plan_lines) if "gold/integrated_taxi_trips" in line
    )
    filter_index = max(
        i
        for i, line in enumerate(plan_lines[:scan_index])
        if "BroadcastHashJoin [_block" in line
    )
    assert not any("Exchange" in line for line in plan_lines[filter_index:scan_index])
