"""Tests that Bloom filtering drops most non-matching rows and has no false negatives."""

import re

import pytest

from kerbside.config.feeds import TRIPS
from kerbside.operators import merge, screening
from kerbside.operators.screening import bloom_filter_rows
from kerbside.storage.lake import Lake
from kerbside.storage.table import Table
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.samples import populate_silver, trip


@pytest.mark.parametrize(("max_blocks", "most"), [(1000, 2000), (1, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_undersized(
    spark, monkeypatch, max_blocks, most
):
    monkeypatch.setattr(screening, "MAX_BLOCKS", max_blocks)
    df = spark.range(20_000).selectExpr(
        "id", "string(id DIV 2) AS site", "id % 2 AS poc"
    )
    filtered_df = bloom_filter_rows(
        df, df.filter("id % 20 = 0").select("poc", "site"), 1000
    )
    assert filtered_df.columns == df.columns
    assert (
        filtered_df.filter("id % 20 = 0").count() == 1000
        and filtered_df.count() <= most
    )


def test_bloom_filter_keeps_all_rows_when_key_types_differ(spark):
    keys_df = spark.range(5).selectExpr("int(id) AS id")
    assert bloom_filter_rows(spark.range(10), keys_df, 5).count() == 10


def test_merge_with_bloom_filter_inserts_only_new_trips(lake, monkeypatch):
    monkeypatch.setattr(merge, "MIN_SPARED_BYTES", 0)
    populate_silver(
        lake, taxi_trips=[trip("2024-01-15 08:10"), trip("2024-01-15 08:20")]
    )
    pickup_times = [
        "2024-01-15 08:10",
        "2024-01-15 08:30",
        "2024-02-15 08:40",
        "2024-02-15 08:40",
    ]
    populate_silver(
        lake, taxi_trips=[trip(pickup_time, batch_no=2) for pickup_time in pickup_times]
    )
    stored_rows = collect_sorted_rows(
        lake.silver(TRIPS).read(), "minute(tpep_pickup_datetime)", "batch_no"
    )
    assert stored_rows == [(10, 1), (20, 1), (30, 2), (40, 2)]


def test_filter_codegen_for_non_contiguous_hours_fits_jit_limit(lake, monkeypatch):
    lake = Lake(lake.spark.newSession(), lake.root)
    plans = []
    lake.spark.conf.set("spark.sql.adaptive.enabled", False)
    trips = [
        trip(f"2024-0{month}-{day} 08:00")
        for month in range(1, 5)
        for day in range(10, 29)
    ]
    populate_silver(lake, taxi_trips=trips)

    def capture_plan(_, new_df, **__) -> int:
        plans.append(get_query_plan(new_df, "codegen"))
        return 0

    monkeypatch.setattr(merge, "MIN_SPARED_BYTES", 0)
    monkeypatch.setattr(Table, "append", capture_plan)
    populate_silver(lake, taxi_trips=trips)
    [plan] = plans
    assert "xxhash64(record_id" in plan
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000
