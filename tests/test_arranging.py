"""Tests that writes use a single shuffle and keep the number of rows per task bounded."""

import pytest

from kerbside.config.feeds import AIR_QUALITY, TRIPS
from kerbside.frames import aggregate
from kerbside.operators import arranging
from kerbside.operators.dedup import build_silver_snapshot
from kerbside.operators.merge import prepare_full_write
from kerbside.operators.validation import cast_columns
from kerbside.storage.table import Table
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.samples import SPECS, air, populate_silver, make_raw_df, trip

TIMES = [f"2024-0{month}-15 {hour:02d}:00" for month in (1, 2) for hour in range(10)]
ROW_FACTORIES = {TRIPS: trip, AIR_QUALITY: air}


@pytest.fixture(autouse=True)
def small_spans(monkeypatch):
    monkeypatch.setattr(arranging, "MAX_SPAN_ROWS", 8)


def make_typed_df(spark, name: str, times: list[str]):
    raw_df = make_raw_df(spark, SPECS[name], [*map(ROW_FACTORIES[name], times)])
    return cast_columns(raw_df, SPECS[name]).drop("unreadable_columns")


@pytest.mark.parametrize("name", ROW_FACTORIES)
def test_initial_load_shuffles_once_into_bounded_partitions(spark, name):
    valid_df = make_typed_df(spark, name, 2 * TIMES)
    spec = SPECS[name]
    output_df = prepare_full_write(valid_df, spec)
    [_, before_shuffle] = get_query_plan(output_df).split("- Exchange")
    assert "Sort" not in before_shuffle and "Aggregate" not in before_shuffle
    partition_ids_df = output_df.selectExpr("spark_partition_id() AS task")
    assert collect_sorted_rows(
        aggregate(partition_ids_df, ["task"], n="count(*)"), "n"
    ) == 5 * [(4,)]
    assert collect_sorted_rows(output_df) == collect_sorted_rows(
        build_silver_snapshot(valid_df, spec).drop("source_file")
    )


@pytest.mark.parametrize(
    ("name", "reduction"), [(TRIPS, "partial_min"), (AIR_QUALITY, "1, Partial")]
)
def test_duplicates_in_skewed_hour_are_reduced_before_shuffle(spark, name, reduction):
    valid_df = make_typed_df(spark, name, TIMES + 30 * TIMES[:1])
    spec = SPECS[name]
    output_df = prepare_full_write(valid_df, spec)
    plan_lines = get_query_plan(output_df).splitlines()
    key_shuffle_index = next(
        i for i, line in enumerate(plan_lines) if "ENSURE_REQUIREMENTS" in line
    )
    assert reduction in plan_lines[key_shuffle_index + 1]
    assert collect_sorted_rows(output_df) == collect_sorted_rows(
        build_silver_snapshot(valid_df, spec).drop("source_file")
    )


@pytest.mark.parametrize(
    "times", [TIMES, TIMES[:1]], ids=["some hours", "the only hour"]
)
def test_merge_matches_existing_keys_when_hours_are_skewed(lake, times):
    populate_silver(
        lake, taxi_trips=[*map(trip, times[::2])], air_quality=[*map(air, times[::2])]
    )
    skewed_times = times + 30 * times[:1]
    populate_silver(
        lake,
        taxi_trips=[trip(time, batch_no=2) for time in skewed_times],
        air_quality=[
            air(time, sample_measurement="9", batch_no=2) for time in skewed_times
        ],
    )
    trips = collect_sorted_rows(
        lake.silver(TRIPS).read(), "string(tpep_pickup_datetime)", "batch_no"
    )
    assert trips == [(f"{time}:00", 1 + n % 2) for n, time in enumerate(times)]
    assert collect_sorted_rows(
        lake.silver(AIR_QUALITY).read(), "sample_measurement"
    ) == len(times) * [(9.0,)]


def test_upsert_shuffles_once_with_no_sort_before_shuffle(lake, monkeypatch):
    original_replace = Table.replace_partitions
    plans = []

    def capture_plan(table, df, *args, **kwargs):
        plans.append(get_query_plan(df))
        return original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "replace_partitions", capture_plan)
    for batch_no in (1, 2):
        populate_silver(
            lake, air_quality=[air(time, batch_no=batch_no) for time in TIMES]
        )
    [[_, before_shuffle]] = (plan.split("- Exchange") for plan in plans)
    assert "Sort" not in before_shuffle
    assert collect_sorted_rows(lake.silver(AIR_QUALITY).read(), "batch_no") == len(
        TIMES
    ) * [(2,)]
