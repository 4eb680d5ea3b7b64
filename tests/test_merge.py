"""Tests that merges by key are idempotent and independent of batch arrival order."""

import random
import re
from dataclasses import replace
from datetime import date
from urllib.parse import unquote, urlparse

import pytest
from pyarrow import parquet

from kerbside.config.feeds import AIR_QUALITY, TRIPS
from kerbside.config.spec import ColumnSpec, DatasetSpec, Rule
from kerbside.functions.clock import Month
from kerbside.operators import merge as merging
from kerbside.operators.dedup import build_silver_snapshot
from kerbside.operators.merge import (
    Extent,
    MergeResult,
    classify_changes,
    merge,
    read_merge_candidates,
)
from kerbside.operators.validation import check, filter_valid_rows
from tests.comparison import get_query_plan, collect_sorted_rows
from tests.samples import SPECS, air, populate_silver, make_raw_df, trip

# The key does not determine the month, so an update may move a meter to another partition.
METERS_SPEC = DatasetSpec(
    "meters",
    "csv",
    (
        ColumnSpec("meter", "int"),
        ColumnSpec("seen", "date"),
        ColumnSpec("level", "int"),
    ),
    key=("meter",),
    rules=(Rule("unseen", "not_null", "seen"),),
    event_time="seen",
    partition_by=("year", "month"),
)


@pytest.fixture(
    params=["all rows shuffled", "delivered keys broadcast", "stored keys screened"]
)
def table(request, lake, monkeypatch):
    if request.param == "delivered keys broadcast":
        monkeypatch.setattr(merging, "MIN_SPARED_BYTES", 0)
    if request.param == "stored keys screened":
        monkeypatch.setattr(merging, "MIN_SPARED_BYTES", 0)
        monkeypatch.setattr(merging, "MAX_BROADCAST_KEYS", 0)
    return lake.silver("meters", monthly=True)


@pytest.fixture
def valid(spark):
    """Return a factory that builds a batch's valid rows from (meter, month, level) tuples."""

    def make_valid_df(batch_no: int, *meters: tuple):
        rows = [
            {
                "meter": meter,
                "seen": date(2024, month, 1),
                "level": level,
                "batch_no": batch_no,
            }
            for meter, month, level in meters
        ]
        return filter_valid_rows(
            check(make_raw_df(spark, METERS_SPEC, rows), METERS_SPEC, {})
        )

    return make_valid_df


def read_stored_rows(table) -> list[tuple]:
    return collect_sorted_rows(table.read(), "meter", "month", "level")


def test_out_of_order_and_replayed_batches_keep_latest_row_per_key(table, valid):
    rng = random.Random(3)
    batches = [
        [
            (rng.randrange(25), rng.randint(1, 3), rng.choice([None, 1, 2]))
            for _ in range(15)
        ]
        for _ in range(3)
    ]
    for batch_no in (1, 2, 0, 1):
        merge(table, valid(batch_no, *batches[batch_no]), METERS_SPEC)
    expected = {row[0]: row for batch in batches for row in batch}
    assert read_stored_rows(table) == sorted(expected.values())


def test_upsert_rewrites_only_affected_month_partitions(table, valid):
    merge(table, valid(1, (1, 1, 10), (2, 2, 20)), METERS_SPEC)
    result = merge(table, valid(2, (1, 3, None), (3, 3, 30), (3, 3, 31)), METERS_SPEC)
    assert result == MergeResult(inserted=1, updated=1)
    assert read_stored_rows(table) == [(1, 3, None), (2, 2, 20), (3, 3, 31)]
    assert table.changed_since(1) == {Month(2024, 1), Month(2024, 3)}


def test_insert_only_merge_never_updates_existing_rows(table, valid):
    spec = replace(METERS_SPEC, on_match="keep")
    merge(table, valid(1, (1, 1, 10), (1, 1, 11)), spec)
    batch_df = valid(2, (1, 2, 12), (2, 2, 20), (2, 2, 21))
    assert merge(table, batch_df, spec) == MergeResult(inserted=1)
    assert merge(table, batch_df, spec) == MergeResult()
    assert (read_stored_rows(table), table.version) == ([(1, 1, 10), (2, 2, 20)], 2)


def test_batch_without_valid_rows_writes_nothing(table, valid):
    merge(table, valid(1, (1, 1, 10)), METERS_SPEC)
    assert merge(table, valid(2, (None, 1, 10)), METERS_SPEC) == MergeResult()
    assert table.version == 1


def test_schema_evolution_adds_column_and_preserves_values_when_omitted(table, valid):
    merge(table, valid(1, (1, 1, 0), (2, 1, 0), (3, 2, 0)).drop("level"), METERS_SPEC)
    merge(table, valid(2, (1, 1, 10)), METERS_SPEC)
    merge(table, valid(3, (1, 1, 0)).drop("level"), METERS_SPEC)
    assert read_stored_rows(table) == [(1, 1, 10), (2, 1, None), (3, 2, None)]


def test_classify_changes_assigns_change_types(table, valid):
    merge(table, valid(1, (1, 1, None), (2, 1, 20), (3, 1, 30)), METERS_SPEC)
    before_df = table.read()
    merge(table, valid(2, (1, 1, None), (2, 1, None), (4, 1, 40)), METERS_SPEC)
    changes_df = classify_changes(before_df, table.read(), METERS_SPEC)
    assert collect_sorted_rows(changes_df, "meter", "change_type", "old.level") == [
        (1, "unchanged", None),
        (2, "updated", 20),
        (3, "kept", 30),
        (4, "inserted", None),
    ]


def test_keyless_spec_deduplicates_initial_load_and_rejects_later_merges(table, valid):
    keyless_spec = replace(METERS_SPEC, key=())
    merge(table, valid(1, (1, 1, None), (1, 1, None), (1, 1, 10)), keyless_spec)
    assert read_stored_rows(table) == [(1, 1, None), (1, 1, 10)]
    with pytest.raises(ValueError, match="no key"):
        merge(table, valid(2, (2, 1, 20)), keyless_spec)


def test_trips_are_deduplicated_by_surrogate_key(spark):
    spec = replace(SPECS[TRIPS], rules=(), partition_by=())
    flags = [None, "NA", "<NULL>", "N", " N", "n"]
    rows = [
        trip(store_and_fwd_flag=flag, extra=zero)
        for flag in flags
        for zero in (0.0, -0.0)
    ]
    trips_df = build_silver_snapshot(
        filter_valid_rows(check(make_raw_df(spark, spec, rows), spec, {})), spec
    )
    actual = collect_sorted_rows(trips_df, "store_and_fwd_flag", "record_id")
    assert [flag for flag, _ in actual] == [None, "N", "n"]
    assert len({key for _, key in actual}) == 3


def test_late_arriving_trip_lookup_pushes_down_hour_filters(spark, lake):
    days = [
        f"2024-0{month}-{day:02d}" for month in (1, 2, 3) for day in range(28, 0, -1)
    ]
    timestamps = [f"{day} {time}" for time in ("09:30", "08:30") for day in days]
    populate_silver(lake, taxi_trips=[*map(trip, timestamps)])
    silver, spec = lake.silver(TRIPS), SPECS[TRIPS]
    late_df = make_raw_df(
        spark, spec, [trip("2024-01-05 08:10"), trip("2024-03-20 09:59")]
    )
    candidates_df = read_merge_candidates(silver, spec, Extent.of(late_df, spec))
    assert collect_sorted_rows(candidates_df, "string(tpep_pickup_datetime)") == [
        ("2024-01-05 08:30:00",),
        ("2024-03-20 09:30:00",),
    ]
    pushed_filters = re.search(r"PushedFilters: [^\]]*", get_query_plan(candidates_df))[
        0
    ]
    assert "2024-01-05T09:00" in pushed_filters and "2024-03-20T09:00" in pushed_filters
    for uri in silver.read().inputFiles():
        pickup_times = parquet.ParquetFile(unquote(urlparse(uri).path)).read()[
            spec.event_time
        ]
        assert pickup_times.equals(pickup_times.sort())


def test_update_does_not_rewrite_other_day_partitions(lake):
    populate_silver(
        lake, air_quality=[air("2024-01-15 08:00"), air("2024-01-16 08:00")]
    )
    files_before = set(lake.silver(AIR_QUALITY).read().inputFiles())
    populate_silver(
        lake, air_quality=[air("2024-01-16 08:00", sample_measurement="9", batch_no=2)]
    )
    silver = lake.silver(AIR_QUALITY)
    assert collect_sorted_rows(
        silver.read(), "day(date_local)", "sample_measurement"
    ) == [(15, 8.0), (16, 9.0)]
    [unchanged_file] = files_before & set(silver.read().inputFiles())
    assert "2024-01-15" in unchanged_file and silver.changed_since(1) == {
        Month(2024, 1)
    }


def test_merge_rejects_spec_with_mismatched_partition_columns(table, valid):
    merge(table, valid(1, (1, 1, 10)), METERS_SPEC)
    with pytest.raises(ValueError, match="not as declared"):
        merge(
            table, valid(2, (1, 1, 20)), replace(METERS_SPEC, partition_by=("level",))
        )
