"""Tests for incremental file ingestion: the file ledger, the run log and failure handling."""

import os
import re
import time
from dataclasses import replace
from datetime import UTC, datetime

import pytest

from kerbside.config.documents import ConfigError
from kerbside.config.feeds import TRIPS, ZONES
from kerbside.frames import create_local_df
from kerbside.plans import ingest as ingestion
from kerbside.plans.ingest import audit_landing, ingest, read_silver
from kerbside.plans.repair import rebuild_from_bronze, reprocess_rejected
from kerbside.plans.uploads import ingest_uploads
from kerbside.sources import listing
from kerbside.sources.columns import SchemaError
from kerbside.storage.lake import Lake
from kerbside.storage.run_log import LoadCounters, read_run_log
from kerbside.storage.table import MissingTableError
from tests.comparison import collect_sorted_rows
from tests.samples import SPECS, populate_silver, trip, make_zone

ZONE_SPEC = SPECS[ZONES]
UPLOADS_SCHEMA = "file_id bigint, field_sep string, file_text string"


def collect_zones(lake) -> list[tuple]:
    return collect_sorted_rows(read_silver(lake, ZONE_SPEC), "location_id", "zone")


def collect_run_log(lake, *columns: str) -> list[tuple]:
    return [
        row[1:]
        for row in collect_sorted_rows(
            read_run_log(lake), "ingestion_timestamp", *columns
        )
    ]


def test_each_file_is_loaded_once_and_each_run_is_logged(lake, landing):
    landing.add(
        ZONES,
        "first",
        [make_zone(1, "Old"), make_zone(1, "Harbor"), make_zone(None, "Nowhere")],
    )
    assert ingest(lake, ZONE_SPEC, landing.path) == LoadCounters(
        3, 1, duplicates=1, rejected=1
    )
    assert collect_zones(lake) == [(1, "Harbor")]
    landing.add(
        ZONES,
        "second",
        [make_zone(2, "Slope"), make_zone(2, "Ridge"), make_zone(1, "NA")],
    )
    landing.add(ZONES, "a later one", [make_zone(2, "Hill")])
    assert ingest(lake, ZONE_SPEC, landing.path) == LoadCounters(4, 1, duplicates=2)
    assert ingest(lake, ZONE_SPEC, landing.path) == LoadCounters()
    assert (collect_zones(lake), lake.silver(ZONES).version) == (
        [(1, None), (2, "Hill")],
        2,
    )
    assert (lake.bronze(ZONES).count(), lake.ledger(ZONES).count()) == (7, 3)
    runs = collect_run_log(lake, "status", "processed_records", "validation_failures")
    assert runs == [("success", 3, 1), ("success", 4, 0), ("no_new_files", 0, 0)]


@pytest.mark.parametrize("key", [ZONE_SPEC.key, ()], ids=["keyed", "keyless"])
def test_backlog_scanned_in_chunks_commits_as_one_load(lake, landing, monkeypatch, key):
    monkeypatch.setattr(listing, "FILES_WITHOUT_JOB", 1)
    for name in "cba":
        landing.add(ZONES, name, [make_zone(1, name), make_zone(2, "Hill")])
    counters = ingest(lake, replace(ZONE_SPEC, key=key), landing.path, files_per_scan=1)
    expected = [*((1, name) for name in ("a" if key else "abc")), (2, "Hill")]
    assert (collect_zones(lake), counters) == (
        expected,
        LoadCounters(6, len(expected), 6 - len(expected)),
    )
    assert [table.version for table in (lake.bronze(ZONES), lake.ledger(ZONES))] == [
        1,
        1,
    ]
    assert ingest(lake, ZONE_SPEC, landing.path) == LoadCounters()


def test_schema_error_in_any_chunk_aborts_entire_load(lake, landing):
    landing.add(ZONES, "a", [make_zone(1, "Harbor")])
    landing.add(ZONES, "b", [make_zone(2, "Hill", note="?")])
    with pytest.raises(SchemaError, match="note"):
        ingest(lake, ZONE_SPEC, landing.path, files_per_scan=1)
    assert not lake.bronze(ZONES).exists and not lake.silver(ZONES).exists


def test_every_landing_file_is_loaded_or_reported(lake, landing):
    for location_id, name in enumerate(["a", "_late/b", "_c", "_temporary/0/d", "e"]):
        path = landing.add(ZONES, name, [make_zone(location_id, name)])
    path.write_text("")
    ingest(lake, ZONE_SPEC, landing.path)
    assert collect_zones(lake) == [(0, "a"), (1, "_late/b")]
    [(message,)] = collect_run_log(lake, "error_message")
    assert re.fullmatch(
        r"1 empty .*/e.csv; 1 hidden .*/_c.csv; 1 unfinished .*/d.csv", message
    )
    states = collect_sorted_rows(
        audit_landing(lake, ZONE_SPEC, landing.path), "file_state"
    )
    assert states == [("loaded",)] * 2 + [("new",)] * 3


def test_latest_load_wins_unless_batch_number_is_older(spark, lake, landing):
    def upload(name: str, tag: str) -> list[tuple]:
        csv_text = f"LocationID,Zone,Borough,service_zone\n1,{name}\n2,{name}"
        uploads_df = create_local_df(spark, [(1, ",", csv_text)], UPLOADS_SCHEMA)
        result_df = ingest_uploads(lake, ZONE_SPEC, uploads_df, tag)
        return collect_sorted_rows(result_df, "inserted_records", "updated_records")

    landing.add(ZONES, "first", [make_zone(1, "Old")])
    ingest(lake, ZONE_SPEC, landing.path)
    os.utime(
        landing.add(ZONES, "copied with its time", [make_zone(1, "Corrected")]), (1, 1)
    )
    ingest(lake, ZONE_SPEC, landing.path)
    assert collect_zones(lake) == [(1, "Corrected")]
    assert upload("Monday", "monday") == upload("Monday", "monday") == [(1, 1)]
    assert upload("Tuesday", "tuesday") == [(0, 2)]
    landing.add(ZONES, "delayed", [make_zone(1, "Stale", batch_no=1)])
    ingest(lake, ZONE_SPEC, landing.path)
    assert collect_zones(lake) == [(1, "Tuesday"), (2, "Tuesday")]
    assert collect_run_log(lake, "status") == [("success",)] * 5


def test_timestamps_convert_to_configured_time_zone_regardless_of_session_zone(
    spark, lake, landing
):
    utc_pickup = {"tpep_pickup_datetime": datetime(2024, 1, 15, 13, 30, tzinfo=UTC)}
    populate_silver(lake, taxi_trips=[trip("2024-01-15 08:30")])
    landing.add(TRIPS, "plain", [trip()])
    for index, session_zone in enumerate(["UTC", "Asia/Tokyo"]):
        landing.add(
            TRIPS,
            f"zoned {index}",
            [trip(**utc_pickup)],
            tpep_pickup_datetime="timestamp",
        )
        session = spark.newSession()
        session.conf.set("spark.sql.session.timeZone", session_zone)
        counters = ingest(Lake(session, lake.root), SPECS[TRIPS], landing.path)
        assert counters.duplicates == counters.processed > 0


def test_tables_use_configured_locations_and_resolve_by_name(lake, landing, tmp_path):
    locations = {
        "bronze": f"{tmp_path}/raw",
        "silver": "clean/zones",
        "run_log": "logs",
    }
    landing.add(ZONES, "zones", [make_zone(1, "Harbor")])
    ingest(lake, replace(ZONE_SPEC, locations=locations), landing.path)
    for folder in ("raw", "lake/clean/zones", "lake/logs"):
        assert any((tmp_path / folder).rglob("*.parquet"))
    assert (collect_zones(lake), collect_run_log(lake, "status")) == (
        [(1, "Harbor")],
        [("success",)],
    )
    assert (
        lake.read_at("clean/zones").count()
        == lake.read_at(f"silver/{ZONES}").count()
        == 1
    )
    with pytest.raises(MissingTableError, match="clean/streets"):
        lake.read_at("clean/streets")
    with pytest.raises(ConfigError, match="already lies at"):
        ingest(
            lake, replace(ZONE_SPEC, locations={"silver": "elsewhere"}), landing.path
        )


def test_repairs_are_idempotent_and_do_not_modify_bronze(lake, landing):
    populate_silver(lake)
    orphan_trip = trip(pu_location_id=9)
    landing.add(
        TRIPS,
        "trips",
        [trip(), orphan_trip, orphan_trip, orphan_trip | {"passenger_count": 2**40}],
    )
    ingest(lake, SPECS[TRIPS], landing.path)
    populate_silver(lake, taxi_zones=[make_zone(9, "Opens late")])
    assert [reprocess_rejected(lake, SPECS[TRIPS]).count() for _ in range(2)] == [2, 0]
    assert collect_sorted_rows(lake.rejected(TRIPS).read(), "reject_reasons") == [
        ("bad_type",)
    ]
    rows_before_rebuild = collect_sorted_rows(read_silver(lake, SPECS[TRIPS]))
    assert rebuild_from_bronze(lake, SPECS[TRIPS]) == LoadCounters(
        4, 2, duplicates=1, rejected=1
    )
    assert (
        collect_sorted_rows(read_silver(lake, SPECS[TRIPS])),
        lake.bronze(TRIPS).version,
    ) == (rows_before_rebuild, 1)


def test_header_only_file_loads_zero_rows(lake, landing):
    path = landing.add(ZONES, "empty", [make_zone(1, "A")])
    path.write_text(path.read_text().splitlines()[0])
    assert ingest(lake, ZONE_SPEC, landing.path) == LoadCounters()
    assert (collect_zones(lake), lake.ledger(ZONES).count()) == ([], 1)


def test_rewritten_file_is_reported_and_reloaded_only_when_enabled(lake, landing):
    landing.add(ZONES, "zones", [make_zone(1, "Old")])
    ingest(lake, ZONE_SPEC, landing.path)
    os.utime(
        landing.add(ZONES, "zones", [make_zone(1, "New")]), (time.time(), time.time())
    )
    assert collect_sorted_rows(
        audit_landing(lake, ZONE_SPEC, landing.path), "file_state"
    ) == [("rewritten",)]
    assert ingest(lake, ZONE_SPEC, landing.path) == LoadCounters()
    ingest(lake, replace(ZONE_SPEC, reload_rewritten=True), landing.path)
    assert collect_zones(lake) == [(1, "New")]
    assert collect_sorted_rows(
        audit_landing(lake, ZONE_SPEC, landing.path), "file_state"
    ) == [("loaded",)]


def test_invalid_header_aborts_load_before_writing_data(lake, landing):
    landing.add(ZONES, "zones", [make_zone(1, "Harbor", note="?")])
    with pytest.raises(SchemaError, match="note"):
        ingest(lake, ZONE_SPEC, landing.path)
    assert not lake.bronze(ZONES).exists and not lake.ledger(ZONES).exists
    landing.add(ZONES, "zones", [make_zone(1, "Harbor")])
    ingest(lake, ZONE_SPEC, landing.path)
    assert collect_zones(lake) == [(1, "Harbor")]
    assert collect_run_log(lake, "status") == [("failed",), ("success",)]


def test_trip_load_requires_zone_table_and_counts_existing_rows_as_duplicates(
    lake, landing
):
    landing.add(
        TRIPS, "trips", [trip(), trip(), trip(tip_amount=2.0), trip(pu_location_id=9)]
    )
    with pytest.raises(MissingTableError, match=ZONES):
        ingest(lake, SPECS[TRIPS], landing.path)
    populate_silver(lake, taxi_trips=[trip()])
    assert ingest(lake, SPECS[TRIPS], landing.path) == LoadCounters(
        4, 1, duplicates=2, rejected=1
    )


@pytest.mark.parametrize(
    "merged", [False, True], ids=["before Silver", "before the ledger"]
)
def test_retry_after_failure_does_not_duplicate_rows(
    lake, landing, monkeypatch, merged
):
    original_merge = ingestion.merge

    def failing_merge(*args):
        if merged:
            original_merge(*args)
        raise OSError("x" * 2000)

    landing.add(ZONES, "first", [make_zone(1, "Harbor"), make_zone(None, "Nowhere")])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="x{2000}"):
        patch.setattr(ingestion, "merge", failing_merge)
        ingest(lake, ZONE_SPEC, landing.path)
    assert (lake.bronze(ZONES).count(), lake.ledger(ZONES).count()) == (2, 0)
    assert collect_run_log(lake, "status", "length(error_message)") == [
        ("failed", 1000)
    ]
    assert collect_run_log(lake, "processed_records", "rejected_records") == [(2, 1)]
    landing.add(ZONES, "second", [make_zone(2, "Hill")])
    ingest(lake, ZONE_SPEC, landing.path)
    assert (lake.bronze(ZONES).count(), lake.rejected(ZONES).count()) == (3, 1)
    assert collect_zones(lake) == [(1, "Harbor"), (2, "Hill")]


def test_uploads_succeed_or_fail_independently(spark, lake):
    header = "LocationID,Zone,Borough,service_zone\n"
    csv_by_file_id = {
        2: header + "1,Old\n1,Harbor\nx,Bad",
        1: header + "1,Older",
        3: "LocationID,Area\n1,A",
    }
    rows = [(file_id, ",", csv_text) for file_id, csv_text in csv_by_file_id.items()]
    uploads_df = create_local_df(spark, rows, UPLOADS_SCHEMA)
    assert collect_sorted_rows(
        ingest_uploads(lake, ZONE_SPEC, uploads_df, tag="monday")
    ) == [
        (1, "success", 1, 0, 0, 1, 0),
        (2, "success", 3, 1, 1, 0, 1),
        (3, "failed", 0, 0, 0, 0, 0),
    ]
    assert collect_zones(lake) == [(1, "Harbor")]
    rejected_df = lake.table("uploads", ZONES).read().filter("NOT accepted")
    schema_errors = collect_sorted_rows(
        rejected_df, "missing_columns", "unsupported_columns"
    )
    assert schema_errors == [(["Borough", "Zone", "service_zone"], ["Area"])]
