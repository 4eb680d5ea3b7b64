"""Tests that raw files and uploads are parsed using their own headers, regardless of layout."""

import csv
import io
import random
from dataclasses import replace
from pathlib import Path

import pytest

from kerbside.config.feeds import TRIPS, WEATHER, ZONES
from kerbside.frames import create_local_df
from kerbside.plans.ingest import read_landing_files
from kerbside.sources import listing
from kerbside.sources.columns import SchemaError, with_declared_types
from kerbside.sources.uploads import LINES_PER_BLOCK, read_uploads
from tests.comparison import collect_sorted_rows
from tests.samples import SPECS, trip, make_weather, make_zone

UPLOADS_SCHEMA = "file_id bigint, field_sep string, file_text string"


def reverse_column_order(row: dict) -> dict:
    return dict(reversed(row.items()))


@pytest.mark.parametrize("open_without_job", [0, 100], ids=["in tasks", "directly"])
def test_csv_columns_are_matched_by_name(spark, landing, monkeypatch, open_without_job):
    monkeypatch.setattr(listing, "FILES_WITHOUT_JOB", open_without_job)
    landing.add(WEATHER, "a", [make_weather(temp="1", temp_source='say "hi", twice')])
    landing.add(
        WEATHER,
        "deep/er/b",
        [reverse_column_order(make_weather(temp=" 2", humidity="50"))],
    )
    df = read_landing_files(spark, SPECS[WEATHER], landing.path)
    assert collect_sorted_rows(df, "temp", "temp_source", "humidity") == [
        (" 2", None, "50"),
        ("1", 'say "hi", twice', None),
    ]


def test_parquet_schema_may_drift_in_order_types_and_optional_columns(spark, landing):
    legacy_row = {
        name: value
        for name, value in trip(passenger_count=2.0).items()
        if name != "airport_fee"
    }
    landing.add(TRIPS, "old", [legacy_row], passenger_count="double")
    landing.add(TRIPS, "new", [reverse_column_order(trip(passenger_count=3))])
    spec = SPECS[TRIPS].with_optional("airport_fee")
    df = with_declared_types(read_landing_files(spark, spec, landing.path), spec)
    assert collect_sorted_rows(df, "passenger_count", "airport_fee") == [
        (2, None),
        (3, 0.5),
    ]
    assert dict(df.dtypes)["passenger_count"] == "int"


def test_file_names_may_contain_glob_characters_and_other_extensions_are_ignored(
    spark, landing
):
    names = [
        "a*",
        "ab",
        "[x]{y}",
        "100% caf\N{LATIN SMALL LETTER E WITH ACUTE} #1?",
        "x=1/%41",
    ]
    for location_id, name in enumerate(names):
        path = landing.add(ZONES, name, [make_zone(location_id, name)])
    path.with_name("upload.csv.tmp").write_text("half a fi")
    assert collect_sorted_rows(
        read_landing_files(spark, SPECS[ZONES], landing.path), "zone"
    ) == sorted(zip(names))


@pytest.mark.parametrize(
    ("options", "text"),
    [
        ({"delimiter": ";"}, "Zone;LocationID;Borough;service_zone\nA,B;1;North;x\n"),
        ({"header": False}, '1,North,"A,B",x\n'),
        (
            {},
            '\N{BYTE ORDER MARK}LocationID,Borough,Zone,service_zone\r\n1,North,"A,B",x',
        ),
        ({}, '\nLocationID,Zone,Zone,Borough,service_zone\n1,"A,B",other,North,x\n\n'),
    ],
)
def test_csv_dialects(spark, tmp_path, options, text):
    Path(tmp_path, "zones.csv").write_text(text, encoding="utf-8")
    spec = replace(SPECS[ZONES], options=options, folder=str(tmp_path))
    assert collect_sorted_rows(
        read_landing_files(spark, spec, "unused"), "location_id", "zone"
    ) == [("1", "A,B")]


def test_schema_error_reports_file_and_mismatched_columns(spark, landing):
    landing.add(ZONES, "good", [make_zone(1, "A")])
    landing.add(
        ZONES, "bad", [{"location_id": 2, "zone": "B", "borough": "North", "note": "?"}]
    )
    with pytest.raises(SchemaError, match=r"service_zone.*note.*bad\.csv"):
        read_landing_files(spark, SPECS[ZONES], landing.path)


def test_line_order_is_preserved_when_file_is_split_across_partitions(spark, landing):
    landing.add(ZONES, "long", [make_zone(n, "A") for n in range(2000)])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 5000)
    df = read_landing_files(session, SPECS[ZONES], landing.path)
    rows = collect_sorted_rows(
        df, "line_id", "int(location_id)", "spark_partition_id()"
    )
    assert [location_id for _, location_id, _ in rows] == list(range(2000))
    assert len({partition_id for *_, partition_id in rows}) > 3


def test_upload_fields_round_trip(spark):
    rng, spec = random.Random(5), SPECS[ZONES]
    source_columns = [column.source for column in spec.columns]
    uploads, expected = [], []
    for file_id, separator in enumerate(",;|\t.\\"):
        # Generate synthetic fields full of characters that require quoting.
        rows = [
            {
                name: "".join(rng.choices('a ,;|\t.\\"E', k=rng.randrange(5)))
                for name in source_columns
            }
            for _ in range(50)
        ]
        buffer = io.StringIO()
        writer = csv.DictWriter(
            buffer, rng.sample(source_columns, 4), delimiter=separator
        )
        writer.writeheader()
        writer.writerows(rows)
        uploads.append((file_id, separator, buffer.getvalue()))
        expected += [
            (file_id, n, *(v or None for v in r.values()))
            for n, r in enumerate(rows, 1)
        ]
    parsed_df = read_uploads(create_local_df(spark, uploads, UPLOADS_SCHEMA), spec)
    assert collect_sorted_rows(parsed_df, "file_no", "line_id", *spec.types) == expected


def test_large_upload_is_parsed_across_multiple_partitions(spark):
    line_count = 20 * LINES_PER_BLOCK + 1
    text = "LocationID\n" + "".join(f"{n}\n" for n in range(1, line_count + 1))
    parsed_df = read_uploads(
        create_local_df(spark, [(1, ",", text)], UPLOADS_SCHEMA), SPECS[ZONES]
    )
    rows = collect_sorted_rows(
        parsed_df, "line_id", "int(location_id)", "spark_partition_id()"
    )
    assert [row[:2] for row in rows] == [(n, n) for n in range(1, line_count + 1)]
    assert len({partition_id for *_, partition_id in rows}) > 3
