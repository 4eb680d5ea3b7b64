"""A small test archive with a regular demand pattern and a wide range of edge-case rows.

All data is synthetic, including the malformed text.
"""

import csv
import io
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

from kerbside.config.feeds import AIR_QUALITY, TRIPS, WEATHER, ZONES
from kerbside.storage import run_log
from tests.samples import (
    SPECS,
    air,
    make_arrow_table,
    get_raw_types,
    trip,
    make_weather,
    make_zone,
)

# Offset the IDs so these rows can be appended to another archive without collisions.
FIRST_ID = 1_000_000

_ZONE_NAMES = [
    "Harbor",
    "harbor",
    'The "Old", Mill',
    "\N{GRINNING FACE}",
    "\N{FULLWIDTH TILDE}",
]

# Schemas of the non-feed tables.
_SCHEMAS = {
    "air_csv_files": "file_id bigint, file_path string, field_sep string, file_text string",
    "run_log": run_log.SCHEMA,
    "landing_files": "file_path string, dataset_name string, dataset_format string, "
    "size_bytes bigint, modified_at timestamp_ntz",
    "processed_files": "dataset_name string, file_path string, processed_at timestamp_ntz",
    "demand_requests": "request_id bigint, pickup_zone string, pickup_borough string, "
    "hour_of_day int, day_of_week int, month int, temp double, rhum double, prcp double, "
    "air_quality_measurement double",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
    "c_mktsegment string",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderdate timestamp_ntz, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
    "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
    "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz",
}


def build_edge_case_tables() -> dict[str, pa.Table]:
    """Build the archive's tables, keyed by table name."""
    feed_rows = {
        TRIPS: _generate_trips(),
        ZONES: _generate_zones(),
        WEATHER: _generate_weather(),
        AIR_QUALITY: _generate_air_readings(),
    }
    non_feed_rows = {
        "air_csv_files": _generate_uploads(),
        "run_log": _generate_runs(),
        "landing_files": _generate_landing_files(),
        "processed_files": _generate_processed_files(),
        "demand_requests": _generate_requests(),
        **_generate_sales_tables(),
    }
    tables = {
        name: _to_archive_table(name, list(rows)) for name, rows in feed_rows.items()
    }
    for name, rows in non_feed_rows.items():
        types = dict(column.split() for column in _SCHEMAS[name].split(", "))
        tables[name] = make_arrow_table(
            [dict(zip(types, row, strict=True)) for row in rows], types
        )
    return tables


def write_archive(
    folder: Path, tables: dict[str, pa.Table], base_archive: Path | None = None
) -> str:
    """Write tables to `folder` as Parquet, prepending the rows from `base_archive` if given."""
    for name, table in tables.items():
        if base_archive:
            base_table = parquet.read_table(base_archive / f"{name}.parquet")
            table = pa.concat_tables([base_table, table], promote_options="default")
        parquet.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _to_archive_table(dataset: str, rows: Sequence[dict]) -> pa.Table:
    spec = SPECS[dataset]
    types = {"line_id": "bigint"} if spec.format == "csv" else {}
    types |= spec.types if dataset == ZONES else get_raw_types(spec)
    types |= {"batch_no": "int", "source_file": "string"}
    lineage = {"batch_no": 1, "source_file": f'raw/{dataset}/a, "b" *.{spec.format}'}
    table = make_arrow_table(
        [lineage | {"line_id": n} | r for n, r in enumerate(rows, FIRST_ID)], types
    )
    renames = {c.name: c.source.lower().replace(" ", "_") for c in spec.columns}
    return table.rename_columns(
        [renames.get(name, name) for name in table.column_names]
    )


def _generate_hours() -> Iterator[tuple[datetime, int]]:
    """Yield (timestamp, batch_no) for an off-peak and a peak hour every 4 days over 7 months."""
    for day in range(0, 213, 4):
        for hour in (3, 18):
            ts = datetime(2023, 12, 1, hour) + timedelta(days=day)
            yield ts, {4: 2, 5: 3, 6: 4}.get(ts.month, 1)


def _generate_zones() -> Iterator[dict]:
    yield from (make_zone(n, name) for n, name in enumerate(_ZONE_NAMES, start=1))
    yield make_zone(None, "Nowhere")
    yield make_zone(6, " NA ", None)
    yield make_zone(7, "two\nlines", "back\\slash")
    yield make_zone(8, "tab\t", "return\r")
    yield make_zone(9, "#hash\r\n", '""')
    yield make_zone(2**40, "Harbor", " South ")
    yield make_zone(2, "harbor", "South", service_zone=None, batch_no=2)
    yield make_zone(10, "Opens late", batch_no=2)
    yield make_zone(None, "Nowhere", batch_no=7)


def _generate_trips() -> Iterator[dict]:
    for ts, batch_no in _generate_hours():
        for location_id in range(1, 6):
            for n in range(
                1 + (ts.hour == 18) * (7 if location_id == 1 else ts.day % 2)
            ):
                fare = 10 + n * 1.45 + ts.day / 100
                yield trip(
                    str(ts),
                    pu_location_id=location_id,
                    fare_amount=fare,
                    batch_no=batch_no,
                )
    for flag, batch_no in [
        ("N", 1),
        ("N", 1),
        (" N ", 4),
        ("N\t", 4),
        ("NA", 2),
        (None, 3),
    ]:
        yield trip(store_and_fwd_flag=flag, batch_no=batch_no)
    for amount in (
        0.0,
        -0.0,
        1e7,
        9_999_999.99,
        5e-4,
        0.001,
        -0.6,
        1.005,
        1.25e12,
        None,
    ):
        yield trip("2024-02-29 23:59:59", fare_amount=amount)
    for count in (None, 0, -1, 2**31 - 1, 2**31, -(2**40)):
        yield trip("2024-05-01 00:00", passenger_count=count, batch_no=3)
    for location_id in (None, 0, -5, 6, 7, 8, 9, 10, 2**40):
        yield trip("2024-06-01 00:00", pu_location_id=location_id, batch_no=4)
        yield trip("2024-06-01 00:00", do_location_id=location_id, batch_no=4)
    for time in (
        "2024-03-10 02:30",
        "2024-03-10 03:30",
        "2023-12-15",
        "2024-01-15 08:30:00.120",
    ):
        yield trip(time)
    for time in ("1500-06-15 10:20", "1969-12-31 23:59:59.5", "2025-11-02 01:30"):
        yield trip(time, batch_no=2)
    yield trip(payment_type=2**33, trip_distance=-1.0, tpep_dropoff_datetime=None)
    yield trip(
        tpep_dropoff_datetime=datetime(2024, 1, 14, 0, 0, 0, 999_999),
        trip_distance=None,
    )
    yield trip("2023-12-20 10:00", trip_distance=500.0, batch_no=5)
    yield trip("2023-12-20 10:00", trip_distance=500.0, batch_no=6)
    yield dict.fromkeys(trip())


def _generate_weather() -> Iterator[dict]:
    for ts, batch_no in _generate_hours():
        yield make_weather(
            str(ts), temp=str(ts.day / 2), coco=str(1 + ts.day % 2), batch_no=batch_no
        )
    raw_numbers = [
        "03",
        "3.7",
        "+2",
        "-0.5",
        " 4 ",
        "4\t",
        "1E1",
        "1,5",
        "NaN",
        "1f",
        ".5",
        "n/a",
    ]
    raw_numbers += [
        "2147483648",
        "",
        "N/A",
        "\N{ARABIC-INDIC DIGIT THREE}",
        "5\n",
        "0x10",
        "- 1",
    ]
    for hour, text in enumerate(raw_numbers):
        yield make_weather(f"2024-02-02 {hour:02d}:00", coco=text)
        yield make_weather(f"2024-02-04 {hour:02d}:00", temp=text)
    for name, text in [
        ("rhum", "100"),
        ("rhum", "100.1"),
        ("prcp", "-0.1"),
        ("snwd", "-1"),
    ]:
        yield make_weather(**{name: text}, temp_source=' "x", y ')
    for name, text in [("hour", "24"), ("day", "32"), ("year", "0"), ("year", "10000")]:
        yield make_weather(**{name: text})
    yield make_weather("2024-03-10 02:00", temp="2")
    yield make_weather("2024-03-10 03:00", temp="3")
    yield make_weather(
        "2024-02-29 23:00", temp=None, coco="NA", humidity="55.5", batch_no=4
    )
    yield make_weather("2024-02-29 23:00", temp="-7")
    yield make_weather("2024-03-10 02:00", rhum="err", batch_no=4)
    yield make_weather("0001-01-01 00:00")
    yield dict.fromkeys(make_weather())


def _generate_edge_case_readings() -> Iterator[dict]:
    yield air(sample_measurement="9.9")
    yield air(
        "2024-01-15 08:30", sample_measurement="10.1", method_name='a "b"; c, d|e'
    )
    for text in ("24:00", "7:00", "07:60", "07:00:00", " 07:00 ", "07:00\t", None):
        yield air(time_local=text)
    for text in (
        "2024-02-30",
        "2024-1-5",
        "2024",
        "2024-01-05 00:00",
        "1582-10-10",
        "NULL",
    ):
        yield air(date_local=text)
        yield air("2024-01-16 01:00", date_of_last_change=text)
    yield air("2024-01-17 01:00", sample_measurement="<0.5", mdl="8,4", site_num="NA")
    yield air("2024-03-10 02:00", sample_measurement="-1")
    yield air("2024-03-10 02:00", sample_measurement="25", poc="1.0")
    yield air("2024-03-10 02:00", county_code="2", sample_measurement=None)
    yield air("2024-03-10 03:00", county_code="003", county_name="queens")
    yield air("2024-03-10 03:00", state_code="62", state_name="Elsewhere")
    yield air("2024-02-29 23:00", county_name=" Kings ")


def _generate_air_readings() -> Iterator[dict]:
    qualifiers = [
        None,
        "07",
        "7",
        "a/b=c%41 *",
        "A",
        "a",
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
    ]
    for batch_no, shift in ((1, 0), (4, 1)):
        for hour in range(len(qualifiers)):
            qualifier = qualifiers[hour - shift]
            yield air(
                f"2024-01-03 {hour:02d}:00", qualifier=qualifier, batch_no=batch_no
            )
    for ts, batch_no in _generate_hours():
        yield air(
            f"{ts:%Y-%m-%d %H:%M}", sample_measurement=str(ts.day), batch_no=batch_no
        )
    yield from _generate_edge_case_readings()
    yield air(
        "2024-02-29 23:00", county_name="Moved away", county_code=" 002", batch_no=4
    )
    yield air("2024-03-10 02:00", aqi="high", batch_no=4)
    yield air(sample_measurement="9.90", batch_no=4)
    yield air("2024-06-01 00:00", aqi="41", batch_no=4)
    yield air("2024-06-01 00:00", aqi="42", batch_no=5)
    yield air("2030-01-01 24:00", batch_no=4)
    yield dict.fromkeys(air())


def _generate_uploads() -> Iterator[tuple]:
    source_names = {column.name: column.source for column in SPECS[AIR_QUALITY].columns}

    def to_csv(columns: list[str], separator: str = ",", **dialect) -> str:
        buffer = io.StringIO()
        writer = csv.writer(buffer, delimiter=separator, **dialect)
        writer.writerow(source_names.get(name, name) for name in columns)
        writer.writerows(
            map(row.get, columns) for row in _generate_edge_case_readings()
        )
        return buffer.getvalue()

    required_columns = list(air())
    header, line, *_ = to_csv(required_columns).splitlines()
    uploads = [
        (",", to_csv(required_columns)),
        (
            ";",
            to_csv(
                ["aqi", *reversed(required_columns)], ";", quoting=csv.QUOTE_ALL
            ).rstrip(),
        ),
        (
            "|",
            to_csv(
                [*required_columns, "zeta", "Alpha", "zeta"], "|", lineterminator="\n\n"
            ),
        ),
        (",", to_csv(required_columns[2:]).replace("POC", "poc")),
        (",", f"\r\n\n{header},POC\n{line},7\n61,002\n{line},7,surplus\n \n,,,"),
        (
            ";",
            to_csv(required_columns, quoting=csv.QUOTE_NONE, escapechar="\\").replace(
                '"', ""
            ),
        ),
        (",", header),
        (",", "\r\n"),
        (",", ""),
    ]
    for file_id, (separator, content) in enumerate(uploads, FIRST_ID):
        yield file_id, f"uploads/{file_id}.csv", separator, content


def _generate_runs() -> Iterator[tuple]:
    noon = datetime(2024, 3, 10, 12)
    for seconds in (12.10, 13.55):
        yield "Meters", 1, 10, 6, 1, 3, 3, seconds, "success", None, noon
    for message in (
        None,
        "",
        "zwei\nZeilen \N{GRINNING FACE}",
        "zwei\nZeilen \N{GRINNING FACE}",
    ):
        yield "meters", 2, 0, 0, 0, 0, 0, 1.005, "failed", message, noon - timedelta(
            hours=9.5
        )
    yield "meters ", 1, 0, 0, 0, 0, 2**40, 0.125, "Failed", "other case", noon


def _generate_landing_files() -> Iterator[tuple]:
    noon = datetime(2024, 6, 1, 12)
    for name in (
        "new.csv",
        ".hidden.csv",
        "upper.CSV",
        "packed.csv.gz",
        "old.csv",
        "again.csv",
    ):
        yield f"odd/{name}", "meters", "CSV", 0, noon
    yield "odd/p.parquet", "pumps", "json", 9, noon


def _generate_processed_files() -> Iterator[tuple]:
    noon = datetime(2024, 6, 1, 12)
    for name, hours in [
        ("old", -1),
        ("old", 0),
        ("old", 0),
        ("again", -1),
        ("gone", 0),
    ]:
        yield "meters", f"odd/{name}.csv", noon + timedelta(hours=hours)
    yield "Meters", "odd/new.csv", noon
    yield "meters", "odd/upper.CSV", noon


def _generate_requests() -> Iterator[tuple]:
    default_features = (3, 6, 8.0, 60.0, 0.0, 16.0)
    requests = [
        ("Harbor", "North", 18, *default_features),
        ("Harbor", "North", 18, *default_features),
        ("Harbor", "North", 3, *default_features),
        ("Harbor ", "north", 18, *default_features),
        ("", "", 18, *default_features),
        ("Harbor", "North", 99, -1, 13, 1e9, -5.0, float("inf"), float("nan")),
        (None,) * 9,
    ]
    for request_id, features in enumerate(requests, FIRST_ID):
        yield request_id, *features


def _generate_sales_tables() -> dict[str, list[tuple]]:
    pre_epoch = datetime(1969, 12, 31, 23, 59)
    orders = [
        (FIRST_ID, pre_epoch),
        (FIRST_ID + 1, pre_epoch),
        (FIRST_ID + 2, None),
        (None, pre_epoch),
        (-1, None),
    ]
    line_items = [
        (0, "N"),
        (0, " N "),
        (0, "n"),
        (0, None),
        (0, "NA"),
        (1, "N"),
        (1, "N"),
        (9, "N"),
    ]
    return {
        "customer": [
            (n, None, 1, balance, "NA")
            for n, balance in enumerate([0.0, -0.01, None], FIRST_ID)
        ],
        "orders": [
            (n, cust_key, "O", 1.0, ts, None)
            for n, (cust_key, ts) in enumerate(orders, FIRST_ID)
        ],
        "lineitem": [
            (FIRST_ID + n, *[None] * 7, flag, "O", pre_epoch) for n, flag in line_items
        ],
    }
