"""Sample row factories for the four feeds, and helpers to build files and DataFrames from them.

All data is synthetic. Each row is a dict keyed by table column name.
"""

import csv
import os
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from kerbside.config.feeds import AIR_QUALITY, TRIPS, WEATHER, ZONES
from kerbside.config.spec import LINEAGE_COLUMNS, DatasetSpec, load_datasets
from kerbside.frames import create_local_df
from kerbside.functions.sql import to_ddl_schema
from kerbside.plans.ingest import backfill
from kerbside.plans.run import for_each_dataset
from kerbside.storage.lake import Lake

SPECS = load_datasets()

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_zone(
    location_id: int | None, name: str | None, borough: str | None = "North", **changes
) -> dict:
    row = {
        "location_id": location_id,
        "borough": borough,
        "zone": name,
        "service_zone": "Inner",
    }
    return row | changes


def trip(pickup: str = "2024-01-15 08:30", **changes) -> dict:
    pickup_ts = datetime.fromisoformat(pickup)
    defaults = {
        name: 0.5 if dtype == "double" else 1
        for name, dtype in SPECS[TRIPS].types.items()
    }
    return defaults | {
        "tpep_pickup_datetime": pickup_ts,
        "tpep_dropoff_datetime": pickup_ts + timedelta(minutes=12),
        "trip_distance": 2.5,
        "store_and_fwd_flag": "N",
        "do_location_id": 2,
        "fare_amount": 12.1,
        **changes,
    }


def make_weather(time: str = "2024-01-15 08:00", **changes) -> dict:
    ts = datetime.fromisoformat(time)
    time_parts = {
        part: str(getattr(ts, part)) for part in ("year", "month", "day", "hour")
    }
    measurements = {"temp": "4.5", "rhum": "60", "prcp": "0.0", "coco": "2"}
    return _make_null_row(WEATHER) | time_parts | measurements | changes


def air(time: str = "2024-01-15 08:00", **changes) -> dict:
    date_str, time_str = time.split()
    return _make_null_row(AIR_QUALITY) | {
        "state_code": "61",
        "county_code": "002",
        "site_num": "0001",
        "parameter_code": "71250",
        "poc": "1",
        "parameter_name": "Fine dust",
        "date_local": date_str,
        "time_local": time_str,
        "date_gmt": date_str,
        "sample_measurement": "8.0",
        "units_of_measure": "Micrograms per cubic meter",
        "state_name": "New York",
        "county_name": "Queens",
        **changes,
    }


def _make_null_row(dataset: str) -> dict:
    return dict.fromkeys(
        column.name for column in SPECS[dataset].columns if not column.optional
    )


TWO_ZONES = [make_zone(1, "Harbor"), make_zone(2, "Hill", "South")]


def get_raw_types(spec: DatasetSpec) -> dict[str, str]:
    """Return a feed's raw column types: all strings for CSV, int widened to bigint for Parquet."""
    if spec.format == "csv":
        return dict.fromkeys(spec.types, "string")
    return {
        name: "bigint" if dtype == "int" else dtype
        for name, dtype in spec.types.items()
    }


def make_arrow_table(rows: Sequence[dict], types: dict[str, str]) -> pa.Table:
    schema = pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in types.items())
    return pa.Table.from_pylist(list(rows), schema)


def make_raw_df(
    spark: SparkSession, spec: DatasetSpec, rows: Sequence[dict]
) -> DataFrame:
    """Build a DataFrame with the Bronze schema. Rows default to batch 1 and sequential line IDs."""
    types = get_raw_types(spec) | LINEAGE_COLUMNS

    def to_record(line_id: int, row: dict) -> list:
        row = {"batch_no": 1, "line_id": line_id, "source_file": "sample"} | row
        fields = ((row.get(name), dtype) for name, dtype in types.items())
        return [
            str(v) if dtype == "string" and v is not None else v for v, dtype in fields
        ]

    records = [to_record(line_id, row) for line_id, row in enumerate(rows, start=1)]
    return create_local_df(spark, records, to_ddl_schema(types.items())).coalesce(2)


def populate_silver(lake: Lake, **rows_by_dataset: Sequence[dict]) -> None:
    """Merge each dataset's rows into Silver, seeding two zones if none exist or are given."""
    if not lake.silver(ZONES).exists:
        rows_by_dataset.setdefault(ZONES, TWO_ZONES)

    def merge_dataset(spec: DatasetSpec) -> None:
        backfill(lake, spec, make_raw_df(lake.spark, spec, rows_by_dataset[spec.name]))

    for_each_dataset(lake, map(SPECS.get, rows_by_dataset), merge_dataset)


class LandingArea:
    """A test landing area where each added file's mtime is one second after the previous one's."""

    def __init__(self, root: Path) -> None:
        self.path = str(root)
        self._clock = datetime(2024, 7, 1).timestamp()

    def add(self, dataset: str, name: str, rows: Sequence[dict], **types: str) -> Path:
        """Write rows to a single raw file, taking the columns and their order from the first row."""
        spec = SPECS[dataset]
        path = Path(self.path, spec.folder, f"{name}.{spec.format}")
        path.parent.mkdir(parents=True, exist_ok=True)
        source_names = {column.name: column.source for column in spec.columns}
        header = [source_names.get(column, column) for column in rows[0]]
        if spec.format == "csv":
            with path.open("w", newline="", encoding="utf-8") as file:
                csv.writer(file).writerows(
                    [header, *(map(row.get, rows[0]) for row in rows)]
                )
        else:
            types = get_raw_types(spec) | types
            table = make_arrow_table(
                rows, {column: types[column] for column in rows[0]}
            )
            parquet.write_table(table.rename_columns(header), path)
        self._clock += 1
        os.utime(path, (self._clock, self._clock))
        return path
