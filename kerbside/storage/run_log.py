"""The run log: one row for every attempt to load a dataset."""

from dataclasses import astuple, dataclass
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark.sql import DataFrame

from kerbside.config.spec import DatasetSpec
from kerbside.frames import create_local_df
from kerbside.storage import files
from kerbside.storage.lake import Lake

LAYER = "run_log"
SCHEMA = (
    "dataset_name string, schema_version bigint, processed_records bigint, "
    "inserted_records bigint, duplicate_records bigint, rejected_records bigint, "
    "validation_failures bigint, execution_time_seconds double, status string, "
    "error_message string, ingestion_timestamp timestamp_ntz"
)
SUCCESS = "success"
NO_NEW_FILES = "no_new_files"
FAILED = "failed"
MAX_MESSAGE_LENGTH = 1000


@dataclass(frozen=True)
class LoadCounters:
    """Row counts for a load. Rows that are not inserts, duplicates or rejects updated an existing key."""

    processed: int = 0
    inserted: int = 0
    duplicates: int = 0
    rejected: int = 0


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, which is how the lake stores timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


def get_log_folder(lake: Lake) -> str:
    return lake.path(LAYER)


def log_run(
    lake: Lake,
    spec: DatasetSpec,
    status: str,
    counters: LoadCounters,
    elapsed_seconds: float,
    error_message: str | None = None,
    tag: str | None = None,
) -> None:
    """Append one log row. Each dataset has its own folder so that datasets can load concurrently.

    A successful load with a ``tag`` is logged only once, even if the load is retried.
    """
    folder = lake.location(LAYER, spec.name)
    if tag and status == SUCCESS:
        if has_succeeded(lake, spec, tag):
            return
        folder = _get_success_folder(lake, spec, tag)
    counts = (*astuple(counters), counters.rejected)
    error_message = error_message and error_message[:MAX_MESSAGE_LENGTH]
    row = (
        spec.name,
        spec.schema_version,
        *counts,
        elapsed_seconds,
        status,
        error_message,
        utc_now(),
    )
    create_local_df(lake.spark, [row], SCHEMA).write.parquet(folder, mode="append")


def has_succeeded(lake: Lake, spec: DatasetSpec, tag: str) -> bool:
    return bool(
        files.glob_paths(lake.spark, _get_success_folder(lake, spec, tag), "*.parquet")
    )


def read_run_log(lake: Lake) -> DataFrame:
    """Read the logs of all datasets, including custom locations. Empty before the first run."""
    folders = (lake.location(LAYER, name) for name in lake.names(LAYER))
    paths = [
        files.escape_glob(folder)
        for folder in folders
        if files.exists(lake.spark, folder)
    ]
    return lake.spark.read.schema(SCHEMA).parquet(*paths, recursiveFileLookup=True)


def _get_success_folder(lake: Lake, spec: DatasetSpec, tag: str) -> str:
    return files.join(lake.location(LAYER, spec.name), f"load-{quote(tag, safe='')}")
