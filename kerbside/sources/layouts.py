"""Group raw files by layout (physical schema), reading only CSV headers and Parquet footers.

Spark applies one schema to all files in a scan. CSV files with a different column order would be
silently misread, and Parquet files with a different numeric type would fail. Files with the same
layout can share a scan, so a load needs one scan per layout regardless of the number of files.
"""

import csv
import gzip
import io
import json
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame

from kerbside.config.spec import DatasetSpec
from kerbside.frames import create_local_df
from kerbside.sources import listing
from kerbside.storage.scratch import materialize

_SCHEMA = "file_path string, layout string"


def with_layouts(files_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Return each ``file_path`` with its ``layout``, as a snapshot unaffected by later arrivals."""
    read_layout = _make_layout_reader(spec)

    def add_layout_column(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts = [read_layout(path) for path in batch["file_path"].to_pylist()]
            yield batch.append_column("layout", pa.array(layouts, pa.string()))

    paths_df = files_df.select("file_path")
    first_paths = [path for (path,) in paths_df.take(listing.FILES_WITHOUT_JOB + 1)]
    if len(first_paths) > listing.FILES_WITHOUT_JOB:
        return materialize(paths_df.mapInArrow(add_layout_column, _SCHEMA))
    with ThreadPoolExecutor() as pool:
        layout_rows = zip(first_paths, pool.map(read_layout, first_paths), strict=True)
    return create_local_df(files_df.sparkSession, layout_rows, _SCHEMA).coalesce(1)


def column_names(layout: str) -> list[str]:
    """Return the column names from a layout, a JSON list of (name, type) pairs in file order."""
    return [name for name, _ in json.loads(layout)]


def _make_layout_reader(spec: DatasetSpec) -> Callable[[str], str]:
    """Return a function that reads a file's layout as JSON. Executors don't need this package."""
    is_parquet = spec.format == "parquet"
    is_gzipped = spec.gzipped
    separator = spec.options.get("sep", spec.options.get("delimiter", ","))
    encoding = spec.options.get("encoding", "utf-8")
    resolve_path = listing.make_path_resolver()
    if not is_parquet and not spec.options.get("header", True):
        declared_layout = json.dumps(
            [(column.source, "string") for column in spec.columns]
        )
        return lambda path: declared_layout

    def read_layout(path: str) -> str:
        fs, fs_path = resolve_path(path)
        with fs.open_input_file(fs_path) as file:
            if is_parquet:
                return json.dumps(
                    [(c.name, str(c.type)) for c in parquet.read_schema(file)]
                )
            byte_stream = gzip.GzipFile(fileobj=file, mode="rb") if is_gzipped else file
            text_stream = io.TextIOWrapper(
                byte_stream, encoding, errors="replace", newline=""
            )
            lines = (
                line.removeprefix("\N{BYTE ORDER MARK}")
                for line in text_stream
                if line.strip()
            )
            header = next(csv.reader(lines, delimiter=separator), [])
            return json.dumps([(name, "string") for name in header])

    return read_layout
