"""Recursive, distributed file listing.

Spark's file index skips empty files and names that start with ``_`` or ``.``, and collects the
rest on the driver. This module lists folders in Spark tasks and keeps the result as a DataFrame.
"""

import re
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.frames import get_target_parallelism
from kerbside.storage import files
from kerbside.storage.scratch import materialize

# Up to this many files, listing or opening them on the driver is faster than starting a Spark job.
FILES_WITHOUT_JOB = 256

# Number of folder levels distributed across tasks. Each task then lists its subtrees recursively.
_DISTRIBUTED_LEVELS = 2


def make_path_resolver() -> Callable[[str], tuple[FileSystem, str]]:
    """Return a function mapping Spark paths to PyArrow paths. Executors don't need this package."""

    def resolve_path(path: str) -> tuple[FileSystem, str]:
        uri = quote(re.sub(r"^s3[an]:", "s3:", path), safe="/:@")
        return FileSystem.from_uri(f"file:{uri}" if uri.startswith("/") else uri)

    return resolve_path


def list_files_recursive(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list files with their ``file_path``, ``size_bytes`` and ``modified_at`` (UTC)."""
    resolve_path = make_path_resolver()
    arrow_schema = pa.schema(
        {
            "file_path": pa.string(),
            "size_bytes": pa.int64(),
            "modified_at": pa.timestamp("us"),
            "is_folder": pa.bool_(),
        }
    )

    def expand_folders(
        entries: pa.RecordBatch, recursive: bool
    ) -> Iterator[pa.RecordBatch]:
        is_folder = entries["is_folder"].to_numpy(zero_copy_only=False)
        yield entries.filter(~is_folder)
        for path in entries["file_path"].filter(is_folder).to_pylist():
            fs, fs_path = resolve_path(path)
            file_infos = fs.get_file_info(FileSelector(fs_path, True, recursive))
            columns = [
                [path + info.path.removeprefix(fs_path) for info in file_infos],
                [info.size for info in file_infos],
                [info.mtime for info in file_infos],
                [info.type == FileType.Directory for info in file_infos],
            ]
            yield pa.record_batch(columns, schema=arrow_schema)

    def make_folder_expander(recursive: bool) -> Callable:
        return lambda batches: (
            expanded
            for batch in batches
            for expanded in expand_folders(batch, recursive)
        )

    spark_schema = from_arrow_schema(arrow_schema, prefer_timestamp_ntz=True)
    root = [{"file_path": files.qualify_path(spark, folder), "is_folder": True}]
    root = pa.RecordBatch.from_pylist(root, arrow_schema)
    if files.has_at_most_entries(spark, folder, FILES_WITHOUT_JOB):
        entries_df = spark.createDataFrame(
            pa.table(pa.concat_batches(expand_folders(root, True))), spark_schema
        )
    else:
        entries_df = spark.createDataFrame(pa.table(root), spark_schema)
        for _ in range(_DISTRIBUTED_LEVELS):
            entries_df = entries_df.mapInArrow(
                make_folder_expander(False), spark_schema
            )
            entries_df = entries_df.repartition(
                get_target_parallelism(spark), "file_path"
            )
        entries_df = materialize(
            entries_df.mapInArrow(make_folder_expander(True), spark_schema)
        )
    return entries_df.where("NOT is_folder").drop("is_folder")
