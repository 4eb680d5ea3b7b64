"""Read raw CSV and Parquet files into the Bronze schema."""

import math
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbside.config.spec import LINEAGE_COLUMNS, DatasetSpec
from kerbside.frames import aggregate, union_with_type_widening
from kerbside.functions.sql import quoted, to_ddl_schema
from kerbside.sources.columns import check_columns, conform_to_schema
from kerbside.sources.layouts import column_names, with_layouts
from kerbside.storage import files
from kerbside.storage.scratch import materialize

# Spark's reader takes a list of paths, so they are collected in batches of roughly this size.
FILES_PER_SCAN = 50_000

# Files have a header row, and quotes inside a field are escaped by doubling them.
CSV_DIALECT = {"header": True, "escape": '"'}


def get_reader_options(spec: DatasetSpec) -> dict[str, Any]:
    return (
        {**CSV_DIALECT, **spec.options} if spec.format == "csv" else dict(spec.options)
    )


class RawFiles:
    """Reader for any number of a dataset's files, listed in a DataFrame with a ``file_path`` column.

    The files may differ in column order, optional columns and numeric types. The columns of every
    file are validated up front; a file that violates the dataset spec raises SchemaError.
    """

    def __init__(
        self,
        spark: SparkSession,
        listing_df: DataFrame,
        spec: DatasetSpec,
        files_per_scan: int = FILES_PER_SCAN,
    ) -> None:
        self.listing = with_layouts(listing_df, spec)
        self._spark = spark
        self._spec = spec
        self._files_per_scan = files_per_scan
        self._counts: dict[str, int] = {}
        layouts_df = aggregate(
            self.listing, ["layout"], n="count(*)", example="min(file_path)"
        )
        for layout, file_count, example_path in layouts_df.toLocalIterator():
            check_columns(spec, column_names(layout), example_path)
            self._counts[layout] = file_count

    def __len__(self) -> int:
        return sum(self._counts.values())

    def scans(self) -> Iterator[DataFrame]:
        """Yield one DataFrame in the Bronze schema per batch of files with the same layout."""
        for layout, file_count in sorted(self._counts.items()):
            paths_df = self.listing.filter(col("layout") == layout).select("file_path")
            num_batches = math.ceil(file_count / self._files_per_scan)
            for batch_index in range(num_batches):
                batch_df = paths_df.filter(
                    f"pmod(hash(file_path), {num_batches}) = {batch_index}"
                )
                if paths := [files.escape_glob(path) for (path,) in batch_df.collect()]:
                    raw_df = _scan(self._spark, self._spec, column_names(layout), paths)
                    yield conform_to_schema(_with_source_metadata(raw_df), self._spec)

    def read(self) -> DataFrame:
        """Return all rows as one DataFrame. Above ``files_per_scan`` files, materialize each batch."""
        exceeds_limit = len(self) > self._files_per_scan
        return union_with_type_widening(
            [materialize(df) if exceeds_limit else df for df in self.scans()]
        )


def _scan(
    spark: SparkSession, spec: DatasetSpec, header: list[str], paths: list[str]
) -> DataFrame:
    reader = spark.read.options(**get_reader_options(spec))
    if spec.format == "parquet":
        return reader.parquet(*paths)
    unique_names = [
        f"{name}#{i}" if name in header[:i] else name for i, name in enumerate(header)
    ]
    schema = to_ddl_schema((name, "string") for name in unique_names)
    return reader.csv(paths, schema).drop(*set(unique_names).difference(header))


def _with_source_metadata(df: DataFrame) -> DataFrame:
    """Add the lineage columns that the files lack. A missing ``batch_no`` is left null.

    Without a ``line_id`` column, files are ordered by modification time and lines by position. A
    split has fewer rows than bytes, so its start offset plus the row index within the task stays
    below the next split's offset. This keeps large files splittable and avoids a shuffle.
    """
    source_columns = set(df.columns)
    task_row_index = (
        "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
    )
    defaults = {
        "batch_no": "NULL",
        "file_no": (
            "NULL"
            if "line_id" in source_columns
            else "unix_millis(_metadata.file_modification_time)"
        ),
        "line_id": f"_metadata.file_block_start + ({task_row_index})",
        "source_file": "_metadata.file_path",
    }
    lineage_exprs = [
        f"try_cast({name if name in source_columns else defaults[name]} AS {data_type}) AS {name}"
        for name, data_type in LINEAGE_COLUMNS.items()
    ]
    return df.selectExpr(
        *(quoted(c) for c in df.columns if c not in defaults), *lineage_exprs
    )
