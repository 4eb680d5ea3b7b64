"""Read an archive of past batches: a folder with one Parquet table per feed, ``<name>.parquet``.

Each table holds the rows of every file received from its feed, with lowercase column names and
lineage columns that record each row's origin. Rows with the same ``batch_no`` and ``source_file``
came from the same file.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from kerbside.config.spec import DatasetSpec
from kerbside.sources.columns import conform_to_schema
from kerbside.storage import files

# Target archived bytes per task. The value is small because text compresses very well.
_TEXT_BYTES_PER_TASK = 128 * 1024
# At or above this many bytes per core, a scan already has enough input splits.
_MIN_BYTES_PER_CORE = 2 * 1024 * 1024


class Archive:
    """Read access to an archive's tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = folder
        self._tables: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            path = files.join(self._folder, f"{name}.parquet")
            self._tables[name] = self.spark.read.parquet(files.escape_glob(path))
        return self._tables[name]

    def as_delivered(self, spec: DatasetSpec) -> DataFrame:
        """Return a feed's rows with the original column names from its source files."""
        df = self.table(spec.name)
        source_names = {
            c.source.lower().replace(" ", "_"): c.source for c in spec.columns
        }
        return df.toDF(*(source_names.get(name, name) for name in df.columns))

    def raw_rows(self, spec: DatasetSpec) -> DataFrame:
        """Return a feed's rows conformed to the Bronze schema."""
        return conform_to_schema(self.as_delivered(spec), spec)


def repartition_small_csv(
    df: DataFrame, spec: DatasetSpec, by: str = "line_id"
) -> DataFrame:
    """Repartition a small table of CSV rows to increase parallelism before parsing.

    Small tables have fewer input splits than there are cores. Large tables are returned unchanged.
    """
    if spec.format != "csv":
        return df
    size_bytes = files.get_input_size(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not 2 * _TEXT_BYTES_PER_TASK <= size_bytes < cores * _MIN_BYTES_PER_CORE:
        return df
    return df.repartition(
        min(cores, math.ceil(size_bytes / _TEXT_BYTES_PER_TASK)), expr(by)
    )
