"""Scratch storage for intermediate results that survives executor loss."""

from functools import cache
from tempfile import TemporaryDirectory
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from kerbside.storage import files

_LOCK = Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    with _LOCK:
        return _get_local_temp_folder().name


@cache
def _get_local_temp_folder() -> TemporaryDirectory:
    """Return a per-process temporary folder that is deleted on exit."""
    return TemporaryDirectory(prefix="kerbside-", ignore_cleanup_errors=True)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty subfolder of the shared folder that lasts until the application exits."""
    return files.create_temp_folder(spark, get_shared_folder(spark), "kerbside")


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch and read it back, truncating its lineage and exposing its size."""
    spark = df.sparkSession
    path = files.join(create_scratch_folder(spark), "rows")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(files.escape_glob(path))
