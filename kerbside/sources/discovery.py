"""Discover files in the landing area and compare them with the ledger of processed files.

The listing and ledger are joined as DataFrames, so the unbounded ledger is never collected.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbside.config.spec import DatasetSpec
from kerbside.frames import aggregate
from kerbside.functions.sql import literal
from kerbside.sources.listing import list_files_recursive
from kerbside.storage import files

FILE_KEY = ["dataset_name", "file_path"]

# The reason a file cannot be loaded, or null. Spark's readers skip hidden files, ``_temporary``
# holds uncommitted job output, and an empty file may be an upload that has just started.
UNREADABLE_REASON_EXPR = """CASE WHEN file_path RLIKE '/[_.][^/]*$' THEN 'hidden'
                   WHEN contains(file_path, '/_temporary/') THEN 'unfinished'
                   WHEN size_bytes = 0 THEN 'empty' END"""


def get_landing_folder(spec: DatasetSpec, landing_root: str) -> str:
    """Return the path of the dataset's landing folder."""
    return files.resolve_path(spec.folder, landing_root)


def list_files(spark: SparkSession, spec: DatasetSpec, landing_root: str) -> DataFrame:
    """Recursively list all files in the dataset's landing folder without filtering or opening any."""
    dataset_exprs = (
        f"{literal(spec.name)} AS dataset_name",
        f"{literal(spec.format)} AS dataset_format",
    )
    extension_expr = f"{literal(spec.extension)} AS dataset_extension"
    return list_files_recursive(
        spark, get_landing_folder(spec, landing_root)
    ).selectExpr(*dataset_exprs, "*", extension_expr)


def filter_data_files(listing_df: DataFrame) -> DataFrame:
    """Keep files with their dataset's extension, excluding markers, checksums and partial uploads."""
    default_extension_expr = "if(lower(dataset_format) = 'csv', '.csv', '.parquet')"
    extension_expr = (
        "dataset_extension"
        if "dataset_extension" in listing_df.columns
        else default_extension_expr
    )
    return listing_df.filter(f"endswith(file_path, {extension_expr})")


def find_new_files(listing_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the data files that have no ledger entry for their dataset."""
    return filter_data_files(listing_df).join(
        ledger_df.select(FILE_KEY).distinct(), FILE_KEY, "left_anti"
    )


def audit_files(listing_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Return the ``file_state`` of every data file in the listing or the ledger.

    A file is ``new``, ``loaded``, ``rewritten`` since its last load, or ``missing`` from its folder.
    """
    load_stats_df = aggregate(
        ledger_df, FILE_KEY, entries="count(*)", last_processed_at="max(processed_at)"
    )
    return (
        filter_data_files(listing_df)
        .join(load_stats_df, FILE_KEY, "full")
        .selectExpr(
            *FILE_KEY,
            """CASE WHEN entries IS NULL THEN 'new'
                    WHEN modified_at IS NULL THEN 'missing'
                    WHEN modified_at > last_processed_at THEN 'rewritten'
                    ELSE 'loaded' END AS file_state""",
            "coalesce(entries, 0) AS entries",
            "last_processed_at",
        )
    )
