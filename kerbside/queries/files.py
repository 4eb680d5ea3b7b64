"""Queries on landing files and CSV uploads."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.archive.tables import Archive
from kerbside.config.feeds import AIR_QUALITY
from kerbside.config.spec import LINEAGE_COLUMNS, DatasetSpec, load_datasets
from kerbside.operators.profiling import infer_types
from kerbside.plans.uploads import ingest_uploads
from kerbside.sources.discovery import audit_files, find_new_files
from kerbside.sources.uploads import check_headers, read_uploads
from kerbside.storage.lake import create_scratch_lake


def _read_listing_and_ledger(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    archive = Archive(spark, folder)
    return archive.table("landing_files"), archive.table("processed_files")


def discover_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data files that have not been ingested into their dataset yet."""
    new_files_df = find_new_files(*_read_listing_and_ledger(spark, folder))
    return new_files_df.select("file_path", "dataset_name", "size_bytes")


def ledger_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each file as new, loaded, rewritten since its load, or missing from its folder."""
    return audit_files(*_read_listing_and_ledger(spark, folder))


def _load_air_uploads(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DatasetSpec]:
    return Archive(spark, folder).table("air_csv_files"), load_datasets()[AIR_QUALITY]


def csv_union_by_header(spark: SparkSession, folder: str) -> DataFrame:
    """Union all uploads as raw strings, matching columns by each file's header."""
    raw_df = read_uploads(*_load_air_uploads(spark, folder))
    return raw_df.selectExpr("file_no AS file_id", "*").drop(*LINEAGE_COLUMNS)


def csv_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each upload's header against the declared schema and report any mismatches."""
    return check_headers(*_load_air_uploads(spark, folder)).selectExpr(
        "file_id",
        "array_join(missing_columns, ',') AS missing_columns",
        "array_join(unsupported_columns, ',') AS unsupported_columns",
        "array_contains(header, 'aqi') AS has_aqi",
        "accepted",
    )


def csv_infer_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the data type of each uploaded column from all of its values."""
    uploads_df, spec = _load_air_uploads(spark, folder)
    return infer_types(read_uploads(uploads_df, spec), list(spec.types))


def ingest_csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the valid uploads into Silver and return the load result for each upload."""
    uploads_df, spec = _load_air_uploads(spark, folder)
    return ingest_uploads(
        create_scratch_lake(spark), spec, uploads_df, tag="archived-uploads"
    )
