"""Ingest uploaded CSV text. Unlike landing files, uploads are accepted or rejected individually."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from kerbside.config.spec import IS_VALID_COLUMN, DatasetSpec
from kerbside.frames import union_all
from kerbside.operators.accounting import count_outcomes
from kerbside.operators.merge import read_merge_candidates
from kerbside.operators.validation import check
from kerbside.plans.ingest import (
    Ticket,
    align_to_declared_columns,
    load_reference_tables,
    load,
    logged_run,
)
from kerbside.sources.uploads import check_headers, read_uploads
from kerbside.storage.lake import Lake
from kerbside.storage.run_log import FAILED, SUCCESS

# Existing rows get the smallest possible file id, so they sort before every upload.
_MIN_FILE_NO = -(2**63)


def ingest_uploads(
    lake: Lake, spec: DatasetSpec, uploads_df: DataFrame, tag: str
) -> DataFrame:
    """Load the uploads that have a valid header, using ascending ``file_id`` as arrival order.

    Header validation results, including the offending columns, are stored in the ``uploads`` layer.
    Returns each upload's status and row counts by outcome, relative to the existing rows and the
    earlier uploads in this call. ``tag`` identifies the call; a retry must use the same one.
    """
    checked_uploads_df = check_headers(uploads_df, spec)
    with logged_run(lake, spec, tag) as run:
        upload_log = lake.table("uploads", spec.name)
        silver = lake.silver(spec.name)
        upload_log_version = upload_log.version
        bronze_version = lake.bronze(spec.name).version
        silver_before = silver.at(Ticket.draw(silver, tag).silver_version)
        upload_log.append(checked_uploads_df.drop("file_text", "header"), tag=tag)
        extent = load(
            lake,
            spec,
            [read_uploads(checked_uploads_df.filter("accepted"), spec)],
            tag,
            run,
        )

    raw_df = align_to_declared_columns(
        lake.bronze(spec.name).written_since(bronze_version), spec
    )
    checked_df = check(raw_df, spec, load_reference_tables(lake, spec)).withColumn(
        "batch_no", col("file_no")
    )
    if silver_before.exists:
        baseline_columns = {"batch_no": lit(_MIN_FILE_NO), IS_VALID_COLUMN: lit(True)}
        checked_df = union_all(
            [
                checked_df,
                read_merge_candidates(silver_before, spec, extent).withColumns(
                    baseline_columns
                ),
            ]
        )
    outcomes_df = count_outcomes(checked_df, spec).withColumnRenamed(
        "batch_no", "file_id"
    )
    return (
        upload_log.written_since(upload_log_version)
        .join(outcomes_df, "file_id", "left")
        .selectExpr(
            "file_id",
            f"if(accepted, '{SUCCESS}', '{FAILED}') AS status",
            "coalesce(processed_rows, 0) AS processed_records",
            "coalesce(rejected_rows, 0) AS rejected_records",
            "coalesce(repeated_rows, 0) AS duplicate_records",
            "coalesce(inserted_keys, 0) AS inserted_records",
            "coalesce(matched_keys, 0) AS updated_records",
        )
    )
