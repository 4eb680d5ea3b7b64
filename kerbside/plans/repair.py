"""Revalidate stored rows after the validation rules or their reference tables change.

Neither job reads raw files, and both are safe to rerun after an interruption. Any failed load must
be completed first. Run ``refresh_derived`` afterwards to update Gold and the products.
"""

from pyspark.sql import DataFrame

from kerbside.config.spec import DatasetSpec
from kerbside.frames import with_missing_columns
from kerbside.operators.merge import prepare_full_write, merge
from kerbside.operators.validation import (
    check,
    apply_rules,
    filter_rejected_rows,
    filter_valid_rows,
)
from kerbside.plans.ingest import (
    align_to_declared_columns,
    load_reference_tables,
    get_silver_table,
)
from kerbside.storage.lake import Lake
from kerbside.storage.run_log import LoadCounters


def rebuild_from_bronze(lake: Lake, spec: DatasetSpec) -> LoadCounters:
    """Rebuild Silver and the rejected table from all Bronze rows using the current spec."""
    bronze = lake.bronze(spec.name)
    raw_df = align_to_declared_columns(bronze.read(), spec)
    spec = spec.typed_like(raw_df.dtypes)
    checked_df = check(raw_df, spec, load_reference_tables(lake, spec))
    rejected = lake.rejected(spec.name).overwrite(filter_rejected_rows(checked_df))
    inserted = get_silver_table(lake, spec).overwrite(
        prepare_full_write(filter_valid_rows(checked_df), spec)
    )
    processed = bronze.count()
    return LoadCounters(processed, inserted, processed - rejected - inserted, rejected)


def reprocess_rejected(lake: Lake, spec: DatasetSpec) -> DataFrame:
    """Move the quarantined rows that now pass validation into Silver, and return them.

    The rest stay quarantined with updated reject reasons. Unparseable values remain unparseable.
    Recovered rows keep their original arrival order, so they never overwrite a later correction.
    """
    quarantine = lake.rejected(spec.name)
    quarantined_df = with_missing_columns(
        quarantine.read().drop("reject_reasons"), spec.types
    )
    spec = spec.typed_like(quarantined_df.dtypes)
    checked_df = apply_rules(quarantined_df, spec, load_reference_tables(lake, spec))
    # Write Silver first: if the job fails between the writes, a retry just merges the rows again.
    merge(get_silver_table(lake, spec), filter_valid_rows(checked_df), spec)
    quarantine.overwrite(filter_rejected_rows(checked_df))
    return filter_valid_rows(checked_df)
