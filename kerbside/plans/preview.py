"""Preview the refreshes that a series of batches would trigger, without loading them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from kerbside.config.feeds import TRIPS
from kerbside.config.spec import DatasetSpec
from kerbside.frames import aggregate, union_all, union_with_label
from kerbside.functions.sql import literal
from kerbside.operators.accounting import count_affected_keys


def get_affected_months(
    valid_dfs: Mapping[str, DataFrame], specs: Mapping[str, DatasetSpec]
) -> DataFrame:
    """Count the ``touched_keys`` in the valid rows per dataset, batch, year and month."""
    counts = {
        name: count_affected_keys(df, specs[name]) for name, df in valid_dfs.items()
    }
    return union_with_label(counts, "dataset_name")


def preview_refreshes(
    batches_df: DataFrame, affected_months_df: DataFrame
) -> DataFrame:
    """Return the refresh that each batch would trigger when loaded in ``batch_no`` order.

    ``affected_months_df`` comes from ``get_affected_months``. ``batches_df`` also includes the
    batches that affect nothing.
    """
    month_expr = "if(year IS NULL, NULL, format_string('%04d-%02d', year, month))"
    batch_changes_df = aggregate(
        union_all([affected_months_df, batches_df]),
        ["batch_no"],
        datasets="sort_array(collect_set(dataset_name))",
        months=f"array_join(sort_array(collect_set({month_expr})), ',')",
        undated="bool_or(dataset_name IS NOT NULL AND year IS NULL)",
    )
    return batch_changes_df.selectExpr(
        "batch_no",
        "array_join(datasets, ',') AS changed_datasets",
        "months",
        """CASE WHEN undated OR batch_no = min(batch_no) OVER () THEN 'full'
                WHEN months <> '' THEN 'months'
                ELSE 'none' END AS gold_refresh""",
        f"array_contains(datasets, {literal(TRIPS)}) AS refresh_daily",
    )
