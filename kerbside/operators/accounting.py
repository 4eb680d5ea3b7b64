"""Load metrics for a sequence of batches, computed for all batches at once."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kerbside.config.spec import IS_VALID_COLUMN, DatasetSpec
from kerbside.frames import aggregate
from kerbside.operators.dedup import aggregate_by_key, key_struct_expr
from kerbside.operators.lookup import lookup_join
from kerbside.storage.scratch import materialize


def count_outcomes(validated_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Break down ``processed_rows`` by outcome per ``batch_no``, assuming batches load in order.

    Each row counts toward one of ``rejected_rows``, ``repeated_rows`` (duplicate key within the
    batch), ``inserted_keys`` or ``matched_keys`` (key already loaded by an earlier batch).
    """
    # All rejected rows of a batch fall into a single group with a null key.
    key_expr = f"if({IS_VALID_COLUMN}, {key_struct_expr(spec)}, NULL) AS key"
    key_counts_df = aggregate(validated_df, ["batch_no", key_expr], n="count(*)")
    # Grouping sets compute each key's first batch and each batch's totals in a single shuffle.
    grouped_df = (
        key_counts_df.selectExpr("*", "batch_no AS batch", "key IS NOT NULL AS valid")
        .groupingSets([["key"], ["batch"]], "key", "batch")
        .agg(
            expr("min(batch_no) AS batch_no"),
            expr("sum(n) AS processed"),
            expr("sum(if(valid, 0, n)) AS rejected"),
            expr("count_if(valid) AS keys"),
        )
    )
    totals_df = aggregate(
        grouped_df,
        ["batch_no"],
        processed_rows="sum(processed) FILTER (WHERE batch IS NOT NULL)",
        rejected_rows="sum(rejected) FILTER (WHERE batch IS NOT NULL)",
        distinct_keys="sum(keys) FILTER (WHERE batch IS NOT NULL)",
        inserted_keys="count(key)",
    )
    return totals_df.selectExpr(
        "batch_no",
        "processed_rows",
        "rejected_rows",
        "processed_rows - rejected_rows - distinct_keys AS repeated_rows",
        "inserted_keys",
        "distinct_keys - inserted_keys AS matched_keys",
    )


def count_affected_keys(valid_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Count the keys written (``touched_keys``) per ``batch_no``, ``year`` and ``month``.

    If the dataset keeps existing rows on a match, a key counts only toward its first batch. Year
    and month are null for a dataset without an event time.
    """
    event_time = spec.event_time_sql
    if spec.on_match == "keep":
        first_batch_aggs = {
            "batch_no": "min(batch_no)",
            "_time": f"min_by({event_time}, batch_no)",
        }
        affected_keys_df = aggregate_by_key(valid_df, spec, **first_batch_aggs)
    else:
        affected_keys_df = aggregate(
            valid_df, ["batch_no", key_struct_expr(spec)], _time=f"max({event_time})"
        )
    group_by = ["batch_no", "year(_time) AS year", "month(_time) AS month"]
    return aggregate(affected_keys_df, group_by, touched_keys="count(*)")


def measure_lateness(silver_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Count late-arriving Silver rows (at or before the high-water mark) per ``batch_no``.

    ``high_water_mark`` is the latest event time of all earlier batches. ``missed_months`` counts
    the months that contain only ``late_rows``, which a watermark-based refresh would skip.
    """
    events_df = materialize(
        silver_df.selectExpr("batch_no", f"{spec.event_time_sql} AS event_time")
    )
    watermarks_df = aggregate(
        events_df, ["batch_no"], latest="max(event_time)"
    ).selectExpr(
        "batch_no",
        "max(latest) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
        " AS high_water_mark",
    )
    monthly_df = aggregate(
        lookup_join(events_df, watermarks_df, ["batch_no"]),
        ["batch_no", "high_water_mark", "year(event_time)", "month(event_time)"],
        new_rows="count(*)",
        late_rows="count_if(event_time <= high_water_mark)",
        earliest="min(event_time)",
        latest="max(event_time)",
    )
    return aggregate(
        monthly_df,
        ["batch_no", "high_water_mark"],
        new_rows="sum(new_rows)",
        earliest="min(earliest)",
        latest="max(latest)",
        late_rows="sum(late_rows)",
        missed_months="count_if(late_rows = new_rows)",
    )
