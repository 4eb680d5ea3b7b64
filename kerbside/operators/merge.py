"""Merge valid rows into a table by key, at a cost that scales with the incoming batch.

Key lookups scan only the hours present in the batch. Files are sorted by time, so Parquet
statistics allow the other hours to be skipped. An upsert rewrites only the affected partitions.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lower

from kerbside.config.spec import INGESTION_ORDER_COLUMNS, DatasetSpec
from kerbside.frames import aggregate, observe_metrics, union_all
from kerbside.functions.clock import (
    Month,
    hours_since_epoch,
    within_hours,
    within_months,
)
from kerbside.functions.sql import quoted
from kerbside.operators.arranging import read_for_rewrite, reduced_for_writing
from kerbside.operators.dedup import (
    deduplicate_by_key,
    deduplicate_with_partitions,
    with_surrogate_key,
    with_partition_columns,
)
from kerbside.operators.screening import bloom_filter_rows, split_by_bloom_filter
from kerbside.storage import files
from kerbside.storage.table import Partition, Table

# Existing data of at least MIN_SPARED_BYTES is pre-filtered by key to reduce the shuffle. Upserts
# of up to MAX_BROADCAST_KEYS rows broadcast their keys; all other merges use a Bloom filter.
MAX_BROADCAST_KEYS = 500_000
MIN_SPARED_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class MergeResult:
    """Counts of inserted keys and of existing keys matched by an incoming row in an upsert."""

    inserted: int = 0
    updated: int = 0


@dataclass(frozen=True)
class Extent:
    """Batch statistics needed to plan a merge: row count, time coverage and partitions."""

    rows: int
    months: set[Month]
    hours: Sequence[int]
    partitions: set[Partition]
    last_batch: int | None

    @staticmethod
    def aggregates(spec: DatasetSpec, condition: str = "true") -> dict[str, str]:
        """Return the SQL aggregates that compute the extent of the rows matching ``condition``.

        The result size is bounded by the number of distinct hours and table partitions.
        """
        time_expr = f"if({condition}, {spec.event_time_sql}, NULL)"
        derived_exprs = {
            name: f"{name}({time_expr})" for name in spec.derived_partitions
        }
        partition_cols = spec.partition_by if spec.on_match == "update" else ()
        partition_values = ", ".join(
            f"string({derived_exprs.get(name, quoted(name))})"
            for name in partition_cols
        )
        return {
            "rows": f"count_if({condition})",
            "months": f"collect_set(12 * year({time_expr}) + month({time_expr}) - 1)",
            "hours": f"collect_set({hours_since_epoch(time_expr)})",
            "partitions": f"collect_set(if({condition}, array({partition_values}), NULL))",
            "last_batch": f"max(if({condition}, batch_no, NULL))",
        }

    @classmethod
    def from_aggregates(cls, values: Mapping[str, Any]) -> "Extent":
        months = {Month(index // 12, index % 12 + 1) for index in values["months"]}
        partitions = set(map(tuple, values["partitions"]))
        return cls(**{**values, "months": months, "partitions": partitions})

    @classmethod
    def of(cls, rows: DataFrame, spec: DatasetSpec) -> "Extent":
        return cls.from_aggregates(
            aggregate(rows, [], **cls.aggregates(spec)).first().asDict()
        )


def merge(
    table: Table,
    valid: DataFrame,
    spec: DatasetSpec,
    extent: Extent | None = None,
    notes: Mapping[str, Any] | None = None,
) -> MergeResult:
    """Upsert valid rows by key, or insert only new keys if ``spec.on_match`` is ``keep``.

    The input may contain duplicate keys; the most recently ingested row is kept in full. Ingestion
    order is stored with each row, so merges are idempotent and order-independent. New columns are
    added to the table schema. Passing a precomputed ``extent`` saves a pass over the input.
    ``notes`` is metadata committed with the rows.
    """
    notes = dict(notes or {})
    if table.exists:
        if not spec.key:
            raise ValueError(
                f"{spec.name} declares no key, so it cannot join stored rows"
            )
        if table.partition_by != spec.partition_by:
            raise ValueError(
                f"{spec.name} is stored by {table.partition_by}, not as declared"
            )
        extent = extent or Extent.of(valid, spec)
    if extent and (max_batch_no := max(last_batch(table), extent.last_batch or 0)):
        notes["last_batch"] = max_batch_no
    notes = {
        name: value for name, value in notes.items() if value != table.notes.get(name)
    }
    if not table.exists:
        return MergeResult(
            inserted=table.append(prepare_full_write(valid, spec), notes=notes)
        )
    if not extent.rows:
        return MergeResult()
    merge_fn = _insert_new_keys if spec.on_match == "keep" else _upsert
    return merge_fn(table, with_partition_columns(valid, spec), spec, extent, notes)


def last_batch(table: Table) -> int:
    """Return the highest ``batch_no`` merged into the table, or 0 if there is none."""
    if "last_batch" in table.notes or not table.exists:
        return table.notes.get("last_batch", 0)
    return table.read().agg(F.max("batch_no")).first()[0] or 0


def prepare_full_write(valid: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Deduplicate valid rows and lay them out for a full table write."""
    deduped_df = reduced_for_writing(
        valid,
        spec,
        lambda rows, group_cols: deduplicate_with_partitions(rows, spec, group_cols),
    )
    # The surrogate key is as large as the rest of the row, so add it after the shuffles.
    return with_surrogate_key(deduped_df, spec)


def read_merge_candidates(table: Table, spec: DatasetSpec, extent: Extent) -> DataFrame:
    """Read the existing rows that may share a key with an incoming row."""
    if not spec.key_fixes_time:
        return table.read()
    existing_df = table.read(extent.months if table.monthly else None)
    return existing_df.filter(within_hours(spec.event_time_sql, extent.hours))


def _get_overlapping_keys(
    table: Table, rows: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """Return the incoming keys that may already exist. Keys in a new month cannot."""
    if spec.key_fixes_time and table.monthly:
        rows = rows.filter(within_months(spec.event_time_sql, table.months))
    return with_surrogate_key(rows, spec).select(*spec.key)


def _insert_new_keys(
    table: Table,
    rows: DataFrame,
    spec: DatasetSpec,
    extent: Extent,
    notes: Mapping[str, Any],
) -> MergeResult:
    """Deduplicate incoming rows against the existing keys and append those with a new key."""
    existing_df = read_merge_candidates(table, spec, extent)
    if files.get_input_size(existing_df) >= MIN_SPARED_BYTES:
        existing_df = bloom_filter_rows(
            existing_df, _get_overlapping_keys(table, rows, spec), extent.rows
        )
    existing_keys_df = _compact_keys(existing_df, rows, spec).selectExpr(
        "*", "true AS _stored"
    )

    def filter_new_rows(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        if spec.generated_key:
            key_col = coalesce(lower(F.hex("_digest")), *spec.key)
            df = with_surrogate_key(df, spec).withColumn(*spec.key, key_col)
        new_df = deduplicate_by_key(
            df, spec, group_cols, first_by=["_stored DESC"]
        ).filter("NOT _stored")
        unused_cols = INGESTION_ORDER_COLUMNS[1:] if spec.generated_key else ()
        return new_df.drop("_stored", "_digest", *unused_cols)

    combined_df = union_all(
        [rows.selectExpr("*", "false AS _stored"), existing_keys_df]
    )
    return MergeResult(
        inserted=table.append(
            reduced_for_writing(combined_df, spec, filter_new_rows), notes=notes
        )
    )


def _compact_keys(
    existing_df: DataFrame, incoming_df: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """Select the keys and event times of existing rows in a form that minimizes shuffle size.

    A surrogate key is incompressible but its source columns are not, so those are shuffled instead
    and the key is recomputed afterwards. If they would not reproduce the stored key, for example
    after a spec change, the key is carried as binary in ``_digest``.
    """
    time_cols = (spec.event_time,) if spec.key_fixes_time else ()
    if not spec.generated_key:
        return existing_df.selectExpr(
            *map(quoted, dict.fromkeys((*spec.key, *time_cols)))
        )
    existing_df = existing_df.withColumnRenamed(*spec.key, "_digest")
    if not {column for column in incoming_df.dtypes if column[0] in spec.types} <= {
        *existing_df.dtypes
    }:
        # Mismatched types would widen the incoming columns in the union and change their keys.
        return existing_df.selectExpr(
            *map(quoted, time_cols), "unhex(_digest) AS _digest"
        )
    value_cols = map(quoted, dict.fromkeys((*spec.types, *time_cols)))
    # The lambda keeps hashing out of the scan's generated code, which would be too long to compile.
    binary_expr = "transform(array(_digest), text -> unhex(text))[0]"
    digest_expr = f"if(_digest = {quoted(*spec.key)}, NULL, {binary_expr}) AS _digest"
    return with_surrogate_key(existing_df, spec).selectExpr(*value_cols, digest_expr)


def _upsert(
    table: Table,
    rows: DataFrame,
    spec: DatasetSpec,
    extent: Extent,
    notes: Mapping[str, Any],
) -> MergeResult:
    """Upsert rows by rewriting the old and new partitions of every incoming key."""
    months = extent.months
    partitions = extent.partitions
    if not spec.key_fixes_partition:
        existing_df = read_merge_candidates(table, spec, extent)
        keys_df = rows.select(*spec.key).distinct()
        matched_extent = Extent.of(
            existing_df.join(keys_df, list(spec.key), "left_semi"), spec
        )
        months = months | matched_extent.months
        partitions = partitions | matched_extent.partitions
    affected_df = read_for_rewrite(table, partitions.__contains__)
    candidates_df, unmatched_df = _split_by_candidate_keys(
        affected_df, _get_overlapping_keys(table, rows, spec), extent.rows
    )
    latest_df, get_metrics = observe_metrics(
        _merge_latest_records(candidates_df, rows, spec),
        inserted="count_if(_delivered AND NOT _was_stored)",
        updated="count_if(_delivered AND _was_stored)",
    )
    merged_df = union_all([unmatched_df, latest_df.drop("_delivered", "_was_stored")])
    changed_months = months if spec.event_time else None
    if table.partition_by:
        table.replace_partitions(
            merged_df, partitions.__contains__, changed=changed_months, notes=notes
        )
    else:
        table.overwrite(merged_df, changed=changed_months, notes=notes)
    return MergeResult(**get_metrics())


def _split_by_candidate_keys(
    existing_df: DataFrame, keys_df: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split existing rows into those that may match an incoming key and those that cannot.

    Only the candidates need a shuffle; the rest are copied straight to the new files. ``count`` is
    an upper bound on the number of keys. Small key sets are broadcast and larger ones use a Bloom
    filter. Neither is worthwhile for little existing data, so all of it is returned as candidates.
    """
    if files.get_input_size(existing_df) < MIN_SPARED_BYTES:
        return existing_df, existing_df.filter("false")
    if count > MAX_BROADCAST_KEYS:
        return split_by_bloom_filter(existing_df, keys_df, count)
    keys_df, join_keys = broadcast(keys_df), keys_df.columns
    candidates_df, unmatched_df = (
        existing_df.join(keys_df, join_keys, how) for how in ("left_semi", "left_anti")
    )
    return candidates_df, unmatched_df.select(existing_df.columns)


def _merge_latest_records(
    existing_df: DataFrame, rows: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """Return the latest record per key across existing and incoming rows, laid out for writing.

    Columns missing from the incoming schema keep their existing values.
    """
    combined_df = union_all(
        [
            existing_df.selectExpr("*", "true AS _stored"),
            rows.selectExpr("*", "false AS _stored"),
        ]
    )
    value_cols = [
        quoted(name) for name in rows.columns if name not in (*spec.key, "source_file")
    ]
    missing_cols = [name for name in existing_df.columns if name not in rows.columns]
    ingestion_order = ", ".join((*INGESTION_ORDER_COLUMNS, "source_file"))

    def get_latest_records(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        return aggregate(
            df,
            map(quoted, (*spec.key, *group_cols)),
            _winner=f"max_by(struct({', '.join(value_cols)}), struct({ingestion_order}))",
            _was_stored="bool_or(_stored)",
            _delivered="bool_or(NOT _stored)",
            **{name: f"any_value({quoted(name)}, true)" for name in missing_cols},
        ).selectExpr("* EXCEPT (_winner)", "_winner.*")

    return reduced_for_writing(combined_df, spec, get_latest_records)


def classify_changes(
    before: DataFrame, after: DataFrame, spec: DatasetSpec
) -> DataFrame:
    """Return post-merge rows with their change type and previous version (the ``old`` struct).

    ``change_type`` is ``inserted`` for a new key, ``kept`` if the existing row was retained,
    ``unchanged`` if an incoming row with equal values replaced it, and ``updated`` otherwise.
    """
    previous_df = before.selectExpr(*map(quoted, spec.key), "struct(*) AS old")

    def equals_old_expr(columns: Iterable[str]) -> str:
        old_exprs = {
            c: f"old.{quoted(c)}" if c in before.columns else "NULL" for c in columns
        }
        return " AND ".join(
            f"{quoted(name)} <=> {old}" for name, old in old_exprs.items()
        )

    # The hint stops Spark from broadcasting a large table just because its files compress well.
    return after.join(previous_df.hint("merge"), list(spec.key), "left").selectExpr(
        "*",
        f"""CASE WHEN old IS NULL THEN 'inserted'
                 WHEN {equals_old_expr(INGESTION_ORDER_COLUMNS)} THEN 'kept'
                 WHEN {equals_old_expr(spec.types)} THEN 'unchanged'
                 ELSE 'updated' END AS change_type""",
    )
