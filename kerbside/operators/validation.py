"""Validation of raw rows: cleaning, type casting, timestamp parsing and data quality rules.

Validation never shuffles or drops rows. ``check`` flags each row as valid or invalid, and
``filter_valid_rows`` and ``filter_rejected_rows`` split the result.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from kerbside.config.spec import (
    IS_VALID_COLUMN,
    VALIDATION_COLUMNS,
    DatasetSpec,
    Rule,
    TimestampSpec,
)
from kerbside.functions import clock
from kerbside.functions.sql import any_of, concat_matching_labels, quoted
from kerbside.functions.text import cleaned, is_present, try_parse, trimmed
from kerbside.operators.lookup import lookup_join


def clean_text(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Clean the declared string columns without casting them."""
    return _transform_string_columns(df, spec, cleaned)


def _transform_string_columns(
    df: DataFrame, spec: DatasetSpec, transform: Callable[[str], str]
) -> DataFrame:
    return df.selectExpr(
        *(
            (
                f"{transform(quoted(name))} AS {quoted(name)}"
                if dtype == "string" and name in spec.types
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def cast_columns(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Clean and cast the declared columns, and add the declared timestamps.

    A value that cannot be cast becomes null, and its column is listed in ``unreadable_columns``.
    """
    target_types = spec.typed_like(df.dtypes).types
    exprs, cast_failures = {}, {}
    for name, source_type in df.dtypes:
        column = exprs[name] = quoted(name)
        if name not in target_types:
            continue
        if source_type == "string":
            exprs[name] = try_parse(column, target_types[name])
        elif source_type != target_types[name]:
            exprs[name] = _cast_expr(
                column, source_type, target_types[name], spec.time_zone
            )
        if source_type != target_types[name]:
            has_value = (
                is_present(column)
                if source_type == "string"
                else f"{column} IS NOT NULL"
            )
            cast_failures[name] = f"{exprs[name]} IS NULL AND {has_value}"
    typed_df = _transform_string_columns(df, spec, trimmed).selectExpr(
        *(f"{expr} AS {quoted(name)}" for name, expr in exprs.items()),
        f"{concat_matching_labels(cast_failures)} AS unreadable_columns",
    )
    return (
        typed_df.selectExpr("*", *map(_timestamp_expr, spec.timestamps))
        if spec.timestamps
        else typed_df
    )


def _cast_expr(expr: str, source_type: str, target_type: str, time_zone: str) -> str:
    """Return SQL that casts ``expr`` to the target type, yielding null on failure or overflow."""
    if source_type == "timestamp" and target_type != "timestamp_ltz":
        expr = clock.to_local_time(expr, time_zone)
    cast_sql = f"try_cast({expr} AS {target_type})"
    if (source_type, target_type) == ("double", "float"):
        # Casting an out-of-range double to float overflows to infinity rather than null.
        return f"if(abs({cast_sql}) = float('inf') AND {cast_sql} <> {expr}, NULL, {cast_sql})"
    return cast_sql


def _timestamp_expr(time: TimestampSpec) -> str:
    source_cols = [quoted(name) for name in time.columns]
    if time.mode == "components":
        return f"{clock.timestamp_from_components(*source_cols)} AS {quoted(time.name)}"
    return (
        f"{clock.timestamp_from_text(source_cols, time.pattern)} AS {quoted(time.name)}"
    )


def build_violation_conditions(
    df: DataFrame, rules: Sequence[Rule], reference_tables: Mapping[str, DataFrame]
) -> tuple[DataFrame, dict[str, str]]:
    """Return ``df`` with helper columns, and each rule's SQL violation condition by rule name.

    ``reference_tables`` holds the lookup tables for ``known`` rules, which need the helper columns.
    The conditions apply to the returned DataFrame and never evaluate to null.
    """
    violations = {}
    for rule in rules:
        column = quoted(rule.column)
        if rule.check == "not_null":
            condition = f"{column} IS NULL"
        elif rule.check == "range":
            bounds = {"<": rule.min, ">": rule.max}
            out_of_range = any_of(
                f"{column} {op} {bound!r}"
                for op, bound in bounds.items()
                if bound is not None
            )
            condition = f"({out_of_range}) IS TRUE"
        elif rule.check == "known":
            match_col = f"_passes_{rule.name}"
            keys_df = reference_tables[rule.consults].selectExpr(
                f"{quoted(rule.dataset_column)} AS {column}", f"true AS {match_col}"
            )
            df = lookup_join(df, keys_df.distinct(), [rule.column])
            condition = f"{column} IS NOT NULL AND {match_col} IS NULL"
        else:
            condition = f"({rule.expression}) IS FALSE"
        violations[rule.name] = condition
    return df, violations


def check(
    df: DataFrame, spec: DatasetSpec, reference_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Cast and validate raw rows, adding ``_passes`` and ``reject_reasons`` (all failed rules).

    The built-in checks ``bad_type`` (a failed cast) and ``null_key`` precede the declared rules.
    """
    return apply_rules(cast_columns(df, spec), spec, reference_tables)


def apply_rules(
    df: DataFrame, spec: DatasetSpec, reference_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Like ``check``, but for rows already processed by ``cast_columns``."""
    natural_key = () if spec.generated_key else spec.key
    flagged_df, violations = build_violation_conditions(
        df, spec.rules, reference_tables
    )
    reject_conditions = {
        "bad_type": "unreadable_columns <> ''",
        "null_key": any_of(f"{quoted(name)} IS NULL" for name in natural_key),
        **violations,
    }
    is_valid = f"NOT ({any_of(reject_conditions.values())})"
    if spec.format == "csv":
        # Predicate pushdown on a plain column would duplicate the parsing expressions for each
        # use. A generator blocks the pushdown, so each value is parsed once.
        is_valid = f"explode(array({is_valid}))"
    validation_exprs = (
        f"{concat_matching_labels(reject_conditions)} AS reject_reasons",
        f"{is_valid} AS {IS_VALID_COLUMN}",
    )
    return flagged_df.selectExpr(*map(quoted, df.columns), *validation_exprs)


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(IS_VALID_COLUMN).drop(
        IS_VALID_COLUMN, *VALIDATION_COLUMNS
    )


def filter_rejected_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(f"NOT {IS_VALID_COLUMN}").drop(IS_VALID_COLUMN)
