"""Raw data profiling for writing and refining a dataset spec. Each report scans its input once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from kerbside.config.spec import DatasetSpec, Rule
from kerbside.frames import aggregate, create_local_df, union_all, unpivot
from kerbside.functions.sql import any_of, to_string_literals, quoted
from kerbside.functions.text import is_present, try_parse, trimmed
from kerbside.operators.validation import build_violation_conditions


def _count_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each distinct ``text`` value per column, adding its trimmed form as ``core``.

    Feed columns have low cardinality, so few values need parsing afterwards. Each column also gets
    a zero-count row, so that every column is reported even for empty input.
    """
    unpivoted_df = df.unpivot([], list(columns), "column_name", "text")
    zeros_df = create_local_df(
        df.sparkSession, [(c, 0) for c in columns], "column_name string, n int"
    )
    counts_df = union_all(
        [aggregate(unpivoted_df, ["column_name", "text"], n="count(*)"), zeros_df]
    )
    return counts_df.selectExpr("*", f"{trimmed('text')} AS core")


def _count_if_expr(condition: str) -> str:
    return f"sum(if({condition}, n, 0))"


def profile_cleaning(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Count nulls, null tokens, and parseable and unparseable values per declared string column.

    ``padded`` counts values in any category that have a leading or trailing space.
    """
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}
    types = {
        name: data_type for name, data_type in spec.types.items() if name in string_cols
    }
    counts_df = _count_values(df, list(types))
    when_clauses = " ".join(
        f"WHEN column_name IN ({to_string_literals(name for name in types if types[name] == data_type)})"
        f" THEN {try_parse('core', data_type)} IS NOT NULL"
        for data_type in dict.fromkeys(types.values())
    )
    classified_df = counts_df.selectExpr("*", f"CASE {when_clauses} END AS fits")
    return aggregate(
        classified_df,
        ["column_name"],
        raw_nulls=_count_if_expr("text IS NULL"),
        null_tokens=_count_if_expr(f"text IS NOT NULL AND NOT {is_present('core')}"),
        unreadable=_count_if_expr(f"{is_present('core')} AND NOT fits"),
        readable=_count_if_expr("fits"),
        padded=_count_if_expr("startswith(text, ' ') OR endswith(text, ' ')"),
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the narrowest type that fits each string column, and count its values per type."""
    counts_df = _count_values(df, columns)
    classified_df = counts_df.selectExpr(
        "*",
        f"""CASE WHEN NOT {is_present("core")} THEN 'null'
                 WHEN {try_parse("core", "int")} IS NOT NULL AND NOT contains(text, '.') THEN 'int'
                 WHEN {try_parse("core", "double")} IS NOT NULL THEN 'double'
                 WHEN {try_parse("core", "date")} IS NOT NULL THEN 'date'
                 ELSE 'text' END AS kind""",
    )
    type_counts = {
        f"{kind}_values": _count_if_expr(f"kind = '{kind}'")
        for kind in ("null", "int", "double", "date", "text")
    }
    return aggregate(classified_df, ["column_name"], **type_counts).selectExpr(
        "column_name",
        """CASE WHEN text_values > 0 THEN 'string'
                WHEN date_values > 0 THEN if(int_values + double_values = 0, 'date', 'string')
                WHEN double_values > 0 THEN 'double'
                WHEN int_values > 0 THEN 'int'
                ELSE 'string' END AS inferred_type""",
        *type_counts,
    )


def count_rule_failures(
    df: DataFrame, rules: Sequence[Rule], reference_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count failing rows per ``batch_no`` and rule; ``any_rule`` counts each failing row once."""
    flagged_df, violations = build_violation_conditions(df, rules, reference_tables)
    violations["any_rule"] = any_of(violations.values())
    failure_counts = {
        f"_{name}": f"count_if({condition})" for name, condition in violations.items()
    }
    counts_df = aggregate(
        flagged_df, ["batch_no"], checked_rows="count(*)", **failure_counts
    )
    entries = {
        name: {"checked_rows": "checked_rows", "failed_rows": f"_{name}"}
        for name in violations
    }
    return unpivot(counts_df, ["batch_no"], "rule_name", entries)


def find_unknown_values(
    df: DataFrame, spec: DatasetSpec, reference_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the values that violate ``known`` rules, each with its row count and first batch."""
    rules = [rule for rule in spec.rules if rule.check == "known"]
    flagged_df, violations = build_violation_conditions(df, rules, reference_tables)
    entries = {
        r.column: {"value": quoted(r.column), "is_unknown": violations[r.name]}
        for r in rules
    }
    unpivoted_df = unpivot(
        flagged_df.filter(any_of(violations.values())),
        ["batch_no"],
        "column_name",
        entries,
    )
    return aggregate(
        unpivoted_df.filter("is_unknown"),
        ["column_name", "value"],
        row_count="count(*)",
        first_batch="min(batch_no)",
    )
