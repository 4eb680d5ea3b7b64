"""Quoting and helper functions for building SQL fragments."""

from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl_schema(columns: Iterable[tuple[str, str]]) -> str:
    """Format (name, type) pairs as a DDL schema string for Spark readers."""
    return ", ".join(f"{quoted(name)} {data_type}" for name, data_type in columns)


def literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_string_literals(values: Iterable[str]) -> str:
    """Format strings as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR, or return ``false`` if there are none."""
    return " OR ".join(f"({condition})" for condition in conditions) or "false"


def concat_matching_labels(conditions: Mapping[str, str]) -> str:
    """Concatenate the labels whose condition is true, comma-separated and in the given order."""
    label_exprs = [
        f"if({condition}, {literal(label)}, NULL)"
        for label, condition in conditions.items()
    ]
    return f"concat_ws(',', {', '.join(label_exprs)})" if label_exprs else "''"
