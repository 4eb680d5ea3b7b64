"""Validate source columns against the declared schema and map them to table column names."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from kerbside.config.spec import LINEAGE_COLUMNS, DatasetSpec
from kerbside.functions.clock import to_local_time
from kerbside.functions.sql import quoted


class SchemaError(ValueError):
    """Raised before loading a source that lacks required columns or has undeclared ones."""

    def __init__(self, origin: str, missing: list[str], undeclared: list[str]) -> None:
        self.missing = missing
        self.undeclared = undeclared
        errors = {"missing required columns": missing, "undeclared columns": undeclared}
        messages = [
            f"{label}: {', '.join(names)}" for label, names in errors.items() if names
        ]
        super().__init__(f"{'; '.join(messages)} (in {origin})")


def check_columns(
    spec: DatasetSpec, column_names: Collection[str], origin: str
) -> None:
    """Raise SchemaError unless the columns match the spec (case-sensitive, in any order)."""
    missing = sorted(
        c.source
        for c in spec.columns
        if not c.optional and c.source not in column_names
    )
    undeclared = sorted(
        set(column_names) - {c.source for c in spec.columns} - set(LINEAGE_COLUMNS)
    )
    if missing or undeclared:
        raise SchemaError(origin, missing, undeclared)


def conform_to_schema(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Validate and rename source columns, adding missing optional columns as nulls.

    The result has the Bronze schema that downstream steps expect: the declared columns in order,
    then the lineage columns. Values stay raw, except that time zone-aware timestamps are converted
    to the dataset's local time so they can share a column with naive timestamps from other files.
    """
    source_columns = set(df.columns)
    check_columns(spec, source_columns, spec.name)
    tz_aware_columns = {name for name, dtype in df.dtypes if dtype == "timestamp"}
    tz_aware_columns -= {
        column.source for column in spec.columns if column.type in ("", "timestamp_ltz")
    }

    def build_select_expr(source: str, name: str, data_type: str) -> str:
        expr = (
            quoted(source) if source in source_columns else f"CAST(NULL AS {data_type})"
        )
        if source in tz_aware_columns:
            expr = to_local_time(expr, spec.time_zone)
        return f"{expr} AS {quoted(name)}"

    types = dict.fromkeys(spec.types, "string") if spec.format == "csv" else spec.types
    return df.selectExpr(
        *(
            build_select_expr(column.source, column.name, types[column.name])
            for column in spec.columns
        ),
        *(
            build_select_expr(name, name, data_type)
            for name, data_type in LINEAGE_COLUMNS.items()
        ),
    )


def with_declared_types(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Cast conformed rows to the declared types without cleaning; uncastable values become null."""
    types = spec.typed_like(df.dtypes).types
    return df.selectExpr(
        *(
            f"try_cast({quoted(name)} AS {types.get(name, dtype)}) AS {quoted(name)}"
            for name, dtype in df.dtypes
        )
    )
