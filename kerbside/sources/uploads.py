"""Parse CSV uploads stored in a table with ``file_id``, ``field_sep`` and ``file_text`` columns.

Each upload has its own header and delimiter. ``from_csv`` supports only one of each per query, so
lines are split with a regex built from the row's delimiter, and fields are selected by position.
"""

from pyspark.sql import DataFrame

from kerbside.config.spec import DatasetSpec
from kerbside.frames import get_target_parallelism
from kerbside.functions.sql import literal, to_string_literals, quoted

# Lines are repartitioned in blocks of this size so that a large upload is parsed in parallel.
LINES_PER_BLOCK = 256

_FIRST_LINE_PATTERN = r"(?s)^(?:\r?\n)*+(.*?)(?:\r?\n|\z)"
_FIELD_PATTERN = r'(?s)("(?:[^"]++|"")*+"|.*?)'


def _split_fields_expr(line_expr: str, empty_expr: str) -> str:
    """Build SQL that splits a line into unquoted fields, using ``empty_expr`` for empty ones."""
    pattern = f"concat({literal(_FIELD_PATTERN)}, r'\\Q', field_sep, r'\\E')"
    return f"""transform(
        regexp_extract_all(concat({line_expr}, field_sep), {pattern}, 1),
        field -> CASE WHEN field IN ('', '""') THEN {empty_expr}
                      WHEN startswith(field, '"') AND endswith(field, '"')
                          THEN replace(substring(field, 2, length(field) - 2), '""', '"')
                      ELSE field END)"""


def _with_header(uploads_df: DataFrame) -> DataFrame:
    line_expr = (
        f"nullif(regexp_extract(file_text, {literal(_FIRST_LINE_PATTERN)}, 1), '')"
    )
    return uploads_df.selectExpr(
        "*",
        f"coalesce({_split_fields_expr(line_expr, literal(''))}, array()) AS header",
    )


def check_headers(uploads_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Add each upload's parsed ``header`` and the result of validating it against the spec.

    ``missing_columns`` and ``unsupported_columns`` are sorted arrays of column names; an upload is
    ``accepted`` if both are empty.
    """
    required = to_string_literals(
        column.source for column in spec.columns if not column.optional
    )
    declared = to_string_literals(column.source for column in spec.columns)
    checked_df = _with_header(uploads_df).selectExpr(
        "*",
        f"sort_array(array_except(array({required}), header)) AS missing_columns",
        f"sort_array(array_except(header, array({declared}))) AS unsupported_columns",
    )
    error_count_expr = "size(missing_columns) + size(unsupported_columns)"
    return checked_df.selectExpr("*", f"{error_count_expr} = 0 AS accepted")


def read_uploads(uploads_df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Parse the data lines of all uploads into the Bronze schema, using ``file_id`` as ``file_no``.

    Empty lines, undeclared columns and extra fields are ignored. Empty or missing fields become
    null. If a header name is duplicated, its first occurrence is used.
    """
    index_exprs = [
        f"int(array_position(header, {literal(c.source)})) - 1" for c in spec.columns
    ]
    lines_df = _with_header(
        uploads_df.select("file_id", "field_sep", "file_text")
    ).selectExpr(
        "file_id",
        "field_sep",
        f"array({', '.join(index_exprs)}) AS places",
        r"array_remove(split(replace(file_text, '\r\n', '\n'), '\n'), '') AS lines",
    )
    block_starts = f"sequence(2, greatest(size(lines), 2), {LINES_PER_BLOCK})"
    blocks_df = lines_df.selectExpr(
        "* EXCEPT (lines)",
        f"posexplode(transform({block_starts}, start -> slice(lines, start, {LINES_PER_BLOCK})))"
        " AS (block_no, block)",
    )
    return (
        blocks_df.repartition(
            get_target_parallelism(uploads_df.sparkSession), "file_id", "block_no"
        )
        .selectExpr("* EXCEPT (block)", "posexplode(block) AS (line_no, line)")
        .selectExpr("*", f"{_split_fields_expr('line', 'NULL')} AS fields")
        .selectExpr(
            *(
                f"get(fields, places[{i}]) AS {quoted(c.name)}"
                for i, c in enumerate(spec.columns)
            ),
            "bigint(NULL) AS batch_no",
            "file_id AS file_no",
            f"{LINES_PER_BLOCK}L * block_no + line_no + 1 AS line_id",
            "concat('upload ', file_id) AS source_file",
        )
    )
