"""Clean raw strings and strictly parse numbers and dates from them.

Spark generates a single Java method to cast a whole row. The JVM does not JIT-compile methods over
8,000 bytes, and interpreting them halves the speed. These expressions therefore keep the generated
code small by avoiding null checks and IN lists. A test guards the method size.
"""

from kerbside.functions.sql import literal

# Case-sensitive tokens that source feeds use for missing values.
NULL_TOKENS = ("", "NA", "N/A", "NULL")

_INTEGER_PATTERN = r"^[+-]?[0-9]++(?:\.[0-9]*+)?\z"
_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# The pattern a string must match to be parsed as each type. Spark's casts are too lenient for
# validation: they accept "NaN", "1f", "2024" as a date, and tabs.
TYPE_PATTERNS = {
    **dict.fromkeys(["tinyint", "smallint", "int", "bigint"], _INTEGER_PATTERN),
    **dict.fromkeys(["float", "double"], _NUMBER_PATTERN),
    "boolean": r"(?i)^\s*+(?:y|yes|t|true|1|n|no|f|false|0)\s*+\z",
    "date": r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def trimmed(raw: str) -> str:
    """Trim surrounding spaces and convert null to '', which is also a null token."""
    return f"trim(coalesce({raw}, ''))"


def is_present(text: str) -> str:
    """Check that a ``trimmed`` string is not a null token."""
    return f"find_in_set({text}, {literal(','.join(NULL_TOKENS))}) = 0"


def try_parse(text: str, data_type: str) -> str:
    """Parse a ``trimmed`` string as ``data_type``, or return null if it is missing or invalid.

    Integer types truncate any fractional part.
    """
    if data_type not in TYPE_PATTERNS:
        return f"if({is_present(text)}, try_cast({text} AS {data_type}), NULL)"
    # A failed cast incurs a costly Java exception, so only cast strings that match the pattern.
    pattern = TYPE_PATTERNS[data_type]
    cast_input = (
        f"substring_index({text}, '.', 1)" if pattern == _INTEGER_PATTERN else text
    )
    return f"if({text} RLIKE {literal(pattern)}, try_cast({cast_input} AS {data_type}), NULL)"


def cleaned(raw: str) -> str:
    """Trim surrounding spaces and convert null tokens to null."""
    return try_parse(trimmed(raw), "string")
