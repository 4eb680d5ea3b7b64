"""Deterministic surrogate keys for rows without a natural key."""

from collections.abc import Mapping

from kerbside.functions.sql import literal, quoted

# These define the hash input format. Stored keys depend on both values, so they must never change.
NULL_SENTINEL = "<NULL>"
SEPARATOR = "||"

ENCODINGS = ("joined", "json")

# Equal values must serialize identically. Adding zero normalizes -0.0 to 0.0, and timestamp_ltz
# would otherwise be formatted in the session time zone.
_CANONICAL_EXPRS = {
    "double": "{} + 0D",
    "float": "{} + 0F",
    "timestamp_ltz": "unix_micros({})",
}


def content_hash(column_types: Mapping[str, str], encoding: str) -> str:
    """Return the hex SHA-256 of a row's values, in the fixed order given by ``column_types``.

    The ``joined`` encoding concatenates the values with a separator. That is ambiguous if several
    free-text columns can contain the separator; such datasets use ``json``, which escapes values.
    """
    string_exprs = [
        f"CAST({_CANONICAL_EXPRS.get(data_type, '{}').format(quoted(name))} AS string)"
        for name, data_type in column_types.items()
    ]
    if encoding == "json":
        return f"sha2(to_json(array({', '.join(string_exprs)})), 256)"
    return f"sha2(concat_ws({literal(SEPARATOR)}, {', '.join(map(null_marked, string_exprs))}), 256)"


def null_marked(text: str) -> str:
    """Replace null with ``NULL_SENTINEL``, as in the ``joined`` key encoding."""
    return f"coalesce({text}, {literal(NULL_SENTINEL)})"
