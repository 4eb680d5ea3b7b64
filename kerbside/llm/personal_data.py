"""PII detection and redaction for email addresses, IP addresses, card numbers and phone numbers.

Detectors run on the original text and again on the deobfuscated text (see ``disguises``). Matches
from the second pass are mapped back, so every span refers to offsets in the original text. Both
operators use a single scan with no shuffle and run in time linear in the text length.
"""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, when
from pyspark.sql.pandas.types import from_arrow_type

from kerbside.llm.batches import to_utf8_bytes
from kerbside.llm.disguises import DeobfuscatedText

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind anchors matches to the start of a digit run, so long runs are not rescanned.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SPAN_FIELDS = {
    "kind": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "disguised": pa.bool_(),
}
_SPAN_LIST_TYPE = pa.list_(pa.struct(_SPAN_FIELDS))


class Span(NamedTuple):
    """A PII match from ``start`` (inclusive) to ``end`` (exclusive), in code points."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_pii_spans(text: str) -> list[Span]:
    """Return all PII spans in the text, sorted by start and then by kind. Spans may overlap."""
    plain_matches = set(_find_identifiers(text))
    deobfuscated = DeobfuscatedText(text)
    obfuscated_matches = set()
    if deobfuscated.text != text:
        # Obfuscation suggests PII, so these digits count as a phone number without a country code.
        local_phones = (
            ("phone", *m.span())
            for m in _CARD.finditer(deobfuscated.text)
            if _is_local_phone(m)
        )
        for kind, start, end in [*_find_identifiers(deobfuscated.text), *local_phones]:
            source_start, source_end = deobfuscated.source_span(start, end)
            if text[source_start:source_end] != deobfuscated.text[start:end]:
                obfuscated_matches.add((kind, source_start, source_end))
    spans = [
        Span(*match, disguised=match not in plain_matches)
        for match in plain_matches | obfuscated_matches
    ]
    return sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.end)
    )


def redact_text(text: str) -> str:
    """Replace each group of overlapping PII spans with one placeholder, such as ``[EMAIL]``."""
    parts, cursor = [], 0
    for span in find_pii_spans(text):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def find_pii(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each document's ``doc_id`` and PII ``spans`` (kind, start, end, disguised).

    Null and empty texts have no spans, and very long texts are scanned in full. Rows are processed
    independently, so null ids and duplicate rows are kept. Empty input produces no rows. Other
    columns are ignored.
    """

    @arrow_udf(from_arrow_type(_SPAN_LIST_TYPE))
    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [find_pii_spans(_decode_text(text)) for text in texts], _SPAN_LIST_TYPE
        )

    return docs.select(
        col(id_column).alias("doc_id"),
        find_spans(to_utf8_bytes(text_column)).alias("spans"),
    )


def redact_pii(docs: DataFrame, *, text_column: str = "text") -> DataFrame:
    """Replace PII with placeholders, keeping all rows and columns. Null texts stay null."""

    @arrow_udf("binary")
    def redact(texts: pa.Array) -> pa.Array:
        redacted_texts = (
            redact_text(_decode_text(text)).encode(errors="surrogateescape")
            for text in texts
        )
        return pa.array(redacted_texts, pa.binary())

    redacted = when(
        isnotnull(text_column), redact(to_utf8_bytes(text_column)).cast("string")
    )
    return docs.withColumn(text_column, redacted)


def _decode_text(text: pa.Scalar) -> str:
    return text.as_py().decode(errors="surrogateescape")


def _find_identifiers(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield the leftmost non-overlapping matches of each kind, dropping any that fail validation."""
    last_end = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_PART_CHARS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield "email", start, last_end
    detectors = (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    for kind, pattern, is_valid in detectors:
        yield from (
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") for octet in match.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_card(match: str) -> bool:
    """Return whether the match has 14 to 19 digits and passes the Luhn check."""
    digits = [int(character) for character in reversed(match) if character.isdigit()]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= sum(map(str.isdigit, match)) <= 15


def _is_local_phone(match: re.Match) -> bool:
    has_country_code = match.string.endswith("+", 0, match.start())
    return not has_country_code and 10 <= sum(map(str.isdigit, match[0])) <= 11
