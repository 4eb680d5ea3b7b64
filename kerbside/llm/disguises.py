"""Transducers that deobfuscate identifiers while tracking character offsets in the source text.

Each transducer yields edits from left to right. The transducers run in sequence, each on the output
of the previous one, and spans in the final output are mapped back through every stage.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator

# (start, exclusive end, replacement text)
Edit = tuple[int, int, str]

# Cyrillic letters, Greek letters and punctuation that look like ASCII characters.
_HOMOGLYPH_MAP = str.maketrans(
    "аеіјорсѕухАВЕІЈКМНОРСЅТХ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–−。",
    "aeijopcsyxABEIJKMHOPCSTX" "aikvopuABEZHIKMNOPTYX" "-----.",
)
# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_WORD_TO_DIGIT = {
    word: str(n) for words in _DIGIT_WORDS for n, word in enumerate(words.split())
}

_INVISIBLE_CHARS = re.compile(r"[\xad\u200b-\u200f\u2060\ufeff]+")
_NON_LATIN_CHARS = re.compile(r"[^\x00-\x9f\xc0-\u024f]+")

_NUMERAL = rf"(?:(?:{'|'.join(_WORD_TO_DIGIT)})\b|[0-9]{{1,4}}\b)"
_SPELLED_DOT = (
    r"(?: ?[\[({<] ?(?i:dot|punkt|punto|point|\.) ?[\])}>] ?| (?i:dot|punkt|punto) )"
)
_NUMERAL_SEPARATOR = rf"(?:{_SPELLED_DOT}|[ ,.()-]{{1,3}})"
_NUMERAL_SEQUENCE = re.compile(
    rf"(?i)\b(?:plus )?{_NUMERAL}(?:{_NUMERAL_SEPARATOR}{_NUMERAL})++"
)
_NUMBER_WORD = re.compile(
    rf"(?i)\b(plus|{'|'.join(_WORD_TO_DIGIT)})\b(?:[ ,-]{{1,3}}(?={_NUMERAL}))?"
)
_DOT_IN_NUMBER = re.compile(rf"[0-9]({_SPELLED_DOT})(?=[0-9])")

_ANY_DOT = re.compile(rf"{_SPELLED_DOT}| \. |\.")
_DOMAIN_LABEL = r"[A-Za-z0-9-]{1,63}+"
_EMAIL_TAIL = re.compile(
    r"(?P<at> ?[\[({<] ?(?i:at|arroba|@) ?[\])}>] ?| ?@ ?|(?P<bare> (?i:at|arroba) ))"
    rf"(?P<domain>(?:{_DOMAIN_LABEL}(?:{_ANY_DOT.pattern})){{1,8}}"
    r"(?:(?i:com|org|net|edu|gov|info|biz|example|test)|[a-z]{2}|[A-Z]{2}))(?![\w-])"
)
_MAX_LOCAL_PART_LENGTH = 64
_LOCAL_PART = re.compile(rf"(?:{_SPELLED_DOT}{_DOMAIN_LABEL})*\Z")
_USERNAME = re.compile(r"[A-Za-z][._]?[0-9]+$|[A-Za-z][._][A-Za-z]{2,}$")
_ARTICLE = re.compile(r"(?i)(?:the|an?|this|that) ")


class DeobfuscatedText:
    """Deobfuscated text with an offset mapping back to its source."""

    def __init__(self, source: str) -> None:
        self.text = source
        self._alignments: list[list[tuple[int, int, int, int]]] = []
        for transducer in (
            _invisible_char_edits,
            _homoglyph_edits,
            _spelled_digit_edits,
            _number_dot_edits,
            _email_separator_edits,
        ):
            self._apply(transducer(self.text))

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the deobfuscated text back to its span in the source."""
        for alignment in reversed(self._alignments):
            start = _get_source_span(alignment, start)[0]
            end = _get_source_span(alignment, end - 1)[1]
        return start, end

    def _apply(self, edits: Iterable[Edit]) -> None:
        """Apply the edits, recording the output and input spans of those that change the length."""
        parts = []
        alignment = [(0, 0, 0, 0)]
        cursor = 0
        shift = 0
        for start, end, replacement in edits:
            parts += self.text[cursor:start], replacement
            if length_delta := len(replacement) - (end - start):
                alignment.append(
                    (start + shift, end + shift + length_delta, start, end)
                )
            cursor, shift = end, shift + length_delta
        if parts:
            self.text = "".join([*parts, self.text[cursor:]])
            self._alignments.append(alignment)


def _get_source_span(
    alignment: list[tuple[int, int, int, int]], position: int
) -> tuple[int, int]:
    """Map a character position in a transducer's output to its span in the input."""
    _, output_end, start, end = alignment[
        bisect_right(alignment, position, key=lambda e: e[0]) - 1
    ]
    if position < output_end:
        return start, end
    return end + position - output_end, end + position - output_end + 1


class _AsciiFoldingTable(dict):
    """A ``str.translate`` table that lazily adds Unicode digits and NFKC compatibility forms."""

    def __missing__(self, code_point: int) -> int:
        normalized = str(
            unicodedata.digit(
                chr(code_point), unicodedata.normalize("NFKC", chr(code_point))
            )
        )
        self[code_point] = (
            ord(normalized)
            if len(normalized) == 1 and normalized.isascii()
            else code_point
        )
        return self[code_point]


_ASCII_FOLDING_TABLE = _AsciiFoldingTable(_HOMOGLYPH_MAP)


def _invisible_char_edits(text: str) -> Iterator[Edit]:
    return ((*match.span(), "") for match in _INVISIBLE_CHARS.finditer(text))


def _homoglyph_edits(text: str) -> Iterator[Edit]:
    return (
        (*match.span(), match[0].translate(_ASCII_FOLDING_TABLE))
        for match in _NON_LATIN_CHARS.finditer(text)
    )


def _spelled_digit_edits(text: str) -> Iterator[Edit]:
    """Yield edits that replace number words with digits.

    A single number word is usually ordinary prose, so a numeral sequence must contain at least two
    or start with "plus".
    """
    for sequence in _NUMERAL_SEQUENCE.finditer(text):
        words = list(_NUMBER_WORD.finditer(text, *sequence.span()))
        if len(words) > 1 or sequence[0].lower().startswith("plus"):
            yield from (
                (*word.span(), _WORD_TO_DIGIT.get(word[1].lower(), "+"))
                for word in words
            )


def _number_dot_edits(text: str) -> Iterator[Edit]:
    return ((*match.span(1), ".") for match in _DOT_IN_NUMBER.finditer(text))


def _email_separator_edits(text: str) -> Iterator[Edit]:
    cursor = 0
    for tail in _EMAIL_TAIL.finditer(text):
        if not tail["bare"] or _is_likely_email(text, tail):
            local_part = _LOCAL_PART.search(
                text, max(tail.start() - _MAX_LOCAL_PART_LENGTH, cursor), tail.start()
            )
            yield from _dot_edits(text, *local_part.span())
            yield *tail.span("at"), "@"
            yield from _dot_edits(text, *tail.span("domain"))
            cursor = tail.end()


def _dot_edits(text: str, start: int, end: int) -> Iterator[Edit]:
    return ((*match.span(), ".") for match in _ANY_DOT.finditer(text, start, end))


def _is_likely_email(text: str, tail: re.Match) -> bool:
    """Tells "ann at example dot com" from "sold at example.com" and "look at the dot com era"."""
    if _ARTICLE.match(tail["domain"]):
        return False
    username_match = _USERNAME.search(
        text, max(tail.start() - _MAX_LOCAL_PART_LENGTH, 0), tail.start()
    )
    return bool(
        username_match
        or tail["bare"].isupper()
        or re.search(_SPELLED_DOT, tail["domain"])
    )
