"""Detect license notices, including reworded or rewrapped ones, with an exact set-similarity join.

Tokens are word bigrams. Each text is split into blocks that overlap by 50% and are more than twice
as long as the longest notice, so every notice fits entirely within one block. A block matches a
notice if it contains enough of the notice's tokens.

The first pass counts the notice tokens in the corpus to order them by frequency. The second pass
does a map-side join of the blocks with the notices. No text is shuffled, and both the counts and
the index are bounded by the size of the catalogue.
"""

import tomllib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.llm.batches import (
    split_batches_by_bytes,
    to_list_array,
    split_words,
    to_utf8_bytes,
)
from kerbside.llm.containment import TemplateIndex

DEFAULT_CATALOGUE_PATH = Path(__file__).with_name("license_notices.toml")

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SCAN_SCHEMA = (
    "doc_id long, n_words long, mentions array<struct<label string, word long>>, "
    "matches array<struct<label string, notice long, block_start long, containment double>>"
)


@dataclass(frozen=True)
class Catalogue:
    """License names mapped to labels (``phrases``), and notice texts by label (``notices``)."""

    phrases: Mapping[str, str]
    notices: Mapping[str, Sequence[str]]

    @classmethod
    def load(cls, path: str | Path = DEFAULT_CATALOGUE_PATH) -> "Catalogue":
        return cls(**tomllib.loads(Path(path).read_text(encoding="utf-8")))


def scan_licenses(
    docs: DataFrame,
    catalogue: Catalogue | None = None,
    min_containment_pct: int = 80,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's ``n_words``, license name ``mentions`` and notice ``matches``.

    Words are split on ASCII punctuation and whitespace, have A-Z lowercased, and are indexed from
    0. A match is a (block, notice) pair in which the block contains at least
    ``min_containment_pct`` percent of the notice's tokens. Notices are indexed in catalogue order.
    Both lists are sorted by position in the text.

    Null and empty texts produce zero words and empty lists. Long texts are not truncated. Rows are
    scanned independently, so null IDs and duplicate rows are preserved. Empty input produces empty
    output. Other columns are ignored.
    """
    if not 0 < min_containment_pct <= 100:
        raise ValueError("percent must be from 1 to 100")
    tokenizer = _CatalogueTokenizer(catalogue or Catalogue.load())
    texts = docs.select(col(id_column).cast("long"), to_utf8_bytes(text_column)).toDF(
        "doc_id", "text"
    )
    index = TemplateIndex(
        tokenizer.notice_tokens,
        _count_token_frequencies(texts, tokenizer),
        min_containment_pct,
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            word_ids, offsets = tokenizer.words(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(offsets) - 1,
                    "mentions": tokenizer.mentions(word_ids, offsets),
                    "matches": tokenizer.matches(word_ids, offsets, index),
                }
            )

    return texts.mapInArrow(scan_partition, _SCAN_SCHEMA)


class _CatalogueTokenizer:
    """Encodes texts as a catalogue's word and token IDs. Out-of-vocabulary words map to -1."""

    def __init__(self, catalogue: Catalogue) -> None:
        notices = [
            (label, text)
            for label, texts in catalogue.notices.items()
            for text in texts
        ]
        catalogue_texts = pa.array(
            [*catalogue.phrases, *(text for _, text in notices)], pa.string()
        )
        words, offsets = split_words(catalogue_texts, _SEPARATORS)
        words = words.dictionary_encode()
        encoded_entries = np.split(
            words.indices.to_numpy().astype(np.int64), offsets[1:]
        )[:-1]
        self._vocabulary = words.dictionary
        n_phrases = len(catalogue.phrases)
        self._phrases = encoded_entries[:n_phrases]
        encoded_notices = encoded_entries[n_phrases:]
        if any(len(p) < 1 for p in self._phrases) or any(
            len(notice) < 2 for notice in encoded_notices
        ):
            raise ValueError("a phrase needs at least one word, and a notice two")
        self._phrase_labels = pa.array(catalogue.phrases.values(), pa.string())
        self._notice_labels = pa.array([label for label, _ in notices], pa.string())
        notice_bigrams = [self._pairs(notice)[1] for notice in encoded_notices]
        self._known_pairs = np.unique(
            np.concatenate([np.empty(0, np.int64), *notice_bigrams])
        )
        self.notice_tokens = [
            np.searchsorted(self._known_pairs, bigrams) for bigrams in notice_bigrams
        ]
        self.n_tokens = len(self._known_pairs)
        # The stride (half a block) fits the longest notice, with 25% headroom for inserted words.
        self._stride = max(map(len, encoded_notices), default=1) * 5 // 4

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated word IDs and text offsets. Each text ends with a -1 sentinel."""
        words, offsets = split_words(texts, _SEPARATORS)
        word_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy()
        return np.insert(word_ids, offsets[1:], -1), offsets + np.arange(len(offsets))

    def tokens(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and token IDs of the bigrams that occur in any notice."""
        positions, bigrams = self._pairs(word_ids)
        is_known = np.isin(bigrams, self._known_pairs)
        return positions[is_known], np.searchsorted(
            self._known_pairs, bigrams[is_known]
        )

    def mentions(self, word_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        known_positions = np.flatnonzero(word_ids >= 0)
        is_phrase_start = np.zeros((len(known_positions), len(self._phrases)), bool)
        for i, phrase in enumerate(self._phrases):
            ngrams = word_ids.take(
                known_positions[:, None] + np.arange(len(phrase)), mode="clip"
            )
            is_phrase_start[:, i] = (ngrams == phrase).all(axis=1)
        match_idx, phrase = np.nonzero(is_phrase_start)
        text_idx = np.searchsorted(offsets, known_positions[match_idx], "right") - 1
        labels = self._phrase_labels.take(phrase)
        return _group_by_text(
            text_idx,
            offsets,
            label=labels,
            word=known_positions[match_idx] - offsets[text_idx],
        )

    def matches(
        self, word_ids: np.ndarray, offsets: np.ndarray, index: TemplateIndex
    ) -> pa.Array:
        positions, tokens = self.tokens(word_ids)
        text_starts = offsets[np.searchsorted(offsets, positions, "right") - 1]
        # A block's ID is the position of its first word. Each token falls in the first half of
        # one block and in the second half of the previous block.
        block_starts = positions - (positions - text_starts) % self._stride
        block_ids = np.concatenate(
            [block_starts, np.maximum(block_starts - self._stride, text_starts)]
        )
        matched_blocks, notice_ids, containment = index.join(
            block_ids, np.tile(tokens, 2)
        )
        text_idx = np.searchsorted(offsets, matched_blocks, "right") - 1
        return _group_by_text(
            text_idx,
            offsets,
            label=self._notice_labels.take(notice_ids),
            notice=notice_ids,
            block_start=matched_blocks - offsets[text_idx],
            containment=containment,
        )

    def _pairs(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.flatnonzero((word_ids[:-1] >= 0) & (word_ids[1:] >= 0))
        return (
            positions,
            word_ids[positions].astype(np.int64) * len(self._vocabulary)
            + word_ids[positions + 1],
        )


def _count_token_frequencies(
    texts: DataFrame, tokenizer: _CatalogueTokenizer
) -> np.ndarray:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tokenizer.n_tokens, np.int64)
        for batch in split_batches_by_bytes(batches, "text"):
            _, tokens = tokenizer.tokens(tokenizer.words(batch["text"])[0])
            counts += np.bincount(tokens, minlength=tokenizer.n_tokens)
        yield pa.record_batch(
            {"token": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    frequencies = np.zeros(tokenizer.n_tokens, np.int64)
    partial_counts = texts.select("text").mapInArrow(count_tokens, "token long, n long")
    for token, occurrences in partial_counts.groupBy("token").sum("n").collect():
        frequencies[token] = occurrences
    return frequencies


def _group_by_text(text_idx: np.ndarray, offsets: np.ndarray, **fields) -> pa.Array:
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(structs, np.searchsorted(text_idx, np.arange(len(offsets))))
