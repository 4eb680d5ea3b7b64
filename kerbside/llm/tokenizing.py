"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import os
import re
import string
from array import array
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from kerbside.llm.batches import to_binary_array, flatten_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Larger batches have a lower proportion of distinct words.
ENCODING_BATCH_BYTES = 8 * 1024 * 1024

# Enough for about a million words.
_MAX_CACHE_BYTES = 40 * 1024 * 1024
# Words are converted in slices because Python objects use several times the memory of raw bytes.
_WORDS_PER_SLICE = 16_384

_LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
# A byte-level vocabulary maps non-printable bytes to the characters starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def get_default_tokenizer_file() -> str:
    """Return the path of the default byte-level tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


class WordCache:
    """A size-bounded cache from words to their packed token ids, backed by flat arrays.

    A dict would use about four times the memory, in objects so small that a worker can rarely
    release it. Words are looked up by hash and then compared in full.
    """

    def __init__(self, max_bytes: int = _MAX_CACHE_BYTES) -> None:
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.binary())
        # Word hashes in ascending order, and the index into ``_words`` for each hash.
        self._hashes = np.empty(0, np.int64)
        self._places = np.empty(0, np.int32)

    @property
    def nbytes(self) -> int:
        return sum(
            arr.nbytes for arr in (self._words, self._ids, self._hashes, self._places)
        )

    def ids_of(
        self, words: pa.Array, encode_word: Callable[[bytes], bytes]
    ) -> pa.Array:
        """Return the token ids of distinct words, calling ``encode_word`` on each cache miss."""
        hashes = np.fromiter(map(hash, _iter_words(words)), np.int64, len(words))
        order = np.argsort(hashes)
        indices = np.full(len(words), -1, np.int32)
        if len(self._words):
            slots = np.searchsorted(self._hashes, hashes[order])
            indices[order] = self._places.take(slots, mode="clip")
            indices[np.asarray(pc.not_equal(self._words.take(indices), words))] = -1

        is_new = indices < 0
        new_words = words.filter(is_new)
        new_ids = pa.array(map(encode_word, _iter_words(new_words)), pa.binary())
        indices[is_new] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        order = order[is_new[order]]
        slots = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, slots, hashes[order])
        self._places = np.insert(self._places, slots, indices[order])

        ids = self._ids.take(indices)
        while len(self._words) and self.nbytes > self._max_bytes:
            # Frequent words tend to be cached first, so evict the newer half.
            self._keep_first(len(self._words) // 2)
        return ids

    def _keep_first(self, count: int) -> None:
        kept_indices = np.arange(count)
        is_kept = self._places < count
        self._words, self._ids = self._words.take(kept_indices), self._ids.take(
            kept_indices
        )
        self._hashes, self._places = self._hashes[is_kept], self._places[is_kept]


class DocumentEncoder:
    """Encodes texts without special tokens and appends ``end_id`` to each.

    A byte-level tokenizer never merges a word with the space or punctuation that follows it. Texts
    are therefore split at those boundaries and each distinct word is encoded once, which produces
    the same ids many times faster. Other tokenizers encode whole texts.

    The tokenizer, whose size depends only on its vocabulary, is broadcast. Executors therefore need
    no tokenizer file, and each worker reuses its bounded word cache across tasks.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocab_size = max(tokenizer.get_vocab_size(), end_id + 1)
        self.dtype = np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")
        self._end_id = end_id
        self._by_word = _splits_before_spaces(tokenizer)
        added_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        delimiters = set(string.punctuation + "\n").difference(added_chars)
        self._stops = np.array([chr(byte) in delimiters for byte in range(256)])
        token_texts = [tokenizer.decode([token]) for token in range(vocab_size)]
        vocabulary = SimpleNamespace(
            tokenizer=tokenizer,
            breaks=np.array([text.endswith(("\n", "。")) for text in token_texts]),
            closes=np.array(
                [text.rstrip("\"')").endswith((".", "!", "?")) for text in token_texts]
            ),
            opens=np.array(
                [not self._by_word or text[:1].isspace() for text in token_texts]
            ),
            cache=None,
        )
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        ids, offsets = self._ids_by_text(texts)
        # Arrow would otherwise retain its working memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def ends_sentence(self, ids: np.ndarray) -> np.ndarray:
        """Return a mask of tokens that end a line or end in final punctuation before whitespace."""
        vocabulary = self._vocabulary.value
        is_sentence_end = vocabulary.breaks[ids]
        punctuation_indices = np.flatnonzero(vocabulary.closes[ids[:-1]])
        is_sentence_end[punctuation_indices] |= vocabulary.opens[
            ids[punctuation_indices + 1]
        ]
        return is_sentence_end

    def _ids_by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, first_word_indices = self._words_of(texts)
        distinct_word_ids = self._ids_of(words.dictionary).cast(pa.large_binary())
        ids, word_offsets = flatten_bytes(distinct_word_ids.take(words.indices))
        return (
            ids.view(self.dtype),
            word_offsets[first_word_indices] // self.dtype.itemsize,
        )

    def _words_of(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data, self._stops)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries).dictionary_encode(), np.searchsorted(
            boundaries, offsets
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        vocabulary = self._vocabulary.value
        tokenizer = vocabulary.tokenizer
        typecode = self.dtype.char
        apply_merges = tokenizer.model.tokenize
        # Create the cache on the worker: unpickling it from a broadcast would require this package.
        vocabulary.cache = vocabulary.cache or WordCache()

        def encode_word(word: bytes) -> bytes:
            text = word.decode(errors="replace")
            if self._by_word and _LATIN_WORD.fullmatch(text):
                # The pre-tokenizer would not split this word, so apply the merges directly.
                ids = [
                    token.id
                    for token in apply_merges(
                        charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0]
                    )
                ]
            else:
                ids = tokenizer.encode(text, add_special_tokens=False).ids
            return array(typecode, ids).tobytes()

        return vocabulary.cache.ids_of(words, encode_word)


def _iter_words(words: pa.Array) -> Iterator[bytes]:
    for start in range(0, len(words), _WORDS_PER_SLICE):
        yield from words.slice(start, _WORDS_PER_SLICE).to_numpy(
            zero_copy_only=False
        ).tolist()


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(token.rstrip or token.single_word for token in added_tokens)
        and not any(
            " " in token.content or token.content.isalpha() for token in added_tokens
        )
    )


def _find_word_boundaries(data: np.ndarray, is_delimiter: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets, including the end, where a byte-level tokenizer always splits.

    It splits between a visible character and a space, between a letter and a delimiter, and on
    both sides of a single newline between visible ASCII characters.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
    # Non-ASCII whitespace has the UTF-8 lead byte C2 (two bytes long) or E1 to E3 (three bytes).
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - 0xE1 > 2

    is_letter = (data | 0x20) - ord("a") < 26
    candidates = (
        np.flatnonzero(~is_letter[2:-1] & (data[2:-1] != 0x20) & (data[2:-1] < 0x80))
        + 2
    )
    prev_byte = data[candidates - 1]
    current_byte = data[candidates]
    next_byte = data[candidates + 1]
    # All characters with the lead byte C3 are letters, except × (97) and ÷ (B7).
    follows_letter = is_letter[candidates - 1] | (data[candidates - 2] == 0xC3) & (
        prev_byte | 0x20 != 0xB7
    )
    is_single_newline = (
        (current_byte == ord("\n"))
        & (prev_byte - 0x21 < 0x5F)
        & (next_byte - 0x21 < 0x5F)
    )
    is_boundary[
        candidates[follows_letter & is_delimiter[current_byte] | is_single_newline]
    ] = True
    is_boundary[candidates[is_single_newline] + 1] = True
    return is_boundary
