"""Shingle sets, MinHash signatures, and the LSH band keys and odd sketches derived from them.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) is a bitmap in which every MinHash sample flips
one bit. Samples shared by two texts cancel in the XOR of their sketches, so the remaining bits
reflect only their differences. This makes the estimate most precise at high similarity, which is
the range that matters for near-duplicate detection.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from kerbside.llm.batches import (
    enumerate_runs,
    lengths_to_offsets,
    is_run_start,
    splitmix64,
    split_words,
)

_WHITESPACE = b"\t\n\v\f\r "


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts match if the Jaccard similarity of their shingle sets is at least ``percent``. With
    the defaults, the LSH false negative rate is 1 in 190,000 at exactly 80% similarity and 1 in
    160 million at 85%. A candidate pair is pruned only if the Hamming distance between its sketches
    is more than ``tolerance`` standard deviations above that expected at the threshold.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_samples: int = 6
    sketch_words: int = 16
    tolerance: float = 5.0

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle needs a word"
            )

    @property
    def samples(self) -> int:
        return self.bands * self.band_samples

    @property
    def max_differing_bits(self) -> int:
        """Maximum Hamming distance between two sketches at which the pair is still verified."""
        n_bits = 64 * self.sketch_words
        threshold = self.percent / 100
        # Every sample in which two texts differ flips one bit in each of their sketches.
        expected_flips = 2 * self.samples * (1 - threshold)
        slope = math.exp(-2 * expected_flips / n_bits)
        sampling_variance = 2 * expected_flips * threshold * slope**2
        collision_variance = n_bits * (1 - slope**2) / 4 - expected_flips * slope**2
        stddev = math.sqrt(sampling_variance + collision_variance)
        return math.ceil(n_bits * (1 - slope) / 2 + self.tolerance * stddev)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles, and per-text offsets.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
        """
        words, word_offsets = split_words(texts, _WHITESPACE)
        words = words.dictionary_encode()
        vocab_hashes = map(xxhash.xxh3_64_intdigest, words.dictionary.to_pylist())
        hashes = np.fromiter(vocab_hashes, np.uint64)[words.indices.to_numpy()]
        # Zero-pad short texts so that no shingle crosses into the next text.
        n_words = np.diff(word_offsets)
        width = self.shingle_words
        padding = np.maximum(width - n_words, 0)
        hashes = np.insert(hashes, np.repeat(word_offsets[1:], padding), 0)
        window_hashes = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
        for shift in range(width):
            window_hashes = splitmix64(
                window_hashes + hashes[shift : shift + len(window_hashes)]
            )

        counts = np.where(n_words, n_words + padding - width + 1, 0)
        text_idx, position = enumerate_runs(counts)
        shingles = window_hashes[
            lengths_to_offsets(n_words + padding)[text_idx] + position
        ]
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        is_first = is_run_start(text_idx, shingles)
        return shingles[is_first], lengths_to_offsets(
            np.bincount(text_idx[is_first], minlength=len(texts))
        )

    def minhash(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature per set. Each minimum (0 for an empty set) is hashed with its index."""
        seeds = splitmix64(np.arange(1, self.samples + 1, dtype=np.uint64))
        non_empty = np.flatnonzero(np.diff(offsets))
        values = shingles.astype(np.uint32)
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        minima = np.zeros((self.samples, len(offsets) - 1), np.uint64)
        for sample_idx, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            np.multiply(values, multiplier, out=permuted)
            minima[sample_idx, non_empty] = np.minimum.reduceat(permuted, starts)
        return splitmix64(np.ascontiguousarray(minima.T) + seeds)

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH key per set and band. Sets that share a key are candidate pairs."""
        return (
            signatures.reshape(-1, self.bands, self.band_samples)
            .sum(axis=2)
            .view(np.int64)
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Return one bitmap per set as 64-bit words, setting bits hit by an odd number of samples."""
        n_bits = 64 * self.sketch_words
        bit_idx = (signatures % n_bits).view(np.int64) + n_bits * np.arange(
            len(signatures)
        )[:, None]
        parity = (
            np.bincount(bit_idx.ravel(), minlength=n_bits * len(signatures)).astype(
                np.uint8
            )
            & 1
        )
        return np.packbits(parity).view(np.int64).reshape(-1, self.sketch_words)
