"""Prefix-free parsing (Boucher et al., 2019) and suffix sorting based on it.

A rolling hash selects some windows of a text as triggers, and a phrase extends to the end of the
next trigger. Every text suffix is then a suffix of one phrase followed by a suffix of the parse.
No phrase suffix is a proper prefix of another, so text suffixes can be ordered by the suffix array
of the dictionary of distinct phrases, with ties broken by the suffix array of the parse. Repeated
text adds nothing to the dictionary, so its bytes are sorted only once.

Only the first ``depth`` bytes of a suffix are compared. If they contain no trigger, the window with
the minimum hash is used instead. A suffix's trigger therefore depends only on those bytes and no
phrase is longer than ``depth``, which allows suffixes to be partitioned by trigger.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from kerbside.llm.batches import enumerate_runs, flatten_bytes, is_run_start

_HASH_BASE = 0x9E3779B97F4A7C15
# Hash text in chunks that fit in the CPU cache, regardless of document length.
_CHUNK_BYTES = 32 * 1024


class Phrases(NamedTuple):
    """Phrase occurrences, each covering ``n_starts`` suffixes from ``start`` that share a trigger.

    ``start`` is an offset into the batch's flattened bytes. The trigger is at ``start + lead``.
    """

    text: np.ndarray
    start: np.ndarray
    n_starts: np.ndarray
    lead: np.ndarray
    trigger: np.ndarray


class SuffixOrder(NamedTuple):
    """Sorted suffixes as (phrase, offset); ``agrees`` flags those equal to the previous suffix."""

    phrase: np.ndarray
    offset: np.ndarray
    agrees: np.ndarray


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parser comparing suffixes up to ``depth`` bytes. About 1 in ``spacing`` windows is a trigger."""

    depth: int
    spacing: int = 48

    def __post_init__(self) -> None:
        if self.depth < 3:
            raise ValueError("repeats must be at least 3 bytes long")

    @property
    def window(self) -> int:
        """Trigger length in bytes: a power of two large enough to make chance matches rare."""
        return 1 << (self.depth // 3).bit_length() - 1

    def parse(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Phrases]:
        """Yield phrases for a batch of texts, covering every suffix of at least ``depth`` bytes."""
        for chunk_start in range(0, len(data) - self.depth + 1, _CHUNK_BYTES):
            hashes = self._window_hashes(
                data[chunk_start : chunk_start + _CHUNK_BYTES + self.depth - 1]
            )
            triggers = self._trigger_of_each_suffix(hashes)
            is_phrase_start = is_run_start(triggers)
            boundaries = (
                np.concatenate([offsets, offsets - self.depth + 1]) - chunk_start
            )
            is_phrase_start[
                boundaries[(boundaries >= 0) & (boundaries < len(triggers))]
            ] = True
            starts = np.flatnonzero(is_phrase_start)
            n_starts = np.diff(starts, append=len(triggers))
            text_idx = np.searchsorted(offsets, chunk_start + starts, "right") - 1
            in_bounds = chunk_start + starts + self.depth <= offsets[text_idx + 1]
            starts = starts[in_bounds]
            trigger_pos = triggers[starts]
            yield Phrases(
                text_idx[in_bounds],
                chunk_start + starts,
                n_starts[in_bounds],
                trigger_pos - starts,
                hashes[trigger_pos],
            )

    def suffix_order(
        self, contexts: pa.Array, trigger_offsets: np.ndarray
    ) -> SuffixOrder:
        """Sort the suffixes of the given phrase occurrences.

        A context spans from a phrase's first suffix to ``depth`` bytes into its last suffix.
        Suffixes that the parse order already proves unique are omitted.
        """
        data, bounds = flatten_bytes(contexts)
        windows = sliding_window_view(np.pad(data, (0, self.depth)), self.depth)
        trigger_pos = bounds[:-1] + trigger_offsets

        def extract_padded(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
            return (
                windows[starts]
                * np.tri(self.depth + 1, self.depth, -1, np.uint8)[lengths]
            )

        # Suffix array of the parse: sort the text following each phrase, starting at its trigger.
        tails = extract_padded(trigger_pos, bounds[1:] - trigger_pos)
        parse_order = np.argsort(_as_byte_strings(tails))
        parse_rank = np.argsort(parse_order)
        adjacent_lcp = _common_prefix_lengths(
            tails[parse_order[1:]], tails[parse_order[:-1]]
        )
        max_lcp = np.maximum(np.append(adjacent_lcp, 0), np.append(0, adjacent_lcp))[
            parse_rank
        ]
        n_starts = np.diff(bounds) - self.depth + 1
        phrase_idx, offset = enumerate_runs(
            np.clip(trigger_offsets + max_lcp - self.depth + 1, 0, n_starts)
        )
        to_trigger = trigger_offsets[phrase_idx] - offset

        # Suffix array of the dictionary: each suffix of each distinct phrase is sorted once.
        dict_ids = _dense_rank(
            extract_padded(bounds[:-1], trigger_offsets + self.window), trigger_offsets
        )
        _, unique_idx, inverse = np.unique(
            dict_ids[phrase_idx] * self.depth + to_trigger, True, True
        )
        starts = trigger_pos[phrase_idx[unique_idx]] - to_trigger[unique_idx]
        phrase_suffixes = extract_padded(starts, to_trigger[unique_idx] + self.window)
        suffix_rank = _dense_rank(phrase_suffixes, to_trigger[unique_idx])[inverse]

        order = np.argsort(suffix_rank * len(trigger_offsets) + parse_rank[phrase_idx])
        equals_previous = ~is_run_start(suffix_rank[order])
        ties = np.flatnonzero(equals_previous)
        lcp = _common_prefix_lengths(
            tails[phrase_idx[order[ties]]], tails[phrase_idx[order[ties - 1]]]
        )
        equals_previous[ties] = to_trigger[order[ties]] + lcp >= self.depth
        return SuffixOrder(phrase_idx[order], offset[order], equals_previous)

    def _window_hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute the Karp-Rabin hash of every window by repeatedly doubling the window width."""
        hashes, width = data.astype(np.uint64), 1
        while width < self.window:
            hashes = (
                hashes[:-width] * np.uint64(pow(_HASH_BASE, width, 1 << 64))
                + hashes[width:]
            )
            width *= 2
        return hashes * np.uint64(_HASH_BASE)

    def _trigger_of_each_suffix(self, hashes: np.ndarray) -> np.ndarray:
        """Locate each suffix's trigger by sliding minimum; triggers tie and the leftmost wins."""
        scores = hashes >> 32
        scores *= scores >= (1 << 32) // self.spacing
        minima = (scores << 32) | np.arange(len(scores), dtype=np.uint64)
        covered = 1
        n_windows = self.depth - self.window + 1
        while step := min(covered, n_windows - covered):
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        return (minima & 0xFFFFFFFF).view(np.int64)


def _as_byte_strings(rows: np.ndarray) -> np.ndarray:
    return rows.view(f"S{rows.shape[1]}").ravel()


def _dense_rank(rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Dense-rank zero-padded strings, using lengths to distinguish padding from real zero bytes."""
    strings = _as_byte_strings(rows)
    order = np.lexsort((lengths, strings))
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(is_run_start(strings[order], lengths[order]))
    return ranks


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = left != right
    return np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), left.shape[1])
