"""Wavelet matrix that stores one shard of token ids."""

from collections.abc import Iterator
from functools import cached_property

import numpy as np

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Codes are permuted in chunks small enough for their indices to fit in the CPU cache.
_CHUNK_SIZE = 32 * 1024


class BitPlane:
    """A packed bit vector that supports rank and select, with one cumulative count per 512 bits."""

    def __init__(self, packed: bytes) -> None:
        self.packed = packed
        self._blocks = np.frombuffer(packed, "<u8").reshape(-1, _BLOCK_WORDS)

    @classmethod
    def of(cls, bits: np.ndarray) -> "BitPlane":
        padded_size = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        return cls(
            np.packbits(bits, bitorder="little").tobytes().ljust(padded_size, b"\0")
        )

    @cached_property
    def _ones_before(self) -> np.ndarray:
        ones = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        return np.cumsum(ones) - ones

    def unpacked(self, length: int) -> np.ndarray:
        packed = np.frombuffer(self.packed, np.uint8)
        return np.unpackbits(packed, count=length, bitorder="little").view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            np.frombuffer(self.packed, np.uint8)[positions >> 3] >> (positions & 7)
        ) & 1

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block_index, bit_offset = np.divmod(positions, _BLOCK_BITS)
        mask_widths = np.clip(bit_offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64)
        masks = np.array([(1 << n) - 1 for n in range(65)], np.uint64)[mask_widths]
        ones_in_block = np.bitwise_count(self._blocks[block_index] & masks).sum(
            axis=1, dtype=np.int64
        )
        ones = self._ones_before[block_index] + ones_in_block
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the occurrence of ``bit`` with each 0-based rank."""
        block_ranks = self._ones_before
        if not bit:
            block_ranks = _BLOCK_BITS * np.arange(len(block_ranks)) - block_ranks
        positions = (np.searchsorted(block_ranks, ranks, "right") - 1) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions


class WaveletMatrix:
    """A token sequence stored as one bit plane per code bit, most significant bit first.

    A token's code is its index in ``alphabet``. Between planes, positions are stably partitioned
    by their bit, zeros first, so equal tokens end up contiguous.
    """

    def __init__(
        self, length: int, alphabet: np.ndarray, planes: list[BitPlane]
    ) -> None:
        self.length = length
        self.alphabet = alphabet
        self.planes = planes

    @classmethod
    def of(cls, tokens: np.ndarray) -> "WaveletMatrix":
        """Build a matrix. Frequent tokens get small codes, so sparse upper planes compress well."""
        counts = np.bincount(tokens)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        token_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = token_to_code[tokens], []
        for shift in reversed(range((len(alphabet) - 1).bit_length())):
            bits = (codes & (1 << shift)) != 0
            planes.append(BitPlane.of(bits))
            prev_codes = codes
            codes = np.empty(len(codes), np.min_scalar_type((1 << shift) - 1))
            for chunk, indices, target in _iter_stable_partition_moves(bits):
                codes[target] = prev_codes[chunk].take(indices, mode="wrap")
        return cls(len(tokens), alphabet, planes)

    def tokens(self) -> np.ndarray:
        """Decode all tokens as little-endian uint32 ids by inverting each plane's permutation."""
        codes = np.zeros(self.length, np.uint8)
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.unpacked(self.length)
            partitioned_codes = codes.astype(np.min_scalar_type(1 << shift), copy=False)
            partitioned_codes[self.length - np.count_nonzero(bits) :] |= 1 << shift
            codes = np.empty_like(partitioned_codes)
            for chunk, indices, target in _iter_stable_partition_moves(bits):
                codes[chunk][indices] = partitioned_codes[target]
        return self.alphabet.astype("<u4")[codes]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions."""
        codes = np.zeros(len(positions), np.int64)
        for plane, num_zeros in zip(self.planes, self._zeros, strict=True):
            bits = plane.at(positions)
            codes = 2 * codes + bits
            positions = plane.rank(bits, positions) + num_zeros * bits
        return self.alphabet[codes]

    def count(self, token: int) -> int:
        """Count the occurrences of a token."""
        start, end = self._run_of(token)
        return end - start

    def locate(self, token: int, occurrence_indices: np.ndarray) -> np.ndarray:
        """Return the positions of the given occurrences of a token, numbered from 0."""
        positions = self._run_of(token)[0] + occurrence_indices
        for plane, num_zeros, bit in reversed(self._path(token)):
            positions = plane.select(bit, positions - num_zeros * bit)
        return positions

    @cached_property
    def _zeros(self) -> list[int]:
        return [plane.rank(0, np.array([self.length])).item() for plane in self.planes]

    def _path(self, token: int) -> list[tuple[BitPlane, int, int]]:
        code = int(np.argmax(self.alphabet == token))
        bits = [code >> shift & 1 for shift in reversed(range(len(self.planes)))]
        return list(zip(self.planes, self._zeros, bits, strict=True))

    def _run_of(self, token: int) -> list[int]:
        """Return the start and end of a token's contiguous range after the last plane."""
        bounds = np.array([0, self.length if token in self.alphabet else 0])
        for plane, num_zeros, bit in self._path(token):
            bounds = plane.rank(bit, bounds) + num_zeros * bit
        return bounds.tolist()


def _iter_stable_partition_moves(
    bits: np.ndarray,
) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Yield the (source chunk, indices in it, target slice) moves that put zeros before ones."""
    write_offsets = [0, len(bits) - np.count_nonzero(bits)]
    for start in range(0, len(bits), _CHUNK_SIZE):
        chunk = slice(start, start + _CHUNK_SIZE)
        for bit, mask in enumerate((~bits[chunk], bits[chunk])):
            [indices] = mask.nonzero()
            yield chunk, indices, slice(
                write_offsets[bit], write_offsets[bit] + len(indices)
            )
            write_offsets[bit] += len(indices)
