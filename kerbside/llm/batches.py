"""Helpers for vectorized text processing over Arrow batches, using flat byte buffers.

Variable-length values are stored as one flat array plus ``offsets``: value ``i`` is
``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

MAX_BATCH_BYTES = 2 * 1024 * 1024


def to_utf8_bytes(column: str) -> Column:
    """Cast a string column to UTF-8 bytes, treating null as the empty string."""
    return coalesce(col(column), lit("")).cast("binary")


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``max_bytes`` of ``column``, excluding its first row."""
    for batch in batches:
        end_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[1:]
        split_points = np.flatnonzero(np.diff(end_offsets // max_bytes, prepend=-1))
        for start, end in pairwise([*split_points, batch.num_rows]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given consecutive run lengths, return each element's run index and position in its run."""
    run_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        run_indices,
        np.arange(len(run_indices)) - lengths_to_offsets(lengths)[run_indices],
    )


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of a string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from slices of a flat array of any dtype."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(flat: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), flat)


def split_words(texts: pa.Array, separators: bytes) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII separators and lowercase A-Z. Return the words and per-text word offsets."""
    data, offsets = flatten_bytes(texts)
    lowercased = data.tobytes().lower()
    is_word_byte = np.frombuffer(
        lowercased.translate(bytes(b not in separators for b in range(256))), bool
    )
    can_start_word = np.concatenate([[True], ~is_word_byte])
    can_start_word[offsets] = True
    can_end_word = np.concatenate([~is_word_byte, [True]])
    can_end_word[offsets] = True
    starts = np.flatnonzero(is_word_byte & can_start_word[:-1])
    ends = np.flatnonzero(is_word_byte & can_end_word[1:]) + 1
    word_bytes = np.frombuffer(lowercased.translate(None, separators), np.uint8)
    return to_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
