"""Store a tokenized corpus as wavelet-matrix shards that can be queried without decoding.

A store is a directory with two tables. ``shards`` has one compressed file per shard, containing
its alphabet, bit planes, and document ids and offsets. ``index`` records each shard's start
position in the token stream. Both are committed by Spark's writer, so a store works on any file
system Spark supports and a retried task leaves no orphan files.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    length,
    monotonically_increasing_id,
    xxhash64,
)

from kerbside.frames import get_target_parallelism
from kerbside.llm.batches import (
    to_binary_array,
    split_batches_by_bytes,
    to_list_array,
    lengths_to_offsets,
    to_utf8_bytes,
)
from kerbside.llm.skew import with_running_totals
from kerbside.llm.tokenizing import ENCODING_BATCH_BYTES, DocumentEncoder
from kerbside.llm.wavelet import BitPlane, WaveletMatrix
from kerbside.storage import files

SHARD_TOKENS = 8 * 1024 * 1024

_TEXT_BYTES_PER_TASK = 128 * 1024 * 1024
_POSITIONS_BATCH_SIZE = 64 * 1024
_SHARD_SCHEMA = (
    "n_tokens long, alphabet array<long>, planes array<binary>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


class _Shard(NamedTuple):
    start: int
    matrix: WaveletMatrix
    doc_ids: pa.Array
    doc_offsets: np.ndarray


class TokenStore:
    """Reader for a stored corpus. A ``position`` is a 0-based index into the full token stream."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        shards_path, index_path = (
            files.escape_glob(files.join(path, name)) for name in ("shards", "index")
        )
        self._shards = spark.read.parquet(shards_path).join(
            spark.read.parquet(index_path), "shard"
        )

    def documents(self) -> DataFrame:
        """Return each document's start, length and ``ids`` (little-endian 32-bit integers)."""

        def decode_documents(shard: _Shard) -> Iterator[dict]:
            yield {
                "doc_id": shard.doc_ids,
                "start": shard.start + shard.doc_offsets[:-1],
                "n_tokens": np.diff(shard.doc_offsets),
                "ids": to_binary_array(shard.matrix.tokens(), shard.doc_offsets),
            }

        return _map_shards(
            self._shards,
            decode_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return the token at each position from ``start`` (inclusive) to ``end`` (exclusive)."""

        def read_tokens(shard: _Shard) -> Iterator[dict]:
            local_end = min(end - shard.start, shard.matrix.length)
            for positions in _iter_position_batches(
                max(start - shard.start, 0), local_end
            ):
                yield {
                    "position": shard.start + positions,
                    "token": shard.matrix.access(positions),
                }

        shard_start = col("start")
        overlapping_df = self._shards.filter(
            (shard_start < end) & (shard_start + col("n_tokens") > start)
        )
        return _map_shards(overlapping_df, read_tokens, "position long, token long")

    def counts(self, tokens: Iterable[int]) -> DataFrame:
        """Count the occurrences of each token, using two rank queries per shard and bit plane."""
        unique_tokens = np.unique(np.fromiter(tokens, np.int64))

        def count_tokens(shard: _Shard) -> Iterator[dict]:
            yield {
                "token": unique_tokens,
                "n": np.fromiter(map(shard.matrix.count, unique_tokens), np.int64),
            }

        shard_counts_df = _map_shards(self._shards, count_tokens, "token long, n long")
        return shard_counts_df.groupBy("token").agg(F.sum("n").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return every position of a token, with its document id and offset in that document."""

        def locate_token(shard: _Shard) -> Iterator[dict]:
            for occurrence_indices in _iter_position_batches(
                0, shard.matrix.count(token)
            ):
                positions = shard.matrix.locate(token, occurrence_indices)
                doc_indices = np.searchsorted(shard.doc_offsets, positions, "right") - 1
                yield {
                    "position": shard.start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": positions - shard.doc_offsets[doc_indices],
                }

        return _map_shards(
            self._shards, locate_token, "position long, doc_id long, offset long"
        )


def write_token_store(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    *,
    shard_tokens: int = SHARD_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenStore:
    """Tokenize documents into a new store in ascending id order, appending ``end_id`` to each.

    Texts are shuffled once, by range partitioning. A shard is flushed at a document boundary soon
    after it reaches ``shard_tokens``, so a very long document only makes its shard larger.

    A null or empty text is encoded as just ``end_id``. Null ids sort last. Rows with duplicate ids
    are all written, ordered by a hash of their text. Empty input produces an empty store. Other
    columns are ignored.
    """
    spark = docs_df.sparkSession
    encoder = DocumentEncoder(spark, tokenizer_file, end_id)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_tokens = [], 0
        for batch in split_batches_by_bytes(
            batches, "text", min(shard_tokens, ENCODING_BATCH_BYTES)
        ):
            token_ids, offsets = encoder.encode(batch["text"])
            buffer.append((batch["doc_id"], token_ids, np.diff(offsets)))
            buffered_tokens += len(token_ids)
            if buffered_tokens >= shard_tokens:
                yield _build_shard_batch(buffer)
                buffer, buffered_tokens = [], 0
        if buffer:
            yield _build_shard_batch(buffer)

    texts_df = docs_df.select(
        col(id_column).cast("long"), to_utf8_bytes(text_column)
    ).toDF("doc_id", "text")
    total_bytes = texts_df.agg(F.sum(length("text"))).first()[0] or 0
    num_partitions = max(
        get_target_parallelism(spark), math.ceil(total_bytes / _TEXT_BYTES_PER_TASK)
    )
    sort_keys = asc_nulls_last("doc_id"), xxhash64("text")
    shards_df = (
        texts_df.repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(build_shards, _SHARD_SCHEMA)
        .withColumn("shard", monotonically_increasing_id())
    )
    shards_path = files.join(path, "shards")
    shards_df.write.option("maxRecordsPerFile", 1).parquet(
        shards_path, compression="zstd"
    )
    sizes_df = spark.read.parquet(files.escape_glob(shards_path)).select(
        "shard", "n_tokens"
    )
    index_df = with_running_totals(sizes_df, ["shard"], start=col("n_tokens"))
    index_df.select("shard", "start").write.parquet(files.join(path, "index"))
    return TokenStore(spark, path)


def _build_shard_batch(
    encoded_batches: Sequence[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    doc_ids, token_ids, lengths = zip(*encoded_batches, strict=True)
    matrix = WaveletMatrix.of(np.concatenate(token_ids))
    list_values = {
        "alphabet": matrix.alphabet,
        "planes": pa.array([plane.packed for plane in matrix.planes], pa.binary()),
        "doc_ids": pa.concat_arrays(doc_ids),
        "doc_offsets": lengths_to_offsets(np.concatenate(lengths)),
    }
    columns = {
        name: to_list_array(values, np.array([0, len(values)]))
        for name, values in list_values.items()
    }
    return pa.record_batch({"n_tokens": [matrix.length], **columns})


def _map_shards(
    shards_df: DataFrame, func: Callable[[_Shard], Iterator[dict]], schema: str
) -> DataFrame:
    """Deserialize each shard on the executors and return the columns that ``func`` yields."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                planes = [BitPlane(packed) for packed in row["planes"].as_py()]
                alphabet, offsets = (
                    row[c].values.to_numpy() for c in ("alphabet", "doc_offsets")
                )
                matrix = WaveletMatrix(row["n_tokens"].as_py(), alphabet, planes)
                shard = _Shard(
                    row["start"].as_py(), matrix, row["doc_ids"].values, offsets
                )
                yield from map(pa.record_batch, func(shard))

    return shards_df.mapInArrow(process_batches, schema)


def _iter_position_batches(start: int, end: int) -> Iterator[np.ndarray]:
    for batch_start in range(start, end, _POSITIONS_BATCH_SIZE):
        yield np.arange(batch_start, min(batch_start + _POSITIONS_BATCH_SIZE, end))
