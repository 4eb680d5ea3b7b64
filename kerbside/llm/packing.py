"""Order-preserving packing of tokenized documents into fixed-length training sequences.

The documents form one token stream, and packing chooses where to cut it. A cut between documents
is free, a cut between sentences has a small penalty, and a cut inside a sentence has a larger one.
Dynamic programming finds the cuts that minimise the sum of padding and penalties.

Texts are tokenized once, before any shuffle. Cuts are planned independently for each block of the
stream, using only document lengths and sentence boundaries. Blocks are derived from cumulative
token counts, so the result does not depend on how the input is partitioned.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kerbside.frames import get_target_parallelism
from kerbside.llm.batches import (
    to_binary_array,
    split_batches_by_bytes,
    enumerate_runs,
    flatten_bytes,
    to_list_array,
    lengths_to_offsets,
    to_utf8_bytes,
)
from kerbside.llm.skew import with_running_totals
from kerbside.llm.tokenizing import ENCODING_BATCH_BYTES, DocumentEncoder
from kerbside.storage.scratch import materialize


@dataclass(frozen=True)
class PackingConfig:
    """Sequence packing settings. Penalties are the cost of one cut, measured in padding tokens.

    A long sentence may be cut after every ``forced_cut_spacing`` tokens. A block holds about
    ``block_sequences`` sequences, one of which may be only partly filled.
    """

    max_length: int = 2048
    sentence_penalty: int = 8
    forced_penalty: int = 32
    forced_cut_spacing: int = 32
    block_sequences: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.forced_cut_spacing <= self.max_length:
            raise ValueError("forced_cut_spacing must lie between 1 and max_length")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    config: PackingConfig = PackingConfig(),
    *,
    shuffle_seed: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Split documents, each terminated by ``end_id``, into pieces and assign them to sequences.

    Documents are ordered by id, or shuffled if ``shuffle_seed`` is set. Each output row is one
    piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``, its
    ``sequence_id`` (consecutive from 0), its ``offset`` in that sequence, ``copy``, and ``ids`` as
    little-endian 32-bit integers. Every token belongs to exactly one piece.

    A null or empty text yields only the end id, and a very long text spans many sequences. Rows
    with duplicate or null ids are all packed and distinguished by the zero-based ``copy``; null ids
    sort first. Ties between cuts go to the later one. Empty input produces no pieces. Other columns
    are ignored.
    """
    encoder = DocumentEncoder(docs.sparkSession, tokenizer_file, end_id)
    texts = docs.select(col(id_column).cast("long"), to_utf8_bytes(text_column)).toDF(
        "doc_id", "text"
    )
    encoded = materialize(_tokenize(texts, encoder), "zstd")

    doc_metadata = with_running_totals(
        encoded.drop("ids"), ["content", "row"], ["doc_id"], copy=lit(1)
    )
    shuffle_key = (
        lit(0)
        if shuffle_seed is None
        else xxhash64(lit(shuffle_seed), "doc_id", "copy")
    )
    stream = with_running_totals(
        doc_metadata.withColumn("draw", shuffle_key),
        ["draw", "doc_id", "copy"],
        position=col("doc_tokens"),
    )
    n_sequence_starts = size(F.filter("piece_offsets", lambda offset: offset == 0))
    plan = with_running_totals(
        materialize(_plan_pieces(stream, config)),
        ["position"],
        opened=n_sequence_starts,
    )
    return _split_into_pieces(
        encoded.select("row", "doc_id", "ids").join(plan, "row"), encoder.dtype
    )


def assemble_sequences(
    pieces: DataFrame, max_length: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into rows of ``sequence_id``, ``n_tokens``, ``piece_offsets`` and ``ids``.

    The ids are padded to ``max_length`` unless the token count is a power of two, since such a
    sequence can be batched as is. ``piece_offsets`` marks where attention should reset.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded_length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(
        max_length
    )
    ids = rpad(
        concatenated_ids,
        (4 * padded_length).cast("int"),
        lit(pad_id.to_bytes(4, "little")),
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        ids.alias("ids"),
    )


def find_optimal_cuts(
    positions: Sequence[int], penalties: Sequence[int], max_length: int
) -> list[int]:
    """Return the minimum-cost cuts among sorted ``positions``, at most ``max_length`` apart.

    The first and last positions are always included. Total padding is ``max_length`` per sequence
    minus the fixed token count, so the cost of a position is its penalty, plus ``max_length``, plus
    the minimum cost within the preceding ``max_length`` tokens. A monotonic queue gives that
    sliding-window minimum in amortised constant time.
    """
    costs, predecessors, queue = [0], [0], deque([0])
    for i in range(1, len(positions)):
        window_start = positions[i] - max_length
        while positions[queue[0]] < window_start:
            queue.popleft()
        cost = costs[queue[0]] + max_length + penalties[i]
        costs.append(cost)
        predecessors.append(queue[0])
        while queue and costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(i)
    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[index] for index in reversed(cut_indices)]


def _tokenize(texts: DataFrame, encoder: DocumentEncoder) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", ENCODING_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            end_token_indices = np.flatnonzero(encoder.ends_sentence(ids))
            list_offsets = np.searchsorted(end_token_indices, offsets)
            sentence_ends = (
                end_token_indices + 1 - np.repeat(offsets[:-1], np.diff(list_offsets))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "doc_tokens": np.diff(offsets),
                    "sentence_ends": to_list_array(
                        sentence_ends.astype(np.int32), list_offsets
                    ),
                    "ids": to_binary_array(ids, offsets),
                }
            )

    schema = "doc_id long, doc_tokens long, sentence_ends array<int>, ids binary"
    return texts.mapInArrow(encode_batches, schema).withColumns(
        {"content": xxhash64("ids"), "row": monotonically_increasing_id()}
    )


def _plan_pieces(stream: DataFrame, config: PackingConfig) -> DataFrame:
    """Compute each document's piece lengths and the pieces' offsets within their sequences."""

    def plan_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("position")
        doc_bounds = lengths_to_offsets(block["doc_tokens"].to_numpy())
        sentence_ends = block["sentence_ends"].combine_chunks()
        sentence_bounds = (
            sentence_ends.flatten().to_numpy()
            + doc_bounds[sentence_ends.value_parent_indices().to_numpy()]
        )
        natural_bounds = np.sort(np.concatenate([doc_bounds, sentence_bounds]))
        spacing = config.forced_cut_spacing
        sentence_idx, step = enumerate_runs(-(-np.diff(natural_bounds) // spacing))
        positions = np.append(
            natural_bounds[sentence_idx] + step * spacing, doc_bounds[-1]
        )
        penalties = np.append(
            np.where(step, config.forced_penalty, config.sentence_penalty), 0
        )
        penalties[np.searchsorted(positions, doc_bounds)] = 0

        cuts = np.array(
            find_optimal_cuts(positions.tolist(), penalties.tolist(), config.max_length)
        )
        piece_bounds = np.union1d(doc_bounds, cuts)
        piece_offsets = (
            piece_bounds - cuts[np.searchsorted(cuts, piece_bounds, "right") - 1]
        )
        list_offsets = np.searchsorted(piece_bounds, doc_bounds)
        return (
            block.select(["row", "copy", "position"])
            .append_column(
                "piece_lengths", to_list_array(np.diff(piece_bounds), list_offsets)
            )
            .append_column(
                "piece_offsets", to_list_array(piece_offsets[:-1], list_offsets)
            )
        )

    block_id = expr(f"position DIV {config.max_length * config.block_sequences}")
    schema = "row long, copy long, position long, piece_lengths array<long>, piece_offsets array<long>"
    blocks = stream.withColumn("block", block_id).repartition(
        get_target_parallelism(stream.sparkSession), "block"
    )
    return blocks.groupBy("block").applyInArrow(plan_block, schema)


def _split_into_pieces(planned_docs: DataFrame, token_dtype: np.dtype) -> DataFrame:
    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "ids"):
            token_bytes, byte_offsets = flatten_bytes(batch["ids"])
            doc_bounds = byte_offsets // token_dtype.itemsize
            piece_lengths = batch["piece_lengths"].flatten().to_numpy()
            piece_offsets = batch["piece_offsets"].flatten().to_numpy()
            doc_idx, piece_idx = enumerate_runs(
                batch["piece_lengths"].value_lengths().to_numpy()
            )
            piece_bounds = lengths_to_offsets(piece_lengths)
            starts_mid_sequence = (piece_offsets[piece_idx == 0] > 0)[doc_idx]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": piece_bounds[:-1] - doc_bounds[doc_idx],
                    "length": piece_lengths,
                    "doc_tokens": np.diff(doc_bounds)[doc_idx],
                    "sequence_id": batch["opened"].to_numpy()[doc_idx]
                    + piece_idx
                    - starts_mid_sequence,
                    "offset": piece_offsets,
                    "copy": batch["copy"].take(doc_idx),
                    "ids": to_binary_array(
                        token_bytes.view(token_dtype).astype("<u4"), piece_bounds
                    ),
                }
            )

    return planned_docs.mapInArrow(
        split_documents,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
        "copy long, ids binary",
    )
