"""Audit formatted conversations by parsing them back to verify the round trip and the loss mask."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, isnotnull, length, lit
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.llm.batches import split_batches_by_bytes
from kerbside.llm.chat import ChatTemplate

_ROWS_PER_BATCH = 10_000
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_violations": pa.int64(),
    }
)


def compute_conversation_digests(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute counts and SHA-256 digests of the segments of each formatted conversation.

    ``turns_sha256`` covers role, newline, text, newline of each parsed turn. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. Digests are order-dependent, so
    turns are sorted and hashed incrementally without buffering the whole conversation.
    """
    formatted_text = array_join("segments.text", "")
    loss_text = template.unescape(
        array_join(F.filter("segments", lambda s: s["loss"])["text"], "")
    )
    turn = template.parse(formatted_text)
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    return sorted_df.select(
        col("conv_id").cast("long"),
        concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
        .cast("binary")
        .alias("said"),
        loss_text.cast("binary").alias("learned"),
        length(loss_text).alias("loss_chars"),
        length(formatted_text).alias("formatted_chars"),
        isnotnull("violation").cast("int").alias("n_violations"),
        lit(1).alias("n_turns"),
    ).mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turns = (
        turn
        for batch in split_batches_by_bytes(batches, "said")
        for turn in batch.to_pylist()
    )
    digests = (
        _digest_conversation(*conversation)
        for conversation in groupby(turns, itemgetter("conv_id"))
    )
    while chunk := list(islice(digests, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, turns: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = dict.fromkeys(
        ["n_turns", "loss_chars", "formatted_chars", "n_violations"], 0
    )
    for turn in turns:
        turns_hash.update(turn["said"])
        loss_hash.update(turn["learned"])
        for name in counts:
            counts[name] += turn[name]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **digests}
