"""Exact substring deduplication: use suffix sorting to remove passages seen earlier in the corpus.

Exact duplicate documents are identified first by SHA-256. In the remaining documents, equal
suffixes have the same trigger (see ``prefix_free``), so they can be sorted in independent buckets:

1. Count all trigger occurrences, at 16 bytes each, to find triggers that occur more than once. A
   phrase with a unique trigger cannot start a duplicate, so its text is never sent to a bucket.
2. Partition the remaining phrases into buckets along with the text that follows them. Duplicates
   within a batch are resolved before the shuffle. Suffixes of a hot trigger, which would overflow
   a bucket, are partitioned individually by their own bytes.
3. Sort the suffixes in each bucket. In each run of equal suffixes, all but the earliest are
   duplicates.

Rolling hashes only drive candidate selection and partitioning. Duplicates are confirmed bytewise.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    pmod,
    struct,
    substring,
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
    is_run_start,
    to_utf8_bytes,
)
from kerbside.llm.prefix_free import PrefixFreeParser, Phrases
from kerbside.llm.skew import with_group_totals
from kerbside.storage.scratch import materialize

BUCKET_BYTES = 512 * 1024

_TRIGGER_SCAN_BATCH_BYTES = 16 * 1024 * 1024
_CONTEXTS_PER_BATCH = 64 * 1024
# A trigger must occur more than this many times in a batch to be treated as hot.
_HOT_TRIGGER_THRESHOLD = 16
# ``mark`` is the trigger's hash, with the lowest bit set if the trigger is hot.
_OCCURRENCE_DTYPE = np.dtype([("mark", "<i8"), ("row", "<i8")])


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    bucket_bytes: int = BUCKET_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that also occurs earlier.

    Earlier means in a document with a smaller id, or at a lower offset in the same document; the
    two occurrences may overlap. Substrings are matched against the original input and never cross
    documents. Each input row yields its ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as
    ``start`` and exclusive ``end``, and the ``kept`` bytes. ``kept`` is binary because a span may
    split a UTF-8 character. ``bucket_bytes`` is the approximate maximum number of suffixes sorted
    per bucket and does not affect the result.

    Null texts are treated as empty. Texts shorter than ``min_bytes`` are unchanged, and very long
    texts are parsed in chunks. Null ids sort last. Different texts with the same id are ordered by
    hash; rows with equal id and text count as one document and get the same result. Empty input
    produces empty output. Other columns are ignored.
    """
    parser = PrefixFreeParser(min_bytes)
    texts = (
        docs.select(col(id_column).cast("long"), to_utf8_bytes(text_column))
        .toDF("doc_id", "text")
        .withColumn("rank", coalesce("doc_id", lit(np.iinfo(np.int64).max)))
        .withColumn("row", xxhash64("rank", "text"))
    )
    digests = materialize(
        texts.selectExpr(
            "rank", "row", "unhex(sha2(text, 256)) AS digest", "length(text) AS size"
        )
    )
    total_bytes = digests.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(
        get_target_parallelism(docs.sparkSession), math.ceil(total_bytes / bucket_bytes)
    )

    exact_spans = _find_exact_duplicate_spans(digests.filter(col("size") >= min_bytes))
    # All joins below use ``row`` as the join key, so the texts are shuffled once and read three times.
    texts = texts.repartition("row")
    deduplicated = _with_spans(texts, exact_spans).filter(
        "array_contains(spans.rank, rank) IS NOT TRUE"
    )
    texts_with_triggers = deduplicated.join(
        _find_recurring_triggers(deduplicated, parser, n_buckets), "row", "left"
    )
    substring_spans = _find_duplicate_spans(
        _extract_candidate_phrases(texts_with_triggers, parser), parser, n_buckets
    )
    return _with_spans(texts, substring_spans.union(exact_spans)).mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, removed array<struct<start long, end long>>, kept binary",
    )


def _find_exact_duplicate_spans(digests: DataFrame) -> DataFrame:
    """Return a full-length span for each text that exactly duplicates an earlier document."""
    with_first_rank = with_group_totals(digests, "digest", "row", first=F.min("rank"))
    duplicates = with_first_rank.filter("rank > first")
    return materialize(
        duplicates.selectExpr("rank", "row", "0L AS start", "bigint(size) AS end")
    )


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    span_set = collect_set(struct("rank", "start", "end")).alias("spans")
    return texts.join(spans.groupBy("row").agg(span_set), "row", "left")


def _find_recurring_triggers(
    texts: DataFrame, parser: PrefixFreeParser, n_buckets: int
) -> DataFrame:
    """Return, as ``marks``, each row's trigger hashes that occur more than once in the corpus."""
    # An occurrence record is much smaller than its phrase's suffixes, so fewer partitions suffice.
    n_partitions = max(get_target_parallelism(texts.sparkSession), n_buckets // 16)

    def emit_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _TRIGGER_SCAN_BATCH_BYTES):
            phrases = _concat_phrases(parser.parse(*flatten_bytes(batch["text"])))
            hashes = _get_trigger_hashes(phrases)
            _, first_idx, inverse, counts = np.unique(hashes, True, True, True)
            is_hot = (counts > max(_HOT_TRIGGER_THRESHOLD, len(hashes) / n_buckets))[
                inverse
            ]
            row_keys = batch["row"].to_numpy()[phrases.text]
            occurrences = np.rec.fromarrays(
                [hashes | is_hot, row_keys], _OCCURRENCE_DTYPE
            )
            # Send one occurrence of a hot trigger to its hash partition to flag it; salt the rest.
            is_hot[first_idx] = False
            partition_ids = (
                np.where(is_hot, row_keys + phrases.start, hashes >> 16) % n_partitions
            )
            order = np.argsort(partition_ids, kind="stable")
            used_partitions, starts = np.unique(partition_ids[order], return_index=True)
            packed = to_binary_array(occurrences[order], np.append(starts, len(order)))
            yield pa.record_batch({"counter": used_partitions, "sightings": packed})

    def filter_recurring(group: pa.Table) -> pa.Table:
        occurrences = flatten_bytes(group["sightings"].combine_chunks())[0].view(
            _OCCURRENCE_DTYPE
        )
        _, inverse, counts = np.unique(occurrences["mark"] >> 1, False, True, True)
        is_hot = np.bincount(inverse, occurrences["mark"] & 1) > 0
        is_recurring = ((counts > 1) | is_hot)[inverse]
        flagged_hashes = occurrences["mark"] | is_hot[inverse]
        return pa.table(
            {
                "row": occurrences["row"][is_recurring],
                "mark": flagged_hashes[is_recurring],
            }
        )

    return (
        texts.mapInArrow(emit_occurrences, "counter long, sightings binary")
        .groupBy("counter")
        .applyInArrow(filter_recurring, "row long, mark long")
        .groupBy("row")
        .agg(collect_set("mark").alias("marks"))
    )


def _extract_candidate_phrases(
    texts_with_triggers: DataFrame, parser: PrefixFreeParser
) -> DataFrame:
    """Extract phrases with recurring triggers. A null ``context`` indicates a known duplicate."""

    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _TRIGGER_SCAN_BATCH_BYTES):
            batch = batch.filter(batch["marks"].is_valid())
            data, offsets = flatten_bytes(batch["text"])
            phrases = _concat_phrases(parser.parse(data, offsets))
            flagged_hashes = batch["marks"].flatten().to_numpy()
            hot_hashes = flagged_hashes[flagged_hashes & 1 == 1] ^ 1
            recurring = _take_phrases(
                phrases, np.isin(_get_trigger_hashes(phrases), flagged_hashes & ~1)
            )
            extractor = _ContextExtractor(batch, parser)
            for chunk in _chunk_phrases(recurring, _CONTEXTS_PER_BATCH):
                duplicates, unique_phrases = extractor.split_copies(chunk)
                yield extractor.settled(duplicates)
                is_hot = np.isin(_get_trigger_hashes(unique_phrases), hot_hashes)
                yield extractor.to_sort(
                    _take_phrases(unique_phrases, ~is_hot), alone=False
                )
                for hot_chunk in _chunk_phrases(
                    _take_phrases(unique_phrases, is_hot), _CONTEXTS_PER_BATCH // 32
                ):
                    duplicates, unique_suffixes = extractor.split_copies(
                        _explode_suffixes(hot_chunk)
                    )
                    yield extractor.settled(duplicates)
                    yield extractor.to_sort(unique_suffixes, alone=True)

    return texts_with_triggers.mapInArrow(
        emit_candidates,
        "rank long, row long, start long, end long, lead long, alone boolean, context binary",
    )


class _ContextExtractor:
    """Extracts phrase contexts from one batch of texts."""

    def __init__(self, batch: pa.RecordBatch, parser: PrefixFreeParser) -> None:
        data, self._offsets = flatten_bytes(batch["text"])
        self._depth = parser.depth
        max_context_bytes = 2 * parser.depth - parser.window
        self._windows = sliding_window_view(
            np.pad(data, (0, max_context_bytes)), max_context_bytes
        )
        self._ranks = batch["rank"].to_numpy()
        self._rows = batch["row"].to_numpy()

    def split_copies(self, phrases: Phrases) -> tuple[Phrases, Phrases]:
        """Split phrases into (duplicates, first occurrences) by comparing their full contexts."""
        rank, row_key, start, _ = self._spans(phrases)
        order = np.lexsort((start, row_key, rank))
        phrases = _take_phrases(
            phrases, order[is_run_start(rank[order], row_key[order], start[order])]
        )
        is_first = _is_first_occurrence(self._contexts(phrases))
        return _take_phrases(phrases, ~is_first), _take_phrases(phrases, is_first)

    def settled(self, phrases: Phrases) -> pa.RecordBatch:
        spans = _merge_spans(*self._spans(phrases))
        null_types = {"lead": pa.int64(), "alone": pa.bool_(), "context": pa.binary()}
        null_columns = {
            name: pa.nulls(len(spans["row"]), dtype)
            for name, dtype in null_types.items()
        }
        return pa.record_batch(spans | null_columns)

    def to_sort(self, phrases: Phrases, alone: bool) -> pa.RecordBatch:
        columns = [
            *self._spans(phrases),
            phrases.lead,
            np.full(len(phrases.lead), alone),
        ]
        names = ["rank", "row", "start", "end", "lead", "alone", "context"]
        return pa.record_batch([*columns, self._contexts(phrases)], names)

    def _spans(self, phrases: Phrases) -> tuple[np.ndarray, ...]:
        start = phrases.start - self._offsets[phrases.text]
        end = start + phrases.n_starts + self._depth - 1
        return self._ranks[phrases.text], self._rows[phrases.text], start, end

    def _contexts(self, phrases: Phrases) -> pa.Array:
        lengths = phrases.n_starts + self._depth - 1
        width = self._windows.shape[1]
        mask = np.tri(width + 1, width, -1, bool)[lengths]
        return to_binary_array(
            self._windows[phrases.start][mask], lengths_to_offsets(lengths)
        )


def _find_duplicate_spans(
    phrases: DataFrame, parser: PrefixFreeParser, n_buckets: int
) -> DataFrame:
    """Partition phrases into buckets and sort each bucket's suffixes to find duplicate spans."""

    def find_bucket_duplicates(group: pa.Table) -> pa.Table:
        group = group.sort_by(
            [(name, "ascending") for name in ("rank", "row", "start")]
        )
        rank, row_key, start, end = (
            group[c].to_numpy() for c in ("rank", "row", "start", "end")
        )
        contexts = group["context"].combine_chunks()
        has_context = contexts.is_valid().to_numpy(zero_copy_only=False)
        phrase_pos = np.cumsum(is_run_start(rank, row_key)) << 32 | start
        codes = contexts.drop_null().dictionary_encode().indices.to_numpy()
        unique_idx = np.flatnonzero(has_context)[np.unique(codes, return_index=True)[1]]
        is_dup_phrase = ~has_context
        is_dup_phrase[has_context] = (
            phrase_pos[has_context] > phrase_pos[unique_idx][codes]
        )

        trigger_offsets = group["lead"].take(unique_idx).to_numpy()
        order = parser.suffix_order(contexts.take(unique_idx), trigger_offsets)
        phrase_idx = unique_idx[order.phrase]
        suffix_pos = phrase_pos[phrase_idx] + order.offset
        run_starts = np.flatnonzero(~order.agrees)
        earliest_pos = np.minimum.reduceat(suffix_pos, run_starts)[
            np.cumsum(~order.agrees) - 1
        ]
        is_dup_suffix = suffix_pos > earliest_pos
        dup_starts = start[phrase_idx[is_dup_suffix]] + order.offset[is_dup_suffix]
        source_idx = np.concatenate(
            [np.flatnonzero(is_dup_phrase), phrase_idx[is_dup_suffix]]
        )
        starts = np.append(start[is_dup_phrase], dup_starts)
        ends = np.append(end[is_dup_phrase], dup_starts + parser.depth)
        return pa.table(
            _merge_spans(rank[source_idx], row_key[source_idx], starts, ends)
        )

    trigger = substring("context", (col("lead") + 1).cast("int"), parser.window)
    partition_key = (
        when(isnull("context"), xxhash64("row", "start"))
        .when(col("alone"), xxhash64("context"))
        .otherwise(xxhash64(trigger))
    )
    return (
        phrases.withColumn("bucket", pmod(partition_key, lit(n_buckets)))
        .groupBy("bucket")
        .applyInArrow(
            find_bucket_duplicates, "rank long, row long, start long, end long"
        )
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text"):
        data, offsets = flatten_bytes(batch["text"])
        spans = batch["spans"].flatten()
        text_idx, _ = enumerate_runs(
            batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        rank, start, end = (
            spans.field(name).to_numpy() for name in ("rank", "start", "end")
        )
        # The join key is a hash, so check the rank as well to guard against collisions.
        same_doc = rank == batch["rank"].to_numpy()[text_idx]
        merged = _merge_spans(
            text_idx[same_doc], text_idx[same_doc], start[same_doc], end[same_doc]
        )
        boundaries = (
            np.column_stack([merged["start"], merged["end"]])
            + offsets[merged["row"], None]
        )
        lengths = np.diff(boundaries.ravel(), prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        span_offsets = np.searchsorted(merged["row"], np.arange(len(offsets)))
        removed = pa.StructArray.from_arrays(
            [merged["start"], merged["end"]], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "removed": to_list_array(removed, span_offsets),
                "kept": to_binary_array(
                    data[keep_mask],
                    offsets - lengths_to_offsets(lengths[1::2])[span_offsets],
                ),
            }
        )


def _merge_spans(
    rank: np.ndarray, row_key: np.ndarray, start: np.ndarray, end: np.ndarray
) -> dict[str, np.ndarray]:
    """Merge overlapping and adjacent spans within each document."""
    order = np.lexsort((start, row_key, rank))
    rank = rank[order]
    row_key = row_key[order]
    start = start[order]
    end = end[order]
    doc_offset = np.cumsum(is_run_start(rank, row_key)) << 32
    max_end = np.maximum.accumulate(doc_offset + end)
    first_idx = np.flatnonzero(doc_offset + start > np.append(-1, max_end)[:-1])
    ends = np.maximum.reduceat(end, first_idx)
    return {
        "rank": rank[first_idx],
        "row": row_key[first_idx],
        "start": start[first_idx],
        "end": ends,
    }


def _get_trigger_hashes(phrases: Phrases) -> np.ndarray:
    return phrases.trigger.view(np.int64) & ~1


def _is_first_occurrence(values: pa.Array) -> np.ndarray:
    """Flag each value's first occurrence. Relies on dictionary codes following order of appearance."""
    codes = values.dictionary_encode().indices.to_numpy()
    return is_run_start(np.maximum.accumulate(codes))


def _concat_phrases(chunks: Iterable[Phrases]) -> Phrases:
    empty = Phrases(*[np.empty(0, np.int64)] * 4, np.empty(0, np.uint64))
    return Phrases(*map(np.concatenate, zip(empty, *chunks, strict=True)))


def _take_phrases(phrases: Phrases, indexer: np.ndarray | slice) -> Phrases:
    return Phrases(*(column[indexer] for column in phrases))


def _chunk_phrases(phrases: Phrases, size: int) -> Iterator[Phrases]:
    return (
        _take_phrases(phrases, slice(start, start + size))
        for start in range(0, len(phrases.text), size)
    )


def _explode_suffixes(phrases: Phrases) -> Phrases:
    phrase_idx, offset = enumerate_runs(phrases.n_starts)
    exploded = _take_phrases(phrases, phrase_idx)
    return exploded._replace(
        start=exploded.start + offset,
        n_starts=np.ones_like(offset),
        lead=exploded.lead - offset,
    )
