"""Near-duplicate document grouping with MinHash LSH, odd sketches and exact verification.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Nodes that share a band key form a bucket, and each is compared with the bucket's most central
   node, its pivot. This connects a cluster of near duplicates of any size in linear time.
3. If a bucket still contains several components, the nodes outside the pivot's component are
   compared with all others, in tiles of bounded size, so no candidate is dropped by a size cap. If
   there are many such nodes, as with pages from one template, those with too many unique shingles
   to match anything are pruned first.

In steps 2 and 3, odd sketches filter out clearly dissimilar candidates before any text is shuffled.
The rest are verified on their full shingle sets, and a tile emits only edges that merge components.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from kerbside.frames import get_target_parallelism
from kerbside.llm.batches import (
    to_binary_array,
    split_batches_by_bytes,
    to_list_array,
    to_utf8_bytes,
)
from kerbside.llm.components import connected_components
from kerbside.llm.sketches import SimilarityConfig
from kerbside.llm.skew import (
    ROW_KEY_TYPE,
    build_row_key,
    salted_join,
    with_group_totals,
)
from kerbside.operators.lookup import lookup_join
from kerbside.storage.scratch import materialize

NODES_PER_BLOCK = 256

# A text with more shingles than this counts as proportionally more nodes when sizing blocks.
_SHINGLES_PER_NODE = 2000


@dataclass(frozen=True)
class NearDuplicates:
    """The near-duplicate groups of a corpus."""

    _rows: DataFrame
    _docs: DataFrame
    _identity: Column

    def groups(self) -> DataFrame:
        """Return each input row's shingle count, with the smallest id and the size of its group."""
        return self._rows.selectExpr(
            "identity.id AS doc_id",
            "n_shingles",
            "first.identity.id AS component_id",
            "group_size",
        )

    def representatives(self) -> DataFrame:
        """Deduplicate the input, keeping one row with the smallest id from each group."""
        is_representative = col("row") == col("first.row")
        duplicates_by_key = self._rows.filter("group_size > 1").groupBy("identity")
        duplicate_keys = materialize(
            duplicates_by_key.agg(
                F.max(is_representative).alias("one_stays"),
                F.min(is_representative).alias("all_stay"),
            )
            .filter("NOT all_stay")
            .drop("all_stay")
        )
        docs = self._docs.select(
            self._identity.alias("identity"), struct("*").alias("doc")
        )
        retained_docs = lookup_join(docs, duplicate_keys, ["identity"]).filter(
            isnull("one_stays")
        )
        repeated_docs = lookup_join(
            docs, duplicate_keys.filter("one_stays"), ["identity"], "inner"
        )
        return retained_docs.unionByName(
            repeated_docs.dropDuplicates(["identity"])
        ).select("doc.*")


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_nodes: int = NODES_PER_BLOCK,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> NearDuplicates:
    """Group documents into the connected components of their similarity graph.

    Text is split on ASCII whitespace, and A-Z is lowercased. A tile holds two blocks of about
    ``block_nodes`` texts, or fewer if they are very long; the block size does not affect results.

    A null text, or one with no words, forms its own group even if the row is duplicated. Other
    duplicate rows share a group. Null ids sort last, and different texts with the same id are
    ordered by hash. Empty input produces no groups. Other columns pass through
    ``representatives`` unchanged.
    """
    row_key = build_row_key(id_column, text_column)
    texts = docs.select(
        row_key.alias("identity"), to_utf8_bytes(text_column).alias("text")
    )
    signatures = materialize(_compute_signatures(texts, similarity))
    digests = signatures.select("row", "identity", "n_shingles", "digest")
    with_node_ids = with_group_totals(digests, "digest", "row", node=F.min("row"))
    rows = materialize(with_node_ids.drop("digest"))

    nodes = signatures.join(
        rows.filter("row = node AND n_shingles > 0").select("row", "node"), "row"
    )
    search = _BucketEdgeSearch(_candidates(nodes), texts, similarity, block_nodes)
    pivot_edges = search.links_to_pivots()
    edges = pivot_edges.union(search.remaining_links(connected_components(pivot_edges)))

    with_components = salted_join(
        rows, connected_components(edges), "node", "row", "left"
    )
    sort_key = struct(isnull("identity.id").alias("unnamed"), "identity", "row")
    with_group_stats = with_group_totals(
        with_components.withColumn("component", coalesce("component", "node")),
        "component",
        "row",
        first=F.min(sort_key),
        group_size=count("*"),
    )
    return NearDuplicates(with_group_stats, docs, row_key)


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", 1024 * 1024):
            shingles, offsets = similarity.shingle_sets(batch["text"])
            minhashes = similarity.minhash(shingles, offsets)
            serialized_sets = to_binary_array(shingles, offsets).to_pylist()
            yield pa.record_batch(
                {
                    "identity": batch["identity"],
                    "n_shingles": np.diff(offsets),
                    "digest": pa.array(
                        map(xxhash.xxh3_128_digest, serialized_sets), pa.binary()
                    ),
                    "bands": _matrix_to_list_array(similarity.band_keys(minhashes)),
                    "sketch": _matrix_to_list_array(similarity.odd_sketches(minhashes)),
                }
            )

    signatures = texts.mapInArrow(
        hash_batches,
        f"identity {ROW_KEY_TYPE}, n_shingles long, digest binary, "
        "bands array<long>, sketch array<long>",
    ).withColumn("row", monotonically_increasing_id())
    # Give each empty shingle set a unique digest so that they are not treated as duplicates.
    return signatures.withColumn(
        "digest", expr("if(n_shingles > 0, digest, binary(string(row)))")
    )


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, with the total size of those buckets as centrality."""
    bands = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = with_group_totals(
        bands, "bucket", "node", "size > 1", size=count("*")
    )
    buckets_by_node = shared_buckets.groupBy("node").agg(
        collect_list("bucket").alias("buckets"), F.sum("size").alias("centrality")
    )
    weight = greatest(col("n_shingles") / _SHINGLES_PER_NODE, lit(1.0)).alias("room")
    node_attributes = nodes.select("node", "identity", "n_shingles", "sketch", weight)
    return materialize(buckets_by_node.join(node_attributes, "node"))


class _BucketEdgeSearch:
    """Finds verified similarity edges between the nodes of each bucket.

    Nodes are assigned to tiles. In each assignment, ``label`` is the node's known component, and
    ``asks`` marks a query node, which is compared with all other nodes in the tile.
    """

    def __init__(
        self,
        candidates: DataFrame,
        texts: DataFrame,
        similarity: SimilarityConfig,
        block_nodes: int,
    ) -> None:
        self._candidates = candidates
        self._similarity = similarity
        self._block_nodes = block_nodes
        candidate_texts = lookup_join(
            texts, candidates.select("identity", "node"), ["identity"], "inner"
        )
        self._texts = materialize(
            candidate_texts.drop("identity").dropDuplicates(["node"])
        )
        members = with_group_totals(
            candidates.withColumn("bucket", explode("buckets")),
            "bucket",
            "node",
            central=F.max(struct("centrality", "node", "sketch")),
            blocks=self._blocks_for(col("room")),
        )
        self._members = materialize(
            members.select(
                "bucket",
                "node",
                _assign_block("blocks").alias("block"),
                col("central.node").alias("pivot"),
                self._sketches_agree("sketch", "central.sketch").alias("near_pivot"),
            )
        )

    def links_to_pivots(self) -> DataFrame:
        """Return edges to pivots, checking each pair once even if it shares several buckets."""
        pairs = (
            self._members.filter("near_pivot AND node != pivot")
            .groupBy("node", "pivot")
            .agg(F.min(xxhash64("bucket", "block")).alias("tile"))
        )
        assignments = pairs.selectExpr(
            "tile", "stack(2, node, false, pivot, true) AS (node, asks)"
        )
        return self._confirm(assignments.withColumn("label", col("node")))

    def remaining_links(self, components: DataFrame) -> DataFrame:
        """Return the edges between different components that do not involve a pivot."""
        labels = self._candidates.join(components, "node", "left").selectExpr(
            "node", "n_shingles", "room", "sketch", "coalesce(component, node) AS label"
        )
        unresolved = with_group_totals(
            self._members.select("bucket", "node", "pivot").join(labels, "node"),
            "bucket",
            "node",
            "mixed",
            mixed=expr(
                "min(if(node = pivot, NULL, label)) < max(if(node = pivot, NULL, label))"
            ),
            main=expr("max(if(node = pivot, label, NULL))"),
        ).filter("node != pivot")
        # A cluster spans many buckets with the same pivot. Merge them to compare each pair once.
        merged = unresolved.withColumn("bucket", col("pivot")).dropDuplicates(
            ["bucket", "node"]
        )
        unresolved = self._in_blocks(merged)
        if not (oversized := unresolved.filter("outer > 1")).isEmpty():
            unresolved = self._in_blocks(
                unresolved.filter("outer = 1").union(self._hopeful(oversized))
            )

        def assign_tiles(
            members: DataFrame, row_block: Column, col_block: Column, is_query: bool
        ) -> DataFrame:
            with_coordinates = members.select(
                "*", row_block.alias("i"), col_block.alias("j")
            )
            tile = xxhash64("bucket", "i", "j").alias("tile")
            return with_coordinates.select(
                tile, "node", "label", "sketch", lit(is_query).alias("asks")
            )

        outside_main = unresolved.filter("label != main")
        queries = assign_tiles(
            outside_main, _assign_block("outer"), _explode_block_ids("blocks"), True
        )
        targets = assign_tiles(
            unresolved, _explode_block_ids("outer"), _assign_block("blocks"), False
        )
        return self._confirm(
            self._matched(queries, targets).union(self._matched(targets, queries))
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Add per-bucket block counts: ``blocks`` overall, ``outer`` outside the main component."""
        weight = col("room")
        outer_blocks = self._blocks_for(when(col("label") != col("main"), weight))
        block_counts = {"blocks": self._blocks_for(weight), "outer": outer_blocks}
        without_counts = members.drop(*block_counts)
        return materialize(
            with_group_totals(
                without_counts, "bucket", "node", "outer > 0", **block_counts
            )
        )

    def _hopeful(self, members: DataFrame) -> DataFrame:
        """Keep the members whose upper bound on Jaccard similarity reaches the threshold.

        The intersection is at most a member's shingles minus those that no other member has. The
        other node also adds shingles to the union: at least the bucket's minimum count of unique
        shingles, and at least the bucket's minimum set size minus the intersection.
        """
        similarity = self._similarity

        def explode_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches, "text"):
                shingles, offsets = similarity.shingle_sets(batch["text"])
                nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets))
                yield pa.record_batch(
                    {"node": nodes, "shingle": shingles.view(np.int64)}
                )

        unique_counts = (
            self._texts.join(members.select("node").distinct(), "node")
            .mapInArrow(explode_shingles, "node long, shingle long")
            .groupBy("shingle")
            .agg(F.min("node").alias("node"), count("*").alias("holders"))
            .filter("holders = 1")
            .groupBy("node")
            .agg(count("*").alias("private"))
        )
        with_counts = materialize(
            members.join(unique_counts, "node", "left").fillna(0, "private")
        )
        min_aggs = {
            "least_private": F.min("private"),
            "least_size": F.min("n_shingles"),
        }
        max_intersection = col("n_shingles") - col("private")
        min_union = col("n_shingles") + greatest(
            "least_private", col("least_size") - max_intersection
        )
        bounds = with_group_totals(with_counts, "bucket", "node", **min_aggs)
        return bounds.filter(
            100 * max_intersection >= similarity.percent * min_union
        ).select(members.columns)

    def _matched(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Keep the assignments whose sketch matches a node of another component in their tile."""
        join_condition = expr("one.tile = other.tile AND one.label != other.label")
        join_condition &= self._sketches_agree("one.sketch", "other.sketch")
        # Force a sort-merge join: Spark would estimate sizes from the small table before explode.
        return left.alias("one").join(
            right.hint("merge").alias("other"), join_condition, "left_semi"
        )

    def _sketches_agree(self, left_column: str, right_column: str) -> Column:
        word_indices = range(self._similarity.sketch_words)
        hamming_sql = " + ".join(
            f"bit_count({left_column}[{i}] ^ {right_column}[{i}])" for i in word_indices
        )
        return expr(hamming_sql) <= self._similarity.max_differing_bits

    def _blocks_for(self, weight: Column) -> Column:
        return least(ceil(F.sum(weight) / self._block_nodes), count(weight))

    def _confirm(self, assignments: DataFrame) -> DataFrame:
        similarity = self._similarity

        def verify_tile(tile: pa.Table) -> pa.Table:
            return _find_spanning_edges(tile, similarity)

        return materialize(
            assignments.groupBy("tile", "node", "label")
            .agg(F.max("asks").alias("asks"))
            .join(self._texts, "node")
            .repartition(get_target_parallelism(assignments.sparkSession), "tile")
            .groupBy("tile")
            .applyInArrow(verify_tile, "a long, b long")
        )


def _assign_block(count_column: str) -> Column:
    return pmod(xxhash64("node"), col(count_column))


def _explode_block_ids(count_column: str) -> Column:
    return explode(sequence(lit(0), col(count_column) - 1))


def _find_spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Compare full shingle sets and return a minimal set of edges connecting the similar ones."""
    shingles, offsets = similarity.shingle_sets(tile["text"].combine_chunks())
    distinct_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    sizes, labels = np.diff(offsets), tile["label"].to_numpy()
    edges = []
    for query_idx in np.flatnonzero(tile["asks"].to_numpy()):
        in_other_component = labels != labels[query_idx]
        if not in_other_component.any():
            break
        in_query = np.zeros(len(distinct_shingles), bool)
        in_query[shingle_ids[offsets[query_idx] : offsets[query_idx + 1]]] = True
        intersection = np.add.reduceat(
            in_query[shingle_ids], offsets[:-1], dtype=np.int64
        )
        is_similar = 100 * intersection >= similarity.percent * (
            sizes + sizes[query_idx] - intersection
        )
        matched_labels = np.unique(labels[is_similar & in_other_component])
        edges += [(labels[query_idx], label) for label in matched_labels]
        labels = np.where(np.isin(labels, matched_labels), labels[query_idx], labels)
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": src, "b": dst})
