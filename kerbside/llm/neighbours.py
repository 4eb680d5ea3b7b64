"""Approximate nearest neighbour search by Euclidean distance, using a distributed kd-tree.

The top of the tree partitions the projected space (see ``projected_search``) into cells. The lower
levels are stored in shards of bounded size: one per cell, or several if the cell is oversized.

A query first searches its nearest cell. The chi-square test then uses the k-th distance found there
to prune distant cells, and the query is routed only to the rest. Identical queries are searched once.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from kerbside.frames import get_target_parallelism, create_local_df
from kerbside.llm.batches import to_binary_array, flatten_bytes
from kerbside.llm.kd_tree import BoundingBoxTree, SplitPlanes
from kerbside.llm.projected_search import (
    SHARD_SCHEMA,
    RandomProjection,
    Shard,
    chi_square_quantile,
    build_shard_row,
)
from kerbside.llm.skew import salted_join, with_group_totals
from kerbside.storage.scratch import materialize

VALUES_PER_SHARD = 512 * 1024
QUERIES_PER_BLOCK = 8192
# Bounds all data that is collected or broadcast: one row per cell, plus the sample.
MAX_CELL_LEVELS = 14
SAMPLE_PER_CELL = 32

# With few cells, a larger sample is cheap and gives more balanced cells.
_MIN_SAMPLE_SIZE = 8192
# Each block replicates its cell's shards, so blocks never shrink below this to fill idle cores.
_MIN_QUERIES_PER_BLOCK = 128


@dataclass(frozen=True)
class NeighbourIndex:
    """A vector index. ``shards`` is a regular DataFrame that can be saved and reloaded."""

    shards: DataFrame
    projection: RandomProjection

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        confidence: float = 0.97,
        *,
        block_queries: int = QUERIES_PER_BLOCK,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Each true neighbour is found with a probability of at least ``confidence``. Ranks start at
        1, scores are exact distances, and ties go to the smaller id. If there are fewer than ``k``
        candidates, all are returned. Rows with the query's own id are excluded. Invalid queries
        (see ``build_index``) produce no rows, and an id with several vectors uses only the smallest.
        """
        if k < 1 or not 0 < confidence < 1:
            raise ValueError("k must be positive, and confidence between 0 and 1")
        queries_by_id = _filter_valid_vectors(
            queries, id_column, vector_column
        ).groupBy("id")
        unique_queries = queries_by_id.agg(F.min("vector").alias("vector"))
        with_probe_ids = materialize(
            with_group_totals(unique_queries, "vector", "id", probe=F.min("id"))
        )
        probes = with_probe_ids.filter("id = probe").select("probe", "vector")

        # Search for k + 1 neighbours, because each query's own id is filtered out afterwards.
        chi2_threshold = chi_square_quantile(confidence, self.projection.dimensions)
        neighbours = _CellSearch(self, k + 1, chi2_threshold, block_queries).nearest(
            probes
        )
        results = salted_join(
            with_probe_ids.select("id", "probe"), neighbours, "probe", "id"
        )
        without_self = F.filter(
            "nearest", lambda neighbour: neighbour["vec_id"] != col("id")
        )
        ranked = results.select("id", posexplode(F.slice(without_self, 1, k)))
        return ranked.selectExpr(
            "id AS query_id", "pos + 1 AS rank", "col.vec_id", "col.score"
        )


def build_index(
    vectors: DataFrame,
    projection: RandomProjection = RandomProjection(),
    *,
    shard_values: int = VALUES_PER_SHARD,
    max_cell_levels: int = MAX_CELL_LEVELS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> NeighbourIndex:
    """Index all valid rows, in shards of up to about ``shard_values`` vector components.

    The space is bisected up to ``max_cell_levels`` times. The splits are fitted on a sample that
    targets 32 rows per cell and at least 8,192 in total, and is capped at twice that target.

    A row is invalid if its id is null, or its vector is null, empty, all zero, or contains a null
    or non-finite value. Only vectors of the same length are compared. Duplicate rows are indexed
    once, and an id with several vectors is scored by its nearest one. Rows are hashed to a cell's
    shards by both id and vector, so identical vectors do not cause skew. Empty input produces an
    index that returns no results. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    planes = _fit_split_planes(valid_vectors, projection, shard_values, max_cell_levels)
    shard_keys = ["dimension", "cell", "part"]

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids = planes.leaves(projection.apply(batch["vector"]))
            yield batch.append_column("cell", pa.array(cell_ids))

    def build_shard(shard: pa.Table) -> pa.Table:
        return pa.table(
            {key: shard[key][:1] for key in shard_keys}
            | build_shard_row(shard, projection)
        )

    with_cells = valid_vectors.mapInArrow(
        assign_cells, "id long, vector array<double>, cell long"
    )
    shard_counts = (
        with_cells.groupBy("cell")
        .agg(ceil(F.sum(size("vector")) / shard_values))
        .collect()
    )
    shard_counts_df = create_local_df(
        valid_vectors.sparkSession, shard_counts, "cell long, parts long"
    )
    shard_id = pmod(F.hash("id", "vector"), col("parts"))
    shards = (
        with_cells.distinct()
        .join(broadcast(shard_counts_df), "cell")
        .select(
            "id",
            "vector",
            size("vector").alias("dimension"),
            "cell",
            shard_id.alias("part"),
        )
        .repartition(max(sum(n for _, n in shard_counts), 1), *shard_keys)
        .groupBy(*shard_keys)
        .applyInArrow(
            build_shard, f"dimension int, cell long, part long, {SHARD_SCHEMA}"
        )
    )
    return NeighbourIndex(materialize(shards), projection)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed_df = df.select(
        col(id_column).cast("long"), col(vector_column).cast("array<double>")
    )
    # NaN sorts above infinity, so checking the min and max catches every non-finite value.
    return typed_df.toDF("id", "vector").filter(
        "id IS NOT NULL AND size(array_compact(vector)) = size(vector)"
        " AND array_max(vector) < double('inf') AND array_min(vector) > double('-inf')"
        " AND (array_max(vector) > 0 OR array_min(vector) < 0)"
    )


def _fit_split_planes(
    vectors: DataFrame, projection: RandomProjection, shard_values: int, max_levels: int
) -> SplitPlanes:
    """Fit split planes so that each cell holds about one shard of distinct vectors."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = np.arange(batch.num_rows + 1) * projection.dimensions
            points = to_binary_array(projection.apply(batch["vector"]).ravel(), offsets)
            yield pa.record_batch({"point": points})

    n_rows, n_values = vectors.agg(count("*"), F.sum(size("vector"))).first()
    levels = min(
        (math.ceil((n_values or 1) / shard_values) - 1).bit_length(), max_levels
    )
    target_size = max(SAMPLE_PER_CELL << levels, _MIN_SAMPLE_SIZE)
    sampled_df = vectors.filter(
        pmod(xxhash64("id", "vector"), lit(n_rows or 1)) < target_size
    )
    sample = (
        sampled_df.mapInArrow(project_batches, "point binary")
        .distinct()
        .limit(2 * target_size)
        .toArrow()
    )
    values, _ = flatten_bytes(sample.sort_by("point")["point"].combine_chunks())
    return SplitPlanes(
        values.view(np.float64).reshape(-1, projection.dimensions), levels
    )


class _CellSearch:
    """Routes probes (distinct queries) to the cells that may contain their ``k`` nearest neighbours."""

    def __init__(
        self, index: NeighbourIndex, k: int, chi2_threshold: float, block_queries: int
    ) -> None:
        self._index = index
        self._k = k
        self._reach = chi2_threshold
        self._block_queries = block_queries
        axes = range(index.projection.dimensions)
        cell_bounds = index.shards.groupBy("cell").agg(
            (F.max("part") + 1).alias("parts"),
            array(*(F.min(col("low")[axis]) for axis in axes)).alias("low"),
            array(*(F.max(col("high")[axis]) for axis in axes)).alias("high"),
        )
        cells = cell_bounds.collect()
        self._parts = {row["cell"]: row["parts"] for row in cells}
        # Empty cells keep an inverted bounding box, which is infinitely far from every point.
        lows = np.full(
            (1 << max(self._parts, default=0).bit_length(), len(axes)), math.inf
        )
        highs = -lows
        for cell, _, low, high in cells:
            lows[cell], highs[cell] = low, high
        self._tree = BoundingBoxTree(lows, highs)

    def nearest(self, probes: DataFrame) -> DataFrame:
        """Return each ``probe`` with ``nearest``, an array of ``score`` and ``vec_id`` structs."""
        unbounded = probes.withColumn("bound", lit(math.inf))
        first_cell_results = materialize(
            self._best(self._visit(self._routes(unbounded, 0, 1)))
        )
        kth_distance = coalesce(get("nearest", self._k - 1)["score"], lit(math.inf))
        bounded = probes.join(first_cell_results, "probe", "left").withColumn(
            "bound", kth_distance
        )
        other_cell_results = self._visit(self._routes(bounded, 1, None))
        return self._best(
            other_cell_results.unionByName(
                first_cell_results.select("probe", inline("nearest"))
            )
        )

    def _routes(self, probes: DataFrame, start: int, stop: int | None) -> DataFrame:
        """Add ``cells``: the ``start:stop`` slice of each probe's unpruned cells, nearest first."""
        tree = self._tree
        projection = self._index.projection
        chi2_threshold = self._reach

        def find_candidate_cells(point: np.ndarray, bound: float) -> list[int]:
            leaves = takewhile(
                lambda leaf: leaf[0] <= chi2_threshold * bound**2,
                tree.nearest_first(point),
            )
            return [cell for _, cell in islice(leaves, start, stop)]

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # Each probe may list every cell, so route in small chunks to limit memory use.
                for chunk in pa.table(batch).to_batches(_MIN_QUERIES_PER_BLOCK):
                    cells = map(
                        find_candidate_cells,
                        projection.apply(chunk["vector"]),
                        chunk["bound"].to_numpy(),
                    )
                    yield chunk.append_column(
                        "cells", pa.array(cells, pa.list_(pa.int64()))
                    )

        schema = "probe long, vector array<double>, bound double, cells array<long>"
        return materialize(
            probes.select("probe", "vector", "bound").mapInArrow(route_batches, schema)
        )

    def _visit(self, routes: DataFrame) -> DataFrame:
        projection = self._index.projection
        k = self._k
        chi2_threshold = self._reach

        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_struct_array():
                    yield Shard(row, projection).answer(
                        row["queries"].values, k, chi2_threshold
                    )

        probe_cells = routes.withColumn("cell", explode("cells")).drop("cells")
        return self._meetings(probe_cells).mapInArrow(
            search_shards, "probe long, vec_id long, score double"
        )

    def _meetings(self, probe_cells: DataFrame) -> DataFrame:
        """Join each shard with each block of probes that has the same cell and dimension."""
        n_partitions = get_target_parallelism(probe_cells.sparkSession)
        probe_counts = dict(probe_cells.groupBy("cell").count().collect())
        probed_cells = [
            (c, n_shards, probe_counts[c])
            for c, n_shards in self._parts.items()
            if c in probe_counts
        ]
        probes_per_partition = (
            sum(n_shards * n for _, n_shards, n in probed_cells) / n_partitions
        )
        block_size = min(
            self._block_queries, max(probes_per_partition, _MIN_QUERIES_PER_BLOCK)
        )
        counts = [
            (cell, n_shards, math.ceil(n / block_size))
            for cell, n_shards, n in probed_cells
        ]
        counts_df = create_local_df(
            probe_cells.sparkSession, counts, "cell long, parts long, blocks long"
        )

        block_id = pmod(F.hash("probe"), col("blocks"))
        query_blocks = (
            probe_cells.join(broadcast(counts_df), "cell")
            .groupBy(
                size("vector").alias("dimension"),
                "cell",
                "parts",
                block_id.alias("block"),
            )
            .agg(collect_list(struct("probe", "vector", "bound")).alias("queries"))
            .withColumn("part", _explode_range("parts"))
        )
        shards = self._index.shards.join(broadcast(counts_df.drop("parts")), "cell")
        join_keys = ["dimension", "cell", "part", "block"]
        shard_replicas = shards.withColumn(
            "block", _explode_range("blocks")
        ).repartition(n_partitions, *join_keys)
        # Force a sort-merge join: Spark would estimate each side from its size before explode.
        return shard_replicas.join(
            query_blocks.repartition(n_partitions, *join_keys).hint("merge"), join_keys
        )

    def _best(self, candidates: DataFrame) -> DataFrame:
        min_scores = candidates.groupBy("probe", "vec_id").agg(
            F.min("score").alias("score")
        )
        rank = row_number().over(Window.partitionBy("probe").orderBy("score", "vec_id"))
        top_k = min_scores.withColumn("rank", rank).filter(col("rank") <= self._k)
        neighbours = sort_array(collect_list(struct("score", "vec_id")))
        return top_k.groupBy("probe").agg(neighbours.alias("nearest"))


def _explode_range(count_column: str) -> Column:
    return explode(sequence(lit(0), col(count_column) - 1))
