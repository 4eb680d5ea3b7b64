"""Tests for nearest-neighbour search: recall against brute force, and exact distances."""

import math

import numpy as np
import pytest
from pyarrow import parquet

from kerbside.frames import create_local_df
from kerbside.llm.kd_tree import KdTree, SplitPlanes, compute_tree_order
from kerbside.llm.neighbours import NeighbourIndex, _CellSearch, build_index
from kerbside.llm.projected_search import RandomProjection, chi_square_quantile
from kerbside.llm.queries import nearest_neighbours
from tests.comparison import collect_sorted_rows
from tests.llm.samples import with_conflicting_columns


def make_embeddings(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


@pytest.fixture
def visits(monkeypatch) -> list[int]:
    """Record the number of (query, cell) probes in each search step."""
    probe_counts = []
    original_meetings = _CellSearch._meetings

    def spy_meetings(search, probes_df):
        probe_counts.append(probes_df.count())
        return original_meetings(search, probes_df)

    monkeypatch.setattr(_CellSearch, "_meetings", spy_meetings)
    return probe_counts


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range
) -> float:
    """Return recall@10, asserting that each query has ten results ranked by true distance."""
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = math.inf
        _, ranks, ids, scores = zip(
            *(row for row in results if row[0] == query_id), strict=True
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        np.testing.assert_allclose(scores, distances[list(ids)], rtol=1e-13)
        hits += len({*ids} & {*np.argsort(distances)[:10]})
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize(("degrees", "value"), [(1, 3.841), (2, 5.991), (8, 15.507)])
def test_chi_square_quantiles_match_reference_values(degrees, value):
    assert chi_square_quantile(0.95, degrees) == pytest.approx(value, abs=1e-3)


@pytest.mark.parametrize("n_points", [1, 7, 1000])
def test_kd_tree_yields_each_point_once_with_valid_lower_bound(n_points):
    points = np.random.default_rng(1).integers(0, 9, (n_points, 3)).astype(float)
    points = points[compute_tree_order(points, 4)]
    query = np.array([2.5, -1, 4])
    bounds, leaves = zip(*KdTree(points, 4).nearest_first(query), strict=True)
    assert list(bounds) == sorted(bounds) and (n_points < 1000 or bounds[-1] > 50)
    assert sorted(row for leaf in leaves for row in range(n_points)[leaf]) == [
        *range(n_points)
    ]
    for bound, leaf in zip(bounds, leaves, strict=True):
        assert np.square(points[leaf] - query).sum(axis=1).min() >= bound


def test_split_planes_partition_unseen_points_evenly():
    sample, holdout = np.random.default_rng(3).normal(size=(2, 4000, 3))
    planes = SplitPlanes(sample, 3)
    assert np.bincount(planes.leaves(sample)).tolist() == [500] * 8
    assert np.bincount(planes.leaves(holdout)).tolist() == pytest.approx(
        [500] * 8, rel=0.2
    )
    assert not SplitPlanes(sample[:0], 3).leaves(holdout).any()


def test_recall_on_sample_embeddings(spark, data_folder):
    table = parquet.read_table(data_folder / "sf0.1/embeddings.parquet").sort_by(
        "vec_id"
    )
    vectors = np.array(table["embedding"].to_pylist())
    results = collect_sorted_rows(nearest_neighbours(spark, str(data_folder / "sf0.1")))
    assert compute_recall(results, vectors, range(0, len(vectors), 100)) >= 0.95


def test_recall_across_multiple_shards_and_blocks(many_tasks):
    rng = np.random.default_rng(2)
    vectors = 5 * rng.normal(size=(30, 16))[np.arange(3000) % 29] + rng.normal(
        size=(3000, 16)
    )
    embeddings_df = make_embeddings(many_tasks, enumerate(vectors.tolist()))
    index = build_index(
        embeddings_df, RandomProjection(leaf_size=16), shard_values=12_000
    )
    assert collect_sorted_rows(index.shards, "count(*)", "sum(size(ids))") == [
        (4, 3000)
    ]
    results = collect_sorted_rows(
        index.search(embeddings_df.filter("vec_id % 50 = 0"), block_queries=10)
    )
    assert compute_recall(results, vectors, range(0, 3000, 50)) >= 0.95


def test_persisted_index_prunes_distant_cells(spark, visits, tmp_path):
    rng = np.random.default_rng(4)
    vectors = 50 * rng.normal(size=(199, 16))[np.arange(6400) % 199] + rng.normal(
        size=(6400, 16)
    )
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    original_index = build_index(embeddings_df, shard_values=3200)
    original_index.shards.write.parquet(str(tmp_path / "index"))
    index = NeighbourIndex(
        spark.read.parquet(str(tmp_path / "index")), original_index.projection
    )
    assert collect_sorted_rows(
        index.shards, "count(DISTINCT cell)", "sum(size(ids))"
    ) == [(32, 6400)]
    results = collect_sorted_rows(index.search(embeddings_df.filter("vec_id % 64 = 0")))
    assert compute_recall(results, vectors, range(0, 6400, 64)) >= 0.95
    assert visits[0] == 100 and visits[1] < 200


def test_duplicate_vectors_do_not_skew_shards_and_are_searched_once(spark, visits):
    vectors = np.random.default_rng(5).normal(size=(1200, 4))
    vectors[::3] = vectors[0]
    embeddings_df = make_embeddings(spark, enumerate(vectors.tolist()))
    index = build_index(embeddings_df, shard_values=400, max_cell_levels=2)
    assert collect_sorted_rows(
        index.shards, "max(size(ids)) < 130", "sum(size(ids))"
    ) == [(True, 1200)]
    assert collect_sorted_rows(
        index.search(embeddings_df.filter("vec_id % 3 = 0"), k=2)
    ) == [
        (query_id, rank, neighbour_id, 0.0)
        for query_id in range(0, 1200, 3)
        for rank, neighbour_id in enumerate(
            [n for n in (0, 3, 6) if n != query_id][:2], 1
        )
    ]
    assert visits == [1, 0]


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (None, [1.0, 1.0]),
        *((n, [1.0, 1.0]) for n in (13, 12, 12, 11, 10)),
        (20, [1.0, 2.0, 2.0]),
        (21, [1.0, 2.0, 5.0]),
        (21, [1.0, 2.0, 6.0]),
        (30, [7.0]),
    ]
    embeddings_df = make_embeddings(spark, rows)
    result_df = build_index(embeddings_df, shard_values=8).search(
        embeddings_df.filter("vec_id <> 11"), k=2
    )
    assert collect_sorted_rows(result_df) == [
        (10, 1, 11, 0.0),
        (10, 2, 12, 0.0),
        (12, 1, 10, 0.0),
        (12, 2, 11, 0.0),
        (13, 1, 10, 0.0),
        (13, 2, 11, 0.0),
        (20, 1, 21, 3.0),
        (21, 1, 20, 3.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    assert (
        build_index(make_embeddings(spark, []))
        .search(make_embeddings(spark, [(1, [1.0])]))
        .count()
        == 0
    )
