"""Tests for nearest neighbour search against brute-force k-NN."""

import math

import numpy as np

from tablewright.llm.neighbours import build_index, recall, search, tile_grid
from tablewright.llm.queries import nearest_neighbours
from tablewright.llm.vantage_tree import Points, VantageTree
from tests.llm.support import make_corpus_df, read_stored_rows
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_ids, k):
    ids = np.array([vec_id for vec_id, _ in vectors])
    matrix = np.array([vector for _, vector in vectors], np.float64)
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    for query_idx in np.flatnonzero(np.isin(ids, query_ids)):
        scores = (matrix * matrix[query_idx]).sum(axis=1) / (norms * norms[query_idx])
        top_k = [
            neighbour_idx
            for neighbour_idx in np.lexsort((ids, -scores))
            if neighbour_idx != query_idx
        ][:k]
        for rank, neighbour_idx in enumerate(top_k, start=1):
            yield int(ids[query_idx]), rank, int(ids[neighbour_idx]), float(
                scores[neighbour_idx]
            )


def make_clustered_vectors(n_vectors, n_dims):
    rng = np.random.default_rng(0)
    return rng.normal(size=(12, n_dims))[
        rng.integers(12, size=n_vectors)
    ] + 0.2 * rng.normal(size=(n_vectors, n_dims))


def test_unrelaxed_search_is_exact_across_shards_blocks_and_duplicates(spark):
    matrix = make_clustered_vectors(3000, 6)
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    vectors_df = make_corpus_df(spark, vectors, VECTORS_SCHEMA)
    index_df = build_index(vectors_df, shard_components=5000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    exact_df = search(index_df, queries_df, 5, block_components=400)
    assert index_df.count() == 4
    assert_same_rows(
        exact_df.collect(), brute_force_knn(vectors, range(0, 3000, 20), 5)
    )
    assert 0.9 <= recall(search(index_df, queries_df, 5, relaxation=4), exact_df) < 1


def test_tiling_shards_and_blocks_does_not_change_results(spark):
    matrix = make_clustered_vectors(3000, 6)
    matrix[::3] = matrix[0]
    vectors = list(enumerate(matrix.tolist()))
    vectors_df = make_corpus_df(spark, vectors, VECTORS_SCHEMA)
    index_df = build_index(vectors_df, shard_components=600)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    exact_df = search(index_df, queries_df, 5, block_components=60)
    assert_same_rows(
        exact_df.collect(), brute_force_knn(vectors, range(0, 3000, 20), 5)
    )
    untiled_df, tiled_df = (
        search(index_df, queries_df, 5, 50, block_components=60, tile_side=side)
        for side in (1, 16)
    )
    assert_same_rows(tiled_df.collect(), untiled_df.collect())


def test_tiles_are_as_large_as_memory_and_parallelism_allow():
    assert tile_grid(16_000, 320, tile_side=16, n_tasks=4000) == (1000, 20)
    assert tile_grid(400, 8, tile_side=16, n_tasks=200) == (100, 2)
    assert tile_grid(10, 1, tile_side=16, n_tasks=12) == (10, 1)


def test_relaxation_increases_tree_pruning_within_distance_bound():
    points = Points.of(np.arange(8000), make_clustered_vectors(8000, 8))
    tree = VantageTree.build(points)
    queries = points.at(slice(1))
    access_counts = []
    distances = []

    class CountingPoints(Points):
        def at(self, indices):
            access_counts[-1] += len(indices)
            return super().at(indices)

    for relaxation in (1, 3):
        access_counts.append(0)
        distances.append(
            np.sqrt(
                2 - 2 * tree.search(CountingPoints(*points), queries, 5, relaxation)[1]
            )
        )
    assert access_counts[1] < access_counts[0] < 8000 / 4
    assert (distances[1] <= 3 * distances[0]).all()


def test_query_reaches_90_percent_recall_with_exact_scores(spark, tables):
    vectors = read_stored_rows(tables, "embeddings", "vec_id", "embedding")
    expected = {
        (query_id, vec_id): score
        for query_id, _, vec_id, score in brute_force_knn(
            vectors, range(0, len(vectors), 50), 5
        )
    }
    actual = {
        (row.query_id, row.vec_id): row.score
        for row in nearest_neighbours(spark, tables).collect()
    }
    assert len(actual) == len(expected)
    assert sum(
        actual.get(pair) == score for pair, score in expected.items()
    ) >= 0.9 * len(expected)


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [3e200, 4e200]),
        (3, [0.0, -1e-200]),
        (3, [0.0, -1e-200]),
        (3, [5.0, 5.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, []),
        (6, [0.0, 0.0]),
        (7, [1.0, None]),
        (8, [math.nan, 1.0]),
        (9, [1.0, -math.inf]),
    ]
    rows = [
        (*row, "s")
        for row in [
            *valid_rows,
            *invalid_rows,
            (None, [1.0, 0.0]),
            (10, [1.0, 0.0, 0.0]),
        ]
    ]
    vectors_df = make_corpus_df(spark, rows, f"{VECTORS_SCHEMA}, shard string")
    expected = [
        (1, 1, 2, 0.6),
        (1, 2, 3, 0.0),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.8),
        (3, 1, 1, 0.0),
        (3, 2, 2, -0.8),
    ]
    assert_same_rows(search(build_index(vectors_df), vectors_df, 5).collect(), expected)


def test_empty_index_or_queries_return_no_rows(spark):
    vectors_df = make_corpus_df(spark, [(1, [1.0])], VECTORS_SCHEMA)
    empty_df = make_corpus_df(spark, [], VECTORS_SCHEMA)
    assert (
        search(build_index(empty_df), vectors_df, 5).collect()
        == search(build_index(vectors_df), empty_df, 5).collect()
        == []
    )
