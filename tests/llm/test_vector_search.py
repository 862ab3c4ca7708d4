"""Tests comparing exact and approximate vector search with brute force."""

import math

import numpy as np
import pytest

from fareline.definitions import read_job_sql
from fareline.llm.hash_forest import HashForest, NeighbourIndex
from fareline.llm.pivot_search import PivotIndex, PivotTable, pivot_distances
from fareline.llm.queries import nearest_neighbours, top_inner_products
from tests.compare import assert_matches_query
from tests.llm.corpus import to_multiset, make_embeddings_df, read_sample_rows

INVALID_VECTOR_ROWS = [
    (900, None),
    (901, []),
    (902, [1.0, None, 0.0]),
    (903, [math.nan, 1.0, 0.0]),
    (904, [-math.inf, 1.0, 0.0]),
    (None, [1.0, 1.0, 1.0]),
]


def generate_clustered_vectors(size, dimensions, seed=0):
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((20, dimensions))
    return centres[rng.integers(20, size=size)] + 0.05 * rng.standard_normal(
        (size, dimensions)
    )


def brute_force_knn(rows, queries, k, cost_fn):
    """Return the k lowest-cost neighbours of each query as (query_id, rank, vec_id, cost).

    Self-matches and vectors of a different dimension are excluded.
    """
    return [
        (query_id, rank, vec_id, cost)
        for query_id, query in queries
        for rank, (cost, vec_id) in enumerate(
            sorted(
                (cost_fn(query, x), vec_id)
                for vec_id, x in rows
                if vec_id != query_id and len(x) == len(query)
            )[:k],
            1,
        )
    ]


def negated_product(a, b):
    return -sum(math.floor(256 * x) * math.floor(256 * y) for x, y in zip(a, b))


@pytest.mark.parametrize("block_rows", [40, 10_000])
def test_top_inner_products_are_exact_with_ties_and_invalid_rows(spark, block_rows):
    rows = list(
        enumerate(np.round(generate_clustered_vectors(150, 3), 1).tolist(), start=-20)
    )
    rows += [
        (200, [0.0, 0.0, 0.0]),
        (201, [3e5 + 0.01, -7e5, 0.001]),
        (202, [3e5, -7e5, -0.001]),
    ]
    rows += [(300, [1.0]), (301, [-2.0]), (400, [1.0, 2.0])]
    vectors_df = make_embeddings_df(spark, rows + rows[:3] + INVALID_VECTOR_ROWS)
    result_df = PivotIndex(vectors_df, pivots=6, block_rows=block_rows).search(
        vectors_df, k=5
    )
    expected = brute_force_knn(rows, rows, 5, negated_product)
    assert to_multiset(result_df) == to_multiset(
        (query_id, rank, vec_id, -cost) for query_id, rank, vec_id, cost in expected
    )


def test_pivot_bounds_prune_most_clustered_vectors():
    vectors = np.floor(256 * generate_clustered_vectors(5_000, 16)).astype(np.int64)
    table = PivotTable(vectors, pivot_distances(vectors, 32))
    for query_id in range(20):
        indices, scores = table.top(vectors[query_id], 5, np.arange(5_000) != query_id)
        expected = sorted(
            (-score, n)
            for n, score in enumerate(vectors @ vectors[query_id])
            if n != query_id
        )[:5]
        assert list(zip(-scores, indices)) == expected
    assert table.scored < 0.2 * 20 * 5_000


def test_overflowing_scores_are_clamped_to_int64_range(spark):
    vectors_df = make_embeddings_df(
        spark, [(1, [1e30]), (2, [1e30]), (3, [-1e30]), (4, [0.0])]
    )
    result_df = PivotIndex(vectors_df).search(vectors_df.filter("vec_id = 1"), k=5)
    assert to_multiset(result_df) == to_multiset(
        [(1, 1, 2, 2**63 - 1), (1, 2, 4, 0), (1, 3, 3, -(2**63))]
    )


def test_exact_search_job_matches_sql(spark, city):
    assert_matches_query(
        top_inner_products(spark, city), read_job_sql(top_inner_products), city
    )


def test_ascend_expands_from_longest_prefix_match_to_all_rows():
    vectors = np.random.default_rng(0).standard_normal((500, 32))
    forest = HashForest(vectors, trees=8, seed=0)
    levels = [
        np.flatnonzero(candidate_mask).tolist()
        for candidate_mask in forest.ascend(vectors[7] * 1.001)
    ]
    assert levels[0] == [7] and len(levels[-1]) == 500
    assert all(set(child) <= set(parent) for child, parent in zip(levels, levels[1:]))


def test_clustered_vectors_need_few_candidates():
    assert (
        HashForest(generate_clustered_vectors(5_000, 16), trees=64, seed=0).enough_for(
            0.98, 10, 100
        )
        < 300
    )


def test_small_index_returns_all_neighbours_and_ignores_invalid_rows(spark):
    rows = [
        (5, [1.0, 0.0, 0.0]),
        (3, [0.0, 1.0, 0.0]),
        (4, [0.0, 1.0, 0.0]),
        (6, [4.0, 4.0, 0.0]),
    ]
    rows += [(7, [1.0]), (8, [3.0]), (9, [1.0, 2.0])]
    vectors_df = make_embeddings_df(
        spark, [*rows, rows[0], (10, [0.0, 0.0, -0.0]), *INVALID_VECTOR_ROWS]
    )
    result_df = NeighbourIndex(vectors_df, block_rows=3).search(vectors_df, k=10)
    assert to_multiset(result_df) == to_multiset(
        brute_force_knn(rows, rows, 10, math.dist)
    )


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    vectors_df = make_embeddings_df(
        spark, [(n, [1.0, 2.0] if n % 3 else [n + 5.0, 1.0]) for n in range(300)]
    )
    result_df = NeighbourIndex(vectors_df, block_rows=100).search(
        vectors_df.filter("vec_id = 200"), k=4
    )
    assert to_multiset(result_df) == to_multiset(
        (200, rank, vec_id, 0.0) for rank, vec_id in enumerate([1, 2, 4, 5], start=1)
    )


def test_recall_on_sample_vectors(spark, city):
    rows = read_sample_rows(city, "embeddings", "vec_id", "embedding")
    queries = [row for row in rows if row[0] % 100 == 0]
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_knn(rows, queries, 10, math.dist)
    }
    result_df = nearest_neighbours(spark, city)
    results = result_df.collect()
    vectors_by_id = dict(rows)
    recall = len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )
    assert len(results) == len(ground_truth) and recall >= 0.9
    for row in results:
        assert row.score == pytest.approx(
            math.dist(vectors_by_id[row.query_id], vectors_by_id[row.vec_id]), 1e-12
        )

    index = NeighbourIndex(make_embeddings_df(spark, rows))
    queries_df = make_embeddings_df(spark, queries)
    assert index.recall(queries_df, result_df, 10) == recall
    assert index.recall(queries_df, result_df.filter("rank <= 5"), 10) == 0.5


@pytest.mark.parametrize("index", [PivotIndex, NeighbourIndex])
def test_empty_index_or_queries_return_no_results(spark, index):
    vectors_df = make_embeddings_df(spark, [(1, [1.0]), (2, [2.0])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        index(empty_df).search(vectors_df, 3).collect()
        == index(vectors_df).search(empty_df, 3).collect()
        == []
    )
