"""Test forest-based approximate nearest neighbour search against brute force."""

import math
from itertools import islice

import numpy as np
import pytest

from tests.llm.corpora import documents
from tests.support import (
    assert_same_rows,
    collect_rows,
    get_sample_dir,
    read_table_rows,
)
from trendmood.llm import neighbours
from trendmood.llm.kernels.forest import Forest
from trendmood.llm.neighbours import build_index
from trendmood.llm.queries import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_knn(vectors, query_ids, k=10):
    for query_id in query_ids:
        distances = (
            (math.dist(vectors[query_id], vectors[n]), n)
            for n in vectors
            if n != query_id
        )
        for rank, (distance, vec_id) in enumerate(sorted(distances)[:k], 1):
            yield query_id, rank, vec_id, distance


def assert_recall(rows, vectors, query_ids):
    exact = list(brute_force_knn(vectors, query_ids))
    assert sorted(row[:2] for row in rows) == sorted(row[:2] for row in exact)
    assert sorted(rows) == sorted(rows, key=lambda row: (row[0], row[3], row[2]))
    for query_id, _, vec_id, score in rows:
        assert score == pytest.approx(
            math.dist(vectors[query_id], vectors[vec_id]), rel=1e-12
        )
    assert len({row[::2] for row in rows} & {row[::2] for row in exact}) >= 0.9 * len(
        exact
    )


def test_search_order_starts_at_query_leaves_and_visits_all_leaves():
    points = np.random.default_rng(0).standard_normal((256, 5))
    forest = Forest.grow(points, n_trees=3, depth=4, seed=0)
    leaves = forest.leaves(points)
    assert np.bincount(leaves.ravel()).tolist() == [16] * 48
    for point, point_leaves in islice(zip(points, leaves.tolist()), 20):
        order = list(forest.search_order(point))
        assert order[:3] == point_leaves and sorted(order) == list(range(48))


def test_recall_on_sample_embeddings(spark):
    data_dir = get_sample_dir("sf0.1")
    vectors = {row[0]: row[1] for row in read_table_rows(data_dir, "embeddings")}
    query_ids = [vec_id for vec_id in vectors if vec_id % 100 == 0]
    assert_recall(collect_rows(nearest_neighbours(spark, data_dir)), vectors, query_ids)


def test_clustered_vectors_need_few_leaves_for_held_out_queries(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((150, 16)).repeat(20, 0) + rng.normal(
        0, 0.3, (3000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = documents(spark, vectors.items(), SCHEMA)
    index = build_index(vectors_df, sample_size=1024, leaf_size=16)
    n_leaves = index.leaves_for_recall(vectors_df.filter("vec_id % 20 = 1"))
    assert n_leaves < len(index.leaf_sizes) / 20 and index.leaf_sizes.sum() == 8 * 3000
    result = index.search(vectors_df.filter("vec_id % 20 = 0"), n_leaves=n_leaves)
    assert_recall(collect_rows(result), vectors, range(0, 3000, 20))


def test_splits_leaf_of_duplicates_and_breaks_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_MAX_NUMBERS", 2**15)
    points = [[1.0, 2.0]] * 400 + np.random.default_rng(0).standard_normal(
        (200, 2)
    ).tolist()
    vectors_df = documents(spark, enumerate(points), SCHEMA)
    result = build_index(vectors_df, n_trees=2, leaf_size=32).search(
        vectors_df.filter("vec_id < 400"), k=3
    )
    assert_same_rows(
        result, list(brute_force_knn(dict(enumerate(points)), range(400), 3))
    )


def test_edge_case_rows(spark):
    valid = {
        0: [1.0, 0.0],
        1: [0.0, -1.0],
        2: [0.0, 1.0],
        3: [1e9, 1e-9],
        4: [1e9, 3e-9],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0] * 999,
    ]
    rows = [
        *valid.items(),
        *enumerate(invalid, 5),
        (None, [1.0, 1.0]),
        (1, [0.0, -1.0]),
    ]
    vectors_df = documents(spark, [*rows, (2, [5.0, 5.0])], SCHEMA)
    assert_same_rows(
        build_index(vectors_df).search(vectors_df), list(brute_force_knn(valid, valid))
    )


def test_empty_input(spark):
    empty_df = documents(spark, [], SCHEMA)
    assert build_index(empty_df).search(empty_df).isEmpty()
