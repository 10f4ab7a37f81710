from itertools import product

import numpy as np
import pytest

from starsift.llm.neighbours import SearchConfig, nearest_neighbours
from starsift.llm.projection_forest import Forest
from tests.llm.made_up import table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalise(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_traversal_visits_query_leaves_first_and_every_leaf_once():
    points = l2_normalise(np.random.default_rng(0).normal(size=(640, 8))).astype(
        np.float32
    )
    forest = Forest.fit(points, n_trees=3, depth=5, seed=0)
    leaves = forest.leaves(points)
    visited = list(forest.visit(points[0]))
    assert visited[:3] == leaves[0].tolist() and sorted(visited) == list(range(96))
    assert np.bincount(leaves.ravel()).tolist() == [20] * 96


def test_recall_against_brute_force_with_one_third_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(3_000, 24))
    vectors[::3] = vectors[0]
    vectors_df = table(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    config = SearchConfig(leaf_size=16, test_queries=80, tile_size=64)
    actual = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 10 = 0"), config
    ).collect()

    similarities = l2_normalise(vectors) @ l2_normalise(vectors).T
    np.fill_diagonal(similarities, -np.inf)
    ground_truth = np.argsort(-similarities.round(12), axis=1, kind="stable")[:, :5]
    assert sorted(row[:2] for row in actual) == list(
        product(range(0, 3_000, 10), range(1, 6))
    )
    assert (
        max(abs(row.score - similarities[row.query_id, row.vec_id]) for row in actual)
        < 1e-12
    )
    assert sorted(actual) == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert (
        np.mean(
            [
                row.vec_id in ground_truth[row.query_id]
                for row in actual
                if row.query_id % 3
            ]
        )
        >= 0.9
    )
    duplicate_matches = [row for row in actual if row.query_id % 3 == 0]
    assert all(
        row.vec_id == ground_truth[row.query_id, row.rank - 1]
        for row in duplicate_matches
    )


def test_ignores_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [1e300, 1e300]),
        (2, [-1e-300, 0.0]),
        (2, [-1e-300, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = table(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 3), (None, [1.0, 0.0])],
        VECTORS_SCHEMA,
    )
    actual = (
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id NOT IN (1, 2)"))
        .orderBy("rank")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (0, 1, 1, pytest.approx(0.5**0.5)),
        (0, 2, 2, -1.0),
    ]


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]])
def test_empty_or_single_row_input_returns_no_neighbours(spark, vectors):
    vectors_df = table(spark, vectors, VECTORS_SCHEMA)
    assert nearest_neighbours(vectors_df, vectors_df).collect() == []
