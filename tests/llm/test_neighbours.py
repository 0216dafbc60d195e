"""Tests for the k-means tree and nearest neighbour search against a brute-force reference."""

from functools import reduce
from operator import add, mul

import numpy as np
import pytest

from erario.llm.kmeans_tree import KMeansTree
from erario.llm.neighbours import (
    TreeSettings,
    build_index,
    calibrate_probe_count,
    find_nearest_neighbours,
    search,
    select_valid_vectors,
)
from tests.support import create_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def exact_neighbours(vectors: dict, query_ids: list[int], k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        candidate_ids = [vec_id for vec_id in vectors if vec_id != query_id]
        scored = [
            (-reduce(add, map(mul, vectors[query_id], vectors[vec_id]), 0.0), vec_id)
            for vec_id in candidate_ids
        ]
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], start=1)
        ]
    return rows


def test_tree_assigns_every_vector_and_traversal_visits_each_leaf_once():
    vectors = np.random.default_rng(0).normal(size=(2000, 8))
    vectors[:700] = vectors[0]
    tree = KMeansTree(vectors[::2], branching=4, leaf_size=20, seed=0)
    assert set(tree.assign(vectors)) == set(range(tree.leaves)) and tree.leaves > 30
    assert sorted(tree.best_bins(vectors[-1])) == list(range(tree.leaves))


@pytest.mark.parametrize(("noise", "most_visited"), [(0.3, 0.15), (100, 0.8)])
def test_recall_holds_for_queries_outside_the_calibration_sample(
    spark, noise, most_visited
):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(40, 24))[rng.integers(40, size=6000)]
    points = (points + noise * rng.normal(size=points.shape)) * rng.uniform(
        1, 1.5, (6000, 1)
    )
    vectors_df = select_valid_vectors(
        create_df(spark, VECTORS_SCHEMA, enumerate(points.tolist()))
    )
    queries_df = vectors_df.filter("id % 10 = 0")

    settings = TreeSettings(leaf_size=32, fit_sample=3000, calibration_queries=100)
    index = build_index(vectors_df, settings)
    probe_count, sample_recall = calibrate_probe_count(
        index, queries_df, 20, 0.95, settings
    )
    actual = set(
        collect_sorted_rows(
            search(index, queries_df, 20, probe_count), "query_id", "vec_id"
        )
    )

    scores = points[::10] @ points.T
    scores[np.arange(600), np.arange(0, 6000, 10)] = -np.inf
    expected = {
        (10 * row, vec_id)
        for row, top_ids in enumerate(np.argsort(-scores)[:, :20])
        for vec_id in top_ids
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )
    assert (
        sample_recall >= 0.95 and probe_count < most_visited * index.layout.tree.leaves
    )
    assert index.members.count() == 6000


def test_hot_vector_is_spread_across_shards_and_ties_break_by_lowest_id(spark):
    points = np.random.default_rng(2).normal(size=(5000, 6))
    points[1000:] = 3 * points[1000]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = create_df(spark, VECTORS_SCHEMA, vectors.items())
    shard_sizes_df = (
        build_index(select_valid_vectors(vectors_df)).members.groupBy("shard").count()
    )
    assert max(size for _, size in shard_sizes_df.collect()) < 1200
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 500 = 1"), k=5, recall=1
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == exact_neighbours(
        vectors, list(range(1, 5000, 500)), 5
    )


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {1: [1.0, 0.0], 2: [-1.0, 0.5], -3: [0.5, 2.0], 4: [3.0]}
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *valid_vectors.items(),
        (1, [1.0, 0.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, start=10),
    ]
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows).selectExpr(
        "*", "'x' AS score", "0 AS id", "1 AS vector"
    )
    result_df = find_nearest_neighbours(vectors_df, vectors_df)
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == exact_neighbours(
        valid_vectors, sorted(valid_vectors), 20
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_empty_result_without_candidates(spark, rows):
    vectors_df = create_df(spark, VECTORS_SCHEMA, rows)
    result_df = find_nearest_neighbours(vectors_df, vectors_df)
    assert (result_df.columns, result_df.count()) == (
        [*RESULT_COLUMNS, "sample_recall"],
        0,
    )
