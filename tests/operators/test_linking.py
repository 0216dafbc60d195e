"""Tests for edit-distance joins, connected components and clustering against brute-force results."""

import random

import pytest

from erario.operators.clustering import fit_centres
from erario.operators.components import connected_components
from erario.operators.matching import edit_distance_join
from tests.brute_force import edit_distance, smallest_connected
from tests.support import create_df, collect_sorted_rows


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_max_distance(spark, max_distance):
    rng = random.Random(max_distance)
    texts, candidates = (
        {"".join(rng.choices("ab😀", k=rng.randrange(9))) for _ in range(120)}
        for _ in range(2)
    )
    distances = [
        (text, candidate, edit_distance(text, candidate))
        for text in texts
        for candidate in candidates
    ]
    matches_df = edit_distance_join(
        create_df(spark, "text string", [(text,) for text in [*texts, None]]),
        "text",
        create_df(spark, "candidate string", [(text,) for text in candidates]),
        "candidate",
        max_distance,
    )
    assert collect_sorted_rows(matches_df) == sorted(
        pair for pair in distances if pair[2] <= max_distance
    )


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100), 24)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((500, leaf) for leaf in range(400, 600)),
        *((rng.randrange(700, 760), rng.randrange(700, 760)) for _ in range(30)),
    ]
    expected = [
        pair for pair in smallest_connected(edges).items() if pair[0] != pair[1]
    ]
    assert collect_sorted_rows(
        connected_components(create_df(spark, "a int, b int", edges))
    ) == sorted(expected)


def test_fit_centres_returns_distinct_points_when_fewer_than_k(spark):
    points_df = create_df(
        spark, "x double, y double", [(1.0, 0.0), (0.0, 1.0), (1.0, 0.0)]
    )
    assert fit_centres(points_df, ["x", "y"], 4) == [(0, 1), (1, 0)]
