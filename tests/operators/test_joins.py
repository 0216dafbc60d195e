"""Tests for lookup joins, lookup key uniqueness and join coverage."""

import pytest

from erario.operators import joins
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def lines(spark):
    return create_df(
        spark, "id int, k string", [(1, "a"), (2, "a"), (3, "bb"), (3, "bb"), (4, None)]
    )


@pytest.fixture
def names(spark):
    return create_df(
        spark,
        "k string, name string",
        [("a", "A"), ("c", "C"), (None, "?"), (None, "!")],
    )


def test_lookup_join_preserves_left_rows_and_never_matches_null_keys(lines, names):
    actual = collect_sorted_rows(joins.lookup_join(lines, names, ["k"]), "id", "name")
    assert actual == [(1, "A"), (2, "A"), (3, None), (3, None), (4, None)]


def test_lookup_join_matches_int_and_bigint_keys(spark, lines):
    labels_df = create_df(
        spark, "id bigint, label string", [(1, "one"), (2**40, "too wide")]
    )
    assert collect_sorted_rows(
        joins.lookup_join(lines, labels_df, ["id"]).dropna()
    ) == [(1, "a", "one")]


def test_lookup_join_rejects_duplicate_lookup_keys(lines, names):
    with pytest.raises(joins.DuplicateKeyError):
        joins.lookup_join(names, lines, ["k"])


def test_join_coverage_counts_rows_and_keys_on_both_sides(lines, names):
    assert collect_sorted_rows(joins.join_coverage(lines, names, ["k"])) == [
        (5, 2, 3, 2, 2, 1, 40)
    ]
