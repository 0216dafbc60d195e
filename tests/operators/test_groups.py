"""Tests for duplicate detection, first and latest rows per key, and column modes."""

import itertools

from erario.operators import groups
from tests.support import create_df, collect_sorted_rows

KEYED_SCHEMA = "id bigint, k string"
DUPLICATE_KEY_ROWS = [(5, "a"), (2, "a"), (9, "a"), (3, "b"), (8, None), (4, None)]


def test_hash_columns_distinguishes_nulls_empty_strings_and_shifted_values(spark):
    strings = [None, "", "a", "aa"]
    numbers = [None, 0, 1]
    arrays = [None, [1.0, None], [None, 1.0]]
    rows = list(itertools.product(strings, strings, numbers, numbers, arrays))
    df = create_df(spark, "a string, b string, c int, d int, e array<double>", rows * 2)
    counts_df = groups.key_counts(df, groups.hash_columns(df, df.columns))
    assert collect_sorted_rows(counts_df) == [(2,)] * len(rows)


def test_duplicate_counts_treat_nulls_as_equal(spark):
    summary = groups.summarize_duplicates(
        create_df(spark, KEYED_SCHEMA, DUPLICATE_KEY_ROWS), ["k"]
    ).first()
    assert (summary.duplicated_rows, summary.extra_rows, summary.largest_group) == (
        5,
        3,
        3,
    )


def test_first_and_latest_rows_are_independent_of_input_order(spark):
    df = create_df(spark, KEYED_SCHEMA, DUPLICATE_KEY_ROWS).repartition(4)
    expected_first_rows = [(2, "a"), (3, "b"), (4, None)]
    assert (
        collect_sorted_rows(groups.keep_first(df, ["k"], ["id"])) == expected_first_rows
    )
    assert (
        collect_sorted_rows(groups.get_first_rows(df, ["k"], "id"))
        == expected_first_rows
    )
    assert collect_sorted_rows(groups.keep_latest(df, ["k"], ["id"])) == [
        (3, "b"),
        (8, None),
        (9, "a"),
    ]


def test_adds_group_size_to_every_row(spark):
    result_df = groups.with_group_size(
        create_df(spark, KEYED_SCHEMA, DUPLICATE_KEY_ROWS), ["k"], "n"
    )
    assert dict(collect_sorted_rows(result_df, "id", "n")) == {
        2: 3,
        5: 3,
        9: 3,
        3: 1,
        4: 2,
        8: 2,
    }


def test_mode_breaks_ties_by_smallest_value(spark):
    rows = [("I", 2, None), ("A", 2, None), ("I", 1, None), ("A", None, None)] + [
        (None,) * 3
    ] * 5
    df = create_df(spark, "a string, b int, c string", rows)
    assert groups.compute_column_modes(df, df.columns) == {"a": "A", "b": 2, "c": None}


def test_dependency_conflicts_list_keys_with_multiple_values(spark):
    rows = [
        ("1", "x"),
        ("1", "x"),
        ("1", "X"),
        ("2", "y"),
        ("2", None),
        (None, "p"),
        (None, "q"),
    ]
    conflicts_df = groups.find_dependency_conflicts(
        create_df(spark, "k string, v string", rows), ["k"], "v"
    )
    assert collect_sorted_rows(conflicts_df) == [("1", 2, 3, "x", 1)]


def test_unexpected_values_exclude_nulls(spark):
    assert collect_sorted_rows(
        groups.find_unexpected_values(
            create_df(spark, KEYED_SCHEMA, DUPLICATE_KEY_ROWS), "k", ["b"]
        )
    ) == [("a", 3)]
