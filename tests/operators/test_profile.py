"""Tests for profiling narrow and very wide tables."""

import pytest
from pyspark.sql.types import NumericType

from erario.operators import frames, profile, wide
from erario.operators.periods import period_coverage
from tests.support import create_df, collect_sorted_rows

WIDTH = 250


@pytest.fixture(scope="module")
def wide_table(spark):
    """Return three rows where column `c<n>` is null in the first n % 4 rows, otherwise -n or n."""
    schema = "id int, note string, " + ", ".join(f"c{n} double" for n in range(WIDTH))
    rows = [
        (
            row_id,
            note,
            *(
                None if row_id < n % 4 else float(-n if n == 8 else n)
                for n in range(WIDTH)
            ),
        )
        for row_id, note in enumerate([" ", None, "x"])
    ]
    return create_df(spark, schema, rows)


def create_numeric_df(spark, values):
    return create_df(spark, "v double", [(value,) for value in values])


def test_missing_values_are_counted_for_every_column(wide_table):
    actual = collect_sorted_rows(
        profile.profile_missing_values(wide_table, wide_table.columns)
    )
    expected_indicators = [(f"c{n}", n + 3, 3, n % 4, 0) for n in range(WIDTH)]
    assert actual == sorted(
        [("id", 1, 3, 0, 0), ("note", 2, 3, 1, 1), *expected_indicators]
    )


def test_completeness_summary_counts_nulls_in_wide_rows(wide_table):
    summary = profile.completeness_summary(wide_table, ["note"]).first()
    assert summary.null_cells == 1 + sum(n % 4 for n in range(WIDTH))
    assert (summary.rows_with_null, summary.rows_with_null_key) == (3, 1)


def test_negative_values_are_profiled_in_columns_selected_by_type_and_name(wide_table):
    columns = frames.find_columns(wide_table, NumericType, "^C")
    assert len(columns) == WIDTH
    assert collect_sorted_rows(
        wide.profile_negative_values(wide_table, columns, "id")
    ) == [("c8", 3, -8, 0)]


def test_schema_report_lists_missing_columns(spark):
    report_df = profile.schema_report(
        create_df(spark, "A int, b string", [(1, None)]), ["a", "z"]
    )
    assert collect_sorted_rows(report_df) == [
        ("a", 1, "int", True, True, 1),
        ("b", 2, "string", False, True, 0),
        ("z", None, None, True, False, 0),
    ]


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(spark):
    stats = profile.describe(
        create_numeric_df(spark, [1, 2, 3, 10, None]), ["v"]
    ).first()
    assert (stats.q1, stats.median, stats.q3) == (1.75, 2.5, 4.75)
    assert (stats.whisker_low, stats.whisker_high, stats.outside_count) == (1, 3, 1)


@pytest.mark.parametrize(
    ("values", "counts"),
    [([0, 0.1, 0.3, 0.4, -1, 11], [1, 1, 0, 2]), ([5, 5], [2]), ([None, 11], [])],
)
def test_histogram_includes_empty_bins_and_upper_edge_of_last_bin(
    spark, values, counts
):
    bins_df = profile.histogram(create_numeric_df(spark, values), "v", 4, 0, 10)
    assert collect_sorted_rows(bins_df, "bin", "row_count") == list(
        enumerate(counts, start=1)
    )


def test_group_summary_and_value_counts_ignore_null_values(spark):
    rows = [(None, 2, "x"), (None, 1, None), ("z", 1, "")]
    df = create_df(spark, "g string, a int, b string", rows)
    assert collect_sorted_rows(profile.summarize_groups(df, "g", ["b"], ["a"])) == [
        (None, 2, 1, [1, 2]),
        ("z", 1, 1, [1]),
    ]
    assert collect_sorted_rows(profile.value_counts(df, ["b"])) == [
        ("b", "", 1, 50),
        ("b", "x", 1, 50),
    ]


def test_period_coverage_flags_missing_out_of_range_incomplete_and_low_volume_years(
    spark,
):
    rows = [(2020, month) for month in range(2, 14)] + [(1999, None), (None, 1)]
    coverage_df = period_coverage(
        create_df(spark, "y int, m int", rows), "y", "m", 2020, 2021
    )
    assert collect_sorted_rows(coverage_df) == [
        (1999, 1, 0, False, True, True, True),
        (2020, 12, 12, False, False, False, False),
        (2021, 0, 0, True, False, False, False),
    ]


def test_headers_are_normalized_and_existing_columns_are_cast(spark):
    df = frames.normalize_headers(
        create_df(spark, "` YEAR?` string, N string", [("2022", "x")])
    )
    renamed_df = frames.normalize_headers(df, {"anio": "year"})
    typed_df = frames.cast_columns(
        renamed_df, {"anio": "int", "n": "double", "absent": "int"}
    )
    assert collect_sorted_rows(
        frames.select_existing(typed_df, ["n", "absent", "anio"])
    ) == [(None, 2022)]
    with pytest.raises(ValueError, match="mes"):
        frames.normalize_headers(df, {"mes": "month"})


def test_values_are_ranked_by_frequency_with_total_non_null_count(spark):
    df = create_df(spark, "v string", zip(["b", "b", "a", "B", None, "é"]))
    expected = [
        ("v", "B", 2, 1, 5),
        ("v", "a", 3, 1, 5),
        ("v", "b", 1, 2, 5),
        ("v", "é", 4, 1, 5),
    ]
    assert collect_sorted_rows(profile.rank_values_by_frequency(df, "v")) == expected
    assert (
        collect_sorted_rows(profile.rank_values_by_frequency(df, "v", top=2))
        == expected[::2]
    )


def test_describe_wide_includes_all_null_columns(spark):
    rows = [(1, 0.1, None), (2, 0.1, None), (3, 0.1, None), (10, None, None)]
    stats_df = profile.describe_wide(
        create_df(spark, "A int, b double, c double", rows), [*"Abc"]
    )
    assert collect_sorted_rows(
        stats_df, "column_name", "value_count", "q1", "median", "q3"
    ) == [
        ("a", 4, 1.75, 2.5, 4.75),
        ("b", 3, 0.1, 0.1, 0.1),
        ("c", 0, None, None, None),
    ]
    assert collect_sorted_rows(stats_df.filter("column_name > 'a'"), "stddev") == [
        (None,),
        (0,),
    ]
