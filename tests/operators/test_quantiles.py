"""Test exact quantiles and iterative trimming against NumPy. Low limits force many counting passes."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.operators.cells import CellIndex
from erario.operators.outliers import find_group_outliers, compute_trim_limits
from erario.operators.quantiles import group_quantiles, table_quantiles
from tests.support import create_df, collect_sorted_rows

PROBABILITIES = {"least": 0, "q1": 0.25, "median": 0.5, "p99": 0.99, "greatest": 1}

_rng = np.random.default_rng(7)
GROUPS = {
    "spread": _rng.lognormal(8, 2, 3000).round(2),
    "crowded": 1000 + _rng.random(2000) / 1000,
    "one hot value": np.concatenate([np.full(1500, 50.0), _rng.normal(50, 0.01, 500)]),
    "signed": np.concatenate([_rng.normal(0, 1e-4, 400), [-1e300, 1e300, -0.0, 0.0]]),
    "tiny": np.array([1.0, 2.0, 3.0, 10.0]),
    "single": np.array([-7.0]),
    None: _rng.normal(5, 1, 300),
}


@pytest.fixture(scope="module")
def grouped(spark):
    rows = [
        (group, float(value)) for group, values in GROUPS.items() for value in values
    ]
    missing_value_rows = [("spread", None), ("tiny", float("nan")), ("nothing", None)]
    return create_df(
        spark, "g string, v double", rows + missing_value_rows
    ).repartition(3)


def expected_quantiles(values):
    return pytest.approx(
        np.quantile(values, list(PROBABILITIES.values())), rel=1e-12, abs=0
    )


@pytest.mark.parametrize("sort_limit", [10**6, 64])
def test_group_quantiles_are_exact_by_sorting_and_by_counting(grouped, sort_limit):
    actual = group_quantiles(grouped, ["v"], PROBABILITIES, ["g"], sort_limit).collect()
    assert {row.g: row.value_count for row in actual} == {
        g: len(v) for g, v in GROUPS.items()
    }
    for row in actual:
        assert [row[name] for name in PROBABILITIES] == expected_quantiles(
            GROUPS[row.g]
        )


@pytest.mark.parametrize("parts", [8192, 16])
def test_table_quantiles_are_exact(grouped, parts):
    actual = table_quantiles(grouped, ["v"], PROBABILITIES, parts)["v"]
    assert list(actual.values()) == expected_quantiles(
        np.concatenate(list(GROUPS.values()))
    )


def test_all_null_column_has_null_quantiles(spark):
    df = create_df(spark, "a int, b double", [(1, None), (2, None)])
    actual = table_quantiles(df, ["a", "b"], {"median": 0.5})
    assert actual == {"a": {"median": 1.5}, "b": {"median": None}}


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(-50, 50), min_size=1), st.integers(1, 30), st.floats(0, 1))
def test_cell_index_is_exact_when_no_cell_needs_refinement(numbers, width, probability):
    values = pd.Series(numbers, dtype=float)
    index = CellIndex(
        values.groupby(values // width).agg(low="min", high="max", size="count")
    )
    quantile = index.quantile(probability)
    cumulative_count = index.count_up_to(numbers[0])
    assert values.min() <= quantile <= values.max()
    if not index.doubtful().any():
        assert quantile == pytest.approx(values.quantile(probability))
        assert cumulative_count == (values <= numbers[0]).sum()


def trim_by_brute_force(values):
    fences = []
    while True:
        q1, q3 = np.quantile(values, [0.25, 0.75])
        fences.append(q3 + 3 * (q3 - q1))
        if values.max() <= fences[-1]:
            return fences, len(values)
        values = values[values <= fences[-1]]


def test_cell_based_trimming_matches_brute_force(grouped):
    actual = compute_trim_limits(grouped, "v", ["g"], parts=8).collect()
    assert {row.g for row in actual} == set(GROUPS) - {None}
    assert max(row.cuts for row in actual) > 3
    for row in actual:
        fences, retained_count = trim_by_brute_force(GROUPS[row.g])
        assert (row.cuts, (GROUPS[row.g] <= row.limit).sum()) == (
            len(fences) - 1,
            retained_count,
        )
        assert (row.first_fence, row.final_fence) == pytest.approx(
            (fences[0], fences[-1])
        )


def test_outliers_are_detected_per_group(spark):
    values = (
        [("a", 0.0)] * 19 + [("a", 1.0)] + [("b", 1.0)] * 19 + [("b", 0.0), ("c", 9.0)]
    )
    df = create_df(
        spark, "id int, g string, v double", [(n, *row) for n, row in enumerate(values)]
    )
    actual = collect_sorted_rows(
        find_group_outliers(df, ["v"], ["g"], "id"), "id", "by_z", "by_iqr"
    )
    assert actual == [(19, True, True), (39, True, False)]
