"""Tests for row-level data quality checks and their null handling."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from erario.functions.numbers import to_number
from erario.operators import checks, wide
from tests.support import evaluate

NUMERIC_SCHEMA = "a double, b double"
NEW_YEAR = datetime(2023, 1, 1)
NEW_YEARS_EVE = datetime(2022, 12, 31, 23, 59, 59)

# Each case is (check factory, schema, invalid rows, valid rows).
CASES = {
    "required": (lambda: checks.check_required("a"), "a string", [None], [" ", "x"]),
    "filled": (
        lambda: checks.check_required("a", blank_fails=True),
        "a string",
        [" "],
        ["x"],
    ),
    "range": (
        lambda: checks.check_range("a", 1, 12, null_fails=False),
        "a int",
        [0],
        [12, None],
    ),
    "strict range": (
        lambda: checks.check_range("a", 1, 12, null_fails=True),
        "a int",
        [None],
        [1],
    ),
    "not negative": (
        lambda: checks.check_not_negative("a", "b"),
        NUMERIC_SCHEMA,
        [(None, -1)],
        [(0, 0)],
    ),
    "positive": (lambda: checks.check_positive("a"), "a int", [0, -1], [1, None]),
    "not zero": (lambda: checks.check_not_zero("a"), "a int", [0], [-1, None]),
    "allowed": (
        lambda: checks.check_allowed("a", ["A"]),
        "a string",
        ["a", None],
        ["A"],
    ),
    "format": (
        lambda: checks.check_format("a", "[0-9]"),
        "a string",
        ["12", "", None],
        ["1"],
    ),
    "optional format": (
        lambda: checks.check_format("a", "[0-9]", optional=True),
        "a string",
        [" 1"],
        ["1", " ", None],
    ),
    "length": (lambda: checks.check_length("a", 2), "a string", ["abc", None], ["ñu"]),
    "parsable": (
        lambda: checks.check_parsable("a", to_number),
        "a string",
        ["x", None],
        ["1"],
    ),
    "guarded comparison": (
        lambda: checks.check_compare("a", "b", 2, where=col("b") > 0),
        NUMERIC_SCHEMA,
        [(5, 2)],
        [(4, 2), (5, 0), (None, 2), (5, None)],
    ),
    "equal": (
        lambda: checks.check_equal("a", "b"),
        NUMERIC_SCHEMA,
        [(1, 2), (1, None), (None, None)],
        [(1, 1)],
    ),
    "implies": (
        lambda: checks.check_implies(col("a") > 0, col("b") > 0),
        NUMERIC_SCHEMA,
        [(1, 0), (1, None)],
        [(1, 1), (0, 0), (None, 0)],
    ),
    "ratio": (
        lambda: checks.check_ratio("a", "b", 0, 150),
        NUMERIC_SCHEMA,
        [(151, 100), (-1, 100)],
        [(150.15, 100.10), (0, 100), (9, 0), (None, 1)],
    ),
    "date window": (
        lambda: checks.check_date_window("t", "first", "last"),
        "t timestamp_ntz, first int, last int",
        [(NEW_YEAR, 2021, 2022), (NEW_YEAR, None, 2022), (NEW_YEAR, 2024, 2025)],
        [(NEW_YEARS_EVE, 2021, 2022), (None, 2021, 2022)],
    ),
    "event order": (
        lambda: checks.check_event_order("a", "b"),
        "a timestamp_ntz, b timestamp_ntz",
        [(NEW_YEAR, NEW_YEARS_EVE)],
        [(NEW_YEAR, NEW_YEAR), (NEW_YEAR, None)],
    ),
    "none negative": (
        lambda: wide.check_none_negative(["a", "b"]),
        NUMERIC_SCHEMA,
        [(None, -1)],
        [(0, 1), (None, None)],
    ),
    "totals": (
        lambda: wide.check_totals(["p_t", "p_m", "p_h", "lone_t"]),
        "p_t double, p_m double, p_h double, lone_t double",
        [(5, 2, 2, 0), (None, 1, None, 0)],
        [(5, 2, 3, 9), (5, 5, None, 9), (5.01, 2, 3, 9), (None, None, None, 9)],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_check_is_true_for_invalid_rows_and_never_null(spark, name):
    build_check, schema, invalid_rows, valid_rows = CASES[name]
    actual = evaluate(spark, build_check(), schema, [*invalid_rows, *valid_rows])
    assert actual == [True] * len(invalid_rows) + [False] * len(valid_rows)
