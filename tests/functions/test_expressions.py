"""Tests for text, code, number and date column expressions. Malformed inputs are synthetic."""

import itertools
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, struct

from erario.functions import codes, dates, numbers, text
from erario.functions.columns import as_column, text_array
from tests.support import evaluate, create_df


def assert_maps(spark, expression, cases, schema="v string"):
    assert (
        dict(zip(cases, evaluate(spark, expression, schema, cases), strict=True))
        == cases
    )


def test_strip_removes_all_unicode_whitespace(spark):
    cases = {
        "\t a b\xa0　": "a b",
        "ñ\n": "ñ",
        "~x ": "~x",
        "a": "a",
        " ": "",
        None: None,
    }
    assert_maps(spark, text.strip("v"), cases)


def test_null_is_not_blank(spark):
    assert_maps(
        spark, text.is_blank("v"), {"": True, "\xa0\t": True, " a": False, None: False}
    )


def test_blanks_and_placeholders_become_null(spark):
    cases = {" ": None, " NA ": None, " x ": " x ", None: None}
    assert_maps(spark, text.blank_to_null("v", ["NA"]), cases)


def test_normalize_text_keeps_accents(spark):
    assert_maps(spark, text.normalize_text("v"), {" ñandú\t": "ÑANDÚ", None: None})


def test_matches_rejects_trailing_newline(spark):
    assert_maps(
        spark, text.matches("v", "[0-9]+|x"), {"12": True, "12\n": False, "1x": False}
    )


def test_fold_accents_handles_composed_and_decomposed_forms(spark):
    cases = {"ÑÚ": "NU", "N\N{COMBINING TILDE}": "N", "º": "º", None: None}
    assert_maps(spark, text.fold_accents("v"), cases)


def test_normalize_code_pads_without_truncating(spark):
    cases = {
        "10101": "010101",
        " 10101.0 ": "010101",
        "1234567": "1234567",
        "X": "00000X",
    }
    missing = dict.fromkeys(["", " ", "nan", "None", None])
    assert_maps(spark, codes.normalize_code("v", 6), cases | missing)


def test_plain_text_fast_paths_do_not_change_results(spark):
    alphabet = ["", "0", "9", ".", " ", "\xa0", ":", "~", "ñ"]
    inputs = sorted({"".join(chars) for chars in itertools.product(alphabet, repeat=4)})
    expression = struct(
        text.strip("v"), text.is_blank("v"), codes.normalize_code("v", 3)
    )
    expected = [
        (
            stripped,
            not stripped,
            stripped.removesuffix(".0").rjust(3, "0") if stripped else None,
        )
        for stripped in map(str.strip, inputs)
    ]
    assert list(map(tuple, evaluate(spark, expression, "v string", inputs))) == expected


@pytest.mark.parametrize(("missing", "expected"), [(None, None), ("00", "0100")])
def test_compose_key_returns_null_or_uses_default_for_missing_part(
    spark, missing, expected
):
    cases = {(1, "2.0"): "0102", (1, " "): expected}
    assert_maps(
        spark, codes.compose_key(["a", "b"], 2, missing), cases, "a int, b string"
    )


def test_unmapped_codes_have_no_label(spark):
    assert_maps(
        spark,
        codes.map_codes("v", {"M": "local"}),
        {"M": "local", "m": None, None: None},
    )


def test_extract_year_uses_first_four_digit_sequence(spark):
    assert_maps(
        spark, codes.extract_year("v"), {"v2-2021-2022.csv": 2021, "123.csv": None}
    )


def test_to_number_parses_only_plain_decimals(spark):
    invalid = dict.fromkeys(
        ["nan", "12d", "1e3", "1,250.75", ".5", "+1", " ", "9" * 400, None]
    )
    assert_maps(
        spark, numbers.to_number("v"), {" -12.50 ": -12.5, "007": 7.0} | invalid
    )


def test_integer_parsing_rejects_fractions_and_overflow(spark):
    cases = {"7.00": 7, " -7 ": -7, "7.5": 0, "2147483648": 0, None: 0}
    assert_maps(spark, numbers.to_number("v", "int", default=0), cases)


def test_exceeds_ignores_floating_point_error(spark):
    cases = {(150.15, 100.10): False, (150.16, 100.10): True, (None, 1.0): None}
    assert_maps(
        spark, numbers.exceeds("a", col("b") * 1.5), cases, "a double, b double"
    )


def test_execution_rate_rounds_half_to_even(spark):
    cases = {
        (50.0, 200.0): 25.0,
        (1.0, 3.0): 33.33,
        (1.0, 800.0): 0.12,
        (10.15, 1000.0): 1.02,
    }
    unbudgeted = {(5.0, 0.0): 0.0, (5.0, -1.0): 0.0, (5.0, None): 0.0}
    rate = numbers.rounded_execution_rate("a", "b")
    assert_maps(spark, rate, cases | unbudgeted, "a double, b double")


def test_to_cents_rounds_half_up(spark):
    cases = {
        1.005: Decimal("1.01"),
        1.0025: Decimal("1.00"),
        1e18: Decimal(10**18),
        None: None,
    }
    assert_maps(spark, numbers.to_cents("v"), cases, "v double")


def test_money_sum_is_exact(spark):
    amounts_df = create_df(
        spark, "v double", [(0.1,)] * 10 + [(9_000_000_000_000.01,), (None,)]
    )
    assert amounts_df.agg(numbers.money_sum("v")).first()[0] == Decimal(
        "9000000000001.01"
    )
    assert amounts_df.limit(0).agg(numbers.money_sum("v")).first()[0] == 0


@pytest.mark.parametrize(("edge_goes_up", "on_edge"), [(False, "low"), (True, "mid")])
def test_boundary_value_is_assigned_to_configured_band(spark, edge_goes_up, on_edge):
    scale = numbers.BandScale(("low", "mid", "high"), (2, 10), edge_goes_up)
    cases = {1.0: "low", 2.0: on_edge, 10.5: "high", None: None}
    assert_maps(spark, numbers.assign_band("v", scale), cases, "v double")


def test_parse_timestamp_accepts_both_formats_without_time_zone(spark):
    cases = {
        "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
        " 1/2/2022 3:04:05\t": datetime(2022, 2, 1, 3, 4, 5),
    }
    invalid = ["0", "", "2022-02-30 00:00:00", "1/13/2022 1:00:00", "2022-03-01", None]
    assert_maps(spark, dates.parse_timestamp("v"), cases | dict.fromkeys(invalid))


def test_parse_timestamp_rejects_malformed_input(spark):
    invalid = [
        "2022-03-13 2:30:00",
        "2022-3-13 02:30:00",
        "2022-03-13T02:30:00",
        "2022-03-13 02:30:00.5",
        "2022-03-13 24:00:00",
        "0000-03-13 02:30:00",
        "13/03/22 02:30:00",
        "x\n2022-03-13 02:30:00",
        "2022-03-13 02:30:00\nx",
        " " * 20,
    ]
    shortest_valid = {"1/2/2022 3:04:05": datetime(2022, 2, 1, 3, 4, 5)}
    assert_maps(
        spark, dates.parse_timestamp("v"), shortest_valid | dict.fromkeys(invalid)
    )


def test_month_start_is_null_for_invalid_month(spark):
    cases = {(2022, 7): date(2022, 7, 1), (2022, 13): None, (None, 1): None}
    assert_maps(spark, dates.month_start("y", "m"), cases, "y int, m int")


def test_escapes_special_characters_in_column_names_and_literals(spark):
    assert evaluate(spark, as_column("a.b c"), "`a.b c` int", [1]) == [1]
    literals = ["it's", "back\\slash"]
    assert evaluate(spark, text_array(literals), "v int", [1]) == [literals]
