"""Tests for cleaning steps and their audit reports."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from erario.functions.codes import compose_key
from erario.operators import repairs
from erario.operators.checks import check_length, check_not_negative
from erario.operators.cleaning import (
    audit_log,
    audit_summary,
    clean,
    dropped_rows,
    step_report,
)
from erario.operators.rules import ACCURACY, COMPLETENESS, UNIQUENESS, VALIDITY
from tests.support import create_df, collect_sorted_rows


def run_cleaning_steps(spark, schema, rows, *steps):
    """Return the cleaned rows in input order. Steps can reference that order via the `id` column."""
    df = create_df(
        spark, f"id int, {schema}", [(row_id, *row) for row_id, row in enumerate(rows)]
    )
    return [row[1:] for row in collect_sorted_rows(clean(df, steps).rows)]


def test_fills_nulls_with_group_median_or_fallback(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", None), ("b", None), (None, 7.0), (None, None)]
    actual = run_cleaning_steps(
        spark, "g string, v double", rows, repairs.fill_median(["v"], by=["g"])
    )
    assert [value for _, value in actual] == [1, 2, 1.5, 0, 7, 0]


@pytest.mark.parametrize(("by", "in_own_group"), [(["g"], 0), ([], 15)])
def test_replaces_negatives_with_median_of_valid_values(spark, by, in_own_group):
    rows = [("a", 10.0), ("a", 20.0), ("a", -5.0), ("b", -1.0), ("a", None)]
    actual = run_cleaning_steps(
        spark, "g string, v double", rows, repairs.replace_with_median("r", ["v"], by)
    )
    assert [value for _, value in actual] == [10, 20, 15, in_own_group, None]


def test_statistics_exclude_previously_dropped_rows(spark):
    steps = [
        repairs.drop_invalid("r", VALIDITY, col("v") > 50),
        repairs.fill_median(["v"]),
    ]
    assert run_cleaning_steps(
        spark, "v double", [(1.0,), (99.0,), (None,)], *steps
    ) == [(1,), (1,)]


def test_replaces_missing_or_unknown_values_with_mode_or_default(spark):
    rows = [("I", 9, "A"), ("A", 9, "Z"), (None, 2, None)]
    steps = [
        repairs.fill_mode("a"),
        repairs.replace_with_mode("r", "b", [1, 2]),
        repairs.replace_with_default("s", "c", ["A", "B"], "B"),
    ]
    actual = run_cleaning_steps(spark, "a string, b int, c string", rows, *steps)
    assert actual == [("I", 2, "A"), ("A", 2, "B"), ("A", 2, "B")]


def test_constants_and_templates_fill_only_nulls(spark):
    rows = [(7, None, None), (None, None, " "), (8, "kept", "kept")]
    steps = [
        repairs.fill_template("name", "UNIT_", "code"),
        repairs.fill_constant("note", "-"),
    ]
    actual = run_cleaning_steps(
        spark, "code int, name string, note string", rows, *steps
    )
    assert actual == [(7, "UNIT_7", "-"), (None, None, " "), (8, "kept", "kept")]


def test_clip_to_lower_bound_preserves_nulls(spark):
    rows = [(1.0, 5.0), (None, 5.0), (1.0, None), (-3.0, -1.0)]
    actual = run_cleaning_steps(
        spark,
        "v double, low double",
        rows,
        repairs.clip_to_lower_bound("r", "v", "low"),
    )
    assert [value for value, _ in actual] == [5, None, 1, -3]


def test_large_amounts_are_compared_at_cent_precision(spark):
    rows = [(2_000_000_000_000.00, 2_000_000_000_000.01)]
    actual = run_cleaning_steps(
        spark,
        "v double, low double",
        rows,
        repairs.clip_to_lower_bound("r", "v", "low"),
    )
    assert actual == [(2_000_000_000_000.01,) * 2]


def test_rebuilds_redundant_columns_labels_and_keys_from_source_columns(spark):
    rows = [("1", "x", "wrong", "bad"), (None, "x", "wrong", "07")]
    steps = [
        repairs.sync_redundant_column("code", "mirror"),
        repairs.relabel("r", "code", "label", {"1": "one"}),
        repairs.rebuild_key(
            "s", ACCURACY, "key", compose_key(["code"], 2), check_length("key", 2)
        ),
    ]
    actual = run_cleaning_steps(
        spark, "code string, mirror string, label string, key string", rows, *steps
    )
    assert actual == [("1", "1", "one", "01"), (None, None, None, "07")]


def test_flags_all_values_above_third_quartile_when_iqr_is_zero(spark):
    rows = [(0.0,)] * 4 + [(1.0,)]
    actual = run_cleaning_steps(
        spark, "v double", rows, repairs.flag_outliers("v", spread=3)
    )
    assert actual == [(0, 0)] * 4 + [(1, 1)]


def test_outlier_bounds_for_later_columns_use_remaining_rows(spark):
    rows = [(0.0, 0.0)] * 5 + [(0.0, 5.0), (9.0, 5.0)]
    actual = run_cleaning_steps(
        spark, "a double, b double", rows, repairs.drop_outliers("a", "b", spread=3)
    )
    assert actual == [(0, 0)] * 5


@pytest.fixture(scope="module")
def cleaning(spark):
    rows = [
        (1, None, 1.0, "x"),
        (2, "a", None, "x"),
        (3, "a", 0.0, "y"),
        (4, "a", -2.0, "x"),
        (5, "b", -3.0, "x"),
        (6, "c", 99.0, "x"),
    ]
    dedup_rows_step = repairs.dedup_rows("copies", "id", ignore=["file"])
    steps = [
        repairs.drop_nulls("k", "id"),
        repairs.fill_constant("v", 0.0),
        repairs.dedup_keys("keys", ["k"], "id", after=dedup_rows_step),
        repairs.drop_invalid("negative", ACCURACY, check_not_negative("v")),
        repairs.log_violations("large", ACCURACY, F.abs("v") > 2),
    ]
    return clean(
        create_df(spark, "id int, k string, v double, file string", rows), steps
    )


def test_step_report_counts_rows_at_each_step(cleaning):
    assert collect_sorted_rows(cleaning.rows) == [(2, "a", 0, "x"), (6, "c", 99, "x")]
    report_df = step_report(cleaning)
    assert collect_sorted_rows(
        report_df, "step", "rule", "affected_rows", "rows_in", "rows_left"
    ) == [
        (1, "K_null", 1, 6, 5),
        (2, "ID_null", 0, 5, 5),
        (3, "V_null", 1, 5, 5),
        (4, "copies", 1, 5, 4),
        (5, "keys", 1, 4, 3),
        (6, "negative", 1, 3, 2),
        (7, "large", 1, 2, 2),
    ]


def test_audit_log_omits_noop_rules_and_records_drop_actions(cleaning):
    log_rows = collect_sorted_rows(
        audit_log(step_report(cleaning)), "step", "rule", "action"
    )
    assert [step for step, _, _ in log_rows] == [1, 2, 3, 4, 5, 6]
    drop_rules = [rule for _, rule, action in log_rows if action.startswith("drop")]
    assert drop_rules == ["K_null", "copies", "keys", "negative"]


def test_audit_summary_counts_all_dropped_rows(cleaning):
    summary_df = audit_summary(step_report(cleaning))
    assert collect_sorted_rows(
        summary_df, "dimension", "affected_rows", "dropped_rows", "final_rows"
    ) == [
        (COMPLETENESS, 2, 1, 2),
        (ACCURACY, 2, 1, 2),
        (UNIQUENESS, 2, 2, 2),
    ]


def test_dropped_rows_lists_each_row_once_with_its_rule(cleaning):
    assert collect_sorted_rows(dropped_rows(cleaning, "id")) == [
        (1, "K_null", COMPLETENESS),
        (3, "copies", UNIQUENESS),
        (4, "keys", UNIQUENESS),
        (5, "negative", ACCURACY),
    ]
