"""Tests for data quality rule evaluation and the scorecards built from violation counts."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from erario.operators import scorecards
from erario.operators.checks import check_not_negative
from erario.operators.rules import (
    ACCURACY,
    DIMENSIONS,
    HIGH,
    UNIQUENESS,
    VALIDITY,
    Rule,
    evaluate_rules,
    list_violations,
    duplicate_key_rule,
    sample_violations,
)
from tests.support import create_df, collect_sorted_rows


@pytest.fixture
def table(spark):
    return create_df(spark, "id int, k string, v int", [(1, "a", -9), (2, "a", None)])


@pytest.fixture
def rules(spark):
    """The first row violates three accuracy rules; both rows violate one unscored rule."""
    return [
        Rule("negative", ACCURACY, col("v") < 0),
        Rule("odd", ACCURACY, col("v") % 2 != 0, HIGH),
        Rule("far", ACCURACY, F.abs("v") > 5),
        Rule("huge", VALIDITY, col("v") > 100),
        Rule("any", VALIDITY, col("id") > 0, scored=False),
    ]


def test_row_and_table_rules_are_evaluated_together(table, rules):
    results_df = evaluate_rules(
        table, [*rules, duplicate_key_rule("repeat", UNIQUENESS, table, ["k"])]
    )
    assert dict(collect_sorted_rows(results_df, "rule", "percent")) == {
        "negative": 50,
        "odd": 50,
        "far": 50,
        "huge": 0,
        "any": 100,
        "repeat": 100,
    }


def test_empty_table_has_no_violations(table, rules):
    assert set(
        collect_sorted_rows(
            evaluate_rules(table.limit(0), rules), "problems", "percent"
        )
    ) == {(0, 0)}


def test_rule_names_must_be_unique(table, rules):
    with pytest.raises(ValueError, match="unique"):
        evaluate_rules(table, rules * 2)


def test_violations_are_listed_and_sampled_by_rule(table, rules):
    first_row_violations = [(1, "any"), (1, "far"), (1, "negative"), (1, "odd")]
    assert collect_sorted_rows(list_violations(table, rules, ["id"]), "id", "rule") == [
        *first_row_violations,
        (2, "any"),
    ]
    assert (
        collect_sorted_rows(sample_violations(table, rules, "id", 1), "id", "rule")
        == first_row_violations
    )


def test_additive_scorecard_counts_each_row_once_per_rule(table, rules):
    scorecard_rows = scorecards.additive_scorecard(
        evaluate_rules(table, rules)
    ).collect()
    actual = {
        row.dimension: (row.percent, row.worst_severity, row.severity)
        for row in scorecard_rows
    }
    no_violations = dict.fromkeys(DIMENSIONS, (0, None, "ACEPTABLE"))
    assert actual == no_violations | {ACCURACY: (150, HIGH, "CRÍTICO")}


def test_distinct_scorecard_counts_each_row_once_per_dimension(table, rules):
    scorecard_df = scorecards.distinct_scorecard(table, rules)
    expected = dict.fromkeys(DIMENSIONS, 0) | {ACCURACY: 50}
    assert dict(collect_sorted_rows(scorecard_df, "dimension", "percent")) == expected
    matrix = scorecards.scorecard_matrix(table, rules, "k").first().asDict()
    assert matrix == {"k": "a", "total_rows": 2, **expected}


def test_scorecards_are_graded_and_ties_follow_reporting_order(table, rules):
    scorecard_df = scorecards.distinct_scorecard(table, rules).withColumn(
        "dataset", lit("d")
    )
    assert collect_sorted_rows(
        scorecards.global_score(scorecard_df, "dataset"), "score", "grade"
    ) == [(93.75, "ALTA")]
    ranking_df = scorecards.rank_dimensions(scorecard_df, "dataset", top=2)
    assert collect_sorted_rows(ranking_df, "side", "rank", "dimension") == [
        ("best", 1, "completitud"),
        ("best", 2, "consistencia"),
        ("worst", 1, "exactitud"),
        ("worst", 2, "completitud"),
    ]


def test_compare_versions_uses_first_version_as_baseline(table):
    versions = {"raw": table, "kept": table.filter("id = 2"), "none": table.limit(0)}
    comparison_df = scorecards.compare_versions(
        versions, ["k"], {"below": check_not_negative("v")}
    )
    assert collect_sorted_rows(
        comparison_df, "version", "duplicates", "below", "loss_percent", "score"
    ) == [
        ("kept", 0, 0, 50, 100),
        ("none", 0, 0, 100, 0),
        ("raw", 1, 1, 0, 0),
    ]


def test_compare_versions_reports_zero_violations_for_missing_columns(table):
    versions = {"raw": table, "no value": table.drop("v"), "no key": table.drop("k")}
    comparison_df = scorecards.compare_versions(
        versions, ["k"], {"below": check_not_negative("v")}
    )
    assert collect_sorted_rows(
        comparison_df, "version", "row_count", "duplicates", "below"
    ) == [
        ("no key", 2, 0, 1),
        ("no value", 2, 1, 0),
        ("raw", 2, 1, 1),
    ]


def test_verify_clean_reports_passed_and_failed_checks(table):
    row_checks = {"below": check_not_negative("v")}
    violation_dfs = {"late": table.filter("id > 2")}
    checks_df = scorecards.verify_clean(table, ["k"], row_checks, violation_dfs)
    assert collect_sorted_rows(checks_df, "check_name", "violations", "passed") == [
        ("below", 1, False),
        ("extra_keys", 1, False),
        ("late", 0, True),
    ]
