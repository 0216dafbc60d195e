"""Test the reports and tables that the cleaning and data quality jobs write as side outputs."""

from pyspark.sql.functions import length

from erario.operators.rules import LOW, VALIDITY, Rule
from erario.plans.datasets import (
    indicator_columns,
    read_municipal_revenue,
    read_registry,
)
from erario.plans.quality.revenue import revenue_quality_scorecard, revenue_rule_report
from erario.plans.silver.publishing import silver_table_location
from erario.plans.silver.registry import registry_silver_audited
from erario.plans.silver.revenue import revenue_silver_repair
from erario.plans.silver.survey import survey_silver_simple
from erario.sources.tables import read_published
from tests.support import collect_sorted_rows


def report(root, name):
    return read_published(root / "reports" / name)


def test_repair_reconciles_row_counts_and_validates_output(
    spark, odd_input, folder, caplog
):
    silver_df = revenue_silver_repair(spark, str(odd_input), folder.path)
    audit_log = report(folder, "revenue_repair_audit").collect()
    input_count = read_municipal_revenue(spark, str(odd_input)).count()
    assert (
        sum(step.rows_removed for step in audit_log) + silver_df.count() == input_count
    )
    assert all(step.run_at is not None for step in audit_log)

    passed = dict(
        collect_sorted_rows(
            report(folder, "revenue_repair_checks"), "check_name", "passed"
        )
    )
    assert (passed["extra_keys"], passed["negative_values"]) == (True, True)
    assert not passed["null_cells"]
    assert "null_cells" in caplog.text


def test_published_registry_preserves_all_indicator_columns(spark, odd_input, folder):
    result_df = registry_silver_audited(spark, str(odd_input), folder.path)
    published_df = read_published(silver_table_location(folder, "registry_audited"))
    raw_df = read_registry(spark, str(odd_input))
    columns = ["row_no", *indicator_columns(raw_df)]
    assert collect_sorted_rows(published_df, *columns) == collect_sorted_rows(
        raw_df.join(result_df, "row_no", "left_semi"), *columns
    )


def test_rerun_overwrites_silver_table(spark, odd_input, folder):
    first_result, _ = (
        collect_sorted_rows(survey_silver_simple(spark, str(odd_input), folder.path))
        for _ in range(2)
    )
    assert (
        collect_sorted_rows(
            read_published(silver_table_location(folder, "survey_simple"))
        )
        == first_result
    )


def test_scorecard_totals_match_published_rule_counts(spark, odd_input, folder):
    scorecard_df = revenue_quality_scorecard(spark, str(odd_input), folder.path)
    totals_df = report(folder, "revenue_rules").groupBy("dimension").sum("problems")
    assert collect_sorted_rows(
        scorecard_df, "dimension", "problems"
    ) == collect_sorted_rows(totals_df)


def test_rule_report_includes_custom_rules(spark, odd_input):
    custom_rule = Rule("long_name", VALIDITY, length("generica_nombre") > 255, LOW)
    result_df = revenue_rule_report(spark, str(odd_input), [custom_rule]).filter(
        "rule = 'long_name'"
    )
    revenue_df = read_municipal_revenue(spark, str(odd_input))
    violations = collect_sorted_rows(revenue_df.filter(custom_rule.violation), "row_no")
    assert collect_sorted_rows(
        result_df, "dimension", "severity", "sample_row_nos"
    ) == [(VALIDITY, LOW, [row_no for (row_no,) in violations])]
