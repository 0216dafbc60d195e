"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from erario.jobs import JOBS
from erario.operators import repairs
from erario.operators.cleaning import clean, step_report, store_and_report
from erario.operators.groups import keep_first
from erario.operators.joins import lookup_join
from erario.operators.rules import evaluate_rules, sample_violations
from erario.operators.scorecards import verify_clean
from erario.operators.staging import (
    BROADCAST_LIMIT_SETTING,
    RollingCheckpointer,
    checkpoint,
    salted_lookup_join,
    stage,
)
from erario.plans.datasets import BUSINESS_KEY, ROW_NO, read_municipal_revenue
from erario.plans.quality.revenue import accuracy_rules, field_rules
from erario.plans.silver.revenue import repaired_lines, read_standardized_lines
from tests.support import (
    data_dir,
    create_df,
    plan_of,
    collect_sorted_rows,
    watching_plans,
)


@pytest.fixture
def session(spark):
    """Return a session with isolated config and untruncated plan output."""
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return isolated_session


@pytest.fixture
def lines(session):
    return read_municipal_revenue(session, data_dir("sf0.001"))


def test_row_rules_share_one_scan_with_column_pruning_and_filter_pushdown(lines):
    plan = plan_of(evaluate_rules(lines, [*accuracy_rules(), *field_rules()]))
    assert plan.count("FileScan") == 1
    assert "EqualTo(nivel_gobierno,M)" in plan
    assert "generica_nombre" not in plan


def test_deduplication_and_sampling_apply_window_group_limit_before_shuffle(lines):
    deduplicated_df = keep_first(lines, BUSINESS_KEY, [ROW_NO])
    samples_df = sample_violations(lines, accuracy_rules(), ROW_NO, 5)
    for plan in map(plan_of, (deduplicated_df, samples_df)):
        _, before_shuffle = plan.split("Exchange")
        assert "WindowGroupLimit" in before_shuffle


def test_cleaning_prunes_columns_and_filters_years_before_shuffle(session):
    plan = plan_of(
        repaired_lines(session, data_dir("sf0.001"), amounts=()).select("ubigeo")
    )
    after_shuffle, before_shuffle = plan.split("Exchange")
    assert "_nombre" not in plan
    assert "< 2012" in before_shuffle
    assert "< 2012" not in after_shuffle


def test_standardized_lines_require_no_shuffle(session):
    assert "Exchange" not in plan_of(
        read_standardized_lines(session, data_dir("sf0.001"))
    )


def test_lookup_above_broadcast_limit_uses_shuffle_join_with_skew_handling(session):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    facts_df = session.range(60_000, numPartitions=6).withColumn(
        "k", expr("if(id % 9 = 0, id, 0)")
    )
    lookup_df = session.range(1000).selectExpr("id AS k", "string(id) AS label")
    assert "BroadcastHashJoin" in plan_of(lookup_join(facts_df, lookup_df, ["k"]))

    session.conf.set(BROADCAST_LIMIT_SETTING, "1000")
    # A downstream step on the same key must not prevent AQE from splitting the skewed partition.
    shuffled_df = keep_first(
        lookup_join(facts_df, lookup_df, ["k"]), ["k", "id"], ["id"]
    )
    assert shuffled_df.toArrow().num_rows == 60_000
    assert "Broadcast" not in plan_of(shuffled_df)
    assert "skew=true" in plan_of(shuffled_df)


def capture_job_plans(session, job_name: str) -> str:
    plans = []
    with watching_plans(plans.append):
        JOBS[job_name](session, data_dir("sf0.001")).toArrow()
    return "\n".join(plans)


def test_repair_deduplicates_once_and_scans_raw_lines_at_most_six_times(session):
    plans = capture_job_plans(session, "revenue_silver_repair")
    assert plans.count("row_number(), 1, Final") == 1
    assert plans.count("revenue_lines.parquet") <= 6


@pytest.mark.parametrize(("size", "affected"), [(0, [0, 0, 0]), (40, [4, 27, 2])])
def test_cleaning_metrics_are_collected_during_write(session, size, affected):
    steps = [
        repairs.drop_nulls("k"),
        repairs.dedup_keys("repeats", ["k"], "id"),
        repairs.drop_invalid("large", "validity", col("k") > 7),
    ]
    cleaning = clean(
        stage(session.range(size).selectExpr("id", "nullif(id % 10, 0) AS k")), steps
    )
    plans = []
    with watching_plans(plans.append):
        stored_df, report_df = store_and_report(cleaning, stage)
    assert sum(plan.count("FileScan") for plan in (*plans, plan_of(report_df))) == 2
    assert collect_sorted_rows(stored_df) == collect_sorted_rows(cleaning.rows)
    assert collect_sorted_rows(report_df, "step", "affected_rows") == list(
        enumerate(affected, start=1)
    )
    expected_df = step_report(cleaning)
    assert (report_df.dtypes, collect_sorted_rows(report_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )


def test_verify_clean_shuffles_only_hashes_when_keys_are_unique(session):
    df = stage(session.range(100).selectExpr("string(id) AS code", "id % 2 AS odd"))
    plans = []
    with watching_plans(plans.append):
        checks = collect_sorted_rows(verify_clean(df, ["code"], {"odd": col("odd")}))
    assert checks == [("extra_keys", 100, 0, True), ("odd", 100, 50, False)]
    assert not [
        plan for plan in plans if re.search(r"hashpartitioning\((?!_hash)", plan)
    ]


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_verify_clean_handles_key_hash_collisions(session, broadcast_limit):
    session.conf.set(BROADCAST_LIMIT_SETTING, broadcast_limit)
    # The hash ignores nulls, so the first two keys collide.
    rows = [("1", None), (None, "1"), (None, None), (None, None), *[("2", "3")] * 3]
    checks_df = verify_clean(
        create_df(session, "a string, b string", rows), ["a", "b"], {}
    )
    assert collect_sorted_rows(checks_df) == [("extra_keys", 7, 3, False)]


def test_revenue_scorecard_scans_input_at_most_five_times(session):
    assert (
        capture_job_plans(session, "revenue_quality_scorecard").count(
            "revenue_lines.parquet"
        )
        <= 5
    )


def test_shuffle_lookup_join_matches_only_rows_marked_as_needed(session):
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = session.range(4).selectExpr("id", "'found' AS label")
    joined_df = lookup_join(
        session.range(4), lookup_df, ["id"], needed=expr("nullif(id, 0) = 2")
    )
    assert collect_sorted_rows(joined_df) == [
        (0, None),
        (1, None),
        (2, "found"),
        (3, None),
    ]


def test_salted_lookup_join_distributes_hot_key_across_partitions(session):
    session.conf.set(BROADCAST_LIMIT_SETTING, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    skewed_df = session.range(4000).withColumn("k", expr("if(id % 9 = 0, id, 0)"))
    joined_df = salted_lookup_join(
        skewed_df, session.range(10).selectExpr("id AS k", "-id AS v"), ["k"], ["id"]
    )
    assert collect_sorted_rows(joined_df.groupBy("v").count()) == [
        (None, 443),
        (-9, 1),
        (0, 3556),
    ]
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 2000
    )


def test_rolling_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = RollingCheckpointer()
    first_df = checkpointer.save(spark.range(3))
    old_files = [Path(uri.removeprefix("file://")) for uri in first_df.inputFiles()]
    second_df = checkpointer.save(first_df.selectExpr("id + 1"))
    assert collect_sorted_rows(second_df) == [(1,), (2,), (3,)] and not any(
        file.exists() for file in old_files
    )


def test_intermediate_data_is_written_to_shared_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert all(
        uri.startswith(checkpoint_dir.as_uri())
        for uri in stage(checkpointed_df).inputFiles()
    )
