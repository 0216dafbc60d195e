"""Tests that each job with a reference SQL query matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from erario.expected_sql import expected_sql, sql_files
from erario.jobs import JOBS
from erario.operators.quantiles import SORT_LIMIT_SETTING
from erario.operators.staging import BROADCAST_LIMIT_SETTING
from erario.session import with_defaults
from erario.sources.delimited import PARSE_LIMIT_SETTING
from tests.support import run_sql, watching_plans

JOBS_WITH_SQL = [name for name in JOBS if name in sql_files()]

# Together, these jobs cover every operator whose plan depends on the input size.
MAIN_JOBS = [
    "revenue_quality_scorecard",
    "revenue_silver_audited",
    "survey_silver_audited",
    "registry_rule_violations",
    "revenue_group_outliers",
]

# These settings force small tables through the code paths that large tables use on a cluster.
LOW_LIMITS = {
    BROADCAST_LIMIT_SETTING: "0",
    SORT_LIMIT_SETTING: "20",
    PARSE_LIMIT_SETTING: "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_EXHAUSTIVE = pytest.mark.exhaustive

CASES = [
    *(pytest.param(job, "mixed_input", "usual") for job in JOBS_WITH_SQL),
    *(pytest.param(job, "mixed_input", "low") for job in MAIN_JOBS),
    *(
        pytest.param(
            job, "empty_input", "usual", marks=() if job in MAIN_JOBS else _EXHAUSTIVE
        )
        for job in JOBS_WITH_SQL
    ),
    *(
        pytest.param(job, "odd_input", "usual", marks=_EXHAUSTIVE)
        for job in JOBS_WITH_SQL
    ),
]

# Operators that no plan may contain: all-pairs joins and row-at-a-time Python UDFs.
UNSCALABLE_PLAN_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable(plan: str) -> None:
    assert not [
        operator for operator in UNSCALABLE_PLAN_NODES if operator in plan
    ], plan


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Submit the selected cases to a thread pool up front, as one small job leaves cores idle."""
    sessions = {"usual": spark, "low": with_defaults(spark.newSession())}
    for name, value in LOW_LIMITS.items():
        sessions["low"].conf.set(name, value)

    def run_case(job: str, input_dir: Path, limits: str):
        result_df = JOBS[job](sessions[limits], str(input_dir))
        return result_df.toArrow(), run_sql(input_dir, expected_sql(job))

    selected_tests = (
        item for item in request.session.items if "outcomes" in item.fixturenames
    )
    cases = [tuple(item.callspec.params.values()) for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=6)
    with watching_plans(assert_scalable):
        yield {
            (job, fixture, limits): pool.submit(
                run_case, job, request.getfixturevalue(fixture), limits
            )
            for job, fixture, limits in cases
        }
        pool.shutdown(cancel_futures=True)


def test_plan_check_detects_unscalable_writes(spark, folder):
    with watching_plans(assert_scalable), pytest.raises(
        AssertionError, match="NestedLoop"
    ):
        spark.range(2).crossJoin(spark.range(2).toDF("other")).write.parquet(
            folder.path
        )


def test_every_reference_query_has_a_job():
    assert {name for name in sql_files() if not name.startswith("_")} <= set(JOBS)
