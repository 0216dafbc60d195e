"""Test the cleaning, audit, scorecard and mart jobs against hand-computed results."""

import pytest
from erario.jobs import JOBS
from erario.plans.datasets import read_raw
from erario.plans.settings import STANDARD_SETTINGS
from erario.plans.silver import registry, revenue, survey
from erario.sources.tables import read_published
from tests.jobs.worked_example import TABLES
from tests.support import collect_sorted_rows, write_input


@pytest.fixture(scope="module")
def example(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("example")
    for table, rows in TABLES.items():
        write_input(input_dir, table, rows)
    return str(input_dir)


def test_allowed_values_and_keys_are_configurable_for_each_dataset(spark, example):
    overrides = [
        "funding_sources=5,9",
        "registry_year=2021",
        "survey_classes=C",
        "survey_key=row_no",
    ]
    settings = STANDARD_SETTINGS.updated(overrides)
    raw_dfs = read_raw(spark, example)
    valid_row_nos = [
        collect_sorted_rows(dataset.clean_audited(df, settings).rows, "row_no")
        for dataset, df in zip((revenue, registry, survey), raw_dfs, strict=True)
    ]
    assert valid_row_nos == [[(1,), (4,), (5,), (12,)], [(6,)], [(6,)]]


@pytest.mark.parametrize(
    "change", ["years=1,2", "revenue_years=2030,2012", "departments=1", "survey_key"]
)
def test_rejects_invalid_setting_override(change):
    with pytest.raises(ValueError):
        STANDARD_SETTINGS.updated([change])


def test_anomaly_ranking_handles_extreme_answer_values(spark, tmp_path):
    answers = [{**row, "respuesta_decimal": 1e25} for row in TABLES["survey_answers"]]
    extreme_answer = {**answers[0], "respuesta_decimal": 1e308}
    answers += [
        {**extreme_answer, "row_no": row_no, "pregunta_id": row_no}
        for row_no in (20, 21)
    ]
    for table, rows in {**TABLES, "survey_answers": answers}.items():
        write_input(tmp_path, table, rows)
    ranking_df = JOBS["budget_anomaly_ranking"](spark, str(tmp_path))
    declared = collect_sorted_rows(
        ranking_df.filter("sec_ejec = 2"), "ano_doc", "declared"
    )
    assert declared == [(2022, 2e25), (2023, None)]
    assert ranking_df.filter("anomaly_score BETWEEN 0 AND 100").count() == 3
