"""Test jobs with no SQL oracle using brute-force references, error bounds and holdout error."""

import math
import unicodedata
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from erario.expected_sql import expected_sql
from erario.jobs import JOBS
from erario.plans.analysis.anomalies import SIGNALS
from erario.plans.analysis.imputation import estimate_budgets
from erario.plans.datasets import (
    AMOUNTS,
    BUSINESS_KEY,
    PLACE_NAMES,
    REGISTRY_NAMES,
    read_municipal_revenue,
)
from erario.sources.tables import read_published
from tests.brute_force import edit_distance
from tests.odd_rows import (
    BASE_ANSWER,
    BASE_REVENUE_LINE,
    BASE_MUNICIPALITY,
    EDGE_CASE_TABLES,
    add_row_ids,
)
from tests.support import (
    data_dir,
    read_fixture_table,
    collect_sorted_rows,
    run_sql,
    write_input,
    write_table,
)

MUNICIPAL = "SELECT * FROM revenue_lines WHERE nivel_gobierno = 'M'"


@pytest.fixture(params=["odd rows", "sf0.01"])
def input_dir(request, odd_input):
    return str(odd_input) if request.param == "odd rows" else data_dir(request.param)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(
    spark, input_dir, tmp_path
):
    lines = run_sql(input_dir, "SELECT * FROM revenue_lines")
    pdf = lines.to_pandas()
    result_df = JOBS["approx_column_cardinality"](spark, input_dir)
    expected = {
        name: (pdf[name].count(), pdf[name].nunique()) for name in pdf.columns[1:]
    }
    expected["business_key"] = (len(pdf), len(pdf.drop_duplicates(list(BUSINESS_KEY))))
    assert collect_sorted_rows(result_df) == [
        (name, non_null_count, pytest.approx(distinct_count, rel=0.03))
        for name, (non_null_count, distinct_count) in sorted(expected.items())
    ]

    write_table(tmp_path, "revenue_lines", lines[::-1], "reversed")
    write_table(tmp_path, "revenue_lines", lines[::2], "repeated")
    with_duplicates_df = JOBS["approx_column_cardinality"](spark, str(tmp_path))
    assert collect_sorted_rows(
        with_duplicates_df.drop("value_count")
    ) == collect_sorted_rows(result_df.drop("value_count"))


def test_approx_quantiles_are_within_rank_error_bound(spark, tmp_path):
    write_input(tmp_path, "revenue_lines", EDGE_CASE_TABLES["revenue_lines"])
    for part, amounts in enumerate(
        np.random.default_rng(1).lognormal(8, 2, (3, 10_000))
    ):
        hot_key_rows = [
            {**BASE_REVENUE_LINE, "monto_pim": amount} for amount in amounts
        ]
        write_input(tmp_path, "revenue_lines", hot_key_rows, f"hot-{part}")

    lines = run_sql(tmp_path, MUNICIPAL).to_pandas()
    values = lines.melt(["rubro", "ano_doc"], list(AMOUNTS), "measure").dropna()
    groups = values.groupby(["rubro", "ano_doc", "measure"])["value"]
    actual = JOBS["approx_group_quantiles"](spark, str(tmp_path)).collect()
    assert len(actual) == groups.ngroups
    for row in actual:
        sorted_values = np.sort(groups.get_group((row.rubro, row.ano_doc, row.measure)))
        assert row.value_count == len(sorted_values)
        for name, probability in {
            "q1": 0.25,
            "median": 0.5,
            "q3": 0.75,
            "p99": 0.99,
        }.items():
            min_rank = max(
                math.floor((probability - 0.001) * len(sorted_values)) - 1, 0
            )
            max_rank = min(
                math.ceil((probability + 0.001) * len(sorted_values)),
                len(sorted_values) - 1,
            )
            assert sorted_values[min_rank] <= row[name] <= sorted_values[max_rank]


def build_location_label(row, columns):
    parts = [(row[column] or "").strip().upper() for column in columns]
    decomposed = unicodedata.normalize("NFD", "|".join(parts))
    return (
        "".join(c for c in decomposed if not unicodedata.combining(c))
        if all(parts)
        else None
    )


def test_place_name_matching_agrees_with_brute_force(spark, mixed_input):
    lines = run_sql(mixed_input, MUNICIPAL).to_pylist()
    label_counts = Counter(
        filter(None, (build_location_label(line, PLACE_NAMES) for line in lines))
    )
    registry_query = (
        f"SELECT ubigeo, {', '.join(REGISTRY_NAMES)} FROM municipal_registry"
    )
    candidates = []
    for row in run_sql(mixed_input, registry_query).to_pylist():
        key = (row["ubigeo"] or "").strip().removesuffix(".0")
        label = build_location_label(row, REGISTRY_NAMES)
        if label and key.isascii() and key.isdigit() and len(key) <= 6:
            candidates.append((label, set(label), key.zfill(6)))

    expected = []
    for label, row_count in sorted(label_counts.items()):
        # Prune candidates: two edits can introduce at most two new characters.
        chars = set(label)
        filtered_candidates = (
            candidate for candidate in candidates if len(chars - candidate[1]) <= 2
        )
        distances = {
            (edit_distance(label, candidate_label), key)
            for candidate_label, _, key in filtered_candidates
            if abs(len(candidate_label) - len(label)) <= 2
        }
        distance, key = min(
            (pair for pair in distances if pair[0] <= 2), default=(None, None)
        )
        expected.append(
            (label, row_count, key, distance, sum(d == distance for d, _ in distances))
        )
    assert {distance for _, _, _, distance, _ in expected} >= {0, 1, None}
    assert (
        collect_sorted_rows(JOBS["place_name_matching"](spark, str(mixed_input)))
        == expected
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_imputation_beats_median_baseline_on_holdout_years(spark, folder, scale):
    lines = run_sql(data_dir(scale), MUNICIPAL).to_pandas().set_index("row_no")
    labeled = lines[lines.monto_pim >= 0]
    training = labeled[labeled.ano_doc.between(2012, 2024)]
    holdout = labeled[labeled.ano_doc.between(2025, 2026)]
    baseline = holdout.rubro.map(training.groupby("rubro").monto_pim.median()).fillna(0)

    def log_mae(estimates):
        return np.abs(
            np.log1p(estimates[holdout.index]) - np.log1p(holdout.monto_pim)
        ).mean()

    result_df = JOBS["learned_amount_imputation"](spark, data_dir(scale), folder.path)
    predictions = result_df.toPandas().set_index("row_no")
    assert sorted(predictions.index) == sorted(
        [*holdout.index, *lines[lines.monto_pim.isna()].index]
    )
    assert log_mae(predictions.predicted_pim) <= 0.6 * log_mae(baseline)
    metrics = read_published(folder / "reports" / "imputation_error").first()
    assert metrics.model_error == pytest.approx(log_mae(predictions.predicted_pim))
    assert metrics.baseline_error == pytest.approx(log_mae(baseline))


def test_learned_ratio_is_robust_to_outliers(spark, tmp_path):
    def make_line(pia, pim):
        amounts = {"monto_pia": pia, "monto_recaudado": pia, "monto_pim": pim}
        return {**BASE_REVENUE_LINE, **amounts}

    inliers = [make_line(1e4 * n, 2e4 * n) for n in range(1, 20)]
    outliers = [make_line(1e4, 2e6)] * 3
    unlabeled = [make_line(7e6, None), make_line(None, None), make_line(-5.0, None)]
    write_input(
        tmp_path, "revenue_lines", add_row_ids("row_no", inliers + outliers + unlabeled)
    )
    actual = collect_sorted_rows(
        JOBS["learned_amount_imputation"](spark, str(tmp_path))
    )
    rubro_median = np.median([row["monto_pim"] for row in inliers + outliers])
    assert [row[-1] for row in actual] == pytest.approx(
        [1.4e7, rubro_median, 5], rel=1e-3
    )


def test_budget_estimates_are_valid_and_have_no_holdout_leakage(spark, mixed_input):
    revenue_df = read_municipal_revenue(spark, str(mixed_input))
    perturbed_df = revenue_df.withColumn(
        "monto_pim", expr("monto_pim * if(ano_doc > 2024, 9, 1)")
    )
    original_estimates, perturbed_estimates = (
        collect_sorted_rows(estimate_budgets(df), "row_no", "predicted_pim")
        for df in (revenue_df, perturbed_df.repartition(5))
    )
    assert original_estimates == perturbed_estimates
    assert all(0 <= estimate < math.inf for _, estimate in original_estimates)


def test_funding_segments_are_compact_and_independent_of_file_layout(spark, tmp_path):
    actual = collect_sorted_rows(
        JOBS["entity_funding_segments"](spark, data_dir("sf0.01"))
    )
    shares = np.array([row[1:-1] for row in actual])
    segments = np.array([row[-1] for row in actual])
    assert shares.sum(axis=1) == pytest.approx(1)
    assert list(dict.fromkeys(segments)) == [1, 2, 3, 4]

    centroids = np.array(
        [shares[segments == segment].mean(axis=0) for segment in (1, 2, 3, 4)]
    )
    distances = ((shares[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == segments).mean() >= 0.98
    within_cluster_sse = distances[np.arange(len(actual)), segments - 1].sum()
    assert within_cluster_sse <= ((shares - shares.mean(axis=0)) ** 2).sum() / 2

    lines = read_fixture_table("sf0.01", "revenue_lines")
    for part in range(3):
        write_table(tmp_path, "revenue_lines", lines[part::3], f"part-{part}")
    assert (
        collect_sorted_rows(JOBS["entity_funding_segments"](spark, str(tmp_path)))
        == actual
    )


def test_entities_are_segmented_by_dominant_funding_source(spark, tmp_path):
    def make_line(entity, source, collected):
        overrides = {
            "sec_ejec": entity,
            "fuente_financiamiento": source,
            "monto_recaudado": collected,
        }
        return {**BASE_REVENUE_LINE, **overrides}

    dominant = [make_line(entity, str(4 - entity % 4), 1000.0) for entity in range(20)]
    minor = [make_line(entity, "5", float(entity)) for entity in range(20)]
    ignored = [
        make_line(None, "1", 1.0),
        make_line(0, " 1", 9e9),
        make_line(77, "1", -1.0),
        make_line(78, "1", None),
    ]
    write_input(
        tmp_path, "revenue_lines", add_row_ids("row_no", dominant + minor + ignored)
    )
    result_df = JOBS["entity_funding_segments"](spark, str(tmp_path))
    assert collect_sorted_rows(result_df, "sec_ejec", "segment") == [
        (entity, entity % 4 + 1) for entity in range(20)
    ]


def test_injected_anomalies_rank_first_with_expected_signal(spark, tmp_path):
    lines = [
        {**BASE_REVENUE_LINE, "sec_ejec": entity, "monto_recaudado": 900.0 + entity}
        for entity in range(1, 41)
    ]
    answers = [{**BASE_ANSWER, "sec_ejec": entity} for entity in range(1, 31)]
    lines[34]["monto_recaudado"] = 9_000_000.0
    answers[6]["respuesta_decimal"] = 5_000.0
    write_input(
        tmp_path,
        "revenue_lines",
        add_row_ids("row_no", [*lines, {**BASE_REVENUE_LINE, "sec_ejec": None}]),
    )
    write_input(tmp_path, "survey_answers", add_row_ids("row_no", answers))
    write_input(
        tmp_path, "municipal_registry", add_row_ids("row_no", [BASE_MUNICIPALITY])
    )

    ranking_df = JOBS["budget_anomaly_ranking"](spark, str(tmp_path))
    actual = collect_sorted_rows(ranking_df, "rank", "sec_ejec", "main_signal")
    assert actual[:2] == [(1, 35, "execution"), (2, 7, "declared_to_collected")]
    assert [rank for rank, _, _ in actual] == list(range(1, 41))


def test_each_entity_year_is_scored_against_same_year_peers(spark, mixed_input):
    actual = (
        JOBS["budget_anomaly_ranking"](spark, str(mixed_input))
        .toPandas()
        .sort_values("rank")
    )
    silver = run_sql(mixed_input, expected_sql("revenue_silver_repair")).to_pandas()
    budgets = silver.groupby(["sec_ejec", "ano_doc"]).monto_pim.sum().to_dict()
    assert actual.set_index(
        ["sec_ejec", "ano_doc"]
    ).total_pim.to_dict() == pytest.approx(budgets)

    ratios = {
        name: (1 + actual[num]) / (1 + actual[denom])
        for name, (num, denom) in SIGNALS.items()
    }
    signals = np.log(pd.DataFrame(ratios))
    peers = signals.groupby(actual.ano_doc)
    q1, median, q3 = (peers.transform("quantile", p) for p in (0.25, 0.5, 0.75))
    z_scores = (signals - median) / ((q3 - q1) / 1.349).clip(lower=0.05)
    expected = np.sqrt((z_scores**2).mean(axis=1))
    assert actual.anomaly_score.to_numpy() == pytest.approx(
        expected.to_numpy(), abs=1e-5
    )
    assert actual.anomaly_score.is_monotonic_decreasing
