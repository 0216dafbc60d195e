"""Compare each raw dataset with its three cleaning tiers by row loss, defects and quality score."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from erario.operators.checks import check_not_negative, check_range
from erario.operators.cleaning import Cleaning
from erario.operators.scorecards import compare_versions
from erario.operators.wide import null_cells
from erario.plans.datasets import (
    BUSINESS_KEY,
    COLLECTED,
    CRITICAL_COLUMNS,
    DECIMAL_ANSWER,
    INTEGER_ANSWER,
    PIA,
    PIM,
    SURVEY_KEY,
    SURVEY_YEARS,
    read_municipal_revenue,
    read_registry,
    read_survey,
)
from erario.plans.silver import registry, revenue, survey
from erario.session import run_concurrently

TIER_NAMES = ("Simple", "Intermedio", "Avanzado")


def _compare_tiers(
    raw: DataFrame,
    tiers: Sequence[Callable[[DataFrame], Cleaning]],
    keys: Sequence[str],
    defects: Mapping[str, Column],
) -> DataFrame:
    results = run_concurrently(
        raw.sparkSession, *(partial(tier, raw) for tier in tiers)
    )
    cleaned = {
        name: result.rows for name, result in zip(TIER_NAMES, results, strict=True)
    }
    null_col, *other_cols = defects
    return compare_versions({"Original": raw, **cleaned}, keys, defects).select(
        "version",
        "row_count",
        "loss_percent",
        null_col,
        "duplicates",
        *other_cols,
        "score",
        "grade"
    )


def revenue_tier_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare raw municipal revenue with its three cleaned versions."""
    defects = {
        "critical_nulls": null_cells(CRITICAL_COLUMNS),
        "negative_pia": check_not_negative(PIA),
        "negative_pim": check_not_negative(PIM),
        "negative_recaudado": check_not_negative(COLLECTED),
    }
    repair = partial(revenue.clean_repair, flags=False)
    tiers = (revenue.clean_simple, repair, revenue.clean_audited)
    return _compare_tiers(
        read_municipal_revenue(spark, input_dir), tiers, BUSINESS_KEY, defects
    )


def registry_tier_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the raw registry with its three cleaned versions, evaluating each one as is."""
    defects = {
        "critical_nulls": null_cells(registry.CRITICAL_COLUMNS),
        "invalid_ubigeo": registry.malformed_key(),
        "invalid_tipomuni": registry.invalid_type(),
    }
    raw = read_registry(spark, input_dir).select(*registry.IDENTITY_COLUMNS)
    tiers = (registry.clean_simple, registry.clean_repair, registry.clean_audited)
    return _compare_tiers(raw, tiers, ["ubigeo"], defects)


def survey_tier_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the raw survey answers with their three cleaned versions."""
    raw = read_survey(spark, input_dir)
    defects = {
        "null_cells": null_cells(raw.columns),
        "negative_decimal": check_not_negative(DECIMAL_ANSWER),
        "negative_entero": check_not_negative(INTEGER_ANSWER),
        "invalid_years": check_range("ano_aplicacion", *SURVEY_YEARS, null_fails=False),
    }
    tiers = (
        survey.clean_simple,
        partial(survey.clean_repair, flags=False),
        survey.clean_audited,
    )
    return _compare_tiers(raw, tiers, SURVEY_KEY, defects)
