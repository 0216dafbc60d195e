"""Silver-layer revenue cleaning in three tiers: simple, repair and audited."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit

from erario.functions.codes import key_prefix, normalize_code
from erario.functions.columns import any_of, count_true
from erario.functions.numbers import rounded_execution_rate
from erario.operators import repairs
from erario.operators.checks import (
    check_allowed,
    check_length,
    check_not_negative,
    check_range,
    check_ratio,
    check_required,
)
from erario.operators.cleaning import Cleaning, Step, clean
from erario.operators.groups import hash_columns, find_unexpected_values
from erario.operators.rules import (
    ACCURACY,
    COMPLETENESS,
    INTEGRITY,
    REASONABLENESS,
    TIMELINESS,
    VALIDITY,
)
from erario.operators.scorecards import verify_clean
from erario.operators.wide import null_cells
from erario.plans.datasets import (
    AMOUNTS,
    COLLECTED,
    CRITICAL_COLUMNS,
    EXECUTION_RATES,
    GEO_KEY_WIDTH,
    GOVERNMENT_LEVELS,
    MONTHS,
    MUNICIPAL_LEVEL,
    PIA,
    PIM,
    PLACE_CODE_WIDTH,
    PLACE_CODES,
    PLACE_NAMES,
    ROW_NO,
    SOURCE_FILE,
    UNKNOWN_PLACE_CODE,
    content_columns,
    geo_key,
    filter_municipal,
    read_revenue,
)
from erario.plans.settings import STANDARD_SETTINGS, CleaningSettings
from erario.plans.silver.publishing import publish_silver
from erario.sources.inputs import DETAIL_CODE_COLUMNS

# Outlier thresholds, as multiples of the interquartile range (IQR) above the third quartile.
FLAG_IQR_MULTIPLIER = 6
DROP_IQR_MULTIPLIER = 3


def clean_simple(raw: DataFrame) -> Cleaning:
    """Keep complete, distinct municipal rows with non-negative amounts, and add the geo key."""
    steps = [
        repairs.drop_invalid(
            "scope", VALIDITY, check_allowed("nivel_gobierno", [MUNICIPAL_LEVEL])
        ),
        repairs.drop_invalid(
            "critical_nulls", COMPLETENESS, check_required(*CRITICAL_COLUMNS)
        ),
        repairs.dedup_rows("exact_copies", ROW_NO, ignore=[SOURCE_FILE], in_place=True),
        repairs.drop_invalid(
            "negative_amounts", ACCURACY, check_not_negative(*AMOUNTS)
        ),
        repairs.standardize("departamento_ejecutora_nombre"),
        repairs.derive(ubigeo=geo_key()),
    ]
    return clean(raw, steps)


def fill_steps(amounts: Sequence[str] = AMOUNTS) -> list[Step]:
    """Return the steps that impute missing amounts and executing unit names."""
    budget_columns = [amount for amount in amounts if amount != COLLECTED]
    return [
        repairs.fill_median(budget_columns, by=["rubro", "ano_doc"]),
        *(
            repairs.fill_constant(amount, 0.0)
            for amount in amounts
            if amount not in budget_columns
        ),
        repairs.fill_template("ejecutora_nombre", "EJECUTORA_", "sec_ejec"),
    ]


def correction_step(amounts: Sequence[str] = AMOUNTS) -> Step:
    """Return the step that replaces negative amounts with the group median."""
    return repairs.replace_with_median(
        "{COLUMN}_negativo", amounts, by=["rubro", "sec_ejec"]
    )


def _non_key_codes(settings: CleaningSettings) -> list[str]:
    """Return the detail codes outside the business key; they are meaningless after deduplication."""
    return [code for code in DETAIL_CODE_COLUMNS if code not in settings.revenue_key]


def _relabel_government_level() -> Step:
    return repairs.relabel(
        "nivel_nombre_incorrecto",
        "nivel_gobierno",
        "nivel_gobierno_nombre",
        GOVERNMENT_LEVELS,
    )


def _standardize_places() -> list[Step]:
    """Return the steps that standardize names and place codes and build a non-null geo key."""
    padded_codes = {
        code: coalesce(normalize_code(code, PLACE_CODE_WIDTH), lit(UNKNOWN_PLACE_CODE))
        for code in PLACE_CODES
    }
    return [
        repairs.standardize(*PLACE_NAMES, "rubro_nombre"),
        repairs.derive(**padded_codes),
        repairs.derive(ubigeo=concat(*PLACE_CODES)),
    ]


def _department_from_geo_key() -> Column:
    return key_prefix("ubigeo", PLACE_CODE_WIDTH)


def _add_execution_rate() -> Step:
    return repairs.derive(tasa_ejecucion=rounded_execution_rate(COLLECTED, PIM))


def year_filter_step(settings: CleaningSettings) -> Step:
    """Return the step that drops rows whose year is null or outside the configured range."""
    invalid_year = check_range("ano_doc", *settings.revenue_years, null_fails=True)
    return repairs.drop_invalid("anio_fuera_rango", TIMELINESS, invalid_year)


def consolidation_steps(
    settings: CleaningSettings,
    amounts: Sequence[str] = AMOUNTS,
    flags: bool = True,
    in_place: bool = True,
) -> list[Step]:
    """Return the post-imputation steps: deduplicate, standardize, add execution rate and flags."""
    steps = [repairs.discard(*_non_key_codes(settings)), _relabel_government_level()]
    if flags and in_place:
        steps.append(repairs.extract(ROW_NO, *settings.revenue_key, PIM, COLLECTED))
    steps += [
        repairs.dedup_keys(
            "duplicados_clave_negocio", settings.revenue_key, ROW_NO, in_place=in_place
        ),
        *_standardize_places(),
    ]
    if PIM in amounts and COLLECTED in amounts:
        steps.append(_add_execution_rate())
    if flags:
        steps.append(repairs.flag_outliers(PIM, COLLECTED, spread=FLAG_IQR_MULTIPLIER))
    return steps


def clean_repair(
    raw: DataFrame,
    amounts: Sequence[str] = AMOUNTS,
    flags: bool = True,
    settings: CleaningSettings = STANDARD_SETTINGS,
    in_place: bool = True,
) -> Cleaning:
    """Impute and correct amounts, standardize names and codes, and deduplicate by business key.

    Medians and quartiles require extra passes over the data. Selecting fewer `amounts` or
    disabling outlier `flags` returns the same rows faster, without those columns. Callers that
    read only a few columns can save another pass with `in_place=False`.
    """
    steps = [
        *fill_steps(amounts),
        correction_step(amounts),
        *consolidation_steps(settings, amounts, flags, in_place),
        year_filter_step(settings),
    ]
    return clean(
        filter_municipal(raw).drop(*(name for name in AMOUNTS if name not in amounts)),
        steps,
    )


def repaired_lines(
    spark: SparkSession,
    input_dir: str,
    amounts: Sequence[str] = AMOUNTS,
    settings: CleaningSettings = STANDARD_SETTINGS,
    in_place: bool = False,
) -> DataFrame:
    """Return repair-tier rows with the given amounts and no outlier flags, without publishing.

    Callers that read most columns should deduplicate with `in_place=True`.
    """
    return clean_repair(
        read_revenue(spark, input_dir), amounts, False, settings, in_place
    ).rows


def read_standardized_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return repair-tier rows without amount columns, skipping deduplication.

    This avoids a shuffle. It is safe for callers that need only the first row per month, unit or
    classifier: that row is also the first for its business key, so deduplication would keep it.
    """
    municipal_df = filter_municipal(read_revenue(spark, input_dir)).drop(
        *DETAIL_CODE_COLUMNS, *AMOUNTS
    )
    steps = [
        *fill_steps(()),
        _relabel_government_level(),
        *_standardize_places(),
        year_filter_step(STANDARD_SETTINGS),
    ]
    return clean(municipal_df, steps).rows


def clean_audited(
    raw: DataFrame, settings: CleaningSettings = STANDARD_SETTINGS
) -> Cleaning:
    """Correct or drop rows for each data quality dimension, including outliers and invalid codes."""
    invalid_department = check_allowed(
        _department_from_geo_key(), settings.department_codes
    )
    rate_out_of_range = check_ratio(COLLECTED, PIM, *EXECUTION_RATES)
    invalid_month = check_range("mes_doc", *MONTHS, null_fails=False)
    invalid_funding_source = check_allowed(
        "fuente_financiamiento", settings.funding_sources
    )
    exact_dedup = repairs.dedup_rows(
        "duplicados_exactos", ROW_NO, ignore=[SOURCE_FILE], in_place=True
    )
    steps = [
        repairs.drop_nulls("sec_ejec", "ano_doc"),
        *fill_steps(),
        correction_step(),
        repairs.clip_to_lower_bound("PIM_menor_PIA", PIM, floor=PIA),
        _relabel_government_level(),
        repairs.standardize(*PLACE_NAMES, "ejecutora_nombre", "rubro_nombre"),
        repairs.derive_expensive("ubigeo", geo_key()),
        repairs.drop_invalid(
            "UBIGEO_invalido", INTEGRITY, check_length("ubigeo", GEO_KEY_WIDTH)
        ),
        repairs.drop_invalid("departamento_fuera_rango", INTEGRITY, invalid_department),
        repairs.drop_outliers(PIM, COLLECTED, spread=DROP_IQR_MULTIPLIER),
        repairs.log_violations(
            "tasa_ejecucion_alta", REASONABLENESS, rate_out_of_range
        ),
        year_filter_step(settings),
        repairs.drop_invalid("mes_invalido", TIMELINESS, invalid_month),
        repairs.dedup_keys(
            "duplicados_clave_negocio",
            settings.revenue_key,
            ROW_NO,
            after=exact_dedup,
            in_place=True,
        ),
        repairs.drop_invalid(
            "fuente_financiamiento_invalida", VALIDITY, invalid_funding_source
        ),
        _add_execution_rate(),
    ]
    return clean(filter_municipal(raw).drop(*_non_key_codes(settings)), steps)


def verify_simple(silver: DataFrame) -> DataFrame:
    """Count the defects remaining after the simple tier; `extra_keys` counts exact duplicates."""
    defects = {
        "critical_nulls": null_cells(CRITICAL_COLUMNS),
        "negative_values": count_true(map(check_not_negative, AMOUNTS)),
    }
    return verify_clean(silver, hash_columns(silver, content_columns(silver)), defects)


def verify_repair(
    silver: DataFrame, settings: CleaningSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Count the defects remaining after the repair tier."""
    defects = {
        "null_cells": null_cells(silver.columns),
        "negative_values": count_true(map(check_not_negative, AMOUNTS)),
        "bad_ubigeo": check_length("ubigeo", GEO_KEY_WIDTH),
        "outliers": any_of(
            col(f"outlier_{amount}") == 1 for amount in (PIM, COLLECTED)
        ),
    }
    unknown_departments = find_unexpected_values(
        silver, _department_from_geo_key(), settings.department_codes
    )
    return verify_clean(
        silver,
        settings.revenue_key,
        defects,
        {"unknown_departments": unknown_departments},
    )


def revenue_silver_simple(
    spark: SparkSession, input_dir: str, root: str | None = None
) -> DataFrame:
    """Publish revenue with invalid rows dropped. Rows are not deduplicated by business key."""
    cleaning = clean_simple(read_revenue(spark, input_dir))
    return publish_silver(cleaning, root, "revenue_simple", verify_simple)


def revenue_silver_repair(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish repaired revenue with outliers flagged. The gold layer is built from this table."""
    cleaning = clean_repair(read_revenue(spark, input_dir), settings=settings)
    verify = partial(verify_repair, settings=settings)
    return publish_silver(cleaning, root, "revenue_repair", verify)


def revenue_silver_audited(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish strictly cleaned revenue with an audit log of every cleaning action."""
    cleaning = clean_audited(read_revenue(spark, input_dir), settings)
    return publish_silver(cleaning, root, "revenue_audited")
