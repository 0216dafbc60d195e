"""Silver-layer cleaning of property tax survey answers in three tiers: simple, repair and audited."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from erario.functions.columns import count_true
from erario.functions.text import strip
from erario.operators import repairs
from erario.operators.checks import (
    check_allowed,
    check_not_negative,
    check_positive,
    check_range,
    check_required,
)
from erario.operators.cleaning import Cleaning, clean
from erario.operators.rules import (
    ACCURACY,
    COMPLETENESS,
    INTEGRITY,
    TIMELINESS,
    VALIDITY,
)
from erario.operators.scorecards import verify_clean
from erario.operators.wide import null_cells
from erario.plans.datasets import (
    ANSWERS,
    DECIMAL_ANSWER,
    INACTIVE,
    ROW_NO,
    SURVEY_REDUNDANT_COLUMNS,
    read_survey,
)
from erario.plans.settings import STANDARD_SETTINGS, CleaningSettings
from erario.plans.silver.publishing import publish_silver

# Default values for an invalid classification and a missing text answer.
DEFAULT_CLASS = "A"
NO_ANSWER = "SIN RESPUESTA"

# Outlier threshold, as a multiple of the interquartile range (IQR) above the third quartile.
OUTLIER_IQR_MULTIPLIER = 3


def _invalid_year(settings: CleaningSettings) -> Column:
    return check_range("ano_aplicacion", *settings.survey_years, null_fails=True)


def clean_simple(
    raw: DataFrame, settings: CleaningSettings = STANDARD_SETTINGS
) -> Cleaning:
    """Drop exact duplicates and rows with nulls, negative answers or an out-of-range year."""
    steps = [
        repairs.drop_invalid("nulls", COMPLETENESS, check_required(*raw.columns)),
        repairs.dedup_rows("exact_copies", ROW_NO, in_place=True),
        repairs.drop_invalid(
            "negative_answers", ACCURACY, check_not_negative(*ANSWERS)
        ),
        repairs.drop_invalid("out_of_period", TIMELINESS, _invalid_year(settings)),
        repairs.standardize("estado"),
    ]
    return clean(raw, steps)


def clean_repair(
    raw: DataFrame,
    answers: Sequence[str] = ANSWERS,
    flags: bool = True,
    settings: CleaningSettings = STANDARD_SETTINGS,
    in_place: bool = False,
) -> Cleaning:
    """Impute by question, sync redundant columns, and deduplicate by unit, year and question.

    Selecting fewer numeric `answers` or disabling outlier `flags` returns the same rows faster,
    without those columns. Callers that read most columns should deduplicate with
    `in_place=True`, so that only the keys are sorted and shuffled.
    """
    valid_states = settings.survey_states
    valid_classes = settings.survey_classes
    steps = [
        repairs.fill_median(answers, by=["pregunta_id"]),
        repairs.replace_with_median("{COLUMN}_negativa", answers, by=["pregunta_id"]),
        repairs.fill_constant("respuesta_texto", NO_ANSWER),
        repairs.derive(respuesta_texto=strip("respuesta_texto")),
        repairs.standardize("estado", "clasificacion"),
        *(
            repairs.sync_redundant_column(source, target)
            for source, target in SURVEY_REDUNDANT_COLUMNS.items()
        ),
        repairs.replace_with_default(
            "ESTADO_invalido", "estado", valid_states, INACTIVE
        ),
        repairs.replace_with_default(
            "CLASIFICACION_invalida", "clasificacion", valid_classes, DEFAULT_CLASS
        ),
        repairs.dedup_keys(
            "duplicados_clave_negocio", settings.survey_key, ROW_NO, in_place=in_place
        ),
    ]
    if flags and in_place:
        steps.append(repairs.extract(DECIMAL_ANSWER))
    if flags:
        steps.append(
            repairs.flag_outliers(DECIMAL_ANSWER, spread=OUTLIER_IQR_MULTIPLIER)
        )
    invalid_year = _invalid_year(settings)
    steps.append(
        repairs.drop_invalid("ANO_APLICACION_fuera_rango", TIMELINESS, invalid_year)
    )
    return clean(raw.drop(*(name for name in ANSWERS if name not in answers)), steps)


def clean_audited(
    raw: DataFrame, settings: CleaningSettings = STANDARD_SETTINGS
) -> Cleaning:
    """Correct or drop rows for each data quality dimension, including outliers and invalid states."""
    exact_dedup = repairs.dedup_rows("duplicados_exactos", ROW_NO, in_place=True)
    invalid_state = check_allowed("estado", settings.survey_states)
    invalid_class = check_allowed("clasificacion", settings.survey_classes)
    steps = [
        repairs.drop_nulls(*settings.survey_key),
        repairs.fill_median(ANSWERS, by=["pregunta_id"]),
        repairs.fill_constant("respuesta_texto", NO_ANSWER),
        repairs.replace_with_median("{COLUMN}_negativa", ANSWERS),
        repairs.drop_invalid(
            "PREGUNTA_ID_invalida", ACCURACY, check_positive("pregunta_id")
        ),
        repairs.sync_redundant_column("sec_ejec", "sec_ejec_1"),
        repairs.sync_redundant_column("formulario_id", "formulario_id_1"),
        repairs.standardize("estado", "clasificacion"),
        repairs.drop_invalid(
            "SEC_EJEC_invalido", INTEGRITY, check_positive("sec_ejec")
        ),
        repairs.drop_invalid(
            "ANO_APLICACION_fuera_rango", INTEGRITY, _invalid_year(settings)
        ),
        repairs.drop_outliers(*ANSWERS, spread=OUTLIER_IQR_MULTIPLIER),
        repairs.dedup_keys(
            "duplicados_clave_negocio",
            settings.survey_key,
            ROW_NO,
            after=exact_dedup,
            in_place=True,
        ),
        repairs.drop_invalid("ESTADO_invalido", VALIDITY, invalid_state),
        repairs.drop_invalid("CLASIFICACION_invalida", VALIDITY, invalid_class),
    ]
    return clean(raw, steps)


def verify_repair(
    silver: DataFrame, settings: CleaningSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Count the defects remaining after the repair tier."""
    defects = {
        "null_cells": null_cells(silver.columns),
        "negative_values": count_true(map(check_not_negative, ANSWERS)),
        "outliers": col(f"outlier_{DECIMAL_ANSWER}"),
    }
    return verify_clean(silver, settings.survey_key, defects)


def survey_silver_simple(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish answers with invalid rows dropped. Rows are not deduplicated by business key."""
    cleaning = clean_simple(read_survey(spark, input_dir), settings)
    return publish_silver(cleaning, root, "survey_simple")


def survey_silver_repair(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish repaired answers with outliers flagged. The gold layer is built from this table."""
    cleaning = clean_repair(
        read_survey(spark, input_dir), settings=settings, in_place=True
    )
    verify = partial(verify_repair, settings=settings)
    return publish_silver(cleaning, root, "survey_repair", verify)


def survey_silver_audited(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish strictly cleaned answers with an audit log of every cleaning action."""
    cleaning = clean_audited(read_survey(spark, input_dir), settings)
    return publish_silver(cleaning, root, "survey_audited")
