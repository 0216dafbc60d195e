"""The three tiers of registry cleaning.

The registry has over a thousand indicator columns, and no rule modifies them. The steps therefore
run on the identity columns only, and the indicators are joined back just before writing.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from erario.operators import repairs
from erario.operators.checks import (
    check_allowed,
    check_equal,
    check_format,
    check_range,
    check_required,
)
from erario.operators.cleaning import Cleaning, Step, clean
from erario.operators.rules import (
    ACCURACY,
    COMPLETENESS,
    CONSISTENCY,
    INTEGRITY,
    TIMELINESS,
    VALIDITY,
)
from erario.operators.scorecards import verify_clean
from erario.operators.staging import prepare_lookup
from erario.operators.wide import null_cells, pack_columns_by_type
from erario.plans.datasets import (
    GEO_KEY_PATTERN,
    REGISTRY_CODES,
    REGISTRY_NAMES,
    ROW_NO,
    geo_key,
    indicator_columns,
    padded_geo_key,
    read_registry,
)
from erario.plans.settings import STANDARD_SETTINGS, CleaningSettings
from erario.plans.silver.publishing import Verification, publish_silver
from erario.sources.inputs import REGISTRY_FIELDS

IDENTITY_COLUMNS = (ROW_NO, *REGISTRY_FIELDS)
CRITICAL_COLUMNS = ("ubigeo", *REGISTRY_NAMES)


def malformed_key() -> Column:
    """True where `ubigeo` is null or not six digits."""
    return check_format("ubigeo", GEO_KEY_PATTERN)


def invalid_type(settings: CleaningSettings = STANDARD_SETTINGS) -> Column:
    """True where `tipomuni` is null or not an allowed municipality type."""
    return check_allowed("tipomuni", settings.municipality_types)


def clean_simple(
    raw: DataFrame, settings: CleaningSettings = STANDARD_SETTINGS
) -> Cleaning:
    """Zero-pad the geo keys, then drop incomplete, duplicate and invalid rows."""
    steps = [
        repairs.derive(ubigeo=padded_geo_key()),
        repairs.drop_invalid(
            "critical_nulls", COMPLETENESS, check_required(*CRITICAL_COLUMNS)
        ),
        repairs.dedup_keys("repeated_keys", ["ubigeo"], ROW_NO),
        repairs.drop_invalid("malformed_keys", VALIDITY, malformed_key()),
        repairs.drop_invalid("invalid_types", VALIDITY, invalid_type(settings)),
        repairs.standardize(*REGISTRY_NAMES),
    ]
    return clean(raw.select(*IDENTITY_COLUMNS), steps)


def _keep_census_year(year: int) -> Step:
    invalid_year = check_allowed("anio", [year])
    return repairs.drop_invalid(f"anio_diferente_{year}", TIMELINESS, invalid_year)


def clean_repair(
    raw: DataFrame, settings: CleaningSettings = STANDARD_SETTINGS
) -> Cleaning:
    """Repair names, keys and types. Keep well-formed keys even if they do not match their codes."""
    derived_key = geo_key(REGISTRY_CODES)
    invalid_department = check_range("ccdd", *settings.departments, null_fails=True)
    steps = [
        repairs.derive(ubigeo=padded_geo_key()),
        repairs.fill_mode(*REGISTRY_NAMES),
        repairs.rebuild_key(
            "Ubigeo_invalido", ACCURACY, "ubigeo", derived_key, when=malformed_key()
        ),
        repairs.replace_with_mode(
            "Tipomuni_invalido", "tipomuni", settings.municipality_types
        ),
        repairs.standardize(*REGISTRY_NAMES),
        repairs.log_violations(
            "Ubigeo_vs_codigos", CONSISTENCY, check_equal("ubigeo", derived_key)
        ),
        repairs.dedup_keys("duplicados_ubigeo", ["ubigeo"], ROW_NO),
        repairs.drop_invalid("ccdd_fuera_rango", INTEGRITY, invalid_department),
        _keep_census_year(settings.registry_year),
    ]
    return clean(raw.select(*IDENTITY_COLUMNS), steps)


def clean_audited(
    raw: DataFrame, settings: CleaningSettings = STANDARD_SETTINGS
) -> Cleaning:
    """Apply strict cleaning, rebuilding any geo key that does not match its component codes."""
    derived_key = geo_key(REGISTRY_CODES)
    mismatch = check_equal("ubigeo", derived_key)
    invalid_department = check_range("ccdd", *settings.departments, null_fails=False)
    exact_dedup_step = repairs.dedup_rows("duplicados_exactos", ROW_NO)
    steps = [
        repairs.derive(ubigeo=padded_geo_key()),
        repairs.drop_nulls(*REGISTRY_NAMES, name="{Column}_null"),
        repairs.rebuild_key(
            "Ubigeo_invalido", ACCURACY, "ubigeo", derived_key, when=malformed_key()
        ),
        repairs.replace_with_mode(
            "Tipomuni_invalido", "tipomuni", settings.municipality_types
        ),
        repairs.rebuild_key(
            "Ubigeo_vs_codigos", CONSISTENCY, "ubigeo", derived_key, when=mismatch
        ),
        repairs.standardize(*REGISTRY_NAMES),
        repairs.drop_invalid("ccdd_fuera_rango", INTEGRITY, invalid_department),
        repairs.drop_invalid("idmunici_nulo", INTEGRITY, check_required("idmunici")),
        _keep_census_year(settings.registry_year),
        repairs.dedup_keys(
            "duplicados_ubigeo", ["ubigeo"], ROW_NO, after=exact_dedup_step
        ),
        repairs.drop_invalid("Ubigeo_formato_invalido", VALIDITY, malformed_key()),
    ]
    # Distinguishing exact duplicates from resubmissions needs the indicators, packed into arrays.
    packed = raw.select(
        *IDENTITY_COLUMNS, *pack_columns_by_type(raw, indicator_columns(raw))
    )
    return clean(packed, steps).transform(
        lambda df: df.drop(*indicator_columns(packed))
    )


def with_indicators(cleaned: DataFrame, raw: DataFrame) -> DataFrame:
    """Join all raw indicator columns back onto the cleaned identity columns by row number."""
    return prepare_lookup(cleaned).join(raw.drop(*REGISTRY_FIELDS), ROW_NO)


def verify_repair(
    silver: DataFrame, settings: CleaningSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Count the remaining defects in the repaired registry."""
    defects = {
        "null_cells": null_cells(CRITICAL_COLUMNS),
        "bad_ubigeo": malformed_key(),
        "bad_type": invalid_type(settings),
    }
    return verify_clean(silver.select(*IDENTITY_COLUMNS), ["ubigeo"], defects)


def _publish_tier(
    raw: DataFrame,
    cleaning: Cleaning,
    root: str | None,
    name: str,
    verify: Verification | None = None,
) -> DataFrame:
    """Publish the tier with all its indicators and return only its identity columns."""
    enrich = partial(with_indicators, raw=raw)
    return publish_silver(cleaning, root, name, verify, enrich).select(
        *IDENTITY_COLUMNS
    )


def registry_silver_simple(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish the registry after dropping incomplete, duplicate and invalid rows."""
    raw = read_registry(spark, input_dir)
    return _publish_tier(raw, clean_simple(raw, settings), root, "registry_simple")


def registry_silver_repair(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish the repaired registry, with one row per geo key. This table feeds the gold layer."""
    raw = read_registry(spark, input_dir)
    verify = partial(verify_repair, settings=settings)
    return _publish_tier(
        raw, clean_repair(raw, settings), root, "registry_repair", verify
    )


def registry_silver_audited(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish the audited registry tier, with a log of every cleaning action."""
    raw = read_registry(spark, input_dir)
    return _publish_tier(raw, clean_audited(raw, settings), root, "registry_audited")
