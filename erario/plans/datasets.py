"""Shared keys, reference values, filters and readers for the three datasets."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType

from erario.functions.codes import compose_key, normalize_code
from erario.operators.frames import find_columns
from erario.sources.inputs import REGISTRY_FIELDS, read_input

# Lineage columns: the row's unique position in its source, and the source file name.
ROW_NO = "row_no"
SOURCE_FILE = "archivo_origen"

# Revenue amounts: opening budget, modified budget and amount collected.
PIA, PIM, COLLECTED = AMOUNTS = ("monto_pia", "monto_pim", "monto_recaudado")
TOTAL_COLUMNS = {PIA: "total_pia", PIM: "total_pim", COLLECTED: "total_recaudado"}

# Budget classifier columns of a revenue line, and location columns of its executing unit.
CLASSIFIER_CODES = ("fuente_financiamiento", "rubro", "generica", "subgenerica")
CLASSIFIER_NAMES = tuple(f"{code}_nombre" for code in CLASSIFIER_CODES)
PLACE_CODES = ("departamento_ejecutora", "provincia_ejecutora", "distrito_ejecutora")
PLACE_NAMES = tuple(f"{code}_nombre" for code in PLACE_CODES)
BUSINESS_KEY = ("ano_doc", "mes_doc", "sec_ejec", *CLASSIFIER_CODES)

# Survey answers have no geo key, so they are joined to revenue on executing unit and year.
UNIT_YEAR = ("sec_ejec", "ano_doc")

# Columns required for a revenue line to be usable.
CRITICAL_COLUMNS = (
    "nivel_gobierno",
    "ejecutora_nombre",
    "departamento_ejecutora_nombre",
    "rubro_nombre",
    *AMOUNTS,
)

# Precedence for restated lines: latest download first, with ties broken by highest reissue number.
DELIVERY_ORDER = ("fecha_descarga", "reissue_no")

# Revenue reference values: government levels, funding sources, heading codes and budget years.
GOVERNMENT_LEVELS = {
    "E": "GOBIERNO NACIONAL",
    "R": "GOBIERNOS REGIONALES",
    "M": "GOBIERNOS LOCALES",
}
MUNICIPAL_LEVEL = "M"
FUNDING_SOURCES = ("1", "2", "3", "4", "5")
HEADING_PATTERN = "[0-9]{1,2}"
REVENUE_YEARS = (2012, 2026)
MONTHS = (1, 12)

# Plausible range for the amount collected, as a percentage of the modified budget.
EXECUTION_RATES = (0, 150)

# A geo key concatenates the two-digit department, province and district codes.
PLACE_CODE_WIDTH = 2
GEO_KEY_WIDTH = 6
GEO_KEY_PATTERN = "[0-9]{6}"
UNKNOWN_PLACE_CODE = "00"
DEPARTMENT_RANGE = (1, 25)
DEPARTMENTS = tuple(
    f"{code:02d}" for code in range(DEPARTMENT_RANGE[0], DEPARTMENT_RANGE[1] + 1)
)

# Registry census year, location columns and headcount column suffixes.
REGISTRY_YEAR = 2022
REGISTRY_CODES = ("ccdd", "ccpp", "ccdi")
REGISTRY_NAMES = ("departamento", "provincia", "distrito")
HEAD_COUNT_PATTERN = "_(t|m|h|nm|nh|cm|ch|lm|lh|vm|vh)$"

# Municipality types accepted during cleaning. Quality diagnostics expect only the first two.
MUNICIPALITY_TYPES = (1, 2, 3, 4, 5)

# Property tax survey key, numeric answer columns, redundant columns and year range.
SURVEY_KEY = ("sec_ejec", "ano_aplicacion", "pregunta_id")
DECIMAL_ANSWER, INTEGER_ANSWER = ANSWERS = ("respuesta_decimal", "respuesta_entero")
SURVEY_REDUNDANT_COLUMNS = {
    name: f"{name}_1" for name in ("sec_ejec", "formulario_id", "estado_registro")
}
SURVEY_YEARS = (2010, 2026)

# Valid survey submission statuses and municipality classes.
ACTIVE, INACTIVE = SURVEY_STATES = ("A", "I")
SURVEY_CLASSES = ("A", "B", "C", "D", "E")

# Whether the mayor's resolution is attached to a submission or still pending.
RESOLUTION_FLAG = "ind_resol_alcal_adjunto"
ATTACHED, PENDING = "A", "P"

# Placeholder for unknown string values in the mart.
UNSPECIFIED = "No Especificado"


class Datasets(NamedTuple):
    """The revenue, registry and survey DataFrames for a single layer."""

    revenue: DataFrame
    registry: DataFrame
    survey: DataFrame


def filter_municipal(revenue: DataFrame) -> DataFrame:
    """Filter revenue to local governments, the scope of nearly every job."""
    return revenue.filter(col("nivel_gobierno") == MUNICIPAL_LEVEL)


def read_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw revenue lines for all government levels."""
    return read_input(spark, input_dir, "revenue_lines")


def read_municipal_revenue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw revenue lines for local governments."""
    return filter_municipal(read_revenue(spark, input_dir))


def read_reissues(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw revenue lines from later downloads."""
    return read_input(spark, input_dir, "revenue_reissues")


def read_registry(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw municipal registry."""
    return read_input(spark, input_dir, "municipal_registry")


def read_survey(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the raw property tax survey answers."""
    return read_input(spark, input_dir, "survey_answers")


def read_raw(spark: SparkSession, input_dir: str) -> Datasets:
    """Read the raw revenue, registry and survey datasets."""
    readers = (read_revenue, read_registry, read_survey)
    return Datasets(*(reader(spark, input_dir) for reader in readers))


def read_catalogue(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the catalogue of files that every download run is expected to fetch."""
    return read_input(spark, input_dir, "resource_catalog")


def read_downloads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the download attempts, including the binary content of successful ones."""
    return read_input(spark, input_dir, "source_downloads")


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return the DataFrame's column names, omitting those in `excluded`."""
    return [name for name in df.columns if name.lower() not in excluded]


def content_columns(df: DataFrame) -> list[str]:
    """Return the non-lineage columns, which are used to identify duplicate rows."""
    return columns_except(df, ROW_NO, SOURCE_FILE)


def indicator_columns(registry: DataFrame) -> list[str]:
    """Return the registry's indicator columns, excluding identifiers."""
    return columns_except(registry, ROW_NO, *REGISTRY_FIELDS)


def numeric_indicators(registry: DataFrame, pattern: str = "") -> list[str]:
    """Return the registry's numeric indicator columns, optionally filtered by name `pattern`."""
    return find_columns(
        registry, NumericType, pattern, exclude=(ROW_NO, *REGISTRY_FIELDS)
    )


def geo_key(code_columns: Iterable[str] = PLACE_CODES) -> Column:
    """Build the geo key from three location codes, or null if any is missing."""
    return compose_key(list(code_columns), PLACE_CODE_WIDTH)


def padded_geo_key(column: str = "ubigeo") -> Column:
    """Zero-pad a stored geo key, since spreadsheets may strip the leading zero."""
    return normalize_code(column, GEO_KEY_WIDTH)


def department_code() -> Column:
    """Return the zero-padded department code of a revenue line."""
    return normalize_code(PLACE_CODES[0], PLACE_CODE_WIDTH)
