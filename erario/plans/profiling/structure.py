"""Structural profiles: schema, completeness, duplicates and cardinality."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_min, col, length
from pyspark.sql.types import NumericType

from erario.functions.columns import any_of
from erario.functions.text import matches
from erario.operators.frames import find_columns, union_labelled
from erario.operators.groups import summarize_duplicates, hash_columns
from erario.operators.profile import (
    approximate_cardinality,
    completeness_summary,
    describe_wide,
    summarize_groups,
    schema_report,
    value_counts,
)
from erario.operators.wide import pack_columns_by_type
from erario.plans.datasets import (
    ATTACHED,
    BUSINESS_KEY,
    DEPARTMENT_RANGE,
    DEPARTMENTS,
    FUNDING_SOURCES,
    GEO_KEY_WIDTH,
    GOVERNMENT_LEVELS,
    HEAD_COUNT_PATTERN,
    HEADING_PATTERN,
    MONTHS,
    MUNICIPALITY_TYPES,
    PENDING,
    PLACE_NAMES,
    REGISTRY_YEAR,
    RESOLUTION_FLAG,
    REVENUE_YEARS,
    ROW_NO,
    SOURCE_FILE,
    SURVEY_CLASSES,
    SURVEY_KEY,
    SURVEY_STATES,
    SURVEY_YEARS,
    columns_except,
    content_columns,
    department_code,
    filter_municipal,
    read_raw,
    read_registry,
    read_revenue,
    read_survey,
)
from erario.sources.inputs import REGISTRY_FIELDS, read_input_unvalidated


def registry_schema_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each registry column's type and completeness, and any missing required columns."""
    raw = read_input_unvalidated(spark, input_dir, "municipal_registry").drop(ROW_NO)
    report = schema_report(raw, list(REGISTRY_FIELDS))
    return report.withColumn(
        "is_head_count", col("column_name").rlike(HEAD_COUNT_PATTERN)
    )


def registry_numeric_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute count, mean, stddev, min, max and exact quartiles per numeric registry column."""
    raw = read_registry(spark, input_dir)
    return describe_wide(raw, find_columns(raw, NumericType, exclude=[ROW_NO]))


def row_completeness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize incomplete rows, incomplete keys and null cells for each dataset."""
    raw = read_raw(spark, input_dir)
    summaries = {
        "revenue": completeness_summary(
            filter_municipal(raw.revenue).drop(ROW_NO), BUSINESS_KEY
        ),
        "registry": completeness_summary(
            raw.registry.drop(ROW_NO), list(REGISTRY_FIELDS)
        ),
        "survey": completeness_summary(raw.survey.drop(ROW_NO), SURVEY_KEY),
    }
    return union_labelled("dataset", summaries)


def duplicate_share(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each dataset's duplicate rate, both by full row and by key."""
    raw = read_raw(spark, input_dir)
    revenue = filter_municipal(raw.revenue)

    def summarize(
        df: DataFrame, row_exprs: Sequence[Column], keys: Sequence[str]
    ) -> DataFrame:
        summaries = {
            "row": summarize_duplicates(df, row_exprs),
            "key": summarize_duplicates(df, keys),
        }
        return union_labelled("basis", summaries)

    registry, survey = raw.registry, raw.survey
    registry_row_exprs = pack_columns_by_type(registry, content_columns(registry))
    datasets = {
        "revenue": summarize(
            revenue, hash_columns(revenue, content_columns(revenue)), BUSINESS_KEY
        ),
        "registry": summarize(registry, registry_row_exprs, ["ubigeo"]),
        "survey": summarize(
            survey, hash_columns(survey, content_columns(survey)), SURVEY_KEY
        ),
    }
    return union_labelled("dataset", datasets)


def revenue_overview(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize revenue row count, year range and coverage by government level."""
    count_aliases = {
        "sec_ejec": "units",
        PLACE_NAMES[0]: "departments",
        SOURCE_FILE: "files",
    }
    list_aliases = {"ano_doc": "years", "fuente_financiamiento": "sources"}
    summary = summarize_groups(
        read_revenue(spark, input_dir),
        "nivel_gobierno",
        list(count_aliases),
        list(list_aliases),
    )
    return summary.withColumnsRenamed(count_aliases | list_aliases).select(
        "nivel_gobierno",
        "row_count",
        array_min("years").alias("first_year"),
        array_max("years").alias("last_year"),
        *count_aliases.values(),
        *list_aliases.values(),
    )


def _count_values_with_validity(
    df: DataFrame, validity_checks: Mapping[str, Column]
) -> DataFrame:
    """Count values per column, setting `valid` from that column's predicate on `value`."""
    is_valid = any_of(
        (col("field") == name) & check for name, check in validity_checks.items()
    )
    return value_counts(df, list(validity_checks)).withColumn("valid", is_valid)


def _value_in(allowed_values: Iterable[object]) -> Column:
    return col("value").isin(*map(str, allowed_values))


def _value_between(low: int, high: int) -> Column:
    return col("value").try_cast("int").between(low, high)


def revenue_code_frequencies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each value of the revenue code columns, with a validity flag."""
    validity_checks = {
        "nivel_gobierno": _value_in(GOVERNMENT_LEVELS),
        "fuente_financiamiento": _value_in(FUNDING_SOURCES),
        "rubro": matches("value", HEADING_PATTERN),
        "ano_doc": _value_between(*REVENUE_YEARS),
        "mes_doc": _value_between(*MONTHS),
        "departamento_ejecutora": _value_in(DEPARTMENTS),
    }
    revenue_df = read_revenue(spark, input_dir).withColumn(
        "departamento_ejecutora", department_code()
    )
    return _count_values_with_validity(revenue_df, validity_checks)


def registry_code_frequencies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count registry rows for each year, type, department and key length, with a validity flag."""
    validity_checks = {
        "anio": _value_in([REGISTRY_YEAR]),
        "tipomuni": _value_in(MUNICIPALITY_TYPES),
        "ccdd": _value_between(*DEPARTMENT_RANGE),
        "ubigeo_length": _value_in([GEO_KEY_WIDTH]),
    }
    registry_df = read_registry(spark, input_dir).withColumn(
        "ubigeo_length", length("ubigeo")
    )
    return _count_values_with_validity(registry_df, validity_checks)


def survey_code_frequencies(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count answers for each year, state, class and attachment flag, with a validity flag."""
    validity_checks = {
        "ano_aplicacion": _value_between(*SURVEY_YEARS),
        "estado": _value_in(SURVEY_STATES),
        "clasificacion": _value_in(SURVEY_CLASSES),
        RESOLUTION_FLAG: _value_in([ATTACHED, PENDING]),
    }
    return _count_values_with_validity(read_survey(spark, input_dir), validity_checks)


def approx_column_cardinality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate revenue column and business key cardinality as a cheap initial profile."""
    revenue_df = read_revenue(spark, input_dir)
    columns = columns_except(revenue_df, ROW_NO)
    return approximate_cardinality(revenue_df, columns, {"business_key": BUSINESS_KEY})
