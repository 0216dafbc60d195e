"""Data quality checks for the raw property tax survey answers."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline_outer,
    lit,
    lower,
    struct,
)

from erario.functions.columns import any_of
from erario.functions.dates import parse_timestamp
from erario.functions.numbers import assign_band, percent
from erario.functions.text import strip
from erario.operators.checks import (
    check_allowed,
    check_compare,
    check_date_window,
    check_equal,
    check_event_order,
    check_format,
    check_implies,
    check_not_negative,
    check_positive,
    check_range,
    check_required,
)
from erario.operators.frames import union_all
from erario.operators.groups import hash_columns
from erario.operators.numbering import number_duplicates
from erario.operators.outliers import check_percentile
from erario.operators.profile import profile_missing_values, rank_values_by_frequency
from erario.operators.rules import (
    ACCURACY,
    COMPLETENESS,
    CONSISTENCY,
    INTEGRITY,
    REASONABLENESS,
    TIMELINESS,
    UNIQUENESS,
    VALIDITY,
    Rule,
    TableRule,
    evaluate_rules,
    list_violations,
    duplicate_key_rule,
)
from erario.operators.scorecards import MISSING_SEVERITY, additive_scorecard
from erario.operators.staging import stage
from erario.plans.datasets import (
    ACTIVE,
    ANSWERS,
    ATTACHED,
    PENDING,
    RESOLUTION_FLAG,
    ROW_NO,
    SURVEY_CLASSES,
    SURVEY_KEY,
    SURVEY_REDUNDANT_COLUMNS,
    SURVEY_YEARS,
    content_columns,
    read_survey,
)
from erario.plans.reports import save_report
from erario.sources.folders import resolve_output_root

# Expectations for the quality checks: the campaign year, the valid reporting years, the maximum
# plausible answer and the contact email format.
CAMPAIGN_YEAR = 2022
STATISTICS_YEARS = (2000, 2030)
MAX_ANSWER_VALUE = 1_000_000
EMAIL_PATTERN = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"

ID_COLUMNS = ("sec_ejec", "formulario_id", "pregunta_id", "respuesta_id")
FILED_ANSWER_KEY = (*ID_COLUMNS, "ano_estadistica", "mes_estadistica")
OPTION_KEY = ("sec_ejec", "formulario_id_1", "pregunta_id", "respuesta_id")

# Maps each parsed timestamp column used by the date rules to its source string column.
DATE_COLUMNS = {
    "created": "usuario_creacion_fecha",
    "answered": "respuesta_fecha",
    "resolved": "fecha_resol_alcal_adjunto",
}


def with_dates(raw: DataFrame) -> DataFrame:
    """Add the three parsed timestamp columns, null where a date is missing or unparseable."""
    return raw.withColumns(
        {name: parse_timestamp(source) for name, source in DATE_COLUMNS.items()}
    )


def value_rules() -> list[Rule]:
    """Return the rules for years, IDs, answers, statuses, emails and redundant columns."""
    future_stats_year = check_compare("ano_estadistica", "ano_aplicacion")
    description_mismatch = check_equal("ano_estadistica", "ano_estadistica_desc")
    year_out_of_range = check_range(
        "ano_estadistica", *STATISTICS_YEARS, null_fails=True
    )
    invalid_flag = check_allowed(RESOLUTION_FLAG, [ATTACHED, PENDING])
    redundant_mismatch = any_of(
        check_equal(*pair) for pair in SURVEY_REDUNDANT_COLUMNS.items()
    )
    extreme_answer = any_of(F.abs(name) > MAX_ANSWER_VALUE for name in ANSWERS)
    status_columns = ("estado_registro", "estado_registro_1")
    inactive = any_of(check_allowed(name, [ACTIVE]) for name in status_columns)
    invalid_class = check_allowed("clasificacion", SURVEY_CLASSES)
    invalid_status = check_allowed("estado", [ACTIVE])
    return [
        Rule(
            "application_year",
            ACCURACY,
            check_allowed("ano_aplicacion", [CAMPAIGN_YEAR]),
        ),
        Rule(
            "statistics_month",
            ACCURACY,
            check_range("mes_estadistica", 1, 12, null_fails=True),
        ),
        Rule("statistics_ahead", ACCURACY, future_stats_year, scored=False),
        Rule("negative_answer", ACCURACY, check_not_negative(*ANSWERS)),
        Rule("year_description", CONSISTENCY, description_mismatch),
        Rule("flag_undefined", CONSISTENCY, invalid_flag),
        Rule("mirror_mismatch", CONSISTENCY, redundant_mismatch, scored=False),
        Rule("bad_id", INTEGRITY, check_positive(*ID_COLUMNS)),
        Rule("statistics_year", REASONABLENESS, year_out_of_range),
        Rule("bad_period", REASONABLENESS, check_positive("periodo")),
        Rule("extreme_answer", REASONABLENESS, extreme_answer),
        Rule("flag_invalid", VALIDITY, invalid_flag),
        Rule("record_state", VALIDITY, inactive),
        Rule("state_class", VALIDITY, invalid_status | invalid_class, scored=False),
        Rule(
            "bad_email",
            VALIDITY,
            check_format(lower("correo"), EMAIL_PATTERN, optional=True),
        ),
    ]


def date_rules() -> list[Rule]:
    """Return the rules for date parsing, order, range and flag agreement. Requires `with_dates`."""
    is_attached = col(RESOLUTION_FLAG) == ATTACHED
    has_date = col("resolved").isNotNull()

    def is_outside_window(date_column: str) -> Column:
        return check_date_window(date_column, "ano_estadistica", "ano_aplicacion")

    return [
        Rule("flag_without_date", CONSISTENCY, check_implies(is_attached, has_date)),
        Rule("date_without_flag", CONSISTENCY, check_implies(has_date, is_attached)),
        Rule("creation_unreadable", TIMELINESS, check_required("created")),
        Rule(
            "answer_before_creation",
            TIMELINESS,
            check_event_order("created", "answered"),
        ),
        Rule(
            "resolution_before_creation",
            TIMELINESS,
            check_event_order("created", "resolved"),
        ),
        Rule(
            "creation_outside_window",
            TIMELINESS,
            is_outside_window("created"),
            scored=False,
        ),
        Rule(
            "resolution_outside_window",
            TIMELINESS,
            is_outside_window("resolved"),
            scored=False,
        ),
    ]


def _standard_rules(raw: DataFrame) -> list[Rule | TableRule]:
    def build_completeness_rule(name: str, dtype: str) -> Rule:
        is_missing = check_required(name, blank_fails=dtype == "string")
        return Rule(f"{name}_missing", COMPLETENESS, is_missing, unit="cells")

    return [
        *(
            build_completeness_rule(name, dtype)
            for name, dtype in raw.drop(ROW_NO).dtypes
        ),
        *value_rules(),
        *date_rules(),
        duplicate_key_rule(
            "exact_copies", UNIQUENESS, raw, hash_columns(raw, content_columns(raw))
        ),
    ]


def _duplicate_answer_rule(raw: DataFrame) -> TableRule:
    return duplicate_key_rule(
        "repeated_filed_answer", UNIQUENESS, raw, FILED_ANSWER_KEY, scored=False
    )


def _status_mismatch() -> Column:
    return check_equal("estado", "estado_registro")


def _stricter_rules(raw: DataFrame, as_of_year: int) -> list[Rule | TableRule]:
    outlier_checks = check_percentile(raw, ANSWERS)
    is_pending = col(RESOLUTION_FLAG) == PENDING
    date_missing = col("resolved").isNull()
    rules = [
        Rule("bad_question", ACCURACY, check_positive("pregunta_id")),
        Rule("pending_with_date", CONSISTENCY, check_implies(is_pending, date_missing)),
        Rule("state_mismatch", CONSISTENCY, _status_mismatch()),
        Rule(
            "bad_id_or_mirror",
            INTEGRITY,
            check_positive(*ID_COLUMNS, "sec_ejec_1", "formulario_id_1"),
        ),
        *(
            Rule(f"{name}_top", REASONABLENESS, check)
            for name, check in outlier_checks.items()
        ),
        Rule("future_year", TIMELINESS, col("ano_aplicacion") > as_of_year),
        Rule("stale_year", TIMELINESS, col("ano_aplicacion") < SURVEY_YEARS[0]),
        duplicate_key_rule("repeated_option", UNIQUENESS, raw, OPTION_KEY),
        duplicate_key_rule("repeated_key", UNIQUENESS, raw, SURVEY_KEY),
    ]
    return [replace(rule, scored=False) for rule in rules]


def rule_results(raw: DataFrame) -> DataFrame:
    """Return the violation count for each rule the scorecard needs."""
    return evaluate_rules(with_dates(raw), _standard_rules(raw))


def survey_quality_scorecard(
    spark: SparkSession, input_dir: str, root: str | None = None
) -> DataFrame:
    """Sum violations by quality dimension and save all rule results, including unscored ones."""
    raw = read_survey(spark, input_dir)
    results = evaluate_rules(
        with_dates(raw), [*_standard_rules(raw), _duplicate_answer_rule(raw)]
    )
    report = save_report(results, resolve_output_root(spark, root), "survey_rules")
    violation_pct = percent("problems", "total_rows").alias("percent")
    return additive_scorecard(report).select(
        "dimension", "total_rows", "problems", violation_pct
    )


def survey_rule_results(
    spark: SparkSession, input_dir: str, as_of_year: int = SURVEY_YEARS[1]
) -> DataFrame:
    """Return the violation count for each survey rule, including the stricter unscored rules.

    Years after `as_of_year` count as future years; no rule depends on the system clock.
    """
    raw = read_survey(spark, input_dir)
    rules = [
        *_standard_rules(raw),
        _duplicate_answer_rule(raw),
        *_stricter_rules(raw, as_of_year),
    ]
    return evaluate_rules(with_dates(raw), rules).drop("severity")


def survey_null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count nulls and blanks per survey column and assign a severity by their combined rate."""
    raw = read_survey(spark, input_dir)
    missing_pct = percent(col("null_count") + col("blank_count"), "total_rows")
    return profile_missing_values(raw, content_columns(raw)).select(
        "column_name",
        "null_count",
        "blank_count",
        missing_pct.alias("percent"),
        assign_band(missing_pct, MISSING_SEVERITY).alias("severity"),
    )


def survey_value_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List violations of `value_rules`, with one row per answer and failed rule."""
    answers = read_survey(spark, input_dir)
    return list_violations(answers, value_rules(), [ROW_NO]).drop("severity", "unit")


def survey_date_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List violations of `date_rules`, with one row per answer and failed rule."""
    answers = with_dates(read_survey(spark, input_dir))
    return list_violations(answers, date_rules(), [ROW_NO]).drop("severity", "unit")


def survey_duplicate_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """List answers duplicated on the full `row` or on any of the three uniqueness rule keys.

    All four column sets are hashed in a single scan, and only the hashes are grouped.
    """
    raw = read_survey(spark, input_dir)
    columns_by_basis = {
        "row": content_columns(raw),
        "key": SURVEY_KEY,
        "answer": OPTION_KEY,
        "statistics": FILED_ANSWER_KEY,
    }
    key_schema = "basis string, key_1 bigint, key_2 bigint"
    key_structs = (
        struct(lit(basis), *hash_columns(raw, columns)).cast(f"struct<{key_schema}>")
        for basis, columns in columns_by_basis.items()
    )
    hashed = stage(raw.select(ROW_NO, inline_outer(array(*key_structs))))
    duplicates = number_duplicates(hashed, hashed.columns[1:], ROW_NO).selectExpr(
        ROW_NO,
        "basis",
        "key_rows AS group_rows",
        "first_id AS first_row_no",
        "occurrence",
    )
    context_columns = ("sec_ejec", "ano_aplicacion", *OPTION_KEY[1:], "respuesta_texto")
    return duplicates.join(raw.select(ROW_NO, *context_columns), ROW_NO)


def survey_unit_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count incomplete and inconsistent answers per executing unit and year."""
    raw = read_survey(spark, input_dir)
    defects = {
        "incomplete_rows": check_required(*raw.columns),
        "state_mismatches": _status_mismatch(),
        "unit_mismatches": check_equal("sec_ejec", "sec_ejec_1"),
        "form_mismatches": check_equal("formulario_id", "formulario_id_1"),
    }
    defects["faulty_rows"] = any_of(defects.values())
    unit_counts = raw.groupBy("sec_ejec", "ano_aplicacion").agg(
        count("*").alias("answers"),
        *(count_if(condition).alias(name) for name, condition in defects.items()),
    )
    return unit_counts.withColumn("faulty_percent", percent("faulty_rows", "answers"))


def survey_invalid_values(
    spark: SparkSession, input_dir: str, top: int = 10
) -> DataFrame:
    """Return the `top` malformed emails and all invalid classifications, ranked by frequency."""
    raw = read_survey(spark, input_dir)
    invalid_email = check_format(lower(strip("correo")), EMAIL_PATTERN, optional=True)
    invalid_class = check_allowed("clasificacion", SURVEY_CLASSES)
    rankings = [
        rank_values_by_frequency(raw.filter(invalid_email), "correo", top),
        rank_values_by_frequency(raw.filter(invalid_class), "clasificacion"),
    ]
    return union_all(rankings).withColumnRenamed("field_rows", "invalid_rows")
