"""Data quality rules and reports for the raw municipal registry."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from erario.functions.columns import any_of
from erario.functions.numbers import assign_band, percent, to_number
from erario.functions.text import blank_to_null, strip
from erario.operators.checks import (
    check_allowed,
    check_equal,
    check_format,
    check_length,
    check_parsable,
    check_positive,
    check_range,
    check_required,
)
from erario.operators.frames import union_all
from erario.operators.groups import find_dependency_conflicts, with_group_size
from erario.operators.numbering import get_top_rows
from erario.operators.profile import profile_missing_values
from erario.operators.rules import (
    ACCURACY,
    COMPLETENESS,
    CONSISTENCY,
    HIGH,
    INTEGRITY,
    LOW,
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
from erario.operators.scorecards import (
    MISSING_SEVERITY,
    additive_scorecard,
    distinct_scorecard,
)
from erario.operators.wide import (
    check_none_negative,
    check_totals,
    profile_negative_values,
    count_nulls_per_row,
    pack_columns_by_type,
    find_total_mismatches,
)
from erario.plans.datasets import (
    DEPARTMENT_RANGE,
    GEO_KEY_PATTERN,
    GEO_KEY_WIDTH,
    HEAD_COUNT_PATTERN,
    MUNICIPALITY_TYPES,
    REGISTRY_CODES,
    REGISTRY_NAMES,
    REGISTRY_YEAR,
    ROW_NO,
    content_columns,
    geo_key,
    numeric_indicators,
    padded_geo_key,
    read_registry,
)
from erario.plans.reports import save_report
from erario.sources.folders import resolve_output_root
from erario.sources.inputs import REGISTRY_FIELDS

# Municipality types. A provincial municipality is located in the first district of its province.
PROVINCIAL, DISTRICT = 1, 2

# Valid geographic code ranges and the characters allowed in place names.
CODE_RANGES = {"ccdd": DEPARTMENT_RANGE, "ccpp": (1, 99), "ccdi": (1, 99)}
PLACE_NAME_PATTERN = "[A-ZÁÉÍÓÚÜÑ0-9 .º°()/-]+"

STORED_KEYS = ("ubigeo", "idmunici")
WORST_COLUMNS_LIMIT = 20


def _invalid_year() -> Column:
    return check_allowed("anio", [REGISTRY_YEAR])


def _invalid_type() -> Column:
    return check_allowed("tipomuni", [PROVINCIAL, DISTRICT])


def _malformed_key(key: str) -> Column:
    return check_format(padded_geo_key(key), GEO_KEY_PATTERN)


def _geo_key_mismatch() -> Column:
    return check_equal(padded_geo_key(), geo_key(REGISTRY_CODES))


def additive_rules(raw: DataFrame) -> list[Rule | TableRule]:
    """Build the additive scorecard's rules for keys, codes, types, names, year and indicators."""
    key = padded_geo_key()
    expected_type = when(col("ccdi") == 1, PROVINCIAL).otherwise(DISTRICT)
    code_out_of_range = any_of(
        check_range(code, *bounds, null_fails=False)
        for code, bounds in CODE_RANGES.items()
    )
    invalid_name = any_of(
        check_format(strip(name), PLACE_NAME_PATTERN) for name in REGISTRY_NAMES
    )
    identity_cols = [
        "anio",
        "tipomuni",
        *map(blank_to_null, (*STORED_KEYS, *REGISTRY_NAMES)),
    ]
    return [
        Rule("ubigeo_length", ACCURACY, check_length(key, GEO_KEY_WIDTH), HIGH),
        Rule("ubigeo_digits", ACCURACY, _malformed_key("ubigeo"), HIGH),
        *(
            Rule(
                f"{code}_range",
                ACCURACY,
                check_range(code, *bounds, null_fails=True),
                HIGH,
            )
            for code, bounds in CODE_RANGES.items()
        ),
        Rule("type_range", ACCURACY, _invalid_type(), HIGH),
        Rule("year_value", ACCURACY, _invalid_year()),
        Rule("ubigeo_codes", CONSISTENCY, _geo_key_mismatch(), HIGH),
        Rule("type_district", CONSISTENCY, check_equal("tipomuni", expected_type)),
        Rule("idmunici_digits", INTEGRITY, _malformed_key("idmunici"), HIGH),
        duplicate_key_rule(
            "idmunici_repeat",
            INTEGRITY,
            raw,
            [padded_geo_key("idmunici")],
            severity=HIGH,
        ),
        duplicate_key_rule("ubigeo_repeat", INTEGRITY, raw, [key], severity=HIGH),
        Rule("code_range", REASONABLENESS, code_out_of_range, HIGH),
        Rule(
            "negative_indicator",
            REASONABLENESS,
            check_none_negative(numeric_indicators(raw)),
        ),
        Rule("year_period", TIMELINESS, _invalid_year()),
        duplicate_key_rule("identity_repeat", UNIQUENESS, raw, identity_cols),
        duplicate_key_rule("key_repeat", UNIQUENESS, raw, [key], severity=HIGH),
        Rule("name_format", VALIDITY, invalid_name, LOW),
        Rule("type_catalogue", VALIDITY, _invalid_type(), HIGH),
    ]


def _row_rules(raw: DataFrame) -> list[Rule]:
    """Build the row-level validation rules, excluding duplicate key checks."""
    unparsable_key = any_of(
        check_parsable(strip(key), to_number) for key in STORED_KEYS
    )
    head_count_cols = numeric_indicators(raw, HEAD_COUNT_PATTERN)
    invalid_code = any_of(
        check_range(code, 0, 99, null_fails=True) for code in REGISTRY_CODES
    )
    return [
        Rule("any_null", COMPLETENESS, count_nulls_per_row(raw) > 0),
        Rule("year_value", ACCURACY, _invalid_year()),
        Rule("type_range", ACCURACY, _invalid_type()),
        Rule(
            "codes_unreadable",
            ACCURACY,
            check_required(*REGISTRY_CODES) | unparsable_key,
        ),
        Rule("ubigeo_codes", CONSISTENCY, _geo_key_mismatch()),
        Rule(
            "ubigeo_idmunici",
            CONSISTENCY,
            check_equal(*map(padded_geo_key, STORED_KEYS)),
        ),
        Rule(
            "ccdd_range",
            INTEGRITY,
            check_range("ccdd", *DEPARTMENT_RANGE, null_fails=True),
        ),
        Rule("identity_null", INTEGRITY, check_required(*REGISTRY_FIELDS)),
        Rule("total_mismatch", REASONABLENESS, check_totals(raw.columns)),
        Rule(
            "negative_head_count", REASONABLENESS, check_none_negative(head_count_cols)
        ),
        Rule("year_period", TIMELINESS, _invalid_year()),
        Rule(
            "code_width",
            VALIDITY,
            any_of(map(_malformed_key, STORED_KEYS)) | invalid_code,
        ),
        Rule("type_catalogue", VALIDITY, _invalid_type()),
    ]


def invalid_rows_scorecard(raw: DataFrame) -> DataFrame:
    """Score the eight quality dimensions, counting each invalid row once per dimension."""
    # Project the wide rows down to violation flags before adding the per-key row counts.
    row_rules = _row_rules(raw)
    flags_df = raw.select(
        "ubigeo", *(rule.violation.alias(rule.name) for rule in row_rules)
    )
    is_duplicate = col("key_rows") > 1
    rules = [
        *(replace(rule, violation=col(rule.name)) for rule in row_rules),
        Rule("ubigeo_repeat", INTEGRITY, is_duplicate),
        Rule("key_repeat", UNIQUENESS, is_duplicate),
    ]
    return distinct_scorecard(with_group_size(flags_df, ["ubigeo"], "key_rows"), rules)


def find_least_complete_columns(
    raw: DataFrame, limit: int = WORST_COLUMNS_LIMIT
) -> DataFrame:
    """Return the columns with the most null or blank values; earlier columns rank first on ties."""
    missing_count = col("missing_count")
    profile = profile_missing_values(raw, content_columns(raw)).withColumn(
        "missing_count", col("null_count") + col("blank_count")
    )
    missing_pct = percent(missing_count, "total_rows")
    ranked_df = get_top_rows(
        profile.filter(missing_count > 0), [-missing_count, "position"], limit, "rank"
    )
    return ranked_df.withColumns(
        {"percent": missing_pct, "severity": assign_band(missing_pct, MISSING_SEVERITY)}
    )


def registry_rule_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the registry rows that violate each rule."""
    raw = read_registry(spark, input_dir)
    return evaluate_rules(raw, additive_rules(raw)).select(
        "rule", "dimension", "problems"
    )


def registry_rule_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List violations, one per registry row and rule, with the row's identifying columns."""
    raw = read_registry(spark, input_dir)
    violations = list_violations(raw, additive_rules(raw), [ROW_NO, *REGISTRY_FIELDS])
    return violations.select(ROW_NO, "rule", "dimension", *REGISTRY_FIELDS)


def registry_extra_rule_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count violations of the registry rules excluded from the additive scorecard."""
    raw = read_registry(spark, input_dir)
    scored_rule_names = {rule.name for rule in additive_rules(raw)}
    conflicts = {
        "departamento_codes": find_dependency_conflicts(raw, ["departamento"], "ccdd"),
        "provincia_codes": find_dependency_conflicts(raw, ["provincia"], "ccpp"),
    }
    rules = [
        *(rule for rule in _row_rules(raw) if rule.name not in scored_rule_names),
        *(
            TableRule(name, CONSISTENCY, df, unit="names")
            for name, df in conflicts.items()
        ),
        Rule(
            "idmunici_positive", INTEGRITY, check_positive(to_number(strip("idmunici")))
        ),
        Rule(
            "type_unknown",
            REASONABLENESS,
            check_allowed("tipomuni", MUNICIPALITY_TYPES),
        ),
        Rule("year_future", TIMELINESS, col("anio") > REGISTRY_YEAR),
        Rule("year_stale", TIMELINESS, col("anio") < REGISTRY_YEAR),
        duplicate_key_rule(
            "row_repeat",
            UNIQUENESS,
            raw,
            pack_columns_by_type(raw, content_columns(raw)),
        ),
    ]
    results = evaluate_rules(raw, [replace(rule, scored=False) for rule in rules])
    return results.select("rule", "dimension", "unit", "problems")


def registry_null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the 20 registry columns with the most missing values, with rank and severity."""
    ranked_df = find_least_complete_columns(read_registry(spark, input_dir))
    return ranked_df.select(
        "column_name", "rank", "missing_count", "percent", "severity"
    )


def registry_quality_scorecard(
    spark: SparkSession, input_dir: str, root: str | None = None
) -> DataFrame:
    """Sum registry violation counts by dimension and save the per-rule results.

    The completeness dimension has one rule for each of the 20 least complete columns.
    """
    raw = read_registry(spark, input_dir)
    column_results = find_least_complete_columns(raw).select(
        concat("column_name", lit("_missing")).alias("rule"),
        lit(COMPLETENESS).alias("dimension"),
        "severity",
        lit(True).alias("scored"),
        lit("cells").alias("unit"),
        col("missing_count").alias("problems"),
        "total_rows",
        "percent",
    )
    results = union_all([column_results, evaluate_rules(raw, additive_rules(raw))])
    saved_results = save_report(
        results, resolve_output_root(spark, root), "registry_rules"
    )
    scorecard = additive_scorecard(saved_results)
    return scorecard.select(
        "dimension", "total_rows", "problems", "percent", "rules_fired"
    )


def registry_distinct_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score the registry by distinct invalid rows, so no dimension exceeds 100 percent."""
    return invalid_rows_scorecard(read_registry(spark, input_dir)).drop("total_rows")


def registry_total_mismatches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find head count totals that differ from the sum of the counts for women and men."""
    mismatches = find_total_mismatches(
        read_registry(spark, input_dir), [ROW_NO, "ubigeo"]
    )
    renamed_df = mismatches.withColumnsRenamed(
        {"_t": "total", "_m": "women", "_h": "men"}
    )
    return renamed_df.select(
        ROW_NO, "family", "ubigeo", "total", "women", "men", "difference"
    )


def registry_negative_scan(spark: SparkSession, input_dir: str) -> DataFrame:
    """List numeric indicators containing negatives, with their count and first affected row."""
    raw = read_registry(spark, input_dir)
    return (
        profile_negative_values(raw, numeric_indicators(raw), ROW_NO)
        .withColumnRenamed("first_id", "first_row_no")
        .withColumn("is_head_count", col("column_name").rlike(HEAD_COUNT_PATTERN))
    )
