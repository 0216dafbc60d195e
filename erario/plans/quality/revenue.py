"""Data quality rules and reports for the raw revenue data."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    grouping,
    lit,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from erario.functions.codes import extract_year, map_codes
from erario.functions.columns import ColumnOrName
from erario.functions.numbers import assign_band, percent, rounded_percent
from erario.operators.checks import (
    check_allowed,
    check_compare,
    check_equal,
    check_format,
    check_length,
    check_not_negative,
    check_not_zero,
    check_range,
    check_ratio,
    check_required,
)
from erario.operators.frames import union_labelled
from erario.operators.groups import (
    find_dependency_conflicts,
    hash_columns,
    count_key_and_row_duplicates,
    find_duplicate_keys,
    repeated_rows,
)
from erario.operators.joins import lookup_join
from erario.operators.numbering import number_duplicates
from erario.operators.outliers import check_percentile
from erario.operators.periods import period_coverage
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
    sample_violations,
)
from erario.operators.scorecards import (
    DIMENSION_SEVERITY,
    MISSING_SEVERITY,
    additive_scorecard,
    scorecard_matrix,
)
from erario.operators.staging import checkpoint, prepare_lookup, stage
from erario.plans.datasets import (
    AMOUNTS,
    BUSINESS_KEY,
    COLLECTED,
    CRITICAL_COLUMNS,
    DEPARTMENTS,
    EXECUTION_RATES,
    FUNDING_SOURCES,
    GEO_KEY_WIDTH,
    GOVERNMENT_LEVELS,
    HEADING_PATTERN,
    MONTHS,
    MUNICIPAL_LEVEL,
    PIA,
    PIM,
    REVENUE_YEARS,
    ROW_NO,
    SOURCE_FILE,
    columns_except,
    content_columns,
    department_code,
    geo_key,
    filter_municipal,
    read_municipal_revenue,
    read_revenue,
)
from erario.plans.reports import save_report
from erario.session import run_concurrently
from erario.sources.folders import resolve_output_root

# Columns where any null is high severity: the critical columns, plus the codes and names that
# identify the government level, unit, heading and funding source.
ESSENTIAL_COLUMNS = (
    *CRITICAL_COLUMNS,
    "nivel_gobierno_nombre",
    "sec_ejec",
    "rubro",
    "fuente_financiamiento",
    "fuente_financiamiento_nombre",
)

# Coarser than the business key; detects a revenue line reported twice in the same year.
YEARLY_KEY = ("ano_doc", "sec_ejec", "rubro", "generica", "especifica_det")

NAMED_CODES = ("fuente_financiamiento", "rubro")


def null_rules(columns: Sequence[str]) -> list[Rule]:
    """Build a not-null rule for each column."""
    severities = {name: HIGH if name in ESSENTIAL_COLUMNS else LOW for name in columns}
    return [
        Rule(f"{name}_null", COMPLETENESS, check_required(name), severity)
        for name, severity in severities.items()
    ]


def accuracy_rules() -> list[Rule]:
    """Build rules that flag negative or mutually inconsistent amounts."""
    exceeds_twice_pim = check_compare(COLLECTED, PIM, 2, where=col(PIM) > 0)
    return [
        Rule("pia_negativos", ACCURACY, check_not_negative(PIA), HIGH),
        Rule("pim_negativos", ACCURACY, check_not_negative(PIM), HIGH),
        Rule("recaudado_negativos", ACCURACY, check_not_negative(COLLECTED), HIGH),
        Rule("pim_menor_pia", ACCURACY, check_compare(PIA, PIM, where=col(PIA) > 0)),
        Rule("recaudado_mayor_2xpim", ACCURACY, exceeds_twice_pim),
    ]


def amount_rules(df: DataFrame) -> list[Rule]:
    """Build the accuracy and reasonableness rules, deriving outlier thresholds from `df`."""
    outlier_checks = check_percentile(df, [PIM, COLLECTED])
    return [
        *accuracy_rules(),
        Rule("pia_cero", REASONABLENESS, check_not_zero(PIA)),
        Rule("pim_extremo", REASONABLENESS, outlier_checks[PIM]),
        Rule("recaudado_extremo", REASONABLENESS, outlier_checks[COLLECTED]),
        Rule(
            "ejecucion_invalida",
            REASONABLENESS,
            check_ratio(COLLECTED, PIM, *EXECUTION_RATES),
        ),
    ]


def field_rules() -> list[Rule]:
    """Build rules that validate the labels, keys, periods and codes of municipal rows."""
    level_name = map_codes("nivel_gobierno", GOVERNMENT_LEVELS)
    invalid_year = check_range("ano_doc", *REVENUE_YEARS, null_fails=False)
    return [
        Rule(
            "inconsist_nivel",
            CONSISTENCY,
            check_equal("nivel_gobierno_nombre", level_name),
        ),
        Rule(
            "inconsist_anio",
            CONSISTENCY,
            check_equal("ano_doc", extract_year(SOURCE_FILE)),
        ),
        Rule("ubigeo_invalido", INTEGRITY, check_length(geo_key(), GEO_KEY_WIDTH)),
        Rule("dpto_invalido", INTEGRITY, check_allowed(department_code(), DEPARTMENTS)),
        Rule("anio_invalido", INTEGRITY, invalid_year),
        Rule(
            "mes_invalido", INTEGRITY, check_range("mes_doc", *MONTHS, null_fails=False)
        ),
        Rule("sec_ejec_vacio", INTEGRITY, check_required("sec_ejec")),
        Rule("anios_fuera", TIMELINESS, invalid_year),
        Rule("rubro_invalido", VALIDITY, check_format("rubro", HEADING_PATTERN)),
        Rule(
            "fuente_invalida",
            VALIDITY,
            check_allowed("fuente_financiamiento", FUNDING_SOURCES),
        ),
        Rule("montos_no_numericos", VALIDITY, check_required(*AMOUNTS)),
    ]


def _government_level_rule() -> Rule:
    """Build the government level rule.

    It applies to all rows because the municipal filter would drop any with an invalid level.
    """
    return Rule(
        "nivel_invalido", VALIDITY, check_allowed("nivel_gobierno", GOVERNMENT_LEVELS)
    )


def _revenue_period_coverage(df: DataFrame, weight: str | None = None) -> DataFrame:
    return period_coverage(df, "ano_doc", "mes_doc", *REVENUE_YEARS, weight=weight)


def _find_code_name_conflicts(
    df: DataFrame, code_col: str, weight: str | None = None
) -> DataFrame:
    return find_dependency_conflicts(df, [code_col], f"{code_col}_nombre", weight)


def _preaggregate_line_counts(raw: DataFrame) -> DataFrame:
    """Count rows per government level by month, each code/name pair and level name in one scan.

    Counts are stored in `lines`. Each row has nulls in the other three grouping sets' columns.
    """
    code_name_pairs = ([code, f"{code}_nombre"] for code in NAMED_CODES)
    column_groups = [
        ["ano_doc", "mes_doc"],
        *code_name_pairs,
        ["nivel_gobierno_nombre"],
    ]
    grouping_sets = [["nivel_gobierno", *columns] for columns in column_groups]
    by_level_name = (grouping("nivel_gobierno_nombre") == 0).alias("by_level_name")
    grouped = raw.groupingSets(
        grouping_sets, "nivel_gobierno", *chain.from_iterable(column_groups)
    )
    return checkpoint(grouped.agg(count("*").alias("lines"), by_level_name))


def build_rule_set(raw: DataFrame, extras: bool = False) -> list[Rule | TableRule]:
    """Build all scored municipal revenue rules, plus stricter unscored ones if `extras` is set."""
    municipal_df = filter_municipal(raw)
    non_key_cols = content_columns(municipal_df.drop(*BUSINESS_KEY))
    row_counts, duplicate_counts, amount_rule_set, field_rule_set = run_concurrently(
        raw.sparkSession,
        lambda: _preaggregate_line_counts(raw),
        lambda: checkpoint(
            count_key_and_row_duplicates(municipal_df, BUSINESS_KEY, non_key_cols)
        ),
        lambda: amount_rules(municipal_df),
        field_rules,
    )
    year_coverage = _revenue_period_coverage(filter_municipal(row_counts), "lines")

    def build_all_levels_rule(rule: Rule) -> TableRule:
        counts = row_counts.filter(col("by_level_name") & rule.violation)
        get_violations = partial(raw.where, rule.violation)
        return TableRule(
            rule.name, rule.dimension, counts, "lines", offenders=get_violations
        )

    def build_name_conflict_rule(code_col: str) -> TableRule:
        conflicts = _find_code_name_conflicts(
            filter_municipal(row_counts), code_col, "lines"
        )
        return TableRule(f"inconsist_{code_col}", CONSISTENCY, conflicts, unit="codes")

    def build_duplicate_rule(
        name: str, count_col: str, keys: Sequence[ColumnOrName]
    ) -> TableRule:
        get_violations = partial(repeated_rows, municipal_df, keys)
        return TableRule(
            name, UNIQUENESS, duplicate_counts, count_col, offenders=get_violations
        )

    rules = [
        *null_rules(CRITICAL_COLUMNS),
        *amount_rule_set,
        *field_rule_set,
        build_all_levels_rule(_government_level_rule()),
        *map(build_name_conflict_rule, NAMED_CODES),
        TableRule(
            "anios_faltantes", TIMELINESS, year_coverage.filter("missing"), unit="years"
        ),
        TableRule(
            "anios_incompletos",
            TIMELINESS,
            year_coverage.filter("incomplete"),
            unit="years",
        ),
        build_duplicate_rule(
            "duplicados_exactos",
            "copies",
            hash_columns(municipal_df, content_columns(municipal_df)),
        ),
        build_duplicate_rule("duplicados_clave_negocio", "share_key", BUSINESS_KEY),
    ]
    if extras:
        invalid_level_name = check_allowed(
            "nivel_gobierno_nombre", GOVERNMENT_LEVELS.values()
        )
        strict_rules = [
            Rule("esenciales_null", COMPLETENESS, check_required(*ESSENTIAL_COLUMNS)),
            Rule("pim_menor_pia_estricto", ACCURACY, check_compare(PIA, PIM)),
            Rule(
                "recaudado_mayor_2xpim_estricto",
                ACCURACY,
                check_compare(COLLECTED, PIM, 2),
            ),
            TableRule(
                "anios_escasos",
                TIMELINESS,
                year_coverage.filter("low_volume"),
                unit="years",
            ),
            duplicate_key_rule(
                "duplicados_anuales", UNIQUENESS, municipal_df, YEARLY_KEY
            ),
            build_all_levels_rule(
                Rule("nivel_nombre_invalido", VALIDITY, invalid_level_name)
            ),
        ]
        rules += [replace(rule, scored=False) for rule in strict_rules]
    return rules


def compute_rule_results(raw: DataFrame, extras: bool = False) -> DataFrame:
    """Count violations of each rule from `build_rule_set`."""
    return evaluate_rules(filter_municipal(raw), build_rule_set(raw, extras))


def revenue_quality_scorecard(
    spark: SparkSession, input_dir: str, root: str | None = None
) -> DataFrame:
    """Score municipal revenue on the eight quality dimensions and save the per-rule results."""
    results = compute_rule_results(read_revenue(spark, input_dir))
    saved_results = save_report(
        results, resolve_output_root(spark, root), "revenue_rules"
    )
    return additive_scorecard(saved_results).drop("rules_fired", "worst_severity")


def revenue_rule_results(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count violations per revenue rule, including stricter rules excluded from the scorecard."""
    return compute_rule_results(read_revenue(spark, input_dir), extras=True)


def revenue_amount_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List amount accuracy and reasonableness violations, one per municipal row and rule."""
    municipal_df = read_municipal_revenue(spark, input_dir)
    violations = list_violations(
        municipal_df, amount_rules(municipal_df), [ROW_NO, *AMOUNTS]
    )
    return violations.select(ROW_NO, "rule", "dimension", "severity", *AMOUNTS)


def revenue_field_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """List label, key, period and code violations, one per row and rule."""
    is_municipal = col("nivel_gobierno") == MUNICIPAL_LEVEL
    rules = [
        replace(rule, violation=is_municipal & rule.violation) for rule in field_rules()
    ]
    violations = list_violations(
        read_revenue(spark, input_dir), [*rules, _government_level_rule()], [ROW_NO]
    )
    return violations.select(ROW_NO, "rule", "dimension")


def revenue_null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count nulls and blanks per column and assign a severity.

    Any null in a critical column gets the highest severity.
    """
    municipal_df = read_municipal_revenue(spark, input_dir)
    null_pct = rounded_percent("null_count", "total_rows")
    is_critical = col("column_name").isin(*CRITICAL_COLUMNS)
    severity_override = when(
        is_critical & (col("null_count") > 0), DIMENSION_SEVERITY.labels[-1]
    )
    return profile_missing_values(
        municipal_df, columns_except(municipal_df, ROW_NO)
    ).select(
        "column_name",
        "null_count",
        "blank_count",
        null_pct.alias("percent"),
        is_critical.alias("critical"),
        severity_override.otherwise(assign_band(null_pct, DIMENSION_SEVERITY)).alias(
            "severity"
        ),
    )


def revenue_name_conflicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find funding source and heading codes that map to more than one name."""
    municipal_df = read_municipal_revenue(spark, input_dir)
    columns = ("code", "name_count", "row_count", "top_name", "other_rows")
    conflicts = {
        code: _find_code_name_conflicts(municipal_df, code).toDF(*columns)
        for code in NAMED_CODES
    }
    return union_labelled("code_column", conflicts)


def revenue_period_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """List municipal revenue years, flagged if missing, incomplete, low-volume or out of range."""
    return _revenue_period_coverage(read_municipal_revenue(spark, input_dir))


def revenue_duplicate_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """List municipal rows with a duplicate business key; `copy_rows` > 1 marks exact duplicates."""
    municipal_df = read_municipal_revenue(spark, input_dir)
    key_hash_cols = ["key_1", "key_2"]
    row_hash_cols = [*key_hash_cols, "rest_1", "rest_2"]
    non_key_cols = content_columns(municipal_df.drop(*BUSINESS_KEY))
    hashes = [
        *hash_columns(municipal_df, BUSINESS_KEY),
        *hash_columns(municipal_df, non_key_cols),
    ]
    hashed_df = stage(municipal_df.select(ROW_NO, *hashes).toDF(ROW_NO, *row_hash_cols))
    key_duplicates = number_duplicates(hashed_df, key_hash_cols, ROW_NO)
    exact_duplicates = find_duplicate_keys(hashed_df, row_hash_cols)
    return lookup_join(
        key_duplicates, exact_duplicates, row_hash_cols, validate=False
    ).select(
        ROW_NO,
        "key_rows",
        col("first_id").alias("first_row_no"),
        "occurrence",
        coalesce("row_count", lit(1)).alias("copy_rows"),
    )


def revenue_rule_report(
    spark: SparkSession,
    input_dir: str,
    extra_rules: Sequence[Rule] = (),
    samples: int = 5,
) -> DataFrame:
    """Report failed completeness and accuracy rules with their counts and first violating rows.

    Pass `extra_rules` to evaluate additional rules. Null severity increases with the null
    percentage, except in essential columns, where it is always high.
    """
    municipal_df = read_municipal_revenue(spark, input_dir)
    completeness_rules = null_rules(
        [name.lower() for name in columns_except(municipal_df, ROW_NO)]
    )
    rules = [*completeness_rules, *accuracy_rules(), *extra_rules]
    samples_df = (
        sample_violations(municipal_df, rules, ROW_NO, samples)
        .groupBy("rule")
        .agg(sort_array(collect_list(ROW_NO)).alias("sample_row_nos"))
    )
    uses_pct_severity = col("rule").isin(
        [rule.name for rule in completeness_rules if rule.severity == LOW]
    )
    severity = when(
        uses_pct_severity, assign_band("percent", MISSING_SEVERITY)
    ).otherwise(col("severity"))
    return (
        evaluate_rules(municipal_df, rules)
        .join(samples_df, "rule")
        .withColumn("severity", severity)
        .select(
            "rule", "dimension", "severity", "problems", "percent", "sample_row_nos"
        )
    )


def revenue_violation_samples(
    spark: SparkSession, input_dir: str, samples: int = 10
) -> DataFrame:
    """Return the first rows that violate each rule, with all columns, for manual review.

    Covers every rule in `revenue_rule_results` that counts rows, including the duplicate rules.
    """
    raw = read_revenue(spark, input_dir)
    samples_df = sample_violations(
        filter_municipal(raw), build_rule_set(raw, extras=True), ROW_NO, samples
    )
    return raw.join(prepare_lookup(samples_df), ROW_NO).select(
        "rule", "dimension", "place", *raw.columns
    )


def revenue_quality_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the percentage of invalid rows per source file and dimension, for a heat map."""
    municipal_df = read_municipal_revenue(spark, input_dir)
    rules = [*null_rules(CRITICAL_COLUMNS), *amount_rules(municipal_df), *field_rules()]
    matrix = scorecard_matrix(municipal_df, rules, SOURCE_FILE)

    # A key that occurs once belongs to one file, so counting these avoids a join back to the rows.
    file_id = xxhash64(SOURCE_FILE)
    unique_key_counts = (
        municipal_df.groupBy(*BUSINESS_KEY)
        .agg(count("*").alias("key_rows"), F.max(file_id).alias("file_id"))
        .filter(col("key_rows") == 1)
        .groupBy("file_id")
        .agg(count("*").alias("lone_rows"))
    )
    duplicate_count = col("total_rows") - zeroifnull("lone_rows")
    return (
        matrix.withColumn("file_id", file_id)
        .join(unique_key_counts, "file_id", "left")
        .withColumn(UNIQUENESS, percent(duplicate_count, "total_rows"))
        .select(*matrix.columns)
    )
