"""Anomaly ranking of unit-years for audit review."""

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    log1p,
    nullifzero,
    sqrt,
    struct,
)

from erario.functions.numbers import exact_sum
from erario.operators.groups import most_frequent
from erario.operators.joins import lookup_join
from erario.operators.numbering import add_row_numbers
from erario.operators.quantiles import QUARTILES, group_quantiles, stack_measures
from erario.operators.staging import checkpoint, prepare_lookup
from erario.operators.wide import pack_numeric_columns, find_column_families
from erario.plans.datasets import (
    DECIMAL_ANSWER,
    ROW_NO,
    TOTAL_COLUMNS,
    UNIT_YEAR,
    read_raw,
)
from erario.plans.silver import registry, revenue, survey
from erario.session import run_concurrently

# Each signal is a log ratio, so a unit's size alone does not make it anomalous.
SIGNALS = {
    "execution": ("total_recaudado", "total_pim"),
    "budget_revision": ("total_pim", "total_pia"),
    "budget_per_line": ("total_pim", "line_count"),
    "budget_per_employee": ("total_pim", "employees"),
    "declared_to_collected": ("declared", "total_recaudado"),
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Floor for low-variance peer groups, so a difference of about 5% gives a z-score of at most 1.
_MIN_DEVIATION = 0.05


def total_head_count(registry_df: DataFrame) -> Column:
    """Sum a registry row's employees across all headcount families; null if none are reported."""
    totals = pack_numeric_columns(
        [f"{prefix}_t" for prefix in find_column_families(registry_df.columns)]
    )
    zero = lit(0.0)
    employees = aggregate(totals, zero, lambda acc, x: acc + greatest(x, zero))
    return nullifzero(employees).alias("employees")


def aggregate_unit_years(
    revenue_df: DataFrame, staff_df: DataFrame, survey_df: DataFrame
) -> DataFrame:
    """Aggregate revenue per unit-year, adding municipal `employees` and `declared` survey totals."""
    unit_years_df = (
        revenue_df.dropna(subset="sec_ejec")
        .groupBy(*UNIT_YEAR, "ubigeo")
        .agg(
            count("*").alias("row_count"),
            *(exact_sum(name).alias(name) for name in TOTAL_COLUMNS),
        )
        .groupBy(*UNIT_YEAR)
        .agg(
            most_frequent("ubigeo").alias("ubigeo"),
            F.sum("row_count").alias("line_count"),
            *(
                F.sum(amount_col).cast("double").alias(name)
                for amount_col, name in TOTAL_COLUMNS.items()
            ),
        )
    )
    # Unlike monetary amounts, answers can be any double, so cap the sum in case it overflows.
    capped_sum = least(F.sum(DECIMAL_ANSWER), lit(sys.float_info.max))
    declared_df = survey_df.groupBy(
        "sec_ejec", col("ano_aplicacion").alias("ano_doc")
    ).agg(nullifzero(capped_sum).alias("declared"))
    return lookup_join(unit_years_df, staff_df, ["ubigeo"]).join(
        declared_df, list(UNIT_YEAR), "left"
    )


def _log_ratio(numerator: str, denominator: str) -> Column:
    return log1p(numerator) - log1p(denominator)


def rank_anomalies(unit_years_df: DataFrame) -> DataFrame:
    """Rank the output of `aggregate_unit_years` by descending anomaly score.

    Each signal gets a robust z-score from the median and IQR across units in the same year.
    `anomaly_score` is the root mean square of a unit's available z-scores, so a missing registry
    row or survey response does not bias it in either direction.
    """
    unit_years_df = checkpoint(unit_years_df)
    signals_df = unit_years_df.withColumns(
        {name: _log_ratio(*ratio_cols) for name, ratio_cols in SIGNALS.items()}
    )
    quartiles_df = prepare_lookup(
        group_quantiles(signals_df, list(SIGNALS), QUARTILES, ["ano_doc"])
    )
    robust_stddev = greatest((col("q3") - col("q1")) / _NORMAL_IQR, lit(_MIN_DEVIATION))
    z_score = (col("value") - col("median")) / robust_stddev
    main_signal = F.max(struct(F.abs(z_score), "measure", z_score.alias("z")))
    scores_df = (
        stack_measures(signals_df, list(SIGNALS), UNIT_YEAR)
        .join(quartiles_df, ["ano_doc", "measure"])
        .groupBy(*UNIT_YEAR)
        .agg(
            F.round(sqrt(avg(z_score * z_score)), 6).alias("anomaly_score"),
            main_signal["measure"].alias("main_signal"),
            main_signal["z"].alias("main_z_score"),
            count("*").alias("signals"),
        )
    )
    scored_units_df = scores_df.join(unit_years_df, list(UNIT_YEAR))
    ranked_df = add_row_numbers(
        scored_units_df, [desc("anomaly_score"), *UNIT_YEAR], "rank"
    )
    return ranked_df.select("rank", *scored_units_df.columns)


def budget_anomaly_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank unit-years by anomalies in budget, collected revenue, headcount and survey answers."""
    raw = read_raw(spark, input_dir)
    revenue_df, registry_df, survey_df = run_concurrently(
        spark,
        lambda: revenue.clean_repair(raw.revenue, flags=False).rows,
        lambda: registry.clean_repair(raw.registry).rows,
        lambda: survey.clean_repair(raw.survey, [DECIMAL_ANSWER], flags=False).rows,
    )
    headcount_df = raw.registry.select(ROW_NO, total_head_count(raw.registry))
    staff_df = registry_df.join(headcount_df, ROW_NO).select("ubigeo", "employees")
    return rank_anomalies(aggregate_unit_years(revenue_df, staff_df, survey_df))
