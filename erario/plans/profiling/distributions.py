"""Distribution profiles for amounts, execution rates and numeric survey answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from erario.functions.numbers import execution_rate
from erario.operators.frames import union_all, union_labelled
from erario.operators.profile import describe, histogram
from erario.operators.quantiles import (
    QUARTILES,
    approximate_quantiles,
    table_quantiles,
    upper_fence,
)
from erario.plans.datasets import (
    AMOUNTS,
    ANSWERS,
    COLLECTED,
    EXECUTION_RATES,
    PIM,
    read_municipal_revenue,
    read_survey,
)
from erario.session import run_concurrently

RATE_COLUMN = "tasa_ejecucion"


def _read_lines_with_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_municipal_revenue(spark, input_dir).withColumn(
        RATE_COLUMN, execution_rate(COLLECTED, PIM)
    )


def amount_distribution(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute summary statistics and box plot whiskers for amounts, rates and numeric answers."""
    summaries = run_concurrently(
        spark,
        lambda: describe(
            _read_lines_with_rate(spark, input_dir), [*AMOUNTS, RATE_COLUMN]
        ),
        lambda: describe(read_survey(spark, input_dir), ANSWERS),
    )
    return union_all(summaries)


def revenue_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build histograms of collected amounts up to p95 and of plausible execution rates."""
    revenue_df = _read_lines_with_rate(spark, input_dir)

    def build_amount_histogram() -> DataFrame:
        p95 = table_quantiles(revenue_df, [COLLECTED], {"p95": 0.95})[COLLECTED]["p95"]
        return histogram(revenue_df, COLLECTED, 40, 0, p95)

    def build_rate_histogram() -> DataFrame:
        return histogram(revenue_df, RATE_COLUMN, 50, *EXECUTION_RATES)

    amount_hist, rate_hist = run_concurrently(
        spark, build_amount_histogram, build_rate_histogram
    )
    return union_labelled("measure", {COLLECTED: amount_hist, RATE_COLUMN: rate_hist})


def survey_histograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build histograms of the two numeric answers, untrimmed to show negatives and outliers."""
    survey_df = read_survey(spark, input_dir)
    return union_labelled(
        "measure", {name: histogram(survey_df, name, 30) for name in ANSWERS}
    )


def approx_group_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate amount quartiles, p99 and the upper fence per heading and year in a single pass."""
    group_cols = ["rubro", "ano_doc"]
    revenue_df = read_municipal_revenue(spark, input_dir).dropna(subset=group_cols)
    estimates = approximate_quantiles(
        revenue_df, AMOUNTS, {**QUARTILES, "p99": 0.99}, group_cols
    )
    return estimates.withColumn("upper_fence", upper_fence(col("q1"), col("q3"), 3))
