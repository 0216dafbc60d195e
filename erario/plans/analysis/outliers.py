"""Per-group outlier detection for revenue amounts and survey answers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from erario.functions.numbers import exceeds, money_sum
from erario.operators.joins import lookup_join
from erario.operators.outliers import (
    find_iqr_outliers,
    find_group_outliers,
    compute_trim_limits,
)
from erario.plans.datasets import (
    ANSWERS,
    COLLECTED,
    PIM,
    ROW_NO,
    read_municipal_revenue,
    read_survey,
)


def revenue_group_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find budget and collection outliers within each `rubro` by z-score or IQR fence."""
    revenue_df = read_municipal_revenue(spark, input_dir).dropna(subset="rubro")
    amount = col("value").alias("amount")
    return find_group_outliers(revenue_df, [PIM, COLLECTED], ["rubro"], ROW_NO).select(
        ROW_NO, "measure", "rubro", amount, "z_score", "upper_fence", "by_z", "by_iqr"
    )


def survey_question_outliers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find numeric survey answers above the upper IQR fence for their question."""
    survey_df = read_survey(spark, input_dir).filter(col("pregunta_id") > 0)
    return find_iqr_outliers(survey_df, ANSWERS, ["pregunta_id"], ROW_NO).select(
        ROW_NO,
        "measure",
        "pregunta_id",
        col("value").alias("answer"),
        "median",
        "upper_fence",
        col("value_count").alias("group_size"),
    )


def iterative_outlier_trim(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trim collection outliers until convergence and summarize the result for each `rubro`."""
    revenue_df = (
        read_municipal_revenue(spark, input_dir).select("rubro", COLLECTED).dropna()
    )
    is_outlier = exceeds(COLLECTED, "limit")
    return (
        lookup_join(
            revenue_df,
            compute_trim_limits(revenue_df, COLLECTED, ["rubro"]),
            ["rubro"],
            validate=False,
        )
        .groupBy("rubro")
        .agg(
            F.max("cuts").alias("rounds"),
            count("*").alias("rows_in"),
            count_if(~is_outlier).alias("rows_kept"),
            F.max("first_fence").alias("first_fence"),
            F.max("final_fence").alias("final_fence"),
            F.max(when(~is_outlier, col(COLLECTED))).alias("max_kept"),
            money_sum(when(is_outlier, col(COLLECTED))).alias("removed_recaudado"),
        )
    )
