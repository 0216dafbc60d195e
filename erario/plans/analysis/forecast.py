"""Monthly revenue collection forecasts based on trend and seasonality."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    regr_avgx,
    regr_sxx,
    regr_sxy,
    try_divide,
    when,
)

from erario.functions.numbers import money_sum
from erario.plans.datasets import (
    COLLECTED,
    FUNDING_SOURCES,
    MONTHS,
    REVENUE_YEARS,
    read_municipal_revenue,
)

SOURCE = "fuente_financiamiento"


def forecast_seasonal_revenue(
    revenue_df: DataFrame, first_year: int, target_year: int
) -> DataFrame:
    """Forecast each funding source's monthly totals for `target_year` from earlier years.

    The model has one intercept per month and a shared yearly slope. The least-squares slope is
    then the pooled within-month covariance of year and total divided by the pooled variance of
    year, so no matrix operations are needed.
    """
    year, total = col("ano_doc"), col("total")
    monthly_totals_df = (
        revenue_df.filter(col(SOURCE).isin(*FUNDING_SOURCES) & (col(COLLECTED) >= 0))
        .filter(year.between(first_year, target_year) & col("mes_doc").between(*MONTHS))
        .groupBy(SOURCE, "mes_doc", "ano_doc")
        .agg(money_sum(COLLECTED).cast("double").alias("total"))
    )
    training_total = when(year < target_year, total)
    monthly_stats_df = monthly_totals_df.groupBy(SOURCE, "mes_doc").agg(
        count(training_total).alias("training_points"),
        regr_avgx(training_total, year).alias("mean_year"),
        avg(training_total).alias("mean_total"),
        regr_sxy(training_total, year).alias("covariation"),
        regr_sxx(training_total, year).alias("variation"),
        F.max(when(year == target_year, total)).alias("actual"),
    )
    pooled_sums = (
        F.sum(name).over(Window.partitionBy(SOURCE))
        for name in ("covariation", "variation")
    )
    slope = coalesce(try_divide(*pooled_sums), lit(0.0))
    forecast = col("mean_total") + slope * (target_year - col("mean_year"))
    return (
        monthly_stats_df.filter(col("training_points") > 0)
        .withColumns({"slope": slope, "forecast": forecast})
        .select(SOURCE, "mes_doc", "training_points", "slope", "forecast", "actual")
    )


def collection_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return forecast and actual monthly collections for each funding source in 2026."""
    return forecast_seasonal_revenue(
        read_municipal_revenue(spark, input_dir), *REVENUE_YEARS
    )
