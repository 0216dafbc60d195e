"""Budget execution by period, queried from the star schema as a BI tool would query it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count, grouping_id

from erario.functions.columns import text_array
from erario.functions.numbers import execution_rate
from erario.operators.joins import lookup_join
from erario.plans.datasets import TOTAL_COLUMNS
from erario.plans.mart.dimensions import TIME
from erario.plans.mart.refresh import FACT, Star, mart_from_raw, mart_table, read_mart
from erario.sources.folders import resolve_output_root
from erario.sources.tables import get_current_version

PERIODS = ("anio", "semestre", "trimestre")


def summarize_periods(star_schema: Star) -> DataFrame:
    """Roll up cent-exact totals by quarter, half-year, year and overall; undated facts use year 0."""
    monthly_totals = (
        star_schema[FACT]
        .groupBy(TIME.key)
        .agg(
            count("*").alias("fact_count"),
            *(F.sum(amount).alias(name) for amount, name in TOTAL_COLUMNS.items()),
        )
    )
    level = text_array([*reversed(PERIODS), "total"])[bit_count(grouping_id())]
    measures = ["fact_count", *TOTAL_COLUMNS.values()]
    return (
        lookup_join(monthly_totals, star_schema[TIME.name], [TIME.key], validate=False)
        .rollup(*PERIODS)
        .agg(level.alias("level"), *(F.sum(name).alias(name) for name in measures))
        .select("level", *PERIODS, *measures)
        .withColumn("execution_rate", execution_rate("total_recaudado", "total_pim"))
    )


def mart_period_summary(
    spark: SparkSession, input_dir: str, root: str | None = None
) -> DataFrame:
    """Summarize the mart under `root` by quarter, half-year and year, building it if missing."""
    output_root = resolve_output_root(spark, root)
    is_published = get_current_version(mart_table(output_root)) is not None
    return summarize_periods(
        read_mart(output_root)
        if is_published
        else mart_from_raw(spark, input_dir, output_root)
    )
