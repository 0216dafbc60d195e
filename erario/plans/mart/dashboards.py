"""Aggregations for the six budget dashboards.

Each dashboard is computed from repaired revenue lines or from gold. `publish_dashboards` writes all
six from the published gold table, while each `mart_*` job computes one from the raw tables. Sums
use decimal arithmetic, so they are independent of row order. Rates are always ratios of sums,
never averages of row-level rates.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    grouping,
    grouping_id,
    min_by,
    row_number,
    when,
)

from erario.functions.columns import text_array
from erario.functions.numbers import exact_sum, execution_rate, percent
from erario.operators.frames import union_labelled
from erario.operators.staging import checkpoint
from erario.plans.datasets import (
    AMOUNTS,
    COLLECTED,
    MONTHS,
    PIM,
    REGISTRY_NAMES,
    ROW_NO,
    TOTAL_COLUMNS,
    UNSPECIFIED,
)
from erario.plans.gold.build import gold_table, located
from erario.plans.mart.dimensions import conformed
from erario.plans.silver.revenue import repaired_lines
from erario.sources.folders import Location
from erario.sources.tables import publish, read_published


def _total_aggregates(*amounts: str) -> list[Column]:
    sums = (exact_sum(amount).alias(TOTAL_COLUMNS[amount]) for amount in amounts)
    return [count("*").alias("fact_count"), *sums]


def _rollup_aggregates(*amounts: str) -> list[Column]:
    measures = ["fact_count", *(TOTAL_COLUMNS[amount] for amount in amounts)]
    return [F.sum(name).alias(name) for name in measures]


def _execution_rate_column() -> Column:
    return execution_rate("total_recaudado", "total_pim").alias("execution_rate")


def _cast_decimals_to_double(df: DataFrame) -> DataFrame:
    decimal_columns = (name for name, dtype in df.dtypes if dtype.startswith("decimal"))
    return df.withColumns({name: col(name).cast("double") for name in decimal_columns})


def national_summary(lines: DataFrame) -> DataFrame:
    """Compute budget, collection and execution rate by year, with a grand `TOTAL` row."""
    unit_totals = lines.groupBy("ano_doc", "sec_ejec", "ubigeo").agg(
        *_total_aggregates(*AMOUNTS)
    )
    period = when(grouping("ano_doc") == 1, "TOTAL").otherwise(
        col("ano_doc").cast("string")
    )
    period_totals = unit_totals.rollup("ano_doc").agg(
        period.alias("period"),
        count_distinct("sec_ejec").alias("units"),
        count_distinct("ubigeo").alias("places"),
        *_rollup_aggregates(*AMOUNTS),
    )
    return _cast_decimals_to_double(
        period_totals.select(
            "period",
            "fact_count",
            "units",
            "places",
            *TOTAL_COLUMNS.values(),
            _execution_rate_column(),
        )
    )


def territory_rollup(gold: DataFrame) -> DataFrame:
    """Roll up totals by district, province, department and country, using registry place names."""
    filled = gold.fillna(UNSPECIFIED, list(REGISTRY_NAMES))
    unit_totals = checkpoint(
        filled.groupBy(*REGISTRY_NAMES, "sec_ejec").agg(*_total_aggregates(*AMOUNTS))
    )
    level = text_array([*reversed(REGISTRY_NAMES), "total"])[bit_count(grouping_id())]
    territory_totals = unit_totals.rollup(*REGISTRY_NAMES).agg(
        level.alias("level"),
        count_distinct("sec_ejec").alias("units"),
        *_rollup_aggregates(*AMOUNTS),
    )
    national_total = unit_totals.agg(F.sum("total_recaudado")).scalar()
    share = percent("total_recaudado", national_total, otherwise=None).alias(
        "share_percent"
    )
    measures = [
        "fact_count",
        "units",
        *TOTAL_COLUMNS.values(),
        _execution_rate_column(),
        share,
    ]
    return _cast_decimals_to_double(
        territory_totals.select("level", *REGISTRY_NAMES, *measures)
    )


def efficiency_ranking(lines: DataFrame, top: int = 10) -> DataFrame:
    """Rank each year's `top` best and worst units by execution rate, then ascending unit code."""
    unit_totals = (
        lines.dropna(subset="sec_ejec")
        .groupBy("ano_doc", "sec_ejec", "ejecutora_nombre")
        .agg(F.min(ROW_NO).alias(ROW_NO), *_total_aggregates(PIM, COLLECTED))
        .groupBy("ano_doc", "sec_ejec")
        .agg(
            min_by("ejecutora_nombre", ROW_NO).alias("name"),
            *_rollup_aggregates(PIM, COLLECTED),
        )
    )
    unit_rates = _cast_decimals_to_double(
        unit_totals.filter(col("total_pim") > 0).select("*", _execution_rate_column())
    )
    rate = F.round("execution_rate", 6)

    def get_top_units(order_by: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("ano_doc").orderBy(order_by, "sec_ejec")
        )
        return unit_rates.withColumn("rank", rank).filter(col("rank") <= top)

    rankings = union_labelled(
        "side", {"best": get_top_units(rate.desc()), "worst": get_top_units(rate.asc())}
    )
    unit_columns = ["sec_ejec", col("name").alias("ejecutora_nombre")]
    return rankings.select(
        "ano_doc",
        "side",
        "rank",
        *unit_columns,
        "total_pim",
        "total_recaudado",
        "execution_rate",
    )


def funding_shares(lines: DataFrame) -> DataFrame:
    """Compute yearly collection by funding source and heading, with year and source shares."""
    code_columns = ("fuente_financiamiento", "rubro")
    heading_totals = (
        lines.groupBy("ano_doc", *code_columns)
        .agg(*_total_aggregates(PIM, COLLECTED))
        .groupBy("ano_doc", *map(conformed, code_columns))
        .agg(*_rollup_aggregates(PIM, COLLECTED))
    )
    collected = col("total_recaudado")
    year_total = F.sum(collected).over(Window.partitionBy("ano_doc"))
    source_total = F.sum(collected).over(
        Window.partitionBy("ano_doc", "fuente_financiamiento")
    )
    shares = {
        "share_of_year": percent(collected, year_total, otherwise=None),
        "share_of_source": percent(collected, source_total, otherwise=None),
        "source_share_of_year": percent(source_total, year_total, otherwise=None),
    }
    return _cast_decimals_to_double(heading_totals.withColumns(shares))


def monthly_trends(lines: DataFrame) -> DataFrame:
    """Compute monthly collection, year-to-date total, share of year and year-over-year change."""
    collected = col("total_recaudado")
    monthly_totals = (
        lines.filter(col("mes_doc").between(*MONTHS))
        .groupBy("ano_doc", "mes_doc")
        .agg(exact_sum(COLLECTED).alias("total_recaudado"))
    )
    year_window = Window.partitionBy("ano_doc")
    # Use a range frame because lag would return an earlier year if the prior year is missing.
    prior_year_window = (
        Window.partitionBy("mes_doc").orderBy("ano_doc").rangeBetween(-1, -1)
    )
    prior_collected = F.max(collected).over(prior_year_window)
    trends = {
        "year_to_date": F.sum(collected).over(year_window.orderBy("mes_doc")),
        "share_of_year": percent(
            collected, F.sum(collected).over(year_window), otherwise=None
        ),
        "prior_recaudado": prior_collected,
        "change_percent": percent(
            collected - prior_collected, prior_collected, otherwise=None
        ),
    }
    return _cast_decimals_to_double(monthly_totals.withColumns(trends))


def budget_alerts(lines: DataFrame, low: int = 50, high: int = 150) -> DataFrame:
    """Flag units whose yearly collection is unbudgeted or outside `low`-`high` percent of budget."""
    budget = col("total_pim")
    collected = col("total_recaudado")
    alert = (
        when((budget == 0) & (collected > 0), "unbudgeted")
        .when(collected * 100 > budget * high, "over_collected")
        .when(collected * 100 < budget * low, "under_collected")
    )
    return _cast_decimals_to_double(
        lines.groupBy("sec_ejec", "ano_doc")
        .agg(*_total_aggregates(PIM, COLLECTED))
        .withColumn("alert", alert)
        .dropna(subset=["sec_ejec", "alert"])
        .select(
            "sec_ejec",
            "ano_doc",
            "alert",
            "fact_count",
            budget,
            collected,
            _execution_rate_column(),
        )
    )


DASHBOARDS = (
    national_summary,
    territory_rollup,
    efficiency_ranking,
    funding_shares,
    monthly_trends,
    budget_alerts,
)


def publish_dashboards(root: Location) -> dict[str, DataFrame]:
    """Rebuild the six tables under `dashboards/` from the published gold table."""
    gold = read_published(gold_table(root))
    return {
        dashboard.__name__: publish(
            dashboard(gold), root / "dashboards" / dashboard.__name__
        )
        for dashboard in DASHBOARDS
    }


def mart_national_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the executive dashboard: budget, collection and execution rate by year and overall."""
    return national_summary(repaired_lines(spark, input_dir))


def mart_territory_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the territorial dashboard: totals rolled up from district to national level."""
    return territory_rollup(located(spark, input_dir, repaired_lines))


def mart_efficiency_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the efficiency dashboard: each year's top and bottom ten units by execution rate."""
    return efficiency_ranking(repaired_lines(spark, input_dir, (PIM, COLLECTED)))


def mart_funding_shares(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the financing dashboard: yearly collection by funding source and heading."""
    return funding_shares(repaired_lines(spark, input_dir, (PIM, COLLECTED)))


def mart_monthly_trends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the trend dashboard: monthly collection with year-to-date and year-over-year metrics."""
    return monthly_trends(repaired_lines(spark, input_dir, (COLLECTED,)))


def mart_budget_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the risk dashboard: units whose yearly collection deviates widely from budget."""
    return budget_alerts(repaired_lines(spark, input_dir, (PIM, COLLECTED)))
