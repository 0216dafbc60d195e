"""Segmentation of municipal units by funding mix."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    sort_array,
    struct,
    when,
)

from erario.functions.numbers import money_sum
from erario.operators.clustering import fit_centres, nearest_centre
from erario.operators.staging import checkpoint
from erario.plans.datasets import COLLECTED, FUNDING_SOURCES, read_municipal_revenue

SHARE_COLUMNS = {source: f"share_{source}" for source in FUNDING_SOURCES}


def compute_funding_mix(revenue_df: DataFrame) -> DataFrame:
    """Compute the share of each unit's collected revenue from each of the five funding sources."""
    source = col("fuente_financiamiento")
    valid_df = revenue_df.filter(
        source.isin(*SHARE_COLUMNS) & (col(COLLECTED) > 0)
    ).dropna(subset="sec_ejec")
    # Use whole cents so that mathematically equal fractions produce identical doubles.
    total_cents = (money_sum(COLLECTED) * 100).cast("double")
    source_totals_df = valid_df.groupBy("sec_ejec", source).agg(
        total_cents.alias("cents")
    )

    def compute_share(code: str) -> Column:
        return F.sum(when(source == code, col("cents")).otherwise(0)) / F.sum("cents")

    shares = (compute_share(code).alias(name) for code, name in SHARE_COLUMNS.items())
    return source_totals_df.groupBy("sec_ejec").agg(*shares)


def entity_funding_segments(
    spark: SparkSession, input_dir: str, segments: int = 4
) -> DataFrame:
    """Cluster units by funding mix, numbering segments in order of their smallest unit code."""
    feature_cols = list(SHARE_COLUMNS.values())
    units_df = checkpoint(compute_funding_mix(read_municipal_revenue(spark, input_dir)))
    centroids = fit_centres(units_df, feature_cols, segments)
    clustered_df = units_df.withColumn(
        "cluster", nearest_centre(feature_cols, centroids)["index"]
    )

    min_units_df = clustered_df.groupBy("cluster").agg(
        F.min("sec_ejec").alias("first_unit")
    )
    sorted_clusters = sort_array(collect_list(struct("first_unit", "cluster")))[
        "cluster"
    ]
    segment = array_position(
        min_units_df.agg(sorted_clusters).scalar(), col("cluster")
    ).cast("int")
    return clustered_df.select("sec_ejec", *feature_cols, segment.alias("segment"))
