"""Cross-dataset quality reports: overall scores, dimension rankings and orphan keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from erario.operators.frames import union_all, union_labelled
from erario.operators.joins import LEFT, find_unmatched_keys
from erario.operators.scorecards import (
    additive_scorecard,
    global_score,
    rank_dimensions,
)
from erario.operators.staging import checkpoint
from erario.plans.datasets import (
    ROW_NO,
    Datasets,
    geo_key,
    filter_municipal,
    padded_geo_key,
    read_raw,
)
from erario.plans.quality import registry, revenue, survey
from erario.session import run_concurrently


def _build_scorecards(spark: SparkSession, input_dir: str) -> DataFrame:
    def checkpoint_counts(scorecard: DataFrame) -> DataFrame:
        return checkpoint(scorecard.select("dimension", "total_rows", "problems"))

    raw = read_raw(spark, input_dir)
    scorecards = run_concurrently(
        spark,
        lambda: checkpoint_counts(
            additive_scorecard(revenue.compute_rule_results(raw.revenue))
        ),
        lambda: checkpoint_counts(registry.invalid_rows_scorecard(raw.registry)),
        lambda: checkpoint_counts(additive_scorecard(survey.rule_results(raw.survey))),
    )
    return union_labelled("dataset", Datasets(*scorecards)._asdict())


def quality_global_score(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize each dataset's scorecard as a score, a grade and violation count statistics."""
    return global_score(_build_scorecards(spark, input_dir), "dataset")


def quality_dimension_ranking(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank each dataset's three worst and three best dimensions to prioritize cleaning."""
    return rank_dimensions(_build_scorecards(spark, input_dir), "dataset", top=3)


def orphan_keys(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find geographic and unit keys present in one raw dataset but missing from another."""
    raw = read_raw(spark, input_dir)

    def find_orphans(revenue_key: Column, dataset: str, other_key: Column) -> DataFrame:
        revenue_df = filter_municipal(raw.revenue).select(
            revenue_key.alias("key"), ROW_NO
        )
        other_df = getattr(raw, dataset).select(other_key.alias("key"), ROW_NO)
        direction = when(col("side") == LEFT, f"revenue_to_{dataset}").otherwise(
            f"{dataset}_to_revenue"
        )
        return find_unmatched_keys(revenue_df, other_df, ["key"], ROW_NO).select(
            direction.alias("link"),
            col("key").cast("string").alias("key_value"),
            "row_count",
            col("first_id").alias("first_row_no"),
        )

    unit_key = col("sec_ejec")
    return union_all(
        [
            find_orphans(geo_key(), "registry", padded_geo_key()),
            find_orphans(unit_key, "survey", unit_key),
        ]
    )
