"""Reports on the effects of cleaning: audit logs, the row funnel and deduplication loss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, lit, min_by

from erario.functions.columns import text_array
from erario.functions.numbers import MONEY, money_sum, percent
from erario.operators.cleaning import Cleaning, audit_log, audit_summary, step_report
from erario.operators.frames import union_all, union_labelled
from erario.operators.groups import hash_columns
from erario.operators.staging import checkpoint
from erario.plans.datasets import (
    BUSINESS_KEY,
    COLLECTED,
    ROW_NO,
    UNIT_YEAR,
    Datasets,
    content_columns,
    read_municipal_revenue,
    read_registry,
    read_revenue,
    read_survey,
)
from erario.plans.reports import save_report
from erario.plans.settings import STANDARD_SETTINGS, CleaningSettings
from erario.plans.silver import registry, revenue, survey
from erario.session import run_concurrently
from erario.sources.folders import Location, resolve_output_root
from erario.sources.inputs import DETAIL_CODE_COLUMNS

DEDUP_OUTCOMES = ("copy", "conflict", "finer_line", "kept")


def _save_audit_log(cleaning: Cleaning, root: Location, dataset: str) -> DataFrame:
    return save_report(audit_log(step_report(cleaning)), root, f"{dataset}_audit_log")


def revenue_audit_log(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Save the action and affected row count for each rule in the audited revenue tier."""
    cleaning = revenue.clean_audited(read_revenue(spark, input_dir), settings)
    return _save_audit_log(cleaning, resolve_output_root(spark, root), "revenue")


def registry_audit_log(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Save the action and affected row count for each rule in the audited registry tier."""
    cleaning = registry.clean_audited(read_registry(spark, input_dir), settings)
    return _save_audit_log(cleaning, resolve_output_root(spark, root), "registry")


def survey_audit_log(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Save the action and affected row count for each rule in the audited survey tier."""
    cleaning = survey.clean_audited(read_survey(spark, input_dir), settings)
    return _save_audit_log(cleaning, resolve_output_root(spark, root), "survey")


def audit_dimension_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the three audit logs by quality dimension, with each dataset's row loss."""

    def summarize(cleaning: Cleaning) -> DataFrame:
        return audit_summary(step_report(cleaning))

    summaries = run_concurrently(
        spark,
        lambda: summarize(revenue.clean_audited(read_revenue(spark, input_dir))),
        lambda: summarize(registry.clean_audited(read_registry(spark, input_dir))),
        lambda: summarize(survey.clean_audited(read_survey(spark, input_dir))),
    )
    return union_labelled("dataset", Datasets(*summaries)._asdict())


def revenue_row_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report row counts and the percentage of in-scope rows retained at each simple-tier step."""
    report = checkpoint(
        step_report(revenue.clean_simple(read_revenue(spark, input_dir)))
    )
    in_scope_count = report.filter(col("rule") == "scope").select("rows_left").scalar()
    return report.select(
        "step",
        col("rule").alias("step_name"),
        "rows_in",
        "rows_removed",
        "rows_left",
        percent("rows_left", in_scope_count).alias("retention_percent"),
    )


def revenue_dedup_loss(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the rows and amounts kept and dropped by business key deduplication, per year.

    A dropped row is an exact `copy` of an earlier one, in `conflict` with one that has the same
    detail codes, or a `finer_line`: valid revenue that the key is too coarse to distinguish. Rows
    are deduplicated at successively coarser grains, and each outcome is the loss between grains.
    """
    raw = read_municipal_revenue(spark, input_dir)

    def deduplicate(grain: Sequence[str]) -> DataFrame:
        grouped = raw.groupBy(*UNIT_YEAR, *hash_columns(raw, grain))
        return grouped.agg(min_by(COLLECTED, ROW_NO).alias(COLLECTED))

    grains = [content_columns(raw), [*BUSINESS_KEY, *DETAIL_CODE_COLUMNS], BUSINESS_KEY]
    totals_by_grain = union_all(
        df.groupBy(*UNIT_YEAR)
        .agg(count("*").alias("rows"), money_sum(COLLECTED).alias("money"))
        .withColumn("level", lit(level))
        for level, df in enumerate([raw, *map(deduplicate, grains)])
    )
    window = Window.partitionBy(*UNIT_YEAR).orderBy("level")
    loss = {
        name: col(name) - lead(name, default=0).over(window)
        for name in ("rows", "money")
    }
    return (
        totals_by_grain.withColumns(loss)
        .filter(col("rows") > 0)
        .groupBy("ano_doc", text_array(DEDUP_OUTCOMES)[col("level")].alias("outcome"))
        .agg(
            F.sum("rows").alias("row_count"),
            count("sec_ejec").alias("units"),
            F.sum("money").cast(MONEY).alias("total_recaudado"),
        )
    )
