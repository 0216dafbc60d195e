"""Row-level detail for the audit logs: dropped rows and corrected amounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, col, inline_outer, when

from erario.functions.columns import text_array
from erario.operators.cleaning import Cleaning, dropped_rows
from erario.operators.wide import pack_columns
from erario.plans.datasets import (
    AMOUNTS,
    ROW_NO,
    UNIT_YEAR,
    read_registry,
    read_revenue,
    read_survey,
)
from erario.plans.settings import STANDARD_SETTINGS, CleaningSettings
from erario.plans.silver import registry, revenue, survey
from erario.sources.folders import resolve_output_root
from erario.sources.tables import publish


def _quarantine_dropped_rows(
    cleaning: Cleaning, root: str | None, table: str
) -> DataFrame:
    dropped = dropped_rows(cleaning, ROW_NO)
    return publish(
        dropped, resolve_output_root(dropped.sparkSession, root) / "quarantine" / table
    )


def revenue_dropped_rows(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Quarantine municipal revenue rows dropped by the audited tier, with the rule each failed."""
    cleaning = revenue.clean_audited(read_revenue(spark, input_dir), settings)
    return _quarantine_dropped_rows(cleaning, root, "revenue_audited")


def registry_dropped_rows(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Quarantine registry rows dropped by the audited tier, with the rule each failed."""
    cleaning = registry.clean_audited(read_registry(spark, input_dir), settings)
    return _quarantine_dropped_rows(cleaning, root, "registry_audited")


def survey_dropped_rows(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Quarantine survey answers dropped by the audited tier, with the rule each failed."""
    cleaning = survey.clean_audited(read_survey(spark, input_dir), settings)
    return _quarantine_dropped_rows(cleaning, root, "survey_audited")


def revenue_amount_corrections(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each revenue amount imputed by the repair tier, with its originally reported value.

    Gold tables and dashboards sum imputed and reported amounts without distinguishing them.
    """
    raw = read_revenue(spark, input_dir).withColumn("reported", pack_columns(AMOUNTS))
    repaired_df = revenue.clean_repair(raw, flags=False).rows
    amounts = arrays_zip(
        text_array(AMOUNTS).alias("measure"),
        "reported",
        pack_columns(AMOUNTS).alias("repaired"),
    )
    reported = col("reported")
    return (
        repaired_df.select(ROW_NO, *UNIT_YEAR, inline_outer(amounts))
        .filter(~reported.eqNullSafe(col("repaired")))
        .withColumn("reason", when(reported.isNull(), "missing").otherwise("negative"))
    )
