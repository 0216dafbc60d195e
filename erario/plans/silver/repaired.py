"""Publish, read and verify the three repaired tables that feed the gold layer."""

from pyspark.sql import DataFrame, SparkSession

from erario.operators.frames import union_labelled
from erario.plans.datasets import Datasets, read_raw
from erario.plans.reports import save_checks
from erario.plans.settings import STANDARD_SETTINGS, CleaningSettings
from erario.plans.silver import registry, revenue, survey
from erario.plans.silver.publishing import silver_table_location
from erario.session import run_concurrently
from erario.sources.folders import Location, resolve_output_root
from erario.sources.tables import publish, read_published


def publish_repaired(
    raw: Datasets, root: Location, settings: CleaningSettings = STANDARD_SETTINGS
) -> Datasets:
    """Repair and publish the three datasets concurrently, and return the published tables."""

    def publish_revenue() -> DataFrame:
        repaired_df = revenue.clean_repair(raw.revenue, settings=settings).rows
        return publish(repaired_df, silver_table_location(root, "revenue_repair"))

    def publish_registry() -> DataFrame:
        identity_df = registry.clean_repair(raw.registry, settings).rows
        repaired_df = registry.with_indicators(identity_df, raw.registry)
        return publish(repaired_df, silver_table_location(root, "registry_repair"))

    def publish_survey() -> DataFrame:
        repaired_df = survey.clean_repair(
            raw.survey, settings=settings, in_place=True
        ).rows
        return publish(repaired_df, silver_table_location(root, "survey_repair"))

    return Datasets(
        *run_concurrently(root.spark, publish_revenue, publish_registry, publish_survey)
    )


def read_repaired(root: Location) -> Datasets:
    """Read the repaired tables published under `root`."""
    locations = (
        silver_table_location(root, f"{name}_repair") for name in Datasets._fields
    )
    return Datasets(*map(read_published, locations))


def verify_repaired(
    silver: Datasets, root: Location, settings: CleaningSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Count the remaining defects in each table. Failed checks are saved and logged, not raised."""
    checks = {
        "revenue": revenue.verify_repair(silver.revenue, settings),
        "registry": registry.verify_repair(silver.registry, settings),
        "survey": survey.verify_repair(silver.survey, settings),
    }
    return save_checks(union_labelled("dataset", checks), root, "silver_verification")


def silver_verification(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Publish the three repaired tables and verify the output before it feeds the gold layer."""
    output_root = resolve_output_root(spark, root)
    silver = publish_repaired(read_raw(spark, input_dir), output_root, settings)
    return verify_repaired(silver, output_root, settings)
