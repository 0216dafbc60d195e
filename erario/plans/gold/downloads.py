"""Build the silver and gold layers directly from downloaded files, with row-level lineage."""

from pyspark.sql import DataFrame, SparkSession

from erario.operators.numbering import add_line_ids
from erario.plans.datasets import ROW_NO, Datasets
from erario.plans.gold.build import publish_gold
from erario.plans.loading.files import load_whole_registry, revenue_files_consolidate
from erario.plans.loading.flatten import survey_flatten_sources
from erario.plans.settings import STANDARD_SETTINGS, CleaningSettings
from erario.plans.silver.repaired import publish_repaired
from erario.session import run_concurrently
from erario.sources.folders import resolve_output_root


def warehouse_from_downloads(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Load the latest files and archives, repair the three datasets and join them into gold.

    Row precedence follows resource, archive member and line number. Each gold row carries its
    `resource_id` and `line_no`. Unreadable input is quarantined without failing the job.
    """
    output_root = resolve_output_root(spark, root)

    def load_revenue() -> DataFrame:
        lines = revenue_files_consolidate(spark, input_dir, output_root.path)
        return add_line_ids(lines, ["resource_id"], "line_no", ROW_NO)

    def load_registry() -> DataFrame:
        lines = load_whole_registry(spark, input_dir, output_root)
        return add_line_ids(lines, ["resource_id", "member"], "line_no", ROW_NO)

    def load_survey() -> DataFrame:
        return survey_flatten_sources(spark, input_dir, output_root.path)

    raw = Datasets(*run_concurrently(spark, load_revenue, load_registry, load_survey))
    return publish_gold(publish_repaired(raw, output_root, settings), output_root).drop(
        ROW_NO
    )
