"""Publish silver tables together with their cleaning audit reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from erario.operators.cleaning import Cleaning, store_and_report
from erario.operators.staging import stage
from erario.plans.reports import save_checks, save_report
from erario.sources.folders import Location, resolve_output_root
from erario.sources.tables import publish

Verification = Callable[[DataFrame], DataFrame]


def silver_table_location(root: Location, name: str) -> Location:
    """Return the output location of a silver table, such as `revenue_repair`."""
    return root / "silver" / name


def publish_silver(
    cleaning: Cleaning,
    root: str | None,
    name: str,
    verify: Verification | None = None,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Overwrite a silver table with the cleaned rows, applying `enrich` if given, and return it.

    Per-step results are saved to the `<name>_audit` report. `verify` recounts defects in the
    published table for the `<name>_checks` report; failed checks are logged but do not raise.
    """
    output_root = resolve_output_root(cleaning.marked.sparkSession, root)

    def write(df: DataFrame) -> DataFrame:
        published = publish(
            enrich(stage(df)) if enrich else df,
            silver_table_location(output_root, name),
        )
        if verify:
            save_checks(verify(published), output_root, f"{name}_checks")
        return published

    published, report = store_and_report(cleaning, write)
    save_report(report, output_root, f"{name}_audit")
    return published
