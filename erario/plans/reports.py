"""Helpers for saving job audit reports and check results."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from erario.sources.folders import Location
from erario.sources.tables import publish

logger = logging.getLogger("erario")


def save_report(report: DataFrame, root: Location, name: str) -> DataFrame:
    """Publish `reports/<name>` with a `run_at` timestamp and return the saved rows without it."""
    location = root / "reports" / name
    published = publish(report.withColumn("run_at", current_timestamp()), location)
    logger.info("saved the report %s", location.path)
    return published.drop("run_at")


def save_checks(checks: DataFrame, root: Location, name: str) -> DataFrame:
    """Save a small report of check results, logging a warning wherever `passed` is false."""
    published = save_report(checks, root, name)
    for failure in published.filter(~col("passed")).drop("passed").collect():
        logger.warning("%s: check failed: %s", name, failure.asDict())
    return published
