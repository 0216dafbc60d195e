"""Resumable end-to-end warehouse pipeline: bronze, silver, gold and the star schema."""

import hashlib
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from erario.operators.frames import union_all, union_labelled
from erario.plans.datasets import Datasets, read_raw
from erario.plans.gold.build import gold_table, publish_gold
from erario.plans.mart.refresh import read_mart, refresh_mart
from erario.plans.settings import STANDARD_SETTINGS, CleaningSettings
from erario.plans.silver.repaired import (
    publish_repaired,
    read_repaired,
    verify_repaired,
)
from erario.session import run_concurrently
from erario.sources.folders import Location, resolve_output_root
from erario.sources.snapshots import write_once
from erario.sources.tables import (
    get_current_version,
    is_latest_version_published,
    next_version,
    read_published,
)

logger = logging.getLogger("erario")


def input_fingerprint(raw: Datasets) -> str:
    """Return a short hash of the input files' paths, sizes and modification times."""
    metadata_fields = ("file_path", "file_size", "file_modification_time")
    file_hash = xxhash64(*(f"_metadata.{field}" for field in metadata_fields))
    hashes_df = union_all(df.select(file_hash.alias("stamp")) for df in raw).distinct()
    combined_hash = hashes_df.agg(bit_xor("stamp")).first()[0]
    return hashlib.sha256(str(combined_hash).encode()).hexdigest()[:16]


def land_raw(raw: Datasets, root: Location, snapshot: str) -> Datasets:
    """Write the raw data unchanged to an immutable bronze snapshot and return the stored tables."""
    jobs = (
        partial(write_once, df, root / "bronze" / "tables" / name, snapshot)
        for name, df in raw._asdict().items()
    )
    return Datasets(*run_concurrently(root.spark, *jobs))


def rebuild_gold(
    root: Location, settings: CleaningSettings = STANDARD_SETTINGS
) -> None:
    """Revalidate the published silver tables and join them to rebuild the gold table."""
    silver = read_repaired(root)
    run_concurrently(
        root.spark,
        lambda: verify_repaired(silver, root, settings),
        lambda: publish_gold(silver, root),
    )


def rebuild_mart(root: Location) -> None:
    """Rebuild the star schema from the published gold table."""
    refresh_mart(read_published(gold_table(root)), root)


def run_stage(
    state_dir: Location, snapshot: str, stage_fn: Callable[[], object]
) -> None:
    """Run a pipeline stage unless its latest attempt already completed for this snapshot."""
    if (
        is_latest_version_published(state_dir)
        and (get_current_version(state_dir) / "snapshot").read_text() == snapshot
    ):
        logger.info("skipping the finished stage %s", state_dir.path)
        return
    with next_version(state_dir) as attempt_dir:
        (attempt_dir / "snapshot").write_text(snapshot)
        stage_fn()


def warehouse_end_to_end(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    snapshot: str | None = None,
    settings: CleaningSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Build each layer from the previous one and return row counts for the twelve published tables.

    `snapshot` identifies the run and defaults to a fingerprint of the input files. A rerun skips
    completed stages. Changed input creates a new bronze snapshot and rebuilds the downstream
    layers; changed `settings` rebuild those layers from the existing snapshot.
    """
    output_root = resolve_output_root(spark, root)
    raw = read_raw(spark, input_dir)
    snapshot = snapshot or input_fingerprint(raw)
    progress_dir = output_root / "progress"
    run_key = f"{snapshot} {settings}"

    bronze = land_raw(raw, output_root, snapshot)
    run_stage(
        progress_dir / "silver",
        run_key,
        lambda: publish_repaired(bronze, output_root, settings),
    )
    run_stage(
        progress_dir / "gold", run_key, lambda: rebuild_gold(output_root, settings)
    )
    run_stage(progress_dir / "mart", run_key, lambda: rebuild_mart(output_root))

    layers = {
        "bronze": bronze._asdict(),
        "silver": read_repaired(output_root)._asdict(),
        "gold": {"municipalidades": read_published(gold_table(output_root))},
        "mart": read_mart(output_root),
    }
    return union_labelled(
        "layer", {layer: _count_table_rows(tables) for layer, tables in layers.items()}
    )


def _count_table_rows(tables: dict[str, DataFrame]) -> DataFrame:
    row_counts = {
        name: df.agg(count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_labelled("table_name", row_counts)
