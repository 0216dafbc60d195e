"""Lineage truncation and broadcast joins based on measured table size.

All data is written to the shared checkpoint directory, so it survives executor loss.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, pmod, xxhash64
from pyspark.sql.types import AtomicType, BinaryType, StringType

from erario.functions.columns import quoted
from erario.session import session_setting, get_shuffle_partitions
from erario.sources.folders import ScratchFolder, new_scratch_folder, get_shared_folder
from erario.sources.tables import write_parquet

BROADCAST_LIMIT_SETTING = "spark.erario.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = str(64 * 1024 * 1024)
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df`. Use for aggregates that are read in full several times."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize `df` as Parquet. Use for row-level data that is read selectively."""
    return write_parquet(df, new_scratch_folder(df.sparkSession))


class RollingCheckpointer:
    """Checkpoints an iterative computation without disk usage growing with each iteration.

    After an iteration is saved, its shuffle files and the previous checkpoint are deleted.
    """

    def __init__(self) -> None:
        self._folder: ScratchFolder | None = None

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize `df` like `stage`, invalidating the result of the previous call."""
        folder = new_scratch_folder(df.sparkSession)
        with session_setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
            staged_df = write_parquet(df, folder)
        if self._folder:
            self._folder.discard()
        self._folder = folder
        return staged_df


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` if it has fewer partitions than cores. Use before costly per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def checkpoint_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint `df` and collect the aggregate `metrics` in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return checkpoint(df.observe(observation, *metric_exprs)), observation.get


def prepare_lookup_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `prepare_lookup`, but also return the aggregate `metrics` and `is_broadcast`."""
    lookup_df, stats = checkpoint_with_metrics(
        df, size_in_bytes=F.sum(_estimate_row_bytes(df)), **metrics
    )
    can_broadcast = fits_broadcast(df.sparkSession, stats["size_in_bytes"] or 0)
    return (broadcast(lookup_df) if can_broadcast else lookup_df), {
        **stats,
        "is_broadcast": can_broadcast,
    }


def fits_broadcast(spark: SparkSession, size_in_bytes: int) -> bool:
    """Return whether a table of the given size is within the broadcast limit."""
    return size_in_bytes <= int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, _DEFAULT_BROADCAST_LIMIT)
    )


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` as a lookup table, with a broadcast hint if its size is within the limit.

    Above the limit, joins shuffle and adaptive query execution splits skewed partitions.
    """
    return prepare_lookup_with_metrics(df)[0]


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
) -> DataFrame:
    """Left-join `df`, which may be skewed on any key, with `lookup_df`, which has one row per key.

    A lookup within the broadcast limit needs no shuffle. Otherwise, rows are salted with a hash of
    `salt_cols` to spread each key across partitions, and each lookup row is replicated for the
    salts its key uses. Salting scans `df` twice, so it should be materialized first.
    """
    spark = df.sparkSession
    prepared_df, stats = prepare_lookup_with_metrics(lookup_df)
    if stats["is_broadcast"]:
        return df.join(prepared_df, list(join_keys), "left")
    salted_df = df.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), get_shuffle_partitions(spark))
    )
    replicated_df = (
        salted_df.select(*join_keys, "_salt")
        .distinct()
        .join(prepared_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], "left").drop("_salt")


def _estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size as a fixed slot per field plus variable-length data."""
    size_exprs = [f"{8 * (len(df.columns) + 1)}L"]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length({quoted(field.name)}), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(
                f"coalesce(octet_length(to_json({quoted(field.name)})), 0)"
            )
    return expr(" + ".join(size_exprs))
