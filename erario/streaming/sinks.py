"""Idempotent micro-batch sinks: replaying a batch is safe."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from erario.operators.groups import keep_first
from erario.operators.joins import null_safe_join
from erario.operators.staging import checkpoint, checkpoint_with_metrics
from erario.sources.folders import Location
from erario.sources.snapshots import write_once
from erario.sources.tables import (
    get_current_version,
    publish,
    read_parquet,
    write_parquet,
)
from erario.streaming.state import BUCKET, BucketedState

BatchSink = Callable[[DataFrame, int], object]
Transformation = Callable[[DataFrame], DataFrame]


def run_available_now(
    stream_df: DataFrame,
    checkpoint_dir: Location,
    sink: BatchSink,
    mode: str = "append",
) -> None:
    """Pass all data available since the last checkpoint to `sink`, then stop."""
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(sink)
        .trigger(availableNow=True)
    )
    writer.option("checkpointLocation", checkpoint_dir.path).start().awaitTermination()


def append_batch(batch_df: DataFrame, table: Location, batch_id: int) -> DataFrame:
    """Write a batch to an append-only table unless it already exists; return the stored batch."""
    return write_once(batch_df, table, f"batch={batch_id}")


def read_batches(table: Location, schema: StructType) -> DataFrame:
    """Read all batches appended to the table."""
    return (
        read_parquet(table, schema)
        if table.exists()
        else table.spark.createDataFrame([], schema)
    )


def deduplicate_batch(
    batch_df: DataFrame, key: str, existing_df: DataFrame | None
) -> DataFrame:
    """Return one row per `key` not already in `existing_df`, checkpointed for multiple writes.

    Spark's streaming `dropDuplicates` would shuffle all duplicates of a row to one task and keep
    every key in state indefinitely. This reads only the files overlapping the batch's key range.
    """
    deduped_df, key_range = checkpoint_with_metrics(
        keep_first(batch_df, [key], [key]), lowest=F.min(key), highest=F.max(key)
    )
    if existing_df is None:
        return deduped_df
    overlap_df = existing_df.filter(
        col(key).between(key_range["lowest"], key_range["highest"])
    )
    return checkpoint(
        deduped_df.join(overlap_df, key, "left_anti").select(*batch_df.columns)
    )


def read_state(table: Location, schema: StructType) -> DataFrame:
    """Read a table maintained by `upsert`; the result is empty before the first batch."""
    version_dir = get_current_version(table)
    return (
        read_parquet(version_dir, schema)
        if version_dir
        else table.spark.createDataFrame([], schema)
    )


def upsert(df: DataFrame, table: Location, keys: Sequence[str]) -> None:
    """Update or insert rows by `keys`. Rows hold totals, not increments, so a replay is safe."""
    if version_dir := get_current_version(table):
        df = checkpoint(df)
        unchanged_df = null_safe_join(
            read_parquet(version_dir, df.schema), df, keys, "left_anti"
        )
        df = unchanged_df.unionByName(df)
    publish(df, table)


def maintain_aggregate(
    agg_df: DataFrame, stream_dir: Location, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation into a table by `keys` and return its current rows."""
    table = stream_dir / "table"
    run_available_now(
        agg_df,
        stream_dir / "checkpoint",
        lambda df, _: upsert(df, table, keys),
        "update",
    )
    return read_state(table, agg_df.schema)


def maintain_summary(
    stream_df: DataFrame,
    stream_dir: Location,
    keys: Sequence[str],
    compact: Transformation,
    summarize: Transformation,
    period: str | None = None,
) -> DataFrame:
    """Incrementally update and return a summary by `keys` where late rows can supersede others.

    `compact` reduces rows to the history the summary needs, and must accept its own output. History
    and summary are bucketed by key, and a batch reads and rewrites only the affected buckets. If
    `period` names one of the keys, a late row rewrites a single bucket within its own period.
    """
    table = stream_dir / "state"
    empty_history_df = compact(stream_dir.spark.createDataFrame([], stream_df.schema))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        state = BucketedState.open(table)
        if batch_id <= state.last_batch:
            return
        bucket = state.bucket_of(keys, period)
        new_df, metrics = checkpoint_with_metrics(
            compact(batch_df), buckets=collect_set(bucket)
        )
        existing_df = state.read("history", empty_history_df.schema, metrics["buckets"])
        history_df = (
            compact(existing_df.unionByName(new_df)) if state.holders else new_df
        )
        with state.replacing(metrics["buckets"], batch_id) as version_dir:
            stored_df = write_parquet(
                history_df.withColumn(BUCKET, bucket), version_dir / "history", [BUCKET]
            )
            summary_df = summarize(stored_df.drop(BUCKET))
            write_parquet(
                summary_df.withColumn(BUCKET, bucket), version_dir / "summary", [BUCKET]
            )

    run_available_now(stream_df, stream_dir / "checkpoint", merge_batch)
    return BucketedState.open(table).read("summary", summarize(empty_history_df).schema)
