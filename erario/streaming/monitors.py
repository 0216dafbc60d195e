"""Streaming monitors for daily survey data quality and source file changes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, last, lit, max_by, when

from erario.functions.dates import parse_timestamp
from erario.operators.checks import check_not_negative, check_positive, check_required
from erario.plans.bronze.runs import RUN_COLUMN, compute_checksums
from erario.plans.datasets import ANSWERS, PENDING, RESOLUTION_FLAG
from erario.sources.folders import resolve_output_root
from erario.sources.inputs import stream_input
from erario.streaming.sinks import maintain_aggregate, maintain_summary


def compute_daily_quality(answers_df: DataFrame) -> DataFrame:
    """Count answers and quality issues by filing day; unparseable dates are grouped under null."""
    key_cols = ("sec_ejec", "pregunta_id")
    return (
        answers_df.withColumn("created", parse_timestamp("usuario_creacion_fecha"))
        .groupBy(col("created").cast("date").alias("filing_day"))
        .agg(
            count("*").alias("answers"),
            count_if(col(RESOLUTION_FLAG) == PENDING).alias("pending"),
            count_if(check_required(*key_cols) | check_positive(*key_cols)).alias(
                "bad_keys"
            ),
            count_if(check_not_negative(*ANSWERS)).alias("negative_answers"),
            F.max("created").alias("last_created"),
        )
    )


def stream_survey_daily_quality(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update a table of daily data quality metrics as survey answers arrive."""
    stream_dir = resolve_output_root(spark, root) / "streams" / "daily_quality"
    daily_df = compute_daily_quality(
        stream_input(spark, input_dir, "survey_answers", files_per_batch)
    )
    return maintain_aggregate(daily_df, stream_dir, ["filing_day"])


def _aggregate_by_run(attempts: DataFrame) -> DataFrame:
    """Aggregate to one row per resource and run, bounding each history by the number of runs."""
    return attempts.groupBy("resource_id", RUN_COLUMN).agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        F.max("checksum_sha256").alias("checksum_sha256"),
    )


def resource_states(attempts: DataFrame) -> DataFrame:
    """Return each resource's attempts, versions and latest checksum, using run (not arrival) order."""
    checksum = col("checksum_sha256")
    resource_window = Window.partitionBy("resource_id").orderBy(RUN_COLUMN)
    preceding_runs = resource_window.rowsBetween(Window.unboundedPreceding, -1)
    previous_checksum = last(checksum, ignorenulls=True).over(preceding_runs)
    has_changed = checksum.isNotNull() & ~checksum.eqNullSafe(previous_checksum)
    changed_at = when(col("changed"), col(RUN_COLUMN))
    return (
        _aggregate_by_run(attempts)
        .withColumn("changed", has_changed)
        .groupBy("resource_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            F.sum("failures").alias("failures"),
            count(changed_at).alias("versions"),
            max_by(checksum, changed_at).alias("checksum_sha256"),
            F.max(changed_at).alias("last_changed"),
            max_by(checksum.isNull(), RUN_COLUMN).alias("failing"),
        )
    )


def stream_download_changes(
    spark: SparkSession,
    input_dir: str,
    root: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each source file's checksum, version count and failure status."""
    downloads_df = stream_input(spark, input_dir, "source_downloads", files_per_batch)
    attempts_df = compute_checksums(downloads_df).withColumns(
        {"attempts": lit(1), "failures": col("tamanio_bytes").isNull().cast("int")}
    )
    stream_dir = resolve_output_root(spark, root) / "streams" / "download_changes"
    return maintain_summary(
        attempts_df, stream_dir, ["resource_id"], _aggregate_by_run, resource_states
    )
