"""Bronze download run reports: run summaries, snapshot diffs and duplicate file detection.

Files are hashed in the scan stage, so their contents are never shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    octet_length,
    posexplode,
    sha2,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from erario.functions.dates import format_path_timestamp
from erario.operators.groups import keep_latest, sum_or_zero
from erario.operators.joins import lookup_join
from erario.operators.staging import checkpoint, prepare_lookup
from erario.plans.bronze.landing import ERROR, OK
from erario.plans.datasets import read_catalogue, read_downloads
from erario.sources.folders import resolve_output_root
from erario.sources.tables import next_version, write_json

RUN_COLUMN = "fecha_descarga"


def compute_checksums(downloads: DataFrame) -> DataFrame:
    """Replace each download's content with its size and checksum (both null if it failed)."""
    return downloads.select(
        "download_id",
        "resource_id",
        RUN_COLUMN,
        octet_length("contenido").cast("bigint").alias("tamanio_bytes"),
        sha2("contenido", 256).alias("checksum_sha256"),
    )


def _aggregate_run_times(checksums: DataFrame) -> DataFrame:
    """Return a single row with a sorted `runs` array of the distinct run timestamps."""
    return (
        checksums.select(RUN_COLUMN)
        .distinct()
        .agg(sort_array(collect_list(RUN_COLUMN)).alias("runs"))
    )


def _get_files_per_run(checksums: DataFrame) -> DataFrame:
    """Return the latest successful download for each run and resource."""
    successful = checksums.dropna(subset="checksum_sha256")
    latest = keep_latest(successful, [RUN_COLUMN, "resource_id"], ["download_id"])
    return latest.select(RUN_COLUMN, "resource_id", "tamanio_bytes", "checksum_sha256")


def expected_resources(catalogue: DataFrame, checksums: DataFrame) -> DataFrame:
    """Return one row per run and catalogue resource, with its size and checksum if downloaded."""
    expected = catalogue.select(
        "resource_id",
        "nombre_fuente",
        "nombre_recurso",
        _aggregate_run_times(checksums).scalar().alias(RUN_COLUMN),
    ).withColumn(RUN_COLUMN, explode(RUN_COLUMN))
    return expected.join(
        _get_files_per_run(checksums), [RUN_COLUMN, "resource_id"], "left"
    )


def build_run_log(resources: DataFrame, totals: DataFrame) -> DataFrame:
    """Build one log record per run and resource, nested in a struct with its source's totals.

    Resources are not collected into arrays, so the record shape is independent of catalogue size.
    """
    status = when(col("checksum_sha256").isNull(), ERROR).otherwise(OK).alias("estado")
    resource_struct = struct(
        "resource_id", "nombre_recurso", status, "tamanio_bytes", "checksum_sha256"
    )
    source_columns = (
        "nombre_fuente",
        "total_recursos",
        "recursos_ok",
        "recursos_error",
    )
    source_struct = struct(*source_columns, resource_struct.alias("recurso"))
    source_totals = totals.select(RUN_COLUMN, *source_columns)
    joined = lookup_join(
        resources, source_totals, [RUN_COLUMN, "nombre_fuente"], validate=False
    )
    return joined.select(RUN_COLUMN, source_struct.alias("fuente"))


def bronze_run_summary(
    spark: SparkSession, input_dir: str, root: str | None = None
) -> DataFrame:
    """Count downloaded and failed resources per run and source, and write a nested JSON log."""
    catalogue = read_catalogue(spark, input_dir)
    checksums = checkpoint(compute_checksums(read_downloads(spark, input_dir)))
    resources = checkpoint(expected_resources(catalogue, checksums))
    is_failed = col("checksum_sha256").isNull()
    failed_id = when(is_failed, col("resource_id"))
    totals = resources.groupBy(RUN_COLUMN, "nombre_fuente").agg(
        count("*").alias("total_recursos"),
        count_if(~is_failed).alias("recursos_ok"),
        count_if(is_failed).alias("recursos_error"),
        sum_or_zero("tamanio_bytes").alias("tamanio_bytes"),
        sort_array(collect_list(failed_id)).alias("failed_resource_ids"),
    )
    run_log = build_run_log(resources, totals)
    with next_version(resolve_output_root(spark, root) / "_logs") as log_dir:
        write_json(
            run_log.withColumn("descarga", format_path_timestamp(RUN_COLUMN)),
            log_dir,
            ["descarga"],
        )
    return totals


def bronze_snapshot_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each file as added, removed, changed or unchanged between consecutive runs."""
    checksums = checkpoint(compute_checksums(read_downloads(spark, input_dir)))
    run_pairs = prepare_lookup(
        _aggregate_run_times(checksums)
        .select("runs", posexplode("runs").alias("index", RUN_COLUMN))
        .select(RUN_COLUMN, get("runs", col("index") - 1).alias("previous_descarga"))
        .dropna()
    )
    snapshots = _get_files_per_run(checksums)
    old_files = snapshots.toDF(
        "previous_descarga", "resource_id", "old_bytes", "old_checksum"
    )
    new_files = snapshots.toDF(RUN_COLUMN, "resource_id", "new_bytes", "new_checksum")
    join_keys = [RUN_COLUMN, "resource_id", "previous_descarga"]
    status = (
        when(col("old_checksum").isNull(), "added")
        .when(col("new_checksum").isNull(), "removed")
        .when(col("old_checksum") == col("new_checksum"), "unchanged")
        .otherwise("changed")
    )
    return (
        old_files.join(run_pairs, "previous_descarga")
        .join(new_files.join(run_pairs, RUN_COLUMN), join_keys, "full")
        .select(
            *join_keys,
            status.alias("status"),
            "old_checksum",
            "new_checksum",
            (zeroifnull("new_bytes") - zeroifnull("old_bytes")).alias("bytes_change"),
        )
    )


def bronze_duplicate_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find duplicate files by checksum across resources and runs, and report redundant bytes."""
    files = compute_checksums(
        read_downloads(spark, input_dir).dropna(subset="contenido")
    )
    return (
        files.groupBy("checksum_sha256", "tamanio_bytes")
        .agg(
            count("*").alias("copies"),
            count_distinct("resource_id").alias("resources"),
            count_distinct(RUN_COLUMN).alias("runs"),
            F.min(struct(RUN_COLUMN, "download_id"))["download_id"].alias(
                "first_download_id"
            ),
        )
        .filter(col("copies") > 1)
        .withColumn("redundant_bytes", col("tamanio_bytes") * (col("copies") - 1))
    )
