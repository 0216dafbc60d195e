"""Bronze ingestion of downloaded files and delivered rows, with no fetching, decoding or cleaning."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from erario.functions.dates import format_path_timestamp
from erario.functions.numbers import money_sum
from erario.operators.groups import sum_or_zero
from erario.operators.staging import checkpoint, prepare_lookup, ensure_parallelism
from erario.operators.wide import null_cells
from erario.plans.datasets import (
    AMOUNTS,
    COLLECTED,
    read_catalogue,
    read_downloads,
    read_reissues,
)
from erario.session import run_concurrently, session_setting
from erario.sources.folders import Location, resolve_output_root
from erario.sources.snapshots import (
    add_file_metadata,
    land_files,
    land_snapshots,
    list_files,
    normalize_path,
)
from erario.sources.tables import (
    get_current_version,
    next_version,
    read_parquet,
    write_json,
    write_parquet,
)

OK, ERROR = "ok", "error"

# The leading underscore makes readers skip this directory when scanning the landed files.
MANIFESTS_DIR = "_manifests"

# Approximate size of the Arrow batches sent to Python, regardless of how many files a task writes.
LANDING_BATCH_BYTES = 2 * 1024 * 1024
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

MANIFEST_COLUMNS = (
    "download_id",
    "resource_id",
    "snapshot_id",
    "nombre_fuente",
    "nombre_recurso",
    "categoria",
    "tipo_recurso",
    "formato",
    "anio",
    "url",
    "archivo_bronze",
    "estado",
    "codigo_http",
    "mensaje",
    "tamanio_bytes",
    "checksum_sha256",
)


def _snapshot_id(timestamp: Column) -> Column:
    return concat(lit("fecha_descarga="), timestamp)


def read_manifest(bronze_root: Location) -> DataFrame | None:
    """Read the current manifest under `bronze_root`, or return None if there is none."""
    version_dir = get_current_version(bronze_root / MANIFESTS_DIR)
    return read_parquet(version_dir / "manifest") if version_dir else None


def _publish_metadata(landed_df: DataFrame, bronze_root: Location) -> None:
    """Upsert into the manifest and publish it as Parquet, plus JSON by resource and by source."""
    manifest_df = landed_df
    if (existing_df := read_manifest(bronze_root)) is not None:
        manifest_df = landed_df.unionByName(
            existing_df.join(landed_df, "archivo_bronze", "left_anti")
        )
    source_stats_df = manifest_df.groupBy("nombre_fuente", "snapshot_id").agg(
        count("*").alias("total_recursos"),
        count("checksum_sha256").alias("recursos_ok"),
        count_if(col("estado") == ERROR).alias("recursos_error"),
        F.sum("tamanio_bytes").alias("tamanio_bytes"),
    )
    with next_version(bronze_root / MANIFESTS_DIR) as version_dir:
        run_concurrently(
            bronze_root.spark,
            lambda: write_parquet(manifest_df, version_dir / "manifest"),
            lambda: write_json(manifest_df, version_dir / "resources"),
            lambda: write_json(source_stats_df, version_dir / "sources"),
        )


def ingest_downloads(
    catalogue_df: DataFrame, downloads_df: DataFrame, bronze_root: Location
) -> DataFrame:
    """Write catalogued downloads to `<source>/<snapshot>/<category>/<file>`; return their manifest.

    Existing files are never overwritten, so a rerun completes a partial snapshot without changing
    any other. A failed download gets a manifest row but no file.
    """
    path = concat_ws("/", "nombre_fuente", "snapshot_id", "categoria", "archivo_salida")
    files_df = (
        ensure_parallelism(downloads_df)
        .join(prepare_lookup(catalogue_df), "resource_id")
        .withColumn(
            "snapshot_id", _snapshot_id(format_path_timestamp("fecha_descarga"))
        )
        .withColumn("archivo_bronze", path)
        .withColumn("stored_at", normalize_path("archivo_bronze"))
        .drop("fecha_descarga")
    )
    manifest_df = (
        land_files(files_df, bronze_root, "stored_at", "contenido")
        .withColumn("estado", when(col("sha256").isNull(), ERROR).otherwise(OK))
        .withColumnsRenamed({"size": "tamanio_bytes", "sha256": "checksum_sha256"})
        .select(*MANIFEST_COLUMNS)
    )
    with session_setting(bronze_root.spark, _BATCH_SETTING, str(LANDING_BATCH_BYTES)):
        landed_df = checkpoint(manifest_df)
    _publish_metadata(landed_df, bronze_root)
    return landed_df


def check_integrity(manifest_df: DataFrame, bronze_root: Location) -> DataFrame:
    """Recompute checksums and mark each file as `intact`, `altered`, `missing` or `unlisted`."""
    expected_df = manifest_df.filter(col("estado") == OK).select(
        "archivo_bronze",
        "checksum_sha256",
        normalize_path("archivo_bronze").alias("path"),
    )
    paths_df = expected_df.join(
        list_files(bronze_root, "path", skipped=[MANIFESTS_DIR]), "path", "full"
    )
    # Rows are tiny but each triggers a full file read, so stop Spark from coalescing partitions.
    repartitioned_df = paths_df.repartition(
        bronze_root.spark.sparkContext.defaultParallelism, "path"
    )
    file_metadata_df = add_file_metadata(repartitioned_df, bronze_root, "path").select(
        coalesce("archivo_bronze", "path").alias("archivo_bronze"),
        "checksum_sha256",
        col("size").alias("stored_bytes"),
        col("sha256").alias("stored_sha256"),
    )
    status = (
        when(col("stored_bytes").isNull(), "missing")
        .when(col("checksum_sha256").isNull(), "unlisted")
        .when(col("checksum_sha256") == col("stored_sha256"), "intact")
        .otherwise("altered")
    )
    return file_metadata_df.withColumn("status", status)


def bronze_snapshot_ingest(
    spark: SparkSession, input_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest all downloaded files into the bronze `root`, with checksums and a manifest."""
    catalogue_df = read_catalogue(spark, input_dir)
    downloads_df = read_downloads(spark, input_dir)
    return ingest_downloads(
        catalogue_df, downloads_df, resolve_output_root(spark, root)
    )


def bronze_integrity_check(
    spark: SparkSession, input_dir: str, root: str | None = None
) -> DataFrame:
    """Verify files under the bronze `root` against its manifest, ingesting first if it has none."""
    bronze_root = resolve_output_root(spark, root)
    manifest_df = read_manifest(bronze_root)
    if manifest_df is None:
        manifest_df = bronze_snapshot_ingest(spark, input_dir, bronze_root.path)
    return check_integrity(manifest_df, bronze_root)


def bronze_row_snapshots(
    spark: SparkSession, input_dir: str, root: str | None = None
) -> DataFrame:
    """Write revenue reissues partitioned by download time and year, and summarize each partition."""
    year_label = concat(lit("anio="), col("ano_doc").cast("string"))
    category = coalesce(year_label, lit("sin_anio"))
    reissues_df = read_reissues(spark, input_dir).withColumns(
        {"descarga": format_path_timestamp("fecha_descarga"), "categoria": category}
    )
    table_dir = resolve_output_root(spark, root) / "bronze" / "tables" / "reissues"
    return (
        land_snapshots(reissues_df, table_dir, "descarga", ["categoria"])
        .groupBy(_snapshot_id(col("descarga")).alias("snapshot_id"), "categoria")
        .agg(
            count("*").alias("row_count"),
            count_distinct("reissue_no").alias("deliveries"),
            sum_or_zero(null_cells(AMOUNTS)).alias("null_amounts"),
            money_sum(COLLECTED).alias("total_recaudado"),
        )
    )
