"""Test that bronze ingestion limits how many files are in memory. File contents are synthetic."""

from unittest import mock

from pyspark.sql.classic.dataframe import DataFrame as SessionFrame

from erario.plans.bronze.landing import bronze_snapshot_ingest
from tests.odd_rows import EDGE_CASE_TABLES
from tests.support import collect_sorted_rows, write_input

FILE_BYTES = 1024 * 1024


def test_ingest_limits_files_per_arrow_batch(spark, folder, tmp_path):
    ids = range(8 * spark.sparkContext.defaultParallelism)
    resource = EDGE_CASE_TABLES["resource_catalog"][0]
    download = {
        **EDGE_CASE_TABLES["source_downloads"][0],
        "contenido": bytes(FILE_BYTES),
    }
    resources = [
        {**resource, "resource_id": n, "archivo_salida": f"{n}.csv"} for n in ids
    ]
    downloads = [{**download, "download_id": n, "resource_id": n} for n in ids]
    write_input(tmp_path, "resource_catalog", resources)
    write_input(tmp_path, "source_downloads", downloads)
    map_in_arrow = SessionFrame.mapInArrow

    def map_with_batch_limit(df, func, schema):
        def check_batch_size(batch):
            if batch.num_rows > 3:
                raise MemoryError(f"{batch.num_rows} files at once")
            return batch

        return map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    with mock.patch.object(SessionFrame, "mapInArrow", map_with_batch_limit):
        manifest_df = bronze_snapshot_ingest(spark, str(tmp_path), folder.path)
    assert collect_sorted_rows(manifest_df, "download_id", "tamanio_bytes") == [
        (n, FILE_BYTES) for n in ids
    ]
