"""Tests for bronze ingestion: output files, idempotency and resumability."""

import json
from collections import Counter
from pathlib import Path

from erario.plans.bronze.landing import (
    MANIFESTS_DIR,
    bronze_integrity_check,
    bronze_snapshot_ingest,
)
from erario.plans.bronze.runs import bronze_run_summary
from erario.sources.tables import get_current_version
from tests.odd_rows import EDGE_CASE_TABLES, RUN_TIMESTAMPS
from tests.support import collect_sorted_rows, write_input

DOWNLOADS = EDGE_CASE_TABLES["source_downloads"]


def read_json_lines(folder):
    files = Path(folder.path).rglob("part-*.json")
    return [
        json.loads(line)
        for file in files
        for line in file.read_text("utf-8").splitlines()
    ]


def get_modification_times(folder, pattern):
    return {path: path.stat().st_mtime_ns for path in Path(folder.path).rglob(pattern)}


def test_ingest_preserves_file_bytes_and_writes_json_metadata(spark, odd_input, folder):
    manifest = bronze_snapshot_ingest(spark, str(odd_input), folder.path).collect()
    content_by_id = {
        download["download_id"]: download["contenido"] for download in DOWNLOADS
    }
    for row in manifest:
        file = Path(folder.path, row.archivo_bronze)
        assert (file.read_bytes() if file.exists() else None) == content_by_id[
            row.download_id
        ]

    metadata_dir = get_current_version(folder / MANIFESTS_DIR)
    resources = sorted(
        read_json_lines(metadata_dir / "resources"),
        key=lambda entry: entry["download_id"],
    )
    assert resources == [row.asDict() for row in sorted(manifest)]
    sources = read_json_lines(metadata_dir / "sources")
    assert sum(source["total_recursos"] for source in sources) == len(manifest)


def test_integrity_check_detects_tampering(spark, odd_input, folder):
    manifest_df = bronze_snapshot_ingest(spark, str(odd_input), folder.path)
    (altered,), (moved,), *_ = collect_sorted_rows(
        manifest_df.filter("tamanio_bytes > 0"), "archivo_bronze"
    )
    Path(folder.path, altered).write_bytes(b"")
    Path(folder.path, moved).rename(Path(folder.path, "stray file.csv"))
    extra_files = {
        "empty.csv": b"",
        "revenue/_late.csv": b"x",
        ".hidden": b"x",
        "_new/.a/b.csv": b"x",
    }
    for name, content in {
        **extra_files,
        f"revenue/.{'0' * 32}.part": b"a draft",
    }.items():
        Path(folder.path, name).parent.mkdir(parents=True, exist_ok=True)
        Path(folder.path, name).write_bytes(content)

    report_df = bronze_integrity_check(spark, str(odd_input), folder.path)
    issues = dict(
        collect_sorted_rows(
            report_df.filter("status <> 'intact'"), "archivo_bronze", "status"
        )
    )
    unlisted = dict.fromkeys([*extra_files, "stray file.csv"], "unlisted")
    assert issues == {altered: "altered", moved: "missing", **unlisted}


def test_ingest_tolerates_empty_category_and_unsafe_path_of_failed_download(
    spark, folder, tmp_path
):
    valid_row = EDGE_CASE_TABLES["resource_catalog"][0]
    catalog = [
        {**valid_row, "resource_id": n, "categoria": c}
        for n, c in enumerate(["", "../.."])
    ]
    downloads = [
        {
            "download_id": i,
            "resource_id": i,
            "fecha_descarga": RUN_TIMESTAMPS[0],
            "contenido": data,
        }
        for i, data in enumerate([b"x", None])
    ]
    write_input(tmp_path, "resource_catalog", catalog)
    write_input(tmp_path, "source_downloads", downloads)
    manifest_df = bronze_snapshot_ingest(spark, str(tmp_path), folder.path)
    assert collect_sorted_rows(manifest_df, "download_id", "estado") == [
        (0, "ok"),
        (1, "error"),
    ]
    report_df = bronze_integrity_check(spark, str(tmp_path), folder.path)
    assert collect_sorted_rows(report_df, "archivo_bronze", "status") == [
        ("revenue/fecha_descarga=2026-09-01_071500//2022 año.csv", "intact")
    ]


def test_run_summary_logs_sources_and_resources_per_run(spark, odd_input, folder):
    bronze_run_summary(spark, str(odd_input), folder.path)
    logs_dir = get_current_version(folder / "_logs")
    runs = [name for name in logs_dir.children() if name.startswith("descarga=")]
    assert len(runs) == len(RUN_TIMESTAMPS)
    for run in runs:
        sources = [record["fuente"] for record in read_json_lines(logs_dir / run)]
        assert len(sources) == len(EDGE_CASE_TABLES["resource_catalog"])
        counts = Counter(source["nombre_fuente"] for source in sources)
        assert counts == {
            source["nombre_fuente"]: source["total_recursos"] for source in sources
        }
        resources = [source["recurso"] for source in sources]
        statuses = {
            (entry["estado"], entry["checksum_sha256"] is None) for entry in resources
        }
        assert statuses == {("ok", False), ("error", True)}
