"""Tests for table publishing, write-once snapshots, input schemas and the database sink."""

import hashlib
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from erario.sources import snapshots, tables
from erario.sources.inputs import SchemaError, check_schema
from tests.support import create_df, collect_sorted_rows


def test_publish_can_replace_its_own_source_table(spark, folder):
    original_df = tables.publish(spark.range(2), folder)
    tables.publish(original_df.selectExpr("id + 10 AS id"), folder)
    assert collect_sorted_rows(tables.read_published(folder)) == [(10,), (11,)]
    assert collect_sorted_rows(original_df) == [(0,), (1,)]


def test_interrupted_publish_preserves_previous_version(spark, folder):
    with pytest.raises(FileNotFoundError):
        tables.read_published(folder)
    tables.publish(spark.range(1), folder)
    with pytest.raises(InterruptedError), tables.next_version(folder) as version_dir:
        tables.write_parquet(spark.range(5), version_dir)
        raise InterruptedError
    assert collect_sorted_rows(tables.read_published(folder)) == [(0,)]
    assert not tables.is_latest_version_published(folder)
    tables.publish(spark.range(2), folder)
    assert tables.read_published(folder).count() == 2
    assert tables.is_latest_version_published(folder)


@pytest.mark.parametrize("rows", [[("01", 1), (None, 2)], []])
def test_partitioned_table_preserves_types_and_column_order(spark, folder, rows):
    df = create_df(spark, "code string, v int", rows)
    tables.publish(df, folder, partition_by=["code"])
    published_df = tables.read_published(folder)
    assert (published_df.dtypes, collect_sorted_rows(published_df)) == (
        df.dtypes,
        collect_sorted_rows(df),
    )


def test_completed_snapshot_is_immutable(spark, folder):
    def land_rows(rows):
        df = create_df(spark, "v int, run string, kind string", rows)
        return collect_sorted_rows(
            snapshots.land_snapshots(df, folder, "run", ["kind"])
        )

    assert land_rows([(1, "01", "a=b"), (1, "01", "a=b")]) == [(1, "01", "a=b")] * 2
    assert land_rows([(9, "01", "x"), (2, "02", "x")]) == [(1, "01", "a=b")] * 2 + [
        (2, "02", "x")
    ]


def test_landed_file_is_never_overwritten(spark, folder):
    def land_content(content):
        files_df = create_df(
            spark, "path string, bytes binary", [("a b/año.csv", content), ("no", None)]
        )
        return collect_sorted_rows(
            snapshots.land_files(files_df, folder, "path", "bytes")
        )

    expected = [
        ("a b/año.csv", 2, hashlib.sha256(b"\xff\x00").hexdigest()),
        ("no", None, None),
    ]
    assert land_content(b"\xff\x00") == expected
    assert land_content(b"other") == expected
    assert [path.read_bytes() for path in Path(folder.path).rglob("*.*")] == [
        b"\xff\x00"
    ]


@pytest.mark.parametrize("path", ["../up.csv", "/absolute.csv", "a/../../up.csv"])
def test_land_files_rejects_path_traversal(spark, folder, tmp_path, path):
    files_df = create_df(spark, "path string, bytes binary", [(path, b"x")])
    with pytest.raises(PySparkException, match="not a plain relative path"):
        snapshots.land_files(files_df, folder, "path", "bytes").collect()
    assert not list(tmp_path.rglob("*.csv"))


def test_schema_drift_raises_error_listing_all_mismatches(spark):
    df = create_df(spark, "A int, b string, extra int", [])
    assert check_schema(df, {"a": "int"}, "t") is df
    with pytest.raises(SchemaError, match="b should be int but is string; c .* absent"):
        check_schema(df, {"a": "int", "b": "int", "c": "int"}, "t")
