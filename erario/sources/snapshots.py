"""Write-once storage for raw files and raw rows.

Data is written to a hidden temporary path and then renamed, so anything at its final path is
complete and immutable. This requires a file system with atomic renames, as Spark's own
streaming checkpoints do.
"""

import hashlib
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnull,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from erario.functions.columns import any_of
from erario.operators.frames import union_all, values_table
from erario.operators.staging import checkpoint
from erario.sources.folders import Location
from erario.sources.tables import read_parquet, write_parquet

# A file's size and SHA-256; both are null if the file does not exist.
FileMetadata = tuple[int | None, str | None]

# Matches a path that is absolute, has a `.` or `..` segment, or has no file name.
_UNSAFE_PATH_PATTERN = r"\A/|(\A|/)(\.{1,2}(/|\z)|\z)"
_TEMP_FILE_PATTERN = r"(\A|/)\.[0-9a-f]{32}\.part\z"
_READ_CHUNK_BYTES = 8 * 1024 * 1024


def land_files(
    files_df: DataFrame, root: Location, path_col: str, content_col: str
) -> DataFrame:
    """Write each row's bytes to its relative path on the executors, skipping existing files.

    Replaces `content_col` with the `size` and `sha256` of the stored file; both are null if the
    content is null. Files are written lazily, when the result is computed. The write is
    idempotent, so a task retry or recomputation does not modify them.
    """
    return _map_files(files_df, root, path_col, _land_file, [content_col])


def add_file_metadata(files_df: DataFrame, root: Location, path_col: str) -> DataFrame:
    """Add the `size` and `sha256` of the file at each relative path, or nulls if it is missing.

    Files are hashed as streams, so unlike Spark's binary file source there is no size limit.
    """
    return _map_files(files_df, root, path_col, _get_file_metadata, [])


def list_files(
    root: Location, path_col: str, skipped: Collection[str] = ()
) -> DataFrame:
    """Return the relative path of every file under `root`, including empty and hidden files.

    Directories are listed on the executors, one level at a time. Only the `skipped` directories
    and the temporary files created by `land_files` are excluded.
    """
    root_uri = quote(root.uri(), safe=":/@")
    num_tasks = root.spark.sparkContext.defaultParallelism
    schema = pa.schema({"path": pa.string(), "is_file": pa.bool_()})

    def list_dirs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = fs.FileSystem.from_uri(root_uri)
        for folder in (name for batch in batches for name in batch["path"].to_pylist()):
            infos = storage.get_file_info(
                fs.FileSelector(f"{base}/{folder}", allow_not_found=True)
            )
            paths = [posixpath.join(folder, info.base_name) for info in infos]
            yield pa.record_batch([paths, [info.is_file for info in infos]], schema)

    dirs_df = values_table(root.spark, "path", [""])
    levels = []
    while not levels or not dirs_df.isEmpty():
        entries_df = dirs_df.repartition(num_tasks).mapInArrow(
            list_dirs, from_arrow_schema(schema)
        )
        levels.append(checkpoint(entries_df))
        dirs_df = (
            levels[-1]
            .where(~col("is_file") & ~col("path").isin(*skipped))
            .select("path")
        )
    files_df = union_all(levels).where(
        col("is_file") & ~col("path").rlike(_TEMP_FILE_PATTERN)
    )
    return files_df.select(col("path").alias(path_col))


def normalize_path(path_col: str) -> Column:
    """Remove empty segments from a relative path, as the file system does."""
    return regexp_replace(path_col, r"(?<![^/])/", "")


def _map_files(
    files_df: DataFrame,
    root: Location,
    path_col: str,
    file_fn: Callable[..., FileMetadata],
    input_cols: Sequence[str],
) -> DataFrame:
    """Apply `file_fn` to each row's file and `input_cols`; replace those columns with its result."""
    root_uri = quote(root.uri(), safe=":/@")

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = fs.FileSystem.from_uri(root_uri)
        for batch in batches:
            arrow_rows = zip(
                *(batch[name] for name in (path_col, *input_cols)), strict=True
            )
            rows = ([scalar.as_py() for scalar in row] for row in arrow_rows)
            metadata = [
                file_fn(storage, f"{base}/{path}", *values) for path, *values in rows
            ]
            yield (
                batch.drop_columns(list(input_cols))
                .append_column(
                    "size", pa.array([size for size, _ in metadata], pa.int64())
                )
                .append_column(
                    "sha256", pa.array([digest for _, digest in metadata], pa.string())
                )
            )

    path_error = raise_error(concat(lit("not a plain relative path: "), path_col))
    is_unsafe = col(path_col).rlike(_UNSAFE_PATH_PATTERN) & ~any_of(
        map(isnull, input_cols)
    )
    safe_path = when(is_unsafe, path_error).otherwise(col(path_col))
    safe_df = files_df.withColumn(path_col, safe_path)
    new_fields = [StructField("size", LongType()), StructField("sha256", StringType())]
    return safe_df.mapInArrow(
        process_batches, StructType([*safe_df.drop(*input_cols).schema, *new_fields])
    )


def _land_file(storage: fs.FileSystem, target: str, data: bytes | None) -> FileMetadata:
    if data is None:
        return None, None
    if storage.get_file_info(target).is_file:
        return _get_file_metadata(storage, target)
    parent_dir = posixpath.dirname(target)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.part"
    storage.create_dir(parent_dir)
    with storage.open_output_stream(temp_path, compression=None) as stream:
        stream.write(data)
    storage.move(temp_path, target)
    return len(data), hashlib.sha256(data).hexdigest()


def _get_file_metadata(storage: fs.FileSystem, target: str) -> FileMetadata:
    file_info = storage.get_file_info(target)
    if not file_info.is_file:
        return None, None
    checksum = hashlib.sha256()
    with storage.open_input_stream(target, compression=None) as stream:
        while chunk := stream.read(min(file_info.size, _READ_CHUNK_BYTES)):
            checksum.update(chunk)
    return file_info.size, checksum.hexdigest()


def _new_staging_dir(root: Location) -> Location:
    return root / "_drafts" / uuid.uuid4().hex


def land_snapshots(
    df: DataFrame, root: Location, snapshot_col: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write each new snapshot to its own partition and return all rows under `root`.

    `snapshot_col` must be a string column whose values are safe as directory names. Existing
    snapshots are skipped, so rerunning after an interruption writes only the unfinished ones.
    """
    prefix = f"{snapshot_col}="
    existing = [
        name.removeprefix(prefix) for name in root.children() if name.startswith(prefix)
    ]
    staging_dir = _new_staging_dir(root)
    write_parquet(
        df.where(~col(snapshot_col).isin(existing)),
        staging_dir,
        [snapshot_col, *partition_by],
    )
    for name in staging_dir.children():
        if name.startswith(prefix):
            (staging_dir / name).move_to(root / name)
    return read_parquet(root, df.schema)


def write_once(df: DataFrame, root: Location, name: str) -> DataFrame:
    """Write `df` to `root / name` unless it already exists, and return the stored rows."""
    if not (root / name).exists():
        staging_dir = _new_staging_dir(root)
        df.write.parquet(staging_dir.path)
        staging_dir.move_to(root / name)
    return read_parquet(root / name, df.schema)
