"""Versioned Parquet tables with atomic overwrites."""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from erario.functions.columns import quoted
from erario.session import OPEN_FILES_SETTING, with_defaults
from erario.sources.folders import Location

_SCHEMA_FILE = "_SCHEMA.json"
_PUBLISHED_FILE = "_PUBLISHED"
_VERSION = re.compile(r"v[0-9]{8}")


def write_parquet(
    df: DataFrame,
    folder: Location,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
) -> DataFrame:
    """Write `df` as Parquet to a new directory and return the stored rows.

    Rebalancing writes a small partition as one file and spreads a large one over many tasks. Tables
    with a few large partitions can skip that shuffle: each task then writes one file per partition.
    """
    if partition_by:
        if not rebalance:
            # Leave this set: a write in another thread may have been planned with it.
            with_defaults(df.sparkSession, [OPEN_FILES_SETTING])
        output_df = df.hint("rebalance", *partition_by) if rebalance else df
        output_df.write.partitionBy(*partition_by).parquet(folder.path)
        # Save the schema: partition paths are untyped, and an empty partitioned table has no files.
        (folder / _SCHEMA_FILE).write_text(df.schema.json())
    else:
        df.write.parquet(folder.path)
    return read_parquet(folder, df.schema)


def read_parquet(folder: Location, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file or directory, preserving the original column order and types."""
    if schema is None and (folder / _SCHEMA_FILE).exists():
        schema = StructType.fromJson(json.loads((folder / _SCHEMA_FILE).read_text()))
    if schema is None:
        return folder.spark.read.parquet(folder.path)
    df = folder.spark.read.schema(schema).parquet(folder.path)
    if df.columns == schema.names:
        return df
    return df.selectExpr(*map(quoted, schema.names))


def write_json(
    df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
) -> None:
    """Write UTF-8 JSON Lines to a new directory, keeping null fields."""
    df.write.partitionBy(*partition_by).json(
        folder.path, encoding="UTF-8", ignoreNullFields=False
    )


def _list_versions(table: Location) -> list[str]:
    return [name for name in table.children() if _VERSION.fullmatch(name)]


def get_current_version(table: Location) -> Location | None:
    """Return the directory of the table's latest published version, if any."""
    for name in reversed(_list_versions(table)):
        if (table / name / _PUBLISHED_FILE).exists():
            return table / name
    return None


def is_latest_version_published(table: Location) -> bool:
    """Return whether the most recent attempt to overwrite the table was published."""
    return any(
        (table / name / _PUBLISHED_FILE).exists() for name in _list_versions(table)[-1:]
    )


@contextmanager
def next_version(table: Location) -> Iterator[Location]:
    """Yield a new version directory and publish it if the block exits without an error.

    Readers see the previous version until then, even if the write is interrupted. Old versions are
    never deleted, so in-flight reads are safe and a table can be rebuilt from its own data.
    """
    last_version = max((int(name[1:]) for name in _list_versions(table)), default=0)
    version_dir = table / f"v{last_version + 1:08d}"
    yield version_dir
    (version_dir / _PUBLISHED_FILE).write_text("")


def publish(
    df: DataFrame,
    table: Location,
    partition_by: Sequence[str] = (),
    rebalance: bool = True,
) -> DataFrame:
    """Atomically overwrite the table with `df` and return the stored rows."""
    with next_version(table) as version_dir:
        return write_parquet(df, version_dir, partition_by, rebalance)


def read_published(table: Location) -> DataFrame:
    """Read the table's latest published version."""
    version_dir = get_current_version(table)
    if version_dir is None:
        raise FileNotFoundError(f"nothing has been published at {table.path}")
    return read_parquet(version_dir)
