"""NumPy and Arrow helpers for code that runs inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")

# Approximate amount of text that a task processes per batch.
MAX_BATCH_BYTES = 4 << 20

_ROWS_PER_BATCH = 512
_ROW_BYTES = 512


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Must be called on the driver."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def chunked(
    items: Iterable[Item], limit: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, yielding each once its size is at least `limit`."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item) + 1
        if chunk_size >= limit:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def iter_column_rows(*columns: pa.Array) -> Iterator[tuple]:
    """Yield rows from Arrow columns as Python tuples, converting them in small batches."""
    for offset in range(0, len(columns[0]), _ROWS_PER_BATCH):
        slices = (
            column.slice(offset, _ROWS_PER_BATCH).to_pylist() for column in columns
        )
        yield from zip(*slices, strict=True)


def rows_in(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield rows from record batches as Python tuples."""
    for batch in batches:
        yield from iter_column_rows(*batch.columns)


def to_record_batch(rows: Sequence[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from a non-empty sequence of rows."""
    return pa.record_batch(list(map(list, zip(*rows, strict=True))), schema)


def map_records(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[Sequence]],
    schema_ddl: str,
) -> DataFrame:
    """Stream each partition's rows through `func`. Suits large rows such as file records or blocks.

    Output is emitted in batches of a few megabytes, estimated from the size of the last column.
    """
    output_schema = arrow_schema(schema_ddl)

    def estimate_row_bytes(row: Sequence) -> int:
        return _ROW_BYTES + (len(row[-1]) if isinstance(row[-1], bytes) else 0)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunked(
            func(rows_in(batches)), MAX_BATCH_BYTES, estimate_row_bytes
        ):
            yield to_record_batch(chunk, output_schema)

    return df.mapInArrow(process_partition, schema_ddl)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    sizes = (
        lengths if isinstance(lengths, np.ndarray) else np.fromiter(lengths, np.int64)
    )
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def flag_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into a single array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def combine_hashes(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of uint64 values."""
    # The multipliers are the golden ratio constant and the SplitMix64 mixing constants.
    hashes = left * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(30)
    hashes += right
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(31)
    return hashes
