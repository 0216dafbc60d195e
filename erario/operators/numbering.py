"""Ordered row numbering without moving all rows to a single partition."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftleft,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from erario.functions.columns import ColumnOrName, quoted
from erario.operators.joins import lookup_join
from erario.operators.staging import fits_broadcast, stage
from erario.session import get_shuffle_partitions

# Use several id ranges per shuffle partition so that hash partitioning distributes them evenly.
_RANGES_PER_PARTITION = 8
_SAMPLES_PER_RANGE = 4

# Bits reserved for the line number; enough for any file that fits in a single row.
_LINE_BITS = 32


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Add consecutive bigint row numbers from `start`. `order_by` must define a total order."""
    sorted_df = df.orderBy(*order_by).withColumn("_range", spark_partition_id())
    return add_row_numbers_by_block(sorted_df, ["_range"], output_col, start).drop(
        "_range"
    )


def add_row_numbers_by_block(
    df: DataFrame, block_cols: Sequence[str], output_col: str, start: int = 1
) -> DataFrame:
    """Number rows that are already in ordered blocks, like `add_row_numbers` without the shuffle.

    Each block must be a contiguous run of rows in one partition, such as a sorted range or a file
    split. Only block sizes are collected to the driver. Rows are first staged with their position,
    so a task retry cannot renumber them.
    """
    staged_df = stage(df.withColumn("_place", monotonically_increasing_id()))
    return _apply_block_offsets(staged_df, block_cols, output_col, start)


def add_row_numbers_by_file(
    df: DataFrame, output_col: str, start: int = 1
) -> DataFrame:
    """Number all rows of a Parquet table by file and row index, without a shuffle or a copy.

    Only per-file row counts are collected to the driver. The table must be unfiltered.
    """
    position_cols = {
        "_file": col("_metadata.file_path"),
        "_place": col("_metadata.row_index"),
    }
    return _apply_block_offsets(
        df.withColumns(position_cols), ["_file"], output_col, start
    ).drop("_file")


def _apply_block_offsets(
    df: DataFrame, block_cols: Sequence[str], output_col: str, start: int
) -> DataFrame:
    """Replace the per-block position `_place` with a global row number."""
    stats_df = df.groupBy(*block_cols).agg(
        count("*").alias("rows"),
        F.min("_place").alias("first"),
        F.max("_place").alias("last"),
    )
    block_stats = stats_df.toArrow().sort_by(
        [(column, "ascending") for column in block_cols]
    )
    sizes, first, last = (
        block_stats[column].to_numpy() for column in ("rows", "first", "last")
    )
    if np.any(last - first + 1 != sizes):
        raise ValueError("the rows of a block are not one unbroken run")
    spark = df.sparkSession
    offsets = pa.array(start + sizes.cumsum() - sizes - first)
    offsets_df = spark.createDataFrame(
        block_stats.select(block_cols).append_column("_shift", offsets)
    )
    if fits_broadcast(spark, block_stats.nbytes):
        offsets_df = broadcast(offsets_df)
    data_cols = map(quoted, df.drop("_place").columns)
    return df.join(offsets_df, list(block_cols)).selectExpr(
        *data_cols, f"_place + _shift AS {quoted(output_col)}"
    )


def add_line_ids(
    lines: DataFrame, file_cols: Sequence[str], line_col: str, output_col: str
) -> DataFrame:
    """Add a unique, non-consecutive bigint id ordered by file and line. Only files are sorted."""
    file_ids = add_row_numbers(
        lines.select(*file_cols).distinct(), file_cols, "_file", start=0
    )
    joined_df = lookup_join(lines, file_ids, file_cols, validate=False)
    return joined_df.withColumn(
        output_col, shiftleft("_file", _LINE_BITS) + col(line_col)
    ).drop("_file")


def compute_range_bounds(df: DataFrame, row_id: str) -> list[float]:
    """Compute bounds that split the unique, numeric `row_id` into ranges with similar row counts.

    As in Spark's range partitioner, bounds are sampled from the ids, so gaps do not cause skew. The
    sample affects only work distribution, and its size scales with the shuffle partition count.
    """
    sample_size = (
        _SAMPLES_PER_RANGE
        * _RANGES_PER_PARTITION
        * get_shuffle_partitions(df.sparkSession)
    )
    ids = df.select(col(row_id).cast("double"))
    sampled_ids = (
        ids.sample(fraction=sample_size / max(ids.count(), sample_size), seed=0)
        .toArrow()[0]
        .to_numpy()
    )
    return np.unique(sampled_ids)[::_SAMPLES_PER_RANGE].tolist() or [0.0]


def with_range_bucket(
    df: DataFrame, row_id: str, bounds: Sequence[float], output_col: str
) -> DataFrame:
    """Add a bucket index equal to the number of ascending `bounds` at or below `row_id`."""
    bucketizer = Bucketizer(
        splits=[-math.inf, *bounds, math.inf], inputCol=row_id, outputCol=output_col
    )
    return bucketizer.transform(df).withColumn(output_col, col(output_col).cast("int"))


def number_duplicates(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return rows with duplicate keys, adding `key_rows`, `first_id` and a 1-based `occurrence`.

    Nulls compare as equal. Each key's rows are bucketed into blocks by ranges of the unique
    `row_id`. Rows are numbered within their block and offset by the key's earlier blocks, so no
    task processes all rows of a hot key.
    """
    bucketed_df = with_range_bucket(
        df, row_id, compute_range_bounds(df, row_id), "_range"
    )
    keyed_df = bucketed_df.withColumns(
        {"_hash": xxhash64(*keys), "_key": struct(*keys)}
    )
    block_cols = ["_hash", "_key", "_range"]
    cumulative_window = Window.partitionBy("_hash", "_key").orderBy("_range")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_stats = (
        keyed_df.groupBy(*block_cols)
        .agg(count("*").alias("rows"), F.min(row_id).alias("first_id"))
        .select(
            *block_cols,
            F.sum("rows").over(full_window).alias("key_rows"),
            F.min("first_id").over(full_window).alias("first_id"),
            (F.sum("rows").over(cumulative_window) - col("rows")).alias("_before"),
        )
        .filter(col("key_rows") > 1)
    )
    block_row_number = row_number().over(
        Window.partitionBy(*block_cols).orderBy(row_id)
    )
    numbered_df = keyed_df.join(block_stats, block_cols).withColumn(
        "occurrence", col("_before") + block_row_number
    )
    return numbered_df.drop(*block_cols, "_before")


def get_top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows by ascending `order_by`, numbered from 1 in `rank_col`."""
    sortable_row = struct(struct(*order_by).alias("order"), struct("*").alias("row"))
    top_df = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(sort_array(collect_list(sortable_row)).alias("top"))
    )
    numbered_df = top_df.select(posexplode("top.row").alias("index", "row"))
    return numbered_df.select("row.*", (col("index") + 1).alias(rank_col))
