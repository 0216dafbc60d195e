"""Helpers for selecting, renaming and casting columns, and for unioning DataFrames."""

import re
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import DataType

from erario.functions.columns import as_column, quoted, text_array
from erario.functions.dates import parse_timestamp
from erario.functions.numbers import to_number

NUMERIC_TYPES = ("int", "bigint", "double")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Spark analyses the whole plan at every union, so a balanced tree is cheaper than a chain.
    left = dfs[: len(dfs) // 2]
    right = dfs[len(dfs) // 2 :]
    return union_all(left).unionByName(union_all(right), allowMissingColumns=True)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as the first column, `label_col`."""
    return union_all(
        df.select(lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def values_table(
    spark: SparkSession, output_col: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame of strings. Union it with counts to keep empty groups."""
    return spark.range(1, numPartitions=1).select(
        explode(text_array(values)).alias(output_col)
    )


def numbers_table(
    spark: SparkSession, output_col: str, first: int, last: int
) -> DataFrame:
    """Create a DataFrame like `values_table` of the integers from `first` to `last`, inclusive."""
    return spark.range(first, last + 1, numPartitions=1).select(
        col("id").cast("int").alias(output_col)
    )


def with_column_computed_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column that is evaluated only once per row.

    Predicate pushdown inlines a column's expression into every downstream filter that references
    it, but Spark cannot push a filter below a generator whose output it depends on.
    """
    return df.withColumn(output_col, expr).withColumn(
        output_col, explode(array(output_col))
    )


def find_columns(
    df: DataFrame,
    data_type: type[DataType] = DataType,
    pattern: str = "",
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the names of `data_type` columns that match `pattern`, ignoring case."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type)
        and re.search(pattern, field.name, re.IGNORECASE)
        and field.name.lower() not in exclude
    ]


def select_existing(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns in order, skipping any that do not exist."""
    existing_cols = set(df.columns)
    return df.select(*(quoted(name) for name in columns if name in existing_cols))


def normalize_headers(
    df: DataFrame, patterns: Mapping[str, str] | None = None
) -> DataFrame:
    """Strip and lowercase column names, suffixing empty or duplicate names with their position.

    `patterns` maps target names to regexes. The first header matching each regex is renamed, which
    recovers headers corrupted by an incorrect encoding. Raises ValueError if no header matches.
    """
    return df.toDF(*normalize_column_names(df.columns, patterns))


def normalize_column_names(
    headers: Iterable[str], patterns: Mapping[str, str] | None = None
) -> list[str]:
    """Return normalized column names for `headers`, as described in `normalize_headers`."""
    names = [name.lstrip("\N{BYTE ORDER MARK}").strip().lower() for name in headers]
    for target_name, pattern in (patterns or {}).items():
        position = next(
            (i for i, name in enumerate(names) if re.search(pattern, name)), None
        )
        if position is None:
            raise ValueError(f"no header can be read as {target_name!r}")
        names[position] = target_name
    seen = {""}
    for position, name in enumerate(names):
        names[position] = f"{name}_c{position}" if name in seen else name
        seen.add(name)
    return names


def cast_columns(df: DataFrame, target_types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their target types, skipping missing columns. Invalid values become null.

    Strings are parsed strictly with `to_number` or `parse_timestamp`.
    """
    casts = {}
    for name, source_type in df.dtypes:
        target_type = target_types.get(name, source_type)
        if source_type == "string" and target_type in NUMERIC_TYPES:
            casts[name] = to_number(name, target_type)
        elif source_type == "string" and target_type == "timestamp_ntz":
            casts[name] = parse_timestamp(name)
        elif source_type != target_type:
            casts[name] = as_column(name).try_cast(target_type)
    return df.withColumns(casts)
