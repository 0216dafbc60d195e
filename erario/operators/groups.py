"""Grouped operators for duplicate detection, deduplication, modes and dependency conflicts.

Nulls compare as equal throughout. Each operator reduces its groups map-side before the shuffle, so
no task receives an entire group, however large it is.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    isnull,
    lit,
    octet_length,
    struct,
    transform,
    when,
    xxhash64,
)

from erario.functions.columns import ColumnOrName, as_column, quoted, sql_array
from erario.functions.numbers import percent
from erario.operators.staging import prepare_lookup, prepare_lookup_with_metrics
from erario.operators.wide import group_columns_by_type, pack_columns

# Minimum number of key columns for which packing them into one string saves space.
_WORTH_SPELLING = 4


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum an integer column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(as_column(column)), lit(0))


def count_where(condition: Column) -> Column:
    """Count matching rows. Use instead of `count_if` in aggregations with many conditions.

    Spark's codegen puts all `count_if` conditions in one method, which can exceed the JVM's JIT
    size limit. This form generates a separate method for each condition.
    """
    return count(when(condition, 1))


def hash_columns(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return a 128-bit hash of the columns as two bigints, for use as a surrogate key.

    Duplicate detection then shuffles 16 bytes per row instead of the full row. The probability of
    any collision among a trillion rows is about one in 10**15.
    """
    columns_by_type = group_columns_by_type(df, columns)
    values = [pack_columns(names) for names in columns_by_type.values()]
    # xxhash64 skips nulls, so the second hash also includes their positions.
    null_masks = [sql_array(f"isnull({quoted(name)})" for name in columns)]
    for dtype, names in columns_by_type.items():
        if dtype.startswith("array"):
            null_masks += [transform(quoted(name), isnull) for name in names]
    return [xxhash64(*values), xxhash64(*null_masks, *values)]


def pack_key_columns(df: DataFrame, keys: Sequence[ColumnOrName]) -> list[Column]:
    """Pack `keys` into fewer columns while preserving key equality exactly.

    A sort uses 8 bytes per number and at least 16 per string, however short. Integers and
    length-prefixed strings are therefore encoded into a single string. Other types are unchanged.
    """
    columns = [as_column(key) for key in keys]
    encoded_cols = []
    other_cols = []
    for column, (_, dtype) in zip(columns, df.select(*columns).dtypes, strict=True):
        if dtype == "string":
            encoded_cols.append(
                concat(octet_length(column).cast("string"), lit(":"), column)
            )
        elif dtype in ("tinyint", "smallint", "int", "bigint"):
            encoded_cols.append(column.cast("string"))
        else:
            other_cols.append(column)
    if len(encoded_cols) < _WORTH_SPELLING:
        return columns
    return [
        concat_ws(",", *(coalesce(part, lit("")) for part in encoded_cols)),
        *other_cols,
    ]


def count_rows_by_key(
    df: DataFrame, keys: Sequence[ColumnOrName], weight: str | None = None
) -> DataFrame:
    """Return each distinct key with its `row_count`, summing the `weight` column if given."""
    row_count = F.sum(weight) if weight else count("*")
    return df.groupBy(*map(as_column, keys)).agg(row_count.alias("row_count"))


def key_counts(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return the `row_count` of each distinct key, without the key columns."""
    keys_df = df.select(
        *(as_column(key).alias(f"key_{i}") for i, key in enumerate(keys))
    )
    return count_rows_by_key(keys_df, keys_df.columns).select("row_count")


def find_duplicate_keys(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return the keys that occur more than once, each with its `row_count`."""
    return count_rows_by_key(df, keys).filter(col("row_count") > 1)


def repeated_rows(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence."""
    key_exprs = (as_column(key).alias(f"key_{i}") for i, key in enumerate(keys))
    keyed_df = df.withColumn("_key", struct(*key_exprs))
    duplicate_keys = prepare_lookup(find_duplicate_keys(keyed_df, ["_key"]))
    return keyed_df.join(duplicate_keys, "_key", "left_semi").drop("_key")


def count_duplicates(df: DataFrame, keys: Sequence[ColumnOrName]) -> int:
    """Count rows beyond the first per key. Intended for materialized tables with few duplicates.

    Only key hashes are shuffled at first. Keys with a duplicate hash are then compared exactly.
    """
    key_exprs = {f"key_{i}": as_column(key) for i, key in enumerate(keys)}
    hashed_df = df.withColumns(key_exprs).select(
        *key_exprs, xxhash64(struct(*key_exprs)).alias("_hash")
    )
    duplicate_hashes = find_duplicate_keys(hashed_df, ["_hash"]).select("_hash")
    hash_lookup, metrics = prepare_lookup_with_metrics(
        duplicate_hashes, hashes=count("*")
    )
    if not metrics["hashes"]:
        return 0
    counts = count_rows_by_key(
        hashed_df.join(hash_lookup, "_hash", "left_semi"), list(key_exprs)
    )
    return counts.agg(sum_or_zero(col("row_count") - 1)).first()[0]


def count_key_and_row_duplicates(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Count rows duplicated on `keys` (`share_key`) and also `value_cols` (`copies`) in one scan."""
    row_count = col("row_count")
    counts_by_key = (
        count_rows_by_key(df, [*keys, *hash_columns(df, value_cols)])
        .groupBy(*keys)
        .agg(
            F.sum(row_count).alias("key_rows"),
            sum_or_zero(when(row_count > 1, row_count)).alias("copies"),
        )
    )
    duplicate_count = when(col("key_rows") > 1, col("key_rows"))
    return counts_by_key.agg(
        sum_or_zero(duplicate_count).alias("share_key"),
        sum_or_zero("copies").alias("copies"),
    )


def with_group_size(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Add `output_col` with the total number of rows that have each row's key.

    The lookup contains only duplicate keys, so this is cheap when duplicates are rare.
    """
    key = struct(*keys).alias("_key")
    group_sizes = prepare_lookup(
        find_duplicate_keys(df, keys).select(key, col("row_count").alias(output_col))
    )
    return (
        df.select("*", key)
        .join(group_sizes, "_key", "left")
        .drop("_key")
        .fillna({output_col: 1})
    )


def summarize_duplicates(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Return a one-row summary of unique, duplicated and extra (beyond one per key) row counts."""
    row_count = col("row_count")
    summary = key_counts(df, keys).agg(
        sum_or_zero(row_count).alias("total_rows"),
        count_if(row_count == 1).alias("unique_rows"),
        sum_or_zero(when(row_count > 1, row_count)).alias("duplicated_rows"),
        sum_or_zero(row_count - 1).alias("extra_rows"),
        coalesce(F.max(row_count), lit(0)).alias("largest_group"),
    )
    return summary.withColumn(
        "duplicated_percent", percent("duplicated_rows", "total_rows")
    )


def keep_first(
    df: DataFrame, keys: Sequence[ColumnOrName], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Deduplicate by key, keeping the first row by `order_by`. Tied rows must be identical.

    Spark also applies the window group limit before the shuffle, so each task emits only one row
    for a hot key. The leading hash in the partition key is only there to speed up sorting.
    """
    key_cols = [as_column(key) for key in keys]
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64(*key_cols), *key_cols).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest row per key by `order_by`, with nulls oldest. Tied rows must be identical."""
    return keep_first(df, keys, [desc(name) for name in order_by])


def get_first_rows(df: DataFrame, keys: Sequence[str], row_id: str) -> DataFrame:
    """Return the first row per key by the unique `row_id`, via a semi join suited to few keys."""
    first_ids = df.groupBy(*keys).agg(F.min(row_id).alias(row_id)).select(row_id)
    return df.join(prepare_lookup(first_ids), row_id, "left_semi")


def get_first_rows_for_key_sets(
    df: DataFrame, key_sets: Sequence[Sequence[str]], row_id: str
) -> DataFrame:
    """Return the rows that `get_first_rows` selects for any key set, using two scans in total."""
    columns = dict.fromkeys(name for keys in key_sets for name in keys)
    first_ids = df.groupingSets(list(map(list, key_sets)), *columns).agg(
        F.min(row_id).alias(row_id)
    )
    return df.join(prepare_lookup(first_ids.select(row_id)), row_id, "left_semi")


def most_frequent(
    value_col: ColumnOrName, count_col: ColumnOrName = "row_count"
) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by smallest value."""
    value_col = as_column(value_col)
    sort_key = struct((-as_column(count_col)).alias("rarity"), value_col.alias("value"))
    return F.min(when(value_col.isNotNull(), sort_key))["value"]


def compute_column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, object]:
    """Return each column's non-null mode (smallest value on ties), or None if it has no values."""
    grouped = df.groupingSets([[name] for name in columns], *columns)
    value_counts = grouped.agg(count("*").alias("row_count"))
    return (
        value_counts.agg(*(most_frequent(name).alias(name) for name in columns))
        .first()
        .asDict()
    )


def find_dependency_conflicts(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str | None = None
) -> DataFrame:
    """Find violations of the functional dependency `keys` -> `value_col`, ignoring nulls.

    Returns `keys`, `value_count`, `row_count`, `top_value` and `other_rows` (the number of rows
    with a value other than `top_value`).
    """
    value_counts = count_rows_by_key(
        df.dropna(subset=[*keys, value_col]), [*keys, value_col], weight
    )
    return (
        value_counts.groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            F.sum("row_count").alias("row_count"),
            most_frequent(value_col).alias("top_value"),
            (F.sum("row_count") - F.max("row_count")).alias("other_rows"),
        )
        .filter(col("value_count") > 1)
    )


def find_unexpected_values(
    df: DataFrame, column: ColumnOrName, allowed_values: Collection
) -> DataFrame:
    """Return each non-null `value` that is not in `allowed_values`, with its `row_count`."""
    values = df.select(as_column(column).alias("value"))
    return count_rows_by_key(
        values.filter(~col("value").isin(*allowed_values)), ["value"]
    )
