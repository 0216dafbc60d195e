"""Data quality checks for wide tables with hundreds of columns.

With a thousand columns, one expression per column is slow to plan and too large for efficient
codegen. These operators pack same-typed columns into arrays and apply one expression to the
elements.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    arrays_zip,
    coalesce,
    col,
    count,
    exists,
    explode_outer,
    expr,
    lit,
    posexplode,
    size,
    when,
)

from erario.functions.columns import quoted, sql_array, text_array

# Column suffixes for a total and the two parts (women and men) that should sum to it.
FAMILY_SUFFIXES = ("_t", "_m", "_h")

_NARROW_COLUMNS = 100


def group_columns_by_type(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Group columns by data type name, preserving their order within each group."""
    dtypes = dict(df.dtypes)
    groups = defaultdict(list)
    for name in columns:
        groups[dtypes[name]].append(name)
    return dict(groups)


def pack_columns(columns: Sequence[str]) -> Column:
    """Pack columns into one array. They must have a common type."""
    return sql_array(map(quoted, columns))


def pack_columns_by_type(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Pack columns into one array per data type; comparing the arrays compares the columns."""
    columns_by_type = group_columns_by_type(df, columns)
    return [
        pack_columns(names).alias(f"all_{dtype}")
        for dtype, names in columns_by_type.items()
    ]


def pack_numeric_columns(columns: Sequence[str]) -> Column:
    """Pack zero or more numeric columns into one array of doubles."""
    return pack_columns(columns).cast("array<double>")


def null_cells(columns: Sequence[str]) -> Column:
    """Count nulls per row across `columns`. Suitable for up to a few dozen columns."""
    return expr(" + ".join(f"int(isnull({quoted(name)}))" for name in columns))


def count_nulls_per_row(df: DataFrame) -> Column:
    """Count nulls per row across all columns, for tables of any width."""
    if len(df.columns) <= _NARROW_COLUMNS:
        return null_cells(df.columns)
    non_null_counts = (
        size(array_compact(array)) for array in pack_columns_by_type(df, df.columns)
    )
    return len(df.columns) - sum(non_null_counts)


def check_none_negative(columns: Sequence[str]) -> Column:
    """Flag rows where any of the numeric columns is negative, ignoring nulls."""
    return coalesce(array_min(pack_numeric_columns(columns)) < 0, lit(False))


def profile_negative_values(
    df: DataFrame, columns: Sequence[str], id_col: str
) -> DataFrame:
    """Summarize negative values per `column_name`: `negative_cells`, `minimum` and `first_id`."""
    values_if_any_negative = when(array_min("values") < 0, col("values"))
    stats_df = (
        df.select(id_col, pack_numeric_columns(columns).alias("values"))
        .select(id_col, posexplode(values_if_any_negative).alias("index", "value"))
        .filter(col("value") < 0)
        .groupBy("index")
        .agg(
            count("*").alias("negative_cells"),
            F.min("value").alias("minimum"),
            F.min(id_col).alias("first_id"),
        )
    )
    column_names = text_array(name.lower() for name in columns)
    return stats_df.select(column_names[col("index")].alias("column_name"), "*").drop(
        "index"
    )


def find_column_families(
    columns: Sequence[str], suffixes: Sequence[str] = FAMILY_SUFFIXES
) -> list[str]:
    """Return the lowercase name prefixes that have a column for every suffix."""
    names = [name.lower() for name in columns]
    name_set = set(names)
    prefixes = (
        name.removesuffix(suffixes[0]) for name in names if name.endswith(suffixes[0])
    )
    return [
        prefix
        for prefix in prefixes
        if all(prefix + suffix in name_set for suffix in suffixes)
    ]


def _pack_families(columns: Sequence[str], suffixes: Sequence[str]) -> Column:
    """Build an array with one struct per column family, holding its name and a field per suffix."""
    prefixes = find_column_families(columns, suffixes)
    value_arrays = (
        pack_numeric_columns([prefix + suffix for prefix in prefixes]).alias(suffix)
        for suffix in suffixes
    )
    return arrays_zip(text_array(prefixes).alias("family"), *value_arrays)


def _total_minus_parts(family: Column, suffixes: Sequence[str]) -> Column:
    total, *parts = (coalesce(family[suffix], lit(0.0)) for suffix in suffixes)
    return total - sum(parts)


def _exceeds_tolerance(difference: Column, tolerance: float) -> Column:
    return F.round(F.abs(difference), 9) > tolerance


def check_totals(
    columns: Sequence[str],
    suffixes: Sequence[str] = FAMILY_SUFFIXES,
    tolerance: float = 0.01,
) -> Column:
    """Flag rows where any family's total differs from the sum of its parts, treating null as 0."""
    return exists(
        _pack_families(columns, suffixes),
        lambda family: _exceeds_tolerance(
            _total_minus_parts(family, suffixes), tolerance
        ),
    )


def find_total_mismatches(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    suffixes: Sequence[str] = FAMILY_SUFFIXES,
    tolerance: float = 0.01,
) -> DataFrame:
    """Return the values and `difference` for each row and `family` that fails `check_totals`."""
    families_df = df.select(
        *passthrough_cols,
        explode_outer(_pack_families(df.columns, suffixes)).alias("_family"),
    )
    difference = _total_minus_parts(col("_family"), suffixes)
    return families_df.filter(_exceeds_tolerance(difference, tolerance)).select(
        *passthrough_cols, "_family.*", difference.alias("difference")
    )
