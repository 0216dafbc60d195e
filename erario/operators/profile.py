"""Data profiling: missing values, cardinality, frequencies and distributions."""

import math
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    floor,
    grouping_id,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode_outer,
    sort_array,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    zeroifnull,
)

from erario.functions.columns import quoted, sql_array, text_array
from erario.functions.numbers import exceeds, percent
from erario.functions.text import is_blank
from erario.operators.frames import numbers_table, union_all, values_table
from erario.operators.groups import count_where, count_rows_by_key, sum_or_zero
from erario.operators.numbering import add_row_numbers, get_top_rows
from erario.operators.quantiles import QUARTILES, group_quantiles, table_quantiles
from erario.operators.staging import checkpoint, stage
from erario.operators.wide import null_cells, count_nulls_per_row, pack_numeric_columns
from erario.session import run_concurrently

# Maximum columns profiled per scan. Beyond this, Spark and the JVM won't compile the generated code.
_STRING_COLUMNS_PER_SCAN = 24
_NON_STRING_COLUMNS_PER_SCAN = 96

# Above this many scans, planning a single query is slow, so each scan runs as a separate job.
_SCANS_PER_PLAN = 4

# Floating-point tolerance, in bin widths: a value this close below a bin edge counts as on the edge.
_BIN_EDGE_TOLERANCE = 1e-12


def profile_missing_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row of null and blank counts per column, even for very wide or empty tables.

    Output columns: lowercase `column_name`, 1-based `position`, `total_rows`, `null_count` and
    `blank_count`. Columns are scanned in batches, and each is read only once.
    """
    types = dict(df.dtypes)
    string_columns = [name for name in columns if types[name] == "string"]
    other_columns = [name for name in columns if types[name] != "string"]
    batches = [
        *_chunks(string_columns, _STRING_COLUMNS_PER_SCAN),
        *_chunks(other_columns, _NON_STRING_COLUMNS_PER_SCAN),
    ]
    positions = {name: position for position, name in enumerate(columns, start=1)}

    def count_batch(names: Sequence[str]) -> DataFrame:
        blank_counts = [
            count_where(is_blank(name)) for name in names if types[name] == "string"
        ]
        return df.agg(
            count("*").alias("total_rows"),
            sql_array(str(positions[name]) for name in names).alias("position"),
            sql_array(f"count({quoted(name)})" for name in names).alias("filled"),
            array(*blank_counts).cast("array<bigint>").alias("blank"),
        )

    def count_and_checkpoint(names: Sequence[str]) -> DataFrame:
        return checkpoint(count_batch(names))

    if len(batches) > _SCANS_PER_PLAN:
        batch_counts = run_concurrently(
            df.sparkSession,
            *(partial(count_and_checkpoint, names) for names in batches),
        )
    else:
        batch_counts = map(count_batch, batches)
    per_column = inline(arrays_zip("position", "filled", "blank"))
    counts_df = union_all(batch_counts).select("total_rows", per_column)
    name = element_at(text_array(name.lower() for name in columns), col("position"))
    return counts_df.select(
        name.alias("column_name"),
        "position",
        "total_rows",
        (col("total_rows") - col("filled")).alias("null_count"),
        zeroifnull("blank").alias("blank_count"),
    )


def _chunks(names: Sequence[str], size: int) -> list[Sequence[str]]:
    return [names[start : start + size] for start in range(0, len(names), size)]


def schema_report(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Report each column's position, type and non-null count, plus any missing required columns."""
    types = text_array(dtype for _, dtype in df.dtypes)
    present_df = profile_missing_values(df, df.columns).select(
        "column_name",
        "position",
        element_at(types, col("position")).alias("data_type"),
        (col("total_rows") - col("null_count")).alias("non_null_count"),
    )
    present_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in required if name not in present_columns]
    missing_df = values_table(df.sparkSession, "column_name", missing_columns)
    return union_all([present_df, missing_df]).select(
        "column_name",
        "position",
        "data_type",
        col("column_name").isin(*required).alias("required"),
        col("position").isNotNull().alias("present"),
        zeroifnull("non_null_count").alias("non_null_count"),
    )


def completeness_summary(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a single row counting rows with nulls, rows with null keys and total null values."""
    null_count = col("nulls")
    null_counts_df = df.select(
        count_nulls_per_row(df).alias("nulls"), null_cells(keys).alias("key_nulls")
    )
    return null_counts_df.agg(
        count("*").alias("total_rows"),
        lit(len(df.columns)).alias("column_count"),
        count_if(null_count > 0).alias("rows_with_null"),
        count_if(col("key_nulls") > 0).alias("rows_with_null_key"),
        sum_or_zero(null_count).alias("null_cells"),
        coalesce(F.max(null_count), lit(0)).alias("max_nulls_in_row"),
    )


def summarize_groups(
    df: DataFrame, by: str, count_columns: Sequence[str], collect_columns: Sequence[str]
) -> DataFrame:
    """Group by `by` and return each group's `row_count` and a summary of its distinct non-null values.

    `count_columns` yield exact distinct counts. `collect_columns`, which should have low
    cardinality, yield sorted arrays of distinct values. All are computed in a single scan.
    """
    columns = [*count_columns, *collect_columns]
    grouping_sets = [[by], *([by, column] for column in columns)]
    is_group_total = grouping_id() == 2 ** len(columns) - 1
    distinct_df = df.groupingSets(grouping_sets, by, *columns).agg(
        when(is_group_total, count("*")).alias("row_count")
    )
    return distinct_df.groupBy(by).agg(
        F.max("row_count").alias("row_count"),
        *(count(column).alias(column) for column in count_columns),
        *(sort_array(collect_list(column)).alias(column) for column in collect_columns),
    )


def value_counts(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the `row_count` and `percent` of each non-null `value`, cast to string, per `field`."""
    strings_df = df.select(*(col(name).cast("string") for name in fields))
    unpivoted_df = strings_df.unpivot([], list(fields), "field", "value").filter(
        col("value").isNotNull()
    )
    counts_df = count_rows_by_key(unpivoted_df, ["field", "value"])
    totals_df = counts_df.groupBy("field").agg(F.sum("row_count").alias("field_rows"))
    # The totals have one row per field, so they are safe to broadcast.
    return counts_df.join(broadcast(totals_df), "field").select(
        "field",
        "value",
        "row_count",
        percent("row_count", "field_rows").alias("percent"),
    )


def rank_values_by_frequency(
    df: DataFrame, field: str, top: int | None = None
) -> DataFrame:
    """Rank the non-null values of `field` by descending `row_count`, breaking ties by `value`.

    `rank` is 1-based. `top` optionally limits the output; `field_rows` still counts all non-null rows.
    """
    values_df = df.select(col(field).cast("string").alias("value")).dropna()
    counts_df = checkpoint(count_rows_by_key(values_df, ["value"]))
    order = [-col("row_count"), "value"]
    ranked_df = (
        get_top_rows(counts_df, order, top, "rank")
        if top
        else add_row_numbers(counts_df, order, "rank")
    )
    return ranked_df.select(
        lit(field).alias("field"),
        "value",
        col("rank").cast("int"),
        "row_count",
        counts_df.agg(sum_or_zero("row_count")).scalar().alias("field_rows"),
    )


def approximate_cardinality(
    df: DataFrame, columns: Sequence[str], keys: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute the exact `value_count` and a `distinct_estimate` per column and named key in one scan.

    Nulls are ignored in columns but count as values in keys. The Theta sketches are exact up to
    16,384 distinct values and within about 1% beyond that, regardless of row order.
    """
    hashes = {name.lower(): when(isnotnull(name), xxhash64(name)) for name in columns}
    # xxhash64 skips nulls, so hash the null flags too to distinguish keys by null position.
    hashes |= {
        name: xxhash64(*key_columns, *map(isnull, key_columns))
        for name, key_columns in keys.items()
    }
    hashed_df = df.select(*(value.alias(name) for name, value in hashes.items()))
    estimates = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("value_count"),
            theta_sketch_estimate(theta_sketch_agg(name, 14)).alias(
                "distinct_estimate"
            ),
        )
        for name in hashes
    )
    return hashed_df.agg(array(*estimates).alias("estimates")).select(
        inline_outer("estimates")
    )


def describe(
    df: DataFrame, measures: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return count, mean, standard deviation, exact quartiles and box plot whiskers per measure.

    Whiskers extend to the most extreme values within `iqr_multiplier` interquartile ranges of the box.
    """
    summaries = []
    for measure, quartiles in table_quantiles(df, measures, QUARTILES).items():
        value = col(measure).cast("double")
        q1, median, q3 = (lit(quartiles[name]).cast("double") for name in QUARTILES)
        fence_offset = iqr_multiplier * (q3 - q1)
        is_outlier = exceeds(q1 - fence_offset, value) | exceeds(
            value, q3 + fence_offset
        )
        inlier_value = when(~is_outlier, value)
        summary = struct(
            lit(measure).alias("measure"),
            count(value).alias("value_count"),
            avg(value).alias("mean"),
            stddev_samp(value).alias("stddev"),
            F.min(value).alias("minimum"),
            q1.alias("q1"),
            median.alias("median"),
            q3.alias("q3"),
            F.max(value).alias("maximum"),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            count_if(is_outlier).alias("outside_count"),
        )
        summaries.append(summary)
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def describe_wide(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `describe` statistics, without whiskers, for hundreds of columns by unpivoting them.

    Every column gets a row under its lowercase `column_name`, even if it has no values.
    """
    unpivoted_df = df.select(
        posexplode_outer(pack_numeric_columns(columns)).alias("index", "cell")
    )
    unpivoted_df = stage(unpivoted_df.filter(col("cell").isNotNull()))
    column_indexes_df = numbers_table(df.sparkSession, "index", 0, len(columns) - 1)
    stats_df = (
        union_all([unpivoted_df, column_indexes_df])
        .groupBy("index")
        .agg(
            count("cell").alias("value_count"),
            avg("cell").alias("mean"),
            stddev_samp("cell").alias("stddev"),
            F.min("cell").alias("minimum"),
            F.max("cell").alias("maximum"),
        )
    )
    quartiles_df = group_quantiles(unpivoted_df, ["cell"], QUARTILES, ["index"]).select(
        "index", *QUARTILES
    )
    is_constant = (col("value_count") > 1) & (col("minimum") == col("maximum"))
    return stats_df.join(quartiles_df, "index", "left").select(
        text_array(name.lower() for name in columns)[col("index")].alias("column_name"),
        *("value_count", "mean"),
        when(is_constant, 0.0).otherwise(col("stddev")).alias("stddev"),
        *("minimum", *QUARTILES, "maximum"),
    )


def histogram(
    df: DataFrame,
    measure: str,
    bins: int,
    low: float = -math.inf,
    high: float | None = math.inf,
) -> DataFrame:
    """Build an equal-width histogram from the min to the max of the values between `low` and `high`.

    Output columns: 1-based `bin`, `lower_edge`, `upper_edge`, `row_count` and the `mean` of all
    in-range values. Empty bins are included, and only the last bin includes its upper edge.
    Constant input yields one bin; empty input yields none.
    """
    value = col(measure)
    in_range_df = df.filter((value >= low) & ~exceeds(value, lit(high)))
    min_value, max_value, mean = in_range_df.agg(
        F.min(value), F.max(value), avg(value)
    ).first()
    if min_value is None:
        bins, min_value, max_value = 0, 0.0, 0.0
    elif min_value == max_value:
        bins = 1
    span = float(max_value - min_value)

    position = (value - min_value) * bins / (span or 1.0)
    assigned_bin = least(floor(position + _BIN_EDGE_TOLERANCE) + 1, lit(bins))
    counts_df = count_rows_by_key(in_range_df, [assigned_bin.cast("int").alias("bin")])
    bin_number = col("bin")
    return (
        union_all([counts_df, numbers_table(df.sparkSession, "bin", 1, bins)])
        .groupBy("bin")
        .agg(sum_or_zero("row_count").alias("row_count"))
        .select(
            bin_number,
            (min_value + span * (bin_number - 1) / max(bins, 1)).alias("lower_edge"),
            (min_value + span * bin_number / max(bins, 1)).alias("upper_edge"),
            "row_count",
            lit(mean).cast("double").alias("mean"),
        )
    )
