"""Exact, linearly interpolated quantiles of tables and groups of any size.

Spark's `percentile` collects all of a group's values in one task. This module does so only for
groups whose row count is known to be small. All others use iterative histogram refinement (see
`cells`), which reads only the required columns: two passes for half a million values, and at most
one more for each 1,000x increase.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import TypeVar

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    map_from_arrays,
)

from erario.functions.columns import quoted, sql_array, text_array
from erario.operators.cells import CellIndex, count_cells, split_cells
from erario.operators.joins import null_safe_join
from erario.operators.staging import (
    checkpoint,
    prepare_lookup,
    prepare_lookup_with_metrics,
)
from erario.session import run_concurrently

Number = TypeVar("Number", Column, float)
Probabilities = Mapping[str, float]

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Maximum rows per group to sort in a single task, unless overridden in the session config.
SORT_LIMIT = 200_000
SORT_LIMIT_SETTING = "spark.erario.sortLimitRows"

# For table-level quantiles, each pass splits a bucket containing a target rank into this many.
# Kept low because they are collected to the driver. Group buckets stay distributed, so can be many.
_TABLE_QUANTILE_BUCKETS = 1_024


def stack_measures(
    df: DataFrame, measures: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `measures` to `id_columns`, `measure` and a double `value`, dropping nulls and NaNs."""
    unpivoted_df = df.unpivot(list(id_columns), list(measures), "measure", "value")
    return unpivoted_df.withColumn("value", expr(_as_double("value"))).where(
        "value IS NOT NULL"
    )


def upper_fence(q1: Number, q3: Number, iqr_multiplier: float) -> Number:
    """Return the upper outlier threshold: `iqr_multiplier` interquartile ranges above `q3`."""
    return q3 + iqr_multiplier * (q3 - q1)


def table_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    probabilities: Probabilities,
    num_buckets: int = _TABLE_QUANTILE_BUCKETS,
) -> dict[str, dict[str, float | None]]:
    """Compute each measure's named quantiles over the whole table; they are None if it has no values.

    Only bucket summaries are collected to the driver, and their number does not grow with the table.
    """
    values_df = stack_measures(df, measures)
    buckets_pdf = count_cells(values_df, ["measure"]).toArrow().to_pandas()
    while True:
        indexes = {
            measure: CellIndex(buckets_pdf[buckets_pdf["measure"] == measure])
            for measure in measures
        }
        quantiles = {
            measure: {name: index.quantile(p) for name, p in probabilities.items()}
            for measure, index in indexes.items()
        }
        unresolved_pdf = pd.concat(
            [index.cells[index.doubtful()] for index in indexes.values()]
        )
        if unresolved_pdf.empty:
            return quantiles
        # Safe to broadcast: there are at most two unresolved buckets per measure and probability.
        unresolved_df = df.sparkSession.createDataFrame(
            pa.Table.from_pandas(unresolved_pdf, preserve_index=False)
        )
        refined_pdf = (
            split_cells(values_df, broadcast(unresolved_df), ["measure"], num_buckets)
            .toArrow()
            .to_pandas()
        )
        buckets_pdf = pd.concat(
            [buckets_pdf.drop(unresolved_pdf.index), refined_pdf], ignore_index=True
        )


def group_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    probabilities: Probabilities,
    by: Sequence[str],
    sort_limit: int | None = None,
    needed: Column | None = None,
) -> DataFrame:
    """Compute exact quantiles for each group and measure that has values, including null keys.

    Output columns: `by`, `measure`, `value_count`, and one for each name in `probabilities`. If
    the `needed` predicate is given, groups with no matching row may be omitted.
    """
    spark = df.sparkSession
    sort_limit = sort_limit or int(spark.conf.get(SORT_LIMIT_SETTING, str(SORT_LIMIT)))
    is_large = col("row_count") > sort_limit
    is_needed = col("_wanted")
    any_needed = bool_or(lit(True) if needed is None else needed).alias("_wanted")
    group_sizes_df = df.groupBy(*by).agg(count("*").alias("row_count"), any_needed)
    candidates_df = group_sizes_df.where(
        is_large if needed is None else is_large | is_needed
    )
    groups_df, metrics = prepare_lookup_with_metrics(
        candidates_df, large=count_if(is_large)
    )

    large_groups_df = groups_df.where(is_large)
    if not metrics["is_broadcast"]:
        large_groups_df = prepare_lookup(large_groups_df)
    if needed is not None and metrics["is_broadcast"]:
        small_group_rows_df = null_safe_join(
            df, groups_df.where(~is_large), by, "left_semi"
        )
    else:
        small_group_rows_df = (
            null_safe_join(df, large_groups_df, by, "left_anti")
            if metrics["large"]
            else df
        )
    if not metrics["large"]:
        return _quantiles_by_sorting(small_group_rows_df, measures, probabilities, by)
    small_result_df, large_result_df = run_concurrently(
        spark,
        lambda: checkpoint(
            _quantiles_by_sorting(small_group_rows_df, measures, probabilities, by)
        ),
        lambda: _quantiles_by_counting(
            df,
            large_groups_df.where(is_needed),
            measures,
            probabilities,
            by,
            sort_limit,
        ),
    )
    return small_result_df.unionByName(large_result_df)


def approximate_quantiles(
    df: DataFrame,
    measures: Sequence[str],
    probabilities: Probabilities,
    by: Sequence[str],
    accuracy: int = 4_000,
) -> DataFrame:
    """Approximate `group_quantiles` in one pass, with a relative rank error of at most 1/`accuracy`."""
    probabilities_sql = ", ".join(
        f"{float(probability)}D" for probability in probabilities.values()
    )

    def build_sketch_sql(value: str) -> str:
        estimates_sql = (
            f"percentile_approx({value}, array({probabilities_sql}), {accuracy})"
        )
        return f"struct(count({value}) AS value_count, {estimates_sql} AS estimates)"

    quantile_columns = {
        name: col("estimates")[index] for index, name in enumerate(probabilities)
    }
    return (
        _aggregate_per_measure(df, measures, by, build_sketch_sql)
        .withColumns(quantile_columns)
        .drop("estimates")
    )


def _aggregate_per_measure(
    df: DataFrame,
    measures: Sequence[str],
    by: Sequence[str],
    build_summary_sql: Callable[[str], str],
) -> DataFrame:
    """Return one row per non-empty group and measure, with the struct fields of `build_summary_sql`."""
    summaries = sql_array(build_summary_sql(_as_double(name)) for name in measures)
    return (
        df.groupBy(*by)
        .agg(map_from_arrays(text_array(measures), summaries).alias("_summaries"))
        .select(*by, explode_outer("_summaries").alias("measure", "_summary"))
        .select(*by, "measure", "_summary.*")
        .where("value_count > 0")
    )


def _quantiles_by_sorting(
    df: DataFrame,
    measures: Sequence[str],
    probabilities: Probabilities,
    by: Sequence[str],
) -> DataFrame:
    """Compute quantiles by collecting and sorting each group's values. Groups must be small."""

    def build_sorted_values_sql(value: str) -> str:
        values_sql = f"sort_array(collect_list({value}))"
        return f"struct(count({value}) AS value_count, {values_sql} AS _values)"

    quantile_columns = _interpolate_quantiles(
        probabilities, lambda rank: f"_values[int({rank})]"
    )
    return (
        _aggregate_per_measure(df, measures, by, build_sorted_values_sql)
        .select("*", *quantile_columns)
        .drop("_values")
    )


def _quantiles_by_counting(
    df: DataFrame,
    groups_df: DataFrame,
    measures: Sequence[str],
    probabilities: Probabilities,
    by: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Compute quantiles of large groups by histogram refinement. `before` is a bucket's rank offset."""
    group_keys = [*by, "measure"]
    ranks = [
        f"{round_fn}({_quantile_position_sql(p)})"
        for p in probabilities.values()
        for round_fn in ("floor", "ceil")
    ]
    contains_target_rank = " OR ".join(map(_contains_rank_sql, ranks))
    group_rows_df = null_safe_join(df, groups_df, by, "left_semi")
    buckets_df = count_cells(
        stack_measures(group_rows_df, measures, by), group_keys
    ).withColumns(
        {
            "value_count": F.sum("size").over(Window.partitionBy(*group_keys)),
            "before": _count_preceding_values(group_keys),
        }
    )
    # From here on, the join with the buckets filters out the other groups.
    values_df = stack_measures(df, measures, by)
    is_resolved = False
    while not is_resolved:
        buckets_df, metrics = prepare_lookup_with_metrics(
            buckets_df.where(contains_target_rank),
            largest=expr("max(if(low < high, size, 0))"),
        )
        if not metrics["largest"]:
            break
        is_resolved = metrics["largest"] <= num_buckets
        rank_offset = col("before") + _count_preceding_values([*group_keys, "before"])
        buckets_df = split_cells(
            values_df, buckets_df, group_keys, num_buckets
        ).withColumn("before", rank_offset)
    return buckets_df.groupBy(*group_keys, "value_count").agg(
        *_interpolate_quantiles(
            probabilities,
            lambda rank: f"max(if({_contains_rank_sql(rank)}, low, NULL))",
        )
    )


def _as_double(name: str) -> str:
    return f"nanvl(double({quoted(name)}), NULL)"


def _count_preceding_values(keys: Sequence[str]) -> Column:
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(cumulative_window) - col("size")


def _quantile_position_sql(probability: float) -> str:
    """Return SQL for the quantile's 0-based position in the group's sorted values."""
    return f"(value_count - 1) * {float(probability)}D"


def _contains_rank_sql(rank: str) -> str:
    return f"(before <= {rank} AND {rank} < before + size)"


def _interpolate_quantiles(
    probabilities: Probabilities, value_at: Callable[[str], str]
) -> list[Column]:
    """Build one interpolated column per quantile. `value_at` returns SQL for the value at a rank."""
    columns = []
    for name, probability in probabilities.items():
        position = _quantile_position_sql(probability)
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        interpolated = (
            f"{lower} + ({position} - floor({position})) * ({upper} - {lower})"
        )
        columns.append(expr(interpolated).alias(name))
    return columns
