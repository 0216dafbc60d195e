"""Global and per-group outlier detection. Null group keys never match."""

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_samp, try_divide, when
from pyspark.sql.types import StructType

from erario.functions.numbers import FLOAT_TOLERANCE, exceeds
from erario.operators.cells import CellIndex, count_cells, split_cells
from erario.operators.checks import check_compare
from erario.operators.quantiles import (
    QUARTILES,
    group_quantiles,
    stack_measures,
    table_quantiles,
    upper_fence,
)
from erario.operators.staging import prepare_lookup, checkpoint_with_metrics

_TRIM_SCHEMA = (
    "cuts int, first_fence double, final_fence double, limit double, doubtful boolean"
)

# Trimming reads hundreds of histogram cells per group, so each is split into fewer buckets.
_TRIM_BUCKETS = 256


def check_percentile(
    df: DataFrame, measures: Sequence[str], probability: float = 0.99
) -> dict[str, Column]:
    """Build a row-level check per measure that flags values strictly above the given quantile."""
    thresholds = table_quantiles(df, measures, {"limit": probability})
    return {
        name: check_compare(name, lit(quantiles["limit"]))
        for name, quantiles in thresholds.items()
    }


def compute_group_fences(
    df: DataFrame,
    measures: Sequence[str],
    group_cols: Sequence[str],
    iqr_multiplier: float,
) -> DataFrame:
    """Compute the exact quartiles and `upper_fence` for each group and measure."""
    fence = upper_fence(col("q1"), col("q3"), iqr_multiplier)
    return group_quantiles(df, measures, QUARTILES, group_cols).withColumn(
        "upper_fence", fence
    )


def find_iqr_outliers(
    df: DataFrame,
    measures: Sequence[str],
    group_cols: Sequence[str],
    row_id: str,
    iqr_multiplier: float = 3,
) -> DataFrame:
    """Return one row per input row and `measure` whose `value` exceeds its group's upper fence.

    The result includes the columns from `compute_group_fences`.
    """
    fences = prepare_lookup(
        compute_group_fences(df, measures, group_cols, iqr_multiplier)
    )
    joined_df = stack_measures(df, measures, [row_id, *group_cols]).join(
        fences, [*group_cols, "measure"]
    )
    return joined_df.where(exceeds("value", "upper_fence"))


def find_group_outliers(
    df: DataFrame,
    measures: Sequence[str],
    group_cols: Sequence[str],
    row_id: str,
    iqr_multiplier: float = 3,
    max_z: float = 3,
) -> DataFrame:
    """Find per-group outliers by IQR (`by_iqr`, as in `find_iqr_outliers`) or z-score (`by_z`).

    `z_score` is null for groups with fewer than two distinct values.
    """
    keys = [*group_cols, "measure"]
    values = stack_measures(df, measures, [row_id, *group_cols])
    moments = values.groupBy(*keys).agg(
        avg("value").alias("mean"),
        when(F.min("value") < F.max("value"), stddev_samp("value")).alias("deviation"),
    )
    group_stats = prepare_lookup(
        compute_group_fences(df, measures, group_cols, iqr_multiplier).join(
            moments, keys
        )
    )
    z_score = try_divide(col("value") - col("mean"), col("deviation"))
    flagged_df = values.join(group_stats, keys).withColumns(
        {
            "z_score": z_score,
            "by_z": coalesce(exceeds(F.abs(z_score), lit(max_z)), lit(False)),
            "by_iqr": exceeds("value", "upper_fence"),
        }
    )
    return flagged_df.where(col("by_z") | col("by_iqr"))


def compute_trim_limits(
    df: DataFrame,
    measure: str,
    group_cols: Sequence[str],
    iqr_multiplier: float = 3,
    parts: int = _TRIM_BUCKETS,
) -> DataFrame:
    """Compute per-group limits by iteratively trimming IQR outliers until none remain.

    Returns one row per group with `cuts` (the number of iterations that removed values),
    `first_fence`, `final_fence` and `limit` (the threshold above which values are removed).

    Computing exact quartiles would take two passes over the data per iteration. Instead, all
    iterations are simulated on the group's histogram cells. The cells they depended on are split
    and the simulation is rerun until it needs no estimates. This takes a few passes regardless of
    the number of trimming iterations.
    """
    values = stack_measures(
        df.dropna(subset=list(group_cols)), [measure], group_cols
    ).drop("measure")
    cells = count_cells(values, group_cols)
    cell_cols = cells.columns
    trim_schema = StructType.fromDDL(_TRIM_SCHEMA)
    output_schema = StructType([*cells.schema, *trim_schema])
    while True:
        simulated_df, metrics = checkpoint_with_metrics(
            cells.groupBy(*group_cols).applyInPandas(
                lambda group: _simulate_trimming(group, iqr_multiplier), output_schema
            ),
            in_doubt=F.max("doubtful"),
        )
        if not metrics["in_doubt"]:
            return (
                simulated_df.select(*group_cols, *trim_schema.names)
                .drop("doubtful")
                .distinct()
            )
        cells_to_split = prepare_lookup(
            simulated_df.where("doubtful").select(*cell_cols)
        )
        unchanged_cells = simulated_df.where("NOT doubtful").select(*cell_cols)
        cells = unchanged_cells.unionByName(
            split_cells(values, cells_to_split, group_cols, parts)
        )


def _simulate_trimming(cells: pd.DataFrame, iqr_multiplier: float) -> pd.DataFrame:
    """Return one group's cells with the trimming result, flagging those that need refinement."""
    index = CellIndex(cells)
    remaining_count, fences = index.count, []
    while True:
        fences.append(
            upper_fence(
                index.quantile(0.25, remaining_count),
                index.quantile(0.75, remaining_count),
                iqr_multiplier,
            )
        )
        limit = min(fences) + abs(min(fences)) * FLOAT_TOLERANCE
        inlier_count = index.count_up_to(limit)
        if inlier_count >= remaining_count:
            break
        remaining_count = inlier_count
    return index.cells.assign(
        cuts=len(fences) - 1,
        first_fence=fences[0],
        final_fence=fences[-1],
        limit=limit,
        # When a value was estimated, the exact cutoffs may fall in adjacent cells.
        doubtful=index.doubtful(margin=1),
    )
