"""Data quality scorecards by dimension, by dataset, and across cleaned versions of a table."""

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    map_from_arrays,
    max_by,
    median,
    rint,
    row_number,
    stddev_samp,
    struct,
    when,
)

from erario.functions.columns import ColumnOrName, any_of, text_array
from erario.functions.numbers import BandScale, assign_band, percent, rounded_percent
from erario.operators.frames import union_labelled
from erario.operators.groups import count_duplicates, count_where, sum_or_zero
from erario.operators.rules import DIMENSIONS, SEVERITIES, Rule

# Grading scales. The first three apply to violation percentages, the last two to quality scores.
DIMENSION_SEVERITY = BandScale(("ACEPTABLE", "MODERADO", "CRÍTICO"), (2, 10))
MISSING_SEVERITY = BandScale(SEVERITIES, (5, 10))
INVALID_ROWS_SEVERITY = BandScale(("Baja", "Media", "Alta", "Crítica"), (1, 5, 20))
DATASET_GRADE = BandScale(("BAJA", "MEDIA", "ALTA"), (75, 90), edge_goes_up=True)
VERSION_GRADE = BandScale(("BAJO", "REGULAR", "BUENO"), (70, 90), edge_goes_up=True)


def additive_scorecard(results: DataFrame) -> DataFrame:
    """Sum the scored rule violations from `evaluate_rules` for each of the eight dimensions.

    A row that violates three rules counts three times, so `percent` (two decimals) can exceed 100.
    """
    # Pair each result with every dimension so that dimensions without rules still get a row.
    exploded_df = results.withColumnRenamed("dimension", "own").withColumn(
        "dimension", explode(text_array(DIMENSIONS))
    )
    rule_fired = (
        (col("own") == col("dimension")) & col("scored") & (col("problems") > 0)
    )
    severity_rank = array_position(text_array(SEVERITIES), col("severity"))
    totals_df = exploded_df.groupBy("dimension").agg(
        F.max("total_rows").alias("total_rows"),
        sum_or_zero(when(rule_fired, col("problems"))).alias("problems"),
        count_if(rule_fired).alias("rules_fired"),
        max_by("severity", when(rule_fired, severity_rank)).alias("worst_severity"),
    )
    violation_percent = rounded_percent("problems", "total_rows")
    return totals_df.withColumns(
        {
            "percent": violation_percent,
            "ok_rows": col("total_rows") - col("problems"),
            "ok_percent": F.round(100 - violation_percent, 2),
            "severity": assign_band(violation_percent, DIMENSION_SEVERITY),
        }
    )


def _count_invalid_rows(rules: Sequence[Rule]) -> dict[str, Column]:
    """Build one aggregate per dimension that counts rows violating any of its scored rules."""
    return {
        dimension: count_where(
            any_of(
                rule.violation
                for rule in rules
                if rule.scored and rule.dimension == dimension
            )
        )
        for dimension in DIMENSIONS
    }


def distinct_scorecard(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Score the eight dimensions, counting invalid rows once each so `percent` is at most 100."""
    counts_df = df.agg(
        F.count("*").alias("total_rows"),
        array(*_count_invalid_rows(rules).values()).alias("counts"),
    )
    counts_by_dimension = map_from_arrays(text_array(DIMENSIONS), "counts")
    invalid_percent = percent("problems", "total_rows")
    return counts_df.select(
        explode(counts_by_dimension).alias("dimension", "problems"), "total_rows"
    ).withColumns(
        {
            "percent": invalid_percent,
            "severity": assign_band(invalid_percent, INVALID_ROWS_SEVERITY),
        }
    )


def scorecard_matrix(df: DataFrame, rules: Sequence[Rule], group_col: str) -> DataFrame:
    """Return the percentage of invalid rows per group, with one column per dimension."""
    row_count = F.count("*")
    return df.groupBy(group_col).agg(
        row_count.alias("total_rows"),
        *(
            percent(invalid_count, row_count).alias(name)
            for name, invalid_count in _count_invalid_rows(rules).items()
        ),
    )


def global_score(scorecards: DataFrame, group_col: str) -> DataFrame:
    """Return each scorecard's score (100 minus its mean percentage), grade and count statistics."""
    basis_points = rint(rounded_percent("problems", "total_rows") * 100)
    score = 100 - avg(basis_points) / 100
    return scorecards.groupBy(group_col).agg(
        score.alias("score"),
        assign_band(score, DATASET_GRADE).alias("grade"),
        F.sum("problems").alias("total_problems"),
        avg("problems").alias("mean_problems"),
        median("problems").alias("median_problems"),
        stddev_samp("problems").alias("stddev_problems"),
        F.min("problems").alias("min_problems"),
        F.max("problems").alias("max_problems"),
    )


def rank_dimensions(scorecards: DataFrame, group_col: str, top: int) -> DataFrame:
    """Return each scorecard's `top` worst and best dimensions, breaking ties by reporting order."""
    window = Window.partitionBy(group_col)
    violation_percent = col("percent")
    report_order = array_position(text_array(DIMENSIONS), col("dimension"))
    ranked_df = scorecards.withColumn(
        "percent", rounded_percent("problems", "total_rows")
    ).select(
        group_col,
        "dimension",
        violation_percent,
        greatest(F.round(100 - violation_percent, 2), lit(0.0)).alias("score"),
        percent("problems", F.sum("problems").over(window)).alias("share_percent"),
        row_number()
        .over(window.orderBy(violation_percent.desc(), report_order))
        .alias("worst"),
        row_number()
        .over(window.orderBy(violation_percent, report_order))
        .alias("best"),
    )
    detail_cols = ["dimension", "percent", "score", "share_percent"]
    unpivoted_df = ranked_df.unpivot(
        [group_col, *detail_cols], ["worst", "best"], "side", "rank"
    )
    return unpivoted_df.filter(col("rank") <= top).select(
        group_col, "side", "rank", *detail_cols
    )


def count_defects(
    df: DataFrame, keys: Sequence[ColumnOrName], defects: Mapping[str, Column]
) -> DataFrame:
    """Return one row with `row_count`, `duplicates` and each defect's total, in a single scan.

    `duplicates` counts rows beyond the first for each key. `defects` maps each defect name to an
    expression for its per-row count.
    """
    key_counts_df = df.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        *(F.sum(count.cast("int")).alias(name) for name, count in defects.items()),
    )
    return key_counts_df.agg(
        sum_or_zero("row_count").alias("row_count"),
        sum_or_zero(col("row_count") - 1).alias("duplicates"),
        *(sum_or_zero(name).alias(name) for name in defects),
    )


def compare_versions(
    versions: Mapping[str, DataFrame],
    keys: Sequence[str],
    defects: Mapping[str, Column],
) -> DataFrame:
    """Return each table version's defect counts, score and row loss relative to the first version.

    The score is the row count minus the defect count, as a percentage of rows, floored at 0.
    If a version lacks a column needed by a defect or by the key, the corresponding count is 0.
    """

    def count_version_defects(df: DataFrame) -> DataFrame:
        resolved_defects = {
            name: expr if _can_resolve_columns(df, expr) else lit(0)
            for name, expr in defects.items()
        }
        if _can_resolve_columns(df, *keys):
            return count_defects(df, keys, resolved_defects)
        return count_defects(df, [], resolved_defects).withColumn(
            "duplicates", lit(0).cast("bigint")
        )

    counts_df = union_labelled(
        "version", {name: count_version_defects(df) for name, df in versions.items()}
    )
    row_count = col("row_count")
    base_count = col("base_rows")
    with_base_df = counts_df.agg(
        collect_list(struct("*")).alias("versions"),
        F.max(when(col("version") == next(iter(versions)), row_count)).alias(
            "base_rows"
        ),
    ).select(inline("versions"), base_count)
    defect_count = sum((col(name) for name in defects), col("duplicates"))
    score = rounded_percent(greatest(row_count - defect_count, lit(0)), row_count)
    return with_base_df.withColumns(
        {
            "loss_percent": rounded_percent(base_count - row_count, base_count),
            "score": score,
            "grade": assign_band(score, VERSION_GRADE),
        }
    ).drop("base_rows")


def _can_resolve_columns(df: DataFrame, *columns: ColumnOrName) -> bool:
    """Return whether `df` has every column referenced by the given expressions."""
    try:
        df.select(*columns)
    except AnalysisException as error:
        if error.getCondition().startswith("UNRESOLVED_COLUMN"):
            return False
        raise
    return True


def verify_clean(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    defects: Mapping[str, Column],
    violation_dfs: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Validate a cleaned table, returning `check_name`, `total_rows`, `violations` and `passed`.

    The checks are `extra_keys` (duplicates), the `defects` as in `count_defects`, and one per
    DataFrame in `violation_dfs`, where each row is a violation. Defects are summed within
    partitions and the keys need a separate scan, so `df` should be materialized first.
    """
    counts_df = (
        count_defects(df, [], defects)
        .withColumn("duplicates", lit(count_duplicates(df, keys)).cast("bigint"))
        .withColumnsRenamed({"row_count": "total_rows", "duplicates": "extra_keys"})
        .withColumns(
            {
                name: violation_df.agg(F.count("*")).scalar()
                for name, violation_df in (violation_dfs or {}).items()
            }
        )
    )
    check_names = [name for name in counts_df.columns if name != "total_rows"]
    counts_by_check = explode(
        map_from_arrays(text_array(check_names), array(*check_names))
    )
    return counts_df.select(
        "total_rows", counts_by_check.alias("check_name", "violations")
    ).select(
        "check_name",
        "total_rows",
        "violations",
        (col("violations") == 0).alias("passed"),
    )
