"""Joins that prevent row fan-out, and join coverage metrics.

Join keys containing a null never match, except in `null_safe_join`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    first,
    struct,
    to_json,
    when,
    xxhash64,
)

from erario.functions.columns import quoted
from erario.functions.numbers import percent
from erario.operators.checks import check_required
from erario.operators.frames import union_labelled
from erario.operators.groups import sum_or_zero
from erario.operators.staging import prepare_lookup_with_metrics

LEFT, RIGHT = "left", "right"


class DuplicateKeyError(ValueError):
    """Raised when a lookup table contains duplicate join keys."""


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    validate: bool = True,
    needed: Column | None = None,
) -> DataFrame:
    """Left join to the lookup table `right`, leaving its columns null for unmatched rows.

    Raises DuplicateKeyError if `right` has duplicate keys; pass `validate=False` if it is already
    grouped by `on`. Rows where `needed` is false may be left unmatched to avoid shuffling them.
    """
    non_null_df = right.dropna(subset=list(on))
    lookup, metrics = (
        _prepare_unique_lookup(non_null_df, on)
        if validate
        else prepare_lookup_with_metrics(non_null_df)
    )
    if needed is None or metrics["is_broadcast"]:
        return join_prepared_lookup(left, lookup, on)
    joined_df = join_prepared_lookup(left.filter(needed), lookup, on)
    return joined_df.unionByName(
        left.filter(~needed.eqNullSafe(True)), allowMissingColumns=True
    )


def join_prepared_lookup(
    left: DataFrame, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join to a lookup already materialized by `prepare_lookup`. Its keys must be unique."""
    # Spark splits skewed partitions in a shuffle join only if no downstream step reuses the
    # partitioning. Adding a hash to the join key prevents that reuse.
    left_types = dict(left.dtypes)
    key_hash = xxhash64(*(col(name).try_cast(left_types[name]) for name in on))
    hashed_left, hashed_lookup = (
        df.withColumn("_hash", key_hash) for df in (left, lookup)
    )
    joined_df = hashed_left.join(hashed_lookup, ["_hash", *on], "left")
    value_cols = [name for name in lookup.columns if name not in on]
    return joined_df.selectExpr(*map(quoted, [*left.columns, *value_cols]))


def _prepare_unique_lookup(
    df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, dict[str, object]]:
    """Run `prepare_lookup_with_metrics` and validate key uniqueness in the same pass."""
    value_aggs = (
        first(quoted(name)).alias(name) for name in df.columns if name not in on
    )
    duplicate_key = when(col("_rows") > 1, to_json(struct(*on)))
    lookup, metrics = prepare_lookup_with_metrics(
        df.groupBy(*on).agg(count("*").alias("_rows"), *value_aggs),
        repeated=F.min(duplicate_key),
    )
    if metrics["repeated"]:
        raise DuplicateKeyError(f"a lookup key repeats: {metrics['repeated']}")
    return lookup.drop("_rows"), metrics


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Perform a `left_semi` or `left_anti` join using null-safe key equality."""
    join_condition = " AND ".join(
        f"l.{quoted(name)} <=> r.{quoted(name)}" for name in on
    )
    return left.alias("l").join(right.alias("r"), expr(join_condition), how)


def _count_keys_by_side(
    left: DataFrame, right: DataFrame, on: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the `left_rows` and `right_rows` counts for each key in either DataFrame.

    A union needs one shuffle of pre-aggregated keys, whereas a join would need two.
    """
    counts = (
        count_if(col("side") == side).alias(f"{side}_rows") for side in (LEFT, RIGHT)
    )
    return (
        union_labelled("side", {LEFT: left, RIGHT: right})
        .groupBy(*on)
        .agg(*counts, *extra_aggs)
    )


def join_coverage(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return a one-row summary of matched and unmatched left rows and distinct keys per side."""
    has_key = ~check_required(*on)
    in_left = has_key & (col("left_rows") > 0)
    in_right = has_key & (col("right_rows") > 0)
    left_count = sum_or_zero("left_rows")
    matched_count = sum_or_zero(when(in_right, col("left_rows")))
    return _count_keys_by_side(left.select(*on), right.select(*on), on).agg(
        left_count.alias("left_rows"),
        matched_count.alias("matched_rows"),
        (left_count - matched_count).alias("unmatched_rows"),
        count_if(in_left).alias("left_keys"),
        count_if(in_right).alias("right_keys"),
        count_if(in_left & in_right).alias("shared_keys"),
        percent(matched_count, left_count).alias("match_percent"),
    )


def find_unmatched_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], row_id: str
) -> DataFrame:
    """Return keys found on only one side, with `side`, `row_count` and minimum id (`first_id`)."""
    counts = _count_keys_by_side(
        left, right, on, F.min(row_id).alias("first_id")
    ).dropna(subset=list(on))
    side = when(col("right_rows") == 0, LEFT).when(col("left_rows") == 0, RIGHT)
    row_count = col("left_rows") + col("right_rows")
    labelled_keys = counts.select(
        *on, side.alias("side"), row_count.alias("row_count"), "first_id"
    )
    return labelled_keys.dropna(subset="side")


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, on: Sequence[str], row_id: str
) -> DataFrame:
    """Return `child` keys missing from `parent`, each with its `row_count` and `first_id`."""
    child_keys = child.select(*on, col(row_id).alias("_id"))
    unmatched_keys = find_unmatched_keys(child_keys, parent.select(*on), on, "_id")
    return unmatched_keys.filter(col("side") == LEFT).drop("side")
