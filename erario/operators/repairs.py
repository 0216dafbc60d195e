"""Cleaning steps: drop, fill, correct and flag. Run a list of them with `cleaning.clean`.

Statistics are computed over the rows remaining when the step runs. A step that logs one rule
per column takes a `name` template, in which `{COLUMN}` and `{Column}` are replaced with the
uppercase and capitalised column name.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from erario.functions.codes import map_codes
from erario.functions.columns import ColumnOrName, any_of
from erario.functions.text import normalize_text
from erario.operators.checks import (
    check_allowed,
    check_compare,
    check_equal,
    check_not_negative,
    check_required,
)
from erario.operators.cleaning import Cleaning, Step
from erario.operators.frames import with_column_computed_once
from erario.operators.groups import (
    pack_key_columns,
    hash_columns,
    keep_first,
    compute_column_modes,
)
from erario.operators.id_sets import build_membership_transform
from erario.operators.joins import lookup_join
from erario.operators.quantiles import group_quantiles, table_quantiles, upper_fence
from erario.operators.rules import (
    ACCURACY,
    COMPLETENESS,
    CONSISTENCY,
    REASONABLENESS,
    UNIQUENESS,
    VALIDITY,
    Rule,
)
from erario.operators.staging import stage

_MEDIAN = {"median": 0.5}


def _format_rule_name(template: str, column: str) -> str:
    return template.format(COLUMN=column.upper(), Column=column.capitalize())


def derive(**columns: Column) -> Step:
    """Add or recompute columns without logging."""
    return lambda cleaning: cleaning.derive(columns)


def derive_expensive(name: str, value: Column) -> Step:
    """Like `derive`, but evaluate one expensive column only once for later steps to check."""
    return lambda cleaning: cleaning.transform(
        lambda df: with_column_computed_once(df, name, value)
    )


def discard(*columns: str) -> Step:
    """Drop columns without logging."""
    return lambda cleaning: cleaning.transform(lambda df: df.drop(*columns))


def extract(*columns: str) -> Step:
    """Materialize a projection of the remaining rows for later steps to read instead of full rows."""
    names = list(dict.fromkeys(columns))
    return lambda cleaning: cleaning.with_extract(stage(cleaning.rows.select(*names)))


def standardize(*columns: str) -> Step:
    """Trim and uppercase string columns without logging."""
    return derive(**{column: normalize_text(column) for column in columns})


def log_violations(name: str, dimension: str, violation: Column) -> Step:
    """Count the rows that fail a check without dropping them."""
    return lambda cleaning: cleaning.log(Rule(name, dimension, violation))


def drop_invalid(name: str, dimension: str, violation: Column) -> Step:
    """Drop the rows that fail a check."""
    return lambda cleaning: cleaning.drop(Rule(name, dimension, violation))


def drop_nulls(*columns: str, name: str = "{COLUMN}_null") -> Step:
    """Drop rows with a null in any of `columns`, logging one rule per column."""

    def step(cleaning: Cleaning) -> Cleaning:
        for column in columns:
            rule = Rule(
                _format_rule_name(name, column), COMPLETENESS, check_required(column)
            )
            cleaning = cleaning.drop(rule)
        return cleaning

    return step


def _drop_duplicates_in_place(
    cleaning: Cleaning,
    name: str,
    keys: Sequence[ColumnOrName],
    row_id: str,
    action: str,
) -> Cleaning:
    """Deduplicate without shuffling full rows, finding each key's first row from keys and IDs alone."""
    has_extract = cleaning.has_extract([row_id, *keys])
    source_df = cleaning.extract if has_extract else cleaning.rows
    key_columns = {
        f"_key_{index}": key
        for index, key in enumerate(pack_key_columns(source_df, keys))
    }
    keys_df = source_df.withColumns(key_columns).select(row_id, *key_columns)
    flag_first = build_membership_transform(
        keep_first(keys_df, list(key_columns), [row_id]), row_id, "_is_first"
    )
    return (
        cleaning.transform(flag_first)
        .drop(Rule(name, UNIQUENESS, ~col("_is_first")), action)
        .transform(lambda df: df.drop("_is_first"))
        .with_extract(
            flag_first(source_df).filter("_is_first").drop("_is_first")
            if has_extract
            else None
        )
    )


def dedup_rows(
    name: str, row_id: str, ignore: Collection[str] = (), in_place: bool = False
) -> Step:
    """Deduplicate on all columns except `row_id` and `ignore`, keeping the lowest `row_id`.

    With `in_place`, only row hashes and IDs are shuffled; `row_id` must be a unique integer.
    """
    action = "drop all but the first copy"

    def step(cleaning: Cleaning) -> Cleaning:
        df = cleaning.rows
        dedup_columns = [
            column for column in df.columns if column not in (row_id, *ignore)
        ]
        keys = hash_columns(df, dedup_columns)
        if in_place:
            return _drop_duplicates_in_place(cleaning, name, keys, row_id, action)
        return cleaning.keep(keep_first(df, keys, [row_id]), name, UNIQUENESS, action)

    return step


def dedup_keys(
    name: str,
    keys: Sequence[str],
    row_id: str,
    after: Step | None = None,
    in_place: bool = False,
) -> Step:
    """Deduplicate on `keys` (null-safe), keeping the lowest `row_id`, which must be unique.

    `after` is a `dedup_rows` step to log before this one. Exact duplicates share a key and are
    dropped anyway, so full rows are compared only when the log is requested.

    Every column read downstream is sorted and shuffled with the key. For wide rows, `in_place`
    avoids this at the cost of an extra pass over the keys; it requires an integer `row_id`.
    """
    action = "drop all but the first row of the key"

    def step(cleaning: Cleaning) -> Cleaning:
        logged = after(cleaning) if after else cleaning
        if in_place:
            return _drop_duplicates_in_place(logged, name, keys, row_id, action)
        return logged.keep(
            keep_first(cleaning.rows, keys, [row_id]), name, UNIQUENESS, action
        )

    return step


def _fill_nulls(column: str, value: Column, action: str) -> Step:
    rule = Rule(f"{column.upper()}_null", COMPLETENESS, check_required(column))
    return lambda cleaning: cleaning.correct(rule, column, value, action)


def fill_constant(column: str, value: object) -> Step:
    """Replace nulls with a fixed value."""
    return _fill_nulls(column, lit(value), f"fill with {value!r}")


def fill_template(column: str, prefix: str, source: str) -> Step:
    """Replace nulls with `prefix` followed by the `source` column, unless `source` is also null."""
    value = concat(lit(prefix), col(source).cast("string"))
    return _fill_nulls(column, value, f"fill with {prefix!r} and {source}")


def fill_mode(*columns: str) -> Step:
    """Replace nulls with the column's mode, using the smallest value on ties."""

    def step(cleaning: Cleaning) -> Cleaning:
        for column, mode in compute_column_modes(cleaning.rows, columns).items():
            cleaning = _fill_nulls(column, lit(mode), "fill with the commonest value")(
                cleaning
            )
        return cleaning

    return step


def _with_group_medians(
    df: DataFrame,
    source_df: DataFrame,
    by: Sequence[str],
    violations: Mapping[str, Column],
) -> DataFrame:
    """Add `_median_<column>`, the group median of valid `source_df` values, to at least the invalid rows."""
    needs_imputation = any_of(violations.values())
    valid_values = (
        F.when(~violation, col(column)).alias(column)
        for column, violation in violations.items()
    )
    valid_df = source_df.select(*by, needs_imputation.alias("_needy"), *valid_values)
    if not by:
        medians = table_quantiles(valid_df, list(violations), _MEDIAN)
        return df.withColumns(
            {f"_median_{name}": lit(medians[name]["median"]) for name in violations}
        )
    non_null_keys_df = valid_df.dropna(subset=list(by))
    medians = group_quantiles(
        non_null_keys_df, list(violations), _MEDIAN, by, needed=col("_needy")
    )
    pivot_columns = (
        F.max(F.when(col("measure") == name, col("median"))).alias(f"_median_{name}")
        for name in violations
    )
    return lookup_join(
        df,
        medians.groupBy(*by).agg(*pivot_columns),
        by,
        validate=False,
        needed=needs_imputation,
    )


def _impute_group_median(
    name: str,
    dimension: str,
    columns: Sequence[str],
    by: Sequence[str],
    is_invalid: Callable[[str], Column],
    fallback: float,
) -> Step:
    """Replace invalid values with the median of the valid values in their group."""
    action = f"set to the median by {', '.join(by)}" if by else "set to the median"
    rules = {
        column: Rule(_format_rule_name(name, column), dimension, is_invalid(column))
        for column in columns
    }
    median_columns = {column: f"_median_{column}" for column in columns}

    def step(cleaning: Cleaning) -> Cleaning:
        if not columns:
            return cleaning
        source_df = cleaning.rows
        violations = {column: rule.violation for column, rule in rules.items()}
        cleaning = cleaning.transform(
            lambda df: _with_group_medians(df, source_df, by, violations)
        )
        for column, rule in rules.items():
            median = coalesce(median_columns[column], lit(float(fallback)))
            cleaning = cleaning.correct(rule, column, median, action)
        return cleaning.transform(lambda df: df.drop(*median_columns.values()))

    return step


def fill_median(
    columns: Sequence[str], by: Sequence[str] = (), fallback: float = 0
) -> Step:
    """Replace nulls with the group median, or `fallback` if there is no median or the key is null."""
    return _impute_group_median(
        "{COLUMN}_null", COMPLETENESS, columns, by, check_required, fallback
    )


def replace_with_median(
    name: str,
    columns: Sequence[str],
    by: Sequence[str] = (),
    is_invalid: Callable[[str], Column] = check_not_negative,
    fallback: float = 0,
) -> Step:
    """Replace invalid values (negatives by default) with the median of their group's valid values."""
    return _impute_group_median(name, ACCURACY, columns, by, is_invalid, fallback)


def replace_with_mode(name: str, column: str, allowed_values: Collection) -> Step:
    """Replace null and disallowed values with the mode of the valid values, or null if there are none."""

    def step(cleaning: Cleaning) -> Cleaning:
        rule = Rule(name, ACCURACY, check_allowed(column, allowed_values))
        mode = compute_column_modes(cleaning.rows.filter(~rule.violation), [column])[
            column
        ]
        return cleaning.correct(
            rule, column, lit(mode), "set to the commonest valid value"
        )

    return step


def replace_with_default(
    name: str, column: str, allowed_values: Collection, default: object
) -> Step:
    """Replace null and disallowed values with `default`."""
    rule = Rule(name, VALIDITY, check_allowed(column, allowed_values))
    return lambda cleaning: cleaning.correct(
        rule, column, lit(default), f"set to {default!r}"
    )


def clip_to_lower_bound(name: str, column: str, floor: str) -> Step:
    """Clip `column` to the lower bound in the `floor` column, if positive. Nulls are preserved."""
    rule = Rule(name, ACCURACY, check_compare(floor, column, where=col(floor) > 0))
    return lambda cleaning: cleaning.correct(
        rule, column, col(floor), f"raise to {floor}"
    )


def sync_redundant_column(source: str, target: str) -> Step:
    """Overwrite the redundant `target` column with `source`, including nulls."""
    rule = Rule(
        f"{source.upper()}_vs_{target.upper()}",
        CONSISTENCY,
        check_equal(target, source),
    )
    return lambda cleaning: cleaning.correct(
        rule, target, col(source), f"copy from {source}"
    )


def relabel(name: str, code: str, label: str, labels: Mapping[str, str]) -> Step:
    """Overwrite the `label` column by looking up the `code` column in `labels`."""
    expected_label = map_codes(code, labels)
    rule = Rule(name, CONSISTENCY, check_equal(label, expected_label))
    return lambda cleaning: cleaning.correct(
        rule, label, expected_label, f"set from {code}"
    )


def rebuild_key(
    name: str, dimension: str, key: str, composite_key: Column, when: Column
) -> Step:
    """Replace the stored `key` with `composite_key` in rows matching the `when` predicate."""
    rule = Rule(name, dimension, when)
    return lambda cleaning: cleaning.correct(
        rule, key, composite_key, "rebuild from the codes"
    )


def _outlier_rules(
    values_df: DataFrame, columns: Sequence[str], spread: float
) -> dict[str, Rule]:
    """Build an outlier rule per column. Callers materialize `values_df` to avoid recomputing it per pass."""
    rules = {}
    for column, quartiles in table_quantiles(
        values_df, columns, {"q1": 0.25, "q3": 0.75}
    ).items():
        threshold = (
            None
            if quartiles["q1"] is None
            else upper_fence(quartiles["q1"], quartiles["q3"], spread)
        )
        is_outlier = check_compare(column, lit(threshold))
        rules[column] = Rule(f"{column.upper()}_outlier", REASONABLENESS, is_outlier)
    return rules


def flag_outliers(*columns: str, spread: float) -> Step:
    """Add an `outlier_<column>` flag: 1 for values above Q3 + `spread` * IQR, otherwise 0.

    Quartiles take several passes, so full rows are materialized unless an `extract` has the columns.
    """

    def step(cleaning: Cleaning) -> Cleaning:
        if cleaning.has_extract(columns):
            values_df = cleaning.extract
        else:
            cleaning = cleaning.saved()
            values_df = cleaning.rows
        for column, rule in _outlier_rules(values_df, columns, spread).items():
            add_flag = derive(**{f"outlier_{column}": rule.violation.cast("int")})
            cleaning = add_flag(cleaning).log(rule)
        return cleaning

    return step


def drop_outliers(*columns: str, spread: float) -> Step:
    """Drop rows above Q3 + `spread` * IQR, computed for each column in turn over the remaining rows."""

    def step(cleaning: Cleaning) -> Cleaning:
        values_df = stage(cleaning.rows.select(*columns))
        for column in columns:
            rule = _outlier_rules(values_df, [column], spread)[column]
            values_df = values_df.filter(~rule.violation)
            cleaning = cleaning.drop(rule)
        return cleaning

    return step
