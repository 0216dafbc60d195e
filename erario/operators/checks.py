"""Row-level data quality checks. Each returns a non-null column that is true if the row *fails*.

Each check defines its own null handling: nulls fail equality and membership checks and pass
comparisons, unless an argument specifies otherwise.
"""

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from erario.functions.columns import ColumnOrName, any_of, as_column
from erario.functions.numbers import exceeds
from erario.functions.text import is_blank, matches


def _null_passes(violation: Column) -> Column:
    return coalesce(violation, lit(False))


def _null_fails(violation: Column) -> Column:
    return coalesce(violation, lit(True))


def check_required(*columns: ColumnOrName, blank_fails: bool = False) -> Column:
    """Flag rows where any of the columns is null, or blank if `blank_fails` is set."""
    is_missing = any_of(as_column(column).isNull() for column in columns)
    if blank_fails:
        is_missing |= any_of(
            is_blank(as_column(column).cast("string")) for column in columns
        )
    return is_missing


def check_range(
    column: ColumnOrName, low: float, high: float, *, null_fails: bool
) -> Column:
    """Flag values outside the inclusive bounds."""
    out_of_range = ~as_column(column).between(low, high)
    return _null_fails(out_of_range) if null_fails else _null_passes(out_of_range)


def check_not_negative(*columns: ColumnOrName) -> Column:
    """Flag rows where any of the columns is negative."""
    return _null_passes(any_of(as_column(column) < 0 for column in columns))


def check_positive(*columns: ColumnOrName) -> Column:
    """Flag rows where any of the columns is zero or negative."""
    return _null_passes(any_of(as_column(column) <= 0 for column in columns))


def check_not_zero(*columns: ColumnOrName) -> Column:
    """Flag rows where any of the columns is zero."""
    return _null_passes(any_of(as_column(column) == 0 for column in columns))


def check_allowed(column: ColumnOrName, allowed_values: Collection) -> Column:
    """Flag values that are null or not in `allowed_values`."""
    return _null_fails(~as_column(column).isin(*allowed_values))


def check_format(
    column: ColumnOrName, pattern: str, *, optional: bool = False
) -> Column:
    """Flag strings that do not fully match `pattern`. An `optional` field may be null or blank."""
    if optional:
        return _null_passes(~is_blank(column) & ~matches(column, pattern))
    return _null_fails(~matches(column, pattern))


def check_length(column: ColumnOrName, length: int) -> Column:
    """Flag strings that are null or not exactly `length` characters long."""
    return _null_fails(F.length(as_column(column)) != length)


def check_parsable(
    column: ColumnOrName, parse: Callable[[ColumnOrName], Column]
) -> Column:
    """Flag strings that are null or that `parse` (e.g. `to_number`, `parse_timestamp`) rejects."""
    return parse(column).isNull()


def check_compare(
    value: ColumnOrName,
    limit: ColumnOrName,
    factor: float = 1,
    where: Column | None = None,
) -> Column:
    """Flag rows matching `where` in which `value` exceeds `factor` times `limit`.

    A limit given by column name is compared exactly. A computed limit allows for rounding error.
    """
    if factor == 1 and isinstance(limit, str):
        exceeds_limit = as_column(value) > as_column(limit)
    else:
        exceeds_limit = exceeds(
            as_column(value).cast("double"), as_column(limit).cast("double") * factor
        )
    return _null_passes(exceeds_limit if where is None else where & exceeds_limit)


def check_equal(actual: ColumnOrName, expected: ColumnOrName) -> Column:
    """Flag values that differ from a redundant or derived column. Two nulls count as unequal."""
    return _null_fails(as_column(actual) != as_column(expected))


def check_implies(condition: Column, requirement: Column) -> Column:
    """Flag rows where `condition` is true and `requirement` is not. Nulls count as false."""
    return _null_passes(condition) & _null_fails(~requirement)


def check_ratio(
    part: ColumnOrName, total: ColumnOrName, min_pct: float, max_pct: float
) -> Column:
    """Flag rows where `part` is outside `min_pct` to `max_pct` percent of a positive `total`."""
    total = as_column(total)
    out_of_range = exceeds(total * (min_pct / 100), part) | exceeds(
        part, total * (max_pct / 100)
    )
    return _null_passes((total > 0) & out_of_range)


def check_date_window(
    timestamp: ColumnOrName, first_year: ColumnOrName, last_year: ColumnOrName
) -> Column:
    """Flag timestamps before `first_year` or after `last_year`; all of 31 December is in range."""
    year = F.year(as_column(timestamp))
    return _null_passes((year < as_column(first_year)) | (year > as_column(last_year)))


def check_event_order(earlier: ColumnOrName, later: ColumnOrName) -> Column:
    """Flag rows where `later` is strictly before `earlier`."""
    return _null_passes(as_column(later) < as_column(earlier))
