"""Helpers for building expressions over multiple columns."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, lit, transform

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a top-level column name to a Column. Column inputs are returned unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often `func` references it.

    Spark otherwise inlines a subexpression at every reference. With nesting, the generated
    methods quickly become too large for the JVM to compile, which slows down the whole stage.
    """
    return transform(array(value), func)[0]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, list(conditions) or [lit(False)])


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must not evaluate to null."""
    return reduce(
        operator.add, (condition.cast("int") for condition in conditions), lit(0)
    )


def sql_array(expressions: Iterable[str]) -> Column:
    """Build an array column from any number of SQL expressions with a single `F.expr` call."""
    return expr(f"array({', '.join(expressions)})")


def text_array(values: Iterable[str]) -> Column:
    """Build an array column of string literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return sql_array(f"'{value}'" for value in escaped).cast("array<string>")
