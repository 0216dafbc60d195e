"""Date and `timestamp_ntz` expressions. Results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    make_date,
    octet_length,
    regexp_replace,
    substring,
    translate,
    when,
)

from erario.functions.columns import ColumnOrName, as_column

_YEAR = "((?!0000)[0-9]{4})"
_YEAR_FIRST = _YEAR + "-([0-9]{2})-([0-9]{2})(?= [0-9]{2})"
_DAY_FIRST = "([0-9]{1,2})/([0-9]{1,2})/" + _YEAR
_TIME = "([0-9]{1,2}:[0-9]{2}:[0-9]{2})"

# A single replacement normalizes both formats to year-first, because the unmatched format's capture
# groups are empty. Any other input matches the catch-all alternative and ends up with no digits.
_ANY_TEXT = rf"(?sU)\A(?:\s*(?:{_YEAR_FIRST}|{_DAY_FIRST}) {_TIME}\s*|.*)\z"
_TIMESTAMP_REPLACEMENT = "$1$6-$2$5-$3$4 $7"
_MIN_TIMESTAMP_LENGTH = len("1/1/2000 0:00:00")


def parse_timestamp(column: ColumnOrName) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` or `d/M/yyyy H:mm:ss`, ignoring surrounding whitespace.

    Returns null for anything else, including invalid dates and placeholders such as `0`.
    """
    text = as_column(column)
    candidate = when(octet_length(text) >= _MIN_TIMESTAMP_LENGTH, text)
    return regexp_replace(candidate, _ANY_TEXT, _TIMESTAMP_REPLACEMENT).try_cast(
        "timestamp_ntz"
    )


def month_start(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Return the first day of the month, or null if the year or month is out of range."""
    year, month = as_column(year), as_column(month)
    return make_date(
        when(year.between(1, 9999), year), when(month.between(1, 12), month), lit(1)
    )


def format_path_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a `timestamp_ntz` as `yyyy-MM-dd_HHmmss`, which is path-safe and sorts by time."""
    return translate(substring(as_column(timestamp).cast("string"), 1, 19), " :", "_")
