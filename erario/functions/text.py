"""Column expressions for whitespace, case and accent normalization, and regex matching."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    pandas_udf,
    regexp_replace,
    substring,
    trim,
    upper,
    when,
)

from erario.functions.columns import ColumnOrName, as_column

# The characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def first_and_last_in_range(
    column: ColumnOrName, min_char: str, max_char: str
) -> Column:
    """Check whether the first and last characters are both within an inclusive ASCII range.

    This is several times cheaper than trimming or regex matching, and lets most values skip both.
    """
    text = as_column(column)
    last_byte = substring(text.cast("binary"), -1, 1)
    first_in_range = (text >= min_char) & (text < chr(ord(max_char) + 1))
    return first_in_range & last_byte.between(min_char.encode(), max_char.encode())


def strip(column: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    text = as_column(column)
    return when(first_and_last_in_range(text, "!", "~"), text).otherwise(
        btrim(text, lit(WHITE_SPACE))
    )


def is_blank(column: ColumnOrName) -> Column:
    """Check whether a string is empty or whitespace-only. Returns false for null."""
    text = as_column(column)
    # Skip the expensive Unicode trim for values that start with visible ASCII or are all spaces.
    is_whitespace = (trim(text) == "") | (btrim(text, lit(WHITE_SPACE)) == "")
    return (~text.between("!", "~") & is_whitespace).eqNullSafe(True)


def blank_to_null(column: ColumnOrName, tokens: Sequence[str] = ()) -> Column:
    """Replace blank strings and placeholder `tokens` with null, leaving other values unchanged."""
    is_missing = strip(column).isin("", *tokens) if tokens else is_blank(column)
    return when(~is_missing, as_column(column))


def normalize_text(column: ColumnOrName) -> Column:
    """Trim and uppercase a string, preserving accents."""
    return upper(strip(column))


def matches(column: ColumnOrName, pattern: str) -> Column:
    """Check for a full regex match. Unlike `$`, the end anchor doesn't allow a trailing newline."""
    return as_column(column).rlike(rf"\A(?:{pattern})\z")


def fold_accents(column: ColumnOrName) -> Column:
    """Apply NFD normalization and drop combining marks, so both Ñ and N + tilde become N.

    Spark has no built-in Unicode normalization, so this function uses a pandas UDF. Apply it to
    distinct values to limit the Python overhead.
    """
    nfd_udf = pandas_udf(lambda series: series.str.normalize("NFD"), "string")
    return regexp_replace(nfd_udf(as_column(column)), r"\p{M}+", "")
