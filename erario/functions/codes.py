"""Column expressions for zero-padded codes and composite keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    create_map,
    greatest,
    lit,
    lpad,
    regexp_replace,
    regexp_substr,
    substring,
    try_element_at,
    when,
)

from erario.functions.columns import ColumnOrName, as_column, let
from erario.functions.text import WHITE_SPACE, first_and_last_in_range

# Null placeholders that exporters write in code columns.
MISSING_CODES = ("", "nan", "None")


def normalize_code(column: ColumnOrName, width: int) -> Column:
    """Trim a code, drop a trailing `.0` and left-pad it with zeros. Missing codes become null.

    Codes longer than `width` are never truncated, as that could make an invalid code look valid.
    """

    def zero_pad(code: Column) -> Column:
        return lpad(code, greatest(F.length(code), lit(width)), "0")

    def clean_and_pad(code: Column) -> Column:
        return when(
            ~code.isin(*MISSING_CODES), zero_pad(regexp_replace(code, r"\.0\z", ""))
        )

    text = as_column(column).cast("string")
    # Fast path: nearly all codes are plain digits and only need padding.
    fast_path = when(
        first_and_last_in_range(text, "0", "9") & ~text.endswith(".0"), zero_pad(text)
    )
    return fast_path.otherwise(let(btrim(text, lit(WHITE_SPACE)), clean_and_pad))


def compose_key(
    parts: Sequence[ColumnOrName], width: int, missing: str | None = None
) -> Column:
    """Concatenate padded codes. Missing parts use `missing` if set, or else make the key null."""
    return concat(
        *(coalesce(normalize_code(part, width), lit(missing)) for part in parts)
    )


def key_prefix(column: ColumnOrName, length: int) -> Column:
    """Extract the parent code from a composite key, such as the department from a geo key."""
    return substring(as_column(column), 1, length)


def map_codes(column: ColumnOrName, labels: Mapping[str, str]) -> Column:
    """Map codes to labels, returning null for unmapped codes."""
    map_args = (lit(item) for pair in labels.items() for item in pair)
    return try_element_at(create_map(*map_args), as_column(column))


def extract_year(column: ColumnOrName) -> Column:
    """Extract the first four consecutive digits of a file name as an integer, or null if absent."""
    return regexp_substr(as_column(column), lit("[0-9]{4}")).cast("int")
