"""Parse delimited files with varying encodings, headers and column orders.

`read_headers` takes one binary row per file, such as logged downloads or the `binaryFile` source.
`parse_lines` then parses or rejects each data line. Use `sources.csv` for files too large for a row.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    decode,
    expr,
    get,
    inline_outer,
    is_valid_utf8,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    when,
)

from erario.functions.columns import ColumnOrName, sql_array
from erario.functions.text import blank_to_null, matches, strip
from erario.operators.frames import (
    NUMERIC_TYPES,
    cast_columns,
    with_column_computed_once,
)
from erario.operators.staging import stage
from erario.session import get_shuffle_partitions
from erario.sources.inputs import Schema

QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'

# Default maximum file size, in bytes, to parse in a single task. The session can override it.
PARSE_LIMIT = 8 * 1024 * 1024
PARSE_LIMIT_SETTING = "spark.erario.parseLimitBytes"


@dataclass(frozen=True)
class FileLayout:
    """Expected schema and parsing options for a delimited file.

    Headers are trimmed and matched to `fields` case-insensitively, in any order. A field in
    `header_patterns` maps to the first header containing a match for its regex. Files missing the
    `required` field are rejected. Empty values become null, as do blank ones with `blank_is_null`.
    """

    fields: Schema
    required: str
    separator: str = ","
    header_patterns: Mapping[str, str] = field(default_factory=dict)
    blank_is_null: bool = False


def decode_text(content: Column) -> Column:
    """Decode bytes as UTF-8 and strip any byte order mark, falling back to Latin-1 if invalid."""
    text = content.cast("string")
    return (
        when(~is_valid_utf8(text), decode(content, "ISO-8859-1"))
        .when(text.startswith("\N{BYTE ORDER MARK}"), substr(text, lit(2)))
        .otherwise(text)
    )


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields. Quoted fields may contain separators and escaped (doubled) quotes."""
    escaped_sep = re.escape(separator)
    fields = regexp_extract_all(
        concat(line, lit(separator)),
        lit(f"({QUOTED_FIELD_PATTERN}|[^{escaped_sep}]*+){escaped_sep}"),
    )

    def unquote(text: Column) -> Column:
        unquoted = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
        return when(
            text.startswith('"') & matches(text, QUOTED_FIELD_PATTERN), unquoted
        ).otherwise(text)

    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, escaped_sep)
    )


def read_headers(
    files_df: DataFrame, content_column: str, layout: FileLayout
) -> DataFrame:
    """Replace each file's bytes with its decoded `text`, parsed `header` and an `accepted` flag."""
    first_line = regexp_extract("text", r"\A([^\n]*?)(?:\r?\n|\z)", 1)
    header_names = split_fields(col("first_line"), layout.separator)
    decoded_df = with_column_computed_once(
        files_df, "text", decode_text(col(content_column))
    ).drop(content_column)
    with_header_df = with_column_computed_once(
        decoded_df.withColumn("first_line", first_line),
        "header",
        transform(header_names, lambda name: lower(strip(name))),
    )
    accepted = expr(f"{_header_position_sql(layout.required, layout)} IS NOT NULL")
    return with_header_df.withColumn("accepted", accepted).drop("first_line")


def parse_lines(
    files_df: DataFrame, layout: FileLayout, largest_bytes: int = 0, save: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse `read_headers` output into typed rows and errors, each with file metadata and `line_no`.

    The header is line 1; empty lines are numbered but skipped. Each error has a `column_name`, a
    `raw_value` and a `reason`: `no_header` for a rejected file, `field_count` for a rejected line,
    or `bad_number` for a failed numeric cast, where the value becomes null and the row is kept.

    Files are parsed without a shuffle unless `largest_bytes`, the largest file size, exceeds the
    parse limit. In that case lines are repartitioned first to avoid a straggler task. With `save`,
    the parsed data is materialized eagerly so that neither result is reparsed when read.
    """
    lineage_columns = [*files_df.drop("text", "header", "accepted").columns, "line_no"]
    limit_bytes = int(
        files_df.sparkSession.conf.get(PARSE_LIMIT_SETTING, str(PARSE_LIMIT))
    )
    lines_df = _split_lines(files_df, layout, share_out=largest_bytes > limit_bytes)
    field_exprs = {
        name: get("fields", index) for index, name in enumerate(layout.fields)
    }
    typed_df = cast_fields(
        lines_df.withColumns(field_exprs), layout, col("rejection"), col("line")
    )
    if save:
        typed_df = stage(
            typed_df.select(*lineage_columns, *layout.fields, "_kept", "_problems")
        )
    return typed_df.filter("_kept").select(
        *lineage_columns, *layout.fields
    ), list_problems(typed_df, lineage_columns)


def cast_fields(
    df: DataFrame, layout: FileLayout, reject_reason: Column, raw_line: Column
) -> DataFrame:
    """Cast string columns to the layout's types, adding a `_kept` flag and a `_problems` array."""

    def build_error(column: str, reason: Column, raw_value: Column) -> Column:
        fields = (
            lit(column).alias("column_name"),
            reason.alias("reason"),
            raw_value.alias("raw_value"),
        )
        return when(reason.isNotNull(), struct(*fields))

    numeric_columns = [
        name for name, dtype in layout.fields.items() if dtype in NUMERIC_TYPES
    ]
    errors = [build_error("*", reject_reason, raw_line)]
    for name in numeric_columns:
        cast_failed = reject_reason.isNull() & isnull(name) & isnotnull(f"_raw_{name}")
        errors.append(
            build_error(name, when(cast_failed, "bad_number"), col(f"_raw_{name}"))
        )
    with_raw_df = df.withColumns(
        {f"_raw_{name}": col(name) for name in numeric_columns}
    )
    return cast_columns(with_raw_df, layout.fields).withColumns(
        {"_kept": reject_reason.isNull(), "_problems": array_compact(array(*errors))}
    )


def list_problems(typed_df: DataFrame, columns: Sequence[ColumnOrName]) -> DataFrame:
    """Explode `cast_fields` errors into rows of `columns`, `column_name`, `reason`, `raw_value`."""
    return typed_df.select(*columns, inline_outer("_problems")).filter(
        "reason IS NOT NULL"
    )


def _header_position_sql(name: str, layout: FileLayout) -> str:
    """Return a SQL expression for a field's 1-based position in `header` (null if absent)."""
    if name in layout.header_patterns:
        matches_sql = (
            f"transform(header, name -> name RLIKE r'{layout.header_patterns[name]}')"
        )
        return f"int(nullif(array_position({matches_sql}, true), 0))"
    return f"int(nullif(array_position(header, r'{name}'), 0))"


def _split_lines(files_df: DataFrame, layout: FileLayout, share_out: bool) -> DataFrame:
    """Explode files into rows with `line_no`, `line`, `fields` in layout order and `rejection`."""

    def get_field(position: Column) -> Column:
        cell = try_element_at("cells", position)
        return blank_to_null(cell) if layout.blank_is_null else when(cell != "", cell)

    positions = sql_array(_header_position_sql(name, layout) for name in layout.fields)
    index = col("index")
    line = col("line")
    accepted = col("accepted")
    lines_df = (
        files_df.withColumns({"width": size("header"), "positions": positions})
        .select("*", posexplode_outer(split("text", r"\r?\n")).alias("index", "line"))
        .filter(when(accepted, (index > 0) & (line != "")).otherwise(index == 0))
        .drop("text", "header")
    )
    if share_out:
        lines_df = lines_df.repartition(get_shuffle_partitions(lines_df.sparkSession))
    field_count_mismatch = size("cells") != col("width")
    return with_column_computed_once(
        lines_df, "cells", split_fields(line, layout.separator)
    ).withColumns(
        {
            "line_no": index.cast("bigint") + 1,
            "fields": transform("positions", get_field),
            "rejection": when(~accepted, "no_header").when(
                field_count_mismatch, "field_count"
            ),
        }
    )
