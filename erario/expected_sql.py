"""DuckDB reference queries that the tests compare job output against.

Each query is named after its job and stored in a `sql` directory next to it. The queries use simple
windows or aggregates where the Spark code needs a more complex approach to scale. In the SQL files,
`$name` expands to another query as a subquery, and `@name(a, b)` to one of the macros below.
"""

import re
from pathlib import Path

_SPACE = r"[\s\p{Z}\x{0B}\x{85}]+"
_STRIP = f"regexp_replace(#1, '^{_SPACE}|{_SPACE}$', '', 'g')"
_CODE = _STRIP.replace("#1", "#1::VARCHAR")
_NORMALIZED_CODE = rf"regexp_replace({_CODE}, '\.0$', '')"

_EXPRESSIONS = {
    "strip": _STRIP,
    "null_cells": "len([UNPACK(COLUMNS(*)::VARCHAR)]) - list_count([UNPACK(COLUMNS(*)::VARCHAR)])",
    "pad": f"""CASE WHEN {_CODE} NOT IN ('', 'nan', 'None')
        THEN repeat('0', #2 - length({_NORMALIZED_CODE})) || {_NORMALIZED_CODE} END""",
    "percent": "coalesce(100::DOUBLE * (#1) / nullif(#2, 0), 0)",
    "percent2": "coalesce(round_even(10000::DOUBLE * (#1) / nullif(#2, 0), 0) / 100, 0)",
    "cents": "coalesce(sum((#1)::DECIMAL(38, 2)), 0)::DECIMAL(38, 2)",
    "number": r"CASE WHEN regexp_full_match(#1, ' *-?\d+(\.\d+)? *') THEN trim(#1)::DOUBLE END",
    "whole": r"try_cast(nullif(regexp_extract(#1, '^ *(-?\d+)(\.0+)? *$', 1), '') AS #2)",
    "time": rf"""CASE
        WHEN regexp_full_match({_STRIP}, '\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime({_STRIP}, '%Y-%m-%d %H:%M:%S')
        WHEN regexp_full_match({_STRIP}, '\d\d?/\d\d?/\d\d\d\d \d\d?:\d\d:\d\d')
            THEN try_strptime({_STRIP}, '%d/%m/%Y %H:%M:%S') END""",
}


def sql_files() -> dict[str, Path]:
    """Map query names to SQL files. A leading underscore marks a shared subquery, not a job."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def expected_sql(name: str) -> str:
    """Return a job's fully expanded query, which reads views named after the input tables."""

    def expand_macro(match: re.Match) -> str:
        args = [arg.strip() for arg in match[2].split(",")]
        return re.sub(
            r"#(\d)", lambda param: args[int(param[1]) - 1], _EXPRESSIONS[match[1]]
        )

    sql = sql_files()[name].read_text(encoding="utf-8")
    sql = re.sub(r"@(\w+)\(([^()]*)\)", expand_macro, sql)
    return re.sub(r"\$(\w+)", lambda match: f"(\n{expected_sql(match[1])})", sql)
