"""Denormalize the survey's five separately published tables into a flat answers table.

Each line of an answer file becomes one row. The unit, statistics, question and form lookups add
attributes, including the redundant `_1` columns that should match the answer's own values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    col,
    isnull,
    lit,
    map_from_arrays,
    max_by,
    size,
    struct,
    when,
)

from erario.functions.columns import text_array
from erario.operators.joins import lookup_join
from erario.operators.numbering import add_line_ids
from erario.plans.datasets import ROW_NO, SOURCE_FILE, SURVEY_REDUNDANT_COLUMNS
from erario.plans.loading.files import LINE, newest_downloads, quarantine
from erario.session import run_concurrently
from erario.sources.delimited import FileLayout, parse_lines, read_headers
from erario.sources.folders import resolve_output_root
from erario.sources.inputs import SURVEY_FIELDS, read_input
from erario.sources.tables import publish


@dataclass(frozen=True)
class LookupSpec:
    """A lookup table's join `key` and its mapping from output columns to source `headers`."""

    key: Sequence[str]
    headers: Mapping[str, str]


def _identity_mapping(*names: str) -> dict[str, str]:
    return {name: name for name in names}


_UNIT_KEY = ("sec_ejec", "ano_aplicacion", "periodo")

ANSWER_TABLE = "respuestas"
LOOKUP_SPECS = {
    "entidad_estado": LookupSpec(
        _UNIT_KEY,
        _identity_mapping("estado", "clasificacion", "correo")
        | _identity_mapping("usuario_creacion_fecha", "usuario_fecha_envio")
        | _identity_mapping("ind_resol_alcal_adjunto", "fecha_resol_alcal_adjunto")
        | {"sec_ejec_1": "sec_ejec"},
    ),
    "estadistica": LookupSpec(
        (*_UNIT_KEY, "formulario_id"),
        _identity_mapping("ano_estadistica", "ano_estadistica_desc", "mes_estadistica"),
    ),
    "preguntas": LookupSpec(
        ("ano_aplicacion", "pregunta_id"), {"formulario_id_1": "formulario_id"}
    ),
    "formulario": LookupSpec(
        ("ano_aplicacion", "formulario_id"), {"estado_registro_1": "estado_registro"}
    ),
}

# Blanks and unparseable dates are preserved so that quality diagnostics can count them.
LAYOUT = FileLayout(
    {
        name: dtype
        for name, dtype in SURVEY_FIELDS.items()
        if name not in SURVEY_REDUNDANT_COLUMNS.values()
    },
    required="pregunta_id",
)

# Sort order used to select the latest version of a republished key.
VERSION_ORDER = ("fecha_descarga", "download_id", "line_no")


def check_headers(files: DataFrame) -> DataFrame:
    """Mark files with all key headers as `accepted`, and list missing lookup headers in `lacks`."""

    def find_missing_headers(headers_by_table: Mapping[str, Sequence[str]]) -> Column:
        header_arrays = array(*map(text_array, headers_by_table.values()))
        expected = map_from_arrays(text_array(headers_by_table), header_arrays)[
            col("tabla")
        ]
        return array_except(expected, "header")

    keys = {ANSWER_TABLE: [LAYOUT.required]} | {
        name: spec.key for name, spec in LOOKUP_SPECS.items()
    }
    attributes = {
        name: list(spec.headers.values()) for name, spec in LOOKUP_SPECS.items()
    }
    return files.withColumns(
        {
            "accepted": size(find_missing_headers(keys)) == 0,
            "lacks": find_missing_headers(attributes),
        }
    )


def flatten_answers(lines: DataFrame) -> DataFrame:
    """Join the stored lines of all five tables into exactly one row per answer.

    Each lookup column uses the latest row for its key among files that have the header, so an
    empty cell stays null. `missing_parts` lists the lookup tables with no match for the answer.
    """
    lookup_columns = {
        column for spec in LOOKUP_SPECS.values() for column in spec.headers
    }
    answer_columns = [name for name in SURVEY_FIELDS if name not in lookup_columns]
    answers = lines.filter(col("tabla") == ANSWER_TABLE).select(*LINE, *answer_columns)
    flattened = add_line_ids(answers, ["resource_id"], "line_no", ROW_NO)

    def get_latest_value(header: str) -> Column:
        version = when(~array_contains("lacks", header), struct(*VERSION_ORDER))
        return max_by(header, version)

    for name, spec in LOOKUP_SPECS.items():
        aggregates = (
            get_latest_value(header).alias(column)
            for column, header in spec.headers.items()
        )
        lookup = lines.filter(col("tabla") == name).groupBy(*spec.key).agg(*aggregates)
        flattened = lookup_join(
            flattened, lookup.withColumn(name, lit(True)), spec.key, validate=False
        )
    unmatched_tables = array_compact(
        array(*(when(isnull(name), name) for name in LOOKUP_SPECS))
    )
    return flattened.select(
        ROW_NO, *SURVEY_FIELDS, *LINE, unmatched_tables.alias("missing_parts")
    )


def survey_flatten_sources(
    spark: SparkSession, input_dir: str, root: str | None = None
) -> DataFrame:
    """Flatten the downloaded survey tables and publish the answers for cleaning.

    The output has exactly the columns of `survey_answers`, so cleaning never treats lineage as
    data. Each row's file, line and `missing_parts` are published separately as `survey_lineage`.
    """
    output_root = resolve_output_root(spark, root)
    downloads = read_input(spark, input_dir, "survey_downloads")
    table_downloads = downloads.filter(col("tabla").isin(ANSWER_TABLE, *LOOKUP_SPECS))
    files, max_file_bytes = newest_downloads(table_downloads, keep=["tabla"])
    checked_files = check_headers(read_headers(files, "contenido", LAYOUT))
    lines, parse_errors = parse_lines(checked_files, LAYOUT, max_file_bytes, save=True)
    flattened = flatten_answers(lines)
    rejected = parse_errors.withColumnRenamed("tabla", SOURCE_FILE)
    answers, *_ = run_concurrently(
        spark,
        lambda: publish(
            flattened.select(ROW_NO, *SURVEY_FIELDS),
            output_root / "loaded" / "survey_answers",
        ),
        lambda: publish(
            flattened.drop(*SURVEY_FIELDS), output_root / "loaded" / "survey_lineage"
        ),
        lambda: quarantine(rejected, output_root, "survey_tables"),
    )
    return answers
